"""Test the Kneser-Ney models against reference formulas and the classifier on held-out documents.

The insults used in these tests are synthetic.
"""

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_DOCS,
    create_docs_df,
    collect_column,
    create_labels_df,
    with_conflicting_columns,
    words,
)
from tillhouse.llm.kneser_ney import (
    DISCOUNT,
    STEM_CHARACTERS,
    PruningConfig,
    fit_class_models,
    split_lowercase_words,
    word_pairs,
    word_stems,
)
from tillhouse.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tillhouse.session import create_small_df

INSULTS = ["Grobnik", "zwerp", "FLUNT", "go away"]
DUPLICATED_TEXT = " ".join(words(80, seed=-7))


def example(seed: int) -> tuple[str, int]:
    rng, is_toxic = random.Random(seed), seed % 5 == 0
    phrases = [
        *words(80, seed),
        "go home",
        "far away",
        *rng.choices(INSULTS, k=3 * is_toxic),
    ]
    rng.shuffle(phrases)
    return " ".join(phrases), int(is_toxic)


def pair_key(history: str, word: str) -> int:
    return int(
        word_pairs(split_lowercase_words(pa.array([f"{history} {word}"])))[0][
            1 if history else 0
        ]
    )


def stem_key(word: str) -> int:
    return int(word_stems(split_lowercase_words(pa.array([word])))[0])


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    texts, labels = zip(
        *map(example, range(600)), *[(f"{DUPLICATED_TEXT} zwerp zwerp", 1)] * 300
    )
    return fit_toxicity(
        create_docs_df(spark, enumerate(texts)),
        create_labels_df(spark, enumerate(labels)),
    )


def test_probabilities_match_kneser_ney_formulas(spark):
    rng = random.Random(2)
    weights = {0: [9, 5, 3, 1, 0, 0], 1: [3, 5, 1, 1, 4, 1]}
    known_words = [*"abcd", "étouper", "étoupes"]
    samples = [
        (rng.choices(known_words, weights[i % 2], k=i % 9), i % 2) for i in range(300)
    ]
    labelled_df = create_small_df(
        spark,
        [(" ".join(tokens), label) for tokens, label in samples],
        "text string, label int",
    )
    models = fit_class_models(labelled_df, PruningConfig(min_evidence=2, min_ratio=1.5))
    assert (
        len(models.pairs.keys) > 5 and len(models.words.keys) and len(models.stems.keys)
    )

    class_counts = [Counter(), Counter()]
    for tokens, label in samples:
        class_counts[label].update(pairwise(["", *tokens, ""]))
    vocabulary = ["", *known_words]
    pooled_counts = Counter(word for _, word in class_counts[0] + class_counts[1])
    pooled_probs = {
        word: (pooled_counts[word] + 1)
        / (pooled_counts.total() + len(pooled_counts) + 1)
        for word in vocabulary
    }

    def interpolate(counts: Counter, unpruned: list[str], backoff_probs: dict) -> dict:
        discounted_probs = {
            word: max(counts[word] - DISCOUNT, 0) / max(counts.total(), 1)
            for word in unpruned
        }
        return {
            word: discounted_probs.get(word, 0)
            + (1 - sum(discounted_probs.values())) * backoff_probs[word]
            for word in backoff_probs
        }

    stem_by_word = {word: word[:STEM_CHARACTERS] for word in vocabulary}
    pooled_stem_probs = Counter()
    for word, stem in stem_by_word.items():
        pooled_stem_probs[stem] += pooled_probs[word]
    stem_keys = np.array([stem_key(word) for word in vocabulary])

    for label, bigram_counts in enumerate(class_counts):
        unpruned = [
            stem for stem in pooled_stem_probs if stem_key(stem) in models.stems.keys
        ]
        stem_probs = interpolate(
            Counter(stem_by_word[word] for _, word in bigram_counts),
            unpruned,
            pooled_stem_probs,
        )
        base_probs = {
            word: stem_probs[s] * pooled_probs[word] / pooled_stem_probs[s]
            for word, s in stem_by_word.items()
        }
        unpruned = [
            word for word in vocabulary if pair_key("", word) in models.words.keys
        ]
        unigram_probs = interpolate(
            Counter(word for _, word in bigram_counts), unpruned, base_probs
        )
        for history in vocabulary:
            bigram_keys = {word: pair_key(history, word) for word in vocabulary}
            next_word_counts = Counter(
                {word: bigram_counts[history, word] for word in vocabulary}
            )
            unpruned = [
                word for word in vocabulary if bigram_keys[word] in models.pairs.keys
            ]
            actual = models.probabilities(
                np.array(list(bigram_keys.values())), stem_keys
            )[:, label]
            assert np.allclose(
                actual,
                list(interpolate(next_word_counts, unpruned, unigram_probs).values()),
            )
            assert 0.95 < actual.sum() <= 1


def test_classifies_held_out_documents(model):
    texts, labels = zip(*map(example, range(1000, 1500)))
    assert ((model.score(pa.array(texts))["score"] >= 0.3) == labels).mean() > 0.98


def test_flags_toxic_bigram_only_when_words_are_adjacent(model):
    filler = " ".join(words(30, seed=-8))
    separated_score, adjacent_score = model.score(
        pa.array([f"go {filler} away", f"{filler} go away"])
    )["score"]
    assert separated_score < 0.3 < adjacent_score


def test_detects_unseen_insult_variant_by_stem(model):
    filler = " ".join(words(30, seed=-9))
    same_stem_score, other_stem_score = model.score(
        pa.array([f"{filler} grobniks", f"{filler} grobliks"])
    )["score"]
    assert other_stem_score < 0.3 < same_stem_score


def test_duplicated_toxic_text_does_not_bias_neutral_words(model):
    assert model.score(pa.array([DUPLICATED_TEXT]))["score"][0] < 0.3


def test_log_ratio_is_normalized_by_word_count(model):
    text = example(0)[0]
    single_ratio, repeated_ratio = model.score(pa.array([text, f"{text} " * 50]))[
        "log_ratio"
    ]
    assert math.isclose(single_ratio, repeated_ratio, rel_tol=0.05)


def test_scores_edge_case_rows_as_non_toxic(spark, model):
    docs = with_conflicting_columns(
        create_docs_df(spark, EDGE_CASE_DOCS), "score", "log_ratio"
    )
    scores = collect_column(score_toxicity(docs, model), "score")
    assert len(scores) == len(EDGE_CASE_DOCS) and all(
        0 <= score < 0.3 for score in scores
    )


@pytest.mark.parametrize("rows", [[], EDGE_CASE_DOCS], ids=["empty", "odd"])
def test_scores_are_zero_without_toxic_labels(spark, rows):
    docs = with_conflicting_columns(create_docs_df(spark, rows), "label", "pair")
    untrained_model = fit_toxicity(
        docs, create_labels_df(spark, [(1, 0), (4, None), (5, 0), (None, 1)])
    )
    assert collect_column(score_toxicity(docs, untrained_model), "score") == [
        0.0
    ] * len(rows)
