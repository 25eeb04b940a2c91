"""Two class-conditional Kneser-Ney bigram models that back off to shared counts.

    P(w | h, class) = max(count(h w) - D, 0) / count(h) + rest(h) * P(w | class)
    P(w | class)    = max(continuations(w) - D, 0) / all continuations + rest * S(w | class)
    S(w | class)    = max(continuations(s) - D, 0) / all continuations * P(w) / P(s) + rest * P(w)
    P(w)            = the add-one smoothed continuation counts of both classes together

A word's continuation count is the number of distinct words that precede it, and each `rest` is a
backoff weight (the remaining probability mass). The stem s pools all words with the same prefix, so
a rare or unseen form of an insult is scored using the counts of related forms.

A word, stem or bigram keeps its own counts only if its rate differs significantly between classes.
All other probability mass goes to the shared level, where it cancels out of the likelihood ratio.
Rare terms therefore add no noise, and the model stays small even though Spark counts every bigram.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    col,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    ln,
    shiftrightunsigned,
    try_divide,
    when,
    zeroifnull,
)

from tillhouse.functions.numbers import total
from tillhouse.llm import ragged
from tillhouse.llm.columns import with_computed_columns
from tillhouse.llm.labels import join_to_texts
from tillhouse.llm.words import Words, extract_alphanumeric_words
from tillhouse.operators.joins import Lookup
from tillhouse.sources.scratch import materialize, materialize_with_metrics

DISCOUNT = 0.75
STEM_CHARACTERS = 5

# Words are 32-bit hashes, with 0 marking a text boundary. A bigram packs two into one long.
_WORD_MASK = 2**32 - 1
_CLASSES = (0, 1)
# Bigrams with fewer occurrences than this can never be statistically significant.
_MIN_OCCURRENCES = 3


@dataclass(frozen=True)
class PruningConfig:
    """Thresholds for which words, stems and bigrams keep their own counts.

    Rates must differ between classes by a factor of `min_ratio`, with a G statistic of at least
    `min_evidence`. The G threshold is doubled for bigrams, which are far more numerous, and for
    stems, which also apply to unseen words. To bound the model size, only the `max_expressions`
    most significant terms of each kind are kept.
    """

    min_evidence: float = 12.0
    min_ratio: float = 10.0
    max_expressions: int = 500_000

    def attested(
        self, df: DataFrame, key: str, count_prefix: str, totals: list[int]
    ) -> DataFrame:
        """Keep rows whose class rates differ significantly, adding the G statistic as `evidence`."""
        counts = [col(f"{count_prefix}_{label}") for label in _CLASSES]
        priors = [(class_total + 1) / (sum(totals) + 2) for class_total in totals]
        rates = [
            try_divide(count, sum(counts) * prior)
            for count, prior in zip(counts, priors)
        ]
        g_statistic = 2 * sum(
            zeroifnull(count * ln(rate)) for count, rate in zip(counts, rates)
        )
        threshold = self.min_evidence * (1 if key == "word" else 2)
        rates_differ = greatest(*rates) >= self.min_ratio * least(*rates)
        return df.where(rates_differ & (g_statistic >= threshold)).withColumn(
            "evidence", g_statistic
        )

    def best(self, significant_df: DataFrame, key: str) -> DataFrame:
        """Return the top `max_expressions` rows by `evidence`, breaking ties by `key`."""
        return significant_df.orderBy(desc("evidence"), key).limit(self.max_expressions)


@dataclass(frozen=True)
class _Table:
    """A lookup table of numeric rows. The last row is the default for missing keys."""

    keys: pd.Index
    rows: np.ndarray

    @classmethod
    def of(cls, pdf: pd.DataFrame, default: float) -> "_Table":
        return cls(pdf.index, np.vstack([pdf, np.full(pdf.shape[1], default)]))

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        return self.rows.take(self.keys.get_indexer(keys), axis=0)


@dataclass(frozen=True)
class ClassModels:
    """Parameters for the formulas in the module docstring, with one column per class."""

    pairs: _Table
    pair_rest: _Table
    words: _Table
    word_rest: np.ndarray
    stems: _Table
    stem_rest: np.ndarray
    shared: _Table

    def probabilities(self, pairs: np.ndarray, stems: np.ndarray) -> np.ndarray:
        """Return P(w | h, class). The shared factor P(w) is omitted for words not in the model."""
        histories = pairs >> 32 & _WORD_MASK
        words = pairs & _WORD_MASK
        stem_probs = (self.stems[stems] + self.stem_rest) * self.shared[words]
        unigram_probs = self.words[words] + self.word_rest * stem_probs
        return self.pairs[pairs] + self.pair_rest[histories] * unigram_probs

    def log_ratios(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean per-word log-likelihood ratio of class 1 to class 0."""
        words = split_lowercase_words(texts)
        pairs, offsets = word_pairs(words)
        negative_probs, positive_probs = self.probabilities(pairs, word_stems(words)).T
        return ragged.sum_segments(
            np.log(positive_probs / negative_probs), offsets
        ) / np.diff(offsets)


def split_lowercase_words(texts: pa.Array) -> Words:
    """Tokenise texts into the lowercase alphanumeric words used by the models."""
    return extract_alphanumeric_words(pc.utf8_lower(texts))


def word_pairs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed bigrams, including those at text boundaries, and per-text offsets."""
    keys = np.insert(_hash_words(words), words.offsets[1:], 0)
    return np.roll(keys, 1) << 32 | keys, words.offsets + np.arange(len(words.offsets))


def word_stems(words: Words) -> np.ndarray:
    """Return the hashed stem of the second word of each bigram from `word_pairs`."""
    return np.insert(_hash_words(words.stems(STEM_CHARACTERS)), words.offsets[1:], 0)


def fit_class_models(
    labelled_df: DataFrame, pruning: PruningConfig = PruningConfig()
) -> ClassModels:
    """Count all bigrams in a DataFrame of text and label, and collect the pruned models."""
    count_cols = [
        f"{name}_{label}" for name in ("count", "continuations") for label in _CLASSES
    ]
    count_cols.append("continuations")
    counts, totals = materialize_with_metrics(
        _counts(labelled_df, count_cols),
        {name: total(col(name)) for name in count_cols},
    )
    sums = [total(col(name)).alias(name) for name in count_cols]
    counts_with_stems = counts.unionByName(
        _build_vocabulary(labelled_df), allowMissingColumns=True
    )
    words, metrics = materialize_with_metrics(
        counts_with_stems.groupBy("word").agg(F.min("stem").alias("stem"), *sums),
        {"vocabulary": F.count("*")},
    )
    stems = words.groupBy("stem").agg(F.count("*").alias("forms"), *sums)

    def get_class_totals(name: str) -> list[int]:
        return [totals[f"{name}_{label}"] for label in _CLASSES]

    frequent_pairs = counts.where(col("pair").isNotNull())
    candidate_pairs = pruning.attested(
        frequent_pairs, "pair", "count", get_class_totals("count")
    )
    pairs_with_contexts = _with_context_counts(candidate_pairs, labelled_df)
    significant_pairs = pruning.attested(
        pairs_with_contexts, "pair", "contexts", get_class_totals("count")
    )
    significant_words = pruning.attested(
        words, "word", "continuations", get_class_totals("continuations")
    )
    significant_stems = pruning.attested(
        stems, "stem", "continuations", get_class_totals("continuations")
    )
    top_pairs = materialize(pruning.best(significant_pairs, "pair"))
    exploded_words = explode(array(shiftrightunsigned("pair", 32), "word")).alias(
        "word"
    )
    paired_words = words.join(
        broadcast(top_pairs.select(exploded_words)), "word", "left_semi"
    )
    return _build_class_models(
        top_pairs.toArrow().to_pandas().set_index("pair"),
        pruning.best(significant_words, "word").toArrow().to_pandas().set_index("word"),
        pruning.best(significant_stems, "stem").toArrow().to_pandas().set_index("stem"),
        paired_words.toArrow().to_pandas().set_index("word"),
        get_class_totals("continuations"),
        totals["continuations"] + metrics["vocabulary"] + 1,
    )


def _hash_words(words: Words) -> np.ndarray:
    return (words.hashes() % _WORD_MASK + 1).astype(np.int64)


def _build_vocabulary(labelled_df: DataFrame) -> DataFrame:
    """Return each word and its stem, once per slice. The end-of-text token is its own stem."""
    schema = "word array<long>, stem array<long>"
    arrays_df = with_computed_columns(
        labelled_df, col("text"), _extract_distinct_words, None, schema
    )
    return arrays_df.select(inline(arrays_zip("word", "stem")))


def _extract_distinct_words(_: None, texts: pa.Array) -> dict:
    words = split_lowercase_words(texts).first_sightings()
    pairs, offsets = word_pairs(words)
    columns = {"word": pairs & _WORD_MASK, "stem": word_stems(words)}
    return {name: ragged.to_lists(keys, offsets) for name, keys in columns.items()}


def _counts(labelled_df: DataFrame, count_cols: list[str]) -> DataFrame:
    """Return one row per frequent bigram, plus one row per word aggregating its rare bigrams."""
    sums = []
    derived_cols = {"continuations": lit(1), "word": col("pair").bitwiseAND(_WORD_MASK)}
    class_count_cols = [f"count_{label}" for label in _CLASSES]
    for label, count_col in zip(_CLASSES, class_count_cols):
        sums.append(count_if(col("label") == label).alias(count_col))
        derived_cols[f"continuations_{label}"] = (col(count_col) > 0).cast("int")

    pairs = (
        _explode_pair_occurrences(labelled_df)
        .groupBy("pair")
        .agg(*sums)
        .withColumns(derived_cols)
    )
    frequent_pair = when(
        greatest(*class_count_cols) >= _MIN_OCCURRENCES, col("pair")
    ).alias("pair")
    return pairs.groupBy("word", frequent_pair).agg(
        *[F.sum(name).alias(name) for name in count_cols]
    )


def _with_context_counts(pairs: DataFrame, labelled_df: DataFrame) -> DataFrame:
    """Add per-class counts of the distinct words that precede each bigram.

    Duplicate texts inflate a bigram's raw count but not its context count, so they add no evidence
    for keeping it.
    """
    pair_lookup = Lookup.of(pairs.select("pair"))
    occurrences = join_to_texts(
        _explode_pair_occurrences(labelled_df), pair_lookup, "left_semi", "pair"
    )
    context_counts = [
        count_if(col("label") == c).alias(f"contexts_{c}") for c in _CLASSES
    ]
    return pairs.join(
        occurrences.distinct().groupBy("pair").agg(*context_counts), "pair"
    )


def _explode_pair_occurrences(labelled_df: DataFrame) -> DataFrame:
    schema = "pair array<long>, context array<int>"
    arrays_df = with_computed_columns(
        labelled_df, col("text"), _extract_pairs_with_context, None, schema
    )
    return arrays_df.select("label", inline(arrays_zip("pair", "context")))


def _extract_pairs_with_context(_: None, texts: pa.Array) -> dict:
    pairs, offsets = word_pairs(split_lowercase_words(texts))
    contexts = (np.roll(pairs, 1) >> 32).astype(np.int32)
    contexts[offsets[:-1]] = 0
    return {
        "pair": ragged.to_lists(pairs, offsets),
        "context": ragged.to_lists(contexts, offsets),
    }


def _build_class_models(
    pairs: pd.DataFrame,
    words: pd.DataFrame,
    stems: pd.DataFrame,
    paired_words: pd.DataFrame,
    continuations: list[int],
    shared_total: int,
) -> ClassModels:
    def apply_discount(
        pdf: pd.DataFrame, prefix: str, totals: np.ndarray
    ) -> pd.DataFrame:
        return (pdf.filter(like=f"{prefix}_") - DISCOUNT).clip(lower=0) / np.maximum(
            totals, 1
        )

    histories = pairs.index.to_numpy() >> 32 & _WORD_MASK
    history_counts = paired_words.loc[histories].filter(like="count_").to_numpy()
    pair_probs = apply_discount(pairs, "count", history_counts)
    word_probs = apply_discount(words, "continuations", np.array(continuations))
    stem_probs = apply_discount(stems, "continuations", np.array(continuations))
    shared_stem_probs = (stems["continuations"] + stems["forms"]) / shared_total
    shared_counts = (
        pd.concat([words, paired_words]).groupby("word")[["continuations"]].first()
    )
    return ClassModels(
        pairs=_Table.of(pair_probs, 0.0),
        pair_rest=_Table.of(1 - pair_probs.groupby(histories).sum(), 1.0),
        words=_Table.of(word_probs, 0.0),
        word_rest=1 - word_probs.sum().to_numpy(),
        stems=_Table.of(stem_probs.div(shared_stem_probs, axis=0), 0.0),
        stem_rest=1 - stem_probs.sum().to_numpy(),
        shared=_Table.of((shared_counts + 1) / shared_total, 1.0),
    )
