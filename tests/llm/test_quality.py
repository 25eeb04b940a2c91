"""Test the line-level CRF against brute force, numerical gradients and held-out documents."""

from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_DOCS,
    create_docs_df,
    collect_column,
    create_labels_df,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows
from tillhouse.llm.labels import select_labelled_texts
from tillhouse.llm.quality import (
    NUM_FEATURES,
    LineCrf,
    fit_quality,
    forward_backward,
    negative_log_likelihood,
    score_quality,
)


def junk(lines: int, seed: int) -> str:
    formatters = [
        " | ".join,
        lambda tokens: "!! ".join(tokens).upper(),
        lambda tokens: f"{tokens[0]} " * 12,
    ]
    return "\n".join(
        formatters[seed % 3](words(12, seed * 97 + line_index))
        for line_index in range(lines)
    )


def example(seed: int) -> tuple[str, int]:
    is_high_quality = seed % 4 != 0
    return (prose if is_high_quality else junk)(1 + seed % 7, seed), int(
        is_high_quality
    )


@pytest.fixture(scope="module")
def model(spark) -> LineCrf:
    texts, labels = zip(*map(example, range(200)))
    return fit_quality(
        create_docs_df(spark, enumerate(texts)),
        create_labels_df(spark, enumerate(labels)),
    )


def test_forward_backward_matches_brute_force_enumeration():
    emissions = np.random.default_rng(0).normal(size=9) * 2
    offsets = np.array([0, 5, 5, 6, 9])
    marginals = []
    expected_agreements = 0.0
    log_partition = 0.0
    for start, end in pairwise(offsets):
        paths = np.array(list(product([0, 1], repeat=end - start)))
        agreements = (np.diff(paths) == 0).sum(axis=1)
        weights = np.exp(paths @ emissions[start:end] + 0.8 * agreements)
        marginals += list(weights @ paths / weights.sum())
        expected_agreements += weights @ agreements / weights.sum()
        log_partition += np.log(weights.sum())
    actual = forward_backward(emissions, 0.8, offsets)
    assert np.allclose(actual[0], marginals) and np.allclose(
        actual[1:], [expected_agreements, log_partition]
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    data = (
        rng.random((12, NUM_FEATURES)),
        np.array([0, 3, 4, 9, 12]),
        rng.integers(0, 2, 12),
    )
    params = rng.normal(size=3 * NUM_FEATURES + 2)
    loss, gradient = negative_log_likelihood(params, *data)
    perturbed_losses = [
        negative_log_likelihood(params + step, *data)[0]
        for step in np.eye(len(params)) * 1e-7
    ]
    assert np.allclose((np.array(perturbed_losses) - loss) / 1e-7, gradient, atol=1e-4)


def test_classifies_held_out_documents(model):
    texts, labels = zip(*map(example, range(1000, 1300)))
    assert ((model.score(pa.array(texts))["score"] >= 0.7) == labels).mean() > 0.98


def test_document_score_is_length_weighted_mean_of_line_scores(model):
    text = f"{prose(4, 5000)}\n\n{junk(3, 5001)}\n{prose(2, 5002)}"
    result = model.score(pa.array([text]))
    line_scores = result["line_scores"][0].as_py()
    assert [round(score) for score in line_scores] == [1, 1, 1, 1, 0, 0, 0, 1, 1]
    lengths = [len(line.strip()) for line in text.splitlines() if line]
    assert result["score"][0] == pytest.approx(np.average(line_scores, weights=lengths))
    assert model.agreement > 0


def test_scores_edge_case_rows(spark, model):
    docs = with_conflicting_columns(create_docs_df(spark, EDGE_CASE_DOCS), "score")
    scores = collect_column(score_quality(docs, model), "score")
    assert scores[:3] == [0, 0, 0] and scores[5] == scores[6] and scores[-1] > 0.9
    assert all(0 <= score <= 1 for score in scores)
    assert model.score(pa.array(["", " "]))["score"].tolist() == [0, 0]


def test_skips_invalid_or_conflicting_labels_and_limits_sample_size(spark, either_size):
    docs = with_conflicting_columns(create_docs_df(spark, EDGE_CASE_DOCS), "label")
    label_rows = [
        (1, 1),
        (1, 1),
        (2, None),
        (3, 0),
        (3, 1),
        (4, 0),
        (None, 1),
        (-6, 7),
        (404, 1),
    ]
    assert_rows(
        select_labelled_texts(docs, create_labels_df(spark, label_rows)),
        [(1, "", 1), (4, "One", 0)],
    )
    assert (
        select_labelled_texts(
            docs, create_labels_df(spark, label_rows[:6]), max_docs=1
        ).count()
        == 1
    )


def test_untrained_model_returns_neutral_score(spark):
    empty_df = create_docs_df(spark, [])
    untrained_model = fit_quality(empty_df, create_labels_df(spark, []))
    assert untrained_model.score(pa.array(["Any text."]))["score"].tolist() == [0.5]
    assert score_quality(empty_df, untrained_model).collect() == []
