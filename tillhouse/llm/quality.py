"""A quality classifier that labels every line good or bad with a linear-chain CRF.

A line's emission score comes from its own features and those of the previous and next lines, and a
transition weight rewards adjacent lines with the same label. Forward-backward gives each line's
probability of being good, and their mean, weighted by line length, is the document's quality score.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, xxhash64

from tillhouse.llm import ragged
from tillhouse.llm.columns import sanitized_text, with_computed_columns
from tillhouse.llm.fitting import minimise, sigmoid
from tillhouse.llm.labels import select_labelled_texts
from tillhouse.llm.line_features import extract_line_features

NUM_FEATURES = extract_line_features(pa.array(["A line."])).features.shape[1]

# L2 penalty multiplier for neighbour weights, so lines without neighbours are still scored well.
_NEIGHBOUR_PENALTY = 10


@dataclass(frozen=True)
class LineCrf:
    """CRF parameters: feature weights (previous, current, next line), bias, transition weight."""

    weights: np.ndarray
    bias: float
    agreement: float

    @classmethod
    def of(cls, parameters: np.ndarray) -> "LineCrf":
        """Build a model from a flat parameter vector."""
        return cls(parameters[:-2].reshape(-1, 3), *parameters[-2:])

    def evidence(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute emission scores (good vs. bad) from each line's and its neighbours' features."""
        as_previous, as_current, as_next = (features @ self.weights).T
        return (
            self.bias
            + as_current
            + _lag(as_previous, offsets)
            + _lead(as_next, offsets)
        )

    def score(self, texts: pa.Array) -> dict:
        """Compute the `score` and `line_scores` of each text. Texts must not be null."""
        features, lengths, offsets = extract_line_features(texts)
        marginals, _, _ = forward_backward(
            self.evidence(features, offsets), self.agreement, offsets
        )
        doc_lengths = np.maximum(ragged.sum_segments(lengths, offsets), 1)
        score = np.minimum(
            ragged.sum_segments(marginals * lengths, offsets) / doc_lengths, 1.0
        )
        return {"score": score, "line_scores": ragged.to_lists(marginals, offsets)}


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = 8000,
    max_lines: int = 400,
    penalty: float = 0.01,
) -> LineCrf:
    """Fit the CRF to `labels` of doc_id and label, where 1 marks a good document.

    Training uses a hash sample of at most `max_docs` labelled documents, excluding those with more
    than `max_lines` lines; only their line features are collected to the driver. Lines inherit
    their document's label, and documents are concatenated in pairs so that the model also sees
    label transitions. Null and conflicting labels are ignored, and ids are deduplicated. Without
    labels, every line scores 0.5.
    """
    sample = select_labelled_texts(docs, labels, max_docs)
    featurized = with_computed_columns(
        sample, col("text"), _extract_features, None, "features array<float>"
    )
    rows = (
        featurized.where(size("features").between(1, max_lines * NUM_FEATURES))
        .groupBy(xxhash64("doc_id").alias("draw"), "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("draw")
    )
    feature_lists = rows["features"].combine_chunks()
    features = (
        feature_lists.flatten().to_numpy().reshape(-1, NUM_FEATURES).astype(np.float64)
    )
    offsets = ragged.lengths_to_offsets(
        feature_lists.value_lengths().to_numpy() // NUM_FEATURES
    )
    line_labels = np.repeat(rows["label"].to_numpy(), np.diff(offsets))

    penalty_factors = np.tile([_NEIGHBOUR_PENALTY, 1, _NEIGHBOUR_PENALTY], NUM_FEATURES)
    penalties = penalty * np.append(penalty_factors, [1, 1])

    def loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        nll, gradient = negative_log_likelihood(
            parameters, features, offsets, line_labels
        )
        return nll + penalties @ parameters**2 / 2, gradient + penalties * parameters

    return LineCrf.of(minimise(loss, 3 * NUM_FEATURES + 2))


def score_quality(docs: DataFrame, model: LineCrf) -> DataFrame:
    """Add a quality `score` from 0 to 1 for each full `text`, along with its `line_scores`.

    Blank lines are skipped, and a null, empty or blank text scores 0. All rows, including
    duplicates, and all other columns are preserved.
    """
    schema = "score double, line_scores array<double>"
    return with_computed_columns(docs, sanitized_text(), LineCrf.score, model, schema)


def forward_backward(
    emissions: np.ndarray, transition_weight: float, offsets: np.ndarray
) -> tuple[np.ndarray, float, float]:
    """Return P(good) per line, the expected same-label transition count and the log partition."""
    forward = _forward_log_odds(emissions, transition_weight, offsets)
    backward = _forward_log_odds(
        emissions[::-1], transition_weight, offsets[-1] - offsets[::-1]
    )[::-1]
    has_next = _lead(np.ones(len(emissions), bool), offsets)
    left = forward[has_next]
    right = _lead(backward, offsets)[has_next]
    same_label_probs = sigmoid(
        transition_weight + np.logaddexp(0, left + right) - np.logaddexp(left, right)
    )
    log_partition = np.logaddexp(transition_weight * has_next, forward).sum()
    return (
        sigmoid(forward + backward - emissions),
        same_label_probs.sum(),
        log_partition,
    )


def negative_log_likelihood(
    parameters: np.ndarray,
    features: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Compute the loss and gradient for labelled lines, with documents concatenated in pairs."""
    model = LineCrf.of(parameters)
    chain_offsets = np.union1d(offsets[::2], offsets[-1:])
    emissions = model.evidence(features, offsets)
    marginals, expected_agreements, log_partition = forward_backward(
        emissions, model.agreement, chain_offsets
    )
    observed_agreements = np.count_nonzero(
        _lead(labels + 1, chain_offsets) == labels + 1
    )
    error = marginals - labels
    context_errors = np.column_stack(
        [_lead(error, offsets), error, _lag(error, offsets)]
    )
    gradient = np.append(
        features.T @ context_errors,
        [error.sum(), expected_agreements - observed_agreements],
    )
    return (
        log_partition - emissions @ labels - model.agreement * observed_agreements,
        gradient,
    )


def _forward_log_odds(
    emissions: np.ndarray, transition_weight: float, offsets: np.ndarray
) -> np.ndarray:
    """Compute each line's log-odds of good given the emissions up to it, vectorized over chains."""
    log_odds = emissions.copy()
    positions, ends = offsets[:-1] + 1, offsets[1:]
    while (is_active := positions < ends).any():
        positions = positions[is_active]
        ends = ends[is_active]
        previous = log_odds[positions - 1]
        log_odds[positions] += np.logaddexp(
            0, previous + transition_weight
        ) - np.logaddexp(transition_weight, previous)
        positions += 1
    return log_odds


def _lag(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    shifted = np.insert(values, 0, 0)
    shifted[offsets] = 0
    return shifted[:-1]


def _lead(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return _lag(values[::-1], offsets[-1] - offsets)[::-1]


def _extract_features(_: None, texts: pa.Array) -> dict:
    features, _, offsets = extract_line_features(texts)
    return {"features": ragged.to_lists(features.ravel(), offsets * NUM_FEATURES)}
