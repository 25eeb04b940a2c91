"""Toxicity scoring by the likelihood ratio between toxic and non-toxic language models."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, col, count

from tillhouse.llm.columns import sanitized_text, with_computed_columns
from tillhouse.llm.fitting import minimise, sigmoid
from tillhouse.llm.kneser_ney import ClassModels, PruningConfig, fit_class_models
from tillhouse.llm.labels import select_labelled_texts
from tillhouse.sources.scratch import scratch_scope

# Ratios are calibrated on a scale that is linear up to roughly this value and logarithmic beyond
# it, so that very short texts with extreme ratios do not dominate the slope.
_LINEAR_RATIO = 0.01
_REG_PARAM = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """Per-class language models and the logistic calibration of their log-likelihood ratio."""

    models: ClassModels
    slope: float = 0.0
    intercept: float = 0.0

    def score(self, texts: pa.Array) -> dict:
        """Return `score` and `log_ratio` for each text. The input must not contain nulls."""
        log_ratios = self.models.log_ratios(texts)
        log_odds = self.slope * np.arcsinh(log_ratios / _LINEAR_RATIO) + self.intercept
        return {"score": sigmoid(log_odds), "log_ratio": log_ratios}


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, pruning: PruningConfig = PruningConfig()
) -> ToxicityModel:
    """Fit a model on all labelled documents. `labels` has doc_id and label, where 1 means toxic.

    Null and conflicting labels are ignored, and duplicate rows count once per occurrence. If no
    document is labelled toxic, every text scores 0.
    """
    with scratch_scope(docs.sparkSession):
        labelled = select_labelled_texts(docs, labels)
        models = fit_class_models(labelled, pruning)
        scored = score_toxicity(labelled, ToxicityModel(models))
        return ToxicityModel(models, *_fit_platt_scaling(scored))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` from 0 to 1 and the underlying per-word `log_ratio` for each full `text`.

    Null or empty text scores the same as text with no discriminative n-grams. All rows, including
    duplicates, and all other columns are preserved.
    """
    schema = "score double, log_ratio double"
    return with_computed_columns(
        docs, sanitized_text(), ToxicityModel.score, model, schema
    )


def _fit_platt_scaling(scored: DataFrame) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept on a histogram of at most a few thousand bins."""
    scaled = F.round(asinh(col("log_ratio") / _LINEAR_RATIO), 2).alias("scaled")
    bins = (
        scored.groupBy(scaled)
        .agg(count("*"), F.sum("label"))
        .toArrow()
        .sort_by("scaled")
    )
    bin_values, counts, positives = (column.to_numpy() for column in bins.columns)
    if not positives.any():
        return 0.0, -np.inf
    negatives = counts - positives
    targets = positives * (positives.sum() + 1) / (positives.sum() + 2) + negatives / (
        negatives.sum() + 2
    )
    features = np.column_stack([bin_values, np.ones(len(bin_values))])

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features @ weights
        loss = counts @ np.logaddexp(0, log_odds) - targets @ log_odds
        gradient = features.T @ (counts * sigmoid(log_odds) - targets)
        return (
            loss + _REG_PARAM * weights @ weights / 2,
            gradient + _REG_PARAM * weights,
        )

    slope, intercept = minimise(loss_and_gradient, 2)
    return float(slope), float(intercept)
