"""Uniform random sampling with an exact sample size."""

import math

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id, xxhash64

# The probability that the pre-filter keeps too few rows is below exp(-_OVERSAMPLING_MARGIN).
_OVERSAMPLING_MARGIN = 50


def sample_exact(
    df: DataFrame, sample_size: int, seed: int, row_count: int | None = None
) -> DataFrame:
    """Sample `sample_size` rows uniformly without replacement, or all rows if there are fewer.

    Each row is assigned a random sort key, and the rows with the smallest keys are selected. A
    threshold filter during the scan leaves about `sample_size` rows to sort regardless of table
    size (Meng, "Scalable Simple Random Sampling and Stratified Sampling", 2013).
    Pass `row_count` if known to avoid a count.
    """
    total_rows = df.count() if row_count is None else row_count
    oversample_size = (
        sample_size
        + _OVERSAMPLING_MARGIN
        + math.sqrt(_OVERSAMPLING_MARGIN**2 + 2 * _OVERSAMPLING_MARGIN * sample_size)
    )
    random_key = xxhash64(lit(seed), *_row_id_columns(df)) / 2.0**64 + 0.5
    return (
        df.withColumn("_ticket", random_key)
        .where(col("_ticket") <= oversample_size / max(total_rows, 1))
        .orderBy("_ticket")
        .limit(sample_size)
        .drop("_ticket")
    )


def _row_id_columns(df: DataFrame) -> list[Column]:
    """Return unique row ID columns, preferring Parquet row positions (stable across clusters)."""
    try:
        metadata = df.metadataColumn("_metadata")
        position_cols = [
            metadata["file_name"],
            metadata["file_size"],
            metadata["row_index"],
        ]
        df.select(*position_cols)
    except AnalysisException:
        return [monotonically_increasing_id()]
    return position_cols
