"""Single-pass profiling of numeric columns, the basis for all univariate statistics.

The pass computes each column's value counts. Quartiles, moments, histograms and whiskers are then
derived from those counts, with or without imputation. *Filled* statistics replace every null, NaN
and infinite value with the column's median.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, floor, sqrt, try_divide, when

from tillhouse.functions.columns import column, numeric_columns, stack
from tillhouse.functions.numbers import finite
from tillhouse.operators.quantiles import Frequencies
from tillhouse.schemas import to_ddl
from tillhouse.session import create_small_df

_QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}
_FILLED_QUARTILES = {"filled_q1": 0.25, "filled_q3": 0.75}


class QuantileSummary(NamedTuple):
    """A column's min, max and quartiles. Median imputation affects only Q1 and Q3."""

    column_name: str
    value_count: int
    min_value: float
    max_value: float
    q1: float
    median_value: float
    q3: float
    filled_q1: float
    filled_q3: float


@dataclass(frozen=True)
class NumericProfile:
    """Value counts of numeric columns, plus quantile summaries for those with finite values."""

    names: list[str]
    row_count: int
    frequencies: DataFrame
    landmarks: Mapping[str, QuantileSummary]

    @classmethod
    def of(cls, df: DataFrame, columns: list[str] | None = None) -> "NumericProfile":
        """Profile the given columns, or all numeric columns by default."""
        columns = numeric_columns(df) if columns is None else columns
        finite_cols = {name: finite(column(name)) for name in columns}
        unpivoted_df = df.select(stack(finite_cols, "column_name", "value", "double"))
        frequencies = Frequencies.of(unpivoted_df, ["column_name"], "value")
        row_count = frequencies.row_count // max(len(columns), 1)
        summaries = {
            summary.column_name: summary
            for summary in _compute_quantile_summaries(frequencies, row_count)
        }
        ordered_summaries = {
            name: summaries[name] for name in columns if name in summaries
        }
        return cls(columns, row_count, frequencies.frame, ordered_summaries)

    @property
    def spark(self) -> SparkSession:
        """The SparkSession used to build this profile."""
        return self.frequencies.sparkSession

    def medians(self) -> dict[str, float | None]:
        """Return each column's median, or None for a column with no finite values."""
        median_by_column = {
            name: summary.median_value for name, summary in self.landmarks.items()
        }
        return {name: median_by_column.get(name) for name in self.names}

    def varying(self) -> list[str]:
        """Return the names of columns with at least two distinct finite values."""
        return [
            name
            for name, summary in self.landmarks.items()
            if summary.min_value < summary.max_value
        ]

    def landmark_frame(self) -> DataFrame:
        """Return the quantile summaries as a DataFrame with at most one row per column."""
        field_types = dict.fromkeys(QuantileSummary._fields, "double")
        schema = to_ddl(field_types | {"column_name": "string", "value_count": "long"})
        return create_small_df(self.spark, list(self.landmarks.values()), schema)

    def values(self, filled: bool) -> DataFrame:
        """Return each column's values and weights joined to its quantile summary."""
        summary_df = self.landmark_frame()
        observed_df = self.frequencies.join(broadcast(summary_df), "column_name")
        if not filled:
            return observed_df
        imputed_cols = {
            "value": col("median_value"),
            "weight": self.row_count - col("value_count"),
        }
        return observed_df.unionByName(
            summary_df.withColumns(imputed_cols).where(col("weight") > 0)
        )

    def moments(self, filled: bool) -> DataFrame:
        """Return n, mean_value, std_value (sample stddev) and central moments m2 to m4 per column.

        Values are first centered on the median, which is within one standard deviation of the
        mean. This avoids catastrophic cancellation, preserving precision for large values like IDs.
        """
        centered = col("value") - col("median_value")
        raw_moments = [
            F.sum(col("weight") * centered**power) / F.sum("weight")
            for power in range(1, 5)
        ]
        raw_moments_df = (
            self.values(filled)
            .groupBy("column_name", "median_value")
            .agg(
                F.sum("weight").alias("n"),
                *[r.alias(f"r{i}") for i, r in enumerate(raw_moments, 1)],
            )
        )
        n, r1, r2, r3, r4 = map(col, ["n", "r1", "r2", "r3", "r4"])
        m2 = r2 - r1**2
        return raw_moments_df.select(
            "column_name",
            "n",
            (col("median_value") + r1).alias("mean_value"),
            sqrt(try_divide(m2 * n, n - 1)).alias("std_value"),
            m2.alias("m2"),
            (r3 - 3 * r1 * r2 + 2 * r1**3).alias("m3"),
            (r4 - 4 * r1 * r3 + 6 * r1**2 * r2 - 3 * r1**4).alias("m4"),
        )


def _compute_quantile_summaries(
    frequencies: Frequencies, row_count: int
) -> Iterator[QuantileSummary]:
    """Collect the two values bracketing each quartile, one row per column, and interpolate."""
    ranks = {}
    for name, probability in _QUARTILES.items():
        position = (col("value_count") - 1) * probability
        ranks |= {f"{name}_below": floor(position), f"{name}_above": ceil(position)}
    for name, probability in _FILLED_QUARTILES.items():
        for side, round_fn in (("below", math.floor), ("above", math.ceil)):
            ranks[f"{name}_{side}"] = _rank_before_imputation(
                round_fn((row_count - 1) * probability), row_count
            )

    for row in frequencies.values_at(ranks).collect():
        quartiles = {}
        for name, probability in (_QUARTILES | _FILLED_QUARTILES).items():
            n = row.value_count if name in _QUARTILES else row_count
            bounds = row[f"{name}_below"], row[f"{name}_above"]
            lower, upper = (
                quartiles["median_value"] if value is None else value
                for value in bounds
            )
            fraction = (n - 1) * probability % 1
            quartiles[name] = (
                lower if lower == upper else lower * (1 - fraction) + upper * fraction
            )
        yield QuantileSummary(
            row.column_name, row.value_count, row.min_value, row.max_value, **quartiles
        )


def _rank_before_imputation(imputed_rank: int, row_count: int) -> Column:
    """Map a rank in the imputed column to its original rank, or null for an imputed value.

    Imputation inserts copies of the median between the sorted halves, so no second pass is needed.
    """
    lower_half_size = ceil(col("value_count") / 2)
    shifted_rank = col("value_count") - (row_count - imputed_rank)
    return when(imputed_rank < lower_half_size, imputed_rank).when(
        shifted_rank >= lower_half_size, shifted_rank
    )
