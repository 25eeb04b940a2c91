"""Scalable, exact order statistics per group.

Spark's `percentile` and `median` hold all distinct values of a group in one task's memory. This
module first aggregates value counts, reducing each repeated value to one row, then uses
cumulative counts to find the value at a given rank.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from tillhouse.functions.numbers import total
from tillhouse.operators.ranking import add_running_totals
from tillhouse.settings import get_max_rows_per_task
from tillhouse.sources.scratch import materialize_with_metrics

SUMMARY_COLUMNS = ["value_count", "mean_value", "min_value", "max_value"]


@dataclass(frozen=True)
class Frequencies:
    """A materialized frequency table with a row count (`weight`) per group and distinct `value`."""

    frame: DataFrame
    group: list[str]
    row_count: int
    distinct_count: int

    @classmethod
    def of(cls, df: DataFrame, group_cols: list[str], value_col: str) -> "Frequencies":
        """Count the values in one pass. Nulls are included only in `row_count`."""
        counts_df = df.groupBy(*group_cols, col(value_col).alias("value")).agg(
            count("*").alias("weight")
        )
        metric_exprs = {"row_count": total("weight"), "distinct_count": count("value")}
        materialized_df, metrics = materialize_with_metrics(counts_df, metric_exprs)
        return cls(
            materialized_df.where(col("value").isNotNull()), group_cols, **metrics
        )

    def cumulative(self) -> DataFrame:
        """Add each group's inclusive cumulative count (`reached`) and total (`value_count`)."""
        if self.distinct_count > get_max_rows_per_task(self.frame.sparkSession):
            cumulative_df = add_running_totals(
                self.frame, ["value"], {"reached": col("weight")}, self.group
            )
            return cumulative_df.withColumnRenamed("reached_total", "value_count")
        # The entire table fits in one task, so no group needs range partitioning.
        group_window = Window.partitionBy(*self.group)
        running_window = group_window.orderBy("value").rowsBetween(
            Window.unboundedPreceding, 0
        )
        weight_sum = F.sum("weight")
        count_exprs = {
            "reached": weight_sum.over(running_window),
            "value_count": weight_sum.over(group_window),
        }
        return self.frame.withColumns(count_exprs)

    def values_at(self, ranks: Mapping[str, Column]) -> DataFrame:
        """Return `SUMMARY_COLUMNS` and the value at each named zero-based rank, per group.

        Each rank is an expression over the `value_count` column. Out-of-range ranks return null.
        """
        value = col("value")
        weight = col("weight")
        cumulative_count = col("reached")
        preceding_count = cumulative_count - weight
        rank_values = [
            F.max(
                when((rank >= preceding_count) & (rank < cumulative_count), value)
            ).alias(name)
            for name, rank in ranks.items()
        ]
        summary_exprs = [
            F.sum(weight),
            F.sum(value * weight) / F.sum(weight),
            F.min(value),
            F.max(value),
        ]
        summary_cols = [
            expr.alias(name) for name, expr in zip(SUMMARY_COLUMNS, summary_exprs)
        ]
        return self.cumulative().groupBy(*self.group).agg(*summary_cols, *rank_values)

    def quantiles(self, probabilities: Mapping[str, float]) -> DataFrame:
        """Return `SUMMARY_COLUMNS` and the named, linearly interpolated quantiles per group."""
        positions = {
            name: (col("value_count") - 1) * p for name, p in probabilities.items()
        }
        ranks = {
            f"{name}_below": floor(position) for name, position in positions.items()
        }
        ranks |= {
            f"{name}_above": ceil(position) for name, position in positions.items()
        }
        quantile_cols = [
            _interpolate(col(f"{name}_below"), col(f"{name}_above"), position).alias(
                name
            )
            for name, position in positions.items()
        ]
        return self.values_at(ranks).select(
            *self.group, *SUMMARY_COLUMNS, *quantile_cols
        )


def exact_quantiles(
    df: DataFrame,
    group_cols: list[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute the named quantiles per group, ignoring nulls and omitting all-null groups."""
    return (
        Frequencies.of(df, group_cols, value_col)
        .quantiles(probabilities)
        .select(*group_cols, *probabilities)
    )


def _interpolate(lower: Column, upper: Column, position: Column) -> Column:
    """Linearly interpolate between the values at the floor and ceiling of `position`."""
    fraction = position - floor(position)
    interpolated = lower * (1 - fraction) + upper * fraction
    return when(lower == upper, lower.cast("double")).otherwise(interpolated)
