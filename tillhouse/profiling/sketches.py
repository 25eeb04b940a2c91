"""Approximate profiles for tables too large to count exactly. Only sketches are shuffled."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
    xxhash64,
)

from tillhouse.functions.columns import column, column_with_nan_as_null
from tillhouse.functions.numbers import finite
from tillhouse.profiling.overview import aggregate_per_column

# 2^14 HyperLogLog registers give a standard error of 0.8% using at most 16 KB.
HLL_PRECISION = 14
# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000
# A frequent-items sketch of this size has a count error below 0.03% of the row count.
MAX_TRACKED_VALUES = 10_000


def build_hll_sketch(value: Column) -> Column:
    """Build a mergeable HyperLogLog sketch from a group's non-null values of any type."""
    # Hash the values first because hll_sketch_agg supports few types and ignores empty strings.
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), HLL_PRECISION)


def approx_distinct_values(df: DataFrame) -> DataFrame:
    """Return the exact non-missing count and approximate distinct count of each column."""
    column_stats = [
        struct(
            lit(field.name).alias("column_name"),
            count(column_with_nan_as_null(field)).alias("value_count"),
            hll_sketch_estimate(build_hll_sketch(column_with_nan_as_null(field))).alias(
                "distinct_estimate"
            ),
        )
        for field in df.schema
    ]
    return aggregate_per_column(df, column_stats)


def approx_percentiles(
    df: DataFrame,
    group_cols: list[str],
    measures: Mapping[str, Column],
    percentiles: Sequence[int],
) -> DataFrame:
    """Estimate percentiles of each measure's finite values per group, without interpolation."""
    probabilities = [percentile / 100 for percentile in percentiles]
    measure_stats = [
        struct(
            lit(name).alias("measure"),
            count(finite(measure)).alias("value_count"),
            percentile_approx(
                finite(measure), probabilities, PERCENTILE_ACCURACY
            ).alias("estimates"),
        )
        for name, measure in measures.items()
    ]
    return (
        df.groupBy(*group_cols)
        .agg(array(*measure_stats).alias("findings"))
        .select(*group_cols, inline("findings"))
        .select("*", posexplode("estimates").alias("place", "estimate"))
        .withColumn("percentile_no", get(lit(list(percentiles)), "place"))
        .select(*group_cols, "measure", "percentile_no", "value_count", "estimate")
    )


def approx_frequent_values(
    df: DataFrame, columns: list[str], min_support: float = 0.005
) -> DataFrame:
    """Find skewed keys: values occurring in at least `min_support` of a column's non-null rows.

    The threshold is 90% of `min_support` so that sketch error does not cause false negatives.
    """
    threshold = 0.9 * min_support
    max_items_tracked = max(MAX_TRACKED_VALUES, math.ceil(50 / min_support))
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            count(column(name)).alias("value_count"),
            _approx_top_k(name, math.ceil(2 / threshold), max_items_tracked).alias(
                "leaders"
            ),
        )
        for name in columns
    ]
    return (
        aggregate_per_column(df, column_stats)
        .select(
            "column_name",
            inline("leaders").alias("value_text", "estimate"),
            "value_count",
        )
        .where(
            isnotnull("value_text")
            & (col("estimate") >= threshold * col("value_count"))
        )
        .withColumnRenamed("estimate", "count_estimate")
    )


def _approx_top_k(column_name: str, k: int, max_items_tracked: int) -> Column:
    string_col = column(column_name).cast("string")
    return call_function("approx_top_k", string_col, lit(k), lit(max_items_tracked))
