"""Exact summary statistics, histograms and box plot statistics, computed without sampling."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    isnotnull,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from tillhouse.functions.columns import column, stack
from tillhouse.functions.numbers import finite, is_positive_finite, total
from tillhouse.operators.joins import Lookup, lookup_join
from tillhouse.operators.quantiles import exact_quantiles
from tillhouse.profiling.numeric import QuantileSummary, NumericProfile
from tillhouse.session import create_small_df

# Distance from the quartiles to the outlier fences, in interquartile ranges (IQR).
IQR_MULTIPLIER = 1.5
# Margin added to each fence so that floating-point error does not produce false outliers.
FENCE_TOLERANCE = 1e-6


def describe(profile: NumericProfile) -> DataFrame:
    """Return count, mean, sample stddev, min, max and quartiles of each column's finite values."""
    moments = {
        row.column_name: row.asDict() for row in profile.moments(filled=False).collect()
    }
    metrics = [
        "mean_value",
        "std_value",
        "min_value",
        "q1",
        "median_value",
        "q3",
        "max_value",
    ]
    rows = []
    for name in profile.names:
        stats = (
            profile.landmarks[name]._asdict() | moments[name] if name in moments else {}
        )
        rows.append((name, stats.get("value_count", 0), *map(stats.get, metrics)))
    schema = [
        "column_name string",
        "value_count long",
        *(f"{name} double" for name in metrics),
    ]
    return create_small_df(profile.spark, rows, ", ".join(schema))


def auto_histograms(profile: NumericProfile) -> DataFrame:
    """Return the non-empty bins of each imputed column, choosing the bin count from its data."""
    bin_counts = {
        name: auto_bin_count(profile.row_count, summary)
        for name, summary in profile.landmarks.items()
    }
    return _aggregate_bins(_assign_bins(profile.values(filled=True), bin_counts))


def compute_fixed_histograms(profile: NumericProfile, bin_count: int) -> DataFrame:
    """Return `bin_count` equal-width bins for each imputed column, including empty bins."""
    bin_counts = dict.fromkeys(profile.landmarks, bin_count)
    last_bin = lit(bin_count).cast("bigint")
    all_bins_df = profile.landmark_frame().select(
        "*",
        explode(sequence(lit(1).cast("bigint"), last_bin)).alias("bin_no"),
        last_bin.alias("bin_total"),
    )
    binned_df = _assign_bins(profile.values(filled=True), bin_counts)
    return _aggregate_bins(binned_df.unionByName(all_bins_df, allowMissingColumns=True))


def auto_bin_count(row_count: int, summary: QuantileSummary) -> int:
    """Return the larger of the Sturges and Freedman-Diaconis bin counts, or 1 for constant data."""
    value_range = summary.max_value - summary.min_value
    if value_range == 0:
        return 1
    sturges = (row_count - 1).bit_length() + 1
    iqr = summary.filled_q3 - summary.filled_q1
    return (
        max(sturges, math.ceil(value_range * math.cbrt(row_count) / (2 * iqr)))
        if iqr > 0
        else sturges
    )


def boxplot_stats(profile: NumericProfile) -> DataFrame:
    """Return the quartiles, whiskers and outlier counts of each imputed column."""
    side = classify_outlier(col("value"), col("filled_q1"), col("filled_q3"))
    inlier_value = when(side.isNull(), col("value"))
    quartiles = [
        col("filled_q1").alias("q1"),
        "median_value",
        col("filled_q3").alias("q3"),
    ]
    return (
        profile.values(filled=True)
        .groupBy("column_name", *quartiles)
        .agg(
            F.min(inlier_value).alias("whisker_low"),
            F.max(inlier_value).alias("whisker_high"),
            total(when(side == "low", col("weight"))).alias("outliers_low"),
            total(when(side == "high", col("weight"))).alias("outliers_high"),
        )
    )


def find_outlier_rows(
    df: DataFrame, profile: NumericProfile, label_cols: list[str]
) -> DataFrame:
    """Return one row per outlier cell, with the `label_cols` of its input row."""
    imputed_cols = {
        name: coalesce(finite(column(name)), lit(summary.median_value))
        for name, summary in profile.landmarks.items()
    }
    unpivoted_df = df.select(
        *map(column, label_cols), stack(imputed_cols, "column_name", "_value", "double")
    )
    side = classify_outlier(col("_value"), col("filled_q1"), col("filled_q3"))
    return (
        unpivoted_df.join(broadcast(profile.landmark_frame()), "column_name")
        .where(side.isNotNull())
        .select(
            "column_name",
            *map(column, label_cols),
            col("_value").alias("outlier_value"),
            side.alias("side"),
        )
    )


def find_price_outliers(lines_df: DataFrame) -> DataFrame:
    """Return lines priced outside their product's IQR fences, such as data entry errors."""
    price = col("unitprice")
    priced_df = lines_df.where(isnotnull("stockcode") & is_positive_finite(price))
    priced_df = priced_df.select("invoiceno", "stockcode", "unitprice")
    quartiles_df = exact_quantiles(
        priced_df, ["stockcode"], "unitprice", {"q1": 0.25, "q3": 0.75}
    )
    return (
        lookup_join(priced_df, Lookup.of(quartiles_df), ["stockcode"], "inner")
        .withColumn("side", classify_outlier(price, col("q1"), col("q3")))
        .where(isnotnull("side"))
        .select("invoiceno", "stockcode", "unitprice", "q1", "q3", "side")
    )


def classify_outlier(value: Column, q1: Column, q3: Column) -> Column:
    """Return 'low' or 'high' for a value outside the IQR fences, and null otherwise."""
    margin = IQR_MULTIPLIER * (q3 - q1)
    lower_fence = q1 - margin - FENCE_TOLERANCE
    upper_fence = q3 + margin + FENCE_TOLERANCE
    return when(value < lower_fence, "low").when(value > upper_fence, "high")


def _assign_bins(values_df: DataFrame, bin_counts: Mapping[str, int]) -> DataFrame:
    bin_counts_df = create_small_df(
        values_df.sparkSession,
        [*bin_counts.items()],
        "column_name string, bin_total long",
    )
    bin_total = col("bin_total")
    min_value = col("min_value")
    position = try_divide(
        bin_total * (col("value") - min_value), col("max_value") - min_value
    )
    bin_no = least(floor(coalesce(position, lit(0))) + 1, bin_total)
    return values_df.join(broadcast(bin_counts_df), "column_name").withColumn(
        "bin_no", bin_no
    )


def _aggregate_bins(binned_df: DataFrame) -> DataFrame:
    def compute_bin_edge(edge_index: Column) -> Column:
        value_range = col("max_value") - col("min_value")
        return col("min_value") + edge_index * value_range / col("bin_total")

    return (
        binned_df.groupBy(
            "column_name", "bin_no", "bin_total", "min_value", "max_value"
        )
        .agg(total("weight").alias("row_count"))
        .select(
            "column_name",
            "bin_no",
            "bin_total",
            compute_bin_edge(col("bin_no") - 1).alias("bin_low"),
            compute_bin_edge(col("bin_no")).alias("bin_high"),
            "row_count",
        )
    )
