"""Distribution drift between the numeric columns of a baseline table and a current table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnotnull,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from tillhouse.functions.columns import column, stack
from tillhouse.functions.numbers import finite
from tillhouse.operators.ranking import add_running_totals


def compute_distribution_drift(
    baseline_df: DataFrame, current_df: DataFrame, columns: list[str]
) -> DataFrame:
    """Compute the exact two-sample Kolmogorov-Smirnov statistic of each column's finite values.

    `statistic` is the maximum distance between the two empirical CDFs, from 0 for identical
    distributions to 1 for non-overlapping ones. `at_value` is the smallest value at which that
    maximum occurs. Both are null if either table has no values.
    """
    unpivot_expr = stack(
        {name: finite(column(name)) for name in columns},
        "column_name",
        "value",
        "double",
    )
    is_new = col("is_new")
    counts_df = (
        baseline_df.select(unpivot_expr, lit(False).alias("is_new"))
        .unionByName(current_df.select(unpivot_expr, lit(True).alias("is_new")))
        .where(isnotnull("value"))
        .groupBy("column_name", "value")
        .agg(count_if(~is_new).alias("old_rows"), count_if(is_new).alias("new_rows"))
    )
    count_cols = {"old": col("old_rows"), "new": col("new_rows")}
    cdf_distance = F.abs(
        try_divide("old", "old_total") - try_divide("new", "new_total")
    )
    sort_key = when(cdf_distance.isNotNull(), struct(cdf_distance, -col("value")))
    return (
        add_running_totals(counts_df, ["value"], count_cols, ["column_name"])
        .groupBy("column_name")
        .agg(
            F.max("old_total").alias("count_before"),
            F.max("new_total").alias("count_after"),
            F.max(cdf_distance).alias("statistic"),
            max_by("value", sort_key).alias("at_value"),
        )
    )
