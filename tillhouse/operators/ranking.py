"""Per-group and global ranking without shuffling an entire group to a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from tillhouse.operators.joins import SALT_COLUMN, HotKeys
from tillhouse.sources.scratch import materialize

SortOrder = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame, group_cols: list[str], order_by: SortOrder, n: int
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_no`.

    Spark pushes the rank filter down as a limit before the shuffle (for `n` up to 1000), so each
    map task emits only its local top `n` rows of a skewed group.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank_no", rank).where(col("rank_no") <= n)


def first_per_group(
    df: DataFrame, group_cols: list[str], order_by: SortOrder
) -> DataFrame:
    """Return the first row of each group. Map tasks emit one row per group regardless of skew."""
    return top_n_per_group(df, group_cols, order_by, 1).drop("rank_no")


def flag_first_per_group(
    df: DataFrame, group_cols: list[str], order_by: SortOrder, flag_col: str
) -> DataFrame:
    """Return all rows, with `flag_col` true only for the first row of each group by `order_by`.

    The full data is shuffled once. Skewed groups are ranked in two stages: within each salt
    bucket, then across only the first rows of those buckets.
    """

    def add_flag(input_df: DataFrame, *salt_cols: str) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*group_cols, *salt_cols).orderBy(*order_by)
        )
        return input_df.withColumn(flag_col, rank == 1)

    hot_keys = HotKeys.of(df, group_cols)
    if not hot_keys:
        return add_flag(df)
    salted_df = materialize(add_flag(hot_keys.spread(df), SALT_COLUMN))
    is_candidate = col(flag_col) & (col(SALT_COLUMN) > 0)
    return (
        salted_df.where(~is_candidate)
        .union(add_flag(salted_df.where(is_candidate)))
        .drop(SALT_COLUMN)
    )


def mode_per_group(df: DataFrame, group_cols: list[str], value_col: str) -> DataFrame:
    """Return each group's most frequent non-null value, breaking ties by smallest value."""
    counts_df = (
        df.where(col(value_col).isNotNull()).groupBy(*group_cols, value_col).count()
    )
    return first_per_group(counts_df, group_cols, [desc("count"), value_col]).drop(
        "count"
    )


def add_running_totals(
    df: DataFrame,
    order_by: SortOrder,
    measures: Mapping[str, Column],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add each measure's running total as `<name>` and its overall total as `<name>_total`.

    Totals are computed globally or per group, and `order_by` must have no ties. A constant measure
    of 1 produces ranks. The data is range partitioned into task-sized slices, each summed by its
    own task and offset by the totals of preceding slices. The offsets table has one row per slice.
    """
    # Range boundaries are sampled and vary between runs, so materialize the partitions before use.
    partitioned_df = df.repartitionByRange(*group_cols, *order_by).withColumn(
        "_slice", spark_partition_id()
    )
    # Structs compare null fields as equal, which makes the join null-safe on the group columns.
    slices_df = materialize(partitioned_df).withColumn(
        "_run", struct(lit(0).alias("_all"), *group_cols, "_slice")
    )

    group_window = Window.partitionBy(col("_run").dropFields("_slice"))
    preceding_window = group_window.orderBy("_run._slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    slice_totals_df = slices_df.groupBy("_run").agg(
        *[F.sum(expr).alias(name) for name, expr in measures.items()]
    )
    offsets_df = slice_totals_df.select(
        "_run",
        *[
            zeroifnull(F.sum(name).over(preceding_window)).alias(f"_{name}_before")
            for name in measures
        ],
        *[F.sum(name).over(group_window).alias(f"{name}_total") for name in measures],
    )

    running_window = (
        Window.partitionBy("_run")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_cols = [
        (col(f"_{name}_before") + F.sum(expr).over(running_window)).alias(name)
        for name, expr in measures.items()
    ]
    total_cols = [f"{name}_total" for name in measures]
    return slices_df.join(offsets_df, "_run").select(
        *df.columns, *running_cols, *total_cols
    )
