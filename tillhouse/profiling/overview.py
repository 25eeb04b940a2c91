"""Table-level profiling: shape, missing values and duplicates. NaN counts as missing."""

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    isnotnull,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from tillhouse.functions.columns import (
    family,
    column_with_nan_as_null,
    stack,
    type_name,
)
from tillhouse.functions.numbers import total
from tillhouse.session import create_small_df, union_all


def dataset_overview(frame: DataFrame) -> DataFrame:
    """Return each column's position, type, type family and missing count, plus the table shape."""
    column_stats = [
        struct(
            lit(field.name).alias("column_name"),
            lit(ordinal).alias("ordinal"),
            lit(type_name(field)).alias("data_type"),
            lit(family(field)).alias("family"),
            count("*").alias("row_count"),
            lit(len(frame.columns)).alias("column_count"),
            count_if(column_with_nan_as_null(field).isNull()).alias("missing_count"),
        )
        for ordinal, field in enumerate(frame.schema, 1)
    ]
    return aggregate_per_column(frame, column_stats)


def count_missing_patterns(frame: DataFrame) -> DataFrame:
    """Count rows per combination of missing columns. Co-occurring nulls suggest a common cause."""
    missing_names = [
        when(column_with_nan_as_null(field).isNull(), field.name)
        for field in frame.schema
    ]
    missing_count = sum(
        name_expr.isNotNull().cast("int") for name_expr in missing_names
    )
    return frame.groupBy(
        concat_ws(",", *missing_names).alias("missing_columns"),
        missing_count.alias("missing_count"),
    ).agg(count("*").alias("row_count"))


def duplicate_rows(frame: DataFrame) -> DataFrame:
    """Return one row with counts of total, distinct and duplicate rows, and of duplicate groups."""
    group_cols = [
        column_with_nan_as_null(field).alias(f"value_{i}")
        for i, field in enumerate(frame.schema)
    ]
    group_size = col("count")
    return (
        frame.groupBy(*group_cols)
        .count()
        .agg(
            total(group_size).alias("row_count"),
            count("*").alias("distinct_rows"),
            total(group_size - 1).alias("duplicate_rows"),
            count_if(group_size > 1).alias("repeated_groups"),
        )
    )


def duplicates_by_column(frame: DataFrame) -> DataFrame:
    """Return the exact distinct count and duplicate count of each column.

    Missing values are excluded from the distinct count, but each after the first is a duplicate.
    Columns of the same type are counted together, so each is read once regardless of table width.
    """
    columns_by_type = defaultdict(dict)
    for field in frame.schema:
        columns_by_type[field.dataType.simpleString()][field.name] = (
            column_with_nan_as_null(field)
        )
    count_dfs = [
        frame.select(stack(columns, "column_name", "value", data_type))
        .groupBy("column_name", "value")
        .agg(isnotnull("value").alias("known"), (count("*") - 1).alias("repeats"))
        .drop("value")
        for data_type, columns in columns_by_type.items()
    ]
    zero_counts_df = create_small_df(
        frame.sparkSession,
        [(name, False, 0) for name in frame.columns],
        "column_name string, known boolean, repeats long",
    )
    return (
        union_all([zero_counts_df, *count_dfs])
        .groupBy("column_name")
        .agg(
            count_if("known").alias("distinct_count"),
            F.sum("repeats").alias("duplicate_count"),
        )
    )


def duplicates_from_counts(
    overview_df: DataFrame, distinct_values_df: DataFrame
) -> DataFrame:
    """Derive `duplicates_by_column` from an overview and one row per column and distinct value."""
    distinct_count = zeroifnull("count")
    duplicate_count = col("row_count") - distinct_count - least("missing_count", lit(1))
    return overview_df.join(
        distinct_values_df.groupBy("column_name").count(), "column_name", "left"
    ).select(
        "column_name",
        distinct_count.alias("distinct_count"),
        duplicate_count.alias("duplicate_count"),
    )


def aggregate_per_column(frame: DataFrame, column_stats: list[Column]) -> DataFrame:
    """Compute one struct of aggregates per column in a single pass and explode them into rows."""
    return frame.agg(array(*column_stats).alias("findings")).select(inline("findings"))
