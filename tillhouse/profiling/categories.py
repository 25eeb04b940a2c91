"""Value frequencies for string columns. Strings are compared exactly, and nulls are excluded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, broadcast, col, count, desc, isnotnull, struct

from tillhouse.functions.columns import column, stack, string_columns
from tillhouse.operators.ranking import top_n_per_group


def count_text_values(frame: DataFrame) -> DataFrame:
    """Return column_name, value_text and row_count for all string columns in one pass."""
    string_cols = {name: column(name) for name in string_columns(frame)}
    return (
        frame.select(stack(string_cols, "column_name", "value_text", "string"))
        .where(isnotnull("value_text"))
        .groupBy("column_name", "value_text")
        .agg(count("*").alias("row_count"))
    )


def value_counts(frame: DataFrame) -> DataFrame:
    """Return the full frequency table, with each value's share of its column's non-null rows."""
    counts_df = count_text_values(frame)
    column_totals_df = counts_df.groupBy("column_name").agg(
        F.sum("row_count").alias("known")
    )
    return counts_df.join(broadcast(column_totals_df), "column_name").select(
        *counts_df.columns, (col("row_count") / col("known")).alias("share")
    )


def top_values(frame: DataFrame, n: int = 10) -> DataFrame:
    """Rank each string column's `n` most frequent values, breaking ties by smallest value."""
    order_by = [desc("row_count"), asc("value_text")]
    top_n_df = top_n_per_group(count_text_values(frame), ["column_name"], order_by, n)
    return top_n_df.select("column_name", "rank_no", "value_text", "row_count")


def get_modes(counts_df: DataFrame) -> dict[str, str]:
    """Return each column's mode from a frequency table, breaking ties by smallest value."""
    mode_expr = F.min(struct(-col("row_count"), "value_text"))["value_text"]
    return dict(map(tuple, counts_df.groupBy("column_name").agg(mode_expr).collect()))
