"""Build SCD Type 2 validity periods from daily observations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, lead, row_number, struct


def build_validity_periods(
    daily_df: DataFrame, key: str, date_col: str, value_col: str
) -> DataFrame:
    """Collapse each key's consecutive observations of the same value into one validity period.

    Returns the key, version_no, the value, valid_from and valid_to. `daily_df` has one row per key
    and observed day, so window size is bounded by the date range. Missing days do not end a
    period. Each period ends when the next begins, and the latest has a null valid_to.
    """
    window = Window.partitionBy(key).orderBy(date_col)
    is_unchanged = lag(struct(value_col)).over(window).eqNullSafe(struct(value_col))
    return (
        daily_df.withColumn("_continues", is_unchanged)
        .where(~col("_continues"))
        .select(
            key,
            row_number().over(window).alias("version_no"),
            value_col,
            col(date_col).alias("valid_from"),
            lead(date_col).over(window).alias("valid_to"),
        )
    )
