"""As-of join: match each row to the most recent event with the same join key."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last, lit, struct

from tillhouse.operators.joins import Lookup, lookup_join


def asof_join(
    df: DataFrame, events: DataFrame, on: list[str], time_col: str, event_time_col: str
) -> DataFrame:
    """Join each row to the latest event with the same key at or before the row's timestamp.

    Ties go to the event with the greatest values in its remaining columns; unmatched rows get nulls.
    To avoid a range join, rows and events are unioned and aggregated to one entry per key and
    timestamp, then forward-filled. Work per key is bounded by its distinct timestamps, not its rows.
    """
    value_cols = [name for name in events.columns if name not in (*on, event_time_col)]
    valid_events = events.dropna(subset=[*on, event_time_col]).select(
        *on,
        col(event_time_col).alias(time_col),
        struct(event_time_col, *value_cols).alias("_event")
    )
    probe_keys = df.select(*on, time_col, lit(True).alias("_asked"))
    fill_window = (
        Window.partitionBy(*on)
        .orderBy(time_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matches = (
        valid_events.unionByName(probe_keys, allowMissingColumns=True)
        .groupBy(*on, time_col)
        .agg(F.max("_event").alias("_event"), F.max("_asked").alias("_asked"))
        .withColumn("_event", last("_event", ignorenulls=True).over(fill_window))
        .where("_asked")
        .select(*on, time_col, "_event.*")
    )
    return lookup_join(df, Lookup.of(matches), [*on, time_col])
