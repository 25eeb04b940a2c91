"""Incrementally update the silver and gold layers from the feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.incremental.gold import merge_into_lake
from tillhouse.incremental.silver import merge_feed
from tillhouse.streaming.watch import Watch


def stream_feed_to_layers(
    spark: SparkSession,
    config: Watch,
    silver_path: str,
    gold_path: str | None = None,
    gold_tables: Sequence[str] = ("sales_summary", "customer_metrics"),
) -> StreamingQuery:
    """Merge each micro-batch into silver, then update `gold_tables` if `gold_path` is set."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        if gold_path:
            merge_into_lake(batch_df, silver_path, gold_path, gold_tables)
        else:
            merge_feed(batch_df, silver_path)

    return config.for_each_delivery(config.feed(spark), process_batch)
