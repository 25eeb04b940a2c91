"""Configuration and helpers for streaming files from a landing directory."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tillhouse.schemas import FEED, to_ddl


@dataclass(frozen=True)
class Watch:
    """Landing directory and checkpoint location (on shared storage) for one streaming job.

    With an `interval` such as '5 minutes', the job runs until stopped. Without one, it processes
    all available files and terminates, which suits scheduled runs.
    """

    folder: str
    checkpoint: str
    files_per_batch: int | None = None
    interval: str | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a stream reader limited to `files_per_batch` new files per micro-batch, if set."""
        # By default, Spark ignores files more than a week older than the newest file it has seen.
        reader = spark.readStream.option("maxFileAge", "36500d")
        if self.files_per_batch is None:
            return reader
        return reader.option("maxFilesPerTrigger", self.files_per_batch)

    def feed(self, spark: SparkSession) -> DataFrame:
        """Return a stream of invoice feed records from the landing directory's Parquet files."""
        reader = (
            self.reader(spark).schema(to_ddl(FEED)).option("recursiveFileLookup", True)
        )
        return reader.parquet(self.folder)

    def for_each_delivery(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start a streaming query that passes each micro-batch and its ID to `process_batch`."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.option(
            "checkpointLocation", f"{self.checkpoint}/feed"
        )
        return writer.trigger(**trigger).foreachBatch(process_batch).start()


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and propagate its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()
