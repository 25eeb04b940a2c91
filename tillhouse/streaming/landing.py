"""Ingest CSV exports and feed records into the bronze layer with exactly-once semantics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull
from pyspark.sql.streaming import StreamingQuery

from tillhouse.errors import LakeError
from tillhouse.functions.numbers import total
from tillhouse.lake.bronze import (
    select_accepted_lines,
    parse_and_materialize,
    select_rejected_lines,
)
from tillhouse.schemas import FEED
from tillhouse.session import run_concurrently, create_small_df
from tillhouse.sources.csv_files import export_name, read_lines
from tillhouse.sources.files import exists
from tillhouse.sources.partitioned import PartitionedTable
from tillhouse.sources.scratch import scratch_scope
from tillhouse.sources.tables import store
from tillhouse.streaming.watch import Watch


def ingest_csv_exports(
    spark: SparkSession, config: Watch, bronze_path: str, quarantine_path: str
) -> StreamingQuery:
    """Write incoming CSV lines to bronze or quarantine, tagged with their source file name.

    Files are read once. Each micro-batch overwrites its own partition in both tables, so replaying
    a batch after a restart creates no duplicates.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        session = batch_df.sparkSession
        partition_dir = f"delivery={batch_id}"
        with scratch_scope(session):
            parsed_df = parse_and_materialize(batch_df)
            run_concurrently(
                session,
                partial(
                    store,
                    select_accepted_lines(parsed_df, "file_name"),
                    f"{bronze_path}/{partition_dir}",
                ),
                partial(
                    store,
                    select_rejected_lines(parsed_df),
                    f"{quarantine_path}/{partition_dir}",
                ),
            )

    if exists(spark, f"{bronze_path}/delivery=0") and not exists(
        spark, config.checkpoint
    ):
        raise LakeError(
            f"A new checkpoint would overwrite what has landed in {bronze_path}"
        )
    lines = read_lines(config.reader(spark), config.folder)
    lines_with_file_name = lines.select(
        export_name(col("file_path")).alias("file_name"), "raw_text"
    )
    return config.for_each_delivery(lines_with_file_name, process_batch)


def summarize_ingested_files(
    spark: SparkSession, bronze_path: str, quarantine_path: str
) -> DataFrame:
    """Count accepted rows, rejected rows and accepted units per file from the stored tables."""

    def read_or_empty(path: str, schema: str) -> DataFrame:
        if not exists(spark, path):
            return create_small_df(spark, [], schema)
        return spark.read.schema(schema).parquet(path)

    accepted_df = read_or_empty(bronze_path, "file_name string, Quantity int")
    rejected_df = read_or_empty(quarantine_path, "file_name string, reason string")
    return (
        accepted_df.unionByName(rejected_df, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            count_if(isnull("reason")).alias("accepted_rows"),
            count("reason").alias("rejected_rows"),
            total("Quantity").alias("units"),
        )
    )


def get_feed_records_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of raw feed records, partitioned by weekly batch_no."""
    return PartitionedTable(spark, path, FEED, "batch_no", col("batch_no"))


def land_feed(spark: SparkSession, config: Watch, bronze_path: str) -> StreamingQuery:
    """Append each feed record to bronze exactly once, however late its duplicates arrive.

    Duplicates share the original's batch_no, so deduplication only reads the IDs in the weekly
    partitions that the micro-batch touches.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table = get_feed_records_table(batch_df.sparkSession, bronze_path)
        table.append_missing(
            deduplicate_delivery(batch_df), ["feed_id"], table.partitions_of(batch_df)
        )

    return config.for_each_delivery(config.feed(spark), process_batch)


def deduplicate_delivery(batch_df: DataFrame) -> DataFrame:
    """Deduplicate a micro-batch by feed_id. Duplicates are identical, so any one can be kept."""
    return batch_df.dropDuplicates(["feed_id"])
