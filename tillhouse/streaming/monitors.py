"""Streaming monitors for the invoice feed: hourly sales and data quality by arrival date.

Each monitor maintains a narrow state table of processed records, partitioned by week. Duplicates of
a record land in the same partition, so a micro-batch only reads and recomputes the affected weeks.
"""

from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, trunc, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.numbers import is_positive, is_positive_finite, total
from tillhouse.functions.times import (
    date_id,
    to_calendar_date,
    hour_start,
    invoice_time,
)
from tillhouse.lake.silver import has_required_keys
from tillhouse.session import run_concurrently
from tillhouse.sources.partitioned import PartitionedTable
from tillhouse.streaming.landing import get_feed_records_table, deduplicate_delivery
from tillhouse.streaming.watch import Watch

LATENESS_THRESHOLD = timedelta(hours=24)

_HOURLY_KEY_SCHEMA = {"hour_start": "timestamp", "country": "string"}
_SALE_SCHEMA = {
    "batch_no": "int",
    "feed_id": "bigint",
    **_HOURLY_KEY_SCHEMA,
    "quantity": "int",
    "unitprice": "double",
}
_HOURLY_METRICS_SCHEMA = {
    "record_count": "bigint",
    "units": "bigint",
    "revenue": "double",
    "late_records": "bigint",
}
_QUALITY_CHECK_COLUMNS = [
    "null_keys",
    "null_descriptions",
    "bad_quantities",
    "bad_prices",
    "bad_dates",
]
_ARRIVAL_SCHEMA = {
    "batch_id": "bigint",
    "feed_id": "bigint",
    "received_day": "date",
    "copies": "bigint",
    **dict.fromkeys(_QUALITY_CHECK_COLUMNS, "boolean"),
}
_DAILY_QUALITY_SCHEMA = {
    "received_day": "date",
    **dict.fromkeys(["deliveries", "record_count", *_QUALITY_CHECK_COLUMNS], "bigint"),
}


def monitor_hourly_sales(
    spark: SparkSession, config: Watch, hourly_path: str, late_path: str
) -> StreamingQuery:
    """Start a stream that updates hourly sales and writes late records to a separate table.

    A record is late if it was received more than 24 hours after its invoice time. Both timestamps
    come from the record, so lateness does not depend on processing time.
    """
    sold_at = col("sold_at")
    is_sale = (
        sold_at.isNotNull()
        & (col("quantity") > 0)
        & is_positive_finite(col("unitprice"))
    )
    delay_micros = unix_micros("received_at") - unix_micros(sold_at)
    is_late = delay_micros > LATENESS_THRESHOLD // timedelta(microseconds=1)
    feed_df = config.feed(spark).withColumn("sold_at", invoice_time(col("invoicedate")))

    def process_batch(sales_df: DataFrame, _batch_id: int) -> None:
        session = sales_df.sparkSession
        late_table = get_feed_records_table(session, late_path)
        on_time_table = replace(
            late_table, path=f"{config.checkpoint}/timely_sales", columns=_SALE_SCHEMA
        )
        partitions = late_table.partitions_of(sales_df)
        on_time_df = sales_df.where(~is_late).withColumn(
            "hour_start", hour_start(sold_at)
        )
        run_concurrently(
            session,
            partial(
                late_table.append_missing,
                deduplicate_delivery(sales_df.where(is_late)),
                ["feed_id"],
                partitions,
            ),
            partial(
                on_time_table.append_missing,
                on_time_df.select(*_SALE_SCHEMA).distinct(),
                ["feed_id"],
                partitions,
            ),
        )
        hourly_df = _aggregate_hourly_sales(
            on_time_table.read(partitions), late_table.read(partitions)
        )
        _get_hourly_sales_table(session, hourly_path).overwrite(hourly_df, partitions)

    return config.for_each_delivery(feed_df.where(is_sale), process_batch)


def hourly_sales(spark: SparkSession, hourly_path: str) -> DataFrame:
    """Return on-time sales metrics and the late record count by invoice hour and country."""
    sums = [F.sum(name).alias(name) for name in _HOURLY_METRICS_SCHEMA]
    return (
        _get_hourly_sales_table(spark, hourly_path)
        .rows()
        .groupBy(*_HOURLY_KEY_SCHEMA)
        .agg(*sums)
    )


def monitor_quality(
    spark: SparkSession, config: Watch, quality_path: str
) -> StreamingQuery:
    """Start a stream that updates quality metrics by arrival date, counting failures once per record."""
    checks = [
        check.alias(name)
        for name, check in zip(
            _QUALITY_CHECK_COLUMNS, _build_quality_checks(), strict=True
        )
    ]
    received_day = to_calendar_date("received_at").alias("received_day")
    checked_df = config.feed(spark).select("feed_id", received_day, *checks)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        quality_table = _get_daily_quality_table(batch_df.sparkSession, quality_path)
        arrivals_table = replace(
            quality_table, path=f"{config.checkpoint}/arrivals", columns=_ARRIVAL_SCHEMA
        )
        partitions = arrivals_table.partitions_of(batch_df)
        arrivals_df = batch_df.groupBy(*batch_df.columns).agg(
            count("*").alias("copies"), lit(batch_id).cast("bigint").alias("batch_id")
        )
        # Key on (batch_id, feed_id) so redelivered records count as deliveries but batch replays do not.
        arrivals_table.append_missing(arrivals_df, ["batch_id", "feed_id"], partitions)
        quality_table.overwrite(
            _aggregate_daily_quality(arrivals_table.read(partitions)), partitions
        )

    return config.for_each_delivery(checked_df, process_batch)


def read_daily_quality(spark: SparkSession, quality_path: str) -> DataFrame:
    """Return counts of deliveries, distinct records and quality check failures by arrival date."""
    return _get_daily_quality_table(spark, quality_path).rows()


def _get_hourly_sales_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of partial hourly sales aggregates, partitioned by weekly `batch_no`."""
    schema = {"batch_no": "int", **_HOURLY_KEY_SCHEMA, **_HOURLY_METRICS_SCHEMA}
    return PartitionedTable(spark, path, schema, "batch_no", col("batch_no"))


def _aggregate_hourly_sales(on_time_df: DataFrame, late_df: DataFrame) -> DataFrame:
    hour = hour_start(invoice_time(col("invoicedate"))).alias("hour_start")
    late_flags_df = late_df.select(
        "batch_no", hour, "country", lit(True).alias("is_late")
    )
    return (
        on_time_df.unionByName(late_flags_df, allowMissingColumns=True)
        .groupBy("batch_no", *_HOURLY_KEY_SCHEMA)
        .agg(
            count("feed_id").alias("record_count"),
            total("quantity").alias("units"),
            total(col("quantity") * col("unitprice")).alias("revenue"),
            count("is_late").alias("late_records"),
        )
    )


def _get_daily_quality_table(spark: SparkSession, path: str) -> PartitionedTable:
    week_id = date_id(trunc("received_day", "week"))
    return PartitionedTable(spark, path, _DAILY_QUALITY_SCHEMA, "week_id", week_id)


def _build_quality_checks() -> list[Column]:
    return [
        ~has_required_keys(),
        isnull("description"),
        ~is_positive(col("quantity")),
        ~is_positive(col("unitprice")),
        isnull(invoice_time(col("invoicedate"))),
    ]


def _aggregate_daily_quality(arrivals_df: DataFrame) -> DataFrame:
    return (
        arrivals_df.groupBy("received_day", "feed_id", *_QUALITY_CHECK_COLUMNS)
        .agg(F.sum("copies").alias("copies"))
        .groupBy("received_day")
        .agg(
            F.sum("copies").alias("deliveries"),
            count("*").alias("record_count"),
            *[count_if(name).alias(name) for name in _QUALITY_CHECK_COLUMNS],
        )
    )
