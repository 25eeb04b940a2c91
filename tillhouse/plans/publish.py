"""Publish the marts for BI tools as catalog tables or CSV exports."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_distinct, count_if, isnull

from tillhouse.errors import JobError
from tillhouse.functions.columns import checksum
from tillhouse.functions.invoices import (
    HIGH_VALUE_SPEND,
    MEDIUM_VALUE_SPEND,
    spend_segment_sql,
)
from tillhouse.functions.numbers import total
from tillhouse.schemas import AMOUNT_COLUMNS
from tillhouse.session import run_concurrently, create_small_df
from tillhouse.sources.catalog import (
    create_view,
    ensure_database,
    publish_tables,
    qualify_name,
)
from tillhouse.sources.csv_files import read_csv, write_csv

SEGMENT_VIEW = "customer_segments"


def publish_marts(
    spark: SparkSession,
    marts: Mapping[str, DataFrame],
    database: str,
    location: str | None = None,
    medium_spend: float = MEDIUM_VALUE_SPEND,
    high_spend: float = HIGH_VALUE_SPEND,
) -> DataFrame:
    """Save the marts as catalog tables, then create and return a persistent spend segment view."""
    ensure_database(spark, database, location)
    publish_tables(spark, database, marts)
    segment_sql = spend_segment_sql(
        "TotalSpend", float(medium_spend), float(high_spend)
    )
    customer_table = qualify_name(database, "customer_metrics")
    query = f"SELECT CustomerID, TotalSpend, {segment_sql} AS CustomerSegment FROM {customer_table}"
    create_view(spark, database, SEGMENT_VIEW, query)
    return spark.table(qualify_name(database, SEGMENT_VIEW))


def export_marts(
    spark: SparkSession, marts: Mapping[str, DataFrame], folder: str
) -> DataFrame:
    """Write each mart to a CSV directory and return control totals computed from the files.

    Raises `JobError` if the data read back does not exactly match the mart.
    """
    export_tasks = [
        partial(_export_mart, name, mart, f"{folder}/{name}")
        for name, mart in marts.items()
    ]
    return create_small_df(
        spark,
        run_concurrently(spark, *export_tasks),
        "export_name string, row_count long, countries long, null_countries long, "
        "total_amount double",
    )


def _export_mart(name: str, mart: DataFrame, path: str) -> tuple:
    write_observation = Observation()
    write_csv(mart.observe(write_observation, checksum(mart).alias("checksum")), path)
    metrics_df = read_csv(mart.sparkSession, path, mart.schema).agg(
        checksum(mart),
        count("*"),
        count_distinct("Country"),
        count_if(isnull("Country")),
        total(AMOUNT_COLUMNS[name]),
    )
    read_checksum, *control_totals = metrics_df.collect()[0]
    if read_checksum != write_observation.get["checksum"]:
        raise JobError(f"The files in {path} do not read back as {name}")
    return (name, *control_totals)
