"""Run the multi-step jobs on tables in a data directory, writing outputs to scratch storage."""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.lake.inputs import read_historical_star, compute_silver
from tillhouse.lake.marts import MARTS
from tillhouse.lake.star import STAR_BUILDERS
from tillhouse.plans.erasure import erase_inactive_customers
from tillhouse.plans.explore import explore
from tillhouse.plans.publish import export_marts, publish_marts
from tillhouse.plans.refresh import refresh_lake_with_audit
from tillhouse.sources.catalog import build_inventory, register_tables, scratch_database
from tillhouse.sources.scratch import materialize, new_scratch_path
from tillhouse.sources.tables import read_table, store, get_table_path

RETENTION_CUTOFF = datetime(2024, 1, 1, tzinfo=UTC)


def publish_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both marts to the catalog and return the rows of the customer spend segment view."""
    with scratch_database(spark) as database:
        return materialize(
            publish_marts(spark, _build_marts(spark, data_dir), database)
        )


def bi_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both marts as CSV and verify completeness by reading the files back."""
    return export_marts(
        spark, _build_marts(spark, data_dir), new_scratch_path(spark, "export")
    )


def catalog_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the star schema in a new database and list tables, columns, types and row counts."""
    paths = {name: get_table_path(data_dir, f"past_{name}") for name in STAR_BUILDERS}
    with scratch_database(spark) as database:
        register_tables(spark, database, paths)
        return build_inventory(spark, database)


def explore_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run exploratory analysis on the spreadsheet data and return one summary row per column."""
    return explore(
        read_table(spark, data_dir, "sheet_rows"), new_scratch_path(spark, "report")
    )


def _build_marts(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    required_cols = ["InvoiceNo", "InvoiceDate", "CustomerID", "Country", "TotalAmount"]
    silver_df = materialize(compute_silver(spark, data_dir).select(*required_cols))
    return {name: build(silver_df) for name, build in MARTS.items()}
