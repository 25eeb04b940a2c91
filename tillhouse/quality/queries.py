"""Data quality queries over the tables in a data directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.lake.bronze import parse_lines, select_rejected_lines
from tillhouse.lake.inputs import read_historical_star
from tillhouse.lake.marts import MARTS
from tillhouse.lake.star import STAR_BUILDERS
from tillhouse.lake.storage import read_layers, store_gold, store_silver
from tillhouse.quality import audits, columns, exports, keys, reconcile, repair, star
from tillhouse.schemas import BRONZE
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.tables import read_table, store


def schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver and all gold tables, then validate each column against its declared type."""
    lake_path = new_scratch_path(spark, "lake")
    silver = store_silver(
        read_table(spark, data_dir, "invoice_lines"), f"{lake_path}/silver"
    )
    store_gold(silver, f"{lake_path}/gold", [*STAR_BUILDERS, *MARTS])
    return columns.check_columns(
        spark, read_layers(spark, f"{lake_path}/silver", f"{lake_path}/gold")
    )


def star_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the historical star schema to gold, then validate its columns, types and keys."""
    gold_path = new_scratch_path(spark, "gold")
    tables = read_historical_star(spark, data_dir)
    run_concurrently(
        spark, *[partial(store, tables[name], f"{gold_path}/{name}") for name in tables]
    )
    return star.verify_star(spark, gold_path).report


def csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed CSV lines with their location and reason, for correction upstream."""
    rejected_df = select_rejected_lines(
        parse_lines(read_table(spark, data_dir, "invoice_csv"))
    )
    return store(rejected_df, f"{new_scratch_path(spark, 'lake')}/quarantine")


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the column types inferred per export file with those inferred across all files."""
    return exports.infer_column_types(read_table(spark, data_dir, "invoice_csv"))


def csv_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each export file's header is as expected, absent, reordered or different."""
    return exports.audit_headers(read_table(spark, data_dir, "invoice_csv"))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bronze rows that each cleaning rule excludes from the sales fact table."""
    bronze = read_table(spark, data_dir, "invoice_lines")
    return audits.audit_cleaning(bronze, f"{new_scratch_path(spark, 'lake')}/rejects")


def duplicate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate line keys and conflicting columns to show what deduplication would drop."""
    return audits.find_duplicate_key_conflicts(
        read_table(spark, data_dir, "invoice_lines")
    )


def monthly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile bronze by month to detect drift in guest sales, duplicates, returns and prices."""
    return audits.profile_by_month(read_table(spark, data_dir, "invoice_lines"))


def referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys in the fact table and unreferenced dimension keys."""
    return keys.check_referential_integrity(read_historical_star(spark, data_dir))


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate customer, product and fact keys that would violate primary key constraints."""
    table_names = ["dim_customer", "dim_product", "fact_sales"]
    return keys.check_key_uniqueness(read_historical_star(spark, data_dir, table_names))


def star_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the historical star schema with unique keys and no orphans, and report the changes."""
    return repair.repair_star(
        read_historical_star(spark, data_dir), new_scratch_path(spark, "gold")
    )


def lake_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver, the fact table and the sales mart, then reconcile their monthly totals."""
    lake_path = new_scratch_path(spark, "lake")
    silver = store_silver(
        read_table(spark, data_dir, "invoice_lines"), f"{lake_path}/silver"
    )
    gold = store_gold(silver, f"{lake_path}/gold", ["fact_sales", "sales_summary"])
    return reconcile.reconcile_layers(silver, gold["fact_sales"], gold["sales_summary"])
