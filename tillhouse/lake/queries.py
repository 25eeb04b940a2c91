"""Build the silver and gold tables in scratch space from a data folder's `invoice_lines`."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.lake.inputs import compute_silver
from tillhouse.lake.storage import store_gold_table, store_silver
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.tables import read_table


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver: deduplicated valid sales with required keys, default values and line totals."""
    bronze = read_table(spark, data_dir, "invoice_lines")
    return store_silver(bronze, f"{new_scratch_path(spark, 'lake')}/silver")


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension: one row per customer and country."""
    return _build_gold_table(spark, data_dir, "dim_customer")


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension: one row per stock code, description and price."""
    return _build_gold_table(spark, data_dir, "dim_product")


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension: calendar attributes for every date with a sale."""
    return _build_gold_table(spark, data_dir, "dim_date")


def dim_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the invoice dimension, with returns flagged."""
    return _build_gold_table(spark, data_dir, "dim_invoice")


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact table: dated silver rows with foreign keys to the four dimensions."""
    return _build_gold_table(spark, data_dir, "fact_sales")


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales mart: order count, revenue and average order value per country and month."""
    return _build_gold_table(spark, data_dir, "sales_summary")


def customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer mart: order count, spend, average order value and last purchase."""
    return _build_gold_table(spark, data_dir, "customer_metrics")


def _build_gold_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    stored_df = store_gold_table(
        compute_silver(spark, data_dir), new_scratch_path(spark, "gold"), name
    )
    return stored_df.drop("created_date")
