"""Incremental jobs on a data directory. Each stages a table in scratch space, then updates it."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.incremental import dimensions, surrogates
from tillhouse.incremental.fact import refresh_fact
from tillhouse.incremental.gold import refresh_gold
from tillhouse.lake.inputs import compute_silver
from tillhouse.lake.star import fact_sales, with_created_date
from tillhouse.lake.storage import (
    CUSTOMER_ORDERS,
    monthly_fact,
    monthly_silver,
    read_stored,
    store_gold,
    store_silver,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize, new_scratch_path
from tillhouse.sources.tables import read_table, store

# Timestamp of the nightly load that follows the export of the data directory's line items.
YEAR_END_LOAD = datetime(2025, 1, 2, 2, 0, tzinfo=UTC)


def fact_month_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply feed corrections to the sales fact and report monthly row counts before and after."""
    path = f"{new_scratch_path(spark, 'gold')}/fact_sales"
    monthly_fact(spark, path).create(
        with_created_date(fact_sales(compute_silver(spark, data_dir)))
    )
    return refresh_fact(read_table(spark, data_dir, "invoice_feed"), path)


def dim_product_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the current years' product versions into the historical product dimension."""
    path = f"{new_scratch_path(spark, 'gold')}/dim_product"
    store(read_table(spark, data_dir, "past_dim_product"), path)
    return dimensions.merge_products(
        compute_silver(spark, data_dir), path, YEAR_END_LOAD
    )


def dim_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the current years' data and return one row per customer with their latest country."""
    path = f"{new_scratch_path(spark, 'gold')}/current_customers"
    dimensions.store_current_customers(
        read_table(spark, data_dir, "past_dim_customer"), path
    )
    return dimensions.upsert_customers(compute_silver(spark, data_dir), path)


def star_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join current sales to customer and product versions on surrogate keys seeded from history."""
    gold_path = new_scratch_path(spark, "gold")
    seed_tasks = [
        partial(dimension.add, read_table(spark, data_dir, f"past_{dimension.name}"))
        for dimension in surrogates.get_keyed_dimensions(spark, gold_path)
    ]
    silver_df, *_ = run_concurrently(
        spark, partial(materialize, compute_silver(spark, data_dir)), *seed_tasks
    )
    surrogates.load_keyed_star(silver_df, gold_path)
    return surrogates.read_denormalized_sales(spark, gold_path)
