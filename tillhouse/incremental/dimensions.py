"""Incremental merges from silver into dimension tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
)

from tillhouse.lake.star import dim_product, resolve_load_time, with_created_date
from tillhouse.lake.storage import customer_bucketed_table
from tillhouse.schemas import DIM_CUSTOMER
from tillhouse.sources.files import exists
from tillhouse.sources.partitioned import PartitionedTable
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import append, read_parquet


def append_new_rows(
    df: DataFrame, path: str, loaded_at: datetime | None = None
) -> None:
    """Idempotently append the distinct rows that are not already in a dimension table."""
    spark = df.sparkSession
    if exists(spark, path):
        df = df.subtract(spark.read.schema(df.schema).parquet(path))
    append(with_created_date(df, loaded_at), path)


def merge_products(
    silver_df: DataFrame, path: str, loaded_at: datetime | None = None
) -> DataFrame:
    """Append new product versions from silver to the dimension without modifying existing files.

    Returns every version as 'inserted', 'matched' or 'kept', with its created_date.
    """
    target_df = read_parquet(silver_df.sparkSession, path).withColumn(
        "is_stored", lit(True)
    )
    source_df = dim_product(silver_df)
    status = when(isnull("is_stored"), "inserted").when(col("is_seen"), "matched")
    merged_df = materialize(
        target_df.join(
            source_df.withColumn("is_seen", lit(True)), source_df.columns, "full"
        ).select(
            *source_df.columns,
            status.otherwise("kept").alias("merge_status"),
            coalesce("created_date", lit(resolve_load_time(loaded_at))).alias(
                "created_date"
            ),
        )
    )
    append(
        merged_df.where(col("merge_status") == "inserted").drop("merge_status"), path
    )
    return merged_df


def current_customers(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the current customer dimension, with one row per customer to prevent join fan-out."""
    return customer_bucketed_table(spark, path, DIM_CUSTOMER)


def store_current_customers(dim_customer_df: DataFrame, path: str) -> None:
    """Initialize the current customer dimension, deduplicating by customer with min(Country)."""
    deduplicated_df = dim_customer_df.groupBy("CustomerID").agg(F.min("Country"))
    current_customers(deduplicated_df.sparkSession, path).create(
        deduplicated_df.toDF("CustomerID", "Country")
    )


def upsert_customers(silver_df: DataFrame, path: str) -> DataFrame:
    """Upsert customers into the dimension with their latest non-null country by invoice date.

    Returns every customer as 'inserted', 'updated' or 'unchanged', with their previous_country.
    """
    table = current_customers(silver_df.sparkSession, path)
    table.recover()
    has_date_and_country = isnotnull("InvoiceDate") & isnotnull("Country")
    recency_key = when(
        has_date_and_country, struct(-unix_micros("InvoiceDate"), "Country")
    )
    latest_df = silver_df.groupBy("CustomerID").agg(
        F.min(recency_key)["Country"].alias("latest")
    )
    target_df = table.rows().withColumnRenamed("Country", "previous_country")
    target_df = target_df.withColumn("is_stored", lit(True))

    country = coalesce("latest", "previous_country")
    status = (
        when(isnull("is_stored"), "inserted")
        .when(country.eqNullSafe(col("previous_country")), "unchanged")
        .otherwise("updated")
    )
    merged_df = materialize(
        target_df.join(latest_df, "CustomerID", "full").select(
            "CustomerID",
            country.alias("Country"),
            "previous_country",
            status.alias("merge_status"),
        )
    )
    changed_df = merged_df.where(col("merge_status") != "unchanged")
    table.replace_keys(
        changed_df.select("CustomerID"), changed_df, table.partitions_of(changed_df)
    )
    return merged_df
