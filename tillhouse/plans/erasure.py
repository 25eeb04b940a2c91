"""Enforce the retention period by erasing inactive customers' IDs from every layer."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    when,
)

from tillhouse.errors import SPARK_ERRORS, LakeError
from tillhouse.functions.times import invoice_time
from tillhouse.incremental.silver import ChangeLog
from tillhouse.lake.star import resolve_load_time
from tillhouse.lake.storage import SUMMARIES, read_stored, store_gold
from tillhouse.operators.joins import Lookup, lookup_join
from tillhouse.plans.lake import Lake, build_layers
from tillhouse.schemas import STORED_TABLES
from tillhouse.session import run_concurrently, create_small_df, union_all
from tillhouse.sources.files import exists
from tillhouse.sources.rewrites import StagedRewrite, get_partition_columns
from tillhouse.sources.scratch import scratch_scope
from tillhouse.sources.tables import store

_CUSTOMER_ID_COLUMNS = {"customerid", "customer_id"}


def erase_inactive_customers(
    spark: SparkSession, lake: Lake, cutoff: datetime
) -> DataFrame:
    """Nullify IDs of customers last seen in bronze before the cutoff, then rebuild the lake.

    Customers with no timestamps are retained. Only retained IDs are written to intermediate files.
    Rerun the job if it is interrupted. A lake with merged feed records is rejected, since those
    are not in bronze and would be lost. Returns per-table row and customer counts before and after.
    """
    if not ChangeLog(spark, lake.silver).versions.rows().isEmpty():
        raise LakeError(
            "Silver holds feed records; add them to bronze and rebuild before erasing"
        )
    rewrite = StagedRewrite(spark, lake.bronze)
    rewrite.recover()
    gold_paths = {name: f"{lake.gold}/{name}" for name in STORED_TABLES}
    paths = {"bronze": lake.bronze, **gold_paths, "silver": lake.silver}
    counts_before = _count_rows_and_customers(spark, paths)

    bronze_df = spark.read.parquet(lake.bronze)
    if not _flag_expired_customers(bronze_df, cutoff).where("expired").isEmpty():
        partition_cols = get_partition_columns(spark, lake.bronze)
        with scratch_scope(spark):
            store(
                _nullify_expired_ids(bronze_df, cutoff), rewrite.aside, partition_cols
            )
        rewrite.commit()
    tables = build_layers(spark, lake, with_marts=True)
    extra_summaries = [
        name
        for name in SUMMARIES.keys() - tables
        if exists(spark, f"{lake.gold}/{name}")
    ]
    tables |= store_gold(tables["silver"], lake.gold, extra_summaries, partitioned=True)

    _verify_erasure({"bronze": spark.read.parquet(lake.bronze), **tables}, cutoff)
    report_rows = [
        (name, rows_before, rows_after, customers_before, customers_after)
        for name, (rows_before, customers_before), (rows_after, customers_after) in zip(
            paths, counts_before, _count_rows_and_customers(spark, paths)
        )
    ]
    return create_small_df(
        spark,
        report_rows,
        "table_name string, rows_before long, rows_after long, customers_before long, "
        "customers_after long",
    )


def _flag_expired_customers(bronze_df: DataFrame, cutoff: datetime) -> DataFrame:
    is_expired = F.max(invoice_time(col("InvoiceDate"))) < lit(
        resolve_load_time(cutoff)
    )
    by_customer = bronze_df.where(isnotnull("CustomerID")).groupBy("CustomerID")
    return by_customer.agg(coalesce(is_expired, lit(False)).alias("expired"))


def _nullify_expired_ids(bronze_df: DataFrame, cutoff: datetime) -> DataFrame:
    id_col = _find_customer_id_column(bronze_df)
    retained_lookup = Lookup.of(
        _flag_expired_customers(bronze_df, cutoff).where("NOT expired")
    ).named(id_col, "_expired")
    joined_df = lookup_join(bronze_df, retained_lookup, [id_col])
    return joined_df.withColumn(id_col, when(~col("_expired"), col(id_col))).select(
        bronze_df.columns
    )


def _verify_erasure(tables: Mapping[str, DataFrame], cutoff: datetime) -> None:
    stored_ids_df = union_all(
        df.select(lit(name).alias("name"), col(id_col).alias("CustomerID"))
        for name, df in tables.items()
        if (id_col := _find_customer_id_column(df))
    )
    retained_df = _flag_expired_customers(tables["bronze"], cutoff).where("NOT expired")
    unmatched_df = (
        stored_ids_df.dropna().distinct().join(retained_df, "CustomerID", "left_anti")
    )
    if failed_tables := sorted(
        row.name for row in unmatched_df.select("name").distinct().collect()
    ):
        raise LakeError(f"Erased customers remain in {', '.join(failed_tables)}")


def _count_rows_and_customers(
    spark: SparkSession, paths: Mapping[str, str]
) -> list[tuple]:
    """Return each table's row and customer counts, or nulls if a failed run left it unreadable."""

    def get_counts(name: str) -> tuple:
        try:
            df = read_stored(spark, paths[name], name)
            customer_count = (
                count_distinct(id_col)
                if (id_col := _find_customer_id_column(df))
                else lit(None)
            )
            return tuple(df.agg(count("*"), customer_count).first())
        except SPARK_ERRORS:
            return None, None

    return run_concurrently(spark, *[partial(get_counts, name) for name in paths])


def _find_customer_id_column(df: DataFrame) -> str | None:
    return next(
        (name for name in df.columns if name.lower() in _CUSTOMER_ID_COLUMNS), None
    )
