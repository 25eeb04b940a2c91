"""Incrementally refresh the lake from the feed between full builds."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    input_file_name,
    lit,
)

from tillhouse.errors import LakeError
from tillhouse.functions.numbers import total
from tillhouse.incremental.gold import mark_incomplete, merge_into_lake
from tillhouse.lake.marts import MARTS
from tillhouse.lake.storage import read_layers
from tillhouse.quality.keys import check_referential_integrity
from tillhouse.quality.layers import Verdict
from tillhouse.quality.reconcile import is_customer_spend_reconciled, reconcile_layers
from tillhouse.schemas import AMOUNT_COLUMNS, ROW_KEYS
from tillhouse.session import run_concurrently, create_small_df
from tillhouse.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

REFRESHED_TABLES = ["fact_sales", *MARTS]

# Keys are unique in these tables, and Spark gives every file it writes a new name, so a file
# present both before and after a refresh cannot contain added or removed keys.
_LINE_TABLES = ("silver", "fact_sales")
_FILE_COLUMN = "_file"


def refresh_lake(feed_df: DataFrame, silver_path: str, gold_path: str) -> Verdict:
    """Merge feed records into a partitioned lake's silver, star schema and marts, then reconcile.

    The merge is idempotent and order-independent, so an interrupted run can be safely retried.
    The lake cannot be verified or loaded until a run completes with all tables reconciled.
    """
    spark = feed_df.sparkSession
    merge_into_lake(feed_df, silver_path, gold_path, REFRESHED_TABLES)
    tables = read_layers(spark, silver_path, gold_path)
    silver_df, fact_df, summary_df = (
        tables[name] for name in ("silver", "fact_sales", "sales_summary")
    )
    reconciliation_df, has_no_orphans, is_spend_reconciled = run_concurrently(
        spark,
        lambda: materialize(reconcile_layers(silver_df, fact_df, summary_df)),
        check_referential_integrity(tables).where(col("problem") == "orphan").isEmpty,
        lambda: is_customer_spend_reconciled(silver_df, tables["customer_metrics"]),
    )
    log.info(
        "All fact keys are in their dimensions: %s; customers add up: %s",
        has_no_orphans,
        is_spend_reconciled,
    )
    is_ready = (
        has_no_orphans
        and is_spend_reconciled
        and reconciliation_df.where("NOT agrees").isEmpty()
    )
    if not is_ready:
        mark_incomplete(spark, gold_path, REFRESHED_TABLES)
    return Verdict(is_ready, reconciliation_df.orderBy("month_id"))


def refresh_lake_with_audit(
    feed_df: DataFrame, silver_path: str, gold_path: str
) -> DataFrame:
    """Run `refresh_lake` and report per-table before/after row counts and keys added or removed.

    Scans all keys of all tables twice, but shuffles silver and fact table keys only from files
    that changed. Raises `LakeError` if reconciliation fails.
    """
    spark = feed_df.sparkSession
    with scratch_scope(spark):
        tables = read_layers(spark, silver_path, gold_path)
        snapshot_tasks = [
            partial(materialize, _select_keys(name, tables[name])) for name in ROW_KEYS
        ]
        keys_before = dict(zip(ROW_KEYS, run_concurrently(spark, *snapshot_tasks)))
        if not refresh_lake(feed_df, silver_path, gold_path).ready:
            raise LakeError(
                f"The tables of {gold_path} disagree with silver after the refresh"
            )
        tables_after = read_layers(spark, silver_path, gold_path)
        audit_tasks = [
            partial(_audit_table, name, keys_before[name], tables_after[name])
            for name in ROW_KEYS
        ]
        report_rows = run_concurrently(spark, *audit_tasks)
    return create_small_df(
        spark,
        report_rows,
        "table_name string, rows_before long, rows_after long, keys_added long, "
        "keys_removed long, amount_after double, reconciled boolean",
    )


def _select_keys(name: str, table: DataFrame) -> DataFrame:
    keys_df = table.select(*ROW_KEYS[name])
    return (
        keys_df.withColumn(_FILE_COLUMN, input_file_name())
        if name in _LINE_TABLES
        else keys_df
    )


def _audit_table(name: str, before: DataFrame, table: DataFrame) -> tuple:
    """Build one audit row by comparing a refreshed table with its pre-refresh key snapshot."""
    amount_expr = total(AMOUNT_COLUMNS[name]) if name in AMOUNT_COLUMNS else lit(None)
    rows_after, amount_after = table.agg(count("*"), amount_expr.cast("double")).first()
    keys_after_df = _select_keys(name, table).withColumn("after", lit(True))
    keys_df = before.withColumn("after", lit(False)).union(keys_after_df)
    change_flags = [
        bool_and("after").alias("added"),
        (~bool_or("after")).alias("removed"),
    ]
    if name in _LINE_TABLES:
        changed_files_df = (
            keys_df.groupBy(_FILE_COLUMN).agg(*change_flags).where("added OR removed")
        )
        keys_df = keys_df.join(broadcast(changed_files_df), _FILE_COLUMN, "left_semi")
    key_changes_df = keys_df.groupBy(*ROW_KEYS[name]).agg(*change_flags)
    keys_added, keys_removed = key_changes_df.agg(
        count_if("added"), count_if("removed")
    ).first()
    return (
        name,
        before.count(),
        rows_after,
        keys_added,
        keys_removed,
        amount_after,
        True,
    )
