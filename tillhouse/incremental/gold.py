"""Incremental refresh of gold tables after the feed is merged into silver.

Each table consumes silver's change log and recomputes the groups affected by new entries. This is
idempotent and, unlike summing deltas, handles retractions for non-additive aggregates such as
distinct counts and latest dates. A table that cannot catch up from the log, for example after
silver is rebuilt, gets a full rebuild.
"""

from collections.abc import Collection, Iterable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import LakeError
from tillhouse.incremental.dimensions import append_new_rows
from tillhouse.incremental.silver import ChangeLog, merge_feed
from tillhouse.lake.star import (
    STAR_BUILDERS,
    fact_sales,
    resolve_load_time,
    with_created_date,
)
from tillhouse.lake.storage import (
    CUSTOMER_ORDERS,
    MONTHLY_PRODUCTS,
    PARTITIONED_MARTS,
    SUMMARIES,
    monthly_fact,
    monthly_silver,
    set_incomplete,
    store_gold_table,
)
from tillhouse.operators.filters import KeyFilter
from tillhouse.operators.joins import Lookup, lookup_join
from tillhouse.schemas import FOREIGN_KEYS
from tillhouse.session import run_concurrently
from tillhouse.sources.deltas import DeltaTable
from tillhouse.sources.files import exists
from tillhouse.sources.partitioned import PartitionedTable
from tillhouse.sources.scratch import (
    materialize,
    materialize_if_nonempty,
    scratch_scope,
)
from tillhouse.sources.tables import read_parquet, store

_UNDATED_MONTH_IDS = {0}
_CUSTOMER_MARTS = ["customer_metrics", "customer_segments"]
# The pre-aggregate each table reads to avoid a full scan of silver.
_PREAGGREGATE_BY_TABLE = {
    **dict.fromkeys([*_CUSTOMER_MARTS, "dim_customer", "dim_invoice"], CUSTOMER_ORDERS),
    "dim_product": MONTHLY_PRODUCTS,
}


def merge_into_lake(
    feed_df: DataFrame, silver_path: str, gold_path: str, table_names: Collection[str]
) -> None:
    """Merge a batch into silver and refresh the given gold tables, marked incomplete until done."""
    spark = feed_df.sparkSession
    silver_table = monthly_silver(feed_df.sparkSession, silver_path)
    if not silver_table.is_present() and any(
        exists(spark, f"{gold_path}/{name}") for name in table_names
    ):
        raise LakeError(
            f"There is no silver at {silver_path}, and {gold_path} would be emptied"
        )
    # Fail fast if silver does not support merges, before marking any table incomplete.
    silver_table.index()
    mark_incomplete(spark, gold_path, table_names)
    merge_feed(feed_df, silver_path)
    refresh_gold(spark, silver_path, gold_path, table_names)


def refresh_gold(
    spark: SparkSession, silver_path: str, gold_path: str, table_names: Iterable[str]
) -> None:
    """Apply all pending silver changes to the given gold tables.

    Supports sales_summary, customer_metrics, customer_segments and fact_sales, which also refreshes
    its four dimensions. The requested tables stay marked incomplete until all refreshes finish.
    """
    change_log = ChangeLog(spark, silver_path)
    loaded_at = resolve_load_time()
    requested_tables = set(table_names)
    change_log.settle()

    def refresh_table(name: str) -> None:
        path = f"{gold_path}/{name}"
        pending_entries = change_log.unseen_by(path)
        if pending_entries is None:
            store_gold_table(
                change_log.silver.rows(), gold_path, name, loaded_at, partitioned=True
            )
            set_incomplete(spark, path, name in requested_tables)
        elif pending_entries:
            _REFRESH_METHODS[name](
                _TableRefresh(change_log, pending_entries, gold_path, name, loaded_at)
            )
        change_log.note_seen(path)

    tables = requested_tables | set(
        FOREIGN_KEYS if "fact_sales" in requested_tables else ()
    )
    downstream_tables = tables & _PREAGGREGATE_BY_TABLE.keys()
    upstream_tables = tables - downstream_tables | {
        _PREAGGREGATE_BY_TABLE[name] for name in downstream_tables
    }
    mark_incomplete(spark, gold_path, requested_tables)
    with scratch_scope(spark):
        for table_group in (upstream_tables, downstream_tables):
            run_concurrently(
                spark, *[partial(refresh_table, name) for name in table_group]
            )
    for name in requested_tables:
        set_incomplete(spark, f"{gold_path}/{name}", False)


def mark_incomplete(
    spark: SparkSession, gold_path: str, table_names: Iterable[str]
) -> None:
    """Mark gold tables incomplete, blocking validation and loading until refreshed or rebuilt."""
    for name in table_names:
        set_incomplete(spark, f"{gold_path}/{name}", True)


@dataclass(frozen=True)
class _TableRefresh:
    """Applies a range of change log entries to one gold table."""

    log: ChangeLog
    entries: range
    gold_path: str
    name: str
    loaded_at: datetime

    @property
    def path(self) -> str:
        return f"{self.gold_path}/{self.name}"

    @property
    def months(self) -> set[int]:
        return self.log.months(self.entries) - _UNDATED_MONTH_IDS

    def dimension(self) -> None:
        """Append new rows, rewriting the table only to delete rows silver no longer references."""
        change_log = self.log
        build_dimension = STAR_BUILDERS[self.name]
        append_new_rows(
            build_dimension(change_log.added_lines(self.entries)),
            self.path,
            self.loaded_at,
        )
        delete_candidates = Lookup.of(
            build_dimension(change_log.removed_lines(self.entries))
        )
        if not delete_candidates.row_count:
            return
        columns = delete_candidates.frame.columns
        source_df = (
            change_log.silver.read(self.months)
            if self.name == "dim_date"
            else self._digest()
        )
        referenced_df = KeyFilter.of(
            delete_candidates.frame, columns, delete_candidates.row_count
        ).passed(build_dimension(source_df))
        if (
            deletes_df := materialize_if_nonempty(
                delete_candidates.frame.subtract(referenced_df)
            )
        ) is not None:
            target_df = read_parquet(change_log.spark, self.path)
            join_conditions = [
                target_df[name].eqNullSafe(deletes_df[name]) for name in columns
            ]
            store(
                materialize(target_df.join(deletes_df, join_conditions, "left_anti")),
                self.path,
            )

    def fact(self) -> None:
        fact_df = with_created_date(
            fact_sales(self.log.silver.read(self.months)), self.loaded_at
        )
        monthly_fact(self.log.spark, self.path).overwrite(fact_df, self.months)

    def monthly(self) -> None:
        months = self.log.months(self.entries)
        self._table(self.name).overwrite(
            SUMMARIES[self.name](self.log.silver.read(months)), months
        )

    def orders(self) -> None:
        """Re-aggregate changed invoices, reading only the silver blocks that may contain them."""
        changed_invoices = self._changed("InvoiceNo")
        index = self.log.silver.index()
        blocks = index.candidates(
            changed_invoices.frame.agg(index.stretches()).first()[0]
        )
        self._replace(changed_invoices, self.log.silver.read_blocks(blocks))

    def customers(self) -> None:
        """Upsert or delete rows only for customers whose line items changed."""
        self._replace(self._changed("CustomerID"), self._digest())

    def _table(self, name: str) -> DeltaTable | PartitionedTable:
        return PARTITIONED_MARTS[name](self.log.spark, f"{self.gold_path}/{name}")

    def _digest(self) -> DataFrame:
        return self._table(_PREAGGREGATE_BY_TABLE[self.name]).rows()

    def _changed(self, key: str) -> Lookup:
        added_df = self.log.added_lines(self.entries)
        removed_df = self.log.removed_lines(self.entries)
        return Lookup.of(added_df.select(key).union(removed_df.select(key)).distinct())

    def _replace(self, keys: Lookup, source_df: DataFrame) -> None:
        recomputed_df = SUMMARIES[self.name](
            lookup_join(source_df, keys, keys.frame.columns, "left_semi")
        )
        self._table(self.name).replace(keys.frame, recomputed_df)


_REFRESH_METHODS = {
    **dict.fromkeys(FOREIGN_KEYS, _TableRefresh.dimension),
    **dict.fromkeys(_CUSTOMER_MARTS, _TableRefresh.customers),
    "fact_sales": _TableRefresh.fact,
    "sales_summary": _TableRefresh.monthly,
    MONTHLY_PRODUCTS: _TableRefresh.monthly,
    CUSTOMER_ORDERS: _TableRefresh.orders,
}
