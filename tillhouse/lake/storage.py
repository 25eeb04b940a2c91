"""Read and write the silver and gold tables.

Gold is always built from stored silver, so bronze is cleaned once and all tables are consistent.
With `partitioned`, the layout supports incremental updates: silver is partitioned by month and
invoice block, the fact table and sales mart by month, and the customer marts use deltas.
"""

import logging
from collections.abc import Iterable, Mapping
from datetime import datetime
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, expr, isnull, lit, pmod, xxhash64

from tillhouse.errors import LakeError
from tillhouse.functions.times import month_id
from tillhouse.lake.marts import (
    MARTS,
    customer_orders,
    customer_segments,
    monthly_products,
)
from tillhouse.lake.silver import clean, clean_range_partitioned
from tillhouse.lake.star import (
    STAR_BUILDERS,
    fact_sales,
    resolve_load_time,
    with_created_date,
)
from tillhouse.schemas import (
    CUSTOMER_METRICS,
    CUSTOMER_SEGMENTS,
    LINE_KEY,
    ORDER_TOTALS,
    PRODUCT_MONTHS,
    SALES_SUMMARY,
    SILVER,
    STORED_TABLES,
    to_ddl,
)
from tillhouse.session import run_concurrently, create_small_df
from tillhouse.sources.blocks import BLOCK_COLUMN, BlockTable
from tillhouse.sources.deltas import GENERATION, DeltaTable, get_current_rows
from tillhouse.sources.files import exists, read_marker, write_marker
from tillhouse.sources.partitioned import PENDING_PARTITIONS_PATH, PartitionedTable
from tillhouse.sources.tables import read_parquet, store

log = logging.getLogger(__name__)

# Number of hash buckets per customer-bucketed table. This does not limit read or write parallelism.
CUSTOMER_BUCKETS = 8
# Pre-aggregates stored alongside the gold tables, used to update them without scanning silver.
CUSTOMER_ORDERS = "customer_orders"
MONTHLY_PRODUCTS = "monthly_products"
PREAGGREGATES = {CUSTOMER_ORDERS: customer_orders, MONTHLY_PRODUCTS: monthly_products}

_INCOMPLETE_MARKER = "_unfinished"


def monthly_silver(spark: SparkSession, path: str) -> BlockTable:
    """Return silver partitioned by month_id (yyyyMM) and block. Undated rows go in month 0."""
    return BlockTable(
        spark, path, SILVER, LINE_KEY, "month_id", month_id("InvoiceDate")
    )


def monthly_fact(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the sales fact table partitioned by month_id (yyyyMM)."""
    columns = STORED_TABLES["fact_sales"]
    return PartitionedTable(spark, path, columns, "month_id", expr("date_id div 100"))


def customer_bucketed_table(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> PartitionedTable:
    """Return a table partitioned into hash buckets of CustomerID."""
    bucket = pmod(xxhash64("CustomerID"), lit(CUSTOMER_BUCKETS))
    return PartitionedTable(spark, path, columns, "customer_bucket", bucket)


def by_month(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> PartitionedTable:
    """Return a table partitioned by month_id (yyyyMM), derived from its Month column."""
    return PartitionedTable(spark, path, columns, "month_id", month_id("Month"))


SUMMARIES = {**MARTS, "customer_segments": customer_segments, **PREAGGREGATES}
PARTITIONED_MARTS = {
    "sales_summary": partial(by_month, columns=SALES_SUMMARY),
    MONTHLY_PRODUCTS: partial(by_month, columns=PRODUCT_MONTHS),
    "customer_metrics": partial(DeltaTable, columns=CUSTOMER_METRICS, key="CustomerID"),
    "customer_segments": partial(
        DeltaTable, columns=CUSTOMER_SEGMENTS, key="CustomerID"
    ),
    CUSTOMER_ORDERS: partial(DeltaTable, columns=ORDER_TOTALS, key="InvoiceNo"),
}


def set_incomplete(spark: SparkSession, path: str, incomplete: bool) -> None:
    """Set or clear a table's incomplete marker. Overwriting the table also clears it."""
    write_marker(spark, f"{path}/{_INCOMPLETE_MARKER}", "yes" if incomplete else "")


def is_incomplete(spark: SparkSession, path: str) -> bool:
    """Return whether a write or update to the table has started but not completed."""
    uncommitted = exists(spark, f"{path}/_temporary") and not exists(
        spark, f"{path}/_SUCCESS"
    )
    markers = (
        read_marker(spark, f"{path}/{name}")
        for name in (_INCOMPLETE_MARKER, PENDING_PARTITIONS_PATH)
    )
    return uncommitted or any(markers)


def read_stored(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a table's current rows and data columns, regardless of its storage layout.

    An empty partitioned table has no data files, so its declared schema is used.
    """
    try:
        stored_df = read_parquet(spark, path)
    except AnalysisException as error:
        has_marker = any(
            exists(spark, f"{path}/{marker}")
            for marker in ("_SUCCESS", _INCOMPLETE_MARKER)
        )
        if (
            error.getCondition() == "UNABLE_TO_INFER_SCHEMA"
            and has_marker
            and name in STORED_TABLES
        ):
            return create_small_df(spark, [], to_ddl(STORED_TABLES[name]))
        raise
    if GENERATION in stored_df.columns:
        return get_current_rows(stored_df, stored_df.columns[0])
    return stored_df.drop("month_id", BLOCK_COLUMN)


def read_complete_tables(
    spark: SparkSession, paths: Mapping[str, str]
) -> dict[str, DataFrame]:
    """Read each table in `paths` with `read_stored`. Raises `LakeError` if any is incomplete."""
    if incomplete_paths := [
        path for path in paths.values() if is_incomplete(spark, path)
    ]:
        raise LakeError(
            f"A change of {', '.join(incomplete_paths)} is unfinished; run its job again"
        )
    readers = [partial(read_stored, spark, path, name) for name, path in paths.items()]
    return dict(zip(paths, run_concurrently(spark, *readers)))


def read_gold(
    spark: SparkSession, gold_path: str, table_names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read the named gold tables, all of which must be complete."""
    return read_complete_tables(
        spark, {name: f"{gold_path}/{name}" for name in table_names}
    )


def read_layers(
    spark: SparkSession, silver_path: str, gold_path: str
) -> dict[str, DataFrame]:
    """Read silver, the star schema and the marts, all of which must be complete."""
    gold_paths = {name: f"{gold_path}/{name}" for name in (*STAR_BUILDERS, *MARTS)}
    return read_complete_tables(spark, {"silver": silver_path, **gold_paths})


def store_silver(
    bronze: DataFrame, silver_path: str, partitioned: bool = False
) -> DataFrame:
    """Clean bronze, overwrite silver and return the stored table."""
    if partitioned:
        table = monthly_silver(bronze.sparkSession, silver_path)
        return table.create(clean_range_partitioned(bronze), ranged=True)
    return store(clean(bronze), silver_path)


def store_gold_table(
    silver: DataFrame,
    gold_path: str,
    name: str,
    loaded_at: datetime | None = None,
    partitioned: bool = False,
) -> DataFrame:
    """Overwrite one star schema table or mart. Star schema tables also record the load time."""
    path = f"{gold_path}/{name}"
    if name == "fact_sales":
        return _store_fact(silver, path, loaded_at, partitioned)
    if name in STAR_BUILDERS:
        return store(with_created_date(STAR_BUILDERS[name](silver), loaded_at), path)
    if partitioned:
        return PARTITIONED_MARTS[name](silver.sparkSession, path).create(
            SUMMARIES[name](silver)
        )
    return store(SUMMARIES[name](silver), path)


def store_gold(
    silver: DataFrame,
    gold_path: str,
    table_names: Iterable[str],
    loaded_at: datetime | None = None,
    partitioned: bool = False,
) -> dict[str, DataFrame]:
    """Overwrite gold tables concurrently with a shared load time and return the stored tables."""
    build = partial(
        store_gold_table,
        loaded_at=resolve_load_time(loaded_at),
        partitioned=partitioned,
    )
    jobs = {name: partial(build, silver, gold_path, name) for name in table_names}
    return dict(zip(jobs, run_concurrently(silver.sparkSession, *jobs.values())))


def _store_fact(
    silver: DataFrame, path: str, loaded_at: datetime | None, partitioned: bool
) -> DataFrame:
    observation = Observation()
    observed_df = silver.observe(
        observation, count_if(isnull("InvoiceDate")).alias("rows")
    )
    fact_df = with_created_date(fact_sales(observed_df), loaded_at)
    if partitioned:
        stored_df = monthly_fact(silver.sparkSession, path).create(
            fact_df, grouped=True
        )
    else:
        stored_df = store(fact_df, path)
    log.info(
        "fact_sales: %d silver rows left out for lack of a date",
        observation.get["rows"],
    )
    return stored_df
