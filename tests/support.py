"""Test data locations, row builders, and comparison of Spark results with DuckDB's."""

import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicFrame

from tillhouse.schemas import BRONZE, FEED, to_ddl
from tillhouse.session import create_session_builder, create_small_df
from tillhouse.settings import BROADCAST_THRESHOLD_CONF, ROWS_PER_TASK_CONF

TABLES = [
    "invoice_lines",
    "invoice_csv",
    "invoice_feed",
    "sheet_rows",
    "past_fact_sales",
    "past_dim_customer",
    "past_dim_product",
    "past_dim_invoice",
    "past_dim_date",
]
_DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER"}

# Force small test inputs through the code paths intended for the largest tables.
LARGE_SCALE_CONF = {
    BROADCAST_THRESHOLD_CONF: -1,
    ROWS_PER_TASK_CONF: 5,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 3,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 2,
}

DEFAULT_LINE = {
    "invoiceno": "100",
    "stockcode": "A",
    "description": "MUG",
    "quantity": 2,
    "invoicedate": "15/03/2024 10:30",
    "unitprice": 1.5,
    "customerid": 7,
    "country": "Norvale",
}


def get_or_create_session(folder: Path) -> SparkSession:
    """Return the active SparkSession, or create a local one that stores its files in `folder`."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    spark = (
        create_session_builder("tillhouse-tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.leafNodeDefaultParallelism", "3")
        .config("spark.checkpoint.dir", str(folder / "checkpoints"))
        .config("spark.sql.warehouse.dir", str(folder / "catalog"))
        .config(
            "spark.executorEnv.PYTHONPATH", str(Path(__file__).resolve().parents[1])
        )
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


def data_dir(scale_factor: str) -> str:
    """Return the shared test data directory for a scale factor such as 'sf0.01'."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in `folder`."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(folder) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def line(**overrides) -> dict:
    """Build a raw invoice line from the defaults and any overrides."""
    return DEFAULT_LINE | overrides


def make_feed_record(feed_id: int, **overrides) -> dict:
    """Build a feed record from the defaults and any overrides."""
    metadata = {"feed_id": feed_id, "batch_no": 1, "received_at": utc(2024, 3, 15, 11)}
    return metadata | DEFAULT_LINE | overrides


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def create_lines_df(spark: SparkSession, lines: Iterable[dict]) -> DataFrame:
    return create_small_df(
        spark, [tuple(row.values()) for row in lines], to_ddl(BRONZE).lower()
    )


def create_feed_df(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    return create_small_df(
        spark, [tuple(row.values()) for row in records], to_ddl(FEED)
    )


def create_sheet_df(spark: SparkSession, **columns: Sequence) -> DataFrame:
    """Create a DataFrame from the given columns, inferring the schema from their values."""
    return spark.createDataFrame(pa.table(columns))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's formatted physical plan."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def shuffled_rows() -> Iterator[list[int]]:
    """Record the row count of each shuffle triggered by a collect or Parquet write in the block."""
    counts = []
    original_parquet = DataFrameWriter.parquet
    original_collect = ClassicFrame.collect

    def visit(node) -> None:
        if node.nodeName() == "AdaptiveSparkPlan":
            visit(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            visit(node.plan())
        elif node.nodeName() == "Exchange":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        for index in range(node.children().size()):
            visit(node.children().apply(index))

    def collect_with_metrics(df: DataFrame) -> list:
        rows = original_collect(df)
        visit(df._jdf.queryExecution().executedPlan())
        return rows

    def write_with_metrics(writer: DataFrameWriter, *args, **kwargs) -> None:
        collect_with_metrics(writer._df.select("*"))
        original_parquet(writer, *args, **kwargs)

    with (
        patch.object(DataFrameWriter, "parquet", write_with_metrics),
        patch.object(ClassicFrame, "collect", collect_with_metrics),
    ):
        yield counts


def list_data_files(folder: Path) -> set[Path]:
    """Return the relative paths of a table's Parquet files, excluding metadata directories."""
    files = (file.relative_to(folder) for file in folder.rglob("*.parquet"))
    return {file for file in files if not file.parts[0].startswith("_")}


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows in a deterministic order, with timestamps converted to naive UTC."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return _sort_rows(zip(*columns))


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that `df` has the expected rows in any order, within floating-point tolerance."""
    actual_rows = collect_sorted_rows(df)
    expected_rows = _sort_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"{got}, expected {want}"


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    """Assert that `df` has the same columns, types and rows as DuckDB's result for `sql`."""
    connection = connect_duckdb(folder)
    relation = connection.sql(sql)
    assert df.columns == list(
        relation.columns
    ), f"{df.columns} against {relation.columns}"
    types = [_DUCKDB_TYPES.get(dtype, dtype.upper()) for _, dtype in df.dtypes]
    assert types == list(map(str, relation.types)), f"{types} against {relation.types}"
    assert_rows(df, relation.fetchall())


@contextmanager
def sql_comparisons(
    spark: SparkSession, cases: Mapping[Callable, str], folder: str
) -> Iterator[dict[Callable, Future]]:
    """Compare queries with their reference SQL concurrently, since one query leaves cores idle."""

    def compare(query: Callable) -> None:
        assert_matches_sql(query(spark, folder), cases[query], folder)

    pool = ThreadPoolExecutor(max_workers=6)
    try:
        yield {query: pool.submit(compare, query) for query in cases}
    finally:
        pool.shutdown(cancel_futures=True)


def _to_naive_utc(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime)
        else value
    )


def _values_match(got, want) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        is_close = math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)
        return is_close or (math.isnan(got) and math.isnan(want))
    return got == want


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            f"{value + 1e-7:.5f}" for value in row if isinstance(value, float)
        ]

    return sorted((tuple(map(_to_naive_utc, row)) for row in rows), key=sort_key)
