"""SparkSession setup and helper functions."""

import os
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import reduce
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

Result = TypeVar("Result")

_MAX_CONCURRENT_ACTIONS = 8


def create_session_builder(app_name: str = "tillhouse") -> SparkSession.Builder:
    """Create a builder with the library's defaults; the caller sets the master and resources."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        # Jobs repeat the same stages, whose generated code the default 100-entry cache would evict.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
    )


def add_library_to_worker_path(spark: SparkSession) -> None:
    """Add this library's location on the driver to the Python workers' PYTHONPATH.

    This is sufficient in local mode or on a shared file system; other clusters need `--py-files`.
    """
    worker_env = spark.sparkContext.environment
    root_dir = str(Path(__file__).resolve().parents[1])
    existing_paths = [
        path for path in worker_env.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    worker_env["PYTHONPATH"] = os.pathsep.join(
        dict.fromkeys([*existing_paths, root_dir])
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently to make use of idle cores.

    Results are returned in argument order. All actions finish before the first failure is raised.
    """
    thread_targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
    return [future.result() for future in futures]


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow so that no Python worker is needed."""
    struct = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(struct.names)
    }
    return spark.createDataFrame(pa.table(columns), struct)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)
