"""Scratch tables stored in the shared checkpoint directory, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count

from tillhouse.errors import JobError
from tillhouse.sources.files import TemporaryFolder
from tillhouse.sources.tables import store, store_with_metrics

_scope_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scope_folder", default=None
)
_process_folders: dict[str, TemporaryFolder] = {}


def new_scratch_path(spark: SparkSession, label: str = "work") -> str:
    """An unused location under `spark.checkpoint.dir`.

    What is written there lasts until the enclosing `scratch_scope` ends, or else the application.
    """
    scratch_dir = _scope_folder.get() or _get_process_folder(spark)
    return f"{scratch_dir.location}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this scope's scratch tables on exit, so long-running jobs don't accumulate them."""
    scratch_dir = TemporaryFolder(spark, _get_checkpoint_dir(spark))
    token = _scope_folder.set(scratch_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        scratch_dir.remove()


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute` and delete its intermediate scratch tables."""
    result_path = new_scratch_path(spark)
    with scratch_scope(spark):
        return store(compute(), result_path)


def materialize(frame: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage, enabling column pruning and size stats."""
    return store(frame, new_scratch_path(frame.sparkSession))


def materialize_with_metrics(
    frame: DataFrame, metrics: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize`, but also collect aggregate metrics during the write."""
    return store_with_metrics(frame, new_scratch_path(frame.sparkSession), metrics)


def materialize_if_nonempty(frame: DataFrame) -> DataFrame | None:
    """Like `materialize`, but return None for an empty result so iterative callers can stop."""
    stored_df, metrics = materialize_with_metrics(frame, {"rows": count("*")})
    return stored_df if metrics["rows"] else None


def _get_process_folder(spark: SparkSession) -> TemporaryFolder:
    checkpoint_dir = _get_checkpoint_dir(spark)
    if checkpoint_dir not in _process_folders:
        scratch_dir = TemporaryFolder(spark, checkpoint_dir)
        scratch_dir.remove_at_exit()
        _process_folders.setdefault(checkpoint_dir, scratch_dir)
    return _process_folders[checkpoint_dir]


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise JobError("Set spark.checkpoint.dir to a folder that all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()
