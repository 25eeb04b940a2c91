"""Compact the small files left by frequent loads into fewer files near a target size."""

import math
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tillhouse.errors import LakeError
from tillhouse.functions.columns import checksum
from tillhouse.session import run_concurrently, create_small_df
from tillhouse.sources.files import exists, list_folder
from tillhouse.sources.rewrites import STAGING_PREFIX, StagedRewrite
from tillhouse.sources.tables import store_with_metrics

TARGET_BYTES = 128 * 2**20

_MAX_SIZING_ATTEMPTS = 5


def compact_table(
    spark: SparkSession, path: str, target_bytes: int = TARGET_BYTES
) -> DataFrame:
    """Compact each Parquet table folder with two or more files under a quarter of the target size.

    Rows and types are preserved: new files are validated before the originals are deleted. Rerun
    after an interruption to recover. Returns files_before, files_after and small_files per folder.
    """
    jobs = [
        partial(_compact_folder, spark, folder, target_bytes)
        for folder in _recover_and_list_data_folders(spark, path)
    ]
    if not exists(spark, path):
        raise LakeError(f"There is no table at {path}")
    schema = "folder string, files_before long, files_after long, small_files long"
    return create_small_df(spark, run_concurrently(spark, *jobs), schema)


def _recover_and_list_data_folders(spark: SparkSession, path: str) -> Iterator[str]:
    """Recursively recover interrupted rewrites and yield the folders that contain data files."""
    StagedRewrite(spark, path).recover()
    if not exists(spark, path):
        return
    if _list_file_sizes(spark, path):
        yield path
    subfolders = {
        name.removeprefix(STAGING_PREFIX) for name in list_folder(spark, path).folders
    }
    for name in sorted(filter(_is_data_file, subfolders)):
        yield from _recover_and_list_data_folders(spark, f"{path}/{name}")


def _compact_folder(spark: SparkSession, folder: str, target: int) -> tuple:
    sizes_before = sizes_after = _list_file_sizes(spark, folder)
    if _count_small_files(sizes_before, target) > 1:
        rewrite = StagedRewrite(spark, folder)
        rewrite.commit(_write_staged_files(rewrite, sizes_before, target))
        sizes_after = _list_file_sizes(spark, folder)
    return (
        folder,
        len(sizes_before),
        len(sizes_after),
        _count_small_files(sizes_after, target),
    )


def _write_staged_files(rewrite: StagedRewrite, sizes: list[int], target: int) -> int:
    """Stage and validate the compacted files, and return the file count.

    Rows compress better in larger files, so finding the right count can take several writes.
    """
    spark = rewrite.spark
    df = spark.read.option("mergeSchema", True).parquet(rewrite.path)
    metric_exprs = {"rows": count("*"), "checksum": checksum(df)}
    for _ in range(_MAX_SIZING_ATTEMPTS):
        num_files = math.ceil(sum(sizes) / target)
        staged_df, expected = store_with_metrics(
            df.repartition(num_files), rewrite.aside, metric_exprs
        )
        sizes = _list_file_sizes(spark, rewrite.aside)
        if _count_small_files(sizes, target) <= 1 and max(sizes) <= 2 * target:
            break
    else:
        raise LakeError(
            f"The rows of {rewrite.path} do not fit files of about {target} bytes"
        )
    if tuple(staged_df.agg(*metric_exprs.values()).first()) != (
        expected["rows"],
        expected["checksum"],
    ):
        raise LakeError(
            f"The compacted files of {rewrite.path} differ from the old ones"
        )
    return num_files


def _list_file_sizes(spark: SparkSession, folder: str) -> list[int]:
    return [
        size
        for name, size in list_folder(spark, folder).files.items()
        if _is_data_file(name)
    ]


def _count_small_files(sizes: list[int], target: int) -> int:
    return sum(size < target / 4 for size in sizes)


def _is_data_file(name: str) -> bool:
    return not name.startswith(("_", "."))
