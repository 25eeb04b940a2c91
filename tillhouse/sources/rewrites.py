"""Crash-safe, in-place rewrites of a table directory that never lose or duplicate rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.files import qualify_path, list_folder, read_marker, write_marker
from tillhouse.sources.tables import store

# Table readers ignore directories whose names start with a dot.
STAGING_PREFIX = ".rewrite-"


def get_partition_columns(spark: SparkSession, path: str) -> list[str]:
    """Infer a table's partition columns from its directory names, outermost first."""
    partition_dirs = [
        name
        for name in list_folder(spark, path).folders
        if "=" in name and name[0] != "."
    ]
    if not partition_dirs:
        return []
    return [
        partition_dirs[0].partition("=")[0],
        *get_partition_columns(spark, f"{path}/{partition_dirs[0]}"),
    ]


@dataclass(frozen=True)
class StagedRewrite:
    """A rewrite that is fully staged in a hidden sibling directory before replacing the target."""

    spark: SparkSession
    path: str

    @property
    def aside(self) -> str:
        """The staging path where the caller writes the new rows."""
        return f"{self._home}/rows"

    def commit(self, num_files: int = 0) -> None:
        """Overwrite the target with the staged rows, repartitioned to `num_files` if given."""
        write_marker(self.spark, f"{self._home}/due", str(num_files))
        store(self._publish(num_files).limit(0), self.aside)

    def recover(self) -> None:
        """Complete an interrupted commit. Call this before reading the target directory."""
        if num_files := read_marker(self.spark, f"{self._home}/due"):
            self._publish(int(num_files))

    @property
    def _home(self) -> str:
        parent_dir, _, name = qualify_path(self.spark, self.path).rpartition("/")
        return f"{parent_dir}/{STAGING_PREFIX}{name}"

    def _publish(self, num_files: int) -> DataFrame:
        staged_df = self.spark.read.parquet(self.aside)
        output_df = staged_df.repartition(num_files) if num_files else staged_df
        stored_df = store(
            output_df, self.path, get_partition_columns(self.spark, self.aside)
        )
        write_marker(self.spark, f"{self._home}/due")
        return stored_df
