"""A plain Parquet table with one directory per partition, updated a few partitions at a time."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set

from tillhouse.errors import LakeError
from tillhouse.schemas import to_ddl
from tillhouse.session import create_small_df
from tillhouse.sources.files import (
    count_glob_matches,
    exists,
    read_marker,
    write_marker,
)
from tillhouse.sources.tables import (
    append,
    clear_partition,
    overwrite_partitions,
    store,
)

# Marker file that lists the partitions being overwritten, relative to the table directory.
PENDING_PARTITIONS_PATH = "_pending/partitions"


@dataclass(frozen=True)
class PartitionedTable:
    """A table whose integer `partition` column is derived from the others by `partition_of`.

    Concurrent writers are not supported. Partition values have low cardinality, such as months or
    hash buckets, so they are passed as Python lists.
    """

    spark: SparkSession
    path: str
    columns: Mapping[str, str]
    partition: str
    partition_of: Column

    def create(self, df: DataFrame, grouped: bool = False) -> DataFrame:
        """Overwrite the whole table and return the stored rows.

        Rows are shuffled to avoid small files. Set `grouped` to skip the shuffle when the input is
        already clustered by partition, such as when read from a table with the same partitioning.
        """
        partitioned_df = self._placed(df)
        if not grouped:
            # Unlike a repartition, a rebalance splits a large partition over many tasks.
            partitioned_df = partitioned_df.hint("rebalance", self.partition)
        return store(partitioned_df, self.path, self.partition).select(*self.columns)

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read all or the given partitions, with the partition column. A missing table is empty."""
        if not exists(self.spark, self.path):
            return create_small_df(self.spark, [], to_ddl(self._layout))
        stored_df = self.spark.read.schema(to_ddl(self._layout)).parquet(self.path)
        return stored_df if partitions is None else self._within(stored_df, partitions)

    def rows(self) -> DataFrame:
        """Read all rows with only the data columns."""
        return self.read().select(*self.columns)

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Return the distinct partition values for the rows in `df`."""
        return [
            row[0]
            for row in df.select(self.partition_of.cast("int")).distinct().collect()
        ]

    def append_missing(
        self, df: DataFrame, key: list[str], partitions: Collection[int]
    ) -> None:
        """Idempotently append the rows whose key is not already in the given partitions."""
        missing_df = df.join(self.read(partitions).select(*key), key, "left_anti")
        append(self._placed(missing_df), self.path, self.partition)

    def overwrite(self, df: DataFrame, partitions: Collection[int]) -> None:
        """Overwrite the given partitions with `df`, which must derive from a different table."""
        if partitions:
            self._check_layout()
            self._publish(self._within(self._placed(df), partitions), partitions)

    def replace_keys(
        self, keys: DataFrame, df: DataFrame, partitions: Collection[int]
    ) -> None:
        """Delete the rows that match `keys` and insert `df`, within the given partitions.

        The retained rows have no other copy, so the new data is fully staged before any partition
        is overwritten. If the job is interrupted after staging, `recover` completes the change.
        """
        self.recover()
        if not partitions:
            return
        retained_df = (
            self.read(partitions)
            .join(keys, keys.columns, "left_anti")
            .select(*self._layout)
        )
        store(
            retained_df.unionByName(self._within(self._placed(df), partitions)),
            self._pending_rows,
        )
        write_marker(self.spark, self._pending_list, " ".join(map(str, partitions)))
        self._publish_pending(partitions)

    def recover(self) -> None:
        """Complete an interrupted change. Writers call this before reading the table."""
        self._check_layout()
        if pending_partitions := read_marker(self.spark, self._pending_list):
            self._publish_pending([int(value) for value in pending_partitions.split()])

    @property
    def _layout(self) -> dict[str, str]:
        return {**self.columns, self.partition: "int"}

    @property
    def _pending_rows(self) -> str:
        return f"{self.path}/_pending/rows"

    @property
    def _pending_list(self) -> str:
        return f"{self.path}/{PENDING_PARTITIONS_PATH}"

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.partition, self.partition_of.cast("int")).select(
            *self._layout
        )

    def _within(self, df: DataFrame, partitions: Collection[int]) -> DataFrame:
        return df.where(col(self.partition).isin(list(partitions)))

    def _check_layout(self) -> None:
        if count_glob_matches(self.spark, f"{self.path}/*.parquet"):
            raise LakeError(
                f"{self.path} is not stored by {self.partition}; rebuild it that way"
            )

    def _publish_pending(self, partitions: Collection[int]) -> None:
        staged_df = self.spark.read.schema(to_ddl(self._layout)).parquet(
            self._pending_rows
        )
        self._publish(staged_df, partitions)
        write_marker(self.spark, self._pending_list)

    def _publish(self, df: DataFrame, partitions: Collection[int]) -> None:
        observation = Observation()
        observed_df = df.observe(
            observation, collect_set(self.partition).alias("partitions")
        )
        overwrite_partitions(observed_df, self.path, self.partition)
        for emptied_partition in set(partitions) - set(observation.get["partitions"]):
            if exists(self.spark, f"{self.path}/{self.partition}={emptied_partition}"):
                clear_partition(self.read(), {self.partition: emptied_partition})
