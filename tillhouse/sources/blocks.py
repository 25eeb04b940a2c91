"""A Parquet table range-partitioned by key into blocks, so that a change rewrites only a few."""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, isnotnull, isnull

from tillhouse.errors import LakeError
from tillhouse.functions.columns import bucket_index
from tillhouse.operators.filters import KeyFilter
from tillhouse.schemas import to_ddl
from tillhouse.session import create_small_df
from tillhouse.settings import get_max_block_rows
from tillhouse.sources.files import count_glob_matches, exists, read_state, update_state
from tillhouse.sources.tables import clear_partition, overwrite_partitions, store

BLOCK_COLUMN = "block"

# Limit on the split points used to bucket keys. Above it, pruning may read a few extra blocks.
_MAX_SPLIT_POINTS = 4096


class Block(NamedTuple):
    """A block directory, with the min and max values of its first key column."""

    partition: int
    number: int
    low: str
    high: str


@dataclass(frozen=True)
class BlockIndex:
    """A min/max index for pruning blocks by key without reading them."""

    key: str
    blocks: Sequence[Block]

    def stretches(self) -> Column:
        """Return an aggregate that collects the rows' key buckets, split at block boundaries."""
        return collect_set(bucket_index(col(self.key), self._cuts))

    def candidates(self, buckets: Collection[int]) -> list[Block]:
        """Return the blocks whose key range overlaps any of the given buckets."""
        sorted_buckets = sorted(buckets)

        def overlaps(block: Block) -> bool:
            first = bisect_right(self._cuts, block.low)
            last = bisect_right(self._cuts, block.high)
            return bisect_left(sorted_buckets, first) < bisect_right(
                sorted_buckets, last
            )

        return list(filter(overlaps, self.blocks))

    @cached_property
    def _cuts(self) -> list[str]:
        endpoints = {
            bound for block in self.blocks for bound in (block.low, block.high + "\0")
        }
        bounds = sorted({"", *endpoints})
        return bounds[:: math.ceil(len(bounds) / _MAX_SPLIT_POINTS)]


@dataclass(frozen=True)
class BlockTable:
    """A table partitioned by an integer `partition` column and then by block.

    The first `key` column must be a string. Any Parquet reader can read the table. Concurrent
    writers are not supported.
    """

    spark: SparkSession
    path: str
    columns: Mapping[str, str]
    key: list[str]
    partition: str
    partition_of: Column

    def create(self, df: DataFrame, ranged: bool = False) -> DataFrame:
        """Overwrite the whole table and return the stored rows.

        Set `ranged` to skip the shuffle when the input is already range-partitioned by key.
        """
        partitioned_df = self._placed(df)
        if not ranged:
            partitioned_df = partitioned_df.repartitionByRange(
                self.partition, *self.key
            )
        return store(
            self._numbered(partitioned_df, 0), self.path, self._folders
        ).select(*self.columns)

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read all or the given partitions, including the partition and block columns."""
        if partitions is None:
            return self._read([self.path] if exists(self.spark, self.path) else [])
        paths = [f"{self.path}/{self.partition}={value}" for value in partitions]
        df = self._read([path for path in paths if exists(self.spark, path)])
        return df.where(col(self.partition).isin(list(partitions)))

    def rows(self) -> DataFrame:
        """Read all rows with only the data columns. A missing table reads as empty."""
        return self.read().select(*self.columns)

    def read_blocks(self, blocks: Collection[Sequence]) -> DataFrame:
        """Read the given (partition, number) blocks without listing the files of any others."""
        return self._read(list(map(self._folder_of, blocks)))

    def is_present(self) -> bool:
        """Return whether the table was fully built or initialized by incremental changes."""
        return any(
            exists(self.spark, f"{self.path}/{name}")
            for name in ("_SUCCESS", "_blocks")
        )

    def index(self) -> BlockIndex:
        """Return the key range index, which is built on first use and updated by every change."""
        state = read_state(self.spark, self._state)
        if not state:
            self._check_layout()
            state = update_state(
                self.spark, self._state, blocks=self._survey(self.read())
            )
        return BlockIndex(self.key[0], [Block(*block) for block in state["blocks"]])

    def apply(
        self,
        change_id: int,
        keys: DataFrame,
        affected_blocks: Sequence[Sequence],
        df: DataFrame,
        row_count: int,
    ) -> None:
        """Delete `keys` from `affected_blocks` and insert `df`, which has `row_count` rows.

        Each row goes to the affected block named in its block column, or to a new block if that is
        null. No other blocks are read or written. Change IDs must increase, and reapplying a change
        is idempotent. The new data is fully staged before any directory is overwritten, so retrying
        an interrupted change completes it.
        """
        state = read_state(self.spark, self._state)
        if state.get("change", -1) < change_id:
            replaced_ids = set(map(tuple, affected_blocks))
            blocks = self.index().blocks
            existing_df = self.read_blocks(replaced_ids)
            delete_filter = KeyFilter.of(keys, self.key, row_count)
            unmatched_df = delete_filter.passed(existing_df).join(
                keys, self.key, "left_anti"
            )
            retained_df = delete_filter.ruled_out(existing_df).unionByName(unmatched_df)
            next_block_number = max((block.number for block in blocks), default=-1) + 1
            merged_df = retained_df.unionByName(
                self._housed(df, next_block_number, row_count)
            )
            staged_blocks = self._survey(store(merged_df, self._pending))
            state = update_state(
                self.spark,
                self._state,
                change=change_id,
                blocks=[block for block in blocks if block[:2] not in replaced_ids]
                + staged_blocks,
                emptied=list(replaced_ids - {block[:2] for block in staged_blocks}),
                published=False,
            )
        if not state["published"]:
            self._publish(state["emptied"])
            update_state(self.spark, self._state, published=True)

    @property
    def _folders(self) -> list[str]:
        return [self.partition, BLOCK_COLUMN]

    @property
    def _layout(self) -> dict[str, str]:
        return {**self.columns, self.partition: "int", BLOCK_COLUMN: "bigint"}

    @property
    def _state(self) -> str:
        return f"{self.path}/_blocks/index"

    @property
    def _pending(self) -> str:
        return f"{self.path}/_blocks/pending"

    def _folder_of(self, block: Sequence) -> str:
        return f"{self.path}/{self.partition}={block[0]}/{BLOCK_COLUMN}={block[1]}"

    def _check_layout(self) -> None:
        if exists(self.spark, f"{self.path}/_temporary"):
            raise LakeError(f"The build of {self.path} is unfinished; run it again")
        if count_glob_matches(
            self.spark, f"{self.path}/{{*.parquet,{self.partition}=*/*.parquet}}"
        ):
            raise LakeError(
                f"{self.path} is not stored in blocks; rebuild it as partitioned"
            )

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_small_df(self.spark, [], to_ddl(self._layout))
        reader = self.spark.read.schema(to_ddl(self._layout)).option(
            "basePath", self.path
        )
        return reader.parquet(*paths)

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.partition, self.partition_of.cast("int"))

    def _numbered(
        self, range_partitioned_df: DataFrame, first_block_number: int
    ) -> DataFrame:
        block_number = (
            expr(f"monotonically_increasing_id() div {get_max_block_rows(self.spark)}")
            + first_block_number
        )
        sorted_df = range_partitioned_df.sortWithinPartitions(self.partition, *self.key)
        return sorted_df.withColumn(BLOCK_COLUMN, block_number).select(*self._layout)

    def _housed(
        self, df: DataFrame, first_block_number: int, row_count: int
    ) -> DataFrame:
        partitioned_df = self._placed(df).select(*self._layout)
        num_tasks = row_count // get_max_block_rows(self.spark) + 1
        unassigned_df = partitioned_df.where(isnull(BLOCK_COLUMN)).repartitionByRange(
            num_tasks, self.partition, *self.key
        )
        assigned_df = partitioned_df.where(isnotnull(BLOCK_COLUMN)).repartition(
            num_tasks, *self._folders
        )
        return assigned_df.union(self._numbered(unassigned_df, first_block_number))

    def _survey(self, df: DataFrame) -> list[Block]:
        key_ranges = df.groupBy(*self._folders).agg(
            F.min(self.key[0]), F.max(self.key[0])
        )
        return [Block(*row) for row in key_ranges.collect()]

    def _publish(self, emptied_blocks: Collection[Sequence]) -> None:
        staged_df = self.spark.read.schema(to_ddl(self._layout)).parquet(self._pending)
        overwrite_partitions(staged_df, self.path, self._folders)
        for block in emptied_blocks:
            if exists(self.spark, self._folder_of(block)):
                clear_partition(self.read(), dict(zip(self._folders, block)))
