"""A merge-on-read Parquet table that stores sparse updates as deltas."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, zeroifnull

from tillhouse.errors import LakeError
from tillhouse.schemas import to_ddl
from tillhouse.session import create_small_df
from tillhouse.sources.files import count_glob_matches, exists
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.tables import store

GENERATION = "generation"
MAX_DELTAS = 16

_TOMBSTONE = "removed"


def get_current_rows(stored_df: DataFrame, key: str) -> DataFrame:
    """Return the rows from each key's latest generation, excluding tombstones."""
    deltas = stored_df.where(col(GENERATION) > 0)
    latest_generations = deltas.groupBy(key).agg(F.max(GENERATION).alias("_latest"))
    is_current = (col(GENERATION) == zeroifnull("_latest")) & ~col(_TOMBSTONE)
    data_columns = [
        name for name in stored_df.columns if name not in (GENERATION, _TOMBSTONE)
    ]
    return (
        stored_df.join(latest_generations, key, "left")
        .where(is_current)
        .select(*data_columns)
    )


@dataclass(frozen=True)
class DeltaTable:
    """A base snapshot (generation 0) plus later generations that replace the rows of some keys."""

    spark: SparkSession
    path: str
    columns: Mapping[str, str]
    key: str

    def create(self, df: DataFrame) -> DataFrame:
        """Overwrite the whole table and return the stored rows."""
        base_df = df.select(
            *self.columns, lit(False).alias(_TOMBSTONE), lit(0).alias(GENERATION)
        )
        return store(base_df, self.path, GENERATION).select(*self.columns)

    def rows(self) -> DataFrame:
        """Read the table with all deltas applied. A missing table reads as empty."""
        if not exists(self.spark, self.path):
            return create_small_df(self.spark, [], to_ddl(self.columns))
        schema = to_ddl({**self.columns, _TOMBSTONE: "boolean", GENERATION: "int"})
        return get_current_rows(
            self.spark.read.schema(schema).parquet(self.path), self.key
        )

    def replace(self, keys: DataFrame, df: DataFrame) -> None:
        """Idempotently replace all rows for `keys`, which must be distinct, with those in `df`.

        Only the rows for these keys are written, until `MAX_DELTAS` deltas accumulate and are
        compacted into generation 0. An interrupted compaction loses the table, so it must be
        rebuildable from another table.
        """
        if count_glob_matches(self.spark, f"{self.path}/*.parquet"):
            raise LakeError(f"{self.path} takes no deltas; rebuild it as partitioned")
        joined_df = keys.join(df.withColumn(_TOMBSTONE, lit(False)), self.key, "left")
        delta_df = joined_df.select(*self.columns, isnull(_TOMBSTONE).alias(_TOMBSTONE))
        generation = (
            count_glob_matches(self.spark, f"{self.path}/{GENERATION}=[1-9]*/_SUCCESS")
            + 1
        )
        store(delta_df, f"{self.path}/{GENERATION}={generation}")
        if generation >= MAX_DELTAS:
            with scratch_scope(self.spark):
                self.create(materialize(self.rows()))
