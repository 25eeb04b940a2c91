"""Skew-aware joins between a large DataFrame and a lookup table."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnull,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    StringType,
    StructType,
)

from tillhouse.functions.columns import column
from tillhouse.functions.numbers import total
from tillhouse.settings import (
    get_broadcast_threshold,
    get_max_rows_per_task,
    get_shuffle_partitions,
)
from tillhouse.sources.scratch import materialize_with_metrics

SALT_COLUMN = "_salt"

# The list of keys to salt is broadcast, at 16 bytes per key. Keys beyond this limit are joined
# unsalted; each of them accounts for less than 1/100,000 of the rows.
_MAX_SALTED_KEYS = 100_000
# Number of rows sampled per task's worth of input to estimate key frequencies.
_PROBES_PER_TASK = 200


@dataclass(frozen=True)
class Lookup:
    """A lookup table with few rows per key, along with its size statistics."""

    frame: DataFrame
    row_count: int
    size_in_bytes: int

    @classmethod
    def of(cls, df: DataFrame) -> "Lookup":
        """Materialize a DataFrame to scratch storage, collecting size metrics during the write."""
        row_size = sum(
            _estimate_size_bytes(df[field.name], field.dataType) for field in df.schema
        )
        metric_exprs = {"row_count": count("*"), "size_in_bytes": total(row_size)}
        materialized_df, metrics = materialize_with_metrics(df, metric_exprs)
        return cls(materialized_df, **metrics)

    def select(self, *columns: Column | str) -> "Lookup":
        """Select a subset of columns, keeping the original size as an upper bound."""
        return replace(self, frame=self.frame.select(*columns))

    def where(self, condition: Column) -> "Lookup":
        """Filter rows, keeping the size statistics of the unfiltered table."""
        return replace(self, frame=self.frame.where(condition))

    def named(self, *names: str) -> "Lookup":
        """Rename the columns by position."""
        return replace(self, frame=self.frame.toDF(*names))


def lookup_join(
    rows: DataFrame,
    lookup: Lookup,
    on: list[str],
    how: str = "left",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left, left_semi or left_anti join that handles key skew in `rows`.

    The lookup is broadcast if its measured size is within Spark's broadcast threshold. Otherwise
    a shuffle join is used: each hot key is salted across as many tasks as it needs, and its lookup
    rows are replicated for each salt. Hot keys are detected by sampling `rows`. When chaining
    joins, pass the materialized input as `keys_from` so sampling does not recompute earlier joins.
    """
    if lookup.size_in_bytes <= get_broadcast_threshold(rows.sparkSession):
        return rows.join(broadcast(lookup.frame), on, how)
    hot_keys = HotKeys.of(rows if keys_from is None else keys_from, on)
    if not hot_keys:
        return rows.join(lookup.frame, on, how)
    # Join keys must have the same type on both sides to produce the same hash.
    key_casts = {key: col(key).try_cast(rows.schema[key].dataType) for key in on}
    replicated_df = hot_keys.copy(lookup.frame.withColumns(key_casts))
    return (
        hot_keys.spread(rows)
        .join(replicated_df, [*on, SALT_COLUMN], how)
        .drop(SALT_COLUMN)
    )


@dataclass(frozen=True)
class HotKeys:
    """Hashes of keys that exceed the per-task row limit, with the task count (`_tasks`) for each.

    Estimates are sufficient because they only affect how work is distributed, never the results.
    """

    on: list[str]
    table: Lookup

    @classmethod
    def of(cls, rows: DataFrame, on: list[str]) -> "HotKeys":
        """Detect hot keys by sampling the key columns."""
        spark = rows.sparkSession
        max_rows_per_task = get_max_rows_per_task(spark)
        samples_per_task = min(_PROBES_PER_TASK, max_rows_per_task)
        num_tasks = least(
            ceil(count("*") / samples_per_task), lit(get_shuffle_partitions(spark))
        )
        hot_keys_df = (
            rows.select(xxhash64(*on).alias("_key_hash"))
            .sample(samples_per_task / max_rows_per_task, seed=0)
            .groupBy("_key_hash")
            .agg(num_tasks.cast("int").alias("_tasks"))
            .where(col("_tasks") > 1)
            .orderBy(desc("_tasks"))
            .limit(_MAX_SALTED_KEYS)
        )
        return cls(on, Lookup.of(hot_keys_df))

    def __bool__(self) -> bool:
        return self.table.row_count > 0

    def spread(self, rows: DataFrame) -> DataFrame:
        """Add a salt column: 0 for regular keys, or a value from 1 to `_tasks` for hot keys."""
        # Hashing the partition ID distributes even identical rows and is stable across task retries.
        atomic_cols = [
            column(field.name)
            for field in rows.schema
            if isinstance(field.dataType, AtomicType)
        ]
        salt = (
            pmod(xxhash64(spark_partition_id(), *atomic_cols), col("_tasks")).cast(
                "int"
            )
            + 1
        )
        return self._salted(rows, when(isnull("_tasks"), 0).otherwise(salt))

    def copy(self, rows: DataFrame) -> DataFrame:
        """Replicate each row for every salt value that `spread` can assign to its key."""
        salts = coalesce(sequence(lit(1), "_tasks"), array(lit(0)))
        return self._salted(rows, explode(salts))

    def _salted(self, rows: DataFrame, salt: Column) -> DataFrame:
        join_condition = xxhash64(*self.on) == col("_key_hash")
        joined_df = rows.join(broadcast(self.table.frame), join_condition, "left")
        return joined_df.select(*map(column, rows.columns), salt.alias(SALT_COLUMN))


def _estimate_size_bytes(value: Column, kind: DataType) -> Column:
    slot_size = lit(8).cast("bigint")
    if isinstance(kind, StringType | BinaryType):
        return slot_size + coalesce(octet_length(value), lit(0))
    if isinstance(kind, ArrayType):
        size = aggregate(
            value,
            slot_size,
            lambda acc, x: acc + _estimate_size_bytes(x, kind.elementType),
        )
        return coalesce(size, slot_size)
    if isinstance(kind, StructType):
        return sum(
            (_estimate_size_bytes(value[field.name], field.dataType) for field in kind),
            slot_size,
        )
    return slot_size
