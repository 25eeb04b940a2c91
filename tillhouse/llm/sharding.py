"""Sharding by extendible hashing, using only built-in Spark functions.

A bucket holds the documents whose id hashes share its bit prefix. A bucket splits on the next bit
only when it exceeds the byte limit. A document's shard is therefore determined by its id and the
directory, and shards within the limit remain stable as the corpus grows.

The directory has one slot per prefix at its global depth, which stores the local depth of the
slot's bucket. Buckets that need more bits get an additional level of slots, so that a few very
large documents do not double the whole directory.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    floor,
    left,
    lit,
    lpad,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from tillhouse.functions.numbers import total
from tillhouse.llm.columns import unique_column_name
from tillhouse.llm.labels import join_to_texts
from tillhouse.operators.joins import Lookup, lookup_join
from tillhouse.sources.scratch import materialize_if_nonempty, materialize_with_metrics
from tillhouse.sources.tables import store

HASH_BITS = 62
MAX_SHARD_BYTES = 64 * 2**20

_BITS_PER_SUBLEVEL = 8


class DirectoryLevel(NamedTuple):
    """A mapping from each `depth`-bit prefix (`slot`) to its `bucket` depth and overflow flag."""

    depth: int
    slots: Lookup


def write_shards(
    docs: DataFrame, path: str, max_bytes: int = MAX_SHARD_BYTES
) -> DataFrame:
    """Write the `assign_shards` output as one Parquet file per shard and return the stored rows."""
    return store(
        assign_shards(docs, max_bytes).repartition("shard_id"), path, "shard_id"
    )


def assign_shards(docs: DataFrame, max_bytes: int = MAX_SHARD_BYTES) -> DataFrame:
    """Add `n_bytes` (text size), `shard_id` and `shard_depth` (prefix length in bits) to each row.

    A shard id is 's' followed by the hash prefix. No shard exceeds `max_bytes` unless it holds a
    single oversized row. Rows with the same doc_id, including null, have the same hash; if they do
    not fit in one shard, they go to numbered overflow pages of their bucket. Null or empty text
    counts as 0 bytes. All rows and all other columns are preserved.
    """
    directory = build_directory(docs, max_bytes)
    slot_col, match_col, bucket_col = (
        unique_column_name(docs, name) for name in ("_slot", "_found", "_bucket")
    )
    assigned = docs.withColumn(bucket_col, lit(None))
    for depth, slots in directory:
        with_slot = assigned.withColumn(slot_col, _hash_prefix(hash_doc_id(), depth))
        joined = join_to_texts(
            with_slot, slots.named(slot_col, match_col), "left", slot_col
        )
        assigned = joined.withColumn(bucket_col, coalesce(bucket_col, match_col)).drop(
            slot_col, match_col
        )

    depth = col(bucket_col)["depth"]
    overflows = col(bucket_col)["overflows"]
    prefix_bits = left(lpad(F.bin(hash_doc_id()), HASH_BITS, "0"), depth)
    assigned = assigned.withColumns(
        {
            "n_bytes": _text_bytes(),
            "shard_depth": depth,
            "shard_id": concat(lit("s"), prefix_bits),
        }
    )
    if not all(
        slots.frame.where("bucket.overflows").isEmpty() for _, slots in directory
    ):
        assigned = assigned.where(~overflows).union(
            _assign_overflow_pages(assigned.where(overflows), max_bytes)
        )
    return assigned.drop(bucket_col)


def build_directory(docs: DataFrame, max_bytes: int) -> list[DirectoryLevel]:
    """Build the directory levels, scanning the text once and then using only hashes and sizes."""
    if max_bytes < 2:
        raise ValueError("max_bytes must be at least 2")
    unassigned, metrics = materialize_with_metrics(
        docs.select(hash_doc_id().alias("hash"), _text_bytes().alias("bytes")),
        {"bytes": total(col("bytes"))},
    )
    directory: list[DirectoryLevel] = []
    min_depth = 0
    depth = (metrics["bytes"] // max_bytes).bit_length() + 1
    while unassigned is not None:
        depth = min(depth, HASH_BITS)
        with_slot = unassigned.withColumn("slot", _hash_prefix(col("hash"), depth))
        directory.append(
            DirectoryLevel(
                depth,
                Lookup.of(
                    _build_directory_slots(with_slot, min_depth, depth, max_bytes)
                ),
            )
        )
        unmatched = lookup_join(with_slot, directory[-1].slots, ["slot"], "left_anti")
        unassigned = materialize_if_nonempty(unmatched.drop("slot"))
        min_depth = depth + 1
        depth = depth + _BITS_PER_SUBLEVEL
    return directory


def hash_doc_id() -> Column:
    """Hash doc_id for shard assignment. Text is excluded, so duplicate texts do not cause skew."""
    return shiftrightunsigned(xxhash64("doc_id"), 64 - HASH_BITS)


def _build_directory_slots(
    df: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Compute all bucket splits in a depth range at once, from the bucket sizes at `max_depth`."""
    agg_funcs = {"bytes": F.sum, "rows": F.sum, "low": F.min, "high": F.max}
    agg_exprs = [func(name).alias(name) for name, func in agg_funcs.items()]
    row_stats = df.withColumns(
        {"rows": lit(1), "low": col("hash"), "high": col("hash")}
    )
    buckets = (
        row_stats.groupBy("slot")
        .agg(*agg_exprs)
        .withColumn("depth", explode(sequence(lit(min_depth), lit(max_depth))))
        .groupBy("depth", _hash_prefix(col("low"), col("depth")).alias("prefix"))
        .agg(*agg_exprs)
    )

    def should_split(size: Column, min_hash: Column, max_hash: Column) -> Column:
        return (size > max_bytes) & (min_hash < max_hash)

    sibling_window = Window.partitionBy("depth", shiftright("prefix", 1))
    stat_names = "bytes low high"
    parent_stats = [
        agg_funcs[name](name).over(sibling_window) for name in stat_names.split()
    ]
    flagged = buckets.withColumn(
        "reached", (col("depth") == min_depth) | should_split(*parent_stats)
    )
    leaves = flagged.where(
        col("reached") & ~should_split(*map(col, stat_names.split()))
    )

    num_slots = call_function(
        "shiftleft", lit(1).cast("long"), max_depth - col("depth")
    )
    slots = sequence(col("prefix") * num_slots, (col("prefix") + 1) * num_slots - 1)
    overflows = (col("bytes") > max_bytes) & (col("rows") > 1)
    bucket = struct("depth", overflows.alias("overflows"))
    return leaves.select(explode(slots).alias("slot"), bucket.alias("bucket"))


def _assign_overflow_pages(df: DataFrame, max_bytes: int) -> DataFrame:
    """Assign overflow pages per input partition, so that no task gets all rows of a hot key."""
    partition_col = unique_column_name(df, "_source")
    half_limit = max_bytes // 2
    window = Window.partitionBy("shard_id", partition_col).orderBy("n_bytes")
    preceding_bytes = F.sum("n_bytes").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    # Rows starting in the same half-limit interval share a page; rows over half the limit get their own.
    page = floor(zeroifnull(preceding_bytes) / half_limit) + (
        col("n_bytes") > half_limit
    ).cast("int")
    with_partition = df.withColumn(partition_col, spark_partition_id())
    return with_partition.withColumn(
        "shard_id", concat_ws("-", "shard_id", partition_col, page)
    ).drop(partition_col)


def _hash_prefix(hash_value: Column, depth: Column | int) -> Column:
    return call_function("shiftright", hash_value, lit(HASH_BITS) - depth)


def _text_bytes() -> Column:
    return zeroifnull(octet_length(col("text").cast("string"))).cast("long")
