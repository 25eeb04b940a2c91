"""Find connected components within groups, without any one task or output holding all pairs.

Each task compares the pairs in one tile, skips those already connected, and emits only each
member's root. A group that fits in one block is a single tile. Larger groups take up to three steps:

1. Split the group into small slices that share one randomly chosen anchor. This resolves a group of
   near-duplicates in linear time. Members left outside the anchor's component are unmatched.
2. If there are unmatched members, drop those that provably have no match, also in linear time.
3. Compare each block of the remaining unmatched members with every other block.

Every pair is therefore compared, ruled out or already connected, and no cap is applied.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import chain, groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from tillhouse.operators.joins import Lookup, lookup_join
from tillhouse.session import add_library_to_worker_path
from tillhouse.sources.scratch import materialize

# Takes a tile's payload columns and returns a function (member, candidates) -> matching candidates.
MatcherFactory = Callable[..., Callable[[int, np.ndarray], np.ndarray]]

_MEMBER_COLUMNS = ["group", "anchor", "slices", "doc_id", "weight", "root"]
_SLICES_PER_BLOCK = 16
_ROWS_PER_BATCH = 10_000


def link_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    judge: MatcherFactory,
    loners: Callable[[DataFrame], DataFrame],
    block_weight: int,
) -> DataFrame:
    """Return (doc_id, root) edges with the same connectivity as each group's matching pairs.

    `members` has group, doc_id and an integer `weight`, the block capacity that the member uses.
    `payloads` has doc_id followed by the columns passed to `judge`. `loners` takes a DataFrame of
    doc_ids and returns those that cannot match any of the others.
    """
    add_library_to_worker_path(members.sparkSession)
    anchored_df = lookup_join(
        members, _deduplicate_groups(members, block_weight), ["group"], "inner"
    )
    is_anchor = col("doc_id") == col("anchor")
    num_slices = col("slices")
    slice_ids = when(is_anchor, _below(num_slices)).otherwise(
        array(_assign_block(num_slices))
    )
    unlinked_df = anchored_df.withColumn("root", col("doc_id"))
    linked_df = materialize(_link_tile_members(unlinked_df, slice_ids, payloads, judge))

    unresolved_df = _find_unresolved_members(
        linked_df.where(num_slices > 1), block_weight
    )
    if unresolved_df is not None:
        candidates_df = unresolved_df.join(
            loners(unresolved_df.select("doc_id")), "doc_id", "left_anti"
        )
        unresolved_df = _find_unresolved_members(
            materialize(candidates_df.select(*_MEMBER_COLUMNS).distinct()), block_weight
        )
    if unresolved_df is not None:
        linked_df = linked_df.union(
            _link_tile_members(unresolved_df, _stray_tiles(), payloads, judge)
        )
    return linked_df.where(col("doc_id") != col("root")).select("doc_id", "root")


def _deduplicate_groups(members: DataFrame, block_weight: int) -> Lookup:
    """Return the groups with more than one member, deduplicated by membership."""
    id_hash = xxhash64("doc_id")
    num_blocks = ceil(F.sum("weight") / block_weight)
    groups = members.groupBy("group").agg(
        F.count("*").alias("size"),
        bit_xor(id_hash).alias("roster"),
        min_by("doc_id", id_hash).alias("anchor"),
        when(num_blocks > 1, num_blocks * _SLICES_PER_BLOCK)
        .otherwise(1)
        .alias("slices"),
    )
    by_membership = groups.where(col("size") > 1).groupBy(
        "size", "roster", "anchor", "slices"
    )
    return Lookup.of(
        by_membership.agg(F.min("group").alias("group")).select(
            "group", "anchor", "slices"
        )
    )


def _find_unresolved_members(members: DataFrame, block_weight: int) -> DataFrame | None:
    """Return all rows of groups with unmatched members, adding block counts; None if none exist."""

    def count_blocks(condition: Column) -> Column:
        return ceil(F.sum(col("weight") * condition.cast("int")) / block_weight)

    block_counts = [
        count_blocks(_is_outside_anchor_component()).alias("stray_blocks"),
        count_blocks(~_is_outside_anchor_component()).alias("other_blocks"),
    ]
    groups = Lookup.of(
        members.groupBy("group").agg(*block_counts).where(col("stray_blocks") > 0)
    )
    return (
        lookup_join(members, groups, ["group"], "inner") if groups.row_count else None
    )


def _stray_tiles() -> Column:
    """Return a member's tile ids, pairing each unmatched block with itself and every other block."""
    unmatched_blocks = col("stray_blocks")
    matched_blocks = col("other_blocks")
    num_blocks = unmatched_blocks + matched_blocks
    block_id = when(
        _is_outside_anchor_component(), _assign_block(unmatched_blocks)
    ).otherwise(unmatched_blocks + _assign_block(matched_blocks))
    paired_ids = _below(
        when(_is_outside_anchor_component(), num_blocks).otherwise(unmatched_blocks)
    )
    return transform(
        paired_ids, lambda x: least(block_id, x) * num_blocks + greatest(block_id, x)
    )


def _is_outside_anchor_component() -> Column:
    return col("root") != col("anchor")


def _assign_block(num_blocks: Column) -> Column:
    return pmod(xxhash64("doc_id", "group"), num_blocks)


def _below(count: Column) -> Column:
    return sequence(lit(0), count - 1)


def _link_tile_members(
    members: DataFrame, tile_ids: Column, payloads: DataFrame, judge: MatcherFactory
) -> DataFrame:
    """Return each tile's members, assigning each the root of the first member in its component."""
    payload_cols = payloads.columns[1:]

    def match_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        by_tile = (
            list(zip(*tile))[1:] for _, tile in groupby(rows, key=lambda row: row[:2])
        )
        linked_rows = chain.from_iterable(
            zip(
                groups,
                anchors,
                slices,
                ids,
                weights,
                _resolve_roots(roots, judge(*payload)),
            )
            for groups, anchors, slices, ids, weights, roots, *payload in by_tile
        )
        while batch_rows := list(islice(linked_rows, _ROWS_PER_BATCH)):
            yield pa.record_batch(
                list(np.array(batch_rows, np.int64).T), names=_MEMBER_COLUMNS
            )

    return (
        members.join(payloads, "doc_id")
        .select(explode(tile_ids).alias("tile"), *_MEMBER_COLUMNS, *payload_cols)
        .repartition("group", "tile")
        .sortWithinPartitions("group", "tile", _is_outside_anchor_component(), "doc_id")
        .mapInArrow(
            match_tiles, ", ".join(f"`{name}` long" for name in _MEMBER_COLUMNS)
        )
    )


def _resolve_roots(
    roots: Sequence[int], matcher: Callable[[int, np.ndarray], np.ndarray]
) -> list[int]:
    first_index_by_root: dict[int, int] = {}
    components = np.array(
        [first_index_by_root.setdefault(root, i) for i, root in enumerate(roots)]
    )
    for probe in range(len(roots) - 1):
        if not components.any():
            break
        candidates = (
            probe + 1 + np.flatnonzero(components[probe + 1 :] != components[probe])
        )
        if len(candidates) and len(matches := matcher(probe, candidates)):
            merge_mask = np.zeros(len(roots), bool)
            merge_mask[components[matches]] = merge_mask[components[probe]] = True
            components[merge_mask[components]] = merge_mask.argmax()
    return [roots[component] for component in components]
