"""Near-duplicate detection using MinHash LSH, odd sketches and exact verification.

1. Sketch every text in one pass, and deduplicate texts with identical shingle sets.
2. Treat sets that share an LSH band as candidates, and filter the pairs by their odd sketches.
3. Cluster the remaining pairs. Only their texts are read again, and each full shingle set is
   shuffled to its one candidate cluster, where matches are verified exactly.
4. Compute connected components over the verified matches and the exact duplicates.

There are no false positives. The false negative rate is at most about 1 in 100,000 for a pair
exactly at the threshold, and far lower above it.
"""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    ceil,
    coalesce,
    col,
    count,
    equal_null,
    explode,
    first,
    least,
    lit,
    max_by,
    octet_length,
    struct,
)

from tillhouse.functions.columns import column
from tillhouse.llm.columns import (
    unique_column_name,
    sanitized_text,
    with_computed_columns,
)
from tillhouse.llm.group_links import link_within_groups
from tillhouse.llm.labels import join_to_texts
from tillhouse.llm.odd_sketches import SimilarityConfig, estimate_similarity
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import Lookup, lookup_join
from tillhouse.sources.scratch import materialize, materialize_with_cleanup

BLOCK_DOCS = 1024

# This many shingles count as one document towards a block's size, which also bounds its bytes.
_SHINGLES_PER_DOC = 1024
_SKETCH_SCHEMA = "n_shingles long, digest binary, bands array<long>, sketch binary"


def near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_docs: int = BLOCK_DOCS,
) -> DataFrame:
    """Return doc_id, n_shingles, component_id (the component's minimum id) and kept for each row.

    Rows with a null or empty text, or a null doc_id, match nothing and are kept. Rows that share
    an id are treated as one document, which can match on any of its texts. Other columns are
    ignored. A task holds about two blocks of `block_docs` at a time; the block size does not
    affect the result.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    return materialize_with_cleanup(
        docs.sparkSession, lambda: _find_components(texts, similarity, block_docs)
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `near_duplicates` keeps, with all their columns.

    If several rows share a kept id, only the one whose text sorts last is returned.
    """
    by_id = (
        near_duplicates(docs, similarity)
        .where(col("doc_id").isNotNull())
        .groupBy("doc_id")
    )
    id_stats = by_id.agg(bool_and("kept").alias("kept"), count("*").alias("rows"))
    affected_ids = Lookup.of(
        id_stats.where(~col("kept") | (col("rows") > 1)).drop("rows")
    )
    columns = [column(name) for name in docs.columns]
    unaffected_docs = join_to_texts(
        docs, affected_ids.select("doc_id"), "left_anti"
    ).select(columns)
    repeated_ids = affected_ids.where(col("kept")).select("doc_id")
    if repeated_ids.frame.isEmpty():
        return unaffected_docs
    row_col = unique_column_name(docs, "_row")
    max_text_row = max_by(struct(*columns), sanitized_text()).alias(row_col)
    deduplicated = (
        join_to_texts(docs, repeated_ids, "left_semi")
        .groupBy("doc_id")
        .agg(max_text_row)
    )
    return unaffected_docs.union(deduplicated.select(f"{row_col}.*"))


def _find_components(
    texts: DataFrame, similarity: SimilarityConfig, block_docs: int
) -> DataFrame:
    with_sketches = with_computed_columns(
        texts, sanitized_text(), SimilarityConfig.sketch, similarity, _SKETCH_SCHEMA
    )
    sketched = materialize(with_sketches.drop("text"))
    distinct_sets, duplicate_edges = _deduplicate_shingle_sets(sketched)
    find_edges = partial(
        link_within_groups,
        judge=partial(_make_matcher, similarity),
        loners=partial(_find_unmatchable_docs, texts, sketched, similarity),
        block_weight=block_docs,
    )

    buckets = distinct_sets.select(
        explode("bands").alias("group"), "doc_id", lit(1).alias("weight")
    )
    clusters = connected_components(
        find_edges(buckets, distinct_sets.select("doc_id", "sketch"))
    )
    full_sets = _build_full_shingle_sets(texts, clusters, similarity, block_docs)
    edges = find_edges(
        full_sets.drop("sketch", "shingles"),
        full_sets.select("doc_id", "sketch", "shingles"),
    )
    components = Lookup.of(
        connected_components(edges.union(duplicate_edges)).drop("component_size")
    )

    sizes = sketched.select("doc_id", "n_shingles")
    joined = lookup_join(sizes, components.named("doc_id", "component_id"), ["doc_id"])
    labelled = joined.withColumn("component_id", coalesce("component_id", "doc_id"))
    return labelled.withColumn("kept", equal_null("doc_id", "component_id"))


def _deduplicate_shingle_sets(sketched: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each distinct set under its minimum doc_id, and edges from duplicates to that id."""
    valid_docs = sketched.where(col("doc_id").isNotNull() & (col("n_shingles") > 0))
    sketch_aggs = [first(name).alias(name) for name in ("bands", "sketch")]
    id_aggs = [F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last_id")]
    distinct_sets = materialize(
        valid_docs.groupBy("digest").agg(*id_aggs, *sketch_aggs)
    )
    duplicated_sets = distinct_sets.where(col("doc_id") < col("last_id"))
    canonical_ids = Lookup.of(
        duplicated_sets.select("digest", col("doc_id").alias("root"))
    )
    duplicates = lookup_join(
        valid_docs.select("doc_id", "digest"), canonical_ids, ["digest"], "inner"
    )
    return distinct_sets, duplicates.select("doc_id", "root")


def _build_full_shingle_sets(
    texts: DataFrame, clusters: DataFrame, similarity: SimilarityConfig, block_docs: int
) -> DataFrame:
    """Return the group, weight, sketch and shingles of each document in a candidate cluster."""
    groups = Lookup.of(clusters.select("vertex", "component")).named("doc_id", "group")
    candidates = join_to_texts(texts, groups, "inner")
    schema = "sketch binary, shingles binary"
    full_sets = with_computed_columns(
        candidates, sanitized_text(), SimilarityConfig.full_sets, similarity, schema
    )
    size = octet_length("shingles") / 8
    weight = least(ceil(size / _SHINGLES_PER_DOC), lit(block_docs))
    return materialize(
        full_sets.drop("text").where(size > 0).distinct().withColumn("weight", weight)
    )


def _find_unmatchable_docs(
    texts: DataFrame, sketched: DataFrame, similarity: SimilarityConfig, ids: DataFrame
) -> DataFrame:
    """Return the documents in `ids` that have too many unshared shingles to match any other.

    This prunes LSH buckets of texts that only have a passage in common.
    """
    candidates = join_to_texts(texts, Lookup.of(ids.distinct()), "left_semi")
    schema = "shingles array<long>"
    shingled = with_computed_columns(
        candidates, sanitized_text(), SimilarityConfig.shingle_lists, similarity, schema
    )
    by_shingle = shingled.select(
        "doc_id", explode("shingles").alias("shingle")
    ).groupBy("shingle")
    id_ranges = by_shingle.agg(
        F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last_id")
    )
    unshared_counts = (
        id_ranges.where(col("doc_id") == col("last_id")).groupBy("doc_id").count()
    )

    size = F.max("n_shingles")
    too_few_shared = 100 * (size - F.max("count")) < similarity.percent * size
    is_unmatchable = (too_few_shared & (F.min("digest") == F.max("digest"))).alias(
        "is_loner"
    )
    by_id = lookup_join(
        sketched, Lookup.of(unshared_counts), ["doc_id"], "inner"
    ).groupBy("doc_id")
    return by_id.agg(is_unmatchable).where("is_loner").select("doc_id")


def _make_matcher(
    similarity: SimilarityConfig,
    sketches: Sequence[bytes],
    shingles: Sequence[bytes] = (),
) -> Callable[[int, np.ndarray], np.ndarray]:
    """Build a tile's matcher: filter by odd sketch, then verify exactly if shingles are given."""
    sketch_words = np.frombuffer(b"".join(sketches), np.uint64).reshape(
        len(sketches), -1
    )
    sets = [np.frombuffer(buffer, np.uint64) for buffer in shingles]
    min_estimate = similarity.least_estimate

    def find_matches(probe: int, candidates: np.ndarray) -> np.ndarray:
        candidates = candidates[
            estimate_similarity(sketch_words[probe], sketch_words[candidates])
            >= min_estimate
        ]
        if not sets or not len(candidates):
            return candidates
        return candidates[
            similarity.holds(sets[probe], [sets[idx] for idx in candidates])
        ]

    return find_matches
