"""Approximate nearest neighbour search by inner product, using one HNSW graph per shard.

Vectors are hash-partitioned into shards by id, and a task builds each shard's graph. Every block
of queries then searches every shard, and the per-shard top-k results are merged.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from tillhouse.llm import ragged
from tillhouse.llm.hnsw import Graph
from tillhouse.operators.ranking import top_n_per_group
from tillhouse.session import add_library_to_worker_path
from tillhouse.sources.scratch import materialize_with_metrics

# Takes a shard's rows and vectors, and returns a function that finds candidate nodes per query.
FinderFactory = Callable[[pa.Table, np.ndarray], Callable[[np.ndarray], np.ndarray]]

# Small datasets are still sharded to build in parallel: maximum shards, minimum rows per shard.
_PARALLEL_SHARDS, _SMALLEST_SHARD = 8, 1000
_QUERY_BATCH_SIZE = 256
_SHARD_COLUMNS = ["dimension", "shard"]
_INDEX_SCHEMA = (
    "dimension int, shard int, node int, vec_ids array<long>, vector array<double>, "
    "layers int, neighbours array<int>"
)
_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def build_index(
    embeddings: DataFrame, shard_rows: int = 20_000, links: int = 16, beam: int = 64
) -> DataFrame:
    """Index a DataFrame of vec_id and embedding; persist the result before searching it.

    Each row is a node: a distinct vector of a shard, the `vec_ids` that share it, and its slice of
    the flat `neighbours` array. Rows with a null id are dropped, as are vectors that are null, zero
    or contain null or non-finite values. If an id has several vectors, the one that sorts first is
    used. Vectors of different dimensions go to different graphs. Other columns are ignored.
    """
    if links < 2:
        raise ValueError("links must be at least 2")
    add_library_to_worker_path(embeddings.sparkSession)
    vectors, vector_count = _prepare_embeddings(embeddings)
    num_shards = max(
        math.ceil(vector_count / shard_rows),
        min(vector_count // _SMALLEST_SHARD, _PARALLEL_SHARDS),
        1,
    )

    def build_shard(rows: pa.Table) -> pa.Table:
        return _build_shard_nodes(rows.sort_by("vec_id"), links, beam)

    sharded = vectors.withColumn("shard", _hash_partition_id(num_shards))
    return sharded.groupBy(*_SHARD_COLUMNS).applyInArrow(build_shard, _INDEX_SCHEMA)


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam: int = 192,
    block_rows: int = 50_000,
) -> DataFrame:
    """Return each query's approximate top `k` as query_id, 1-based rank, vec_id and score.

    Queries are preprocessed like the input of `build_index`. A query never matches its own id or
    vectors of another dimension, and gets all candidates if there are fewer than `k`. Scores are
    exact inner products in double precision, and ties go to the smaller vec_id.
    """

    def make_graph_finder(nodes: pa.Table, vectors: np.ndarray) -> Callable:
        graph = Graph.from_flat(
            vectors, _flatten_to_numpy(nodes["neighbours"]), nodes["layers"].to_numpy()
        )
        return partial(graph.search, beam=max(beam, k + 1))

    return _search(index, queries, k, block_rows, make_graph_finder)


def search_brute_force(
    index: DataFrame, queries: DataFrame, k: int, block_rows: int = 50_000
) -> DataFrame:
    """Score every vector to get the exact top `k`, the ground truth for `search_index` recall."""

    def make_scan_finder(nodes: pa.Table, vectors: np.ndarray) -> Callable:
        id_order = np.argsort([ids[0] for ids in nodes["vec_ids"].to_pylist()])
        negated_vectors = -vectors[id_order].T
        return lambda query_vectors: id_order[
            np.argsort(query_vectors @ negated_vectors, kind="stable")[:, : k + 1]
        ]

    return _search(index, queries, k, block_rows, make_scan_finder)


def recall(retrieved: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of true neighbours that were retrieved, or 1 if there are none."""
    hits = retrieved.select("query_id", "vec_id", lit(1).alias("hit"))
    hit_rate = coalesce(avg(zeroifnull("hit")), lit(1.0))
    return (
        ground_truth.join(hits, ["query_id", "vec_id"], "left").agg(hit_rate).first()[0]
    )


def _prepare_embeddings(embeddings: DataFrame) -> tuple[DataFrame, int]:
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    is_valid = col("vec_id").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    by_id = embeddings.where(is_valid).groupBy(
        col("vec_id").cast("long").alias("vec_id")
    )
    vectors = by_id.agg(F.min(vector).alias("vector")).withColumn(
        "dimension", size("vector")
    )
    materialized, metrics = materialize_with_metrics(vectors, {"rows": count("*")})
    return materialized, metrics["rows"]


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))


def _build_shard_nodes(rows: pa.Table, links: int, beam: int) -> pa.Table:
    # Deduplicate vectors, or the duplicates would fill each other's neighbour slots.
    distinct, row_to_node = np.unique(
        _to_vector_matrix(rows), axis=0, return_inverse=True
    )
    permutation = np.random.default_rng(0).permutation(len(distinct))
    vectors = distinct[permutation]
    row_to_node = permutation.argsort()[row_to_node.ravel()]
    neighbours, layer_counts = Graph.build(vectors, links, beam).to_flat()
    ids = rows["vec_id"].to_numpy()[row_to_node.argsort(kind="stable")]
    nodes = np.arange(len(vectors) + 1, dtype=np.int32)
    slots_per_layer = len(neighbours) // layer_counts.sum()
    columns = {
        "node": nodes[:-1],
        "vec_ids": ragged.to_lists(
            ids, ragged.lengths_to_offsets(np.bincount(row_to_node))
        ),
        "vector": ragged.to_lists(vectors.ravel(), nodes * vectors.shape[1]),
        "layers": layer_counts.astype(np.int32),
        "neighbours": ragged.to_lists(
            neighbours, ragged.lengths_to_offsets(layer_counts * slots_per_layer)
        ),
    }
    return pa.table(
        {name: rows[name][: len(vectors)] for name in _SHARD_COLUMNS} | columns
    )


def _search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    block_rows: int,
    make_finder: FinderFactory,
) -> DataFrame:
    add_library_to_worker_path(index.sparkSession)
    query_vectors, query_count = _prepare_embeddings(queries)
    num_blocks = max(math.ceil(query_count / block_rows), 1)
    num_shards = index.agg(zeroifnull(F.max("shard"))).first()[0] + 1

    def search_shard(nodes: pa.Table, block: pa.Table) -> pa.Table:
        if not len(nodes) or not len(block):
            return _HITS_SCHEMA.empty_table()
        nodes = nodes.sort_by("node")
        vectors = _to_vector_matrix(nodes)
        ids_by_node = nodes["vec_ids"].combine_chunks()
        find_candidates = make_finder(nodes, vectors)
        batches = (
            block.slice(start, _QUERY_BATCH_SIZE)
            for start in range(0, len(block), _QUERY_BATCH_SIZE)
        )
        hits = [
            _select_top_k(
                batch,
                find_candidates(_to_vector_matrix(batch)),
                vectors,
                ids_by_node,
                k,
            )
            for batch in batches
        ]
        return pa.concat_tables(hits)

    graphs = index.withColumn("block", _explode_partition_ids(num_blocks)).groupBy(
        *_SHARD_COLUMNS, "block"
    )
    replicated_queries = query_vectors.withColumn(
        "block", _hash_partition_id(num_blocks)
    ).withColumn("shard", _explode_partition_ids(num_shards))
    hits = graphs.cogroup(
        replicated_queries.groupBy(*_SHARD_COLUMNS, "block")
    ).applyInArrow(search_shard, "query_id long, vec_id long, score double")
    merged = top_n_per_group(hits, ["query_id"], [desc("score"), "vec_id"], k)
    return merged.select("query_id", col("rank_no").alias("rank"), "vec_id", "score")


def _select_top_k(
    queries: pa.Table,
    nodes: np.ndarray,
    vectors: np.ndarray,
    ids_by_node: pa.ListArray,
    k: int,
) -> pa.Table:
    """Score each query's candidate nodes exactly, and return the top `k` of their vector ids."""
    # Sum dimensions in a fixed order so that equal vectors get identical scores in every shard.
    scores = np.zeros(nodes.shape)
    for query_values, node_values in zip(_to_vector_matrix(queries).T, vectors.T):
        scores += query_values[:, None] * node_values[nodes]

    offsets = ids_by_node.offsets.to_numpy()
    sizes = np.minimum(np.diff(offsets), k + 1)[nodes]
    vec_ids = ids_by_node.values.to_numpy()[
        ragged.concat_ranges(offsets[nodes].ravel(), sizes.ravel())
    ]
    query_ids = np.repeat(queries["vec_id"].to_numpy(), sizes.sum(axis=1))
    scores = np.repeat(scores, sizes.ravel())
    order = np.lexsort([vec_ids, -scores, query_ids])
    order = order[vec_ids[order] != query_ids[order]]
    top_k = order[
        np.arange(len(order)) - query_ids[order].searchsorted(query_ids[order]) < k
    ]
    return pa.table(
        [query_ids[top_k], vec_ids[top_k], scores[top_k]], schema=_HITS_SCHEMA
    )


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy()


def _to_vector_matrix(rows: pa.Table) -> np.ndarray:
    return _flatten_to_numpy(rows["vector"]).reshape(len(rows), -1)
