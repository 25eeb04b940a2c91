"""Test sharded HNSW nearest-neighbour search against brute force."""

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows
from tillhouse.llm.hnsw import Graph
from tillhouse.llm.neighbours import (
    build_index,
    recall,
    search_brute_force,
    search_index,
)
from tillhouse.session import create_small_df
from tillhouse.sources.scratch import materialize


def create_embeddings_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_small_df(spark, rows, "vec_id long, embedding array<double>")


def brute_force_neighbours(
    vectors: dict[int, list[float]], query_ids: list[int], k: int
) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        query = vectors[query_id]
        candidates = [
            (i, v) for i, v in vectors.items() if i != query_id and len(v) == len(query)
        ]
        top_k = sorted((-float(np.dot(query, v)), i) for i, v in candidates)[:k]
        rows += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(top_k, 1)
        ]
    return rows


def test_hnsw_graph_has_high_recall_and_round_trips_through_serialization():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(4000, 24)) * rng.uniform(0.5, 2, (4000, 1))
    queries = rng.normal(size=(100, 24))
    graph = Graph.build(vectors, links=12, beam=48)
    assert [len(layer) for layer in graph.layers] == [4000, 333, 27, 2]
    approx_ids = graph.search(queries, beam=64)
    exact_ids = np.argsort(-queries @ vectors.T)[:, :10]
    assert (
        np.mean(
            [
                np.isin(expected, actual)
                for expected, actual in zip(exact_ids, approx_ids)
            ]
        )
        > 0.95
    )
    assert np.array_equal(
        Graph.from_flat(vectors, *graph.to_flat()).search(queries, 64), approx_ids
    )


def test_sharded_search_has_high_recall_on_skewed_data(spark):
    matrix = np.random.default_rng(1).normal(size=(2400, 16))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    embeddings_df = create_embeddings_df(spark, list(vectors.items()))
    index_df = materialize(build_index(embeddings_df, shard_rows=800))
    queries_df = embeddings_df.where("vec_id % 40 = 0")
    assert index_df.selectExpr(
        "count(distinct shard)", "sum(size(vec_ids))"
    ).first() == (3, 2400)

    exact_df = materialize(search_brute_force(index_df, queries_df, 10, block_rows=25))
    assert_rows(exact_df, brute_force_neighbours(vectors, list(range(0, 2400, 40)), 10))
    assert (
        recall(search_index(index_df, queries_df, 10, beam=24, block_rows=25), exact_df)
        > 0.95
    )
    assert recall(exact_df.where("rank <= 4"), exact_df) == 0.4


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_vectors = {
        -4: [1.0, 0.0],
        1: [1.0, 5.0],
        2: [1.0, -5.0],
        3: [-2.0, 0.0],
        4: [1.0, 0.0],
    }
    valid_vectors |= {5: [1.0, 2.0, 3.0], 6: [1e100, 0.0, 0.0], 7: [9.0]}
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    ignored_rows = [
        *enumerate(invalid_vectors, 10),
        (None, [1.0, 1.0]),
        (1, valid_vectors[1]),
        (3, [7.0, 7.0]),
    ]
    embeddings_df = with_conflicting_columns(
        create_embeddings_df(spark, [*valid_vectors.items(), *ignored_rows]),
        "shard",
        "vector",
    )
    neighbours_df = search_index(
        materialize(build_index(embeddings_df)), embeddings_df, 20
    )
    assert_rows(
        neighbours_df, brute_force_neighbours(valid_vectors, list(valid_vectors), 20)
    )


def test_empty_input_returns_no_neighbours(spark):
    empty_df = create_embeddings_df(spark, [])
    neighbours_df = search_index(materialize(build_index(empty_df)), empty_df, 5)
    assert neighbours_df.collect() == [] and recall(neighbours_df, neighbours_df) == 1
