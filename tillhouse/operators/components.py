"""Connected components by randomised contraction.

Each vertex is hashed and merged into the lowest-hash vertex it is known to be connected to; the
edges between the merged vertices form a smaller graph. The graph shrinks by a constant factor per
iteration, even along chains, and never grows (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020). Each task runs union-find on its local edges, which saves most of the
iterations. Neighbours are only aggregated or looked up, so the cost of a high-degree vertex is
linear in its edge count.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tillhouse.operators.joins import Lookup, lookup_join
from tillhouse.settings import get_max_rows_per_task
from tillhouse.sources.scratch import materialize_with_cleanup

_EDGE_COLUMNS = ["source", "target"]
# Maximum number of Arrow batches a task buffers at a time: 200,000 edges by default.
_MAX_BUFFERED_BATCHES = 20


def connected_components(edges: DataFrame) -> DataFrame:
    """Return vertex, component and component_size for a two-column DataFrame of undirected edges.

    A component is identified by its smallest vertex. Vertices with only self-loops are excluded.
    """
    return materialize_with_cleanup(
        edges.sparkSession, lambda: _compute_components(_build_simple_graph(edges))
    )


def _compute_components(graph: Lookup) -> DataFrame:
    """Contract the graph until its edges fit the per-task row limit, then finish in one task."""
    merges = []
    while graph.row_count > get_max_rows_per_task(graph.frame.sparkSession):
        merges.append(_choose_merges(graph.frame, seed=len(merges)))
        graph = _contract_graph(graph.frame, merges[-1])
    final_roots = _find_merge_candidates(
        graph.frame.coalesce(1), len(merges), None
    ).toDF("vertex", "root")
    aggs = {"component": F.min("vertex"), "component_size": count("*")}
    if not merges:
        root_window = Window.partitionBy("root")
        return final_roots.withColumns(
            {name: agg.over(root_window) for name, agg in aggs.items()}
        ).drop("root")

    roots = Lookup.of(final_roots)
    for merge_step in reversed(merges):
        joined = lookup_join(merge_step.frame, roots.named("into", "root"), ["into"])
        roots = Lookup.of(
            joined.select("vertex", coalesce("root", "into").alias("root"))
        )
    components = roots.frame.groupBy("root").agg(
        *[agg.alias(name) for name, agg in aggs.items()]
    )
    return lookup_join(roots.frame, Lookup.of(components), ["root"]).drop("root")


def _build_simple_graph(edges: DataFrame) -> Lookup:
    ordered = (
        edges.toDF(*_EDGE_COLUMNS)
        .select(least(*_EDGE_COLUMNS), greatest(*_EDGE_COLUMNS))
        .toDF(*_EDGE_COLUMNS)
    )
    return Lookup.of(ordered.where(F.col("source") != F.col("target")).distinct())


def _choose_merges(graph: DataFrame, seed: int) -> Lookup:
    """Map each vertex to its merge target (`into`), the candidate with the lowest hash."""
    merge_target = F.min(struct(xxhash64(lit(seed), "into"), "into"))["into"]
    candidates = _find_merge_candidates(graph, seed, _MAX_BUFFERED_BATCHES)
    return Lookup.of(candidates.groupBy("vertex").agg(merge_target.alias("into")))


def _find_merge_candidates(
    graph: DataFrame, seed: int, max_batches: int | None
) -> DataFrame:
    """Pair each vertex with the lowest-hash vertex reachable within each buffer of edges."""

    def find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while buffered := list(islice(batches, max_batches)):
            edges = pa.Table.from_batches(buffered)
            endpoints = [
                pa.table({"vertex": edges[col], "draw": edges[f"{col}_draw"]})
                for col in _EDGE_COLUMNS
            ]
            sorted_vertices = pc.unique(
                pa.concat_tables(endpoints).sort_by("draw")["vertex"]
            )
            pairs = np.stack(
                [
                    pc.index_in(edges[col], sorted_vertices).to_numpy()
                    for col in _EDGE_COLUMNS
                ]
            )
            parent = np.arange(len(sorted_vertices))
            while np.diff(roots := parent[pairs], axis=0).any():
                np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
                while (parent != parent[parent]).any():
                    parent = parent[parent]
            yield pa.record_batch(
                {"vertex": sorted_vertices, "into": sorted_vertices.take(parent)}
            )

    hashed_edges = graph.withColumns(
        {f"{col}_draw": xxhash64(lit(seed), col) for col in _EDGE_COLUMNS}
    )
    return hashed_edges.mapInArrow(
        find_local_roots, graph.toDF("vertex", "into").schema
    )


def _contract_graph(graph: DataFrame, merges: Lookup) -> Lookup:
    relabelled = lookup_join(graph, merges.named("source", "new_source"), ["source"])
    relabelled = lookup_join(
        relabelled, merges.named("target", "new_target"), ["target"], keys_from=graph
    )
    return _build_simple_graph(relabelled.select("new_source", "new_target"))
