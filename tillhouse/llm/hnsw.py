"""Hierarchical navigable small-world (HNSW) graph for inner-product search on one shard.

Based on Malkov and Yashunin, "Efficient and robust approximate nearest neighbor search using
Hierarchical Navigable Small World graphs", 2018. To keep all operations vectorised, queries are
searched together and nodes are inserted in batches that are small relative to the graph.

Nodes must be in random order. Each layer then holds a prefix of the nodes in the layer below, and
is stored as a flat array with a fixed number of neighbour slots per node.
"""

from dataclasses import dataclass

import numpy as np

NO_NODE = -1

_INSERT_BATCH_SIZE = 512
# Maximum batch size as a fraction of the graph, since nodes in a batch cannot select each other.
_BATCH_FRACTION = 1 / 6
_EXPANSION_BATCH_SIZE = 8
_DESCENT_BEAM_WIDTH = 4


@dataclass(frozen=True)
class Graph:
    """An HNSW index of scaled float32 vectors and per-layer neighbours, bottom layer first."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, links: int, beam: int) -> "Graph":
        """Build a graph, linking each node to `links` of its `beam` nearest candidates.

        Each node has room for another `links` reverse edges.
        """
        sizes = [len(vectors)]
        while sizes[-1] >= 2 * links:
            sizes.append(sizes[-1] // links)
        empty_layers = [np.full((size, 2 * links), NO_NODE, np.int32) for size in sizes]
        graph = cls(_max_abs_scale(vectors), empty_layers)
        start = 1
        while start < len(vectors):
            end = min(
                start + int(np.clip(start * _BATCH_FRACTION, 1, _INSERT_BATCH_SIZE)),
                len(vectors),
            )
            graph._insert(np.arange(start, end), links, beam)
            start = end
        # Add a ring to each layer so that every node stays reachable after pruning.
        rings = [np.roll(np.arange(size, dtype=np.int32), -1) for size in sizes]
        return cls(
            graph.vectors, [np.column_stack(pair) for pair in zip(graph.layers, rings)]
        )

    @classmethod
    def from_flat(
        cls, vectors: np.ndarray, neighbours: np.ndarray, layer_counts: np.ndarray
    ) -> "Graph":
        """Rebuild a graph from its vectors and the output of `to_flat`."""
        slots = neighbours.reshape(layer_counts.sum(), -1)
        offsets = np.cumsum(layer_counts) - layer_counts
        layers = [
            slots[offsets[layer_counts > level] + level]
            for level in range(layer_counts.max())
        ]
        return cls(_max_abs_scale(vectors), layers)

    def to_flat(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all neighbour slots, ordered by node then layer, and each node's layer count."""
        nodes = np.concatenate([np.arange(len(layer)) for layer in self.layers])
        return np.vstack(self.layers)[
            nodes.argsort(kind="stable")
        ].ravel(), np.bincount(nodes)

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the `beam` nearest nodes found for each query, or all nodes if there are fewer."""
        queries = _max_abs_scale(queries, axis=1)
        nodes = np.zeros((len(queries), 1), np.int32)
        for layer in self.layers[:0:-1]:
            nodes = self._search_layer(layer, queries, nodes, _DESCENT_BEAM_WIDTH)
        return self._search_layer(
            self.layers[0], queries, nodes, min(beam, len(self.vectors))
        )

    def _insert(self, nodes: np.ndarray, links: int, beam: int) -> None:
        candidates = np.zeros((len(nodes), 1), np.int32)
        for layer in self.layers[::-1]:
            in_layer = nodes < len(layer)
            width = beam if in_layer.any() else _DESCENT_BEAM_WIDTH
            candidates = self._search_layer(
                layer, self.vectors[nodes], candidates, max(width, links)
            )
            if in_layer.any():
                layer[nodes[in_layer], :links] = self._diverse(
                    nodes[in_layer], candidates[in_layer], links
                )
                self._link_back(layer, nodes[in_layer], links)

    def _search_layer(
        self, layer: np.ndarray, queries: np.ndarray, candidates: np.ndarray, beam: int
    ) -> np.ndarray:
        rows = np.arange(len(queries))[:, None]
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, NO_NODE] = True
        nodes = np.full((len(queries), beam), NO_NODE, np.int32)
        scores = np.full(nodes.shape, -np.inf, np.float32)
        pending = np.zeros(nodes.shape, bool)
        while True:
            candidates = np.sort(candidates, axis=1)
            unvisited = ~visited[rows, candidates] & (
                np.diff(candidates, axis=1, prepend=NO_NODE) != 0
            )
            query_ids = unvisited.nonzero()[0]
            node_ids = candidates[unvisited]
            visited[query_ids, node_ids] = True
            candidate_scores = np.full(candidates.shape, -np.inf, np.float32)
            candidate_scores[unvisited] = np.einsum(
                "ij,ij->i", queries[query_ids], self.vectors[node_ids]
            )

            scores = np.hstack([scores, candidate_scores])
            best = np.argpartition(-scores, beam - 1, axis=1)[:, :beam]
            nodes = np.hstack([nodes, np.where(unvisited, candidates, NO_NODE)])[
                rows, best
            ]
            scores = scores[rows, best]
            pending = np.hstack([pending, unvisited])[rows, best]
            if not pending.any():
                return nodes
            to_expand = np.argsort(np.where(pending, -scores, np.inf), axis=1)[
                :, :_EXPANSION_BATCH_SIZE
            ]
            neighbours = np.where(
                pending[rows, to_expand, None], layer[nodes[rows, to_expand]], NO_NODE
            )
            candidates, pending[rows, to_expand] = (
                neighbours.reshape(len(queries), -1),
                False,
            )

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select neighbours, preferring those closer to the node than to any already selected."""
        rows = np.arange(len(nodes))[:, None]
        similarity = np.einsum(
            "ijk,ik->ij", self.vectors[candidates], self.vectors[nodes]
        )
        similarity[candidates == NO_NODE] = -np.inf
        order = np.argsort(-similarity, axis=1)
        candidates = candidates[rows, order]
        similarity = similarity[rows, order]
        vectors = self.vectors[candidates]
        dominates = np.triu(
            vectors @ vectors.transpose(0, 2, 1) > similarity[:, None, :], 1
        )
        pruned = candidates == NO_NODE
        for rank in range(candidates.shape[1]):
            pruned |= dominates[:, rank] & ~pruned[:, rank, None]
        return candidates[rows, np.argsort(pruned, axis=1, kind="stable")[:, :count]]

    def _link_back(self, layer: np.ndarray, nodes: np.ndarray, links: int) -> None:
        """Add reverse edges, at most `links` per neighbour per round, pruning on overflow."""
        neighbours = layer[nodes, :links].ravel()
        sources = np.repeat(nodes, links)
        order = np.argsort(neighbours, kind="stable")[
            np.count_nonzero(neighbours == NO_NODE) :
        ]
        neighbours = neighbours[order]
        sources = sources[order]
        rounds, slots = np.divmod(
            np.arange(len(neighbours)) - neighbours.searchsorted(neighbours), links
        )
        for round_index in range(rounds.max(initial=-1) + 1):
            in_round = rounds == round_index
            targets, rows = np.unique(neighbours[in_round], return_inverse=True)
            incoming = np.full(
                (len(targets), slots[in_round].max() + 1), NO_NODE, np.int32
            )
            incoming[rows, slots[in_round]] = sources[in_round]
            merged = -np.sort(-np.hstack([layer[targets], incoming]), axis=1)
            overflow = merged[:, 2 * links] != NO_NODE
            layer[targets] = merged[:, : 2 * links]
            layer[targets[overflow]] = self._diverse(
                targets[overflow], merged[overflow], 2 * links
            )


def _max_abs_scale(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    return (vectors / np.abs(vectors).max(axis, keepdims=True)).astype(np.float32)
