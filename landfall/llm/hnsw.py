"""Hierarchical navigable small-world (HNSW) index for one shard (Malkov and Yashunin, 2018).

Search and insertion are vectorized over batches, so that the inner loops run in NumPy.
"""

import math
from dataclasses import dataclass

import numpy as np

from landfall.llm.arrays import positions_within_runs
from landfall.llm.vectors import rowwise_dot

# Memory budget for the visited-node mask of one search batch.
_VISITED_BYTES = 2**24
_MAX_BLOCK = 512


@dataclass(frozen=True)
class Graph:
    """HNSW graph of float32 unit ``vectors``, with one adjacency table per layer, padded with -1.

    Layer 0 contains all nodes, and each higher layer contains a prefix of the layer below. Vectors
    must be in random order, so that each prefix is a random sample.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> "Graph":
        """Insert the vectors in order, linking each to up to ``degree`` of ``beam`` candidates."""
        sizes = [len(vectors)]
        while sizes[-1] > degree:
            sizes.append(math.ceil(sizes[-1] / degree))
        graph = cls(
            vectors, [np.full((size, 2 * degree), -1, np.int32) for size in sizes]
        )
        num_inserted = 1
        for top_layer in reversed(range(len(sizes))):
            while num_inserted < sizes[top_layer]:
                end = min(
                    sizes[top_layer],
                    num_inserted + min(num_inserted // 4 + 1, graph.block),
                )
                graph._insert(np.arange(num_inserted, end), top_layer, degree, beam)
                num_inserted = end
        return graph

    @property
    def block(self) -> int:
        """Number of queries per search batch."""
        return min(max(_VISITED_BYTES // len(self.vectors), 1), _MAX_BLOCK)

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return ``beam`` approximate nearest neighbours per query in a batch, padded with -1."""
        queries, nearest = queries.astype(np.float32), np.zeros(
            (len(queries), 1), np.int32
        )
        for layer in reversed(range(len(self.layers))):
            nearest = self._search_layer(
                queries, nearest, layer, max(beam // 8, 1) if layer else beam
            )
        return nearest

    def _search_layer(
        self, queries: np.ndarray, entry_points: np.ndarray, layer: int, beam: int
    ) -> np.ndarray:
        """Beam-search one layer, expanding each query's best unexpanded node until none remain."""
        neighbours = self.layers[layer]
        active = np.arange(len(queries))
        # The -1 padding indexes the last column, which is marked as visited.
        visited = np.zeros((len(queries), len(neighbours) + 1), bool)
        visited[:, -1] = True
        nodes = np.full((len(queries), beam), -1, np.int32)
        cosines = np.full(nodes.shape, -np.inf, np.float32)
        frontier_scores = cosines.copy()
        candidates = entry_points
        while len(active):
            rows, columns = np.nonzero(~visited[active[:, None], candidates])
            query_ids = active[rows]
            node_ids = candidates[rows, columns]
            visited[query_ids, node_ids] = True
            scores = np.full(candidates.shape, -np.inf, np.float32)
            scores[rows, columns] = rowwise_dot(
                queries.take(query_ids, 0), self.vectors.take(node_ids, 0)
            )

            all_scores = np.hstack([cosines[active], scores])
            top_k = np.argpartition(-all_scores, beam - 1, axis=1)[:, :beam]
            top_k += np.arange(0, all_scores.size, all_scores.shape[1])[:, None]
            cosines[active] = all_scores.take(top_k)
            nodes[active] = np.hstack([nodes[active], candidates]).take(top_k)
            frontier_scores[active] = np.hstack([frontier_scores[active], scores]).take(
                top_k
            )

            next_pos = frontier_scores[active].argmax(axis=1)
            has_next = frontier_scores[active, next_pos] > -np.inf
            active = active[has_next]
            next_pos = next_pos[has_next]
            frontier_scores[active, next_pos] = -np.inf
            candidates = neighbours[nodes[active, next_pos]]
        return np.where(cosines > -np.inf, nodes, -1)

    def _insert(
        self, new_nodes: np.ndarray, top_layer: int, degree: int, beam: int
    ) -> None:
        queries = self.vectors[new_nodes]
        nearest = np.zeros((len(new_nodes), 1), np.int32)
        # Nodes in the same batch are not yet reachable through the graph, so compare them directly.
        batch_neighbours = new_nodes[
            np.argsort(-(queries @ queries.T), axis=1)[:, : degree // 2]
        ]
        batch_neighbours = np.where(
            batch_neighbours < new_nodes[:, None], batch_neighbours, -1
        )
        for layer in reversed(range(len(self.layers))):
            nearest = self._search_layer(
                queries, nearest, layer, beam if layer <= top_layer else 1
            )
            if layer <= top_layer:
                selected = self._diverse(
                    new_nodes, np.hstack([nearest, batch_neighbours]), degree
                )
                self.layers[layer][new_nodes, :degree] = selected
                self._link_back(self.layers[layer], new_nodes, selected)

    def _link_back(
        self, neighbours: np.ndarray, new_nodes: np.ndarray, selected: np.ndarray
    ) -> None:
        """Add reverse edges to the new nodes, and prune adjacency lists that overflow."""
        max_degree = neighbours.shape[1]
        rows, columns = np.nonzero(selected >= 0)
        order = np.lexsort((columns, selected[rows, columns]))
        targets = selected[rows, columns][order]
        sources = new_nodes[rows][order]
        positions = positions_within_runs(targets)
        affected, rows = np.unique(targets, return_inverse=True)
        incoming = np.full((len(affected), positions.max() + 1), -1, np.int32)
        incoming[rows, positions] = sources
        merged = -np.sort(
            -np.hstack([neighbours[affected], incoming[:, : max_degree // 2]]), axis=1
        )
        overflows = merged[:, max_degree] >= 0
        merged[overflows, :max_degree] = self._diverse(
            affected[overflows], merged[overflows], max_degree
        )
        neighbours[affected] = merged[:, :max_degree]

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, max_degree: int
    ) -> np.ndarray:
        """Select neighbours nearest first, skipping any closer to a selected one than to the node.

        This heuristic preserves edges between clusters, which plain top-k selection would drop.
        """
        cosines = rowwise_dot(self.vectors[candidates], self.vectors[nodes, None])
        cosines[candidates < 0] = -np.inf
        order = np.argsort(-cosines, axis=1)
        candidates, cosines = (
            np.take_along_axis(x, order, 1) for x in (candidates, cosines)
        )
        points = self.vectors[candidates]
        dominates = (
            points @ np.ascontiguousarray(points.transpose(0, 2, 1)) > cosines[:, None]
        )
        is_selected = candidates >= 0
        for i in range(candidates.shape[1] - 1):
            is_selected[:, i + 1 :] &= ~(
                dominates[:, i, i + 1 :] & is_selected[:, i, None]
            )
        rows, columns = np.nonzero(
            is_selected & (is_selected.cumsum(axis=1) <= max_degree)
        )
        selected = np.full((len(nodes), max_degree), -1, np.int32)
        selected[rows, positions_within_runs(rows)] = candidates[rows, columns]
        return selected
