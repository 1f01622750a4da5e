"""A hierarchical navigable small world (HNSW) index (Malkov and Yashunin, 2018) for unit vectors.

Searches and insertions are batched so that every step is vectorized. Input vectors must be in
random order because each layer contains a prefix of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from wardsift.llm.kernels.arrays import (
    lengths_to_parent_indices,
    concat_ranges,
    find_runs,
)

# Maximum neighbors per node in each layer. Unused slots are padded with self-loops.
DEGREE = 24

_LAYER_RATIO = 16
_INSERT_BEAM = 32
_INSERT_BATCH = 512
# Size limits for the visited matrix (queries x nodes) and the vector values gathered at once.
_MAX_VISITED_CELLS = 1 << 22
_MAX_GATHERED_VALUES = 1 << 18


def layer_sizes(n_nodes: int) -> list[int]:
    """Return the number of nodes in each layer, from top to bottom."""
    return (
        [*layer_sizes(n_nodes // _LAYER_RATIO), n_nodes]
        if n_nodes >= 2 * _LAYER_RATIO
        else [n_nodes]
    )


def pair_cosines(
    left: np.ndarray, right: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute cosine similarity for unit vectors ``left[left_idx[i]]`` and ``right[right_idx[i]]``."""
    cosines = np.empty(len(left_idx), left.dtype)
    batch_size = _MAX_GATHERED_VALUES // left.shape[1] + 1
    for start in range(0, len(left_idx), batch_size):
        batch = slice(start, start + batch_size)
        cosines[batch] = np.einsum(
            "ij,ij->i", left.take(left_idx[batch], 0), right.take(right_idx[batch], 0)
        )
    return cosines


class HNSWIndex:
    """Indexed vectors and one matrix of neighbor lists per layer, from top to bottom."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]) -> None:
        self.vectors = vectors.astype(np.float32)
        self.layers = layers

    @classmethod
    def build(cls, vectors: np.ndarray) -> HNSWIndex:
        """Build the index in input order, initializing each layer from the completed one above."""
        graph, n_inserted = cls(vectors, []), 1
        for size in layer_sizes(len(vectors)):
            layer = np.repeat(np.arange(size, dtype=np.int32)[:, None], DEGREE, axis=1)
            if graph.layers:
                layer[:n_inserted] = graph.layers[-1]
            graph.layers.append(layer)
            while n_inserted < size:
                batch = np.arange(
                    n_inserted,
                    min(size, n_inserted + min(4 * n_inserted, _INSERT_BATCH)),
                )
                graph._insert(batch)
                n_inserted += len(batch)
        # Link all nodes in a ring so that every node is reachable with a wide enough beam.
        graph.layers[-1][:, -1] = np.roll(np.arange(len(vectors)), -1)
        return graph

    def nearest(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return up to ``beam_width`` neighbors per query and their cosines (-inf in unused slots)."""
        nodes = np.zeros((len(queries), 1), np.int32)
        cosines = queries @ self.vectors[:1].T
        for layer in self.layers:
            width = beam_width if layer is self.layers[-1] else 1
            nodes, cosines = self._search_layer(layer, queries, nodes, cosines, width)
        return nodes, cosines

    def within(
        self,
        queries: np.ndarray,
        min_cosine: float,
        beam_width: int,
        is_self_join: bool = False,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, node) index pairs with cosine similarity >= ``min_cosine``.

        The range search expands breadth-first from each beam search match through all neighbors
        that meet the threshold, so ``beam_width`` does not cap the result count. Set ``is_self_join``
        if the queries are the indexed vectors, in order, to also expand from each query's own node.
        """
        batch_size = _MAX_VISITED_CELLS // len(self.vectors) + 1
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size].astype(np.float32)
            nodes, cosines = self.nearest(batch, beam_width)
            if is_self_join:
                nodes = np.column_stack([nodes, start + np.arange(len(batch))])
                cosines = np.column_stack([cosines, np.ones(len(batch))])
            query_idx = np.nonzero(cosines >= min_cosine)[0]
            node_idx = nodes[cosines >= min_cosine]
            visited, matched = np.zeros((2, len(batch), len(self.vectors)), bool)
            while len(query_idx):
                matched[query_idx, node_idx] = True
                reached = np.zeros_like(visited)
                for neighbors in self.layers[-1].T:
                    reached[query_idx, neighbors[node_idx]] = True
                query_idx, node_idx = np.nonzero(reached & ~(visited | matched))
                visited |= reached
                in_range = (
                    pair_cosines(batch, self.vectors, query_idx, node_idx) >= min_cosine
                )
                query_idx = query_idx[in_range]
                node_idx = node_idx[in_range]
            query_idx, node_idx = np.nonzero(matched)
            yield start + query_idx, node_idx

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        entry_cosines: np.ndarray,
        beam_width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Beam search one layer, expanding each query's best unexpanded node until none remain."""
        nodes = np.repeat(entry_points, beam_width, axis=1)
        cosines = np.pad(
            entry_cosines, [(0, 0), (0, beam_width - 1)], constant_values=-np.inf
        )
        unexpanded = cosines.copy()
        active = np.arange(len(queries))
        visited = np.zeros(len(queries) * len(layer), bool)
        visited[active * len(layer) + entry_points[:, 0]] = True

        while len(active):
            best = unexpanded[active].argmax(axis=1)
            unexpanded[active, best] = -np.inf
            neighbors = layer[nodes[active, best]]
            flat_idx = active[:, None] * len(layer) + neighbors
            row, slot = np.nonzero(~visited[flat_idx])
            visited[flat_idx] = True
            new_cosines = np.full(neighbors.shape, -np.inf, np.float32)
            new_cosines[row, slot] = pair_cosines(
                queries, self.vectors, active[row], neighbors[row, slot]
            )

            order = np.argpartition(
                np.hstack([cosines[active], new_cosines]), DEGREE, axis=1
            )
            top_idx = (
                order[:, DEGREE:]
                + (beam_width + DEGREE) * np.arange(len(active))[:, None]
            )
            for state, updates in (
                (nodes, neighbors),
                (cosines, new_cosines),
                (unexpanded, new_cosines),
            ):
                state[active] = np.hstack([state[active], updates]).take(top_idx)
            active = active[unexpanded[active].max(axis=1) > -np.inf]
        return nodes, cosines

    def _insert(self, batch: np.ndarray) -> None:
        layer = self.layers[-1]
        batch_vectors = self.vectors[batch]
        graph_neighbors, _ = self.nearest(batch_vectors, _INSERT_BEAM)
        # Nodes in this batch are not yet reachable through the graph, so compare them directly.
        batch_neighbors = batch[
            np.argsort(-batch_vectors @ batch_vectors.T, axis=1)[:, : DEGREE // 2]
        ]
        neighbors = self._diverse(
            batch, np.hstack([graph_neighbors, batch_neighbors]), DEGREE // 2
        )
        layer[batch, : DEGREE // 2] = neighbors

        sources = np.repeat(batch, DEGREE // 2)
        targets = neighbors.ravel()
        order = np.lexsort(
            [-pair_cosines(self.vectors, self.vectors, sources, targets), targets]
        )
        run_starts, counts = find_runs(targets[order])
        unique_targets = targets[order[run_starts]]
        counts = np.minimum(counts, DEGREE // 2)
        reverse_neighbors = np.repeat(unique_targets[:, None], DEGREE // 2, axis=1)
        reverse_neighbors[
            lengths_to_parent_indices(counts), concat_ranges(0, counts)
        ] = sources[order[concat_ranges(run_starts, counts)]]

        candidates = _deduplicate_links(
            unique_targets, np.hstack([layer[unique_targets], reverse_neighbors])
        )
        layer[unique_targets] = candidates[:, :DEGREE]
        overflow_idx = np.flatnonzero(candidates[:, DEGREE] != unique_targets)
        for start in range(0, len(overflow_idx), _INSERT_BATCH):
            rows = overflow_idx[start : start + _INSERT_BATCH]
            layer[unique_targets[rows]] = self._diverse(
                unique_targets[rows], candidates[rows], DEGREE
            )

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, n_neighbors: int
    ) -> np.ndarray:
        """Select each node's nearest candidates, demoting those closer to a selected neighbor.

        This HNSW neighbor selection heuristic preserves edges that lead out of dense clusters.
        """
        candidates = _deduplicate_links(nodes, candidates)
        cosines = np.einsum("ij,ikj->ik", self.vectors[nodes], self.vectors[candidates])
        cosines[candidates == nodes[:, None]] = -np.inf
        order = np.argsort(-cosines, axis=1)
        candidates, cosines = (
            np.take_along_axis(values, order, 1) for values in (candidates, cosines)
        )

        vectors = self.vectors[candidates]
        dominates = vectors @ vectors.transpose(0, 2, 1) > cosines[:, None, :]
        is_dominated = np.isinf(cosines)
        for rank in range(candidates.shape[1] - 1):
            is_dominated[:, rank + 1 :] |= (
                dominates[:, rank, rank + 1 :] & ~is_dominated[:, [rank]]
            )
        selected_idx = np.argsort(is_dominated, axis=1, kind="stable")[:, :n_neighbors]
        return np.take_along_axis(candidates, selected_idx, axis=1)


def _deduplicate_links(nodes: np.ndarray, neighbors: np.ndarray) -> np.ndarray:
    """Deduplicate each node's neighbor list, padding the trailing slots with self-loops."""
    neighbors = np.sort(neighbors, axis=1)
    is_unused = (np.diff(neighbors, axis=1, prepend=-1) == 0) | (
        neighbors == nodes[:, None]
    )
    order = np.argsort(is_unused, axis=1, kind="stable")
    return np.take_along_axis(
        np.where(is_unused, nodes[:, None], neighbors), order, axis=1
    )
