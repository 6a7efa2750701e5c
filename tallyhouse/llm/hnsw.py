"""A hierarchical navigable small-world (HNSW) graph over one shard of unit vectors.

Based on Malkov and Yashunin, "Efficient and robust approximate nearest neighbor search using
hierarchical navigable small world graphs", 2018. Inserts and searches run in lockstep batches
so they can be vectorized with NumPy.
"""

import numpy as np

from tallyhouse.llm.arrays import paired_dot_products, positions_in_runs

# Number of neighbors selected for a new node. The maximum degree is twice this value.
DEGREE = 16
_BUILD_BEAM_WIDTH = 40
_FIRST_BATCH, _LARGEST_BATCH = 64, 512
# Limit on the number of vector components gathered at once.
_MAX_GATHER_SIZE = 1 << 21
_NO_NODE = -1


class Graph:
    """An HNSW index with one adjacency array per layer.

    ``layers[0]`` covers all nodes and each higher layer the first sixteenth of the layer below, so
    the vectors must be in random order. Unused neighbor slots are -1. Node 0 is the entry point.
    """

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        self.vectors = vectors.astype(np.float32)
        self.layers = layers
        self.batch = int(
            np.clip(
                _MAX_GATHER_SIZE // (2 * DEGREE * vectors.shape[1]), 16, _LARGEST_BATCH
            )
        )

    @classmethod
    def build(cls, vectors: np.ndarray) -> "Graph":
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] >= 2 * DEGREE:
            layer_sizes.append(layer_sizes[-1] // DEGREE)
        graph = cls(vectors, [])
        for size in reversed(layer_sizes):
            graph.layers.insert(0, graph._build_layer(size))
        return graph

    def within(
        self, queries: np.ndarray, min_cosine: float, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find (query, node) index pairs with a cosine similarity of at least ``min_cosine``.

        Pass at most ``batch`` queries. Beam search finds the initial matches, which are expanded
        through their neighbors until no more are found, so ``beam_width`` does not cap the results.
        """
        queries = queries.astype(np.float32)
        entry_points = self._descend(queries, self.layers[1:])
        nodes, cosines = self._beam_search(
            queries, entry_points, self.layers[0], beam_width
        )
        rows, columns = np.nonzero(cosines >= min_cosine)
        matches = [(rows, nodes[rows, columns])]
        visited = self._nothing_seen(len(queries), len(self.vectors))
        visited[matches[0]] = True
        for rows, nodes in matches:
            for start in range(0, len(rows), 8 * self.batch):
                chunk = slice(start, start + 8 * self.batch)
                query_indices, neighbors = self._unseen_links(
                    rows[chunk], nodes[chunk], visited
                )
                is_match = (
                    paired_dot_products(queries, query_indices, self.vectors, neighbors)
                    >= min_cosine
                )
                if is_match.any():
                    matches.append((query_indices[is_match], neighbors[is_match]))
        return tuple(map(np.concatenate, zip(*matches)))

    def _unseen_links(
        self, rows: np.ndarray, nodes: np.ndarray, visited: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        neighbors = self.layers[0][nodes]
        flat_indices = (rows[:, None] * visited.shape[1] + neighbors)[
            ~visited[rows[:, None], neighbors]
        ]
        pairs = np.divmod(np.unique(flat_indices), visited.shape[1])
        visited[pairs] = True
        return pairs

    @staticmethod
    def _nothing_seen(num_queries: int, num_nodes: int) -> np.ndarray:
        """Create a query-by-node visited mask. Unused slots index a last column marked visited."""
        visited = np.zeros((num_queries, num_nodes + 1), bool)
        visited[:, _NO_NODE] = True
        return visited

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]

    def _descend(self, queries: np.ndarray, layers: list[np.ndarray]) -> np.ndarray:
        entry_points = np.zeros(len(queries), np.int32)
        for layer in reversed(layers):
            entry_points = self._beam_search(queries, entry_points, layer, 1)[0][:, 0]
        return entry_points

    def _beam_search(
        self,
        queries: np.ndarray,
        entry_points: np.ndarray,
        layer: np.ndarray,
        beam_width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``beam_width`` nearest nodes found per query, unordered, and their cosines."""
        nodes = np.full((len(queries), beam_width), _NO_NODE, np.int32)
        cosines = np.full(nodes.shape, -np.inf, np.float32)
        nodes[:, 0], cosines[:, :1] = entry_points, self._cosines(
            queries, entry_points[:, None]
        )
        unexpanded = cosines.copy()
        rows = np.arange(len(queries))
        visited = self._nothing_seen(len(queries), len(layer))
        visited[rows, entry_points] = True
        while len(rows):
            nearest = unexpanded[rows].argmax(axis=1)
            unexpanded[rows, nearest] = -np.inf
            neighbors = layer[nodes[rows, nearest]]
            neighbor_cosines = self._cosines(queries[rows], neighbors)
            neighbor_cosines[visited[rows[:, None], neighbors]] = -np.inf
            visited[rows[:, None], neighbors] = True
            merged = np.hstack([cosines[rows], neighbor_cosines])
            top_indices = merged.argpartition(-beam_width, axis=1)[:, -beam_width:]
            top_indices = top_indices + np.arange(len(rows))[:, None] * merged.shape[1]
            cosines[rows] = merged.take(top_indices)
            nodes[rows] = np.hstack([nodes[rows], neighbors]).take(top_indices)
            unexpanded[rows] = frontier = np.hstack(
                [unexpanded[rows], neighbor_cosines]
            ).take(top_indices)
            rows = rows[frontier.max(axis=1) > -np.inf]
        return np.where(cosines > -np.inf, nodes, _NO_NODE), cosines

    def _build_layer(self, size: int) -> np.ndarray:
        """Build a layer over the first ``size`` nodes, below the existing layers."""
        layer, num_inserted = np.full((size, 2 * DEGREE), _NO_NODE, np.int32), 0
        while num_inserted < size:
            new_nodes = np.arange(
                num_inserted,
                min(
                    size,
                    num_inserted + min(max(num_inserted, _FIRST_BATCH), self.batch),
                ),
            )
            vectors = self.vectors[new_nodes]
            batch_cosines = vectors @ vectors.T
            np.fill_diagonal(batch_cosines, -np.inf)
            nearest = np.argsort(-batch_cosines, axis=1)[
                :, : min(DEGREE, len(new_nodes) - 1)
            ]
            candidates = new_nodes[nearest]
            if num_inserted:
                entry_points = self._descend(
                    vectors,
                    [upper for upper in self.layers if len(upper) <= num_inserted],
                )
                existing_candidates, _ = self._beam_search(
                    vectors, entry_points, layer, _BUILD_BEAM_WIDTH
                )
                candidates = np.hstack([candidates, existing_candidates])
            neighbors = self._choose(new_nodes, candidates, DEGREE)
            layer[new_nodes, : neighbors.shape[1]] = neighbors
            self._link_back(
                layer, np.repeat(new_nodes, neighbors.shape[1]), neighbors.ravel()
            )
            num_inserted += len(new_nodes)
        return layer

    def _choose(
        self, nodes: np.ndarray, candidates: np.ndarray, max_neighbors: int
    ) -> np.ndarray:
        """Select each node's neighbors, nearest first, using the HNSW diversity heuristic.

        Candidates that are closer to an already selected neighbor than to the node rank last.
        This preserves edges that lead out of a dense cluster.
        """
        cosines = self._cosines(self.vectors[nodes], candidates)
        cosines[candidates == _NO_NODE] = -np.inf
        order = np.argsort(-cosines, axis=1)
        candidates, cosines = (
            np.take_along_axis(a, order, 1) for a in (candidates, cosines)
        )
        vectors = self.vectors.take(candidates, axis=0)
        pairwise_cosines = vectors @ vectors.transpose(0, 2, 1).copy()
        is_dominated = candidates == _NO_NODE
        for i in range(candidates.shape[1] - 1):
            is_closer = pairwise_cosines[:, i, i + 1 :] > cosines[:, i + 1 :]
            is_dominated[:, i + 1 :] |= is_closer & ~is_dominated[:, i, None]
        selected = np.argsort(is_dominated, axis=1, kind="stable")[:, :max_neighbors]
        return np.take_along_axis(candidates, selected, 1)

    def _link_back(
        self, layer: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> None:
        """Add reverse edges and prune any neighbor list that exceeds the maximum degree."""
        is_new = (targets != _NO_NODE) & (layer[targets] != sources[:, None]).all(
            axis=1
        )
        order = np.argsort(targets[is_new], kind="stable")
        sources = sources[is_new][order]
        targets = targets[is_new][order]
        rounds, slots = np.divmod(positions_in_runs(targets), DEGREE)
        for round_index in np.unique(rounds):
            nodes, rows = np.unique(targets[rounds == round_index], return_inverse=True)
            new_neighbors = np.full((len(nodes), DEGREE), _NO_NODE, np.int32)
            new_neighbors[rows, slots[rounds == round_index]] = sources[
                rounds == round_index
            ]
            neighbors = -np.sort(-np.hstack([layer[nodes], new_neighbors]), axis=1)
            layer[nodes] = neighbors[:, : 2 * DEGREE]
            overflow_rows = np.flatnonzero(neighbors[:, 2 * DEGREE] != _NO_NODE)
            for start in range(0, len(overflow_rows), self.batch):
                chunk = overflow_rows[start : start + self.batch]
                layer[nodes[chunk]] = self._choose(
                    nodes[chunk], neighbors[chunk], 2 * DEGREE
                )
