"""Exact Jaccard similarity join between two size-bounded blocks of sets."""

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import (
    bounded_slices,
    flatten_list_array,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    union,
)

# Approximate per-pair speedup of matrix multiplication over a posting list scan.
_MATMUL_SPEEDUP = 400
_MAX_MATMUL_CELLS = 1 << 22


def count_overlaps(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Return the intersection size for every pair of a left set and a right set.

    Short posting lists are scanned. Lists that cover much of both blocks, as is typical of
    near-duplicates, are counted by matrix multiplication.
    """
    (left_values, left_sizes), (right_values, right_sizes) = flatten_list_array(
        left
    ), flatten_list_array(right)
    values, codes = np.unique(
        np.concatenate([left_values, right_values]), return_inverse=True
    )
    indexes = [
        _InvertedIndex(side_codes, sizes, len(values))
        for side_codes, sizes in zip(
            np.split(codes, [len(left_values)]), (left_sizes, right_sizes)
        )
    ]
    left_index, right_index = indexes
    counts = np.zeros((len(left), len(right)), np.int64)
    pair_counts = left_index.sizes * right_index.sizes
    is_dense = pair_counts * _MATMUL_SPEEDUP > counts.size

    dense_codes = np.flatnonzero(is_dense)
    step = max(1, _MAX_MATMUL_CELLS // sum(counts.shape))
    for start in range(0, len(dense_codes), step):
        a, b = (index.matrix(dense_codes[start : start + step]) for index in indexes)
        counts += (a.T @ b).astype(np.int64)

    sparse_codes = np.flatnonzero(~is_dense & (pair_counts > 0))
    for chunk in bounded_slices(pair_counts[sparse_codes]):
        probe_codes = np.repeat(
            sparse_codes[chunk], left_index.sizes[sparse_codes[chunk]]
        )
        rows = np.repeat(
            left_index.members(sparse_codes[chunk]), right_index.sizes[probe_codes]
        )
        np.add.at(
            counts.reshape(-1), rows * len(right) + right_index.members(probe_codes), 1
        )
    return counts


class _InvertedIndex:
    """Maps each value to the sets in a block that contain it."""

    def __init__(self, codes: np.ndarray, set_sizes: np.ndarray, n_values: int):
        self.sizes = np.bincount(codes, minlength=n_values)
        self._starts = sizes_to_offsets(self.sizes)
        self._sets = len(set_sizes)
        self._members = parent_indices(set_sizes)[np.argsort(codes)]

    def members(self, codes: np.ndarray) -> np.ndarray:
        return self._members[concat_ranges(self._starts[codes], self.sizes[codes])]

    def matrix(self, codes: np.ndarray) -> np.ndarray:
        matrix = np.zeros((len(codes), self._sets), np.float32)
        matrix[parent_indices(self.sizes[codes]), self.members(codes)] = 1
        return matrix


def link_tile(tile: pa.Table, threshold_pct: int) -> pa.Table:
    """Link similar sets across a tile's ``low`` and ``high`` blocks, or within one block if equal.

    Pairs that also share an ``earlier`` group are skipped, so each link is counted once. Returns
    one ``(node, links, root)`` row per linked set rather than the pairs. ``root`` is the smallest
    node in the set's connected component within the tile.
    """
    block, nodes, sizes, copy_counts = (
        tile[name].to_numpy() for name in ("block", "node", "n_shingles", "copies")
    )
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left_rows = np.flatnonzero(block == low)
    right_rows = np.flatnonzero(block == high)

    def count_shared(column: str) -> np.ndarray:
        return count_overlaps(
            tile[column].take(left_rows), tile[column].take(right_rows)
        )

    size_sums = sizes[left_rows, None] + sizes[right_rows]
    is_linked = (100 + threshold_pct) * count_shared(
        "shingles"
    ) >= threshold_pct * size_sums
    if low == high:
        is_linked = np.triu(is_linked, 1)
    if is_linked.any():
        is_linked &= count_shared("earlier") == 0
    rows, columns = np.nonzero(is_linked)
    left, right = left_rows[rows], right_rows[columns]
    degrees = np.bincount(left, copy_counts[right], len(tile))
    degrees += np.bincount(right, copy_counts[left], len(tile))
    roots = union(np.arange(len(tile)), left, right)
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, roots, nodes)
    result = pa.table(
        {"node": nodes, "links": degrees.astype(np.int64), "root": min_nodes[roots]}
    )
    return result.filter(degrees > 0)
