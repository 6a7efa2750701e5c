"""NumPy helpers for ragged arrays: lists stored as one flat array plus their start offsets."""

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_MAX_BATCH_ITEMS = 1 << 17


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of the list that each item belongs to."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given sizes."""
    offsets = sizes_to_offsets(sizes)
    indices = np.repeat(starts - offsets[:-1], sizes)
    indices += np.arange(offsets[-1])
    return indices


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_first)
    return starts, np.diff(starts, append=len(values))


def positions_in_runs(values: np.ndarray) -> np.ndarray:
    """Return each item's zero-based position within its run of equal values."""
    starts, sizes = find_runs(values)
    return np.arange(len(values)) - np.repeat(starts, sizes)


def bounded_slices(sizes: np.ndarray, limit: int = _MAX_BATCH_ITEMS) -> Iterator[slice]:
    """Yield slices covering all lists, each with at most ``limit`` items or one oversized list."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def distinct_per_list(
    values: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each list's sorted distinct values, their counts, and the new list sizes."""
    values = values.copy()
    offsets = sizes_to_offsets(sizes)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    bounds = np.flatnonzero(is_first)
    return (
        values[bounds[:-1]],
        np.diff(bounds),
        np.diff(np.searchsorted(bounds, offsets)),
    )


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and sizes of Arrow lists, treating null lists as empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    sizes = lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(zero_copy_only=False), sizes


def paired_dot_products(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute the dot product of ``left[left_idx[i]]`` and ``right[right_idx[i]]`` per ``i``."""
    products = np.empty(len(left_idx), np.result_type(left, right))
    batch_size = _MAX_BATCH_ITEMS // (left.shape[1] + 1) + 1
    for start in range(0, len(left_idx), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = np.einsum(
            "ij,ij->i", left[left_idx[batch]], right[right_idx[batch]]
        )
    return products


def union(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union-find merge of each pair. ``roots`` and the result map nodes to their set's minimum."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def serialize_arrays(**arrays: np.ndarray) -> bytes:
    """Serialize named arrays into a single value for a binary column."""
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    return buffer.getvalue()


def deserialize_arrays(content: bytes) -> dict[str, np.ndarray]:
    return dict(np.load(io.BytesIO(content)))
