"""Bounded caches that avoid repeated computation in Python workers."""

import ctypes
import gc
import sys
from array import array
from collections.abc import Callable
from typing import TypeVar

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import concat_ranges
from tallyhouse.llm.words import span_hashes

_SLOTS, _MOST_IDS = 1 << 21, 1 << 22

Model = TypeVar("Model")

_model_cache: dict[tuple[Callable, bytes], object] = {}


def get_cached_model(load: Callable[[bytes], Model], content: bytes) -> Model:
    """Load a model and cache it across tasks. Each worker keeps only the most recently used one."""
    if (load, content) not in _model_cache:
        clear_model_cache()
        _model_cache[load, content] = load(content)
        release_unused_memory()
    return _model_cache[load, content]


def clear_model_cache() -> None:
    if _model_cache:
        _model_cache.clear()
        gc.collect()
    release_unused_memory()


def release_unused_memory() -> None:
    """Release freed memory held by allocators, since a worker lives as long as its executor."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


class BoundedCache(dict):
    """Memoizes a function by argument, clearing all entries once it reaches ``limit``."""

    def __init__(self, compute: Callable, limit: int):
        super().__init__()
        self._compute, self._limit = compute, limit

    def __missing__(self, key):
        if len(self) >= self._limit:
            self.clear()
        value = self[key] = self._compute(key)
        return value


class WordTokenCache:
    """Caches token ids by 64-bit word hash, in flat arrays totaling about 50 MB.

    The cache is direct-mapped: each word maps to one slot and evicts that slot's previous entry.
    """

    def __init__(self, encode: Callable[[str], list[int]]):
        self._encode = encode
        self._slots = np.zeros(
            _SLOTS, [("hash", "u8"), ("first", "i4"), ("size", "i4")]
        )
        self._ids = array("i")

    def of(
        self, content: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-word token counts for the words at the given UTF-8 byte spans."""
        if len(self._ids) > _MOST_IDS:
            self._slots["hash"] = 0
            self._ids = array("i")
        hashes = span_hashes(content, starts, ends)
        slot_indices = (hashes & np.uint64(_SLOTS - 1)).astype(np.int64)
        cached = self._slots.take(slot_indices)
        misses = np.flatnonzero(cached["hash"] != hashes)
        _, unique_idx, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )

        new = misses[unique_idx]
        text = content.tobytes()
        offsets = [len(self._ids)]
        for start, end in zip(starts[new].tolist(), ends[new].tolist()):
            self._ids.fromlist(self._encode(text[start:end].decode()))
            offsets.append(len(self._ids))
        entries = np.rec.fromarrays(
            [hashes[new], offsets[:-1], np.diff(offsets)], self._slots.dtype
        )
        self._slots[slot_indices[new]], cached[misses] = entries, entries[inverse]
        ids = np.frombuffer(self._ids, np.int32).take(
            concat_ranges(cached["first"], cached["size"])
        )
        return ids, cached["size"]
