"""Vectorized word tokenization and hashing that operates directly on Arrow buffers."""

from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.arrays import bounded_slices

# Process texts in chunks of this size to keep temporary arrays small.
CHUNK_BYTES = 1 << 20

# The SplitMix64 finalizer multipliers. Its odd increment is used as the polynomial hash base.
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_HASH_BASE = 0x9E3779B97F4A7C15

# Hashing is vectorized at eight bytes per step. The few longer spans are hashed individually.
_VECTOR_STEPS = 6
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_ASCII_SYMBOLS_TO_SPACES = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
)


def text_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices covering at most ``max_bytes`` of text. An oversized text gets its own slice."""
    return bounded_slices(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks bounded by the size of their ``text`` column."""
    for batch in batches:
        for chunk in text_slices(batch["text"]):
            yield batch[chunk]


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, content = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def normalize_terms(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace everything except letters, marks and numbers with spaces."""
    content, offsets = get_utf8_buffers(pc.utf8_lower(texts))
    ascii_normalized = pa.LargeStringArray.from_buffers(
        len(texts),
        pa.py_buffer(offsets),
        pa.py_buffer(content.tobytes().translate(_ASCII_SYMBOLS_TO_SPACES)),
    )
    return pc.replace_substring_regex(ascii_normalized, r"[^\x00-\x7f\pL\pM\pN]", " ")


def _mix(values: np.ndarray) -> np.ndarray:
    for multiplier in _MIX_MULTIPLIERS:
        values ^= values >> np.uint64(30)
        values *= multiplier
    values ^= values >> np.uint64(31)
    return values


def span_hashes(
    content: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span. Spans must be non-empty."""
    padded = np.concatenate([content, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(content), "<u8", padded, strides=(1,))
    offsets, remaining = starts, ends - starts
    hashes = remaining.astype(np.uint64) * np.uint64(_HASH_BASE)
    pending = np.arange(len(hashes))
    for _ in range(_VECTOR_STEPS):
        block = uint64_view[offsets] & _PREFIX_BYTE_MASKS[np.minimum(remaining, 8)]
        hashes[pending] = _mix(hashes[pending] ^ block)
        next_idx = np.flatnonzero(remaining > 8)
        pending = pending[next_idx]
        offsets = offsets[next_idx] + 8
        remaining = remaining[next_idx] - 8
    for span in pending.tolist():
        hashes[span] = xxh3_64_intdigest(content[starts[span] : ends[span]])
    return hashes


class Words:
    """The words in a batch of texts, split on ASCII whitespace and indexed across the batch.

    ``starts`` and ``ends`` are byte offsets into ``content``. Text ``i`` begins at offset
    ``text_starts[i]`` and has ``counts[i]`` words, starting at word index ``firsts[i]``.
    """

    def __init__(self, texts: pa.Array):
        self.content, self.text_starts = get_utf8_buffers(texts)
        in_word = np.zeros(len(self.content) + 2, bool)
        in_word[1:-1] = (self.content != 32) & (
            (self.content < 9) | (self.content > 13)
        )
        is_continuation = in_word[:-1] & in_word[1:]
        is_continuation[self.text_starts] = False
        self.starts = np.flatnonzero(in_word[1:] & ~is_continuation)
        self.ends = np.flatnonzero(in_word[:-1] & ~is_continuation)
        bounds = np.searchsorted(self.starts, self.text_starts)
        self.firsts = bounds[:-1]
        self.counts = np.diff(bounds)

    def hashes(self) -> np.ndarray:
        return span_hashes(self.content, self.starts, self.ends)

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        powers, inverses = (
            np.cumprod(np.full(len(self.starts), base, np.uint64))
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
        )
        return (
            np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.hashes() * powers)]),
            inverses,
        )

    def digests(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Return a 64-bit rolling hash of each word range ``[first, end)``.

        Identical word sequences have the same hash regardless of their position.
        """
        prefix_sums, inverses = self._polynomial
        return _mix((prefix_sums[end] - prefix_sums[first]) * inverses[first]).view(
            np.int64
        )
