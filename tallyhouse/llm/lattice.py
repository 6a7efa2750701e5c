"""Forward-backward algorithm over subword segmentations, vectorized across words and models."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyhouse.llm.words import get_utf8_buffers

_SPACE_BYTE = 32


class _IncomingEdges(NamedTuple):
    """Lattice edges: the ``pieces`` of ``words`` that span from byte ``start`` to the current byte.

    ``shares`` holds each edge's fraction of the forward probability, per model.
    """

    start: int
    words: np.ndarray
    pieces: np.ndarray
    shares: np.ndarray


class PieceLattice:
    """A vocabulary stored as a byte trie, with byte fallback so that any word can be segmented.

    Each word is prefixed with a space. ``probabilities`` has a row for each of the ``size`` pieces
    and a column for each unigram model.
    """

    def __init__(self, pieces: Sequence[bytes]):
        self.pieces = sorted({*pieces, *(bytes([byte]) for byte in range(256))})
        self.size = len(self.pieces)
        prefixes = sorted(
            {piece[:end] for piece in self.pieces for end in range(len(piece) + 1)}
        )
        node_ids = {prefix: i for i, prefix in enumerate(prefixes)}
        self._children = np.zeros(
            (len(prefixes), 256), np.min_scalar_type(len(prefixes))
        )
        for prefix in prefixes[1:]:
            self._children[node_ids[prefix[:-1]], prefix[-1]] = node_ids[prefix]
        self._piece_at = np.full(len(prefixes), -1, np.int32)
        self._piece_at[[node_ids[piece] for piece in self.pieces]] = np.arange(
            self.size
        )

    def log_likelihoods(self, words: pa.Array, probabilities: np.ndarray) -> np.ndarray:
        """Return the log-likelihood per word and model, marginalized over all segmentations."""
        totals = np.zeros((len(words), probabilities.shape[1]))
        order, steps = self._forward(words, probabilities)
        for scale, _ in steps:
            totals[: len(scale)] += np.log(scale)
        return totals[np.argsort(order)]

    def expected_counts(
        self, words: pa.Array, counts: np.ndarray, probabilities: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count under one model, weighting words by ``counts``."""
        order, steps = self._forward(words, probabilities[:, None])
        steps = list(steps)
        weights = counts[order].astype(float)
        expected = np.zeros(self.size)
        # boundaries[i] is each word's expected boundary count after i bytes, seeded at word ends.
        boundaries = [
            np.zeros(len(order)),
            *(weights[: len(scale)].copy() for scale, _ in steps),
        ]
        for current, following in zip(boundaries[1:], boundaries[2:]):
            current[: len(following)] = 0
        for end in range(len(steps), 0, -1):
            for start, word_ids, piece_ids, shares in steps[end - 1][1]:
                edge_counts = boundaries[end][word_ids] * shares[:, 0]
                boundaries[start][word_ids] += edge_counts
                np.add.at(expected, piece_ids, edge_counts)
        return expected

    def _forward(
        self, words: pa.Array, probabilities: np.ndarray
    ) -> tuple[np.ndarray, Iterator]:
        """Return the words' sort order (longest first) and an iterator of forward-pass steps."""
        data, offsets = get_utf8_buffers(words)
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        starts = offsets[order]
        active_counts = len(order) - np.cumsum(np.bincount(lengths))
        byte_columns = (
            data[starts[:count] + pos] for pos, count in enumerate(active_counts[:-1])
        )
        return order, self._steps(
            [np.full(len(order), _SPACE_BYTE), *byte_columns], probabilities
        )

    def _steps(
        self, byte_columns: list[np.ndarray], probabilities: np.ndarray
    ) -> Iterator[tuple[np.ndarray, list[_IncomingEdges]]]:
        """Yield the forward scaling factors and incoming edges at each byte position.

        Partially matched pieces store the forward probability at their start relative to the
        current position, which prevents underflow for words of any length.
        """
        active = []
        for pos, column in enumerate(byte_columns):
            count = len(column)
            scale = np.zeros((count, probabilities.shape[1]))
            active.append(
                (pos, np.arange(count), np.zeros(count, np.intp), np.ones_like(scale))
            )
            next_active, edges = [], []
            for start, word_ids, nodes, weights in active:
                n_remaining = np.searchsorted(word_ids, count)
                nodes = self._children[
                    nodes[:n_remaining], column[word_ids[:n_remaining]]
                ]
                matched = np.flatnonzero(nodes)
                if not len(matched):
                    continue
                word_ids = word_ids[matched]
                nodes = nodes[matched]
                weights = weights.take(matched, 0)
                next_active.append((start, word_ids, nodes, weights))
                piece_ids = self._piece_at[nodes]
                terminal = np.flatnonzero(piece_ids >= 0)
                word_ids = word_ids[terminal]
                piece_ids = piece_ids[terminal]
                edge_probs = weights.take(terminal, 0) * probabilities.take(
                    piece_ids, 0
                )
                scale[word_ids] = scale.take(word_ids, 0) + edge_probs
                edges.append(_IncomingEdges(start, word_ids, piece_ids, edge_probs))
            for _, word_ids, _, weights in (*next_active, *edges):
                weights /= scale.take(word_ids, 0)
            active = next_active
            yield scale, edges
