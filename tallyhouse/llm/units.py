"""Text units for deduplication: lines or paragraphs, and long word n-grams (passages)."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
)
from tallyhouse.llm.words import Words

_LINE_BREAK = 10
_LOW_32_BITS_MASK = (1 << 32) - 1


@dataclass(frozen=True)
class UnitRule:
    """Settings that define a deduplication unit. Units are compared by their lowercased words.

    Every non-blank line is a unit. With ``paragraphs``, blocks separated by blank lines are used
    instead of lines. Unless ``passage_words`` is None, every n-gram of that many words is also a
    unit, which catches duplicate passages embedded in a longer line.

    A unit is a duplicate if it occurs at least twice. Short lines can repeat by chance, so they
    must appear in at least ``least_docs`` documents. A line is short if it has fewer than
    ``least_words`` words and those words total fewer than ``least_bytes`` UTF-8 bytes. The byte
    threshold handles scripts that are written without spaces.
    """

    least_words: int = 5
    paragraphs: bool = False
    passage_words: int | None = 50
    least_bytes: int = 20
    least_docs: int = 3

    def __post_init__(self):
        if self.least_docs < 2:
            raise ValueError("least_docs must be at least 2")


class Spans(NamedTuple):
    """Word ranges ``[first, end)``. ``slot`` identifies a span within its text."""

    text: np.ndarray
    slot: np.ndarray
    first: np.ndarray
    end: np.ndarray

    def where(self, selector: np.ndarray) -> "Spans":
        return Spans(*(column[selector] for column in self))


def slot_keys(texts: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Pack each (text index within the batch, slot) pair into a single integer key."""
    return (texts << 32) | slots


class Units:
    """The units in a batch of texts, and a much smaller set of probes to find duplicate candidates.

    A line is its own probe. A passage's probe is its minimizer: the shorter n-gram within it that
    has the lowest digest (Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Overlapping passages
    usually share a probe, and identical passages always have identical probes.
    """

    def __init__(self, texts: pa.Array, rule: UnitRule):
        self.words = Words(pc.utf8_lower(texts))
        self._rule, self._text_of = rule, parent_indices(self.words.counts)
        self._lines = self._find_lines(rule)
        self._width = rule.passage_words or 0
        self._core = max(1, self._width // 3)
        self._passages, self._cores = self._find_passages()

    def _spans(self, first: np.ndarray, end: np.ndarray, is_line: bool) -> Spans:
        text_idx = self._text_of[first]
        return Spans(
            text_idx, 2 * (first - self.words.firsts[text_idx]) + is_line, first, end
        )

    def _find_lines(self, rule: UnitRule) -> Spans:
        words = self.words
        after_break = np.searchsorted(
            words.starts, np.flatnonzero(words.content == _LINE_BREAK)
        )
        is_boundary = (
            np.bincount(after_break, minlength=len(words.starts) + 1) > rule.paragraphs
        )
        is_boundary[words.firsts] = is_boundary[-1] = True
        bounds = np.flatnonzero(is_boundary)
        return self._spans(bounds[:-1], bounds[1:], True)

    def _find_passages(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index of each passage and of its probe."""
        counts = np.maximum(self.words.counts - self._width + 1, 0) * bool(self._width)
        passage_starts = concat_ranges(self.words.firsts, counts)
        if not len(passage_starts):
            return passage_starts, passage_starts
        first = np.arange(len(self._text_of) - self._core + 1)
        minimizers = (
            self.words.digests(first, first + self._core) & ~_LOW_32_BITS_MASK
        ) | first
        covered = 1
        window_size = self._width - self._core + 1
        while covered < window_size:
            step = min(covered, window_size - covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered = covered + step
        return passage_starts, minimizers[passage_starts] & _LOW_32_BITS_MASK

    def _core_spans(self) -> tuple[Spans, np.ndarray]:
        """Return the passage probes and the number of consecutive passages sharing each one."""
        starts, sizes = find_runs(self._cores)
        return (
            self._spans(self._cores[starts], self._cores[starts] + self._core, False),
            sizes,
        )

    def digests(self, spans: Spans) -> np.ndarray:
        """Hash each span, giving a line and a passage with the same words different digests.

        Otherwise a line could be dropped as a duplicate of itself.
        """
        return self.words.digests(spans.first, spans.end) ^ (spans.slot & 1)

    def probes(self) -> Spans:
        return Spans(*map(np.concatenate, zip(self._lines, self._core_spans()[0])))

    def evidence(self, probes: Spans) -> np.ndarray:
        """Return each probe's weight. A digest totaling ``least_docs`` or more is a duplicate.

        A short line counts once per text that contains it. Any other probe is weighted so that
        two occurrences reach the threshold.
        """
        rule = self._rule
        offsets = sizes_to_offsets(self.words.ends - self.words.starts)
        short_idx = np.flatnonzero(
            (probes.slot & 1 == 1)
            & (probes.end - probes.first < rule.least_words)
            & (offsets[probes.end] - offsets[probes.first] < rule.least_bytes)
        )
        line_keys = np.column_stack(
            [probes.text[short_idx], self.digests(probes.where(short_idx))]
        )
        weights = np.full(len(probes.slot), rule.least_docs - 1, np.int32)
        weights[short_idx] = 0
        weights[short_idx[np.unique(line_keys, axis=0, return_index=True)[1]]] = 1
        return weights

    def behind(self, probe_keys: np.ndarray) -> Spans:
        """Return the units whose probes match ``probe_keys``, as built by ``slot_keys``."""
        cores, sizes = self._core_spans()
        line_mask, core_mask = (
            np.isin(slot_keys(spans.text, spans.slot), probe_keys)
            for spans in (self._lines, cores)
        )
        first = self._passages[np.repeat(core_mask, sizes)]
        passages = self._spans(first, first + self._width, False)
        return Spans(*map(np.concatenate, zip(self._lines.where(line_mask), passages)))
