"""Per-shard inverted index and batched block-max WAND search.

Based on Ding and Suel, "Faster top-k document retrieval using block-max indexes", 2011. Blocks are
document ranges shared by all posting lists, so that many queries can be processed together.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.arrays import (
    bounded_slices,
    sizes_to_offsets,
    parent_indices,
    paired_dot_products,
    positions_in_runs,
    concat_ranges,
    find_runs,
)

BLOCK_DOCS = 256
# Up to this many of the most expensive posting lists are treated as long: they are either pruned
# by their block maxima or scored with a matrix multiplication.
MAX_LONG_LISTS = 1024
# Matrix multiplication is cheaper for terms shared by at least this fraction of query-doc pairs.
_LONG_LIST_MIN_RATIO = 1 / 256
# Size limit for the long-list matrix. Very large shards get fewer long lists to stay within it.
_MAX_LONG_LIST_CELLS = 3 << 20
# Queries are processed in groups of roughly this many query-document pairs per shard.
_MAX_PAIRS_PER_BATCH = 1 << 21

# Term scores are quantized to multiples of this step. Sums of such doubles are exact in any order,
# so identical documents get identical scores regardless of their shard.
SCORE_STEP = 2.0**-30
# Bounds the rounding error of a single-precision sum over the long lists.
_ROUNDING_SAFETY_FACTOR = 1 + MAX_LONG_LISTS * 2.0**-22
_MAX_PENDING_HITS = 1 << 19


@dataclass(frozen=True)
class Bm25:
    """BM25 term weighting with a non-negative inverse document frequency (IDF)."""

    k1: float = 1.2
    b: float = 0.75

    def saturation(
        self, term_freqs: np.ndarray, relative_lengths: np.ndarray
    ) -> np.ndarray:
        length_norm = self.k1 * (1 - self.b + self.b * relative_lengths)
        return term_freqs * (self.k1 + 1) / (term_freqs + length_norm)

    @staticmethod
    def rarity(doc_freqs: np.ndarray, num_docs: int) -> np.ndarray:
        return np.log1p((num_docs - doc_freqs + 0.5) / (doc_freqs + 0.5))


class Postings(NamedTuple):
    """An inverted index over texts with the given ``ids`` and ``lengths`` (in terms).

    ``terms`` is sorted, and ``sizes`` holds the length of each term's posting list. ``texts`` and
    ``counts`` hold the text index and term frequency of each posting.
    """

    ids: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray
    sizes: np.ndarray
    texts: np.ndarray
    counts: np.ndarray

    @classmethod
    def invert(
        cls, ids: np.ndarray, terms: np.ndarray, counts: np.ndarray, sizes: np.ndarray
    ) -> "Postings":
        """Build the index from each text's distinct ``terms`` and their ``counts``.

        ``sizes`` is the number of distinct terms per text.
        """
        text_idx = parent_indices(sizes).astype(np.min_scalar_type(len(ids)))
        lengths = np.bincount(text_idx, counts, len(ids)).astype(np.int64)
        term_order = np.argsort(terms)
        terms = terms[term_order]
        starts, doc_freqs = find_runs(terms)
        counts = counts.astype(np.min_scalar_type(counts.max(initial=0)))[term_order]
        doc_freqs = doc_freqs.astype(text_idx.dtype)
        return cls(ids, lengths, terms[starts], doc_freqs, text_idx[term_order], counts)

    def entries(
        self, term_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sizes, text indices and term frequencies of the selected posting lists."""
        sizes = self.sizes[term_idx].astype(np.int64)
        positions = concat_ranges(sizes_to_offsets(self.sizes)[term_idx], sizes)
        return sizes, self.texts[positions], self.counts[positions]


class Hits(NamedTuple):
    query_id: np.ndarray
    doc_id: np.ndarray
    score: np.ndarray


class _TopKCollector:
    """Tracks each query's top-k hits and the score ``threshold`` that new hits must reach."""

    def __init__(self, query_ids: np.ndarray, min_scores: np.ndarray, k: int):
        self.threshold = np.maximum(min_scores, SCORE_STEP)
        self._query_ids, self._k = query_ids, k
        self._best_scores = np.zeros((len(min_scores), k), np.float32)
        self._hits = [Hits(query_ids[:0], query_ids[:0], min_scores[:0])]

    def contenders(
        self, queries: np.ndarray, estimates: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Update thresholds from a block's score estimates and return candidate query-doc pairs."""
        can_improve = (
            estimates.max(axis=1) * _ROUNDING_SAFETY_FACTOR >= self.threshold[queries]
        )
        queries = queries[can_improve]
        estimates = estimates[can_improve]
        merged = np.hstack(
            [self._best_scores[queries], estimates / _ROUNDING_SAFETY_FACTOR]
        )
        merged.partition(-self._k, axis=1)
        self._best_scores[queries] = merged[:, -self._k :]
        self.threshold[queries] = np.maximum(
            self.threshold[queries], merged[:, -self._k]
        )
        rows, docs = np.nonzero(
            estimates * _ROUNDING_SAFETY_FACTOR >= self.threshold[queries, None]
        )
        return queries[rows], docs

    def add(self, queries: np.ndarray, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        is_hit = scores >= self.threshold[queries]
        self._hits.append(
            Hits(self._query_ids[queries[is_hit]], doc_ids[is_hit], scores[is_hit])
        )
        if sum(len(hits.score) for hits in self._hits[1:]) > _MAX_PENDING_HITS:
            self._hits = [self.best()]

    def best(self) -> Hits:
        query_ids, doc_ids, scores = map(np.concatenate, zip(*self._hits))
        order = np.lexsort((doc_ids, -scores, query_ids))
        order = order[positions_in_runs(query_ids[order]) < self._k]
        return Hits(query_ids[order], doc_ids[order], scores[order])


class _WeightedPostings(NamedTuple):
    """A slice (``part``) of posting lists: their ``sizes`` and each posting's doc and impact."""

    part: slice
    sizes: np.ndarray
    docs: np.ndarray
    impacts: np.ndarray


def _weight_postings(
    shard: Postings,
    term_idx: np.ndarray,
    idf: np.ndarray,
    mean_length: float,
    bm25: Bm25,
) -> Iterator[_WeightedPostings]:
    """Compute BM25 impacts for the selected lists, in chunks to keep temporary arrays small."""
    starts = sizes_to_offsets(shard.sizes)[term_idx]
    sizes = shard.sizes[term_idx].astype(np.int64)
    relative_lengths = shard.lengths / mean_length
    for chunk in bounded_slices(sizes, 1 << 15):
        indices = concat_ranges(starts[chunk], sizes[chunk])
        docs = shard.texts.take(indices).astype(np.int64)
        weights = bm25.saturation(
            shard.counts.take(indices).astype(float), relative_lengths[docs]
        )
        impacts = (
            np.ceil(np.repeat(idf[chunk], sizes[chunk]) * weights / SCORE_STEP)
            * SCORE_STEP
        )
        yield _WeightedPostings(chunk, sizes[chunk], docs, impacts)


class _ShortPostingLists:
    """Weighted posting lists that each query scans in full into one cache-resident row of scores.

    Each posting is packed into one integer: the impact in units of ``SCORE_STEP`` in the high
    bits, and the document index in the low bits.
    """

    def __init__(
        self,
        chunks: Iterable[_WeightedPostings],
        num_docs: int,
        batch: Postings,
        term_idx: np.ndarray,
    ):
        self._doc_bits = num_docs.bit_length()
        # Concatenating lists as bytes is faster than gathering their postings individually.
        self._entries = np.empty(len(term_idx), object)
        self._sizes = np.empty(len(term_idx), np.int64)
        maxima = np.empty(len(term_idx))
        for chunk, sizes, docs, impacts in chunks:
            quantized, starts = (impacts / SCORE_STEP).astype(
                np.int64
            ), sizes_to_offsets(sizes)
            packed = (quantized << self._doc_bits | docs).tobytes()
            self._entries[chunk] = [
                packed[a:b] for a, b in pairwise((starts * 8).tolist())
            ]
            self._sizes[chunk], maxima[chunk] = sizes, np.maximum.reduceat(
                impacts, starts[:-1]
            )

        query_counts, queries, term_freqs = batch.entries(term_idx)
        list_idx = np.repeat(np.arange(len(term_idx), dtype=np.int32), query_counts)
        num_runs = 2 * len(batch.ids)
        self.ceilings = np.bincount(
            queries, np.repeat(maxima, query_counts) * term_freqs, len(batch.ids)
        )
        # Sort each query's terms into two runs: repeated terms, then terms that occur once.
        run_ids = queries.astype(np.min_scalar_type(num_runs)) * 2 + (term_freqs == 1)
        order = np.argsort(run_ids, kind="stable")
        self._lists = list_idx[order]
        self._repeats = term_freqs[order]
        self._runs = sizes_to_offsets(np.bincount(run_ids, minlength=num_runs)).tolist()

    def scan(self, query: int, out: np.ndarray) -> None:
        """Write each document's short-list score for a query to ``out`` in ``SCORE_STEP`` units."""
        start, split, end = self._runs[2 * query : 2 * query + 3]
        list_idx = self._lists[start:end]
        postings = np.frombuffer(
            b"".join(self._entries.take(list_idx).tolist()), np.int64
        )
        impacts = postings >> self._doc_bits
        term_freqs = self._repeats[start:split].repeat(
            self._sizes.take(list_idx[: split - start])
        )
        impacts[: len(term_freqs)] *= term_freqs
        out.fill(0)
        np.add.at(out, postings & ((1 << self._doc_bits) - 1), impacts)


class ShardSearch:
    """Top-k search over the terms that a shard and a query batch have in common.

    ``idf`` has one value per term in the batch. ``visited`` and ``skipped`` count (query, block)
    pairs, and ``scanned`` counts the queries whose short lists were scanned.
    """

    def __init__(
        self,
        shard: Postings,
        batch: Postings,
        idf: np.ndarray,
        mean_length: float,
        bm25: Bm25,
    ):
        self._doc_ids = shard.ids
        self._query_ids = batch.ids
        self._firsts = np.arange(0, len(shard.ids), BLOCK_DOCS)
        self.visited = self.skipped = self.scanned = 0
        _, shard_idx, batch_idx = np.intersect1d(
            shard.terms, batch.terms, True, return_indices=True
        )
        ratios = (
            shard.sizes[shard_idx]
            / len(shard.ids)
            * batch.sizes[batch_idx]
            / len(batch.ids)
        )
        long_idx = np.flatnonzero(ratios >= _LONG_LIST_MIN_RATIO)
        long_idx = long_idx[
            np.argsort(-ratios[long_idx])[
                : min(MAX_LONG_LISTS, _MAX_LONG_LIST_CELLS // len(shard.ids))
            ]
        ]
        short_idx = np.delete(np.arange(len(shard_idx)), long_idx)

        def weight_lists(idx: np.ndarray) -> Iterator[_WeightedPostings]:
            return _weight_postings(
                shard, shard_idx[idx], idf[batch_idx[idx]], mean_length, bm25
            )

        self._short = _ShortPostingLists(
            weight_lists(short_idx), len(shard.ids), batch, batch_idx[short_idx]
        )
        self._long_impacts = np.zeros((len(shard.ids), len(long_idx)))
        for chunk, sizes, docs, impacts in weight_lists(long_idx):
            self._long_impacts[docs, parent_indices(sizes) + chunk.start] = impacts
        self._rough = np.split(self._long_impacts.astype(np.float32), self._firsts[1:])
        self._maxima = np.column_stack([block.max(axis=0) for block in self._rough])
        query_counts, queries, term_freqs = batch.entries(batch_idx[long_idx])
        self._long_repeats = np.zeros((len(batch.ids), len(long_idx)), np.float32)
        self._long_repeats[queries, parent_indices(query_counts)] = term_freqs

    def top(self, k: int, min_scores: np.ndarray) -> Hits:
        """Return each query's top ``k`` documents among those that reach its minimum score.

        A query skips the shard if its upper bound over all lists is below that minimum. Otherwise
        its short lists are scanned. A document is a pivot if its short-list score plus the block
        maxima of the query's long lists reaches the threshold. Blocks without a pivot are skipped.
        For the remaining blocks, long-list scores are estimated in single precision, and only
        documents that may still reach the threshold are scored exactly.
        """
        collector = _TopKCollector(self._query_ids, min_scores, k)
        upper_bounds = (
            self._short.ceilings
            + self._long_repeats @ self._maxima.max(axis=1) * _ROUNDING_SAFETY_FACTOR
        )
        active_queries = np.flatnonzero(upper_bounds >= collector.threshold)
        self.scanned += len(active_queries)
        self.skipped += (len(min_scores) - len(active_queries)) * len(self._firsts)
        group_size = _MAX_PAIRS_PER_BATCH // len(self._doc_ids) + 1
        short_scores = np.empty(
            (min(group_size, len(active_queries)), len(self._doc_ids)), np.int64
        )
        for start in range(0, len(active_queries), group_size):
            queries = active_queries[start : start + group_size]
            for query, query_scores in zip(queries.tolist(), short_scores):
                self._short.scan(query, query_scores)
            self._add_long_lists(collector, queries, short_scores[: len(queries)])
        return collector.best()

    def _add_long_lists(
        self, collector: _TopKCollector, queries: np.ndarray, short_scores: np.ndarray
    ) -> None:
        """Combine long-list and short-list scores and collect the hits.

        ``queries`` must be sorted ascending. ``short_scores`` is in units of ``SCORE_STEP``.
        """
        term_freqs = self._long_repeats[queries]
        upper_bounds = (
            np.maximum.reduceat(short_scores, self._firsts, axis=1) * SCORE_STEP
        )
        upper_bounds += term_freqs @ self._maxima * _ROUNDING_SAFETY_FACTOR
        # Visit blocks in random order: in length order, some queries' best documents all come last.
        for block in np.random.default_rng(0).permutation(len(self._firsts)):
            active = np.flatnonzero(
                upper_bounds[:, block] >= collector.threshold[queries]
            )
            self.visited += len(active)
            self.skipped += len(queries) - len(active)
            start = self._firsts[block]
            rows = active if len(active) < len(queries) else slice(None)
            estimates = term_freqs[rows] @ self._rough[block].T
            estimates += (
                short_scores[rows, start : start + BLOCK_DOCS].astype(np.float32)
                * SCORE_STEP
            )
            query_idx, docs = collector.contenders(queries[active], estimates)
            if len(query_idx):
                docs += start
                scores = paired_dot_products(
                    self._long_impacts, docs, self._long_repeats, query_idx
                )
                scores += (
                    short_scores[np.searchsorted(queries, query_idx), docs] * SCORE_STEP
                )
                collector.add(query_idx, self._doc_ids[docs], scores)
