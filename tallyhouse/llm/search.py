"""Exact top-k BM25 search over a sharded inverted index.

Documents are range-partitioned by their most frequent term into size-limited shards, then sorted
by length. This puts similar documents in the same block and keeps the block-max bounds tight.
Queries are batched the same way, so a batch reads little from shards in another language. Every
query batch is scored against every shard using corpus-wide statistics, so the merged results are
exact. Shards are searched in waves of increasing size. Each wave uses the current k-th best scores
as thresholds, so it can prune from its first block and return only hits that improve the top k.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    distinct_per_list,
    serialize_arrays,
    deserialize_arrays,
)
from tallyhouse.llm.frames import map_batches, deduplicate_by_id
from tallyhouse.llm.wand import Bm25, Postings, ShardSearch
from tallyhouse.llm.words import Words, iter_chunks, normalize_terms
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.sources.scratch import Workspace, materialize, materialized

# Flush thresholds: postings or documents per shard, and queries per batch.
SHARD_POSTINGS = 1_500_000
SHARD_DOCS = 30_000
BATCH_QUERIES = 4000
# Ratio of the number of shards in a wave to the total in all previous waves.
_WAVE_GROWTH = 5

# Range partition boundaries are estimated by sampling, so leave headroom in each shard.
_SHARD_FILL = 0.9

_TERM_COUNTS_SCHEMA = (
    "id long, commonest long, length long, postings long, terms binary, counts binary"
)
_SHARD_SCHEMA = "shard long, texts long, length long, content binary"


@dataclass(frozen=True)
class SearchIndex:
    """Materialized ``shards``, one per row, with the count and mean length of the ``documents``."""

    shards: DataFrame
    documents: int
    mean_length: float


def build_index(docs: DataFrame) -> SearchIndex:
    """Build an inverted index over the full ``text`` of every document.

    Terms are lowercased runs of letters, marks and numbers, compared by 64-bit hashes. A null text
    is indexed as a document with no terms. Null and duplicate ids are handled as in
    ``deduplicate_by_id``; other columns are ignored.
    """
    texts = deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long").alias("id"), "text"), "id"
    )
    with materialized(
        map_batches(texts, _count_terms, _TERM_COUNTS_SCHEMA)
    ) as term_counts:
        num_postings = term_counts.agg(F.sum("postings")).first()[0] or 0
        num_partitions = int(num_postings / _SHARD_FILL / SHARD_POSTINGS) + 1
        shards = materialize(
            _build_inverted_shards(term_counts, num_partitions, SHARD_DOCS),
            rows_per_file=1,
        )
    num_docs, total_length = shards.agg(F.sum("texts"), F.sum("length")).first()
    return SearchIndex(
        shards, num_docs or 0, total_length / num_docs if total_length else 1.0
    )


def search(
    index: SearchIndex, queries: DataFrame, k: int = 10, bm25: Bm25 = Bm25()
) -> DataFrame:
    """Find the top ``k`` documents for each ``(query_id, text)`` row, breaking ties by lowest id.

    Returns ``query_id``, ``rank`` (1-based), ``doc_id`` and ``score``. Each term is weighted by its
    frequency in the query. Only documents that share a term with the query match, so a query with
    no terms returns no rows. Query ids are handled the same way as document ids.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    order = [F.desc("score"), F.asc("doc_id")]
    schema = "batch long, query_id long, doc_id long, score double"
    corpus_stats = index.documents, index.mean_length
    with Workspace(spark) as scratch:
        batches = _build_query_batches(index, queries, scratch)
        top_hits = spark.createDataFrame([], f"{schema}, position int")
        for wave in _split_into_waves(index.shards):
            thresholds = (
                top_hits.where(F.col("position") == k)
                .groupBy("batch")
                .agg(F.collect_list(F.struct("query_id", "score")).alias("floors"))
            )
            wave_queries = scratch.keep(
                batches.join(thresholds, "batch", "left"), rows_per_file=1
            )
            shard_batch_pairs = wave.select("content").join(
                wave_queries.hint("shuffle_replicate_nl")
            )
            hits = map_batches(
                shard_batch_pairs, _search_shards, schema, *corpus_stats, k, bm25
            )
            merged = top_n_per_group(
                hits.union(top_hits.drop("position")), ["query_id"], order, k
            )
            previous_hits, top_hits = top_hits, scratch.keep(merged)
            scratch.free(previous_hits, wave_queries)
        return materialize(
            top_hits.selectExpr("query_id", "position AS rank", "doc_id", "score")
        )


def _split_into_waves(shards: DataFrame) -> Iterator[DataFrame]:
    """Split the shards by hash into waves that start small and grow geometrically."""
    num_shards = shards.count()
    bucket = F.pmod(F.xxhash64("shard"), F.lit(num_shards))
    start, end = 0, _WAVE_GROWTH + 1
    while start < num_shards:
        end = num_shards if 2 * end > num_shards else end
        yield shards.where((bucket >= start) & (bucket < end))
        start, end = end, end * (_WAVE_GROWTH + 1)


def _build_query_batches(
    index: SearchIndex, queries: DataFrame, scratch: Workspace
) -> DataFrame:
    """Batch queries into small inverted indexes, with the document frequency of each term."""
    texts = queries.select(F.col("query_id").cast("long").alias("id"), "text")
    texts = deduplicate_by_id(texts, "id")
    term_counts = scratch.keep(map_batches(texts, _count_terms, _TERM_COUNTS_SCHEMA))
    num_partitions = int(term_counts.count() / _SHARD_FILL / BATCH_QUERIES) + 1
    batches = scratch.keep(
        _build_inverted_shards(term_counts, num_partitions, BATCH_QUERIES)
    )
    scratch.free(term_counts)
    schema = "shard long, term long, size long"
    query_terms = scratch.keep(
        map_batches(batches, _posting_list_sizes, schema).drop("size")
    )
    doc_freqs = (
        map_batches(index.shards, _posting_list_sizes, schema)
        .groupBy("term")
        .sum("size")
    )
    term_doc_freq = F.struct("term", F.coalesce("sum(size)", F.lit(0)).alias("holders"))
    batch_doc_freqs = (
        lookup_join(query_terms, doc_freqs, "term")
        .groupBy("shard")
        .agg(F.sort_array(F.collect_list(term_doc_freq))["holders"].alias("holders"))
    )
    enriched = batches.join(batch_doc_freqs, "shard")
    return scratch.keep(
        enriched.selectExpr("shard AS batch", "content AS queries", "holders")
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words = Words(normalize_terms(chunk["text"]))
        terms, counts, sizes = distinct_per_list(
            words.hashes().view(np.int64), words.counts
        )
        bounds = np.cumsum(sizes)[:-1]
        term_counts = list(
            zip(np.split(terms, bounds), np.split(counts.astype(np.int32), bounds))
        )
        yield pa.record_batch(
            {
                "id": chunk["id"],
                "commonest": [
                    int(hashes[freqs.argmax()]) if len(hashes) else 0
                    for hashes, freqs in term_counts
                ],
                "length": words.counts,
                "postings": sizes,
                "terms": [hashes.tobytes() for hashes, _ in term_counts],
                "counts": [freqs.tobytes() for _, freqs in term_counts],
            }
        )


def _build_inverted_shards(
    term_counts: DataFrame, count: int, most_texts: int
) -> DataFrame:
    partitioned = term_counts.repartitionByRange(count, "commonest", F.xxhash64("id"))
    ordered = partitioned.sortWithinPartitions("commonest", "length")
    return map_batches(
        ordered, _invert_partition, _SHARD_SCHEMA, SHARD_POSTINGS, most_texts
    )


def _invert_partition(
    batches: Iterator[pa.RecordBatch], most_postings: int, most_texts: int
) -> Iterator[pa.RecordBatch]:
    parts, num_postings, num_texts = [], 0, 0
    for batch in batches:
        for start in range(0, len(batch), most_texts):
            chunk = batch[start : start + most_texts]
            ids = chunk["id"].to_numpy()
            sizes = chunk["postings"].to_numpy()
            terms, counts = (
                b"".join(chunk[name].to_pylist()) for name in ("terms", "counts")
            )
            parts.append(
                (ids, np.frombuffer(terms, "i8"), np.frombuffer(counts, "i4"), sizes)
            )
            num_postings = num_postings + sizes.sum()
            num_texts = num_texts + len(chunk)
            if num_postings >= most_postings or num_texts >= most_texts:
                yield _build_shard_row(parts)
                parts, num_postings, num_texts = [], 0, 0
    if parts:
        yield _build_shard_row(parts)


def _build_shard_row(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    shard = Postings.invert(*map(np.concatenate, zip(*parts)))
    row = {
        "shard": shard.ids.min(),
        "texts": len(shard.ids),
        "length": shard.lengths.sum(),
    }
    return pa.RecordBatch.from_pylist(
        [{**row, "content": serialize_arrays(**shard._asdict())}]
    )


def _posting_list_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard_id, content in zip(batch["shard"].to_pylist(), batch["content"]):
            shard = Postings(**deserialize_arrays(content.as_py()))
            shard_ids = np.full(len(shard.terms), shard_id)
            sizes = shard.sizes.astype(np.int64)
            yield pa.record_batch(
                {"shard": shard_ids, "term": shard.terms, "size": sizes}
            )


def _search_shards(
    batches: Iterator[pa.RecordBatch],
    documents: int,
    mean_length: float,
    k: int,
    bm25: Bm25,
) -> Iterator[pa.RecordBatch]:
    def search_shard(pair: pa.StructScalar) -> pa.RecordBatch:
        shard, queries = (
            Postings(**deserialize_arrays(pair[c].as_py()))
            for c in ("content", "queries")
        )
        idf = bm25.rarity(pair["holders"].values.to_numpy(), documents)
        kth_scores = {
            row["query_id"]: row["score"] for row in pair["floors"].as_py() or ()
        }
        thresholds = np.array(
            [kth_scores.get(query_id, 0.0) for query_id in queries.ids.tolist()]
        )
        hits = ShardSearch(shard, queries, idf, mean_length, bm25).top(k, thresholds)
        batch_ids = np.full(len(hits.score), pair["batch"].as_py())
        return pa.record_batch({"batch": batch_ids, **hits._asdict()})

    for batch in batches:
        yield from map(search_shard, batch.to_struct_array())
