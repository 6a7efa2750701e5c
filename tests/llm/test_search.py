import math
from collections import Counter
from random import Random

import numpy as np
import pytest
import regex

from tallyhouse.llm import jobs, search
from tallyhouse.llm.wand import Bm25, Postings, ShardSearch
from tallyhouse.sources.scratch import Workspace
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support.rows import values
from tests.support.sessions import LARGE_DATA_SETTINGS, settings


def brute_force_search(texts: dict, queries: dict, k: int) -> list[tuple]:
    def count_terms(text):
        lowered = "".join(character.lower()[0] for character in text or "")
        return Counter(regex.findall(r"[\p{L}\p{M}\p{N}]+", lowered))

    docs = {doc_id: count_terms(text) for doc_id, text in texts.items()}
    doc_freq = Counter(term for doc in docs.values() for term in doc)
    avg_doc_length = sum(doc.total() for doc in docs.values()) / len(docs)

    def compute_bm25(query, doc):
        length_norm = 1.2 * (0.25 + 0.75 * doc.total() / avg_doc_length)
        return math.fsum(
            query[t]
            * math.log(1 + (len(docs) - doc_freq[t] + 0.5) / (doc_freq[t] + 0.5))
            * (doc[t] * 2.2 / (doc[t] + length_norm))
            for t in query.keys() & doc.keys()
        )

    rows = []
    for query_id in sorted(queries):
        query = count_terms(queries[query_id])
        top_k = sorted(
            (-compute_bm25(query, doc), doc_id) for doc_id, doc in docs.items()
        )[:k]
        rows += [
            (query_id, rank, d, pytest.approx(-s))
            for rank, (s, d) in enumerate(top_k, 1)
            if s
        ]
    return rows


def test_top_k_is_exact_across_shards_and_batches(spark, monkeypatch):
    monkeypatch.setattr(search, "SHARD_DOCS", 15)
    monkeypatch.setattr(search, "BATCH_QUERIES", 25)
    rng = Random(0)
    texts = EDGE_CASE_TEXTS + [
        generate_text(rng, rng.randrange(80), 300) for _ in range(180)
    ]
    texts += [texts[20]] * 60 + [generate_text(rng, 30_000, 5000)]
    queries = dict(enumerate([*texts[:30], texts[-1], "unknown words", "W7, w7; w8!"]))
    queries_df = documents(spark, list(queries.values())).withColumnRenamed(
        "doc_id", "query_id"
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        index = search.build_index(with_conflicting_columns(documents(spark, texts)))
        assert len(list(search._split_into_waves(index.shards))) > 1
        actual = values(search.search(index, with_conflicting_columns(queries_df), 5))
    assert actual == brute_force_search(dict(enumerate(texts)), queries, 5)


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(sample_dir, "documents")
    }
    queries = {doc_id: text for doc_id, text in texts.items() if doc_id % 20 == 0}
    assert values(jobs.related_documents(spark, sample_dir)) == brute_force_search(
        texts, queries, 10
    )


def build_inverted_index(texts):
    bags_of_words = [np.unique(text, return_counts=True) for text in texts]
    terms, counts = map(np.concatenate, zip(*bags_of_words))
    sizes = np.array([len(doc_terms) for doc_terms, _ in bags_of_words])
    return Postings.invert(np.arange(len(bags_of_words)), terms, counts, sizes)


def test_query_skips_shard_that_cannot_reach_score_threshold():
    shard = build_inverted_index([1, 10 + n] for n in range(600))
    batch = build_inverted_index([[1, 20], [1, *[30] * 300], [5]])
    searcher = ShardSearch(shard, batch, np.ones(len(batch.terms)), 2, Bm25())
    hits = searcher.top(1, np.array([2.5, 301.0, 0.0]))
    assert list(zip(*hits)) == [(1, 20, pytest.approx(301))]
    assert searcher.scanned == 1


def test_same_language_queries_are_batched_together(spark, monkeypatch):
    monkeypatch.setattr(search, "BATCH_QUERIES", 25)
    docs = documents(spark, ["the the cat", "der der hund"] * 50)
    queries_df = docs.withColumnRenamed("doc_id", "query_id")
    with Workspace(spark) as workspace:
        batches = search._build_query_batches(
            search.build_index(docs), queries_df, workspace
        ).collect()
    assert len(batches) > 3
    assert sum(len(batch.holders) > 2 for batch in batches) <= 1


def test_short_queries_prune_most_blocks_without_changing_results():
    rng = np.random.default_rng(0)
    shard = build_inverted_index(
        rng.zipf(1.3, n) % 3000 for n in rng.integers(20, 300, 6000)
    )
    batch = build_inverted_index(
        [1, 2, rare_term] for rare_term in rng.integers(500, 3000, 40)
    )
    searcher = ShardSearch(shard, batch, np.log1p(batch.terms), 160, Bm25())
    top_hits = searcher.top(3, np.zeros(40))
    assert searcher.skipped > searcher.visited
    all_hits = searcher.top(6000, np.zeros(40))
    for query_id in range(40):
        expected = all_hits.doc_id[all_hits.query_id == query_id][:3]
        assert list(top_hits.doc_id[top_hits.query_id == query_id]) == list(expected)


def test_handles_null_ids_duplicate_ids_and_empty_inputs(spark):
    docs = documents(spark, ["a", "a", "a b", None], [1, 1, None, 2])
    queries_df = docs.withColumnRenamed("doc_id", "query_id")
    index = search.build_index(docs)
    assert values(search.search(index, queries_df), "query_id", "doc_id") == [(1, 1)]
    assert values(search.search(index, queries_df.limit(0))) == []
    assert values(search.search(search.build_index(docs.limit(0)), queries_df)) == []
