from random import Random

import pytest

from tallyhouse.llm import jaccard, jobs
from tallyhouse.llm.jaccard import drop_near_duplicates, jaccard_join
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_near_duplicate,
    brute_force_components,
    generate_text,
    with_conflicting_columns,
)
from tests.support.comparing import assert_matches_sql
from tests.support.rows import values
from tests.support.sessions import LARGE_DATA_SETTINGS, settings


def brute_force_jaccard_clusters(texts: dict, width: int, percent: int) -> list[tuple]:
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, bool(words)))
        return {tuple(words[start : start + width]) for start in starts}

    def are_similar(a, b):
        overlap = len(shingles[a] & shingles[b])
        return overlap and 100 * overlap >= percent * (
            len(shingles[a]) + len(shingles[b]) - overlap
        )

    shingles = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    components = brute_force_components(list(shingles), are_similar)
    return [
        (doc_id, len(shingles[doc_id]), *components[doc_id])
        for doc_id in sorted(shingles)
    ]


def make_near_duplicate_corpus() -> list:
    """Build a corpus of exact duplicates, near-duplicate chains and one large cluster.

    It includes pairs close to the similarity threshold and texts that share a common line.
    """
    rng = Random(0)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    common_line = generate_text(rng, 12)
    base_text = generate_text(rng, 120)
    texts += [make_near_duplicate(rng, base_text, rng.randrange(4)) for _ in range(120)]
    texts += [
        f"{common_line} {generate_text(rng, rng.randrange(4), 3)}" for _ in range(40)
    ]
    texts += [generate_text(rng, rng.randrange(12), 2) for _ in range(60)]
    for num_words in (8, 20, 23, 40, 70, 300, 3000):
        text = generate_text(rng, num_words)
        for _ in range(8):
            texts += [text, text.rpartition(" ")[0]]
            text = make_near_duplicate(rng, text, 1 + num_words // 90)
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "width, percent, boundary, tuning",
    [
        (4, 85, None, {}),
        (5, 80, 36, LARGE_DATA_SETTINGS),
        (2, 50, 0, {}),
        (2, 50, 20, {}),
    ],
)
def test_join_matches_brute_force_for_any_size_boundary(
    spark, monkeypatch, width, percent, boundary, tuning
):
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 40)
    texts = make_near_duplicate_corpus()
    with settings(spark, tuning):
        actual = values(jaccard_join(documents(spark, texts), width, percent, boundary))
    assert actual == brute_force_jaccard_clusters(
        dict(enumerate(texts)), width, percent
    )


@pytest.mark.parametrize(
    "width, percent, tuning", [(5, 80, LARGE_DATA_SETTINGS), (2, 50, {})]
)
def test_components_match_brute_force_without_link_counts(
    spark, monkeypatch, width, percent, tuning
):
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 10)
    texts = make_near_duplicate_corpus()
    with settings(spark, tuning):
        actual = values(
            jaccard_join(documents(spark, texts), width, percent, count_links=False)
        )
    assert actual == [
        row[:3]
        for row in brute_force_jaccard_clusters(dict(enumerate(texts)), width, percent)
    ]


def test_deduplicating_large_cluster_compares_each_document_in_one_block(
    spark, monkeypatch
):
    def verify_spy(tiles, percent):
        row_counts.append(tiles.count())
        return original_verify(tiles, percent)

    row_counts = []
    original_verify = jaccard._verified
    text = generate_text(Random(0), 100)
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 20)
    monkeypatch.setattr(jaccard, "_verified", verify_spy)
    docs = documents(spark, [f"{text} {i}" for i in range(1000)])
    assert values(drop_near_duplicates(docs), "doc_id") == [(0,)]
    assert sum(row_counts) < 1100


def test_similar_documents_matches_sql_on_sample_data(spark, sample_dir):
    result_df = jobs.similar_documents(spark, sample_dir)
    assert_matches_sql(result_df, "similar_documents", sample_dir)


def test_size_boundary_is_chosen_by_cost(spark):
    def choose_boundary(*rows):
        sets_df = spark.createDataFrame(
            rows, "n_shingles long, prefix int, longest_list long"
        )
        return jaccard._choose_size_boundary(sets_df)

    assert choose_boundary((6, 2, 2), (900, 150, 2)) == 0
    assert choose_boundary((6, 2, 5000), (900, 150, 5000)) == 8


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    texts = ["a b", "A B", "a b", "c", "d", "e", None, None]
    ids = [2, -1, -1, 3, 3, None, 5, 6]
    docs = with_conflicting_columns(documents(spark, texts, ids))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert values(deduplicated_df, "doc_id", "text") == [
        (-1, "a b"),
        (3, "d"),
        (5, None),
        (6, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert values(jaccard_join(documents(spark, []))) == []
