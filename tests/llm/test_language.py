import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.language import (
    fit_languages,
    identify_languages,
    filter_by_language_score,
)
from tallyhouse.llm.lattice import PieceLattice
from tallyhouse.llm.vocabularies import SENTENCEPIECE_FILE, read_vocabulary
from tests.llm.corpora import (
    documents,
    collect_by_key,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support.rows import values

# Syllables for two synthetic languages.
SYLLABLES = {
    "north": ["ung", "sch", "heit", "ver", "ü"],
    "south": ["ción", "la", "mente", "do"],
}


def generate_language_text(rng, language, num_words):
    syllables = SYLLABLES[language]
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(num_words))


@pytest.fixture(scope="module")
def vocabulary(spark):
    return read_vocabulary(spark, SENTENCEPIECE_FILE)


@pytest.fixture(scope="module")
def model(spark, vocabulary):
    rng, labels = Random(0), [*SYLLABLES] * 30
    texts = [generate_language_text(rng, language, 30) for language in labels]
    training_df = documents(
        spark, [*texts, None, "unlabeled"], lang=[*labels, "silent", None]
    )
    return fit_languages(
        with_conflicting_columns(training_df), vocabulary, docs_per_language=20
    )


def test_lattice_likelihoods_and_expected_counts_match_brute_force():
    def list_segmentations(word):
        if not word:
            return [[]]
        prefix_ids = [
            i for i, piece in enumerate(lattice.pieces) if word.startswith(piece)
        ]
        return [
            [i, *rest]
            for i in prefix_ids
            for rest in list_segmentations(word[len(lattice.pieces[i]) :])
        ]

    lattice = PieceLattice(
        [piece.encode() for piece in (" a", "ab", "aba", "bab", " abab", "é")]
    )
    probabilities = np.random.default_rng(0).dirichlet(np.ones(lattice.size), 2).T
    words = ["b", "abababa", "aé", "abab", "baba"]
    counts = np.array([1, 2, 3, 4, 5])
    likelihoods, expected = [], np.zeros(lattice.size)
    for word, count in zip(words, counts):
        paths = list_segmentations(f" {word}".encode())
        path_probs = np.array([probabilities[path].prod(axis=0) for path in paths])
        likelihoods.append(path_probs.sum(axis=0))
        for path, path_prob in zip(paths, path_probs[:, 0]):
            np.add.at(expected, path, count * path_prob / path_probs[:, 0].sum())
    assert np.allclose(
        lattice.log_likelihoods(pa.array(words), probabilities), np.log(likelihoods)
    )
    actual = lattice.expected_counts(pa.array(words), counts, probabilities[:, 0])
    assert np.allclose(actual, expected)
    assert np.isfinite(
        lattice.log_likelihoods(pa.array(["ab" * 2000]), probabilities)
    ).all()


def test_identifies_languages_of_held_out_samples(spark, sample_dir):
    actual = collect_by_key(jobs.document_languages(spark, sample_dir))
    docs = read_sample_rows(sample_dir, "documents")
    held_out = [doc for doc in docs if zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2]
    assert {i for i, row in actual.items() if row["held_out"]} == {
        d["doc_id"] for d in held_out
    }
    assert (
        np.mean([actual[doc["doc_id"]]["lang_pred"] == doc["lang"] for doc in held_out])
        > 0.98
    )
    assert len(actual) == len(docs) and all(
        0 <= row["score"] <= 1 for row in actual.values()
    )


def test_handles_edge_cases_and_scores_long_texts_in_full(spark, model):
    rng = Random(1)
    mixed_text = f"{generate_language_text(rng, 'north', 20_000)} {generate_language_text(rng, 'south', 40_000)}"
    texts = [
        None,
        "",
        "12 ... 🙂 ́",
        "это другой язык совсем",
        mixed_text,
        "UNGSCH, Heitver!",
    ]
    docs = with_conflicting_columns(
        documents(spark, texts * 2, [None, 1, 2, 3, 4, 5] * 2)
    )
    rows = values(identify_languages(docs, model), "doc_id", "lang_pred", "score")
    assert model.languages == ("north", "south") and rows[::2] == rows[1::2]
    _, languages, scores = zip(*rows[::2])
    assert languages[:3] == ("und",) * 3 and scores[:3] == (0, 0, 0)
    assert languages[3] in model.languages and scores[3] < 0.01
    assert languages[4:] == ("south", "north") and min(scores[4:]) > 0.99
    filtered_df = filter_by_language_score(docs, model)
    assert filtered_df.columns == docs.columns
    assert (
        values(filtered_df, "doc_id", "score")
        == [(4, "other")] * 2 + [(5, "other")] * 2
    )


def test_text_without_spaces_is_not_truncated(spark, model):
    docs = documents(spark, ["ungheit" * 50_000 + "lamente" * 150_000])
    assert values(identify_languages(docs, model), "lang_pred") == [("south",)]


def test_model_fit_without_labels_predicts_undetermined_and_keeps_prose(
    spark, vocabulary
):
    docs = documents(spark, ["text", "123"], lang=pa.nulls(2, pa.string()))
    empty_model = fit_languages(docs, vocabulary)
    assert values(identify_languages(docs, empty_model), "lang_pred") == [("und",)] * 2
    assert values(filter_by_language_score(docs, empty_model), "text") == [("text",)]
    assert values(identify_languages(docs.limit(0), empty_model)) == []
