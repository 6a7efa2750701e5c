import struct
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as example_settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm import jobs
from tallyhouse.llm.caches import get_cached_model
from tallyhouse.llm.pieces import PieceCodec
from tallyhouse.llm.segmenter import Automaton, Segmenter
from tallyhouse.llm.vocabularies import SENTENCEPIECE_FILE, read_vocabulary
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_key,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support.rows import values


@pytest.fixture(scope="module")
def model_file(spark):
    return read_vocabulary(spark, SENTENCEPIECE_FILE)


def build_unigram_model(scores: dict[str, float]) -> bytes:
    """Build a synthetic unigram model in SentencePiece's protobuf format, without byte fallback."""

    def serialize_piece(piece, score, piece_type):
        encoded = piece.encode()
        fields = b"\x0a%c%s\x15%s\x18%c" % (
            len(encoded),
            encoded,
            struct.pack("<f", score),
            piece_type,
        )
        return b"\x0a%c%s" % (len(fields), fields)

    return serialize_piece("<unk>", 0, 2) + b"".join(
        serialize_piece(p, score, 1) for p, score in scores.items()
    )


def test_automaton_outputs_all_pieces_ending_at_each_position():
    automaton, state, matches = Automaton({"he": 0, "she": 1, "hers": 2, "e": 3}), 0, []
    for character in "ushers":
        state = automaton.step(state, character)
        matches.append([piece_id for _, piece_id in automaton.outputs[state]])
    assert matches == [[], [], [], [1, 0, 3], [], [2]]


@example_settings(deadline=None, database=None, max_examples=400)
@given(st.text() | st.text("aeinrst .-=\n", max_size=60) | st.text(" =", max_size=80))
def test_bpe_token_ids_match_sentencepiece(model_file, text):
    segmenter = get_cached_model(Segmenter, model_file)
    assert (
        segmenter.encode(pa.array([text] * 2)).to_pylist()
        == [segmenter.model.encode(text)] * 2
    )


def test_unigram_token_ids_match_sentencepiece():
    rng = Random(0)
    pieces = ["".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(60)]
    scores = {
        p: -rng.randrange(64, 640) / 64 for p in ["▁", "▁a", "▁bc", "xy", *pieces]
    }
    segmenter = Segmenter(build_unigram_model(scores))
    for _ in range(500):
        text = "".join(rng.choices("aabbcc xy?", k=rng.randrange(30)))
        assert (
            segmenter.encode(pa.array([text] * 2)).to_pylist()
            == [segmenter.model.encode(text)] * 2
        )


def test_edge_case_and_long_texts_round_trip(spark, model_file):
    codec = PieceCodec(spark, model_file)
    texts = [*EDGE_CASE_TEXTS, "long text " * 100_000]
    docs = with_conflicting_columns(
        documents(spark, texts * 2, [None] * 2 * len(texts))
    )
    round_trip_df = docs.select(
        "text", codec.decode(codec.encode("text")).alias("again")
    )
    assert [a == b for a, b in values(round_trip_df)] == [True] * 2 * len(texts)
    assert values(docs.limit(0).select(codec.encode("text").alias("ids"))) == []


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, model_file):
    reference = SentencePieceProcessor(model_proto=model_file)
    id_lists = [
        [],
        [1, 264, 2],
        [0, 264],
        [229, 133, 264],
        [35, 264],
        [None, -1, 99_999],
    ]
    ids_df = spark.createDataFrame(list(enumerate(id_lists)), "n int, ids array<int>")
    decoded_df = ids_df.select(
        "n", PieceCodec(spark, model_file).decode("ids").alias("text")
    )
    expected = [reference.decode(ids) for ids in [*id_lists[:-1], [0, 0, 0]]]
    assert [text for _, text in values(decoded_df)] == expected


def test_encoding_matches_sentencepiece_and_round_trips_on_sample_data(
    spark, sample_dir, model_file
):
    reference = SentencePieceProcessor(model_proto=model_file)
    actual = collect_by_key(jobs.encoded_documents(spark, sample_dir))
    for doc in read_sample_rows(sample_dir, "documents"):
        ids = reference.encode(doc["text"])
        row = actual[doc["doc_id"]]
        assert (row["ids"], row["n_tokens"], row["round_trip"]) == (ids, len(ids), True)
