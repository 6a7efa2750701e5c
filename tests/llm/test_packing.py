import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as example_settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import caches, jobs
from tallyhouse.llm.packing import (
    assemble_sequences,
    pack_pieces,
    pack_sum_of_squares,
    tokenize_into_pieces,
)
from tallyhouse.llm.tokens import TextEncoder
from tallyhouse.llm.vocabularies import WORD_BPE_FILE, read_vocabulary
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support.rows import values


@pytest.fixture(scope="module")
def definition(spark):
    return read_vocabulary(spark, WORD_BPE_FILE)


@pytest.fixture(scope="module", params=[WORD_BPE_FILE, "byte_bpe_50k.json"])
def encoders(spark, request):
    tokenizer_json = read_vocabulary(spark, request.param)
    encoder = TextEncoder(tokenizer_json)
    assert encoder.is_word_level == (request.param == WORD_BPE_FILE)
    return encoder, Tokenizer.from_buffer(tokenizer_json)


def expected_pieces(tokenizer_json, texts: dict, capacity):
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    for doc_id in sorted(texts):
        ids = [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, piece_index, start, len(chunk), np.array(
                chunk, "<u4"
            ).tobytes()


def get_sequence_lengths(packed_df):
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in values(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    return list(end_offsets.values())


@example_settings(deadline=None, database=None, max_examples=300)
@given(st.text() | st.text("aeEÉßÿstT'.,!1 \n\x1c\xa0́", max_size=40))
def test_token_ids_match_reference_tokenizer(encoders, text):
    encoder, reference = encoders
    ids = reference.encode(text, add_special_tokens=False).ids
    assert encoder.encode(pa.array([text, None, text])).to_pylist() == [ids, [], ids]


def test_word_cache_resets_when_full_without_losing_tokens(monkeypatch):
    monkeypatch.setattr(caches, "_SLOTS", 4)
    monkeypatch.setattr(caches, "_MOST_IDS", 30)
    cache = caches.WordTokenCache(lambda word: list(word.encode()))
    rng = np.random.default_rng(0)
    offsets = np.arange(0, 21, 2)
    for _ in range(20):
        text_bytes = rng.integers(97, 100, 20, np.uint8)
        assert list(cache.of(text_bytes, offsets[:-1], offsets[1:])[0]) == list(
            text_bytes
        )


def test_bin_assignment_minimizes_sum_of_squares():
    def sum_of_squares_after(bin_id, length):
        gap_counts = Counter(gap - length * (b == bin_id) for b, gap in gaps.items())
        return sum(count**2 for gap, count in gap_counts.items() if gap)

    lengths = np.random.default_rng(0).integers(1, 21, 400)
    gaps = {}
    for length, bin_id, offset in zip(lengths, *pack_sum_of_squares(lengths, 20)):
        candidates = [b for b, gap in gaps.items() if gap >= length]
        assert (bin_id in candidates) if candidates else (bin_id not in gaps)
        assert all(
            sum_of_squares_after(bin_id, length) <= sum_of_squares_after(b, length)
            for b in candidates
        )
        assert offset == 20 - gaps.get(bin_id, 20)
        gaps[bin_id] = 20 - offset - length


def test_packing_is_near_optimal_on_sample_data(spark, sample_dir, definition):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(sample_dir, "documents")
    }
    packed_df = jobs.packed_documents(spark, sample_dir)
    assert values(packed_df, "doc_id", "piece", "start", "length", "ids_crc32") == [
        (*piece, zlib.crc32(ids))
        for *piece, ids in expected_pieces(definition, texts, 2048)
    ]
    lengths = get_sequence_lengths(packed_df)
    assert max(lengths) <= 2048 and len(lengths) <= 1.005 * math.ceil(
        sum(lengths) / 2048
    )


def test_edge_case_documents_round_trip_through_packing(spark, definition):
    texts = [*EDGE_CASE_TEXTS, "a " * 15, "a " * 16, "long text " * 2000]
    docs = documents(spark, [*texts, texts[3], "no id"], [*range(len(texts)), 3, None])
    pieces_df = tokenize_into_pieces(with_conflicting_columns(docs), definition, 16)
    packed_df = pack_pieces(with_conflicting_columns(pieces_df), 16, shard_pieces=100)
    assert max(get_sequence_lengths(packed_df)) == 16
    sequences = dict(values(assemble_sequences(packed_df), "sequence_id", "ids"))
    rows = values(
        packed_df, "doc_id", "piece", "start", "length", "sequence_id", "offset"
    )
    assert [
        (*piece, length, sequences[sequence_id][4 * offset : 4 * (offset + length)])
        for *piece, length, sequence_id, offset in rows
    ] == list(expected_pieces(definition, dict(enumerate(texts)), 16))
    with pytest.raises(ValueError, match="no length from 1 to 8"):
        pack_pieces(pieces_df, 8)
    assert values(pack_pieces(tokenize_into_pieces(docs.limit(0), definition))) == []
