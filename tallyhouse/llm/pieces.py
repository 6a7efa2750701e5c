"""Column functions that encode text to SentencePiece token ids and decode them back."""

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.caches import get_cached_model
from tallyhouse.llm.frames import prepare_python_tasks
from tallyhouse.llm.segmenter import SPACE, Segmenter
from tallyhouse.llm.words import text_slices

# Map each surrogate-escaped invalid UTF-8 byte to the Unicode replacement character.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


class PieceCodec:
    """Encode and decode columns using a serialized unigram or BPE model.

    All functions are row-wise: they need no shuffle and are unaffected by row ids, duplicate rows
    and other columns. Nulls are preserved, and an empty string encodes to an empty array. A model
    with byte fallback and no normalization is lossless, except that U+2581 decodes to a space.
    User-defined symbols are matched like any other piece and get no precedence.
    """

    def __init__(self, spark: SparkSession, model_proto: bytes):
        prepare_python_tasks(spark)
        self._model_file = spark.sparkContext.broadcast(model_proto)

    def encode(self, text: Column | str) -> Column:
        """Encode the full text to token ids, without adding control tokens."""
        broadcast_model = self._model_file

        @F.arrow_udf("array<int>")
        def encode_pieces(texts: pa.Array) -> pa.Array:
            return _encode(texts, broadcast_model.value)

        return encode_pieces(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids. Null and out-of-range ids decode as the unknown token."""
        broadcast_model = self._model_file

        @F.arrow_udf("string")
        def decode_pieces(id_lists: pa.Array) -> pa.Array:
            return _decode(id_lists, broadcast_model.value)

        return decode_pieces(ids)

    def encode_and_verify(self, text: Column | str) -> Column:
        """Return the ``ids`` and whether they decode to the input (``round_trip``), in one UDF."""
        broadcast_model = self._model_file

        @F.arrow_udf("ids array<int>, round_trip boolean")
        def encode_and_verify_pieces(texts: pa.Array) -> pa.Array:
            ids = _encode(texts, broadcast_model.value)
            matches = [
                pc.equal(
                    _decode(ids[part], broadcast_model.value), texts[part]
                ).fill_null(True)
                for part in text_slices(texts)
            ]
            return pa.StructArray.from_arrays(
                [ids, pa.concat_arrays(matches)], ["ids", "round_trip"]
            )

        return encode_and_verify_pieces(text)


def _encode(texts: pa.Array, model_proto: bytes) -> pa.ListArray:
    encode = get_cached_model(Segmenter, model_proto).encode
    return pa.concat_arrays([encode(texts[part]) for part in text_slices(texts)])


def _decode(id_lists: pa.Array, model_proto: bytes) -> pa.Array:
    decode = _get_decoder(model_proto).decode
    return pa.array(
        [decode(row.values) if row.is_valid else None for row in id_lists], pa.string()
    )


class _Decoder:
    def __init__(self, model_proto: bytes):
        self._model = model = SentencePieceProcessor(model_proto=model_proto)
        self._surfaces = pa.array(
            map(self._surface, range(model.get_piece_size())), pa.binary()
        )
        self._adds_space = model.normalize("a").startswith(SPACE)

    def _surface(self, piece_id: int) -> bytes:
        model = self._model
        piece = self._model.id_to_piece(piece_id)
        if model.is_byte(piece_id):
            return bytes([int(piece.strip("<>"), 16)])
        if model.is_control(piece_id) or model.is_unknown(piece_id):
            return model.decode([piece_id]).encode()
        return piece.replace(SPACE, " ").encode()

    def decode(self, piece_ids: pa.Array) -> bytes:
        model, ids = self._model, piece_ids.to_numpy(zero_copy_only=False)
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, model.unk_id()
        ).astype(int)
        surfaces = pc.take(self._surfaces, ids, boundscheck=False)
        content = surfaces.buffers()[2][: surfaces.total_values_length].to_pybytes()
        first_id = next(
            (i for i in map(int, ids) if not model.is_control(i)), model.unk_id()
        )
        if self._adds_space and model.id_to_piece(first_id).startswith(SPACE):
            content = content[1:]
        try:
            content.decode()
        except UnicodeDecodeError:
            return (
                content.decode(errors="surrogateescape")
                .translate(_INVALID_BYTE_REPLACEMENTS)
                .encode()
            )
        return content


_get_decoder = lru_cache(maxsize=1)(_Decoder)
