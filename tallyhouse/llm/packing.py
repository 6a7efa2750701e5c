"""Pack tokenized documents into training sequences using sum-of-squares bin packing.

Csirik, Johnson, Kenyon, Orlin, Shor and Weber, "On the sum-of-squares algorithm for bin packing",
2006.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.caches import get_cached_model
from tallyhouse.llm.frames import map_batches, deduplicate_by_id, prepare_python_tasks
from tallyhouse.llm.tokens import TextEncoder
from tallyhouse.llm.words import iter_chunks
from tallyhouse.sources.scratch import materialize

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer: bytes, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize documents, append ``end_id``, and split only those longer than ``capacity``.

    ``tokenizer`` is the content of a ``tokenizers`` file. Returns ``doc_id``, ``piece``
    (zero-based), ``start`` (token offset in the document), ``length`` and ``ids`` (little-endian
    uint32). Null or empty text yields only ``end_id``. Null and duplicate document ids are handled
    by ``deduplicate_by_id``; other columns are ignored.
    """
    texts_df = deduplicate_by_id(docs.select(F.col("doc_id").cast("long"), "text"))
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(
        texts_df,
        _tokenize_and_split,
        schema,
        tokenizer_bc,
        capacity,
        end_id,
        uses_model=True,
    )


def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch], definition: Broadcast, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        pieces, encoded = [], get_cached_model(TextEncoder, definition.value).encode(
            chunk["text"]
        )
        for doc_id, doc_tokens in zip(chunk["doc_id"].to_pylist(), encoded):
            token_ids = np.append(doc_tokens.values.to_numpy(), end_id).astype("<u4")
            for piece, start in enumerate(range(0, len(token_ids), capacity)):
                piece_tokens = token_ids[start : start + capacity]
                pieces.append(
                    (doc_id, piece, start, len(piece_tokens), piece_tokens.tobytes())
                )
        yield pa.record_batch(
            [list(column) for column in zip(*pieces)], schema=_PIECE_SCHEMA
        )


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, shard_pieces: int = 50_000
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, packing contiguously from offset 0.

    ``pieces`` is keyed by ``(doc_id, piece)``. Raises ``ValueError`` unless every ``length`` is
    between 1 and ``capacity``. Other columns are preserved but not sent to the packing tasks.
    Pieces are hash-partitioned into shards of about ``shard_pieces`` rows, packed independently.
    Shards have the same length distribution, so this is nearly as efficient as a global packing.
    """
    prepare_python_tasks(pieces.sparkSession)
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    valid_count_expr = F.count_if(F.col("length").between(1, capacity))
    n_pieces, n_valid = pieces.agg(F.count("*"), valid_count_expr).first()
    if n_valid < n_pieces:
        raise ValueError(
            f"{n_pieces - n_valid} pieces have no length from 1 to {capacity}"
        )
    n_shards = n_pieces // shard_pieces + 1

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
        )
        bins, offsets = pack_sum_of_squares(shard["length"].to_numpy(), capacity)
        sequence_ids = bins * n_shards + shard["shard"][0].as_py()
        keys = {name: shard[name] for name in ("doc_id", "piece")}
        return pa.table({**keys, "sequence_id": sequence_ids, "offset": offsets})

    shard = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(n_shards)).alias("shard")
    assignments_df = (
        pieces.select("doc_id", "piece", "length", shard)
        .groupBy("shard")
        .applyInArrow(
            pack_shard, "doc_id long, piece int, sequence_id long, offset long"
        )
    )
    return pieces.join(assignments_df, ["doc_id", "piece"])


def pack_sum_of_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items in the given order and return each item's bin and offset.

    Let ``N(g)`` be the number of open bins with remaining capacity (gap) ``g``. Each item goes to
    the bin that minimizes the sum of ``N(g)^2``, with ties broken by tightest fit. This keeps a
    variety of gap sizes available, so later items can fill bins exactly. A new bin is opened only
    if no gap is large enough: all items are known up front, so there is no need to reserve gaps
    for future input.
    """
    gap_counts = np.zeros(capacity + 1, np.int64)
    bins_by_gap: dict[int, list[int]] = defaultdict(list)
    bins = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    n_bins = 0
    for i, length in enumerate(lengths.tolist()):
        new_gaps = gap_counts[length:].nonzero()[0]
        if len(new_gaps):
            cost_delta = 2 * (gap_counts[new_gaps] - gap_counts[new_gaps + length]) + (
                new_gaps > 0
            )
            gap = length + int(new_gaps[cost_delta.argmin()])
            gap_counts[gap] -= 1
            bin_id = bins_by_gap[gap].pop()
        else:
            gap, bin_id, n_bins = capacity, n_bins, n_bins + 1
        bins[i], offsets[i] = bin_id, capacity - gap
        if gap > length:
            gap_counts[gap - length] += 1
            bins_by_gap[gap - length].append(bin_id)
    return bins, offsets


def build_packing_manifest(
    docs: DataFrame, tokenizer: bytes, capacity: int = 2048
) -> DataFrame:
    """Tokenize and pack documents, replacing each piece's ``ids`` with checksum ``ids_crc32``."""
    pieces = tokenize_into_pieces(docs, tokenizer, capacity)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``ids``, ``length``, ``doc_ids`` and ``offsets``.

    The offsets mark document boundaries, across which a trainer should mask attention.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"), F.sum("length").alias("length"))
        .select(
            "sequence_id",
            F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
                "ids"
            ),
            "length",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )
