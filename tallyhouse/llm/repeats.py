"""Hash-based deduplication of lines, paragraphs and passages across a corpus.

There are two corpus-wide aggregations. The first groups probe digests to find candidate units,
which may be duplicates. The second groups the candidates' digests to find the first occurrence of
each. Only first occurrences are joined back to the documents; all other candidates are removed.
The second step needs no join, so even a line found in a third of all documents causes no skew.

Units are compared by 64-bit digests.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import to_list_array, flatten_list_array, parent_indices
from tallyhouse.llm.frames import join_doc_attributes, map_batches, deduplicate_by_id
from tallyhouse.llm.units import Spans, UnitRule, Units, slot_keys
from tallyhouse.llm.words import Words, iter_chunks, text_slices
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import Workspace, materialize

_SLOTS_PER_MASK = 64
_REMOVAL_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "removed": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)


def remove_repeats(
    docs: DataFrame, rule: UnitRule = UnitRule(), rank: Column | None = None
) -> DataFrame:
    """Remove duplicate units, as defined by ``rule``, from ``text``, keeping the first occurrence.

    Documents are ordered by the numeric ``rank`` (ascending, nulls last) and then by ``doc_id``.
    Every document is returned with its other columns plus ``removed``, the ``(start, end)`` of each
    removed span in code points of the original text, and ``removed_chars``, their total length.
    Existing columns with those names are overwritten. Each span includes the whitespace on one
    side; the side with more line breaks is kept. Null texts and texts without duplicates are
    unchanged. Null and duplicate ids are handled as in ``deduplicate_by_id``.
    """
    rank = (
        F.lit(0.0)
        if rank is None
        else F.coalesce(rank.cast("double"), F.lit(float("inf")))
    )
    docs = deduplicate_by_id(docs).select(
        F.col("doc_id").cast("long"),
        rank.alias("rank"),
        "text",
        F.struct("*").alias("row"),
    )
    with Workspace(docs.sparkSession) as scratch:
        candidates = _find_repeated_probes(docs.select("doc_id", "text"), rule, scratch)
        masks = _first_occurrence_masks(
            join_doc_attributes(docs.drop("row"), candidates, "inner"), rule
        )
        defaults = {name: F.coalesce(name, F.array()) for name in ("masks_at", "masks")}
        candidate_masks = materialize(
            candidates.join(masks, "doc_id", "left").withColumns(defaults)
        )

    @F.arrow_udf("text string, removed array<struct<start: long, end: long>>")
    def remove_spans(rows: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_struct_array(rows)
        return pa.concat_arrays(
            [
                _remove_duplicate_spans(batch[part], rule)
                for part in text_slices(batch["text"])
            ]
        )

    candidate_text = F.when(F.col("probes").isNotNull(), F.col("row.text")).alias(
        "text"
    )
    removed = F.col("cut.removed")
    removed_chars = F.aggregate(
        removed,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    cleaned_row = (
        F.col("row")
        .withField("text", F.coalesce("cut.text", "row.text"))
        .withField("removed", removed)
        .withField("removed_chars", removed_chars)
    )
    return (
        join_doc_attributes(docs.select("doc_id", "row"), candidate_masks, "left")
        .withColumn(
            "cut", remove_spans(F.struct(candidate_text, "probes", "masks_at", "masks"))
        )
        .select(F.inline(F.array(cleaned_row)))
    )


def _find_repeated_probes(
    texts: DataFrame, rule: UnitRule, scratch: Workspace
) -> DataFrame:
    """Return the slots of the repeated ``probes`` for each document that has any."""
    schema = "doc_id long, slot long, digest long, evidence int"
    probes = scratch.keep(map_batches(texts, _hash_probes, schema, rule))
    totals = probes.groupBy("digest").agg(F.sum("evidence").alias("evidence"))
    repeated_digests = scratch.keep(
        totals.where(F.col("evidence") >= rule.least_docs).select("digest")
    )
    candidates = scratch.keep(
        lookup_join(probes, repeated_digests, "digest", "left_semi")
        .groupBy("doc_id")
        .agg(F.collect_list(F.col("slot").cast("int")).alias("probes"))
    )
    scratch.free(probes, repeated_digests)
    return candidates


def _first_occurrence_masks(candidates: DataFrame, rule: UnitRule) -> DataFrame:
    """Return per-document bitmasks of the slots that hold a candidate unit's first occurrence."""
    schema = "doc_id long, rank double, units array<struct<slot: long, digest: long>>"
    return (
        map_batches(candidates, _hash_candidate_units, schema, rule)
        .select("rank", "doc_id", F.inline("units"))
        .groupBy("digest")
        .agg(F.min(F.struct("rank", "doc_id", "slot")).alias("first"))
        .groupBy(
            "first.doc_id", F.expr(f"first.slot DIV {_SLOTS_PER_MASK}").alias("at")
        )
        .agg(
            F.expr(f"bit_or(shiftleft(1L, int(first.slot % {_SLOTS_PER_MASK})))").alias(
                "mask"
            )
        )
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("at", "mask"))).alias("won"))
        .selectExpr("doc_id", "won.at AS masks_at", "won.mask AS masks")
    )


def _hash_probes(
    batches: Iterator[pa.RecordBatch], rule: UnitRule
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        units = Units(chunk["text"], rule)
        probes = units.probes()
        doc_ids = chunk["doc_id"].take(probes.text)
        digests = units.digests(probes)
        columns = {"doc_id": doc_ids, "slot": probes.slot, "digest": digests}
        yield pa.record_batch({**columns, "evidence": units.evidence(probes)})


def _get_candidate_units(chunk: pa.RecordBatch, rule: UnitRule) -> tuple[Units, Spans]:
    units = Units(chunk["text"], rule)
    slots, sizes = flatten_list_array(chunk["probes"])
    return units, units.behind(slot_keys(parent_indices(sizes), slots))


def _hash_candidate_units(
    batches: Iterator[pa.RecordBatch], rule: UnitRule
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        units, spans = _get_candidate_units(chunk, rule)
        spans = spans.where(np.argsort(spans.text, kind="stable"))
        hashed_units = pa.StructArray.from_arrays(
            [spans.slot, units.digests(spans)], ["slot", "digest"]
        )
        units_per_doc = to_list_array(
            hashed_units, np.bincount(spans.text, minlength=len(chunk))
        )
        yield chunk.select(["doc_id", "rank"]).append_column("units", units_per_doc)


def _is_first_occurrence(chunk: pa.RecordBatch, spans: Spans) -> np.ndarray:
    (mask_indices, sizes), (masks, _) = flatten_list_array(
        chunk["masks_at"]
    ), flatten_list_array(chunk["masks"])
    mask_keys = np.append(
        slot_keys(parent_indices(sizes), mask_indices), np.iinfo(np.int64).max
    )
    lookup_keys = slot_keys(spans.text, spans.slot // _SLOTS_PER_MASK)
    positions = np.searchsorted(mask_keys, lookup_keys)
    bits = np.append(masks, 0)[positions] >> (spans.slot % _SLOTS_PER_MASK)
    return (mask_keys[positions] == lookup_keys) & (bits & 1 == 1)


def _remove_duplicate_spans(chunk: pa.RecordBatch, rule: UnitRule) -> pa.StructArray:
    """Return each row's deduplicated text (null if unchanged) and its removed spans."""
    _, spans = _get_candidate_units(chunk, rule)
    duplicates = spans.where(~_is_first_occurrence(chunk, spans))
    text_indices, _, starts, ends = duplicates.where(np.argsort(duplicates.first))
    ends = np.maximum.accumulate(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )

    words = Words(chunk["text"])
    removals = [[] for _ in range(len(chunk))]
    for text_idx, *word_range in zip(
        text_indices[is_boundary[:-1]], starts[is_boundary[:-1]], ends[is_boundary[1:]]
    ):
        removals[text_idx].append(_expand_to_whitespace(words, text_idx, *word_range))
    return pa.array(
        [
            _apply_removals(words, text_idx, ranges)
            for text_idx, ranges in enumerate(removals)
        ],
        _REMOVAL_RESULT_TYPE,
    )


def _expand_to_whitespace(
    words: Words, text_idx: int, first_word: int, end_word: int
) -> tuple[int, int]:
    """Return the byte range to remove for a range of words, including adjacent whitespace."""
    at_start = first_word == words.firsts[text_idx]
    at_end = end_word == words.firsts[text_idx] + words.counts[text_idx]
    outer_start = (
        words.text_starts[text_idx] if at_start else words.ends[first_word - 1]
    )
    outer_stop = words.text_starts[text_idx + 1] if at_end else words.starts[end_word]
    if at_start or at_end:
        return outer_start, outer_stop
    start = words.starts[first_word]
    stop = words.ends[end_word - 1]
    leading = words.content[outer_start:start].tobytes()
    trailing = words.content[stop:outer_stop].tobytes()
    return (
        (outer_start, stop)
        if trailing.count(b"\n") > leading.count(b"\n")
        else (start, outer_stop)
    )


def _apply_removals(
    words: Words, text_idx: int, removals: list[tuple[int, int]]
) -> dict:
    if not removals:
        return {"text": None, "removed": []}
    bounds = [
        words.text_starts[text_idx],
        *np.ravel(removals),
        words.text_starts[text_idx + 1],
    ]
    parts = [
        words.content[start:end].tobytes().decode()
        for start, end in zip(bounds, bounds[1:])
    ]
    ends = np.cumsum([len(part) for part in parts]).tolist()
    return {"text": "".join(parts[::2]), "removed": list(zip(ends[::2], ends[1::2]))}
