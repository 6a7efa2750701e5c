"""Exact Jaccard similarity join on word shingles, using the size-aware heavy-light method.

Based on Deng, Tao and Li, "Overlap set similarity joins with theoretical guarantees", 2018.

1. Documents with identical sets are compared once. A set is pruned if it provably has too many
   shingles that occur in no other document. Counting a fixed range of shingle hashes across the
   corpus prunes most sets; the rest proceed with all their shingles.
2. Each set is sorted by ascending document frequency. Two similar sets then share one shingle
   within short prefixes, and two within prefixes that are one element longer.
3. Light (small) sets enumerate the shingle pairs in their prefix and join on those pairs. Heavy
   sets are compared with every set in the posting lists of their prefix. The size boundary
   between them minimizes the estimated cost.
4. Posting lists with the same leader (smallest node ID) form one group, so near duplicates are
   shuffled to a few groups instead of once per shingle. Groups are split into tiles of bounded
   size and verified exactly.
5. If link counts are not needed, sets already connected to a large group's leader are not
   compared with each other, so a large cluster of near duplicates takes linear time.

Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    to_list_array,
    distinct_per_list,
    sizes_to_offsets,
    concat_ranges,
)
from tallyhouse.llm.frames import (
    join_doc_attributes,
    with_components,
    map_batches,
    deduplicate_by_id,
    with_copies,
)
from tallyhouse.llm.overlaps import link_tile
from tallyhouse.llm.words import Words, iter_chunks
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import Workspace, materialize

# Approximate maximum number of sets and shingles in each block of a tile.
BLOCK_SETS, BLOCK_SHINGLES = 1000, 500_000

# Prefilter sample fraction, as a multiple of the fraction of unique shingles a linked set may have.
_PREFILTER_MARGIN = 1.5
# Approximate cost of shuffling one shingle pair, measured in posting list entries scanned.
_SUBSET_COST = 100


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    boundary: int | None = None,
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose shingle sets satisfy ``100 * intersection >= percent * union``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ID in the connected
    component) and ``n_links`` (the number of directly linked documents). Text is split on ASCII
    whitespace, and only A to Z are lowercased. A text with fewer than ``shingle_words`` words is
    one shingle; a null text or one without words matches nothing. Null and duplicate IDs are
    handled by ``deduplicate_by_id``; other columns are ignored. ``boundary`` overrides the maximum
    light set size and never changes the result. Disabling ``count_links`` only omits ``n_links``.
    """
    if shingle_words < 1 or not 1 <= percent <= 100:
        raise ValueError("shingles need a word, and percent must lie from 1 to 100")
    docs = deduplicate_by_id(docs.select(F.col("doc_id").cast("long"), "text"))
    with Workspace(docs.sparkSession) as scratch:
        members, candidates = _prefilter_candidates(
            docs, shingle_words, percent, scratch
        )
        sets = _sort_shingles_by_frequency(
            docs, candidates, shingle_words, percent, scratch
        )
        boundary = _choose_size_boundary(sets) if boundary is None else boundary
        grouped = scratch.keep(
            sets.join(_find_group_leaders(sets, percent, boundary, scratch), "node")
        )
        scratch.free(sets)
        edges = (_find_all_links if count_links else _find_spanning_links)(
            grouped, percent, scratch
        )
        scratch.free(grouped)
        components = with_components(members, edges, "doc_id")
        count_columns = ["n_links"] if count_links else []
        return materialize(
            components.select("doc_id", "n_shingles", "component_id", *count_columns)
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the original row with the smallest ID in each ``jaccard_join`` component."""
    docs = deduplicate_by_id(docs)
    components = jaccard_join(docs, shingle_words, percent, count_links=False)
    duplicate_ids = components.where("doc_id != component_id").select("doc_id")
    packed = docs.select("doc_id", F.struct("*").alias("row"))
    return join_doc_attributes(packed, duplicate_ids, "left_anti").select("row.*")


def _build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingles in one flat array, and the count per text."""
    words = Words(pc.ascii_lower(texts))
    widths = np.minimum(words.counts, shingle_words)
    window_counts = np.where(words.counts > 0, words.counts - widths + 1, 0)
    starts = concat_ranges(words.firsts, window_counts)
    digests = words.digests(starts, starts + np.repeat(widths, window_counts))
    shingles, _, sizes = distinct_per_list(digests, window_counts)
    return shingles, sizes


def _profile_batches(
    batches: Iterator[pa.RecordBatch], shingle_words: int, share: float
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        shingles, sizes = _build_shingle_sets(chunk["text"], shingle_words)
        offsets = sizes_to_offsets(sizes)
        sets = np.split(shingles, offsets[1:-1])
        digests = [
            xxhash.xxh3_128_digest(shingle_set) if len(shingle_set) else None
            for shingle_set in sets
        ]
        sample_indices = np.flatnonzero((shingles & 0xFFFF) < share * 0x10000)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": sizes,
                "digest": pa.array(digests, pa.binary()),
                "screened": to_list_array(
                    shingles[sample_indices],
                    np.diff(sample_indices.searchsorted(offsets)),
                ),
            }
        )


def _shingle_batches(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        shingles = to_list_array(*_build_shingle_sets(chunk["text"], shingle_words))
        yield pa.record_batch({"node": chunk["doc_id"], "shingles": shingles})


def _min_overlap(size: Column, percent: int) -> Column:
    """Return the minimum overlap for a match, which is also the minimum size of a matching set."""
    return F.ceil(size * percent / 100)


def _prefilter_candidates(
    docs: DataFrame, shingle_words: int, percent: int, scratch: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return all documents with their duplicate groups, and one document per candidate set."""
    schema = "doc_id long, n_shingles long, digest binary, screened array<long>"
    share = _PREFILTER_MARGIN * (100 - percent) / 100
    profiles = scratch.keep(
        map_batches(docs, _profile_batches, schema, shingle_words, share)
    )
    members = scratch.keep(with_copies(profiles.drop("screened"), "doc_id"))
    unique_shingle_counts = (
        profiles.select("doc_id", F.explode("screened").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("holders"))
        .where("holders = 1")
        .groupBy("doc_id")
        .count()
    )
    size = F.col("n_shingles")
    candidates = scratch.keep(
        members.where("doc_id = node AND n_shingles > 0")
        .join(unique_shingle_counts, "doc_id", "left")
        .where(size - F.coalesce("count", F.lit(0)) >= _min_overlap(size, percent))
        .select("doc_id", "n_shingles", "copies")
    )
    scratch.free(profiles)
    return members, candidates


def _sort_shingles_by_frequency(
    docs: DataFrame,
    candidates: DataFrame,
    shingle_words: int,
    percent: int,
    scratch: Workspace,
) -> DataFrame:
    """Sort each set's shared ``shingles`` rarest first, dropping sets with too few to match.

    ``prefix`` is the prefix length guaranteed to overlap any matching set, and ``longest_list`` is
    the posting list length of the last shingle in that prefix.
    """
    texts = join_doc_attributes(docs, candidates.select("doc_id"), "left_semi")
    full_sets = scratch.keep(
        map_batches(
            texts, _shingle_batches, "node long, shingles array<long>", shingle_words
        )
    )
    postings = full_sets.select("node", F.explode("shingles").alias("shingle"))
    doc_frequencies = scratch.keep(
        postings.groupBy("shingle").count().where("count > 1")
    )
    prefix_len = F.size("ranked") - _min_overlap(F.col("n_shingles"), percent) + 1
    sets = scratch.keep(
        lookup_join(postings, doc_frequencies, "shingle", "inner")
        .repartition("node")
        .groupBy("node")
        .agg(F.sort_array(F.collect_list(F.struct("count", "shingle"))).alias("ranked"))
        .join(candidates.withColumnRenamed("doc_id", "node"), "node")
        .withColumn("prefix", prefix_len.cast("int"))
        .where("prefix > 0")
        .selectExpr(
            "node",
            "n_shingles",
            "copies",
            "prefix",
            "ranked.shingle AS shingles",
            "ranked[prefix - 1].count AS longest_list",
        )
    )
    scratch.free(full_sets, doc_frequencies)
    return sets


def _choose_size_boundary(sets: DataFrame) -> int:
    """Choose the size (0 or a power of two) that maximizes savings from enumerating subsets.

    Savings are estimated relative to scanning posting lists.
    """
    num_subsets = F.col("prefix").cast("double") * (F.col("prefix") + 1) / 2
    savings_expr = F.sum(F.col("longest_list") - _SUBSET_COST * num_subsets)
    size_buckets = sorted(
        sets.groupBy(F.ceil(F.log2("n_shingles"))).agg(savings_expr).collect()
    )
    boundaries = [0, *(2**exponent for exponent, _ in size_buckets)]
    cumulative_savings = list(
        accumulate((savings for _, savings in size_buckets), initial=0)
    )
    return boundaries[cumulative_savings.index(max(cumulative_savings))]


def _find_group_leaders(
    sets: DataFrame, percent: int, boundary: int, scratch: Workspace
) -> DataFrame:
    """For each set, return the leaders of the posting lists it shares with candidate matches."""

    def is_heavy(size: Column) -> Column:
        """Also treat sets that can match on one shingle as heavy, as they may share no pair."""
        return (size > boundary) | (_min_overlap(size, percent) < 2)

    size = F.col("n_shingles")
    shingles = F.col("shingles")
    prefix_len = F.col("prefix")
    min_match_size = _min_overlap(size, percent)
    max_match_size = F.floor(size * 100 / percent)
    shingle_postings = sets.where(
        is_heavy(min_match_size) | is_heavy(max_match_size)
    ).select(
        "node",
        F.explode(F.slice(shingles, 1, prefix_len)).alias("key"),
        is_heavy(size).alias("probes"),
    )
    pairs = F.transform(
        F.slice(shingles, 1, prefix_len),
        lambda a, i: F.transform(
            F.slice(shingles, i + 2, prefix_len - i), lambda b: F.xxhash64(a, b)
        ),
    )
    pair_postings = sets.where(~is_heavy(size)).select(
        "node", F.explode(F.flatten(pairs)), F.lit(True)
    )
    postings = scratch.keep(shingle_postings.union(pair_postings))
    list_leaders = (
        postings.groupBy("key")
        .agg(
            F.min("node").alias("leader"),
            ((F.count("*") > 1) & F.max("probes")).alias("is_used"),
        )
        .where("is_used")
    )
    memberships = (
        lookup_join(postings, list_leaders, "key", "inner")
        .select("node", "leader")
        .distinct()
    )
    return memberships.groupBy("node").agg(
        F.sort_array(F.collect_list("leader")).alias("leaders")
    )


def _find_all_links(grouped: DataFrame, percent: int, scratch: Workspace) -> DataFrame:
    members = _explode_memberships(grouped).withColumn("is_settled", F.lit(False))
    return scratch.keep(_verified(_assign_tiles(members, scratch), percent))


def _find_spanning_links(
    grouped: DataFrame, percent: int, scratch: Workspace
) -> DataFrame:
    """Find a subset of links that yields the same connected components as the full set.

    Each block of a large group is first compared with itself and with the group's leader. Sets
    connected to the leader are marked ``is_settled``, since links between them are redundant.
    """
    members = _explode_memberships(grouped)
    block_counts = members.groupBy("leader").agg(
        _count_blocks(F.lit(True)).alias("blocks")
    )
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    assigned_block = F.array(F.pmod(F.xxhash64("node"), F.col("blocks")))
    diagonal_tiles = (
        lookup_join(
            members, scratch.keep(block_counts.where("blocks > 1")), "leader", "inner"
        )
        .withColumn(
            "block",
            F.explode(
                F.when(F.expr("node = leader"), all_blocks).otherwise(assigned_block)
            ),
        )
        .withColumns({"low": F.col("block"), "high": F.col("block")})
        .withColumn("earlier", F.array().cast("array<long>"))
    )
    initial_edges = scratch.keep(_verified(diagonal_tiles, percent))
    connected_to_leader = initial_edges.selectExpr(
        "node", "root AS leader", "true AS is_settled"
    ).distinct()
    members = members.join(
        scratch.keep(connected_to_leader), ["node", "leader"], "left"
    )
    tiles = _assign_tiles(members.fillna(False, ["is_settled"]), scratch)
    return initial_edges.union(scratch.keep(_verified(tiles, percent)))


def _explode_memberships(grouped: DataFrame) -> DataFrame:
    """Return one row per set and group, with the leaders of the set's ``earlier`` groups."""
    return grouped.select(
        "*", F.posexplode("leaders").alias("at", "leader")
    ).selectExpr(
        "leader",
        "node",
        "n_shingles",
        "copies",
        "shingles",
        "slice(leaders, 1, at) AS earlier",
    )


def _count_blocks(condition: Column) -> Column:
    """Return the number of blocks needed for the sets in a group that satisfy ``condition``."""
    total_shingles = F.sum(F.when(condition, F.col("n_shingles")))
    return F.ceil(
        F.greatest(F.count_if(condition) / BLOCK_SETS, total_shingles / BLOCK_SHINGLES)
    )


def _assign_tiles(members: DataFrame, scratch: Workspace) -> DataFrame:
    """Hash-partition groups into blocks and copy each set to its block's ``(low, high)`` tiles.

    The ``open`` blocks hold unsettled sets; they are numbered first and paired with every block.
    Blocks of settled sets are paired only with open blocks.
    """
    is_settled = F.col("is_settled")
    total_blocks = F.col("blocks")
    open_blocks = F.col("open")
    open_blocks_expr = _count_blocks(~is_settled)
    non_default_block_counts = (
        members.groupBy("leader")
        .agg(
            open_blocks_expr.alias("open"),
            (open_blocks_expr + _count_blocks(is_settled)).alias("blocks"),
        )
        .where("blocks > 1 OR open = 0")
    )
    node_hash = F.xxhash64("node")
    settled_block = open_blocks + F.pmod(node_hash, total_blocks - open_blocks)
    num_paired_blocks = F.when(is_settled, open_blocks).otherwise(total_blocks)
    return (
        lookup_join(members, scratch.keep(non_default_block_counts), "leader")
        .fillna(1, ["open", "blocks"])
        .where("open > 0")
        .withColumn(
            "block",
            F.when(is_settled, settled_block).otherwise(F.pmod(node_hash, open_blocks)),
        )
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_paired_blocks - 1)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
    )


def _verified(tiles: DataFrame, percent: int) -> DataFrame:
    tile_keys = ["leader", "low", "high"]
    return (
        tiles.select(
            *tile_keys, "block", "node", "n_shingles", "copies", "shingles", "earlier"
        )
        .groupBy(*tile_keys)
        .applyInArrow(
            lambda sets: link_tile(sets, percent), "node long, links long, root long"
        )
    )
