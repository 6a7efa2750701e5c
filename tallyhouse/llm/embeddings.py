"""Find near-duplicate embeddings using one HNSW graph per shard.

Identical vectors are indexed once. Distinct vectors are hash-partitioned into shards of bounded
size, which also spreads out large clusters of near-duplicates. Each pair of shards is compared
once, including each shard with itself: the vectors of one query the graph of the other, and each
link counts for both endpoints. Before searching, the beam is widened until it passes a recall
audit against brute force.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    flatten_list_array,
    serialize_arrays,
    paired_dot_products,
    union,
    deserialize_arrays,
)
from tallyhouse.llm.frames import (
    with_components,
    map_batches,
    deduplicate_by_id,
    prepare_python_tasks,
    with_copies,
)
from tallyhouse.llm.hnsw import Graph
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import Workspace, materialize

# Approximate upper limits on the number of vectors and vector components per shard.
SHARD_VECTORS = 50_000
SHARD_COMPONENTS = 4_000_000
MIN_SHARDS = 4

_FIRST_BEAM, _WIDEST_BEAM = 16, 1024
_AUDIT_SAMPLE_SIZE = 256
# Graph search runs in single precision with the threshold lowered by this margin, so matches are
# not missed because of rounding or gaps between neighboring vectors.
_MARGIN = 0.005


@dataclass(frozen=True)
class SimilarityThresholds:
    """Minimum ``cosine`` similarity to link two vectors, and minimum ``recall`` to pass an audit."""

    cosine: float = 0.95
    recall: float = 0.98


def group_near_duplicate_vectors(
    vectors: DataFrame, rule: SimilarityThresholds = SimilarityThresholds()
) -> DataFrame:
    """Group ``(vec_id, embedding)`` rows by similarity links verified in double precision.

    Returns ``vec_id``, ``n_links`` (the number of other vectors linked directly), ``component_id``
    (the smallest id in the connected component) and ``kept`` (whether that is the row's own id).
    Vectors that are null, empty or zero, or have a null or non-finite element, are never linked,
    nor are vectors of different dimensions. Null and duplicate ids are handled as in
    ``deduplicate_by_id``; other columns are ignored.
    """
    prepare_python_tasks(vectors.sparkSession)
    typed_columns = F.col("vec_id").cast("long"), F.col("embedding").cast(
        "array<double>"
    )
    vectors = deduplicate_by_id(vectors.select(*typed_columns), "vec_id", "embedding")
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_valid = is_finite & F.exists("embedding", lambda x: x != 0)
    hashes = (F.xxhash64(F.lit(seed), "embedding") for seed in range(2))
    digests = vectors.select(
        "vec_id", F.when(is_valid, F.struct(*hashes)).alias("digest")
    )
    with Workspace(vectors.sparkSession) as scratch:
        members = scratch.keep(with_copies(scratch.keep(digests), "vec_id"))
        distinct = vectors.where(is_valid).join(
            members.where("vec_id = node"), "vec_id"
        )
        shards = scratch.keep(
            _build_shards(scratch.keep(distinct.drop("vec_id")), scratch)
        )
        schema = "node long, links long, root long"
        matches = scratch.keep(
            map_batches(_build_shard_pairs(shards), _match_shard_batches, schema, rule)
        )
        groups = with_components(members, matches, "vec_id")
        return materialize(
            groups.selectExpr(
                "vec_id", "n_links", "component_id", "vec_id = component_id AS kept"
            )
        )


def _build_shards(distinct: DataFrame, scratch: Workspace) -> DataFrame:
    with_length = distinct.withColumn("length", F.size("embedding"))
    num_shards = F.greatest(
        F.count("*") / SHARD_VECTORS,
        F.sum("length") / SHARD_COMPONENTS,
        F.lit(MIN_SHARDS),
    )
    counts = scratch.keep(
        with_length.groupBy("length").agg(F.ceil(num_shards).alias("shards"))
    )
    return (
        lookup_join(with_length, counts, "length")
        .withColumn("shard", F.pmod(F.xxhash64("node"), F.col("shards")))
        .groupBy("length", "shard")
        .applyInArrow(
            _build_shard, "length int, shard long, shards long, content binary"
        )
    )


def _build_shard(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("node").take(np.random.default_rng(0).permutation(len(rows)))
    vectors = flatten_list_array(rows["embedding"])[0].reshape(len(rows), -1)
    # Scaling by a power of two preserves cosine similarity and prevents overflow when squaring.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    graph = Graph.build(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
    content = serialize_arrays(
        nodes=rows["node"].to_numpy(),
        copies=rows["copies"].to_numpy(),
        vectors=vectors,
        links=np.concatenate(graph.layers),
        layer_ends=np.cumsum([len(layer) for layer in graph.layers]),
    )
    return rows.select(["length", "shard", "shards"])[:1].append_column(
        "content", [[content]]
    )


def _build_shard_pairs(shards: DataFrame) -> DataFrame:
    """Pair each shard with itself and later shards of equal dimension, one row and task per pair."""
    earlier = "explode(sequence(0L, shard))"
    later = "explode(sequence(shard, shards - 1))"
    query = shards.selectExpr(
        "length", "shard AS low", f"{later} AS high", "content AS asking"
    )
    target = shards.selectExpr(
        "length", f"{earlier} AS low", "shard AS high", "content AS asked"
    )
    keys = ["length", "low", "high"]
    num_tasks = 2 * (shards.agg(F.sum(F.col("shard") + 1)).first()[0] or 1)
    query = query.repartition(num_tasks, *keys)
    target = target.repartition(num_tasks, *keys)
    return query.join(target.hint("merge"), keys)


class Shard:
    """A deserialized shard of vectors and their HNSW graph."""

    def __init__(self, content: bytes):
        arrays = deserialize_arrays(content)
        self.nodes, self.copies, self.vectors = (
            arrays[k] for k in ("nodes", "copies", "vectors")
        )
        self.norms = np.linalg.norm(self.vectors, axis=1)
        layers = np.split(arrays["links"], arrays["layer_ends"][:-1])
        self.graph = Graph(self.vectors / self.norms[:, None], layers)

    def links(
        self, queries: np.ndarray, cosine: float, beam: int | None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of verified (query, vector) index pairs; ``beam=None`` uses brute force."""
        for start in range(0, len(queries), self.graph.batch):
            batch = queries[start : start + self.graph.batch]
            norms = np.linalg.norm(batch, axis=1)
            normalized = (batch / norms[:, None]).astype(np.float32)
            if beam is None:
                rows, candidates = np.nonzero(
                    normalized @ self.graph.vectors.T >= cosine - _MARGIN
                )
            else:
                rows, candidates = self.graph.within(normalized, cosine - _MARGIN, beam)
            products = paired_dot_products(batch, rows, self.vectors, candidates)
            is_linked = products / (norms[rows] * self.norms[candidates]) >= cosine
            yield start + rows[is_linked], candidates[is_linked]

    def audited_beam(
        self, queries: np.ndarray, rule: SimilarityThresholds
    ) -> int | None:
        """Return the smallest beam width that meets the recall target, or None if none does.

        Recall is checked against brute force on both sampled queries and synthetic ones just inside
        a stored vector's similarity threshold. Such borderline matches are the hardest to find, and
        real links may be too rare to sample.
        """
        rng = np.random.default_rng(0)
        sample = queries[rng.permutation(len(queries))[:_AUDIT_SAMPLE_SIZE]]
        audits = [
            (query_set, self._partners(query_set, rule.cosine, None))
            for query_set in (self._borderline_queries(rule.cosine, rng), sample)
        ]

        def meets_recall(
            query_set: np.ndarray, expected: np.ndarray, beam: int
        ) -> bool:
            found = self._partners(query_set, rule.cosine, beam)
            has_any = expected > 0
            macro_ok = (
                found[has_any] / expected[has_any]
            ).sum() >= rule.recall * has_any.sum()
            return macro_ok and found.sum() >= rule.recall * expected.sum()

        beam = _FIRST_BEAM
        while beam <= _WIDEST_BEAM:
            if all(
                meets_recall(query_set, expected, beam)
                for query_set, expected in audits
            ):
                return beam
            beam += beam // 2
        return None

    def _partners(
        self, queries: np.ndarray, cosine: float, beam: int | None
    ) -> np.ndarray:
        matches = self.links(queries, cosine, beam)
        return sum(np.bincount(rows, minlength=len(queries)) for rows, _ in matches)

    def _borderline_queries(
        self, cosine: float, rng: np.random.Generator
    ) -> np.ndarray:
        sample_idx = rng.permutation(len(self.nodes))[:_AUDIT_SAMPLE_SIZE]
        centers = self.vectors[sample_idx] / self.norms[sample_idx, None]
        orthogonal = rng.standard_normal(centers.shape)
        orthogonal -= centers * (orthogonal * centers).sum(axis=1, keepdims=True)
        orthogonal /= np.maximum(
            np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-9
        )
        angle = 0.99 * np.arccos(cosine)
        return np.cos(angle) * centers + np.sin(angle) * orthogonal


def _match_shard_batches(
    batches: Iterator[pa.RecordBatch], rule: SimilarityThresholds
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pair in batch.to_struct_array():
            query, target = (Shard(pair[side].as_py()) for side in ("asking", "asked"))
            yield _match_shard_pair(query, target, pair["low"] == pair["high"], rule)


def _match_shard_pair(
    query: Shard, target: Shard, is_same_shard: bool, rule: SimilarityThresholds
) -> pa.RecordBatch:
    """Match two shards, returning one ``(node, links, root)`` row per linked vector, not per pair."""
    nodes = np.concatenate([query.nodes, target.nodes])
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    beam = target.audited_beam(query.vectors, rule)
    for src, dst in target.links(query.vectors, rule.cosine, beam):
        if is_same_shard:
            src, dst = src[src < dst], dst[src < dst]
        np.add.at(link_counts, src, target.copies[dst])
        dst = dst if is_same_shard else dst + len(query.nodes)
        np.add.at(link_counts, dst, query.copies[src])
        roots = union(roots, src, dst)
    return pa.record_batch(
        {"node": nodes, "links": link_counts, "root": nodes[roots]}
    ).filter(link_counts > 0)
