import numpy as np
import pyarrow as pa

from tallyhouse.llm import embeddings
from tallyhouse.llm.embeddings import (
    SimilarityThresholds,
    Shard,
    group_near_duplicate_vectors,
)
from tests.llm.corpora import brute_force_components, with_conflicting_columns
from tests.support.rows import values
from tests.support.sessions import LARGE_DATA_SETTINGS, settings

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def generate_vectors_with_duplicates(rng, count):
    """Generate random vectors, near-threshold pairs, a dense cluster and exact duplicates."""
    base = rng.standard_normal((count, 48))
    near_threshold = base[: count // 4] + 0.32 * rng.standard_normal((count // 4, 48))
    cluster = base[-1] + 0.1 * rng.standard_normal((count // 2, 48))
    return rng.permutation(
        np.vstack([base, near_threshold, cluster, base[:20], 3 * base[20:30]])
    )


def test_finds_near_duplicates_with_high_recall_and_no_false_positives(spark):
    vectors = generate_vectors_with_duplicates(np.random.default_rng(0), 1200)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95).tolist()
    expected = brute_force_components(
        list(range(len(vectors))), lambda a, b: adjacency[a][b]
    )
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": list(expected), "embedding": list(vectors)})
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        actual = values(group_near_duplicate_vectors(vectors_df))
    assert len(actual) == len(vectors)
    for vec_id, degree, component_id, is_kept in actual:
        assert (
            degree <= expected[vec_id][1]
            and expected[component_id][0] == expected[vec_id][0]
        )
        assert is_kept == (component_id == vec_id) and (degree or is_kept)
    assert (
        np.mean([degree / expected[i][1] for i, degree, *_ in actual if expected[i][1]])
        > 0.98
    )
    assert (
        np.mean([component_id == expected[i][0] for i, _, component_id, _ in actual])
        > 0.99
    )


def test_beam_width_increases_with_target_recall():
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((4000, 64))
    shard_columns = dict.fromkeys(
        ["length", "shard", "shards", "copies"], np.ones(4000, np.int64)
    )
    table = pa.table(
        {"node": np.arange(4000), "embedding": list(vectors), **shard_columns}
    )
    shard = Shard(embeddings._build_shard(table)["content"][0].as_py())
    queries = vectors[:1000] + 1.4 * rng.standard_normal((1000, 64))
    narrow_beam, wide_beam = (
        shard.audited_beam(queries, SimilarityThresholds(0.55, recall))
        for recall in (0.3, 0.99)
    )
    assert len(shard.graph.layers) == 3 and narrow_beam < wide_beam < 400
    approx_count, exact_count = (
        shard._partners(queries, 0.55, beam).sum() for beam in (wide_beam, None)
    )
    assert approx_count > 0.97 * exact_count > 500


def test_invalid_vectors_form_singleton_components(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ] * 2
    valid_vectors = [
        [1e300, 1e300],
        [1e-300, 1e-300],
        [1.0, 1.0, 0.0],
        [-1.0, -1.0],
        [2.0],
        [3.0],
    ]
    rows = [
        *enumerate(valid_vectors),
        *enumerate(invalid_vectors, 10),
        (None, [1.0, 1.0]),
        (5, [3.0]),
    ]
    vectors_df = with_conflicting_columns(spark.createDataFrame(rows, VECTORS_SCHEMA))
    actual = values(
        group_near_duplicate_vectors(vectors_df), "vec_id", "n_links", "component_id"
    )
    assert actual[:6] == [
        (0, 1, 0),
        (1, 1, 0),
        (2, 0, 2),
        (3, 0, 3),
        (4, 1, 4),
        (5, 1, 4),
    ]
    assert actual[6:] == [(n, 0, n) for n in range(10, 22)]


def test_empty_input_returns_no_rows(spark):
    assert (
        values(group_near_duplicate_vectors(spark.createDataFrame([], VECTORS_SCHEMA)))
        == []
    )
