"""Compare each operator's default and skew-handling paths with a brute-force implementation."""

import statistics
from collections import defaultdict
from datetime import timedelta
from itertools import pairwise, product
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import graphs, joins, ordered, ranking, skew
from tallyhouse.operators.as_of import as_of_join
from tallyhouse.operators.statistics import exact_median, compute_score_separation
from tests.support import brute_force
from tests.support.comparing import assert_same_rows
from tests.support.rows import parse_utc, values
from tests.support.sessions import (
    LARGE_DATA_SETTINGS,
    get_max_task_share,
    get_physical_plan,
    settings,
)


@pytest.fixture(params=["small", "large"])
def either_route(spark, request):
    with settings(spark, LARGE_DATA_SETTINGS if request.param == "large" else {}):
        yield


@pytest.fixture
def as_if_large(spark):
    with settings(spark, {**LARGE_DATA_SETTINGS, "spark.sql.shuffle.partitions": "24"}):
        yield


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000)
    return spark.range(30_000, numPartitions=24).withColumn("key", key)


def generate_skewed_keys(rng, count):
    return rng.choices(["hot", None, *"abcdefgh"], [12, 6, *[1] * 8], k=count)


class TestSkew:
    def test_detects_only_keys_above_skew_threshold(self, skewed, as_if_large):
        assert set(
            values(skewed.where(skew.detect_hot_keys(skewed, ["key"])), "key")
        ) == {(0,)}
        assert skew.detect_hot_keys(skewed.where("key > 0"), ["key"]) is None

    def test_small_table_has_no_hot_keys(self, skewed):
        assert skew.detect_hot_keys(skewed, ["key"]) is None

    def test_lookup_table_is_broadcast_only_within_threshold(self, spark, skewed):
        def get_join_plan(num_rows):
            return get_physical_plan(
                joins.lookup_join(skewed, spark.range(num_rows).toDF("key"), "key")
            )

        assert "BroadcastHashJoin" in get_join_plan(1000)
        assert "Broadcast" not in get_join_plan(10**9)

    def test_lookup_join_distributes_duplicate_rows_across_tasks(
        self, spark, skewed, as_if_large
    ):
        duplicates_df = skewed.select("key")
        lookup_df = spark.range(1000).toDF("key").withColumn("v", F.lit(1))
        assert get_max_task_share(duplicates_df.join(lookup_df, "key", "left")) > 0.33
        assert (
            get_max_task_share(joins.lookup_join(duplicates_df, lookup_df, "key"))
            < 0.12
        )

    def test_window_distributes_hot_key_across_tasks(self, skewed, as_if_large):
        scanned_df = ordered.scan_groups(
            skewed, ["key"], ["id"], {"n": ordered.running_sum(F.lit(1))}
        )
        assert get_max_task_share(scanned_df) < 0.12


class TestJoins:
    @pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
    def test_lookup_join_matches_builtin_join(self, spark, either_route, how):
        df = spark.createDataFrame(
            zip(generate_skewed_keys(Random(0), 200)), "key string"
        )
        lookup_df = spark.createDataFrame(
            enumerate(["hot", "a", "z", None]), "value int, key string"
        )
        assert_same_rows(
            joins.lookup_join(df, lookup_df, "key", how), df.join(lookup_df, "key", how)
        )

    def test_salting_rejects_mismatched_join_key_types(
        self, spark, skewed, as_if_large
    ):
        with pytest.raises(TypeError):
            joins.lookup_join(skewed, spark.sql("SELECT 0 AS key"), "key")

    def test_prefiltered_join_does_not_fan_out_on_duplicate_lookup_rows(
        self, spark, either_route
    ):
        df = spark.createDataFrame(
            zip(["hot"] * 9 + ["a", "missing", None]), "key string"
        )
        lookup_df = spark.createDataFrame(
            zip(generate_skewed_keys(Random(0), 200)), "key string"
        )
        lookup_df = lookup_df.withColumn("value", F.upper("key"))
        joined_df = joins.prefiltered_lookup_join(df, lookup_df, "key", df)
        assert_same_rows(joined_df, df.join(lookup_df.distinct(), "key", "left"))

    def test_null_safe_join_matches_null_keys(self, spark):
        left_df = spark.createDataFrame([(None,), ("a",)], "key string")
        right_df = spark.createDataFrame([(None, 1)], "key string, value int")
        assert values(joins.null_safe_left_join(left_df, right_df, ["key"])) == [
            (None, 1),
            ("a", None),
        ]


class TestRanking:
    def test_deduplicates_rows_and_counts_occurrences(self, spark):
        df = spark.createDataFrame(
            [(None, "a"), (None, "a"), (2, "b")], "value int, key string"
        )
        assert values(ranking.deduplicate_by_key(df, "key", "copies")) == [
            (None, "a", 2),
            (2, "b", 1),
        ]

    def test_max_row_per_key_returns_full_row_and_ranks_nulls_lowest(self, spark):
        rows = [("a", None, "x"), ("a", 2, None), ("a", 1, "y"), ("b", None, "z")]
        versions_df = spark.createDataFrame(
            rows, "key string, version int, value string"
        )
        assert (
            values(ranking.max_row_per_key(versions_df, ["key"], ["version"]))
            == rows[1::2]
        )

    def test_top_n_applies_partial_limit_before_shuffle(self, skewed):
        top_df = ranking.top_n_per_group(skewed, ["key"], [F.desc("id")], 2)
        assert values(top_df.where("key = 0"), "position", "id") == [
            (1, 29_997),
            (2, 29_994),
        ]
        assert "2, Partial" in get_physical_plan(top_df)


def test_scan_groups_matches_brute_force(spark, either_route):
    rng = Random(1)
    rows = [
        (key, time, rng.choice([None] * 8 + [1, 5]))
        for time, key in enumerate(generate_skewed_keys(rng, 150))
    ]
    expected = []
    for key in {row[0] for row in rows}:
        group = [row for row in rows if row[0] == key]
        times = [None, *(time for _, time, _ in group), None]
        for i, (_, time, _) in enumerate(group):
            non_nulls = [value for _, _, value in group[: i + 1] if value]
            expected.append(
                (
                    time,
                    times[i],
                    times[i + 2],
                    (non_nulls or [None])[-1],
                    sum(non_nulls) or None,
                )
            )

    scans = {
        "before": ordered.lag_row("at"),
        "after": ordered.lead_row("at"),
        "known": ordered.forward_fill("value"),
        "total": ordered.running_sum(F.col("value")),
    }
    input_df = spark.createDataFrame(rows + rows[::3], "key string, at int, value int")
    scanned_df = ordered.scan_groups(input_df, ["key"], ["at"], scans, drop_copies=True)
    actual_df = scanned_df.selectExpr(
        "at", "before.at AS before", "after.at AS after", "known", "total"
    )
    assert values(actual_df) == sorted(expected)


@pytest.mark.parametrize("direction", ["at_or_before", "before", "after"])
def test_as_of_join_finds_the_nearest_candidate(spark, either_route, direction):
    rng = Random(2)

    def generate_rows(count):
        keys = [key or "other" for key in generate_skewed_keys(rng, count)]
        return [(key, rng.randrange(30), row_id) for row_id, key in enumerate(keys)]

    def create_df(rows, id_column):
        timestamped_rows = [
            (key, parse_utc("2026-01-01") + timedelta(microseconds=t), n)
            for key, t, n in rows
        ]
        return spark.createDataFrame(
            timestamped_rows, f"key string, time timestamp, {id_column} int"
        )

    def find_nearest(key, time):
        sign, min_gap = {"at_or_before": (-1, 0), "before": (-1, 1), "after": (1, 1)}[
            direction
        ]
        gaps = [(sign * (t - time), -n) for k, t, n in candidates if k == key]
        return (
            -min(valid_gaps)[1]
            if (valid_gaps := [g for g in gaps if g[0] >= min_gap])
            else None
        )

    rows = generate_rows(120)
    candidates = generate_rows(40)
    left_df = create_df(rows, "id")
    right_df = create_df(candidates, "n")
    joined_df = as_of_join(left_df, right_df, ["key"], "time", direction, "hit")
    assert values(joined_df, "id", "hit.n") == [
        (n, find_nearest(key, time)) for key, time, n in rows
    ]


class TestStatistics:
    @pytest.fixture
    def scores(self):
        rng = Random(3)
        keys = generate_skewed_keys(rng, 300)
        return [(key, rng.randrange(40) / 40, rng.random() < 0.3) for key in keys]

    def test_exact_median_matches_stdlib_and_ignores_nulls(
        self, spark, either_route, scores
    ):
        groups = defaultdict(list)
        for key, score, _ in scores:
            groups[key].append(score)
        rows_with_nulls = [*scores, ("hot", None, True), ("only nulls", None, True)]
        df = spark.createDataFrame(
            rows_with_nulls, "key string, score double, label boolean"
        )
        assert dict(exact_median(df, ["key"], "score").collect()) == pytest.approx(
            {key: statistics.median(group) for key, group in groups.items()}
        )

    def test_auc_matches_pairwise_calculation(self, spark, either_route, scores):
        def compute_pairwise_auc(key):
            class_scores = [
                [s for k, s, y in scores if k == key and y == label] for label in (1, 0)
            ]
            outcomes = [(p > n) + (p == n) / 2 for p, n in product(*class_scores)]
            return statistics.mean(outcomes) if outcomes else None

        scores.append(("one class", 0.5, True))
        df = spark.createDataFrame(scores, "key string, score double, label boolean")
        actual = dict(
            values(
                compute_score_separation(df, ["key"], "score", "label"), "key", "auc"
            )
        )
        assert actual == pytest.approx(
            {key: compute_pairwise_auc(key) for key, _, _ in scores}
        )


class TestGraphs:
    def test_connected_components_on_chain_star_and_isolated_edges(
        self, spark, either_route
    ):
        chain = list(pairwise(range(200)))
        star = [(500, leaf) for leaf in range(501, 700)]
        edges = [*chain, *star, *star[:5], (900, 901), (901, 900), (950, 950)]
        components = defaultdict(set)
        labels_df = graphs.connected_components(
            spark.createDataFrame(edges, "a int, b int")
        )
        for node, label in labels_df.collect():
            components[label].add(node)
        assert sorted(components.values(), key=min) == [
            {*range(200)},
            {*range(500, 700)},
            {900, 901},
        ]
        assert all(label in nodes for label, nodes in components.items())

    @pytest.mark.parametrize("sources", [["n1", "n2", "n2"], []])
    def test_page_rank_matches_brute_force(self, spark, either_route, sources):
        weights = {(f"n{n}", "hub"): n for n in range(1, 20)} | {
            ("n1", "n2"): 3,
            ("x", "y"): 1,
        }
        edges_df = spark.createDataFrame(
            [(*edge, weight) for edge, weight in weights.items()],
            "a string, b string, weight long",
        )
        sources_df = spark.createDataFrame(list(zip(sources)), "node string")
        scores_df = graphs.personalized_page_rank(
            edges_df, sources_df, steps=7, damping=0.8
        )
        assert dict(values(scores_df, "node", "score")) == pytest.approx(
            brute_force.page_rank(weights, set(sources), steps=7, damping=0.8)
        )
