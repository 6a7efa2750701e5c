"""Test analyses with no SQL equivalent against brute-force results and injected anomalies."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from itertools import product

import pytest

from tallyhouse.analysis import jobs
from tests.support import brute_force
from tests.support.comparing import run_named_query
from tests.support.rows import (
    FAILED_STATUS,
    epoch_nanos,
    write_source_tables,
    failure,
    make_merchant,
    payment,
    values,
)
from tests.support.sessions import LARGE_DATA_SETTINGS, settings


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(spark, request):
    with settings(spark, LARGE_DATA_SETTINGS if request.param == "awkward_dir" else {}):
        yield request.getfixturevalue(request.param)


def get_rows_by_status(status, data_dir, query_name="distinct_payments"):
    return [
        row for row in run_named_query(query_name, data_dir) if row["status"] == status
    ]


def test_linked_customer_groups_match_brute_force(spark, data_dir):
    customers = run_named_query("stg_customers", data_dir)
    customer_ids = {row["customer_id"] for row in customers}
    payment_methods = spark.read.parquet(
        f"{data_dir}/raw_payment_methods.parquet"
    ).collect()
    customers_by_key = defaultdict(set)
    for rows, column in (
        (customers, "customer_unique_id"),
        (payment_methods, "card_fingerprint_token"),
    ):
        for row in rows:
            if row[column] and row["customer_id"] in customer_ids:
                customers_by_key[column, row[column]].add(row["customer_id"])
    failure_counts = Counter(
        row["customer_id"] for row in get_rows_by_status(FAILED_STATUS, data_dir)
    )

    assert values(jobs.linked_customer_groups(spark, data_dir)) == sorted(
        (member, min(group), len(group), sum(failure_counts[cid] for cid in group))
        for group in brute_force.merge_overlapping_groups(
            [*({cid} for cid in customer_ids), *customers_by_key.values()]
        )
        for member in group
    )


def test_dispute_exposure_matches_brute_force_pagerank(spark, data_dir):
    successful_payments = get_rows_by_status("succeeded", data_dir)
    disputes = run_named_query("stg_disputes", data_dir)
    lost_txn_ids = {
        d["transaction_id"]
        for d in disputes
        if d["dispute_status"].strip().lower() == "lost"
    }
    seed_nodes = {
        ("customer", row["customer_id"])
        for row in successful_payments
        if row["transaction_id"] in lost_txn_ids
    }
    edge_weights = Counter(
        (("customer", row["customer_id"]), ("merchant", row["merchant_id"]))
        for row in successful_payments
    )

    scores = values(jobs.dispute_exposure_scores(spark, data_dir))
    assert len(scores) == len({row[:2] for row in scores})
    assert {
        (node_type, node_id) for node_type, node_id, is_seed, _ in scores if is_seed
    } == seed_nodes
    assert {row[:2]: row[3] for row in scores} == pytest.approx(
        brute_force.page_rank(edge_weights, seed_nodes, steps=10, damping=0.85),
        rel=1e-9,
    )


def test_approx_active_customers_are_within_tolerance_for_each_period(spark, data_dir):
    payer_ids = defaultdict(list)
    for row in get_rows_by_status("succeeded", data_dir, "stg_transactions"):
        day = row["transaction_date"].isoformat()
        for period in (day, day[:7], "all"):
            payer_ids[row["merchant_country"], period].append(row["customer_id"])

    estimates = values(jobs.approx_active_customers(spark, data_dir))
    assert len(estimates) == len(payer_ids)
    for country, period, payment_count, estimate in estimates:
        assert payment_count == len(payer_ids[country, period])
        assert estimate == pytest.approx(len(set(payer_ids[country, period])), rel=0.03)


def test_approx_latency_percentiles_are_within_rank_tolerance(spark, data_dir):
    latencies_by_group = defaultdict(list)
    for row in run_named_query("stg_transactions", data_dir):
        if row["processing_time_ms"] is not None and row["processing_time_ms"] >= 0:
            group_key = (
                row["payment_method_type"],
                row["merchant_country"],
                row["is_cross_border"],
            )
            latencies_by_group[group_key].append(row["processing_time_ms"])

    actual = values(jobs.approx_latency_percentiles(spark, data_dir))
    assert len(actual) == len(latencies_by_group)
    for *group_key, count, p50, p95, p99, max_latency in actual:
        latencies = sorted(latencies_by_group[tuple(group_key)])
        assert (count, max_latency) == (len(latencies), latencies[-1])
        for quantile, estimate in ((0.5, p50), (0.95, p95), (0.99, p99)):
            ranks = range(
                bisect_left(latencies, estimate) + 1,
                bisect_right(latencies, estimate) + 1,
            )
            assert any(
                abs(rank - quantile * count) <= 0.002 * count + 1 for rank in ranks
            )


def test_drop_of_exactly_ten_percentage_points_counts_as_deterioration(spark, tmp_path):
    def make_attempts(day, num_failures):
        return [
            (failure if n < num_failures else payment)(f"{day}/{n}", epoch_nanos(day))
            for n in range(10)
        ]

    payments = make_attempts("2026-08-31", num_failures=1) + make_attempts(
        "2026-09-01", num_failures=2
    )
    source_dir = write_source_tables(tmp_path, raw_transactions=payments)
    assert values(jobs.merchant_deterioration(spark, source_dir)) == [
        ("m1", 10, 10, 0.8, 0.9, "deteriorating")
    ]


class TestRootCauses:
    @pytest.fixture(scope="class")
    @classmethod
    def outages(cls, tmp_path_factory):
        """Write payments with a 10% failure rate, plus last-day card segment and merchant outages."""
        countries = {"m1": "DE", "m2": "DE", "m3": "US", "m4": "US", "m5": None}
        payments = []
        for day, merchant_id, brand, n in product(
            range(10), countries, ["acme", None], range(20)
        ):
            segment_down = countries[merchant_id] == "DE" and brand is None
            merchant_down = merchant_id == "m3" and n < 12
            make_row = (
                failure
                if n < 2 or (day == 9 and (segment_down or merchant_down))
                else payment
            )
            attributes = {
                "merchant_country": countries[merchant_id],
                "card_brand": brand,
            }
            created_at = epoch_nanos("2026-09-01", days=day)
            payments.append(
                make_row(
                    f"t{len(payments)}",
                    created_at,
                    merchant_id=merchant_id,
                    **attributes,
                )
            )
        return write_source_tables(
            tmp_path_factory.mktemp("outages"),
            raw_transactions=payments,
            raw_merchants=[make_merchant("m3", merchant_name_token="Shop Three")],
        )

    @pytest.mark.parametrize(
        "tuning", [{}, LARGE_DATA_SETTINGS], ids=["small", "large"]
    )
    def test_identifies_injected_outages_with_fewest_dimensions(
        self, spark, outages, tuning
    ):
        with settings(spark, tuning):
            causes = (
                jobs.auth_drop_root_causes(spark, outages).orderBy("position").collect()
            )
        assert {cause.transaction_date for cause in causes} == {date(2026, 9, 10)}
        assert [
            (c.dimensions, c.merchant_country, c.merchant_name_token) for c in causes
        ] == [
            ("merchant_country, card_brand", "DE", None),
            ("merchant_id", None, "Shop Three"),
            ("remainder", None, None),
        ]
        assert [cause.lost_payments for cause in causes] == pytest.approx(
            [36, 20, 0], abs=0.1
        )
        assert sum(cause.share_of_fall for cause in causes) == pytest.approx(1)
        assert causes[-1].evidence is None

    def test_remainder_includes_causes_beyond_max_causes(self, spark, outages):
        causes_df = jobs.auth_drop_root_causes(spark, outages, max_causes=1)
        (remainder,) = causes_df.where("dimensions = 'remainder'").collect()
        assert (
            remainder.lost_payments == pytest.approx(20, abs=0.2)
            and remainder.evidence > 6
        )

    def test_returns_no_causes_for_day_without_outage(self, spark, outages):
        assert (
            values(jobs.auth_drop_root_causes(spark, outages, day=date(2026, 9, 9)))
            == []
        )
