"""Test every dashboard metric on a small synthetic dataset against hand-computed results."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pytest import approx

from tallyhouse import cli
from tallyhouse.dashboards import jobs
from tallyhouse.models.lineage import Models
from tallyhouse.models.selection import Selection, make_filtered_mart_reader
from tallyhouse.models.storing import materialize_tables
from tallyhouse.models.tables import FACT_TRANSACTIONS, MARTS
from tallyhouse.session import run_concurrently
from tallyhouse.sources.warehouse import Warehouse
from tests.support.comparing import assert_matches_sql
from tests.support.rows import (
    FAILED_STATUS,
    epoch_nanos,
    make_customer,
    write_source_tables,
    make_dispute,
    failure,
    make_merchant,
    payment,
    make_refund,
    parse_utc,
    values,
)

SATURDAY = date(2026, 9, 5)
SUNDAY = date(2026, 9, 6)
STRAY = date(2024, 12, 31)
OTHER_ACCOUNT_IDS = {"merchant_id": "m2", "customer_id": "c2"}

# Payments default to EUR 10 by card, from customer c1 to merchant m1.
TABLES = {
    "raw_transactions": [
        payment("t1", epoch_nanos("2026-09-05")),
        failure("t2", epoch_nanos("2026-09-06", -1)),
        failure(
            "t3", epoch_nanos("2026-09-06"), failure_code="blocked", amount_minor=3000
        ),
        payment(
            "t4",
            epoch_nanos("2026-09-06"),
            payment_method_type="wallet",
            card_brand=None,
            **OTHER_ACCOUNT_IDS,
        ),
        payment(
            "t5",
            epoch_nanos("2024-12-31"),
            currency="USD",
            merchant_id="unknown",
            customer_id="c2",
        ),
    ],
    "raw_refunds": [make_refund("r1", "t1", epoch_nanos("2026-10-20"))],
    "raw_disputes": [make_dispute("d1", "t4")],
    "raw_merchants": [
        make_merchant("m1", merchant_category="books", merchant_name_token="One"),
        make_merchant(
            "m2",
            merchant_category="books",
            merchant_tier=" Growth",
            risk_category="high",
        ),
    ],
    "raw_customers": [make_customer("c1", customer_segment="student")],
}


@pytest.fixture(scope="module")
def sources(tmp_path_factory):
    return write_source_tables(tmp_path_factory.mktemp("dashboards"), **TABLES)


@pytest.fixture(scope="module")
def stored(spark, sources):
    warehouse = Warehouse(spark)
    materialize_tables(Models.from_files(spark, sources), warehouse)
    return warehouse.root.path


# Maps each job to (row filter, columns, expected rows).
EXPECTED_METRICS = {
    jobs.executive_kpis: (
        "currency = 'EUR'",
        "period total_attempts success_rate successful_payment_volume refund_volume",
        [("2026-09", 4, 0.5, 20, 3), ("all", 4, 0.5, 20, 3)],
    ),
    jobs.payment_state_composition: (
        "metric_date = '2026-09-05' AND transaction_count > 0",
        "status share",
        [(FAILED_STATUS, 0.5), ("succeeded", 0.5)],
    ),
    jobs.daily_volume_profile: (
        "merchant_id = 'm1'",
        "span_days avg_daily_transactions authorization_rate",
        [(2, 1.5, 1 / 3)],
    ),
    jobs.auth_rate_by_segment: (
        "true",
        "segment eligible_transactions authorization_rate",
        [("DE", 4, 50), ("acme", 4, 50), ("card", 4, 50), ("wallet", 1, 100)],
    ),
    jobs.top_failure_codes: (
        "true",
        "position failure_code recoverable_payment_value cumulative_share",
        [(1, "blocked", 0, 0.75), (2, "timeout", 10, 1)],
    ),
    jobs.recoverability_distribution: (
        "true",
        "failure_recoverability count_share value_share",
        [("high", 0.5, 0.25), ("low", 0.5, 0.75)],
    ),
    jobs.merchant_auth_rate_distribution: (
        "true",
        "rate_band merchants eligible_payment_attempts",
        [(0, 1, 1), (50, 1, 2), (100, 2, 2)],
    ),
    jobs.top_failed_value_merchants: (
        "true",
        "position merchant_name_token failed_payment_value failed_transactions",
        [(1, "One", 40, 2)],
    ),
    jobs.refund_dispute_rates_by_class: (
        "segment IS NOT NULL",
        "segment refund_rate_pct lost_dispute_rate_pct",
        [("books", 50, 50), ("growth", 0, 100), ("starter", 100, 0)],
    ),
    jobs.merchant_health_trend: (
        "dimension = 'platform' AND currency = 'EUR'",
        "week_start failed_payment_value refund_rate_pct previous_authorization_rate_pct",
        [(date(2026, 8, 30), 10, 100, None), (SUNDAY, 30, 0, 50)],
    ),
    jobs.repeat_failure_rate_daily: (
        "true",
        "transaction_date repeat_failure_rate rolling_success_rate",
        [(STRAY, 0, 1), (SATURDAY, 0, 0.5), (SUNDAY, 0.5, 0.5)],
    ),
    jobs.rolling_failure_distribution: (
        "true",
        "rolling_30d_failure_count customer_days customers share",
        [(0, 2, 1, 0.5), (1, 1, 1, 0.25), (2, 1, 1, 0.25)],
    ),
    jobs.high_friction_segments: (
        "true",
        "position customer_segment repeat_failure_share",
        [(1, "student", 1), (2, None, 0)],
    ),
    jobs.star_drilldown: (
        "currency = 'EUR'",
        "depth transaction_count customers successful_value",
        [(1, 4, 2, 20), (2, 4, 2, 20), (3, 4, 2, 20), (4, 1, 1, 10), (4, 3, 1, 10)],
    ),
    jobs.payment_calendar: (
        "attempts > 0 OR calendar_date = '2025-01-01'",
        "calendar_date year attempts",
        [
            (STRAY, None, 1),
            (date(2025, 1, 1), 2025, 0),
            (SATURDAY, 2026, 2),
            (SUNDAY, 2026, 2),
        ],
    ),
    jobs.filtered_dashboard: (
        "dimension = 'merchant_category' AND currency = 'EUR'",
        "selection attempts failed_value recoverable_value refund_volume",
        [("everything", 4, 40, 10, 3), ("focus", 1, 0, 0, 0)],
    ),
}


@pytest.mark.parametrize("job", EXPECTED_METRICS)
def test_job_returns_expected_metrics(spark, sources, job):
    predicate, columns, expected = EXPECTED_METRICS[job]
    assert values(job(spark, sources).where(predicate), *columns.split()) == expected


def test_latest_fx_rate_correction_applies_for_seven_days(spark, tmp_path):
    rate_key = {"rate_date": date(2026, 9, 1), "currency": "USD"}
    rates = [
        {
            **rate_key,
            "eur_per_unit": Decimal(rate),
            "published_at": parse_utc(published_at),
        }
        for rate, published_at in (("0.5", "2026-09-01"), ("0.9", "2026-09-02"))
    ]
    payments = [
        payment(day, epoch_nanos(day), currency="USD")
        for day in ("2026-09-08", "2026-09-09")
    ]
    source_dir = write_source_tables(
        tmp_path, raw_transactions=payments, fx_rates=rates
    )
    eur_volumes = values(
        jobs.eur_payment_volume(spark, source_dir), "metric_date", "successful_eur"
    )
    assert eur_volumes == [(date(2026, 9, 8), 9), (date(2026, 9, 9), None)]


def test_scorecard_warning_requires_significant_gap_and_minimum_sample(spark, tmp_path):
    outcome_counts = {
        "good": (180, 20),
        "bad": (10, 10),
        "small": (0, 19),
        "unlucky": (15, 5),
    }
    payments = [
        (payment if n < num_succeeded else failure)(
            f"{merchant_id}{n}", merchant_id=merchant_id
        )
        for merchant_id, (num_succeeded, num_failed) in outcome_counts.items()
        for n in range(num_succeeded + num_failed)
    ]
    scorecard_df = jobs.merchant_scorecard(
        spark, write_source_tables(tmp_path, raw_transactions=payments)
    )
    flagged_df = scorecard_df.where("size(warnings) > 0")
    assert values(flagged_df, "merchant_id", "peer_authorization_rate", "warnings") == [
        ("bad", approx(195 / 239), ["low_authorization"])
    ]


@pytest.mark.parametrize(
    "selection, ids",
    [
        (Selection(last=SATURDAY, currencies=("EUR",)), "t1 t2"),
        (Selection(tiers=("growth", "starter"), risk_categories=("high",)), "t4"),
    ],
)
@pytest.mark.parametrize("from_stored", [False, True])
def test_filtered_marts_match_marts_built_from_filtered_payments(
    spark, sources, stored, tmp_path, selection, ids, from_stored
):
    def assert_mart_matches(table):
        assert_matches_sql(read_mart(table), table.name, filtered_dir)

    filtered_payments = [
        row for row in TABLES["raw_transactions"] if row["transaction_id"] in ids
    ]
    filtered_dir = write_source_tables(
        tmp_path, **{**TABLES, "raw_transactions": filtered_payments}
    )
    read_mart = make_filtered_mart_reader(
        spark, sources, stored if from_stored else None, selection
    )
    run_concurrently(spark, assert_mart_matches, [*MARTS, FACT_TRANSACTIONS])


def test_date_filter_prunes_partitions_and_preserves_rolling_counts(
    spark, sources, stored
):
    date_filter = Selection(first=SUNDAY)
    (input_file,) = jobs.executive_kpis(
        spark, sources, warehouse_dir=stored, only=date_filter
    ).inputFiles()
    assert "metric_date=2026-09-06" in input_file
    starter_filter = replace(date_filter, tiers=("starter",))
    failure_rate_df = jobs.repeat_failure_rate_daily(
        spark, sources, only=starter_filter
    )
    assert values(failure_rate_df, "transaction_date", "repeat_failure_rate") == [
        (SUNDAY, 1)
    ]


def test_cli_accepts_filter_options(spark, sources, tmp_path):
    output_dir = str(tmp_path / "figures")
    filter_args = ["--first=2026-09-06", "--tiers=starter,enterprise"]
    assert (
        cli.main(["filtered_dashboard", sources, *filter_args, "--output", output_dir])
        == 0
    )
    assert set(values(spark.read.parquet(output_dir), "selection", "failed_value")) == {
        ("custom", 30)
    }
