"""Boundary tests for analyses, audits and event reports, with hand-computed expected results."""

from datetime import date
from decimal import Decimal

import pytest
from pytest import approx

from tallyhouse.cli import JOBS
from tests.support.rows import (
    NOON,
    epoch_nanos,
    make_customer,
    write_source_tables,
    make_dispute,
    make_event,
    failure,
    make_merchant,
    make_payment_method,
    payment,
    make_refund,
    values,
)

MICRO = 10**3
SECOND = 10**9
MINUTE = 60 * 10**9
DAY = 86_400 * 10**9


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a job on the given tables and collects selected rows and columns."""

    def run_job(job_name, columns, predicate="true", **tables):
        result_df = JOBS[job_name](
            spark, write_source_tables(tmp_path / job_name, **tables)
        )
        return values(result_df.where(predicate), *columns.split())

    return run_job


def test_burst_requires_five_failures_at_most_five_minutes_apart(run):
    def make_failures(customer_id, count, interval):
        return [
            failure(f"{customer_id}{n}", NOON + n * interval, customer_id=customer_id)
            for n in range(count)
        ]

    payments = make_failures("tester", 5, 5 * MINUTE) + make_failures(
        "slow", 5, 5 * MINUTE + MICRO
    )
    payments += make_failures("few", 4, SECOND) * 2 + make_failures("busy", 5, SECOND)
    payments += [payment(f"paid{n}", customer_id="busy") for n in range(6)]
    actual = run(
        "card_testing_bursts", "customer_id failures", raw_transactions=payments
    )
    assert actual == [("tester", 5)]


def test_double_charge_window_is_300_seconds_inclusive(run):
    timestamps = {
        "t1": NOON,
        "t2": NOON + 300 * SECOND,
        "t3": NOON + 600 * SECOND + MICRO,
    }
    assert run(
        "double_charge_candidates",
        "transaction_id gap_seconds is_refunded",
        raw_transactions=[payment(*item) for item in timestamps.items()] * 2,
        raw_refunds=[make_refund("r1", "t1")],
    ) == [("t2", 300, True)]


def test_recovery_window_is_168_hours_inclusive(run):
    delays = {"c1": 7 * DAY, "c2": 7 * DAY + MICRO, "c3": -MICRO}
    payments = [
        failure(f"f{customer_id}", customer_id=customer_id) for customer_id in delays
    ]
    payments += [
        payment(customer_id, NOON + delay, customer_id=customer_id)
        for customer_id, delay in delays.items()
    ]
    columns = "failures recovered recovered_value mean_minutes"
    actual = run("failure_recovery_outcomes", columns, raw_transactions=payments)
    assert actual == [(3, 1, 10, 10080)]


def test_higher_version_breaks_tie_between_updates_in_same_microsecond(run):
    tables = {
        "raw_merchants": [make_merchant("m1", record_last_updated=NOON - DAY)],
        "merchant_updates": [
            make_merchant(
                "m1",
                merchant_tier=tier,
                data_version=version,
                record_last_updated=updated_at,
            )
            for tier, version, updated_at in (
                ("growth", 2, NOON + 999),
                ("enterprise", 3, NOON + 1),
            )
        ],
        "raw_transactions": [payment("before", NOON - 1), payment("then")],
    }
    assert run("merchant_history", "merchant_tier", **tables) == [
        ("enterprise",),
        ("starter",),
    ]
    tiers = run("merchant_class_as_of", "transaction_id tier_at_payment", **tables)
    assert tiers == [("before", "starter"), ("then", "enterprise")]


def test_net_revenue_and_refundable_balance(run):
    statuses = ("succeeded", "pending", "failed")
    tables = {
        "raw_merchants": [make_merchant("m1")],
        "raw_transactions": [
            payment("t1"),
            payment("t1"),
            payment("t2", epoch_nanos("2026-10-01")),
        ],
        "raw_refunds": [
            make_refund(status, "t1", refund_status=status) for status in statuses
        ]
        * 2,
        "raw_disputes": [make_dispute("d1", "t2"), make_dispute("d2", "t2")],
    }
    net_revenue = run("merchant_net_revenue", "period net_value", **tables)
    assert net_revenue == [("2026-09", Decimal("6.80")), ("2026-10", Decimal("-0.20"))]
    assert run("refundable_payments", "transaction_id remaining_minor", **tables) == [
        ("t1", 400)
    ]


def test_watchlist_uses_30_day_lookback(run):
    timestamps = {
        "in": epoch_nanos("2026-09-01"),
        "out": epoch_nanos("2026-09-01", -1),
        "later": epoch_nanos("2026-10-01"),
    }
    payments = [
        failure(customer_id, ts, customer_id=customer_id)
        for customer_id, ts in timestamps.items()
    ]
    watchlist = run(
        "customer_watchlist", "customer_id failures_30d", raw_transactions=payments
    )
    assert watchlist == [("in", 1)]


def test_dispute_outcomes_report_overdue_cases_and_median_days_to_close(run):
    needs_response = {"dispute_status": "needs_response"}
    disputes = [
        make_dispute("d1", "t1", closed_at=NOON + DAY),
        make_dispute("d2", "t1", closed_at=NOON + 4 * DAY, dispute_status="won"),
        make_dispute(
            "d3", "t1", evidence_due_at=epoch_nanos("2026-10-01"), **needs_response
        ),
        make_dispute(
            "d4", "t1", evidence_due_at=epoch_nanos("2026-10-01", -1), **needs_response
        ),
    ]
    columns = "open_cases overdue win_rate median_days_to_close"
    assert run("dispute_outcomes", columns, raw_disputes=disputes) == [(2, 1, 0.5, 2.5)]


def test_refund_after_exactly_seven_days_counts_in_week_two(run):
    assert run(
        "refund_dispute_cohorts",
        "age_weeks refund_rate is_mature",
        "age_weeks IN (1, 2, 4)",
        raw_transactions=[payment("t1"), payment("t2")],
        raw_refunds=[
            make_refund("r1", "t1", NOON + 7 * DAY - 1),
            make_refund("r2", "t2", NOON + 7 * DAY),
        ],
    ) == [(1, 0.5, True), (2, 1, True), (4, 1, False)]


def test_anomaly_baseline_uses_preceding_28_days(run):
    payments = [(payment if n < 16 else failure)(f"t{n}") for n in range(20)]
    payments += [failure(f"f{n}", NOON + (28 + n // 4) * DAY) for n in range(5)]
    columns = "baseline_eligible z_score is_anomaly"
    actual = run("auth_rate_anomalies", columns, raw_transactions=payments)
    assert actual == [(0, None, False), (4, None, False), (20, approx(-4), True)]


def test_auc_gives_half_credit_to_tied_risk_scores(run):
    payments = [payment("t1", risk_score=0.0), payment("t2", risk_score=1.0)]
    payments += [failure("t3", risk_score=1.0), failure("t4", risk_score=1.01)]
    actual = run(
        "risk_score_evaluation", "auc", "target = 'failure'", raw_transactions=payments
    )
    assert actual == [(0.75,)]


def test_customers_and_payment_methods_are_normalized_before_evaluation(run):
    tables = {
        "raw_customers": [
            make_customer("c1", account_status=" Active"),
            make_customer("c2", account_status=None),
        ],
        "raw_payment_methods": [
            make_payment_method("k1", "c1", issuer_country="de\n"),
            make_payment_method("k2", "c2"),
        ],
    }
    assert run("dim_customer", "customer_id is_active", **tables) == [
        ("c1", True),
        ("c2", False),
    ]
    assert run("stg_payment_methods", "issuer_country", **tables) == [(None,), ("DE",)]
    assert run("usable_payment_methods", "customer_id", **tables) == [("c1",)]


def test_audits_report_each_injected_data_quality_issue(run):
    late_payment = payment(
        "t1", record_created_at=epoch_nanos("2026-09-02"), is_cross_border=True
    )
    tables = {
        "raw_transactions": [
            late_payment,
            late_payment,
            payment("t2", record_created_at=epoch_nanos("2026-09-02", -1)),
        ],
        "raw_refunds": [
            make_refund("r1", "t1", amount_minor=1000),
            make_refund("r2", "t1", NOON + MICRO, amount_minor=1),
            make_refund("r3", "t9"),
        ],
        "raw_disputes": [make_dispute("d1", "t2", NOON - 1)],
    }
    assert run("duplicate_key_report", "key_value copies", **tables) == [("t1", 2)]
    orphans = run("orphan_reference_report", "missing_value orphan_rows", **tables)
    assert orphans == [("c1", 3), ("k1", 3), ("m1", 3), ("t9", 1)]
    transactions_filter = "table_name = 'raw_transactions'"
    lags = run(
        "arrival_lag_profile", "days_late arrived_share", transactions_filter, **tables
    )
    assert lags == [(0, 0.5), (1, 1)]
    assert run("refund_dispute_audit", "record_id finding", **tables) == [
        ("d1", "before_payment"),
        ("r2", "over_refunded"),
        ("r3", "unknown_payment"),
    ]
    drift = run("snapshot_drift_audit", "", "differing > 0", **tables)
    assert drift == [(date(2026, 9, 1), "is_cross_border", 2, 1)]


def test_event_reports_break_ties_by_stage_and_deduplicate(run):
    events = [
        make_event("e1", "succeeded", payload_json='{"amount_minor": "5"}'),
        make_event("e2", "processing", payload_json='{"amount_minor": 5}'),
        make_event("e3", "created", NOON - SECOND, payload_json='{"amount_minor": 6}'),
    ]
    tables = {
        "raw_events": events * 2,
        "raw_transactions": [failure("t1"), payment("t2")],
    }
    assert run(
        "payment_state_transitions", "from_state to_state mean_ms", **tables
    ) == [
        ("created", "processing", 1000),
        ("processing", "succeeded", 0),
        ("succeeded", "end", None),
    ]
    findings = run("event_log_reconciliation", "transaction_id finding", **tables)
    assert findings == [("t1", "status_differs"), ("t2", "no_events")]
    json_types = run("event_payload_drift", "json_type", **tables)
    assert json_types == [("number",), ("number",), ("string",)]
