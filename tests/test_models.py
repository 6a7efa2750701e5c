"""Test business rules on small, hand-verifiable datasets and check physical query plans."""

import re
from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.models import jobs, marts, star, tables
from tallyhouse.models.lineage import Models
from tallyhouse.models.storing import read_mart_newest_first, materialize_tables
from tallyhouse.sources.warehouse import Warehouse
from tests.support.comparing import assert_matches_sql
from tests.support.folders import read_in_file_order
from tests.support.rows import (
    epoch_nanos,
    write_source_tables,
    make_dispute,
    failure,
    make_merchant,
    payment,
    make_refund,
    values,
)
from tests.support.sessions import get_physical_plan, settings


@pytest.fixture
def models_of(spark, tmp_path):
    return lambda **sources: Models.from_files(
        spark, write_source_tables(tmp_path, **sources)
    )


def test_eligible_and_failed_definitions_differ_by_mart(models_of):
    statuses = ["succeeded", " Succeeded", "canceled", "processing", "unheard", None]
    payments = [payment(f"t{n}", status=status) for n, status in enumerate(statuses)]
    models = models_of(raw_transactions=[*payments, failure("f")])
    assert values(
        models.mart_card_auth_rates_daily,
        "eligible_transactions",
        "failed_transactions",
        "authorization_rate",
    ) == [(5, 3, 40.0)]
    assert values(
        models.mart_merchant_health,
        "eligible_payment_attempts",
        "failed_transactions",
        "merchant_authorization_rate_pct",
    ) == [(3, 1, 66.67)]
    assert values(
        models.mart_payment_monetization_daily, "transaction_success_rate"
    ) == [(2 / 7,)]


def test_refund_and_dispute_joins_do_not_fan_out_payments(models_of):
    models = models_of(
        raw_transactions=[payment("t1"), payment("t2"), failure("t3")],
        raw_refunds=[
            make_refund("r1", "t1"),
            make_refund("r2", "t1"),
            make_refund("r3", "t3"),
        ],
        raw_disputes=[
            make_dispute("d1", "t1"),
            make_dispute("d2", "t1"),
            make_dispute("d3", "t2", dispute_status="Lost"),
        ],
    )
    assert values(
        models.mart_merchant_health,
        "total_transactions",
        "successful_payment_value",
        "merchant_refund_rate_pct",
        "merchant_dispute_rate_pct",
        "merchant_lost_dispute_rate_pct",
    ) == [(3, 20, 50.0, 100.0, 50.0)]


def test_unknown_merchant_is_retained_and_zero_denominator_rates_are_null(models_of):
    mart_df = models_of(
        raw_transactions=[payment("t1", status="canceled")]
    ).mart_merchant_health
    rate_columns = ("merchant_authorization_rate_pct", "merchant_refund_rate_pct")
    assert values(mart_df, "merchant_id", "merchant_tier", *rate_columns) == [
        ("m1", None, None, None)
    ]


def test_refunds_of_any_status_use_payment_date_and_currency(models_of):
    late_refund = make_refund(
        "r1", "t1", epoch_nanos("2026-10-20"), currency="JPY", refund_status="failed"
    )
    models = models_of(
        raw_transactions=[payment("t1")],
        raw_refunds=[late_refund, make_refund("r2", "other")],
    )
    mart_df = models.mart_payment_monetization_daily
    assert values(mart_df, "metric_date", "currency", "refund_volume") == [
        (date(2026, 9, 1), "EUR", 300)
    ]


def test_rolling_failure_count_covers_30_calendar_days(models_of):
    start_date = "2026-08-01"
    models = models_of(
        raw_transactions=[
            failure("t1", epoch_nanos(start_date)),
            failure("t2", epoch_nanos(start_date, -1, days=30)),
            payment("t3", epoch_nanos(start_date, days=30)),
        ]
    )
    assert values(
        models.mart_customer_payment_health,
        "transaction_date",
        "rolling_30d_failure_count",
        "is_repeat_failure_customer",
        "no_recent_success_flag",
    ) == [
        (date(2026, 8, 1), 1, False, True),
        (date(2026, 8, 30), 2, True, True),
        (date(2026, 8, 31), 1, False, False),
    ]


def test_pareto_shares_break_ties_by_key_and_support_partitioning_by_currency(
    models_of,
):
    failures_df = models_of(
        raw_transactions=[
            failure("t1"),
            failure("t2", failure_code=None),
            failure("t3", failure_code="blocked", currency="USD", amount_minor=4000),
        ]
    ).int_transactions_failure
    columns = (
        "failure_code",
        "recoverable_failure_pct",
        "cumulative_failed_value_share_of_day",
    )
    assert values(marts.build_failure_opportunity(failures_df), *columns) == [
        (None, 0.0, 83.33),
        ("blocked", 0.0, 66.67),
        ("timeout", 100.0, 100.0),
    ]
    per_currency_df = marts.build_failure_opportunity(
        failures_df, share_within=["currency"]
    )
    assert [row[2] for row in values(per_currency_df, *columns)] == [50.0, 100.0, 100.0]


def test_missing_risk_scores_bucket_as_very_high_and_missing_fees_as_low(models_of):
    scores = [0.19, 0.2, 0.5, 0.8, None, float("nan")]
    fees = [0.0199999995, 0.03, None]
    models = models_of(
        raw_transactions=[
            payment(f"t{n}", risk_score=score) for n, score in enumerate(scores)
        ],
        raw_merchants=[
            make_merchant(f"m{n}", processing_fee_pct=fee) for n, fee in enumerate(fees)
        ],
    )
    buckets = [
        row[1]
        for row in values(models.fact_transactions, "transaction_id", "risk_bucket")
    ]
    assert buckets == ["low", "medium", "high", "very_high", "very_high", "very_high"]
    assert values(models.dim_merchant, "processing_fee_pct", "processing_fee_band") == [
        (None, "low"),
        (Decimal("0.02"), "medium"),
        (Decimal("0.03"), "high"),
    ]


def test_date_dimension_matches_reference_sql(spark, empty_dir):
    assert_matches_sql(star.build_date_dimension(spark), "dim_date", empty_dir)


def test_staging_jobs_register_views(spark, awkward_dir):
    staged_df = jobs.stg_refunds(spark, awkward_dir)
    assert spark.sql("SELECT * FROM stg_refunds").count() == staged_df.count() > 0


class TestStoredTables:
    @pytest.fixture(scope="class")
    @classmethod
    def stored(cls, spark, awkward_dir):
        warehouse = Warehouse(spark)
        materialize_tables(Models.from_files(spark, awkward_dir), warehouse)
        return warehouse

    @pytest.mark.parametrize("table", tables.MART_LAYER, ids=lambda table: table.name)
    def test_table_and_columns_have_descriptions(self, stored, table):
        assert stored.describe(table)["description"]
        assert [
            column.name for column in stored.read(table).schema if not column.metadata
        ] == []

    def test_merchant_mart_partition_is_sorted_by_merchant_id(self, stored):
        partition_path = (
            stored.location(tables.MERCHANT_HEALTH) + "/metric_date=2026-09-01"
        )
        merchant_ids = read_in_file_order(partition_path, "merchant_id")
        assert len(set(merchant_ids)) > 1 and merchant_ids == sorted(merchant_ids)

    def test_marts_are_read_in_descending_date_order(self, stored):
        failures = read_mart_newest_first(stored, tables.FAILURE_OPPORTUNITY).collect()
        sort_keys = [
            (row.transaction_date, row.failed_payment_value) for row in failures
        ]
        assert sort_keys == sorted(sort_keys, reverse=True)

        customers = read_mart_newest_first(
            stored, tables.CUSTOMER_HEALTH, since=date(2026, 9, 8)
        ).collect()
        sort_keys = [
            (-row.transaction_date.toordinal(), row.customer_id) for row in customers
        ]
        assert sort_keys == sorted(sort_keys) and customers[
            -1
        ].transaction_date == date(2026, 9, 8)


@pytest.mark.parametrize(
    "model, shuffles, payment_columns",
    [
        ("stg_transactions", 0, 25),
        ("mart_card_auth_rates_daily", 1, 7),
        ("mart_customer_payment_health", 2, 3),
        ("mart_payment_monetization_daily", 4, 5),
        ("mart_merchant_health", 7, 6),
    ],
)
def test_plans_without_broadcast_scan_once_prune_columns_and_limit_shuffles(
    spark, sample_dir, model, shuffles, payment_columns
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(Models.from_files(spark, sample_dir).named(model))
    (read_schema,) = re.findall(r"raw_transactions.*ReadSchema: struct<(.*)>", plan)
    assert plan.count("Exchange") <= shuffles
    assert read_schema.count(":") == payment_columns
