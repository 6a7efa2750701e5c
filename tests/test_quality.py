"""Test that data quality checks detect faults that correct jobs never produce and persist the violations."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tallyhouse.models.lineage import Models
from tallyhouse.models.storing import materialize_tables
from tallyhouse.models.tables import MARTS, MERCHANT_HEALTH, MONETIZATION
from tallyhouse.plans.loading import land_daily_tables
from tallyhouse.quality import (
    checks,
    findings,
    jobs,
    quarantine,
    source_audits,
    stored_marts,
)
from tallyhouse.quality.suites import STAGING_CHECKS
from tallyhouse.sources.delivery import Delivery
from tallyhouse.sources.lake import Lake
from tests.support.folders import list_parquet_files
from tests.support.rows import (
    make_customer,
    write_source_tables,
    failure,
    make_merchant,
    payment,
    values,
)
from tests.support.sessions import LARGE_DATA_SETTINGS, settings, count_shuffled_rows


@pytest.fixture
def models(spark, tmp_path):
    payments = [payment("t1"), failure("t2"), payment("t3", currency="USD")]
    return Models.from_files(
        spark, write_source_tables(tmp_path / "sources", raw_transactions=payments)
    )


def test_nulls_fail_only_not_null_check_and_counts_match_violating_rows(spark):
    rows = [(None, None)] * 2 + [("a", 0.0), ("", 1.0)] + [("bb", float("nan"))] * 3
    tables = {
        "child": spark.createDataFrame(rows, "code string, score double"),
        "parent": spark.createDataFrame([("a",), ("a",), (None,)], "id string"),
    }
    expected = {
        checks.not_null("child", "code")[0]: 2,
        checks.unique("child", "code"): 1,
        checks.accepted_values("child", "code", ["a", "bb"]): 1,
        checks.between("child", "score", 0, 1): 3,
        checks.has_length("child", "code", 2): 2,
        checks.foreign_key("child", "code", "parent", "id"): 4,
    }
    actual = dict(
        values(checks.run_checks(expected, tables.get), "check_type", "violations")
    )
    for check, expected_count in expected.items():
        assert actual[check.check_type] == expected_count
        assert check.violations(tables["child"], tables.get).count() == expected_count


def test_transaction_id_checks_share_one_shuffle(spark, sample_dir, tmp_path):
    models = Models.from_files(spark, sample_dir)
    id_checks = [
        check for check in STAGING_CHECKS if check.column_name == "transaction_id"
    ]
    with settings(spark, LARGE_DATA_SETTINGS):
        violations_df = findings.find_violations(id_checks, models.named)
        shuffled_row_count = count_shuffled_rows(
            spark, violations_df.collect, tmp_path / "log"
        )
    assert shuffled_row_count < 1.5 * models.stg_transactions.count()


def test_invariant_violations_are_counted_and_persisted(warehouse, models):
    mart_df = models.mart_merchant_health
    invalid_values = {
        "merchant_refund_rate_pct": F.lit(100.01),
        "refunded_transactions": F.lit(9),
        "lost_dispute_transactions": F.lit(1),
    }
    invalid_df = mart_df.where("currency = 'USD'").withColumns(invalid_values)
    warehouse.replace(MERCHANT_HEALTH, mart_df.union(invalid_df))
    assert values(stored_marts.check_merchant_invariants(warehouse)) == [
        (name, 3, 1, False)
        for name in ("rate_bounds", "reconciliation", "unique_grain")
    ]
    assert (
        values(warehouse.read(stored_marts.MERCHANT_VIOLATIONS), "currency")
        == [("USD",)] * 3
    )


def test_reconciliation_detects_missing_mart_row(warehouse, models):
    materialize_tables(models, warehouse, MARTS)
    assert stored_marts.reconcile_marts(warehouse, models.stg_transactions).is_balanced
    eur_only_df = models.mart_payment_monetization_daily.where("currency = 'EUR'")
    warehouse.replace(MONETIZATION, eur_only_df)
    result = stored_marts.reconcile_marts(warehouse, models.stg_transactions)
    assert not result.is_balanced
    assert values(result.report, "currency", "monetization_rows", "is_balanced") == [
        ("EUR", 2, True),
        ("USD", 0, False),
    ]


def test_missing_or_unreadable_mart_error_includes_table_name(warehouse, models):
    materialize_tables(models, warehouse, set(MARTS) - {MONETIZATION})
    with pytest.raises(stored_marts.UnreadableMartError, match=MONETIZATION.name):
        stored_marts.profile_marts(warehouse)

    materialize_tables(models, warehouse, [MONETIZATION])
    for file in list_parquet_files(warehouse.root / MERCHANT_HEALTH.name):
        file.write_text("deliberately corrupted for this test")
    with pytest.raises(stored_marts.UnreadableMartError, match=MERCHANT_HEALTH.name):
        stored_marts.profile_marts(warehouse)


def test_corrected_payment_moves_from_quarantine_to_clean_table(
    spark, warehouse, tmp_path
):
    def run_quarantine(name, **sources):
        data_dir = write_source_tables(
            tmp_path / name, raw_merchants=[make_merchant("m1")], **sources
        )
        jobs.transaction_quarantine(spark, data_dir, warehouse_dir=warehouse.root.path)
        return warehouse.read(quarantine.CLEAN), warehouse.read(quarantine.QUARANTINE)

    clean_df, quarantined_df = run_quarantine(
        "faulty", raw_transactions=[payment("t1", amount_minor=-1)]
    )
    assert values(clean_df) == []
    assert values(quarantined_df, "amount_minor", "reasons") == [
        (-1, ["negative_amount", "unknown_customer"])
    ]

    corrected = [payment("t1")] * 2
    clean_df, quarantined_df = run_quarantine(
        "good", raw_transactions=corrected, raw_customers=[make_customer("c1")]
    )
    assert values(clean_df, "transaction_id", "copies") == [("t1", 2)]
    assert values(quarantined_df) == []


def test_batch_inventory_reports_missing_folders(spark, tmp_path):
    lake, batch_date = Lake(spark), date(2026, 9, 1)
    land_daily_tables(
        Delivery(
            spark, write_source_tables(tmp_path, raw_transactions=[payment("t1")])
        ),
        lake,
    )
    assert source_audits.build_batch_inventory(
        lake, batch_date, batch_date
    ).missing_folders == [
        f"raw/{dataset}/2026/09/01" for dataset in ("refunds", "disputes", "events")
    ]
