"""Incremental refreshes and upserts rewrite only affected partitions and match a full build."""

from datetime import date

import pytest

from tallyhouse.models.lineage import Models
from tallyhouse.models.storing import materialize_tables
from tallyhouse.models.tables import (
    CARD_AUTH_RATES,
    CUSTOMER_HEALTH,
    FAILURE_OPPORTUNITY,
    MERCHANT_HEALTH,
    MONETIZATION,
)
from tallyhouse.plans import jobs
from tallyhouse.plans.payment_versions import CURRENT_PAYMENTS
from tests.support.comparing import assert_matches_sql
from tests.support.folders import list_parquet_files, days_written_since
from tests.support.rows import (
    append_source_file,
    epoch_nanos,
    write_source_tables,
    make_dispute,
    failure,
    payment,
    make_refund,
    parse_utc,
    values,
)
from tests.support.stops import run_with_restarts

CUTOFF_DATE = "2026-09-30"


@pytest.mark.parametrize(
    "job, marts, changes",
    [
        (
            jobs.incremental_merchant_health,
            [MERCHANT_HEALTH],
            {"2026-06-01": "changed", "2026-07-15": "changed", "2026-08-01": "new"},
        ),
        (
            jobs.incremental_daily_marts,
            [MONETIZATION, CARD_AUTH_RATES, FAILURE_OPPORTUNITY],
            {"2026-06-01": "changed", "2026-08-01": "new"},
        ),
        (
            jobs.incremental_customer_health,
            [CUSTOMER_HEALTH],
            {"2026-08-01": "new", "2026-08-30": "changed"},
        ),
    ],
    ids=["merchant", "daily", "customer"],
)
def test_late_arriving_rows_restate_affected_partitions(
    spark, warehouse, tmp_path, job, marts, changes
):
    def refresh():
        return job(
            spark,
            source_dir,
            warehouse_dir=warehouse.root.path,
            cutoff=parse_utc(CUTOFF_DATE),
        )

    def get_changes_by_day(report_df):
        rows = values(
            report_df.where("change_type != 'same'"), marts[0].day_column, "change_type"
        )
        return {day.isoformat(): change_type for day, change_type in rows}

    days = ["2026-06-01", "2026-07-15", "2026-08-30", "2026-08-31"]
    payments = [payment(day, epoch_nanos(day), record_created_at=None) for day in days]
    source_dir = write_source_tables(tmp_path / "sources", raw_transactions=payments)
    materialize_tables(Models.from_files(spark, source_dir), warehouse, marts)
    files_before = list_parquet_files(warehouse.root.path)

    late_failure = failure(
        "late", epoch_nanos("2026-08-01"), record_created_at=epoch_nanos(CUTOFF_DATE)
    )
    append_source_file(source_dir, "raw_transactions", [late_failure])
    append_source_file(
        source_dir,
        "raw_refunds",
        [make_refund("r1", days[0], epoch_nanos(CUTOFF_DATE))],
    )
    append_source_file(
        source_dir,
        "raw_disputes",
        [make_dispute("d1", days[1], epoch_nanos(CUTOFF_DATE))],
    )
    assert get_changes_by_day(refresh()) == changes
    assert days_written_since(warehouse.root / marts[0].name, files_before) == set(
        changes
    )

    assert run_with_restarts(refresh) > 0
    for mart in marts:
        assert_matches_sql(warehouse.read(mart), mart.name, source_dir)


class TestUpsert:
    @pytest.fixture
    def merge(self, spark, warehouse, tmp_path):
        """Load the initial payments and return a callable that upserts the pending updates."""

        def run_upsert():
            return jobs.transaction_upsert(
                spark, source_dir, warehouse_dir=warehouse.root.path
            )

        initial_payments = [
            payment("moves", epoch_nanos("2024-12-31")),
            payment("stays", epoch_nanos("2026-08-01"), data_version=2),
            payment("unversioned", data_version=None),
        ]
        updates = [
            payment("moves", data_version=3, status=None),
            payment("moves", data_version=2),
            failure("stays", epoch_nanos("2026-08-01"), data_version=2),
            failure("unversioned", data_version=0),
            payment("unseen"),
        ]
        source_dir = write_source_tables(
            tmp_path / "sources", raw_transactions=initial_payments
        )
        run_upsert()
        append_source_file(source_dir, "transaction_updates", updates)
        return run_upsert

    def test_latest_version_replaces_entire_row(self, warehouse, merge):
        table_dir = warehouse.root / CURRENT_PAYMENTS.name
        files_before = list_parquet_files(table_dir)
        assert values(merge(), "transaction_id", "merge_action", "status") == [
            ("moves", "updated", None),
            ("stays", "kept", "succeeded"),
            ("unseen", "inserted", "succeeded"),
            ("unversioned", "updated", "requires_payment_method"),
        ]
        assert days_written_since(table_dir, files_before) == {
            "2024-12-31",
            "2026-09-01",
        }

        files_after_merge = list_parquet_files(table_dir)
        assert values(merge().select("merge_action").distinct()) == [("kept",)]
        assert list_parquet_files(table_dir) == files_after_merge

    def test_restarts_do_not_lose_or_duplicate_payments(self, warehouse, merge):
        assert run_with_restarts(merge) > 1
        assert values(
            warehouse.read(CURRENT_PAYMENTS), "transaction_id", "transaction_date"
        ) == [
            ("moves", date(2026, 9, 1)),
            ("stays", date(2026, 8, 1)),
            ("unseen", date(2026, 9, 1)),
            ("unversioned", date(2026, 9, 1)),
        ]
