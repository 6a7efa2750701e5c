"""Test that data quality checks and mart refreshes avoid unnecessary shuffles of payments."""

from datetime import date

import pytest

from tallyhouse.models.lineage import Models
from tallyhouse.models.tables import MONETIZATION
from tallyhouse.plans.layers import INTERMEDIATE, check_layer
from tallyhouse.plans.refresh import StaleDays, refresh_marts
from tests.support.rows import (
    epoch_nanos,
    write_source_tables,
    make_dispute,
    payment,
    make_refund,
    values,
)
from tests.support.sessions import count_shuffled_rows

DAYS = [date(2026, 9, day) for day in range(1, 5)]
NUM_PAYMENTS = 2000


@pytest.fixture
def models(spark, tmp_path):
    source_dir = write_source_tables(
        tmp_path / "delivery",
        raw_transactions=[
            payment(f"t{n}", epoch_nanos(str(DAYS[n % 4]))) for n in range(NUM_PAYMENTS)
        ],
        raw_refunds=[make_refund(f"r{n}", f"t{n}") for n in range(4)],
        raw_disputes=[make_dispute("d1", "t1"), make_dispute("d2", "unknown")],
    )
    return Models.from_files(spark, source_dir)


def test_refreshing_most_partitions_does_not_shuffle_payment_ids(
    spark, models, warehouse, tmp_path
):
    def run_refresh():
        refresh_marts(
            models, warehouse, [MONETIZATION], StaleDays(refunds=frozenset(DAYS[1:]))
        )

    expected = values(warehouse.publish(MONETIZATION, models.named(MONETIZATION.name)))
    assert count_shuffled_rows(spark, run_refresh, tmp_path / "log") < NUM_PAYMENTS / 10
    assert values(warehouse.read(MONETIZATION)) == expected


def test_orphan_check_shuffles_only_disputed_payments(
    spark, models, warehouse, tmp_path
):
    def run_checks():
        check_layer(INTERMEDIATE, models, warehouse)

    assert count_shuffled_rows(spark, run_checks, tmp_path / "log") < NUM_PAYMENTS / 10
    failed_checks_df = warehouse.read(INTERMEDIATE.results_table).where("NOT passed")
    assert values(failed_checks_df, "check_type", "violations") == [
        ("relationships", 1)
    ]
