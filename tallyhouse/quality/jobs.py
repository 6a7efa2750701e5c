"""Data-quality jobs over a directory of source files."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.times import date_range
from tallyhouse.models.lineage import Models
from tallyhouse.models.storing import materialize_tables
from tallyhouse.models.tables import (
    FAILURE_OPPORTUNITY,
    MARTS,
    MERCHANT_HEALTH,
    MONETIZATION,
)
from tallyhouse.plans.loading import land_daily_tables
from tallyhouse.quality import payment_audits, quarantine, source_audits, stored_marts
from tallyhouse.quality.checks import run_checks
from tallyhouse.quality.suites import RAW_CHECKS
from tallyhouse.sources.delivery import Delivery
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)


def _warehouse_to_check(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, *marts: Table
) -> Warehouse:
    """Return the warehouse at ``warehouse_dir``, or build ``marts`` in a scratch one if unset."""
    warehouse = Warehouse(spark, warehouse_dir)
    if warehouse_dir is None:
        materialize_tables(Models.from_files(spark, data_dir), warehouse, marts)
    return warehouse


def raw_layer_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw payment primary key and failure lookup before any models are built."""
    return run_checks(RAW_CHECKS, Models.from_files(spark, data_dir).named)


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate primary keys in the source tables."""
    return source_audits.find_duplicate_keys(Delivery(spark, data_dir).read)


def orphan_reference_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List foreign key values in the source tables that have no parent row."""
    return source_audits.find_orphan_keys(Delivery(spark, data_dir).read)


def arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the arrival lag of each daily table to help size the reload window."""
    return source_audits.compute_arrival_lags(Delivery(spark, data_dir).read)


def daily_batch_check(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    first: date = date(2026, 9, 1),
    last: date = date(2026, 9, 30),
) -> DataFrame:
    """Report which daily batches in a date range exist in the lake, before they are loaded.

    If ``lake_dir`` is unset, first land those dates from the source files into a scratch lake.
    """
    lake = Lake(spark, lake_dir)
    if lake_dir is None:
        land_daily_tables(Delivery(spark, data_dir), lake, date_range(first, last))
    inventory = source_audits.build_batch_inventory(lake, first, last)
    if inventory.missing_folders:
        log.warning("missing batches: %s", ", ".join(inventory.missing_folders))
    return inventory.report


def refund_dispute_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find refunds and disputes that do not match an earlier successful payment."""
    models = Models.from_files(spark, data_dir)
    return payment_audits.find_inconsistent_refunds_and_disputes(
        models.stg_transactions,
        models.stg_refunds_with_minor_units,
        models.stg_disputes,
    )


def snapshot_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments whose attributes differ from the current merchant or payment method record."""
    models = Models.from_files(spark, data_dir)
    return payment_audits.measure_snapshot_drift(
        models.stg_transactions, models.stg_merchants, models.stg_payment_methods
    )


def transaction_quarantine(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Split payments into clean and quarantine tables and return their validation outcomes."""
    models = Models.from_files(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    violations = quarantine.find_rule_violations(
        models.stg_transactions, models.stg_customers, models.stg_merchants
    )
    quarantine.split_payments(warehouse, models.stg_transactions, violations)
    return quarantine.read_validation_outcomes(warehouse)


def merchant_mart_invariants(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Check the stored merchant mart's grain, rate bounds and arithmetic; persist violations."""
    warehouse = _warehouse_to_check(spark, data_dir, warehouse_dir, MERCHANT_HEALTH)
    return stored_marts.check_merchant_invariants(warehouse)


def mart_reconciliation(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Reconcile the stored marts against staged payments by day and currency."""
    marts = (MERCHANT_HEALTH, MONETIZATION, FAILURE_OPPORTUNITY)
    warehouse = _warehouse_to_check(spark, data_dir, warehouse_dir, *marts)
    payments = Models.from_files(spark, data_dir).stg_transactions
    reconciliation = stored_marts.reconcile_marts(warehouse, payments)
    if not reconciliation.is_balanced:
        log.warning(
            "%d pairs of day and currency do not balance",
            reconciliation.unbalanced_rows,
        )
    return reconciliation.report


def dashboard_source_check(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Verify that the five stored marts are readable and report row counts and date coverage."""
    return stored_marts.profile_marts(
        _warehouse_to_check(spark, data_dir, warehouse_dir, *MARTS)
    )
