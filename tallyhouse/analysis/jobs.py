"""Job entry points that run analyses on a directory of source files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analysis import (
    aftermath,
    authorization,
    customers,
    merchants,
    network,
    recovery,
    root_causes,
    sketches,
)
from tallyhouse.analysis.merchant_history import (
    MERCHANT_HISTORY,
    join_merchant_version_as_of,
    build_validity_intervals,
)
from tallyhouse.functions.times import utc_midnight
from tallyhouse.models.lineage import Models
from tallyhouse.models.selection import Selection, make_filtered_mart_reader
from tallyhouse.models.tables import CARD_AUTH_RATES
from tallyhouse.sources.warehouse import Warehouse


def merchant_history(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the SCD Type 2 history of each merchant's tier, risk category, fee and status."""
    models = Models.from_files(spark, data_dir)
    history = build_validity_intervals(
        models.stg_merchants, models.stg_merchant_updates
    )
    return Warehouse(spark, warehouse_dir).publish(MERCHANT_HISTORY, history)


def merchant_class_as_of(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Enrich each payment with the merchant tier, risk category and fee as of transaction time."""
    history = merchant_history(spark, data_dir, warehouse_dir=warehouse_dir)
    return join_merchant_version_as_of(
        Models.from_files(spark, data_dir).stg_transactions, history
    )


def merchant_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue net of fees, refunds and lost disputes per merchant, month and currency."""
    models = Models.from_files(spark, data_dir)
    return merchants.compute_net_revenue(
        models.stg_transactions,
        models.stg_refunds,
        models.stg_disputes,
        models.stg_merchants,
    )


def merchant_deterioration(
    spark: SparkSession, data_dir: str, *, as_of: date = date(2026, 9, 30)
) -> DataFrame:
    """Compare each merchant's authorization rate over the last 30 days with its historical rate."""
    payments = (
        Selection(last=as_of)
        .models(Models.from_files(spark, data_dir))
        .stg_transactions
    )
    return merchants.compute_authorization_trends(payments, as_of)


def usable_payment_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the payment methods of every active customer."""
    models = Models.from_files(spark, data_dir)
    methods = customers.get_active_customer_methods(
        models.stg_payment_methods, models.stg_customers
    )
    return customers.collect_methods_by_customer(methods)


def customer_watchlist(
    spark: SparkSession, data_dir: str, *, as_of: date = date(2026, 9, 30)
) -> DataFrame:
    """List at-risk customers and their failure streaks as of a date."""
    models = Models.from_files(spark, data_dir)
    payments = Selection(last=as_of).models(models).stg_transactions
    return customers.build_watchlist(payments, models.stg_customers, as_of)


def refundable_payments(
    spark: SparkSession, data_dir: str, *, run_date: date = date(2026, 10, 1)
) -> DataFrame:
    """List past successful payments with the amount that can still be refunded."""
    models = Models.from_files(spark, data_dir)
    payments = Selection(last=run_date).models(models).stg_transactions
    return aftermath.get_refundable_payments(
        payments, models.stg_refunds_with_minor_units, run_date
    )


def double_charge_candidates(
    spark: SparkSession, data_dir: str, *, max_gap_seconds: int = 300
) -> DataFrame:
    """Find pairs of identical charges in quick succession and flag whether either was refunded."""
    models = Models.from_files(spark, data_dir)
    return aftermath.find_duplicate_charges(
        models.stg_transactions, models.stg_refunds, max_gap_seconds
    )


def dispute_outcomes(
    spark: SparkSession, data_dir: str, *, as_of: date = date(2026, 10, 1)
) -> DataFrame:
    """Summarize win rate, overdue cases and time to close by dispute reason and merchant tier.

    Overdue status is evaluated at the start of ``as_of`` (UTC).
    """
    models = Models.from_files(spark, data_dir)
    return aftermath.summarize_dispute_outcomes(
        models.stg_disputes,
        models.stg_transactions,
        models.stg_merchants,
        utc_midnight(as_of),
    )


def refund_dispute_cohorts(
    spark: SparkSession, data_dir: str, *, as_of: date = date(2026, 10, 1)
) -> DataFrame:
    """Compute cumulative refund and dispute rates for weekly payment cohorts over twelve weeks."""
    models = Models.from_files(spark, data_dir)
    return aftermath.compute_weekly_cohorts(
        models.stg_transactions, models.stg_refunds, models.stg_disputes, as_of
    )


def failure_recovery_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the failed payment value recovered through customer retries, per failure code."""
    models = Models.from_files(spark, data_dir)
    return recovery.summarize_recovery_by_code(
        models.int_transactions_failure, models.stg_transactions
    )


def auth_rate_anomalies(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Flag days when a card segment's authorization rate is far below its four-week baseline."""
    read_mart = make_filtered_mart_reader(spark, data_dir, warehouse_dir)
    return authorization.detect_card_segment_anomalies(read_mart(CARD_AUTH_RATES))


def auth_drop_root_causes(
    spark: SparkSession, data_dir: str, *, day: date | None = None, max_causes: int = 3
) -> DataFrame:
    """Attribute authorization rate drops to merchants, countries, brands and payment methods.

    If ``day`` is omitted, analyze every day significantly below its four-week baseline.
    """
    models = Models.from_files(spark, data_dir)
    return root_causes.explain_rate_drops(
        models.stg_transactions,
        models.stg_merchants,
        [day] if day else None,
        max_causes,
    )


def card_testing_bursts(
    spark: SparkSession, data_dir: str, *, gap_minutes: int = 5, min_failures: int = 5
) -> DataFrame:
    """Detect bursts of mostly failed attempts, which distort merchants' authorization rates."""
    payments = Models.from_files(spark, data_dir).stg_transactions
    return authorization.detect_failure_bursts(payments, gap_minutes, min_failures)


def risk_score_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well the source's risk score predicts failures and disputes."""
    models = Models.from_files(spark, data_dir)
    return authorization.evaluate_risk_scores(
        models.stg_transactions, models.stg_disputes
    )


def linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by a shared identity or card and count each group's failed payments."""
    models = Models.from_files(spark, data_dir)
    return network.find_linked_groups(
        models.stg_customers, models.stg_payment_methods, models.stg_transactions
    )


def dispute_exposure_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers and merchants by graph proximity to customers with lost disputes."""
    models = Models.from_files(spark, data_dir)
    return network.compute_dispute_exposure(
        models.stg_transactions, models.stg_disputes
    )


def approx_active_customers(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish daily sketches per country and estimate each period's active customers from them."""
    daily_sketches = sketches.build_daily_customer_sketches(
        Models.from_files(spark, data_dir).stg_transactions
    )
    published = Warehouse(spark, warehouse_dir).publish(
        sketches.CUSTOMER_SKETCHES, daily_sketches
    )
    return sketches.estimate_active_customers(published)


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail processing times by method, country and cross-border flag."""
    return sketches.estimate_latency_percentiles(
        Models.from_files(spark, data_dir).stg_transactions
    )
