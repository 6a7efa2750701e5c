"""Incremental refreshes of individual marts, with a report of what changed.

Each function takes ``models`` over the full dataset and a warehouse whose marts were built from
rows recorded before ``cutoff``. It returns every row of the refreshed mart with a ``change_type``
of ``new``, ``changed`` or ``same``.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.models.lineage import Models
from tallyhouse.models.marts import MERCHANT_GRAIN
from tallyhouse.models.tables import (
    CARD_AUTH_RATES,
    CUSTOMER_HEALTH,
    FAILURE_OPPORTUNITY,
    MERCHANT_HEALTH,
    MONETIZATION,
)
from tallyhouse.models.vocabulary import is_resolved
from tallyhouse.operators.joins import null_safe_left_join
from tallyhouse.plans.refresh import StaleDays, find_stale_days, refresh_marts
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Table, Warehouse


def refresh_merchant_health(
    models: Models, warehouse: Warehouse, cutoff: datetime
) -> DataFrame:
    """Recompute partitions with new payments or payments referenced by new refunds and disputes."""
    increment = models.recorded_since(cutoff)
    stale_days = find_stale_days(
        models.stg_transactions,
        increment.stg_transactions,
        increment.stg_refunds,
        increment.stg_disputes,
    )
    return _refresh_and_compare(
        models, warehouse, [MERCHANT_HEALTH], stale_days, MERCHANT_GRAIN
    ).select(
        *MERCHANT_GRAIN,
        "total_transactions",
        "successful_transactions",
        "failed_transactions",
        "refunded_transactions",
        "disputed_transactions",
        "lost_dispute_transactions",
        "successful_payment_value",
        "merchant_authorization_rate_pct",
        "change_type",
    )


def refresh_daily_marts(
    models: Models, warehouse: Warehouse, cutoff: datetime
) -> DataFrame:
    """Refresh the monetization, card and failure marts, and report changes to monetization."""
    increment = models.recorded_since(cutoff)
    stale_days = find_stale_days(
        models.stg_transactions, increment.stg_transactions, increment.stg_refunds
    )
    marts = [MONETIZATION, CARD_AUTH_RATES, FAILURE_OPPORTUNITY]
    grain = ["metric_date", "currency"]
    return _refresh_and_compare(models, warehouse, marts, stale_days, grain).select(
        *grain,
        "total_transactions",
        "successful_transactions",
        "successful_payment_volume",
        "refund_volume",
        F.col("before.refund_volume").alias("previous_refund_volume"),
        "change_type",
    )


def refresh_customer_health(
    models: Models, warehouse: Warehouse, cutoff: datetime
) -> DataFrame:
    """Recompute partitions with new resolved payments, plus the 29 days following each."""
    increment = models.recorded_since(cutoff)
    stale_days = find_stale_days(
        models.stg_transactions, increment.stg_transactions.where(is_resolved())
    )
    grain = ["customer_id", "transaction_date"]
    return _refresh_and_compare(
        models, warehouse, [CUSTOMER_HEALTH], stale_days, grain
    ).drop("before")


def _refresh_and_compare(
    models: Models,
    warehouse: Warehouse,
    marts: Sequence[Table],
    stale_days: StaleDays,
    grain: Sequence[str],
) -> DataFrame:
    """Refresh ``marts`` and return the first with ``change_type`` and prior values in ``before``.

    Only the rewritten partitions are snapshotted and joined for the comparison.
    """
    mart = marts[0]
    days = stale_days.of(mart)
    warehouse.finish_rewrite(mart)
    snapshot_df = materialize(warehouse.read(mart, days))
    refresh_marts(models, warehouse, marts, stale_days)

    refreshed_df = warehouse.read(mart)
    values = F.struct(*(name for name in refreshed_df.columns if name not in grain))
    was_rewritten = F.col(mart.day_column).isin(days)
    snapshot_df = snapshot_df.select(*grain, values.alias("before"))
    rewritten_df = null_safe_left_join(
        refreshed_df.where(was_rewritten), snapshot_df, grain
    )
    unchanged_df = refreshed_df.where(~was_rewritten).withColumn("before", values)
    before = F.col("before")
    change_type = (
        F.when(before.isNull(), "new")
        .when(before == values, "same")
        .otherwise("changed")
    )
    return rewritten_df.unionByName(unchanged_df).withColumn("change_type", change_type)
