"""Incrementally refresh the mart partitions affected by new rows.

Affected partitions are recomputed rather than adjusted by deltas, so a refresh is idempotent and
safe to restart after an interruption.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import expand_dates
from tallyhouse.models.lineage import Models
from tallyhouse.models.marts import ROLLING_DAYS, build_customer_payment_health
from tallyhouse.models.tables import CUSTOMER_HEALTH, MERCHANT_HEALTH, MONETIZATION
from tallyhouse.operators.joins import bloom_semi_join, union_by_name
from tallyhouse.session import run_concurrently
from tallyhouse.sources.warehouse import Table, Warehouse

# Above this fraction of a mart's partitions, filtering refunds and disputes costs more than
# aggregating all of them, because it requires extra scans of the much larger payments table.
_FEW_DAYS_RATIO = 0.25


@dataclass(frozen=True)
class StaleDays:
    """Payment dates affected by changes to payments, their refunds or their disputes."""

    payments: frozenset[date] = frozenset()
    refunds: frozenset[date] = frozenset()
    disputes: frozenset[date] = frozenset()

    def __or__(self, other: "StaleDays") -> "StaleDays":
        return StaleDays(
            self.payments | other.payments,
            self.refunds | other.refunds,
            self.disputes | other.disputes,
        )

    def of(self, mart: Table) -> list[date]:
        """Return the partition dates to rewrite for a mart or the fact table."""
        if mart is MERCHANT_HEALTH:
            return sorted(self.payments | self.refunds | self.disputes)
        if mart is MONETIZATION:
            return sorted(self.payments | self.refunds)
        if mart is CUSTOMER_HEALTH:
            return expand_dates(self.payments, after=ROLLING_DAYS - 1)
        return sorted(self.payments)


def find_stale_days(
    payments_df: DataFrame,
    new_payments_df: DataFrame | None = None,
    new_refunds_df: DataFrame | None = None,
    new_disputes_df: DataFrame | None = None,
) -> StaleDays:
    """Return the dates affected by new rows. A refund or dispute affects its payment's date.

    ``payments_df`` and ``new_payments_df`` must be staged; the others only need ``transaction_id``.
    """
    affected_date_dfs = []
    if new_payments_df is not None:
        affected_date_dfs.append(
            new_payments_df.select("transaction_date", F.lit("payments").alias("kind"))
        )
    key_dfs = [
        df.select("transaction_id", F.lit(kind).alias("kind"))
        for kind, df in (("refunds", new_refunds_df), ("disputes", new_disputes_df))
        if df is not None
    ]
    if key_dfs:
        kinds_df = (
            union_by_name(key_dfs)
            .groupBy("transaction_id")
            .agg(F.collect_set("kind").alias("kinds"))
        )
        referenced_df = bloom_semi_join(
            payments_df, union_by_name(key_dfs), "transaction_id"
        )
        matched_df = referenced_df.select(
            "transaction_id", "transaction_date"
        ).distinct()
        matched_df = matched_df.join(kinds_df, "transaction_id")
        affected_date_dfs.append(
            matched_df.select("transaction_date", F.explode("kinds").alias("kind"))
        )
    days_df = (
        union_by_name(affected_date_dfs)
        .groupBy("kind")
        .agg(F.collect_set("transaction_date"))
    )
    return StaleDays(**{kind: frozenset(dates) for kind, dates in days_df.collect()})


def refresh_marts(
    models: Models, warehouse: Warehouse, marts: Iterable[Table], stale_days: StaleDays
) -> None:
    """Refresh mart-layer tables from ``models``, which must include the new rows.

    Only payments on stale dates are read. If few dates are stale, only those payments' refunds and
    disputes are aggregated. Missing tables are built in full. Existing dimension tables are
    skipped, since daily rows do not affect them.
    """
    run_concurrently(
        warehouse.spark,
        lambda mart: _refresh_mart(models, warehouse, mart, stale_days),
        marts,
    )


def _refresh_mart(
    models: Models, warehouse: Warehouse, mart: Table, stale_days: StaleDays
) -> None:
    days = stale_days.of(mart)
    if not warehouse.exists(mart):
        warehouse.replace(mart, models.named(mart.name))
    elif mart is CUSTOMER_HEALTH:
        _refresh_customer_health(models, warehouse, sorted(stale_days.payments), days)
    elif mart.day_column and days:
        is_small_refresh = len(days) <= _FEW_DAYS_RATIO * len(warehouse.days(mart))
        refreshed_df = models.for_payments(days, own_aftermath=is_small_refresh).named(
            mart.name
        )
        warehouse.replace_days(mart, refreshed_df, days)


def _refresh_customer_health(
    models: Models,
    warehouse: Warehouse,
    changed_days: list[date],
    refresh_days: list[date],
) -> None:
    """Recompute the changed days, reusing the mart's counts for the rest of each 30-day window."""
    warehouse.finish_rewrite(CUSTOMER_HEALTH)
    unchanged_days = set(
        expand_dates(refresh_days, before=ROLLING_DAYS - 1)
    ).difference(changed_days)
    successes = F.col("successful_payment_count")
    failures = F.col("failure_count")
    stored_df = warehouse.read(CUSTOMER_HEALTH, unchanged_days).select(
        "customer_id",
        "transaction_date",
        (successes + failures).alias("daily_attempt_count"),
        successes.alias("daily_success_count"),
        failures.alias("daily_failure_count"),
    )
    recomputed_df = models.for_payments(changed_days).int_transactions_customer_daily
    health_df = build_customer_payment_health(stored_df.unionByName(recomputed_df))
    refreshed_df = health_df.where(F.col("transaction_date").isin(refresh_days))
    warehouse.rewrite_days(CUSTOMER_HEALTH, refreshed_df, refresh_days)
