"""Upsert the latest version of each payment into a date-partitioned table.

The highest ``data_version`` takes precedence, with nulls ranked lowest. Ties favor the original row
over an update. Merges are therefore idempotent and independent of arrival order. If the daily
totals table exists, every merge also refreshes it.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import money_sum
from tallyhouse.operators.joins import bloom_semi_join
from tallyhouse.operators.ranking import max_row_per_key
from tallyhouse.sources.layout import whole_days
from tallyhouse.sources.warehouse import Table, Warehouse, collect_distinct_dates

CURRENT_PAYMENTS = Table(
    "current_transactions",
    "The newest version of each payment, staged.",
    day_column="transaction_date",
    column_descriptions={"is_original": "The row is the payment as first delivered."},
)

DAILY_TOTALS = Table(
    "daily_payment_totals",
    "Number and sum of payments in their newest version, per day, currency and status.",
    day_column="transaction_date",
    layout=whole_days,
)

_PRECEDENCE = ("data_version", "is_original")
_PENDING_TOTALS_KEY = "uncounted_days"


def as_versions(payments: DataFrame, original: bool) -> DataFrame:
    """Flag staged payments as original records or updates."""
    return payments.withColumn("is_original", F.lit(original))


def get_latest_versions(versions_df: DataFrame) -> DataFrame:
    """Deduplicate payments, keeping the highest-precedence row per ``transaction_id``."""
    return max_row_per_key(versions_df, ["transaction_id"], _PRECEDENCE)


def find_changes(warehouse: Warehouse, latest_df: DataFrame) -> DataFrame:
    """Return the rows from ``get_latest_versions`` that are new or supersede the stored row.

    ``stored_date`` is the partition of the row to replace, or null for a new payment. A correction
    can move a payment to any date, so IDs and versions are looked up across all partitions.
    """
    warehouse.finish_rewrite(CURRENT_PAYMENTS)
    stored_df = bloom_semi_join(
        warehouse.read(CURRENT_PAYMENTS), latest_df, "transaction_id"
    ).select(
        "transaction_id",
        F.col("transaction_date").alias("stored_date"),
        F.struct(*_PRECEDENCE).alias("stored_rank"),
    )
    should_upsert = F.isnull("stored_rank") | (
        F.struct(*_PRECEDENCE) > F.col("stored_rank")
    )
    return (
        latest_df.join(stored_df, "transaction_id", "left")
        .where(should_upsert)
        .drop("stored_rank")
    )


def apply_changes(warehouse: Warehouse, changes_df: DataFrame) -> None:
    """Upsert changes and refresh totals, removing moved payments from their old partitions.

    A restart after the merge finds no changes, so the affected dates are checkpointed first and
    remain pending until the totals are refreshed.
    """
    days = collect_distinct_dates(changes_df, "transaction_date", "stored_date")
    pending_days = {*warehouse.note(_PENDING_TOTALS_KEY, []), *map(str, days)}
    warehouse.save_note(_PENDING_TOTALS_KEY, sorted(pending_days))
    unchanged_df = warehouse.read(CURRENT_PAYMENTS, days).join(
        changes_df, "transaction_id", "left_anti"
    )
    warehouse.rewrite_days(
        CURRENT_PAYMENTS, unchanged_df.unionByName(changes_df.drop("stored_date")), days
    )
    if warehouse.exists(DAILY_TOTALS):
        update_totals(warehouse)


def update_totals(warehouse: Warehouse) -> None:
    """Recompute totals for dates changed by merges, or all dates if the table does not exist."""
    warehouse.finish_rewrite(CURRENT_PAYMENTS)
    days = [date.fromisoformat(day) for day in warehouse.note(_PENDING_TOTALS_KEY, [])]
    if not warehouse.exists(DAILY_TOTALS):
        warehouse.replace(
            DAILY_TOTALS, _aggregate_daily_totals(warehouse.read(CURRENT_PAYMENTS))
        )
    elif days:
        warehouse.replace_days(
            DAILY_TOTALS,
            _aggregate_daily_totals(warehouse.read(CURRENT_PAYMENTS, days)),
            days,
        )
    warehouse.save_note(_PENDING_TOTALS_KEY, [])


def _aggregate_daily_totals(payments: DataFrame) -> DataFrame:
    return payments.groupBy("transaction_date", "currency", "status").agg(
        F.count("*").alias("payments"), money_sum("amount").alias("total_amount")
    )


def with_merge_actions(payments: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Add a ``merge_action`` column (``inserted``, ``updated`` or ``kept``) to merged payments."""
    action = F.when(F.isnull("stored_date"), "inserted").otherwise("updated")
    actions_df = changes_df.select("transaction_id", action.alias("merge_action"))
    return payments.join(actions_df, "transaction_id", "left").fillna(
        "kept", ["merge_action"]
    )
