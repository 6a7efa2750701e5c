"""Operational customer lists."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.models.marts import REPEAT_FAILURE_THRESHOLD, ROLLING_DAYS
from tallyhouse.models.vocabulary import (
    is_active_account,
    failed,
    is_resolved,
    is_succeeded,
)
from tallyhouse.operators.joins import lookup_join


def get_active_customer_methods(methods: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one row per payment method of an active customer, regardless of method status."""
    active_customers = customers.where(is_active_account()).select("customer_id")
    return lookup_join(methods, active_customers, "customer_id", "left_semi")


def collect_methods_by_customer(methods: DataFrame) -> DataFrame:
    """Return one row per customer with a sorted array of their payment method ids.

    Each array must fit in a single row. If it could be too large, keep one row per method instead.
    """
    return methods.groupBy("customer_id").agg(
        F.sort_array(F.collect_list("payment_method_id")).alias("payment_method_ids"),
        F.count("*").alias("method_count"),
    )


def build_watchlist(
    payments: DataFrame, customers: DataFrame, as_of: date
) -> DataFrame:
    """List customers with repeated failures, or only failures, in the 30 days ending on ``as_of``.

    Unlike the customer mart, this includes customers with no payment on that date.
    ``failure_streak`` counts failures since the customer's last success.
    """
    payment_date = F.col("transaction_date")
    created_at = F.col("transaction_created_at")
    attempts = payments.where(is_resolved() & (payment_date <= as_of))
    is_recent = payment_date > as_of - timedelta(ROLLING_DAYS)
    failures = F.count_if(is_recent & failed())
    successes = F.count_if(is_recent & is_succeeded())
    flagged_customers = (
        attempts.groupBy("customer_id")
        .agg(
            failures.alias("failures_30d"),
            successes.alias("successes_30d"),
            (failures >= REPEAT_FAILURE_THRESHOLD).alias("is_repeat_failure"),
            ((failures > 0) & (successes == 0)).alias("no_recent_success"),
            F.max(F.when(is_succeeded(), created_at)).alias("last_success_at"),
        )
        .where(F.col("is_repeat_failure") | F.col("no_recent_success"))
    )
    is_after_last_success = F.isnull("last_success_at") | (
        created_at > F.col("last_success_at")
    )
    streaks = (
        lookup_join(attempts.where(failed()), flagged_customers, "customer_id", "inner")
        .groupBy(*flagged_customers.columns)
        .agg(F.count_if(is_after_last_success).alias("failure_streak"))
    )
    return streaks.join(customers, "customer_id", "left").select(
        "customer_id", "customer_segment", "account_status", *streaks.columns[1:]
    )
