"""Data-quality check suites for each warehouse layer."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.models.marts import MERCHANT_GRAIN
from tallyhouse.models.vocabulary import (
    DISPUTE_STATUSES,
    FAILURE_CATEGORIES,
    PAYMENT_STATUSES,
    RECOVERABILITIES,
)
from tallyhouse.quality.checks import (
    RowCheck,
    UniqueCheck,
    accepted_values,
    between,
    foreign_key,
    has_length,
    not_null,
    primary_key,
)

LOOKUP_CHECKS = (
    *primary_key("failure_reasons", "failure_code"),
    *not_null(
        "failure_reasons",
        "failure_category",
        "failure_recoverability",
        "recovery_action",
    ),
    accepted_values("failure_reasons", "failure_category", FAILURE_CATEGORIES),
    accepted_values("failure_reasons", "failure_recoverability", RECOVERABILITIES),
)

RAW_CHECKS = (*primary_key("raw_transactions", "transaction_id"), *LOOKUP_CHECKS)

STAGING_CHECKS = (
    *primary_key("stg_transactions", "transaction_id"),
    *not_null(
        "stg_transactions", "merchant_id", "transaction_created_at", "transaction_date"
    ),
    *not_null("stg_transactions", "amount", "currency", "status"),
    accepted_values("stg_transactions", "status", PAYMENT_STATUSES),
    between("stg_transactions", "amount_minor", 0),
    between("stg_transactions", "processing_time_ms", 0),
    between("stg_transactions", "risk_score", 0, 1),
    has_length("stg_transactions", "currency", 3),
    *primary_key("stg_refunds", "refund_id"),
    *not_null("stg_refunds", "transaction_id", "refund_created_at"),
    *not_null("stg_refunds", "refund_amount", "currency", "refund_status"),
    between("stg_refunds", "refund_amount", 0),
    foreign_key("stg_refunds", "transaction_id", "stg_transactions"),
    *primary_key("stg_disputes", "dispute_id"),
    *not_null(
        "stg_disputes",
        "transaction_id",
        "dispute_created_at",
        "currency",
        "dispute_status",
    ),
    accepted_values("stg_disputes", "dispute_status", DISPUTE_STATUSES),
    foreign_key("stg_disputes", "transaction_id", "stg_transactions"),
    *primary_key("stg_merchants", "merchant_id"),
    *not_null("stg_merchants", "account_status"),
)

INTERMEDIATE_CHECKS = (
    *primary_key("int_transaction_refunds", "transaction_id"),
    *primary_key("int_transaction_disputes", "transaction_id"),
    *not_null("int_transaction_disputes", "dispute_count"),
    foreign_key("int_transaction_disputes", "transaction_id", "stg_transactions"),
    *primary_key("int_transactions_failure", "transaction_id"),
    *not_null(
        "int_transactions_failure",
        "failure_code",
        "failure_category",
        "failure_recoverability",
        "amount",
        "currency",
    ),
    *not_null(
        "int_transactions_customer_daily",
        "customer_id",
        "transaction_date",
        "daily_attempt_count",
        "daily_success_count",
        "daily_failure_count",
    ),
)

MART_COLUMN_CHECKS = (
    *not_null(
        "mart_card_auth_rates_daily",
        "transaction_date",
        "merchant_country",
        "payment_method_type",
        "card_brand",
        "currency",
    ),
    *not_null("mart_customer_payment_health", "customer_id", "transaction_date"),
    *not_null(
        "mart_payment_failure_opportunity",
        "transaction_date",
        "merchant_country",
        "payment_method_type",
        "currency",
        "failure_code",
        "failure_category",
        "failure_recoverability",
    ),
    *not_null("mart_merchant_health", "metric_date", "merchant_id", "currency"),
    *not_null("mart_payment_monetization_daily", "metric_date", "currency"),
    *primary_key("dim_customer", "customer_id"),
    *primary_key("dim_merchant", "merchant_id"),
    *primary_key("dim_date", "calendar_date"),
    *primary_key("fact_transactions", "transaction_id"),
    *not_null("fact_transactions", "customer_id", "merchant_id", "transaction_date"),
    foreign_key("fact_transactions", "customer_id", "dim_customer"),
    foreign_key("fact_transactions", "merchant_id", "dim_merchant"),
    foreign_key("fact_transactions", "transaction_date", "dim_date", "calendar_date"),
)


def _any_rate_out_of_bounds() -> Column:
    rates = ("authorization", "refund", "dispute", "lost_dispute")
    return reduce(
        operator.or_, (~F.col(f"merchant_{r}_rate_pct").between(0, 100) for r in rates)
    )


def _has_inconsistent_metrics() -> Column:
    successful = F.col("successful_transactions")
    disputed = F.col("disputed_transactions")
    value_columns = (
        "attempted_payment_value",
        "successful_payment_value",
        "failed_payment_value",
    )
    return (
        (
            F.col("eligible_payment_attempts")
            != successful + F.col("failed_transactions")
        )
        | (F.greatest("refunded_transactions", disputed) > successful)
        | (F.col("lost_dispute_transactions") > disputed)
        | (F.least(*value_columns) < 0)
    )


# Placeholder column name used to report checks that apply to an entire row.
WHOLE_ROW = "*"

MERCHANT_MART_INVARIANTS = (
    UniqueCheck("mart_merchant_health", WHOLE_ROW, "unique_grain", MERCHANT_GRAIN),
    RowCheck("mart_merchant_health", WHOLE_ROW, "rate_bounds", _any_rate_out_of_bounds),
    RowCheck(
        "mart_merchant_health", WHOLE_ROW, "reconciliation", _has_inconsistent_metrics
    ),
)

MART_CHECKS = (*MART_COLUMN_CHECKS, *MERCHANT_MART_INVARIANTS)
