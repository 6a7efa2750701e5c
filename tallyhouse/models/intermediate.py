"""Intermediate models: business logic shared by several marts. Input rows are not deduplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.models.vocabulary import (
    LOST,
    PROCESSING,
    failed,
    is_resolved,
    is_succeeded,
)
from tallyhouse.operators.joins import lookup_join


def build_authorization_attempts(payments: DataFrame) -> DataFrame:
    """Return payments that are no longer processing, with outcome flags and a risk bucket.

    This model flags every unsuccessful attempt as failed, including canceled ones. Payments
    without a usable risk score fall into the highest bucket.
    """
    score = F.col("risk_score")
    risk_bucket = (
        F.when(score < 0.2, "low")
        .when(score < 0.5, "medium")
        .when(score < 0.8, "high")
        .otherwise("very_high")
    )
    return payments.where(F.col("status") != PROCESSING).select(
        "transaction_id",
        "customer_id",
        "merchant_id",
        "payment_method_id",
        "transaction_date",
        "transaction_created_at",
        "amount",
        "currency",
        "payment_method_type",
        "card_brand",
        "card_funding",
        "cardholder_present",
        "authorization_method",
        "mcc",
        "merchant_country",
        "issuer_country",
        "is_cross_border",
        "capture_method",
        "status",
        "failure_code",
        "risk_score",
        risk_bucket.alias("risk_bucket"),
        "processing_time_ms",
        is_succeeded().cast("int").alias("is_successful"),
        (~is_succeeded()).cast("int").alias("is_failed"),
    )


def classify_failures(payments: DataFrame, failure_reasons: DataFrame) -> DataFrame:
    """Enrich failed payments with a failure category, recoverability and recovery action.

    These columns are null for unmapped failure codes.
    """
    return lookup_join(
        payments.where(failed()), failure_reasons, "failure_code"
    ).select(
        "transaction_id",
        "merchant_id",
        "customer_id",
        "transaction_date",
        "transaction_created_at",
        "amount",
        "currency",
        "merchant_country",
        "issuer_country",
        "is_cross_border",
        "payment_method_type",
        "card_brand",
        "card_funding",
        "failure_code",
        "failure_category",
        "failure_recoverability",
        "recovery_action",
    )


def aggregate_customer_days(payments: DataFrame) -> DataFrame:
    """Count resolved attempts, successes and failures per customer and day."""
    return (
        payments.where(is_resolved())
        .groupBy("customer_id", "transaction_date")
        .agg(
            F.count("*").alias("daily_attempt_count"),
            F.count_if(is_succeeded()).alias("daily_success_count"),
            F.count_if(failed()).alias("daily_failure_count"),
        )
    )


def aggregate_refunds_per_payment(refunds: DataFrame) -> DataFrame:
    """Aggregate refunds of all statuses to one row per payment to avoid join fan-out."""
    return refunds.groupBy("transaction_id").agg(
        F.count("*").alias("refund_count"),
        F.sum("refund_amount").alias("refunded_amount"),
    )


def aggregate_disputes_per_payment(disputes: DataFrame) -> DataFrame:
    """Aggregate disputes to one row per payment with counts, timestamps and a lost-dispute flag."""
    lost_count = F.count_if(F.col("dispute_status") == LOST)
    return disputes.groupBy("transaction_id").agg(
        F.lit(1).alias("has_dispute"),
        F.count("*").alias("dispute_count"),
        F.min("dispute_created_at").alias("first_dispute_at"),
        F.max("dispute_created_at").alias("latest_dispute_at"),
        lost_count.alias("lost_dispute_count"),
        (lost_count > 0).cast("int").alias("has_lost_dispute"),
    )
