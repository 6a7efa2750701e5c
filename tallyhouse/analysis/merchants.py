"""Merchant net revenue and authorization rate trends."""

from datetime import date, timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import MONEY_TYPE, money_sum, ratio, multiply_by_rate
from tallyhouse.functions.text import normalize_lower
from tallyhouse.functions.times import month_label
from tallyhouse.models.marts import ROLLING_DAYS
from tallyhouse.models.vocabulary import LOST, SUCCEEDED, is_resolved, is_succeeded
from tallyhouse.operators.ranking import deduplicate_by_key


def compute_net_revenue(
    payments: DataFrame, refunds: DataFrame, disputes: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Compute monthly merchant revenue net of fees, successful refunds and lost disputes.

    All amounts are attributed to the payment's month and currency, and duplicate rows are counted
    once. A payment with any lost dispute is deducted once, in full. A null fee is treated as 0.
    """
    successful_payments = payments.where(is_succeeded()).select(
        "transaction_id", "merchant_id", "transaction_date", "currency", "amount"
    )
    refund_totals = (
        refunds.where(normalize_lower("refund_status") == SUCCEEDED)
        .select("refund_id", "transaction_id", "refund_amount")
        .distinct()
        .groupBy("transaction_id")
        .agg(F.sum("refund_amount").alias("refunded"))
    )
    lost_dispute_flags = disputes.groupBy("transaction_id").agg(
        F.bool_or(normalize_lower("dispute_status") == LOST).alias("is_lost")
    )
    monthly_totals = (
        deduplicate_by_key(successful_payments, "transaction_id")
        .join(refund_totals, "transaction_id", "left")
        .join(lost_dispute_flags, "transaction_id", "left")
        .groupBy(
            "merchant_id",
            F.trunc("transaction_date", "month").alias("month"),
            "currency",
        )
        .agg(
            F.count("*").alias("payments"),
            money_sum("amount").alias("gross_value"),
            money_sum("refunded").alias("refund_value"),
            money_sum("amount", F.col("is_lost")).alias("lost_dispute_value"),
        )
    )
    gross = F.col("gross_value")
    fee = multiply_by_rate(gross, F.coalesce("processing_fee_pct", F.lit(0)))
    net = gross - fee - F.col("refund_value") - F.col("lost_dispute_value")
    return monthly_totals.join(merchants, "merchant_id", "left").select(
        "merchant_id",
        month_label("month").alias("period"),
        "currency",
        "payments",
        gross,
        fee.alias("fee_value"),
        "refund_value",
        "lost_dispute_value",
        net.cast(MONEY_TYPE).alias("net_value"),
    )


def compute_authorization_trends(
    payments: DataFrame,
    as_of: date,
    min_attempts: int = 10,
    min_change: Fraction = Fraction(1, 10),
) -> DataFrame:
    """Compare each merchant's authorization rate in the 30 days to ``as_of`` with all prior days.

    ``trend`` is ``deteriorating`` or ``improving`` when the rate moved by at least ``min_change``,
    ``too_few`` when a period has fewer than ``min_attempts`` attempts, and otherwise ``stable``.
    """
    payment_date = F.col("transaction_date")
    is_recent = payment_date > as_of - timedelta(ROLLING_DAYS)
    counts = (
        payments.where(is_resolved() & (payment_date <= as_of))
        .groupBy("merchant_id")
        .agg(
            F.count_if(is_recent).alias("recent_attempts"),
            F.count_if(~is_recent).alias("earlier_attempts"),
            F.count_if(is_recent & is_succeeded()).alias("recent_successes"),
            F.count_if(~is_recent & is_succeeded()).alias("earlier_successes"),
        )
    )

    def multiply_exact(left_col: str, right_col: str) -> Column:
        return F.col(left_col).cast("decimal(15,0)") * F.col(right_col).cast(
            "decimal(15,0)"
        )

    # Cross-multiply to avoid floating-point error: as doubles, 0.9 - 0.8 is less than 0.1.
    scaled_change = multiply_exact(
        "recent_successes", "earlier_attempts"
    ) - multiply_exact("earlier_successes", "recent_attempts")
    scaled_threshold = (
        multiply_exact("recent_attempts", "earlier_attempts") * min_change.numerator
    )
    trend = (
        F.when(F.least("recent_attempts", "earlier_attempts") < min_attempts, "too_few")
        .when(
            F.abs(scaled_change) * min_change.denominator < scaled_threshold, "stable"
        )
        .when(scaled_change < 0, "deteriorating")
        .otherwise("improving")
    )
    return counts.select(
        "merchant_id",
        "recent_attempts",
        "earlier_attempts",
        ratio("recent_successes", "recent_attempts").alias("recent_rate"),
        ratio("earlier_successes", "earlier_attempts").alias("earlier_rate"),
        trend.alias("trend"),
    )
