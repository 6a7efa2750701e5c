"""The five dashboard marts. Each has a daily grain and counts staged rows without deduplication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import (
    MONEY_TYPE,
    count_percent,
    count_sum,
    money_percent,
    money_sum,
    ratio,
)
from tallyhouse.models.vocabulary import (
    CANCELED,
    PAYMENT_STATUSES,
    PROCESSING,
    REQUIRES_ACTION,
    SUCCEEDED,
    is_card_payment,
    failed,
    is_recoverable,
    is_succeeded,
)
from tallyhouse.operators.joins import lookup_join, union_by_name

ROLLING_DAYS = 30
REPEAT_FAILURE_THRESHOLD = 2

CARD_SEGMENT = ("merchant_country", "payment_method_type", "card_brand", "currency")

FAILURE_SEGMENT = (
    "merchant_country",
    "payment_method_type",
    "card_brand",
    "card_funding",
    "currency",
    "failure_code",
)

MERCHANT_GRAIN = ("metric_date", "merchant_id", "currency")
MERCHANT_ATTRIBUTES = (
    "merchant_name_token",
    "mcc",
    "merchant_category",
    "merchant_country",
    "merchant_tier",
    "risk_category",
    "settlement_currency",
    "account_status",
    "onboarding_date",
)


def _has_status(status: str) -> Column:
    return F.col("status") == status


def build_card_auth_rates(attempts: DataFrame) -> DataFrame:
    """Aggregate card authorization metrics by day, merchant country, brand and currency."""
    grain = ["transaction_date", *CARD_SEGMENT]
    totals = (
        attempts.where(is_card_payment())
        .groupBy(*grain)
        .agg(
            F.count("*").alias("eligible_transactions"),
            F.sum("is_successful").alias("successful_transactions"),
            F.sum("is_failed").alias("failed_transactions"),
            money_sum("amount").alias("total_payment_volume"),
            money_sum("amount", is_succeeded()).alias("successful_payment_volume"),
        )
    )
    auth_rate = count_percent("successful_transactions", "eligible_transactions")
    return totals.select(
        *grain,
        "eligible_transactions",
        "successful_transactions",
        "failed_transactions",
        auth_rate.alias("authorization_rate"),
        "total_payment_volume",
        "successful_payment_volume",
    )


def build_customer_payment_health(customer_days: DataFrame) -> DataFrame:
    """Compute rolling 30-day counts and warning flags per customer and day with a payment attempt.

    The input has one row per customer and day, so window partitions stay small even for hot keys.
    """
    rolling_window = (
        Window.partitionBy("customer_id")
        .orderBy("day_number")
        .rangeBetween(1 - ROLLING_DAYS, Window.currentRow)
    )
    rolling_counts = customer_days.withColumn(
        "day_number", F.unix_date("transaction_date")
    ).select(
        "customer_id",
        "transaction_date",
        F.col("daily_failure_count").alias("failure_count"),
        F.col("daily_success_count").alias("successful_payment_count"),
        *(
            F.sum(f"daily_{metric}_count")
            .over(rolling_window)
            .alias(f"rolling_30d_{metric}_count")
            for metric in ("attempt", "success", "failure")
        ),
    )
    return rolling_counts.withColumns(
        {
            "is_repeat_failure_customer": F.col("rolling_30d_failure_count")
            >= REPEAT_FAILURE_THRESHOLD,
            "no_recent_success_flag": F.col("rolling_30d_success_count") == 0,
        }
    )


def build_failure_opportunity(
    failures: DataFrame, share_within: Sequence[str] = ()
) -> DataFrame:
    """Aggregate failed and recoverable value by day, segment and code, with daily Pareto shares.

    By default the daily total sums all currencies without conversion; pass
    ``share_within=["currency"]`` for per-currency shares. Ties in value are broken by the segment
    keys, so the cumulative share is deterministic.
    """
    grain = [
        "transaction_date",
        *FAILURE_SEGMENT,
        "failure_category",
        "failure_recoverability",
    ]
    failed_count = F.count("*")
    failed_value = money_sum("amount")
    segments = failures.groupBy(*grain).agg(
        failed_count.alias("failed_transaction_count"),
        failed_value.alias("failed_payment_value"),
        F.when(is_recoverable(), failed_count)
        .otherwise(0)
        .alias("recoverable_transaction_count"),
        F.when(is_recoverable(), failed_value)
        .otherwise(0)
        .alias("recoverable_payment_value"),
    )
    day_window = Window.partitionBy("transaction_date", *share_within)
    running_window = day_window.orderBy(
        F.desc("failed_payment_value"), *FAILURE_SEGMENT
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_totals = segments.withColumns(
        {
            "day_value": F.sum("failed_payment_value")
            .over(day_window)
            .cast(MONEY_TYPE),
            "running_value": F.sum("failed_payment_value")
            .over(running_window)
            .cast(MONEY_TYPE),
        }
    )
    shares = {
        "recoverable_failure_pct": (
            "recoverable_payment_value",
            "failed_payment_value",
        ),
        "failed_value_share_of_day": ("failed_payment_value", "day_value"),
        "cumulative_failed_value_share_of_day": ("running_value", "day_value"),
    }
    return with_totals.select(
        *segments.columns,
        *(money_percent(*operands).alias(name) for name, operands in shares.items()),
    )


def build_merchant_health(
    payments: DataFrame, refunds: DataFrame, disputes: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Aggregate counts, value and auth, refund and dispute rates by merchant, day and currency.

    ``refunds`` and ``disputes`` have one row per payment. They are combined first, so payments
    are joined only once. Merchant attributes are joined after the aggregation.
    """
    refund_dispute_flags = (
        union_by_name([refunds, disputes])
        .groupBy("transaction_id")
        .agg(
            (F.max("refund_count") > 0).alias("is_refunded"),
            (F.max("has_dispute") == 1).alias("is_disputed"),
            (F.max("has_lost_dispute") == 1).alias("is_lost"),
        )
    )
    success_count = F.count_if(is_succeeded())
    failure_count = F.count_if(failed())
    successful_value = money_sum("amount", is_succeeded())
    failed_value = money_sum("amount", failed())
    measures = {
        "total_transactions": F.count("*"),
        "eligible_payment_attempts": success_count + failure_count,
        "successful_transactions": success_count,
        "failed_transactions": failure_count,
        "canceled_transactions": F.count_if(_has_status(CANCELED)),
        "requires_action_transactions": F.count_if(_has_status(REQUIRES_ACTION)),
        "processing_transactions": F.count_if(_has_status(PROCESSING)),
        "attempted_payment_value": (successful_value + failed_value).cast(MONEY_TYPE),
        "successful_payment_value": successful_value,
        "failed_payment_value": failed_value,
        "refunded_transactions": F.count_if(is_succeeded() & F.col("is_refunded")),
        "disputed_transactions": F.count_if(is_succeeded() & F.col("is_disputed")),
        "lost_dispute_transactions": F.count_if(is_succeeded() & F.col("is_lost")),
    }
    rates = {
        "merchant_authorization_rate_pct": (
            "successful_transactions",
            "eligible_payment_attempts",
        ),
        "merchant_refund_rate_pct": (
            "refunded_transactions",
            "successful_transactions",
        ),
        "merchant_dispute_rate_pct": (
            "disputed_transactions",
            "successful_transactions",
        ),
        "merchant_lost_dispute_rate_pct": (
            "lost_dispute_transactions",
            "successful_transactions",
        ),
    }
    daily_metrics = (
        lookup_join(payments, refund_dispute_flags, "transaction_id")
        .groupBy(
            F.col("transaction_date").alias("metric_date"), "merchant_id", "currency"
        )
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    return daily_metrics.join(merchants, "merchant_id", "left").select(
        "metric_date",
        "merchant_id",
        *MERCHANT_ATTRIBUTES,
        "currency",
        *measures,
        *(count_percent(*operands).alias(name) for name, operands in rates.items()),
    )


def build_monetization(payments: DataFrame, refunds: DataFrame) -> DataFrame:
    """Aggregate per-status counts and volumes, success rate and refund volume by day and currency.

    ``refunds`` has one row per payment and is attributed to that payment's day and currency.
    Pre-aggregating by status reduces the decimal sums updated per payment from seven to two.
    """
    status_totals = (
        lookup_join(payments, refunds, "transaction_id")
        .groupBy(F.col("transaction_date").alias("metric_date"), "currency", "status")
        .agg(
            F.count("*").alias("payments"),
            F.sum("amount").alias("volume"),
            F.sum("refunded_amount").alias("refunded"),
        )
    )
    success_count = count_sum("payments", is_succeeded())
    return status_totals.groupBy("metric_date", "currency").agg(
        F.sum("payments").alias("total_transactions"),
        success_count.alias("successful_transactions"),
        *(
            count_sum("payments", _has_status(status)).alias(f"{status}_transactions")
            for status in PAYMENT_STATUSES
            if status != SUCCEEDED
        ),
        ratio(success_count, F.sum("payments")).alias("transaction_success_rate"),
        money_sum("volume").alias("transaction_volume"),
        money_sum("volume", is_succeeded()).alias("successful_payment_volume"),
        money_sum("volume", failed()).alias("requires_payment_method_volume"),
        money_sum("volume", _has_status(REQUIRES_ACTION)).alias(
            "requires_action_volume"
        ),
        money_sum("volume", _has_status(CANCELED)).alias("canceled_payment_volume"),
        money_sum("volume", _has_status(PROCESSING)).alias("processing_payment_volume"),
        money_sum("refunded").alias("refund_volume"),
    )
