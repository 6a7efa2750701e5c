"""Metrics for the executive overview page."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import MONEY_TYPE, money_sum, ratio, multiply_by_rate
from tallyhouse.functions.times import month_label
from tallyhouse.models.vocabulary import PAYMENT_STATUSES, SUCCEEDED, is_succeeded
from tallyhouse.operators.ranking import max_row_per_key

MAX_RATE_AGE_DAYS = 7


def compute_headline_metrics(monetization: DataFrame) -> DataFrame:
    """Compute attempts, success rate, and successful and refunded volume per currency and period.

    ``period`` is either a month or ``all`` for the overall total.
    """
    periods = F.explode(F.array(month_label("metric_date"), F.lit("all")))
    attempts = F.sum("total_transactions")
    successes = F.sum("successful_transactions")
    return (
        monetization.withColumn("period", periods)
        .groupBy("currency", "period")
        .agg(
            attempts.alias("total_attempts"),
            successes.alias("successful_transactions"),
            ratio(successes, attempts).alias("success_rate"),
            money_sum("successful_payment_volume").alias("successful_payment_volume"),
            money_sum("refund_volume").alias("refund_volume"),
        )
    )


def compute_status_breakdown(monetization: DataFrame) -> DataFrame:
    """Return daily counts and shares by status in long format, with unknown statuses as ``other``."""
    counts = {status: F.sum(f"{status}_transactions") for status in PAYMENT_STATUSES}
    counts[SUCCEEDED] = F.sum("successful_transactions")
    total = F.sum("total_transactions")
    counts["other"] = total - sum(counts.values())
    return (
        monetization.groupBy("metric_date")
        .agg(
            total.alias("total"),
            *(count.alias(status) for status, count in counts.items()),
        )
        .unpivot(["metric_date", "total"], list(counts), "status", "transaction_count")
        .withColumn("share", ratio("transaction_count", "total"))
        .drop("total")
    )


def compute_volume_profile(payments: DataFrame) -> DataFrame:
    """Compute average daily attempts and the authorization rate, per merchant and overall.

    The overall row has a null ``merchant_id``. The average covers every day from the first payment
    to the last, including days without payments.
    """
    count = F.count("*")
    first_date = F.min("transaction_date")
    last_date = F.max("transaction_date")
    span_days = (F.datediff(last_date, first_date) + 1).cast("bigint")
    return payments.rollup("merchant_id").agg(
        count.alias("transaction_count"),
        first_date.alias("first_date"),
        last_date.alias("last_date"),
        span_days.alias("span_days"),
        ratio(count, span_days).alias("avg_daily_transactions"),
        ratio(F.count_if(is_succeeded()), count).alias("authorization_rate"),
    )


def convert_volume_to_euros(
    monetization: DataFrame,
    fx_rates: DataFrame,
    max_rate_age_days: int = MAX_RATE_AGE_DAYS,
) -> DataFrame:
    """Convert successful and refunded volume per day and currency to euros, with a daily total.

    Each day uses the latest revision of the most recent FX rate at most ``max_rate_age_days`` old.
    Rows with no such rate are retained with null euro amounts. Each rate is exploded over the few
    dates it is valid for, which turns the as-of join into an equi-join.
    """
    valid_dates = F.sequence("rate_date", F.date_add("rate_date", max_rate_age_days))
    candidate_rates = fx_rates.dropna(subset="eur_per_unit").withColumn(
        "metric_date", F.explode(valid_dates)
    )
    latest_rates = max_row_per_key(
        candidate_rates, ["metric_date", "currency"], ["rate_date", "published_at"]
    )
    is_euro = F.col("currency") == "EUR"
    rate = F.when(is_euro, 1).otherwise(F.col("eur_per_unit")).cast("decimal(18,8)")
    converted = monetization.join(
        latest_rates, ["metric_date", "currency"], "left"
    ).select(
        "metric_date",
        "currency",
        "successful_payment_volume",
        F.when(is_euro, F.col("metric_date"))
        .otherwise(F.col("rate_date"))
        .alias("rate_date"),
        rate.alias("eur_per_unit"),
        multiply_by_rate(F.col("successful_payment_volume"), rate).alias(
            "successful_eur"
        ),
        multiply_by_rate(F.col("refund_volume"), rate).alias("refund_eur"),
    )
    daily_total = F.sum("successful_eur").over(Window.partitionBy("metric_date"))
    return converted.withColumn("day_successful_eur", daily_total.cast(MONEY_TYPE))
