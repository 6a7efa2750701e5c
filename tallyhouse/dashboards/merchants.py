"""Metrics for the merchant health page."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import money_sum, ratio, z_score
from tallyhouse.functions.text import true_condition_names
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.sources.scratch import materialize

# A rate triggers a warning when it is based on at least WARNING_MIN_PAYMENTS payments and is more
# than WARNING_Z_SCORE standard deviations worse than the peer rate.
WARNING_MIN_PAYMENTS = 20
WARNING_Z_SCORE = 3

_SCORECARD_COUNTS = {
    "attempts": "eligible_payment_attempts",
    "successes": "successful_transactions",
    "refunded": "refunded_transactions",
    "disputed": "disputed_transactions",
}
_SCORECARD_RATES = {
    "authorization_rate": ("successes", "attempts"),
    "refund_rate": ("refunded", "successes"),
    "dispute_rate": ("disputed", "successes"),
}
_REFUND_DISPUTE_RATES = {
    "refund_rate_pct": "refunded_transactions",
    "dispute_rate_pct": "disputed_transactions",
    "lost_dispute_rate_pct": "lost_dispute_transactions",
}


def build_authorization_histogram(merchant_mart: DataFrame) -> DataFrame:
    """Count mart rows, merchants and attempts per 10-point bin of the daily authorization rate."""
    rate_band = (F.floor(F.col("merchant_authorization_rate_pct") / 10) * 10).cast(
        "int"
    )
    return merchant_mart.groupBy(rate_band.alias("rate_band")).agg(
        F.count("*").alias("merchant_days"),
        F.count_distinct("merchant_id").alias("merchants"),
        F.sum("eligible_payment_attempts").alias("eligible_payment_attempts"),
    )


def rank_merchants_by_failed_value(
    merchant_mart: DataFrame, dim_merchant: DataFrame, top_n: int
) -> DataFrame:
    """Return the ``top_n`` merchants by failed value per currency, among those with failures."""
    merchant_cols = ["merchant_id", "merchant_name_token", "merchant_tier"]
    attempts = F.sum("eligible_payment_attempts")
    totals = merchant_mart.groupBy("currency", "merchant_id").agg(
        money_sum("failed_payment_value").alias("failed_payment_value"),
        F.sum("failed_transactions").alias("failed_transactions"),
        attempts.alias("eligible_payment_attempts"),
        ratio(100 * F.sum("successful_transactions"), attempts).alias(
            "authorization_rate_pct"
        ),
    )
    with_failures = totals.where(F.col("failed_transactions") > 0)
    order_by = [F.desc("failed_payment_value"), F.asc("merchant_id")]
    ranked = top_n_per_group(with_failures, ["currency"], order_by, top_n)
    enriched = ranked.join(dim_merchant.select(*merchant_cols), "merchant_id", "left")
    return enriched.select("currency", "position", *merchant_cols, *totals.columns[2:])


def build_scorecard(merchant_mart: DataFrame) -> DataFrame:
    """Compute each merchant's counts and rates, with peer rates for the rest of its category.

    ``warnings`` lists the rates that are statistically significantly worse than the peer rates, so
    a dashboard can highlight them while avoiding false positives for low-volume merchants.
    """
    merchant_cols = [
        "merchant_name_token",
        "merchant_category",
        "merchant_tier",
        "risk_category",
    ]
    totals = merchant_mart.groupBy("merchant_id", *merchant_cols).agg(
        *(F.sum(column).alias(name) for name, column in _SCORECARD_COUNTS.items())
    )
    totals = materialize(totals.withColumn("peers", F.struct("merchant_category")))
    category_totals = totals.groupBy("peers").agg(
        *(F.sum(c).alias(f"all_{c}") for c in _SCORECARD_COUNTS)
    )

    def peer_total(column: str) -> Column:
        return F.col(f"all_{column}") - F.col(column)

    rates, z_scores = {}, {}
    for rate, (numerator, denominator) in _SCORECARD_RATES.items():
        peer_rate = ratio(peer_total(numerator), peer_total(denominator))
        rates |= {rate: ratio(numerator, denominator), f"peer_{rate}": peer_rate}
        has_min_sample = F.col(denominator) >= WARNING_MIN_PAYMENTS
        z_scores[rate] = F.when(
            has_min_sample, z_score(F.col(numerator), F.col(denominator), peer_rate)
        )
    warnings = true_condition_names(
        {
            "low_authorization": z_scores["authorization_rate"] < -WARNING_Z_SCORE,
            "many_refunds": z_scores["refund_rate"] > WARNING_Z_SCORE,
            "many_disputes": z_scores["dispute_rate"] > WARNING_Z_SCORE,
        }
    )
    scorecard = lookup_join(totals, category_totals, "peers").withColumns(
        {**rates, "warnings": warnings}
    )
    return scorecard.drop(*category_totals.columns)


def compute_refund_dispute_rates(merchant_mart: DataFrame) -> DataFrame:
    """Compute refund, dispute and lost-dispute rates by merchant category and by merchant tier."""
    dimensions = ["merchant_category", "merchant_tier"]
    count_cols = ["successful_transactions", *_REFUND_DISPUTE_RATES.values()]
    totals = (
        merchant_mart.unpivot(count_cols, dimensions, "dimension", "segment")
        .groupBy("dimension", "segment")
        .agg(*(F.sum(c).alias(c) for c in count_cols))
    )
    return totals.withColumns(_refund_dispute_rate_columns())


def _refund_dispute_rate_columns() -> dict[str, Column]:
    successes = F.col("successful_transactions")
    return {
        rate: ratio(100 * F.col(column), successes)
        for rate, column in _REFUND_DISPUTE_RATES.items()
    }


def compute_weekly_trend(merchant_mart: DataFrame) -> DataFrame:
    """Compute weekly counts, amounts and rates per currency, with the prior week's authorization rate.

    Weeks start on Sunday. There is one series for the platform and one per tier, risk category and
    merchant. Daily rows are aggregated by week before unpivoting, and each window partition has
    only one row per week.
    """
    count_cols = [
        "eligible_payment_attempts",
        "successful_transactions",
        *_REFUND_DISPUTE_RATES.values(),
    ]
    value_cols = ["successful_payment_value", "failed_payment_value"]
    sums = [
        *(F.sum(c).alias(c) for c in count_cols),
        *(money_sum(c).alias(c) for c in value_cols),
    ]
    dimensions = ["merchant_tier", "risk_category", "merchant_id"]
    series_keys = ["dimension", "segment"]
    week_start = F.date_sub("metric_date", F.dayofweek("metric_date") - 1).alias(
        "week_start"
    )
    rate = ratio(100 * F.col("successful_transactions"), "eligible_payment_attempts")
    window = Window.partitionBy(*series_keys, "currency").orderBy("week_start")
    is_consecutive_week = (
        F.datediff("week_start", F.lag("week_start").over(window)) == 7
    )
    return (
        merchant_mart.groupBy(*dimensions, "currency", week_start)
        .agg(F.lit("all").alias("platform"), *sums)
        .unpivot(
            ["currency", "week_start", *count_cols, *value_cols],
            ["platform", *dimensions],
            *series_keys,
        )
        .groupBy(*series_keys, "currency", "week_start")
        .agg(*sums)
        .withColumns({"authorization_rate_pct": rate, **_refund_dispute_rate_columns()})
        .withColumn(
            "previous_authorization_rate_pct",
            F.when(is_consecutive_week, F.lag(rate).over(window)),
        )
    )
