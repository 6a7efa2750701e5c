"""Metrics for the authorization and failures page, used to prioritize payment recovery."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import money_sum, ratio
from tallyhouse.models.vocabulary import is_card_payment


def compute_rates_by_segment(facts: DataFrame) -> DataFrame:
    """Compute authorization rates and counts by method and, for cards, by country and by brand."""
    dimensions = ["merchant_country", "card_brand", "payment_method_type"]
    grouped_counts = facts.groupBy(*dimensions).agg(
        F.count("*").alias("eligible"),
        F.sum("is_successful").alias("successful"),
        is_card_payment().alias("is_card"),
    )
    eligible = F.sum("eligible")
    successful = F.sum("successful")
    return (
        grouped_counts.unpivot(
            ["eligible", "successful", "is_card"], dimensions, "dimension", "segment"
        )
        .where(F.col("is_card") | (F.col("dimension") == "payment_method_type"))
        .groupBy("dimension", "segment")
        .agg(
            eligible.alias("eligible_transactions"),
            successful.alias("successful_transactions"),
            ratio(100 * successful, eligible).alias("authorization_rate"),
        )
    )


def _aggregate_failures_by_currency(
    failure_mart: DataFrame, group_col: str
) -> DataFrame:
    return failure_mart.groupBy("currency", group_col).agg(
        F.sum("failed_transaction_count").alias("failed_transaction_count"),
        money_sum("failed_payment_value").alias("failed_payment_value"),
        money_sum("recoverable_payment_value").alias("recoverable_payment_value"),
    )


def rank_codes_by_failed_value(failure_mart: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` failure codes by failed value per currency, with shares of its total."""
    currency_window = Window.partitionBy("currency")
    rank_window = currency_window.orderBy(
        F.desc("failed_payment_value"), "failure_code"
    )
    value_sum = F.sum("failed_payment_value")
    ranked = _aggregate_failures_by_currency(failure_mart, "failure_code").select(
        "currency",
        F.row_number().over(rank_window).alias("position"),
        "failure_code",
        "failed_transaction_count",
        "failed_payment_value",
        "recoverable_payment_value",
        ratio("failed_payment_value", value_sum.over(currency_window)).alias(
            "value_share"
        ),
        ratio(value_sum.over(rank_window), value_sum.over(currency_window)).alias(
            "cumulative_share"
        ),
    )
    return ranked.where(F.col("position") <= top_n)


def summarize_recoverability(failure_mart: DataFrame) -> DataFrame:
    """Aggregate failure counts and value by recoverability, with shares of each currency's total."""
    currency_window = Window.partitionBy("currency")
    shares = {
        "count_share": "failed_transaction_count",
        "value_share": "failed_payment_value",
    }
    return _aggregate_failures_by_currency(
        failure_mart, "failure_recoverability"
    ).withColumns(
        {
            share: ratio(column, F.sum(column).over(currency_window))
            for share, column in shares.items()
        }
    )
