"""Payment features that are available before the outcome is known."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.times import MICROS_PER_SECOND, micros_between
from tallyhouse.operators.as_of import as_of_join
from tallyhouse.operators.ranking import max_row_per_key

PAYMENT_ATTRIBUTES = (
    "currency",
    "payment_method_type",
    "card_brand",
    "card_funding",
    "cardholder_present",
    "authorization_method",
    "merchant_country",
    "is_cross_border",
)
PAYMENT_FEATURES = (*PAYMENT_ATTRIBUTES, "risk_log_odds", "log_amount", "amount_band")
CUSTOMER_FEATURES = ("customer_segment", "customer_value_segment", "risk_level")
MERCHANT_FEATURES = ("merchant_category", "merchant_tier", "risk_category")

_ATTEMPT_COLUMNS = ("transaction_created_at", "merchant_id", "amount_minor")

# Smooth sparse histories toward this prior failure rate, weighted by this pseudo-count.
_PRIOR_FAILURE_RATE = 0.1
_PRIOR_ATTEMPTS = 20


def _log_odds(probability: Column) -> Column:
    return F.log(probability / (1 - probability))


def amount_band(amount: Column) -> Column:
    """Bucket the amount on a log scale, since card testing is concentrated in tiny amounts."""
    return F.floor(F.log(F.greatest(amount.cast("double"), F.lit(0.01)))).cast("string")


def build_payment_features(payments: DataFrame) -> DataFrame:
    """Return the IDs, time, status and ``PAYMENT_FEATURES`` of staged payments."""
    score = F.col("risk_score")
    return payments.select(
        "transaction_id",
        "customer_id",
        "merchant_id",
        "payment_method_id",
        "transaction_created_at",
        "transaction_date",
        "amount_minor",
        "status",
        *PAYMENT_ATTRIBUTES,
        # Center on a typical score, so null or invalid scores are effectively imputed with it.
        F.when(score.between(0, 1), _log_odds(0.01 + 0.98 * score) + 1).alias(
            "risk_log_odds"
        ),
        (F.log10(F.greatest("amount_minor", F.lit(1))) - 4).alias("log_amount"),
        amount_band(F.col("amount_minor")).alias("amount_band"),
    )


def build_account_features(
    customers: DataFrame, merchants: DataFrame
) -> dict[str, DataFrame]:
    """Return the ``CUSTOMER_FEATURES`` and ``MERCHANT_FEATURES`` tables by payment join key."""
    return {
        "customer_id": customers.select("customer_id", *CUSTOMER_FEATURES),
        "merchant_id": merchants.select("merchant_id", *MERCHANT_FEATURES),
    }


def with_pace(df: DataFrame, payments: DataFrame) -> DataFrame:
    """Deduplicate rows and add ``pace``, which compares each to the customer's previous attempt.

    The category encodes whether the merchant matches, whether the amount matches, and the bucketed
    time since that attempt. This distinguishes retries from bursts without using outcomes.
    """
    time_col = "transaction_created_at"
    attempts = payments.select("customer_id", *_ATTEMPT_COLUMNS)
    matched = as_of_join(
        df, attempts, ["customer_id"], time_col, "before", "last", drop_copies=True
    )
    elapsed_seconds = micros_between(f"last.{time_col}", time_col) / MICROS_PER_SECOND
    pace = F.concat_ws(
        "/",
        F.col("last.merchant_id") == F.col("merchant_id"),
        F.col("last.amount_minor") == F.col("amount_minor"),
        F.floor(F.log10(1 + elapsed_seconds)),
    )
    return matched.withColumn("pace", pace).drop("last")


def get_latest_attempts(payments: DataFrame) -> DataFrame:
    """Return each customer's latest attempt, the only one ``with_pace`` can join to later rows."""
    attempts = payments.select("customer_id", *_ATTEMPT_COLUMNS)
    return max_row_per_key(attempts, ["customer_id"], _ATTEMPT_COLUMNS)


def get_distinct_outcomes(attempts: DataFrame) -> DataFrame:
    """Deduplicate by full-row hash, keeping the columns needed for ``compute_failure_history``."""
    output_cols = (
        "transaction_id",
        "customer_id",
        "merchant_id",
        "transaction_date",
        "is_failed",
    )
    return (
        attempts.select(*output_cols, F.xxhash64("*").alias("digest"))
        .distinct()
        .drop("digest")
    )


def compute_failure_history(
    attempts: DataFrame, account_col: str, cutoff_date: date, since: date | None = None
) -> DataFrame:
    """Compare each account's smoothed failure rate on preceding days with the prior, per day.

    ``attempts`` must have ``is_failed``, null if unresolved. Outcomes on or after ``cutoff_date``
    are excluded, since a production model cannot rely on outcomes that may arrive days late. The
    result, in ``<account_col>_record``, is a difference in log odds. Days before ``since`` are
    aggregated into one, which does not change the results for later days.
    """
    is_known = (F.col("transaction_date") < cutoff_date) & F.col(
        "is_failed"
    ).isNotNull()
    day = F.col("transaction_date")
    if since:
        day = F.greatest(day, F.lit(since - timedelta(1))).alias("transaction_date")
    daily_counts = attempts.groupBy(account_col, day).agg(
        F.count_if(is_known).alias("attempts"),
        F.count_if(is_known & (F.col("is_failed") == 1)).alias("failures"),
    )
    history_window = (
        Window.partitionBy(account_col)
        .orderBy("transaction_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    smoothed_rate = (
        F.sum("failures").over(history_window) + _PRIOR_ATTEMPTS * _PRIOR_FAILURE_RATE
    ) / (F.sum("attempts").over(history_window) + _PRIOR_ATTEMPTS)
    log_odds_ratio = _log_odds(smoothed_rate) - _log_odds(F.lit(_PRIOR_FAILURE_RATE))
    return daily_counts.select(
        account_col, "transaction_date", log_odds_ratio.alias(f"{account_col}_record")
    )
