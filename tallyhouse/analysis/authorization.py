"""Authorization rate monitoring and risk score evaluation."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import ratio, z_score
from tallyhouse.models.intermediate import aggregate_disputes_per_payment
from tallyhouse.models.vocabulary import failed, is_resolved
from tallyhouse.operators.ranking import deduplicate_by_key
from tallyhouse.operators.sessions import Sessions
from tallyhouse.operators.statistics import compute_score_separation

BASELINE_DAYS = 28
MIN_BASELINE_ATTEMPTS = 20
ANOMALY_Z_SCORE = -3


def baseline_window(*segment_cols: str) -> WindowSpec:
    """Return a window over the prior four weeks. Expects one row per segment and ``day_number``."""
    return (
        Window.partitionBy(*segment_cols)
        .orderBy("day_number")
        .rangeBetween(-BASELINE_DAYS, -1)
    )


def detect_card_segment_anomalies(card_mart: DataFrame) -> DataFrame:
    """Flag daily authorization rates far below their four-week baseline, per country and brand."""
    segment_cols = ["merchant_country", "card_brand"]
    daily_counts = card_mart.groupBy("transaction_date", *segment_cols).agg(
        F.sum("eligible_transactions").alias("eligible"),
        F.sum("successful_transactions").alias("successful"),
    )
    window = baseline_window(*segment_cols)
    baseline_attempts = F.sum("eligible").over(window)
    with_baseline = daily_counts.withColumn(
        "day_number", F.unix_date("transaction_date")
    ).select(
        *daily_counts.columns,
        F.coalesce(baseline_attempts, F.lit(0)).alias("baseline_eligible"),
        ratio(F.sum("successful").over(window), baseline_attempts).alias(
            "baseline_rate"
        ),
    )
    raw_score = z_score(F.col("successful"), F.col("eligible"), F.col("baseline_rate"))
    score = F.when(
        F.col("baseline_eligible") >= MIN_BASELINE_ATTEMPTS, F.round(raw_score, 4)
    )
    return with_baseline.withColumns(
        {
            "z_score": score,
            "is_anomaly": F.coalesce(score < ANOMALY_Z_SCORE, F.lit(False)),
        }
    )


def detect_failure_bursts(
    payments: DataFrame, gap_minutes: int, min_failures: int
) -> DataFrame:
    """Sessionize attempts by customer and merchant, and return bursts where at least half failed.

    This pattern is typical of card testing, which lowers the merchant's authorization rate
    without any lost sales. Duplicate rows are counted once.
    """
    session_keys = ["customer_id", "merchant_id"]
    time_col = "transaction_created_at"
    attempts = payments.where(is_resolved()).select(
        "transaction_id", *session_keys, time_col, failed().alias("is_failed")
    )
    aggregations = {"attempts": F.count("*"), "failures": F.count_if("is_failed")}
    return (
        Sessions(session_keys, time_col, gap_minutes, aggregations)
        .of(attempts.distinct())
        .withColumnsRenamed(
            {"session_start": "burst_start", "session_end": "burst_end"}
        )
        .withColumn("failure_rate", ratio("failures", "attempts"))
        .where((F.col("failures") >= min_failures) & (F.col("failure_rate") >= 0.5))
    )


def evaluate_risk_scores(payments: DataFrame, disputes: DataFrame) -> DataFrame:
    """Measure how well the risk score predicts failures and disputes, per payment method type.

    Disputes are evaluated on successful payments only. Scores outside [0, 1] are excluded, and
    duplicate rows are counted once.
    """
    retained_cols = ["payment_method_type", "risk_score"]
    scored = payments.where(is_resolved() & F.col("risk_score").between(0, 1)).select(
        "transaction_id", *retained_cols, failed().alias("failure")
    )
    labeled = (
        deduplicate_by_key(scored, "transaction_id")
        .join(aggregate_disputes_per_payment(disputes), "transaction_id", "left")
        .withColumn(
            "dispute", F.when(~F.col("failure"), F.col("has_dispute").isNotNull())
        )
        .unpivot(retained_cols, ["failure", "dispute"], "target", "positive")
        .dropna(subset="positive")
    )
    return compute_score_separation(
        labeled, ["target", "payment_method_type"], "risk_score", "positive"
    )
