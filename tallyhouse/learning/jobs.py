"""Jobs that train on historical payments in a source directory and predict on later ones.

Fitted models and policies are saved in ``warehouse_dir``.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.learning import forecast, retry_timing, risk_models
from tallyhouse.learning.classifier import Classifier
from tallyhouse.learning.segments import build_merchant_profiles, segment_merchants
from tallyhouse.models.lineage import Models
from tallyhouse.models.selection import Selection, make_filtered_mart_reader
from tallyhouse.models.tables import MERCHANT_HEALTH
from tallyhouse.models.vocabulary import is_resolved
from tallyhouse.sources.schemas import RETRY_TRIALS
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse


def _day() -> Column:
    return F.col("transaction_date")


def _load_failure_examples(
    models: Models, cutoff_date: date, since: date | None = None
) -> DataFrame:
    accounts = models.stg_customers, models.stg_merchants, models.stg_payment_methods
    return risk_models.build_failure_examples(
        models.stg_transactions, *accounts, cutoff_date, since
    )


def _load_dispute_examples(models: Models) -> DataFrame:
    accounts = models.stg_customers, models.stg_merchants
    return risk_models.build_dispute_examples(
        models.stg_transactions, models.stg_disputes, *accounts
    )


def _load_recovery_examples(models: Models) -> DataFrame:
    failures = models.int_transactions_failure
    return risk_models.build_recovery_examples(
        failures, models.stg_transactions, models.stg_customers
    )


def _train_and_score(
    classifier: Classifier,
    examples: DataFrame,
    warehouse: Warehouse,
    train_before: date,
    is_scored: Column,
    shown: tuple[str, ...] = (),
) -> DataFrame:
    output_cols = ("transaction_id", *shown, classifier.label)
    required_cols = dict.fromkeys(
        (*output_cols, "transaction_date", *classifier.features)
    )
    examples = materialize(
        examples.where((_day() < train_before) | is_scored).select(*required_cols)
    )
    model = classifier.train(examples, warehouse, train_before)
    scored = classifier.score(model, examples.where(is_scored))
    return scored.select(*output_cols, classifier.probability)


def payment_failure_model(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    train_before: date = date(2026, 9, 1),
) -> DataFrame:
    """Train the payment failure model and score resolved attempts after the training period."""
    examples = _load_failure_examples(
        Models.from_files(spark, data_dir), train_before
    ).where(is_resolved())
    warehouse = Warehouse(spark, warehouse_dir)
    is_scored = _day() >= train_before
    return _train_and_score(
        risk_models.FAILURE_MODEL, examples, warehouse, train_before, is_scored
    )


def dispute_risk_model(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    train_before: date = date(2026, 8, 1),
    score_until: date = date(2026, 8, 31),
) -> DataFrame:
    """Train the 30-day dispute risk model on successful card payments and score later ones."""
    examples = _load_dispute_examples(Models.from_files(spark, data_dir))
    warehouse = Warehouse(spark, warehouse_dir)
    is_scored = _day().between(train_before, score_until)
    return _train_and_score(
        risk_models.DISPUTE_MODEL, examples, warehouse, train_before, is_scored
    )


def failure_recovery_model(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    train_before: date = date(2026, 8, 25),
    score_from: date = date(2026, 9, 1),
    score_until: date = date(2026, 9, 23),
) -> DataFrame:
    """Train the 7-day recovery model on failed payments and score later ones."""
    examples = _load_recovery_examples(Models.from_files(spark, data_dir))
    return _train_and_score(
        risk_models.RECOVERY_MODEL,
        examples,
        Warehouse(spark, warehouse_dir),
        train_before,
        is_scored=_day().between(score_from, score_until),
        shown=("currency", "amount"),
    )


def saved_model_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str,
    score_from: date = date(2026, 9, 1),
) -> DataFrame:
    """Score all payments since ``score_from``, including pending ones, with the three saved models.

    Disputes are predicted for successful card payments, and recoveries for failed payments.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    history = Models.from_files(spark, data_dir)
    classifiers = (
        risk_models.FAILURE_MODEL,
        risk_models.DISPUTE_MODEL,
        risk_models.RECOVERY_MODEL,
    )
    saved_models = [classifier.load(warehouse) for classifier in classifiers]
    batch = Selection(first=score_from).models(history)
    cutoff_date = risk_models.FAILURE_MODEL.trained_before(warehouse)
    attempts = _load_failure_examples(history, cutoff_date, score_from)
    examples = attempts, _load_dispute_examples(batch), _load_recovery_examples(batch)
    failure, dispute, recovery = map(
        Classifier.score, classifiers, saved_models, examples
    )
    return (
        failure.select("transaction_id", "status", "failure_probability")
        .join(
            dispute.select("transaction_id", "dispute_probability"),
            "transaction_id",
            "left",
        )
        .join(
            recovery.select("transaction_id", "recovery_probability"),
            "transaction_id",
            "left",
        )
    )


def merchant_health_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    segments: int = 5,
) -> DataFrame:
    """Cluster merchants by volume and by authorization, refund and dispute rates."""
    read_mart = make_filtered_mart_reader(spark, data_dir, warehouse_dir)
    return segment_merchants(
        build_merchant_profiles(read_mart(MERCHANT_HEALTH)), segments
    )


def payment_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = date(2026, 9, 17),
    horizon_days: int = 14,
) -> DataFrame:
    """Forecast daily attempts per currency, alongside actuals and a four-week mean baseline."""
    payments = Models.from_files(spark, data_dir).stg_transactions
    return forecast.forecast_attempts(payments, first_day, horizon_days)


def _load_retry_trials(models: Models) -> DataFrame:
    trials = models.source(RETRY_TRIALS)
    return materialize(
        retry_timing.get_completed_trials(trials, models.int_transactions_failure)
    )


def retry_timing_policy(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    schedule_from: date = date(2026, 9, 1),
) -> DataFrame:
    """Learn the retry delay that maximizes recovered value per failure code, and schedule retries.

    The policy is trained only on trials completed before ``schedule_from`` and applied to failures
    on or after that date.
    """
    models = Models.from_files(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    history = _load_retry_trials(models).where(F.col("answered_on") < schedule_from)
    policy = warehouse.publish(
        retry_timing.RETRY_POLICY, retry_timing.learn_policy(history)
    )
    failures = Selection(first=schedule_from).models(models).int_transactions_failure
    return retry_timing.schedule_retries(failures, policy)


def retry_policy_gain(
    spark: SparkSession, data_dir: str, *, held_out_from: date = date(2026, 9, 1)
) -> DataFrame:
    """Estimate the recovery uplift of learned retry delays over a fixed delay on held-out trials."""
    trials = _load_retry_trials(Models.from_files(spark, data_dir))
    history = trials.where(F.col("answered_on") < held_out_from)
    policy = materialize(retry_timing.learn_policy(history))
    return retry_timing.estimate_policy_gain(
        trials.where(_day() >= held_out_from), policy
    )
