"""Failure, dispute and recovery classifiers, and their labeled examples for training and scoring.

Each example is one payment; duplicates count once.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.analysis.recovery import with_recovery
from tallyhouse.functions.times import MICROS_PER_HOUR, micros_between
from tallyhouse.learning import features
from tallyhouse.learning.classifier import Classifier
from tallyhouse.learning.features import (
    CUSTOMER_FEATURES,
    MERCHANT_FEATURES,
    PAYMENT_FEATURES,
)
from tallyhouse.models.vocabulary import (
    is_card_payment,
    failed,
    is_resolved,
    is_succeeded,
)
from tallyhouse.operators.joins import lookup_join, union_by_name
from tallyhouse.operators.ranking import deduplicate_by_key
from tallyhouse.sources.scratch import materialize

DISPUTE_WINDOW_HOURS = 720

_SHARED_FEATURES = (*PAYMENT_FEATURES, *CUSTOMER_FEATURES, *MERCHANT_FEATURES)
_HISTORY_FEATURES = ("pace", "customer_id_record", "merchant_id_record")
_DECLINE_FEATURES = (
    "failure_code",
    "failure_category",
    "failure_recoverability",
    "payment_method_type",
    "card_funding",
    "is_cross_border",
)

FAILURE_MODEL = Classifier(
    "payment_failure",
    label="is_failed",
    probability="failure_probability",
    features=(*_SHARED_FEATURES, "method_status", *_HISTORY_FEATURES),
    penalty=5.0,
)

DISPUTE_MODEL = Classifier(
    "dispute_risk",
    label="is_disputed",
    probability="dispute_probability",
    features=_SHARED_FEATURES,
    penalty=10.0,
)

RECOVERY_MODEL = Classifier(
    "failure_recovery",
    label="is_recovered",
    probability="recovery_probability",
    features=(*_DECLINE_FEATURES, *CUSTOMER_FEATURES, "amount_band"),
    penalty=2.0,
)


def build_failure_examples(
    payments: DataFrame,
    customers: DataFrame,
    merchants: DataFrame,
    methods: DataFrame,
    known_before: date,
    since: date | None = None,
) -> DataFrame:
    """Build payment examples labeled with ``is_failed``, which is null if unresolved.

    Features only use outcomes from before ``known_before``. Payments before ``since`` are excluded
    from the examples but still aggregated as history, so features of later payments are unchanged.
    """
    is_failed = F.when(is_resolved(), failed().cast("int"))
    labeled = features.build_payment_features(payments).withColumn(
        "is_failed", is_failed
    )
    if since is None:
        history = attempts = materialize(features.with_pace(labeled, payments))
    else:
        is_recent = F.col("transaction_date") >= since
        recent = labeled.where(is_recent)
        earlier = labeled.where(~is_recent.eqNullSafe(True))
        pace_history = union_by_name(
            [recent, materialize(features.get_latest_attempts(earlier))]
        )
        attempts = materialize(features.with_pace(recent, pace_history))
        history = union_by_name(
            [
                attempts,
                materialize(
                    features.get_distinct_outcomes(earlier).drop("transaction_id")
                ),
            ]
        )
    method_statuses = methods.select("payment_method_id", "method_status")
    examples = lookup_join(attempts, method_statuses, "payment_method_id")
    for key, attributes in features.build_account_features(
        customers, merchants
    ).items():
        failure_history = features.compute_failure_history(
            history, key, known_before, since
        )
        daily_features = failure_history.join(attributes, key, "left")
        examples = lookup_join(
            examples, daily_features, [key, "transaction_date"], sizes_from=attempts
        )
    return examples


def build_dispute_examples(
    payments: DataFrame, disputes: DataFrame, customers: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Label successful card payments with ``is_disputed``: a dispute opened in under 30 days."""
    card_payments = features.build_payment_features(
        payments.where(is_succeeded() & is_card_payment())
    )
    first_disputes = disputes.groupBy("transaction_id").agg(
        F.min("dispute_created_at").alias("opened_at")
    )
    elapsed_micros = micros_between("transaction_created_at", "opened_at")
    labeled = (
        deduplicate_by_key(card_payments, "transaction_id")
        .join(first_disputes, "transaction_id", "left")
        .withColumn(
            "is_disputed",
            F.when(
                elapsed_micros < DISPUTE_WINDOW_HOURS * MICROS_PER_HOUR, 1
            ).otherwise(0),
        )
        .drop("opened_at")
    )
    for key, attributes in features.build_account_features(
        customers, merchants
    ).items():
        labeled = lookup_join(labeled, attributes, key, sizes_from=payments)
    return labeled


def build_recovery_examples(
    failures: DataFrame, payments: DataFrame, customers: DataFrame
) -> DataFrame:
    """Label classified failures with ``is_recovered``: the purchase succeeded within a week."""
    labeled = with_recovery(
        failures, payments, "transaction_date", *_DECLINE_FEATURES
    ).withColumns(
        {
            "is_recovered": F.col("is_recovered").cast("int"),
            "amount_band": features.amount_band(F.col("amount")),
        }
    )
    attributes = customers.select("customer_id", *CUSTOMER_FEATURES)
    return lookup_join(labeled, attributes, "customer_id", sizes_from=failures)
