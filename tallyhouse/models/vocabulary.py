"""Payment domain statuses, categories and predicates shared across models."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SUCCEEDED = "succeeded"
FAILED = "requires_payment_method"
REQUIRES_ACTION = "requires_action"
CANCELED = "canceled"
PROCESSING = "processing"
PAYMENT_STATUSES = (SUCCEEDED, FAILED, REQUIRES_ACTION, CANCELED, PROCESSING)

NEEDS_RESPONSE = "needs_response"
UNDER_REVIEW = "under_review"
WON = "won"
LOST = "lost"
DISPUTE_STATUSES = (NEEDS_RESPONSE, UNDER_REVIEW, WON, LOST)

FAILURE_CATEGORIES = ("soft_decline", "hard_decline")
RECOVERABILITIES = ("high", "medium", "low")


def is_succeeded() -> Column:
    return F.col("status") == SUCCEEDED


def failed() -> Column:
    return F.col("status") == FAILED


def is_resolved() -> Column:
    """Match payments that either succeeded or failed."""
    return F.col("status").isin(SUCCEEDED, FAILED)


def is_card_payment() -> Column:
    return F.col("payment_method_type") == "card"


def is_recoverable() -> Column:
    """Match failures worth a recovery attempt (high or medium recoverability)."""
    return F.col("failure_recoverability").isin("high", "medium")


def is_active_account() -> Column:
    return F.col("account_status").eqNullSafe("active")
