"""Quarantine payments that fail row-level validation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import true_condition_names
from tallyhouse.models.star import CALENDAR_END, CALENDAR_START
from tallyhouse.models.vocabulary import PAYMENT_STATUSES
from tallyhouse.operators.joins import flag_matches, lookup_join, union_by_name
from tallyhouse.operators.ranking import deduplicate_by_key
from tallyhouse.sources.scratch import materialized
from tallyhouse.sources.warehouse import Table, Warehouse

CLEAN = Table(
    "clean_transactions",
    "Staged payments that break no row rule, each once, with the number of copies delivered.",
    day_column="transaction_date",
)

QUARANTINE = Table(
    "quarantined_transactions",
    "Staged payments that break a row rule, each once, with the reasons.",
)


def find_rule_violations(
    payments: DataFrame, customers: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Return the ID of each invalid staged payment, with the violated rules in ``reasons``."""
    flagged = flag_matches(payments, customers, "customer_id", "has_customer")
    flagged = flag_matches(
        flagged, merchants, "merchant_id", "has_merchant", sizes_from=payments
    )
    in_calendar = F.col("transaction_date").between(CALENDAR_START, CALENDAR_END)
    reasons = true_condition_names(
        {
            "bad_currency": F.length("currency") != 3,
            "bad_status": F.isnull("status") | ~F.col("status").isin(*PAYMENT_STATUSES),
            "date_outside_calendar": ~in_calendar,
            "negative_amount": F.col("amount_minor") < 0,
            "negative_processing_time": F.col("processing_time_ms") < 0,
            "risk_out_of_range": ~F.col("risk_score").between(0, 1),
            "unknown_customer": ~F.col("has_customer"),
            "unknown_merchant": ~F.col("has_merchant"),
        }
    )
    validation_results = flagged.select("transaction_id", reasons.alias("reasons"))
    return validation_results.where(F.size("reasons") > 0).distinct()


def split_payments(
    warehouse: Warehouse, payments: DataFrame, violations: DataFrame
) -> None:
    """Overwrite the clean and quarantine tables using the output of ``find_rule_violations``.

    Each payment is deduplicated and written to exactly one table, with its row count in ``copies``.
    """
    key = "transaction_id"
    with materialized(violations) as invalid:
        quarantined = deduplicate_by_key(
            lookup_join(payments, invalid, key, "inner"), key, count_as="copies"
        )
        clean = deduplicate_by_key(payments, key, count_as="copies").join(
            invalid, key, "left_anti"
        )
        warehouse.replace(QUARANTINE, quarantined)
        warehouse.replace(CLEAN, clean)


def read_validation_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return the validation status and any quarantine reasons for each stored payment."""
    clean = warehouse.read(CLEAN).withColumn("reasons", F.array().cast("array<string>"))
    return union_by_name([clean, warehouse.read(QUARANTINE)]).select(
        "transaction_id",
        "copies",
        "reasons",
        (F.size("reasons") == 0).alias("is_clean"),
    )
