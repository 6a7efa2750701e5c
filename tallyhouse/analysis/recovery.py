"""Recovery of failed payments through customer retries. Duplicate rows are counted once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import money_sum, ratio
from tallyhouse.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    micros_between,
)
from tallyhouse.models.vocabulary import is_succeeded
from tallyhouse.operators.as_of import as_of_join

RECOVERY_HOURS = 168

# Attempts that match on these columns are treated as the same purchase.
PURCHASE_KEY = ("customer_id", "merchant_id", "currency", "amount")


def with_next_attempt(
    failures: DataFrame, attempts: DataFrame, *extra_cols: str
) -> DataFrame:
    """Join each distinct failure to the next of ``attempts`` for the same purchase within a week.

    Adds ``next_status`` and ``wait_micros`` (time to that attempt), both null if there is no match.
    Keeps the failure's id, timestamp, purchase key and ``extra_cols``.
    """
    time_col = "transaction_created_at"
    matched = as_of_join(
        failures.select("transaction_id", time_col, *PURCHASE_KEY, *extra_cols),
        attempts.select(*PURCHASE_KEY, time_col, "status"),
        keys=PURCHASE_KEY,
        time=time_col,
        direction="after",
        into="next",
        drop_copies=True,
    )
    wait_micros = micros_between(time_col, f"next.{time_col}")
    in_window = wait_micros <= RECOVERY_HOURS * MICROS_PER_HOUR
    return matched.withColumns(
        {
            "wait_micros": F.when(in_window, wait_micros),
            "next_status": F.when(in_window, F.col("next.status")),
        }
    ).drop("next")


def with_recovery(
    failures: DataFrame, payments: DataFrame, *extra_cols: str
) -> DataFrame:
    """Join each failure to its next successful attempt within a week and add ``is_recovered``."""
    matched = with_next_attempt(failures, payments.where(is_succeeded()), *extra_cols)
    return matched.withColumn("is_recovered", F.col("wait_micros").isNotNull())


def summarize_recovery_by_code(failures: DataFrame, payments: DataFrame) -> DataFrame:
    """Summarize recovery rate, value and time by currency, failure code and recoverability."""
    group_cols = ["currency", "failure_code", "failure_recoverability"]
    recovered_count = F.count_if("is_recovered")
    return (
        with_recovery(failures, payments, *group_cols[1:])
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("failures"),
            recovered_count.alias("recovered"),
            money_sum("amount").alias("failed_value"),
            money_sum("amount", F.col("is_recovered")).alias("recovered_value"),
            ratio(recovered_count, F.count("*")).alias("recovery_rate"),
            (F.avg("wait_micros") / MICROS_PER_MINUTE).alias("mean_minutes"),
        )
    )
