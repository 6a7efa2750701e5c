"""Post-payment analyses: refunds, disputes and double charges. Duplicate rows are counted once."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import count_sum, ratio
from tallyhouse.functions.text import normalize_lower
from tallyhouse.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_SECOND,
    MICROS_PER_WEEK,
    micros_between,
    integer_divide,
)
from tallyhouse.models.vocabulary import (
    LOST,
    NEEDS_RESPONSE,
    UNDER_REVIEW,
    WON,
    is_card_payment,
    is_succeeded,
)
from tallyhouse.operators.joins import (
    null_safe_left_join,
    lookup_join,
    prefiltered_lookup_join,
    union_by_name,
)
from tallyhouse.operators.ordered import lag_row, scan_groups
from tallyhouse.operators.ranking import deduplicate_by_key
from tallyhouse.operators.statistics import exact_median
from tallyhouse.sources.scratch import materialize


def get_refundable_payments(
    payments: DataFrame, refunds: DataFrame, run_date: date
) -> DataFrame:
    """Return successful payments before ``run_date`` with their refundable balance in minor units.

    ``refunds`` must include ``amount_minor``. Every refund that has not failed reduces the balance.
    """
    successful_payments = (
        payments.where(is_succeeded() & (F.col("transaction_date") < run_date))
        .withColumn("is_disputable", F.coalesce(is_card_payment(), F.lit(False)))
        .select(
            "transaction_id", "merchant_id", "currency", "amount_minor", "is_disputable"
        )
    )
    refund_totals = (
        refunds.where(~normalize_lower("refund_status").eqNullSafe("failed"))
        .select("refund_id", "transaction_id", "amount_minor")
        .distinct()
        .groupBy("transaction_id")
        .agg(F.sum("amount_minor").alias("refunded_minor"))
    )
    refunded_minor = F.coalesce("refunded_minor", F.lit(0))
    return (
        deduplicate_by_key(successful_payments, "transaction_id")
        .join(refund_totals, "transaction_id", "left")
        .select(
            "transaction_id",
            "merchant_id",
            "currency",
            "amount_minor",
            refunded_minor.alias("refunded_minor"),
            F.greatest(F.col("amount_minor") - refunded_minor, F.lit(0)).alias(
                "remaining_minor"
            ),
            "is_disputable",
        )
    )


def find_duplicate_charges(
    payments: DataFrame, refunds: DataFrame, max_gap_seconds: int
) -> DataFrame:
    """Find successful payments that repeat a charge within ``max_gap_seconds``.

    Charges match on payment method, merchant, currency and amount. Each is compared only with the
    previous match, so three charges in quick succession produce two rows. ``is_refunded`` is true
    if either payment in the pair has a refund.
    """
    charge_keys = ["payment_method_id", "merchant_id", "currency", "amount"]
    order_cols = ["transaction_created_at", "transaction_id"]
    charges = payments.where(is_succeeded() & (F.col("amount_minor") > 0)).select(
        *charge_keys, *order_cols
    )
    gap_micros = micros_between(
        "earlier.transaction_created_at", "transaction_created_at"
    )
    duplicates = (
        scan_groups(
            charges,
            charge_keys,
            order_cols,
            {"earlier": lag_row(*order_cols)},
            drop_copies=True,
        )
        .where(gap_micros <= max_gap_seconds * MICROS_PER_SECOND)
        .withColumn("previous_transaction_id", F.col("earlier.transaction_id"))
    )
    refund_flags = refunds.groupBy("transaction_id").agg(F.lit(True))
    for join_key, prefix in (
        ("transaction_id", "this"),
        ("previous_transaction_id", "previous"),
    ):
        duplicates = duplicates.join(
            refund_flags.toDF(join_key, f"{prefix}_refunded"), join_key, "left"
        )
    is_refunded = F.coalesce("this_refunded", "previous_refunded", F.lit(False))
    return duplicates.select(
        "transaction_id",
        "previous_transaction_id",
        "merchant_id",
        "currency",
        "amount",
        (gap_micros / MICROS_PER_SECOND).alias("gap_seconds"),
        is_refunded.alias("is_refunded"),
    )


def summarize_dispute_outcomes(
    disputes: DataFrame, payments: DataFrame, merchants: DataFrame, now: datetime
) -> DataFrame:
    """Compute win rate, open and overdue cases, and median days to close by reason and tier."""
    group_cols = ["dispute_reason", "merchant_tier"]
    distinct_cases = disputes.select(
        "dispute_id",
        "transaction_id",
        normalize_lower("dispute_reason").alias("dispute_reason"),
        normalize_lower("dispute_status").alias("status"),
        "evidence_due_at",
        micros_between("dispute_created_at", "closed_at").alias("micros_open"),
    ).distinct()
    merchant_lookup = payments.select("transaction_id", "merchant_id")
    with_merchant = materialize(
        prefiltered_lookup_join(
            distinct_cases, merchant_lookup, "transaction_id", disputes
        )
    )
    cases = lookup_join(
        with_merchant, merchants.select("merchant_id", "merchant_tier"), "merchant_id"
    )

    status = F.col("status")
    won_count = F.count_if(status == WON)
    lost_count = F.count_if(status == LOST)
    counts = cases.groupBy(*group_cols).agg(
        F.count("*").alias("cases"),
        won_count.alias("won"),
        lost_count.alias("lost"),
        F.count_if(status.isin(NEEDS_RESPONSE, UNDER_REVIEW)).alias("open_cases"),
        F.count_if((status == NEEDS_RESPONSE) & (F.col("evidence_due_at") < now)).alias(
            "overdue"
        ),
        ratio(won_count, won_count + lost_count).alias("win_rate"),
    )
    medians = exact_median(
        cases.where(status.isin(WON, LOST)), group_cols, "micros_open"
    ).select(
        *group_cols, (F.col("median") / MICROS_PER_DAY).alias("median_days_to_close")
    )
    return null_safe_left_join(counts, medians, group_cols)


def compute_weekly_cohorts(
    payments: DataFrame,
    refunds: DataFrame,
    disputes: DataFrame,
    as_of: date,
    max_weeks: int = 12,
) -> DataFrame:
    """Compute cumulative refund and dispute rates by age for weekly cohorts of successful payments.

    ``is_mature`` is true if the entire cohort has reached that age by ``as_of``. Payments are
    pre-aggregated by weeks to first refund and first dispute before being exploded by age.
    """

    def full_weeks_until(event_col: str) -> Column:
        elapsed_micros = F.greatest(
            micros_between("transaction_created_at", event_col), F.lit(0)
        )
        full_weeks = F.least(
            integer_divide(elapsed_micros, MICROS_PER_WEEK), F.lit(max_weeks)
        )
        return F.when(F.col(event_col).isNotNull(), full_weeks)

    first_events = (
        union_by_name([refunds, disputes])
        .groupBy("transaction_id")
        .agg(
            F.min("refund_created_at").alias("refunded_at"),
            F.min("dispute_created_at").alias("disputed_at"),
        )
    )
    week_start = F.date_sub("transaction_date", F.weekday("transaction_date"))
    successful_payments = payments.where(is_succeeded()).select(
        "transaction_id", "transaction_created_at", week_start.alias("cohort_week")
    )
    counts_by_delay = (
        deduplicate_by_key(successful_payments, "transaction_id")
        .join(first_events, "transaction_id", "left")
        .groupBy(
            "cohort_week",
            full_weeks_until("refunded_at").alias("refund_wait"),
            full_weeks_until("disputed_at").alias("dispute_wait"),
        )
        .count()
    )
    age = F.col("age_weeks")
    cohort_size = F.sum("count")
    refunded_count = count_sum("count", F.col("refund_wait") < age)
    disputed_count = count_sum("count", F.col("dispute_wait") < age)
    return (
        counts_by_delay.withColumn(
            "age_weeks", F.explode(F.sequence(F.lit(1), F.lit(max_weeks)))
        )
        .groupBy("cohort_week", "age_weeks")
        .agg(
            cohort_size.alias("payments"),
            refunded_count.alias("refunded"),
            disputed_count.alias("disputed"),
            ratio(refunded_count, cohort_size).alias("refund_rate"),
            ratio(disputed_count, cohort_size).alias("dispute_rate"),
            (F.date_add("cohort_week", (age + 1) * 7) <= as_of).alias("is_mature"),
        )
    )
