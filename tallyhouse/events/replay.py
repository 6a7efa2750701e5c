"""Replay staged events. Results are unaffected by duplicates or arrival order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.events.stages import (
    CREATED,
    STAGES,
    is_stage_event,
    stage_to_rank,
    event_stage,
    rank_to_stage,
    rank_to_status,
)
from tallyhouse.functions.numbers import ratio
from tallyhouse.functions.times import micros_between
from tallyhouse.operators.ordered import lead_row, scan_groups
from tallyhouse.operators.ranking import deduplicate_by_key
from tallyhouse.sources.warehouse import Table

REPLAYED_STATES = Table(
    "replayed_payment_states", "Each payment's latest state by the event log."
)


def _steps(events: DataFrame) -> DataFrame:
    return events.where(is_stage_event(*STAGES)).select(
        F.col("object_id").alias("transaction_id"),
        F.col("event_created_at").alias("at"),
        stage_to_rank(event_stage()).alias("rank"),
        "event_id",
    )


def get_latest_states(events: DataFrame) -> DataFrame:
    """Return each payment's latest status, first and last event times, and event count."""
    # Pack time and rank into one number so a hash aggregation finds the latest event without a sort.
    max_sort_key = F.max(F.unix_micros("at") * len(STAGES) + F.col("rank"))
    return (
        _steps(events)
        .distinct()
        .groupBy("transaction_id")
        .agg(
            rank_to_status(F.pmod(max_sort_key, len(STAGES)).cast("int")).alias(
                "status"
            ),
            F.min("at").alias("first_event_at"),
            F.max("at").alias("last_event_at"),
            F.count("*").alias("event_count"),
            F.bool_or(F.col("rank") == STAGES.index(CREATED)).alias("has_created"),
        )
    )


def find_state_mismatches(states: DataFrame, payments: DataFrame) -> DataFrame:
    """Reconcile ``get_latest_states`` output with staged payments and classify each mismatch."""
    table_states = payments.select(
        "transaction_id",
        F.col("status").alias("table_status"),
        F.lit(True).alias("in_table"),
    )
    log_states = states.select(
        "transaction_id", F.col("status").alias("log_status"), "has_created"
    )
    finding = (
        F.when(F.isnull("log_status"), "no_events")
        .when(F.isnull("in_table"), "no_transaction")
        .when(~F.col("table_status").eqNullSafe(F.col("log_status")), "status_differs")
        .when(~F.col("has_created"), "no_created_event")
    )
    return (
        deduplicate_by_key(table_states, "transaction_id")
        .join(log_states, "transaction_id", "full")
        .select(
            "transaction_id", finding.alias("finding"), "table_status", "log_status"
        )
        .where(F.col("finding").isNotNull())
    )


def summarize_transitions(events: DataFrame) -> DataFrame:
    """Return the count, share and mean duration of each stage transition, including to ``end``."""
    with_next = scan_groups(
        _steps(events),
        keys=["transaction_id"],
        order=["at", "rank", "event_id"],
        scans={"next": lead_row("at", "rank")},
        drop_copies=True,
    )
    transitions = with_next.groupBy("rank", F.col("next.rank").alias("next_rank")).agg(
        F.count("*").alias("step_count"),
        F.avg(micros_between("at", "next.at")).alias("micros"),
    )
    return transitions.select(
        rank_to_stage(F.col("rank")).alias("from_state"),
        F.coalesce(rank_to_stage(F.col("next_rank")), F.lit("end")).alias("to_state"),
        "step_count",
        ratio("step_count", F.sum("step_count").over(Window.partitionBy("rank"))).alias(
            "share"
        ),
        (F.col("micros") / 1000).alias("mean_ms"),
    )
