"""Batch event processing jobs that read from a directory of source files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.events import derivation, payloads, replay
from tallyhouse.events.derivation import (
    DERIVED_EVENTS,
    PAYMENT_OBJECT,
    UNMATCHED_RECORDS,
)
from tallyhouse.models.lineage import Models
from tallyhouse.sources.scratch import materialized
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def payment_lifecycle_events(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Derive lifecycle events for every payment and merge the new ones into the event log."""
    models = Models.from_files(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    derivation.merge_into_event_log(
        warehouse, derivation.derive_lifecycle_events(models.stg_transactions)
    )
    event_log = warehouse.read(DERIVED_EVENTS).drop("event_date")
    return event_log.where(F.col("object_type") == PAYMENT_OBJECT)


def refund_dispute_events(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge refund and dispute events into the event log; quarantine records that match no payment."""
    models = Models.from_files(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    refunds = models.stg_refunds_with_minor_units
    disputes = models.stg_disputes
    with_parties = derivation.join_payment_parties(
        refunds, disputes, models.stg_transactions
    )
    with materialized(with_parties) as records:
        derivation.merge_into_event_log(
            warehouse, derivation.derive_record_events(records)
        )
        unmatched = warehouse.publish(
            UNMATCHED_RECORDS, derivation.get_unmatched_records(records)
        )
    if count := unmatched.count():
        log.warning(
            "%d records name an unknown payment; see %s", count, UNMATCHED_RECORDS.name
        )
    event_log = warehouse.read(DERIVED_EVENTS).drop("event_date")
    return event_log.where(F.col("object_type") != PAYMENT_OBJECT)


def event_payload_parse(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Store deduplicated events with typed payload columns, and quarantine invalid payloads."""
    models = Models.from_files(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    typed_events = warehouse.publish(
        payloads.TYPED_EVENTS, payloads.parse_event_payloads(models.stg_events)
    )
    invalid_events = typed_events.where(F.col("payload_state") == "invalid").select(
        "event_id",
        "event_type",
        "event_created_at",
        F.col("invalid_payload").alias("payload_json"),
    )
    warehouse.replace(payloads.INVALID_PAYLOADS, invalid_events.hint("rebalance"))
    return typed_events.drop("invalid_payload", "event_date")


def event_payload_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the payload keys and JSON types per API version and event type to track schema drift."""
    return payloads.profile_payload_keys(Models.from_files(spark, data_dir).stg_events)


def event_replay_state(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Replay the event log to rebuild and store the latest state of every payment."""
    states = replay.get_latest_states(Models.from_files(spark, data_dir).stg_events)
    return Warehouse(spark, warehouse_dir).publish(replay.REPLAYED_STATES, states)


def event_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the event log with the transaction table and list mismatched payments."""
    models = Models.from_files(spark, data_dir)
    return replay.find_state_mismatches(
        replay.get_latest_states(models.stg_events), models.stg_transactions
    )


def payment_state_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and average duration of each payment state transition."""
    return replay.summarize_transitions(Models.from_files(spark, data_dir).stg_events)
