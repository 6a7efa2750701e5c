"""Derive webhook-style events from payments, refunds and disputes, and merge them into a log.

Event IDs are computed deterministically from the object ID and event type, so reruns are idempotent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.events import stages
from tallyhouse.functions.ids import deterministic_id
from tallyhouse.functions.json_objects import to_compact_json
from tallyhouse.functions.times import to_utc_date
from tallyhouse.models.vocabulary import (
    CANCELED,
    REQUIRES_ACTION,
    SUCCEEDED,
    failed,
    is_succeeded,
)
from tallyhouse.operators.joins import (
    prefiltered_lookup_join,
    bloom_semi_join,
    union_by_name,
)
from tallyhouse.sources.layout import in_order
from tallyhouse.sources.scratch import cached
from tallyhouse.sources.warehouse import Table, Warehouse, collect_distinct_dates

PAYMENT_OBJECT = "payment_intent"

DERIVED_EVENTS = Table(
    "derived_events",
    "Events derived from payments, refunds and disputes, each once.",
    day_column="event_date",
    sort_by=("event_created_at", "event_id"),
    layout=in_order,
)

UNMATCHED_RECORDS = Table(
    "records_without_payment",
    "Refunds and disputes that gave no event, because their payment is unknown.",
)


def _build_event_envelope(events: DataFrame, payload: Column) -> DataFrame:
    """Build the common envelope from each event's type, object, customer, merchant and timestamp."""
    return events.select(
        deterministic_id("evt_", F.concat("object_id", F.lit(":"), "event_type")).alias(
            "event_id"
        ),
        "event_type",
        "object_type",
        "object_id",
        "transaction_id",
        "customer_id",
        "merchant_id",
        "event_created_at",
        F.lit("synthetic-v1").alias("api_version"),
        F.lit(False).alias("livemode"),
        F.lit("synthetic").alias("source_system"),
        payload.alias("payload_json"),
        F.col("event_created_at").alias("record_created_at"),
    )


def derive_lifecycle_events(payments: DataFrame) -> DataFrame:
    """Derive the lifecycle events for each staged payment.

    Each payment emits a created event at ``transaction_created_at`` and a final status event
    ``processing_time_ms`` later. Successful payments also emit a processing event at 55% of that
    interval. Unknown statuses are treated as processing.
    """

    def build_stage_event(stage: Column, offset_permille: int) -> Column:
        offset_micros = F.coalesce("processing_time_ms", F.lit(0)) * offset_permille
        event_time = F.timestamp_micros(
            F.unix_micros("transaction_created_at") + offset_micros
        )
        return F.struct(stage.alias("stage"), event_time.alias("event_created_at"))

    last_stage = (
        F.when(failed(), stages.FAILED)
        .when(
            F.col("status").isin(SUCCEEDED, CANCELED, REQUIRES_ACTION), F.col("status")
        )
        .otherwise(stages.PROCESSING)
    )
    stage_events = F.array(
        build_stage_event(F.lit(stages.CREATED), 0),
        build_stage_event(F.when(is_succeeded(), stages.PROCESSING), 550),
        build_stage_event(last_stage, 1000),
    )
    stage = F.col("stage")
    status = stages.rank_to_status(stages.stage_to_rank(stage))
    creation_fields = {
        "amount_minor": F.col("amount_minor"),
        "currency": F.col("currency"),
    }
    failure_fields = {"failure_code": F.col("failure_code")}
    payload = (
        F.when(
            stage == stages.CREATED, to_compact_json(**creation_fields, status=status)
        )
        .when(stage == stages.FAILED, to_compact_json(status=status, **failure_fields))
        .otherwise(to_compact_json(status=status))
    )
    deduplicated = payments.select(
        "transaction_id",
        "customer_id",
        "merchant_id",
        "transaction_created_at",
        "processing_time_ms",
        "amount_minor",
        "currency",
        "status",
        "failure_code",
    ).distinct()
    exploded = deduplicated.select("*", F.inline(stage_events)).where(stage.isNotNull())
    events = exploded.withColumns(
        {
            "event_type": F.concat(F.lit(stages.PAYMENT_EVENT_PREFIX), stage),
            "object_type": F.lit(PAYMENT_OBJECT),
            "object_id": F.col("transaction_id"),
        }
    )
    return _build_event_envelope(events, payload)


def join_payment_parties(
    refunds: DataFrame, disputes: DataFrame, payments: DataFrame
) -> DataFrame:
    """Deduplicate refunds and disputes, and join each to its payment's customer and merchant IDs.

    ``has_payment`` indicates whether a payment matched. ``refunds`` must include ``amount_minor``.
    """

    def normalize_records(
        df: DataFrame, object_type: str, event_type: str
    ) -> DataFrame:
        return df.select(
            F.lit(event_type).alias("event_type"),
            F.lit(object_type).alias("object_type"),
            F.col(f"{object_type}_id").alias("object_id"),
            "transaction_id",
            F.col(f"{object_type}_created_at").alias("event_created_at"),
            "amount_minor",
            "currency",
            F.col(f"{object_type}_status").alias("status"),
            F.col(f"{object_type}_reason").alias("reason"),
        )

    records = union_by_name(
        [
            normalize_records(refunds, "refund", "refund.created"),
            normalize_records(disputes, "dispute", "charge.dispute.created"),
        ]
    )
    parties = payments.select(
        "transaction_id", "customer_id", "merchant_id", F.lit(True).alias("has_payment")
    )
    joined = prefiltered_lookup_join(
        records.distinct(), parties, "transaction_id", records
    )
    return joined.fillna(False, ["has_payment"])


def derive_record_events(records: DataFrame) -> DataFrame:
    """Derive a creation event for each ``join_payment_parties`` record with a matching payment."""
    payload_fields = {
        name: F.col(name) for name in ("amount_minor", "currency", "status", "reason")
    }
    return _build_event_envelope(
        records.where("has_payment"), to_compact_json(**payload_fields)
    )


def get_unmatched_records(records: DataFrame) -> DataFrame:
    """Return the ``join_payment_parties`` records that match no payment and so produce no event."""
    return records.where("NOT has_payment").select(
        "object_type", "object_id", "transaction_id"
    )


def merge_into_event_log(warehouse: Warehouse, events: DataFrame) -> None:
    """Insert events not yet in the log, rewriting the affected date partitions to keep them sorted."""
    events = events.withColumn("event_date", to_utc_date("event_created_at"))
    if not warehouse.exists(DERIVED_EVENTS):
        warehouse.replace(DERIVED_EVENTS, events)
        return
    warehouse.finish_rewrite(DERIVED_EVENTS)
    existing_ids = bloom_semi_join(
        warehouse.read(DERIVED_EVENTS).select("event_id"), events, "event_id"
    )
    with cached(events.join(existing_ids, "event_id", "left_anti")) as new_events:
        affected_dates = collect_distinct_dates(new_events, "event_date")
        merged = warehouse.read(DERIVED_EVENTS, affected_dates).unionByName(new_events)
        warehouse.rewrite_days(DERIVED_EVENTS, merged, affected_dates)
