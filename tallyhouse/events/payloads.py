"""Parse the JSON payloads of staged events. Duplicate events are counted once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.json_objects import (
    get_integer_member,
    get_member_types,
    get_object_member,
    parse_object,
    get_string_member,
)
from tallyhouse.sources.warehouse import Table

TYPED_EVENTS = Table(
    "typed_events",
    "Each event once, with the known keys of its payload as columns.",
    day_column="event_date",
    column_descriptions={
        "payload_state": "ok for one valid JSON object, missing for null, otherwise invalid.",
        "invalid_payload": "The payload, unchanged, if it is invalid; otherwise null.",
    },
)

INVALID_PAYLOADS = Table(
    "invalid_event_payloads",
    "Payloads that are not one valid JSON object, kept for inspection.",
)

_STRING_KEYS = ("currency", "status", "failure_code", "reason")


def parse_event_payloads(events: DataFrame) -> DataFrame:
    """Parse payloads into typed columns. Missing keys and type mismatches yield null."""
    envelope_cols = ["event_id", "event_type", "object_id", "event_created_at"]
    raw_json = F.col("payload_json")
    payload = F.col("payload")
    parsed = (
        events.select(*envelope_cols, "event_date", raw_json)
        .distinct()
        .withColumn(
            "payload",
            parse_object(raw_json, ["amount_minor", *_STRING_KEYS, "context"]),
        )
    )
    state = (
        F.when(raw_json.isNull(), "missing")
        .when(payload.isNull(), "invalid")
        .otherwise("ok")
    )
    return parsed.select(
        *envelope_cols,
        state.alias("payload_state"),
        get_integer_member(payload, "amount_minor").alias("amount_minor"),
        *(get_string_member(payload, key).alias(key) for key in _STRING_KEYS),
        get_string_member(
            get_object_member(payload, "context", ["channel"]), "channel"
        ).alias("channel"),
        F.when(payload.isNull(), raw_json).alias("invalid_payload"),
        "event_date",
    )


def profile_payload_keys(events: DataFrame) -> DataFrame:
    """Profile top-level payload keys and their JSON types by API version and event type.

    Returns event counts and first and last seen dates. Most payloads are exact repeats, so events
    are pre-aggregated by payload string to avoid parsing the same JSON for every event.
    """
    group_cols = ["api_version", "event_type"]
    payload_counts = (
        events.select("event_id", "event_date", *group_cols, "payload_json")
        .distinct()
        .groupBy(*group_cols, "payload_json")
        .agg(
            F.count("*").alias("event_count"),
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
        )
    )
    members = payload_counts.select(
        "*", F.inline(get_member_types(F.col("payload_json")))
    )
    return members.groupBy(
        *group_cols, F.col("key").alias("payload_key"), "json_type"
    ).agg(
        F.sum("event_count").alias("event_count"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
