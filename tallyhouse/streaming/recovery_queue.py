"""Streaming consumer that routes failed payments to their recovery action."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.events.stages import FAILED, is_stage_event
from tallyhouse.functions.json_objects import parse_object, get_string_member
from tallyhouse.functions.text import normalize_lower
from tallyhouse.models.vocabulary import is_recoverable
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.warehouse import Table, Warehouse
from tallyhouse.streaming.consumer import Consumer, append_new_events


class RecoveryQueue(Consumer):
    """Writes deduplicated failure events, partitioned by date and route.

    A recoverable code is routed to ``recover``, any other known code to ``drop``, and a missing or
    unknown code to ``review``. An event keeps its first route, even if the lookup changes later.
    """

    table = Table(
        "recovery_queue",
        "Failed payments with their recovery action and route.",
        day_column="event_date",
        split_by=("route",),
    )

    def __init__(self, warehouse: Warehouse, failure_reasons: DataFrame):
        super().__init__(warehouse)
        self.failure_reasons = failure_reasons

    def narrow(self, df: DataFrame) -> DataFrame:
        return df.where(is_stage_event(FAILED)).select(
            "event_id",
            F.col("object_id").alias("transaction_id"),
            "customer_id",
            F.col("event_created_at").alias("failed_at"),
            parse_object(F.col("payload_json"), ["failure_code"]).alias("payload"),
            "event_date",
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        raw_failures_df = batch_df.withColumn(
            "failure_code", get_string_member(F.col("payload"), "failure_code")
        )
        failures_df = raw_failures_df.withColumn(
            "failure_code", normalize_lower("failure_code")
        )
        route = (
            F.when(is_recoverable(), "recover")
            .when(F.col("failure_recoverability").isNotNull(), "drop")
            .otherwise("review")
        )
        routed_df = lookup_join(
            failures_df, self.failure_reasons, "failure_code"
        ).select(
            "event_id",
            "transaction_id",
            "customer_id",
            "failed_at",
            "failure_code",
            "recovery_action",
            route.alias("route"),
            "event_date",
        )
        append_new_events(self.warehouse, self.table, routed_df)

    def output_of(self, route: str) -> DataFrame:
        """Return the events for one route. Partition pruning skips all other routes."""
        return self.warehouse.read(self.table).where(F.col("route") == route)
