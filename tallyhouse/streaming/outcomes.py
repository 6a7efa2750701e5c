"""Streaming consumer that matches created payments with their outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.events.stages import (
    CANCELED,
    CREATED,
    FAILED,
    SUCCEEDED,
    is_stage_event,
    event_stage,
)
from tallyhouse.functions.times import (
    MICROS_PER_MINUTE,
    micros_between,
    to_utc_date,
    expand_dates,
)
from tallyhouse.operators.joins import lookup_join, bloom_semi_join
from tallyhouse.sources.scratch import cached
from tallyhouse.sources.warehouse import Table, collect_distinct_dates
from tallyhouse.streaming.consumer import Consumer, append_new_events

TIMEOUT_MINUTES = 15


class PaymentOutcomes(Consumer):
    """Matches each created payment with its first outcome within 15 minutes of creation.

    A payment is reported as ``timeout`` until a matching outcome arrives and updates the row.
    """

    table = Table(
        "payment_outcomes",
        "Each created payment and its first outcome.",
        day_column="created_date",
    )
    seen = Table(
        "outcome_events",
        "The outcomes behind payment_outcomes.",
        day_column="event_date",
    )

    def narrow(self, df: DataFrame) -> DataFrame:
        return df.where(is_stage_event(CREATED, SUCCEEDED, FAILED, CANCELED)).select(
            "event_id",
            "event_date",
            F.col("object_id").alias("transaction_id"),
            F.col("event_created_at").alias("at"),
            event_stage().alias("stage"),
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        warehouse = self.warehouse
        warehouse.finish_rewrite(self.table)
        append_new_events(
            warehouse, self.seen, batch_df.where(F.col("stage") != CREATED)
        )
        with cached(self._payments_touched_by(batch_df)) as affected_df:
            dates = collect_distinct_dates(affected_df, "created_date", "stored_date")
            result_df = self._with_outcomes(
                affected_df, warehouse.read(self.seen, expand_dates(dates, after=1))
            )
            if warehouse.exists(self.table):
                existing_df = warehouse.read(self.table, dates)
                result_df = result_df.unionByName(
                    existing_df.join(affected_df, "transaction_id", "left_anti")
                )
            warehouse.rewrite_days(self.table, result_df, dates)

    def _payments_touched_by(self, batch_df: DataFrame) -> DataFrame:
        """Return the batch's payments that have a known creation time, keeping the earliest."""
        created_at = F.min(F.when(F.col("stage") == CREATED, F.col("at")))
        affected_df = batch_df.groupBy("transaction_id").agg(
            created_at.alias("created_at")
        )
        if self.warehouse.exists(self.table):
            existing_df = bloom_semi_join(
                self.warehouse.read(self.table), batch_df, "transaction_id"
            )
            stored_times_df = existing_df.select(
                "transaction_id", F.col("created_at").alias("stored_at")
            )
            affected_df = affected_df.join(stored_times_df, "transaction_id", "left")
        else:
            affected_df = affected_df.withColumn(
                "stored_at", F.lit(None).cast("timestamp")
            )
        earliest_created_at = F.least("created_at", "stored_at")
        return affected_df.where(earliest_created_at.isNotNull()).select(
            "transaction_id",
            earliest_created_at.alias("created_at"),
            to_utc_date(earliest_created_at).alias("created_date"),
            to_utc_date("stored_at").alias("stored_date"),
        )

    @staticmethod
    def _with_outcomes(payments_df: DataFrame, outcomes_df: DataFrame) -> DataFrame:
        latency_us = micros_between("created_at", "at")
        within_timeout_df = lookup_join(
            outcomes_df, payments_df, "transaction_id", "inner"
        ).where(latency_us.between(0, TIMEOUT_MINUTES * MICROS_PER_MINUTE))
        first_outcomes_df = (
            within_timeout_df.groupBy("transaction_id")
            .agg(F.min(F.struct("at", "event_id", "stage")).alias("first"))
            .select("transaction_id", "first.at", "first.stage")
        )
        return payments_df.join(first_outcomes_df, "transaction_id", "left").select(
            "transaction_id",
            "created_at",
            F.coalesce("stage", F.lit("timeout")).alias("outcome"),
            F.col("at").alias("outcome_at"),
            latency_us.alias("latency_us"),
            "created_date",
        )
