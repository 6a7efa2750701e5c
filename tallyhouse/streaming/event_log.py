"""Streaming consumers for the event log and daily event counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import MICROS_PER_HOUR, micros_between
from tallyhouse.sources.layout import whole_days
from tallyhouse.sources.warehouse import Table
from tallyhouse.streaming.consumer import Consumer, append_new_events

LATE_AFTER_HOURS = 48


class EventLog(Consumer):
    """An append-only log that stores each event once, however late it or its duplicates arrive."""

    table = Table("event_log", "Every webhook event, once.", day_column="event_date")

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        append_new_events(self.warehouse, self.table, batch_df)


class DailyEventCounts(Consumer):
    """Counts events by date and type, separating those recorded more than 48 hours late."""

    table = Table(
        "daily_event_counts",
        "Punctual and late events per day and type.",
        day_column="event_date",
        layout=whole_days,
    )
    seen = Table(
        "counted_events",
        "The events behind daily_event_counts.",
        day_column="event_date",
    )

    def narrow(self, df: DataFrame) -> DataFrame:
        delay_us = micros_between("event_created_at", "record_created_at")
        is_late = F.coalesce(
            delay_us > LATE_AFTER_HOURS * MICROS_PER_HOUR, F.lit(False)
        )
        return df.select(
            "event_id", "event_date", "event_type", is_late.alias("is_late")
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        batch_dates = append_new_events(self.warehouse, self.seen, batch_df)
        counts_df = (
            self.warehouse.read(self.seen, batch_dates)
            .groupBy("event_date", "event_type")
            .agg(
                F.count_if(~F.col("is_late")).alias("on_time_events"),
                F.count_if("is_late").alias("late_events"),
            )
        )
        self.warehouse.replace_days(self.table, counts_df, batch_dates)
