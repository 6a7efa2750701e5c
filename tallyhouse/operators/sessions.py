"""Sessionization of events based on an inactivity gap.

Spark's ``session_window`` sorts all rows for a key in one task. This module pre-aggregates them
into gap-sized tumbling windows, so the time range bounds the row count of even the hottest key.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.times import MICROS_PER_MINUTE, micros_between


@dataclass(frozen=True)
class Sessions:
    """Builds sessions per ``keys``, with start and end times and the aggregates in ``totals``.

    Aggregates must be counts or sums. A gap of exactly ``gap_minutes`` does not end a session.
    """

    keys: Sequence[str]
    time: str
    gap_minutes: int
    totals: Mapping[str, Column]

    def of(self, df: DataFrame) -> DataFrame:
        """Sessionize ``df`` and return one row per session."""
        return self.merge(self.pieces(df))

    def pieces(self, df: DataFrame) -> DataFrame:
        """Pre-aggregate events into partial sessions, one per key and gap-sized tumbling window."""
        time_window = F.window(self.time, f"{self.gap_minutes} minutes")
        aggregated_df = df.groupBy(*self.keys, time_window).agg(
            F.min(self.time).alias("session_start"),
            F.max(self.time).alias("session_end"),
            *(total.alias(name) for name, total in self.totals.items()),
        )
        return aggregated_df.drop("window")

    def merge(self, sessions_df: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Merge partial or existing sessions that overlap or are at most ``gap_minutes`` apart.

        ``extra_aggs`` are additional aggregates over the rows merged into each session.
        """
        window = Window.partitionBy(*self.keys).orderBy("session_start", "session_end")
        max_prior_end = F.max("session_end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = (
            micros_between(max_prior_end, "session_start")
            > self.gap_minutes * MICROS_PER_MINUTE
        )
        return (
            sessions_df.withColumn("_opens", is_new_session)
            .withColumn("_number", F.count_if("_opens").over(window))
            .groupBy(*self.keys, "_number")
            .agg(
                F.min("session_start").alias("session_start"),
                F.max("session_end").alias("session_end"),
                *(F.sum(name).alias(name) for name in self.totals),
                *extra_aggs,
            )
            .drop("_number")
        )
