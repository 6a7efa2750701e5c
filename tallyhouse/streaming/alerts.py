"""Alerts for spikes in a merchant's payment failures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.events.stages import FAILED, SUCCEEDED, is_stage_event
from tallyhouse.functions.numbers import ratio
from tallyhouse.functions.times import to_utc_date, expand_dates
from tallyhouse.sources.warehouse import Table, Warehouse
from tallyhouse.streaming.consumer import Consumer, append_new_events

WINDOW_DURATION = "60 minutes"
SLIDE_DURATION = "15 minutes"


class FailureSpikeAlerts(Consumer):
    """Alert per merchant and one-hour sliding window when failure count and rate meet thresholds.

    An alert is retracted if late-arriving successes bring the failure rate below the threshold.
    """

    table = Table(
        "failure_spike_alerts",
        "Sliding hours in which most of a merchant's payments failed.",
        day_column="window_date",
    )
    seen = Table(
        "resolved_events", "The events behind the alerts.", day_column="event_date"
    )

    def __init__(
        self, warehouse: Warehouse, min_failures: int = 5, min_failure_rate: float = 0.5
    ):
        super().__init__(warehouse)
        self.min_failures = min_failures
        self.min_failure_rate = min_failure_rate

    def narrow(self, df: DataFrame) -> DataFrame:
        return df.where(
            is_stage_event(SUCCEEDED, FAILED) & F.col("merchant_id").isNotNull()
        ).select(
            "event_id",
            "event_date",
            "merchant_id",
            "event_created_at",
            is_stage_event(FAILED).alias("is_failed"),
        )

    def apply(self, batch: DataFrame, batch_id: str) -> None:
        # Windows can span midnight, so also recompute the previous day and read the next day's events.
        window_days = expand_dates(
            append_new_events(self.warehouse, self.seen, batch), before=1
        )
        alerts = self._alerts(
            self.warehouse.read(self.seen, expand_dates(window_days, after=1))
        )
        updated_alerts = alerts.where(F.col("window_date").isin(window_days))
        self.warehouse.replace_days(self.table, updated_alerts, window_days)

    def _alerts(self, events: DataFrame) -> DataFrame:
        window_counts = events.groupBy(
            "merchant_id", F.window("event_created_at", WINDOW_DURATION, SLIDE_DURATION)
        ).agg(F.count("*").alias("resolved"), F.count_if("is_failed").alias("failed"))
        failure_rate = ratio("failed", "resolved")
        is_spike = (F.col("failed") >= self.min_failures) & (
            failure_rate >= self.min_failure_rate
        )
        return window_counts.where(is_spike).select(
            "merchant_id",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "resolved",
            "failed",
            failure_rate.alias("failure_rate"),
            to_utc_date("window.start").alias("window_date"),
        )
