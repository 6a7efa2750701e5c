"""Streaming jobs that process all available source files and return the stored result.

``data_dir`` may point to a lake. Rerunning with the same ``warehouse_dir`` resumes from the
checkpoint and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import to_utc_date
from tallyhouse.models.lineage import Models
from tallyhouse.models.staging import stage_events, stage_transactions
from tallyhouse.operators.joins import union_by_name
from tallyhouse.plans.compaction import compact
from tallyhouse.plans.payment_versions import as_versions
from tallyhouse.session import run_concurrently
from tallyhouse.sources.delivery import Delivery
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.schemas import (
    DAILY_SOURCES,
    EVENTS,
    FAILURE_REASONS,
    LOAD_DATE,
    TRANSACTION_UPDATES,
    TRANSACTIONS,
    Source,
)
from tallyhouse.sources.typed_files import Feed
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.alerts import FailureSpikeAlerts
from tallyhouse.streaming.daily_totals import DailyTotals
from tallyhouse.streaming.event_log import DailyEventCounts, EventLog
from tallyhouse.streaming.lake_follower import IncrementalLakeLoader
from tallyhouse.streaming.outcomes import PaymentOutcomes
from tallyhouse.streaming.recovery_queue import RecoveryQueue
from tallyhouse.streaming.sessions import CheckoutSessions


def _build_event_feed(spark: SparkSession, data_dir: str) -> Feed:
    return Delivery(spark, data_dir).stream(EVENTS).transform(stage_events)


def stream_event_ingest(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest webhook events into a deduplicated, append-only log."""
    return EventLog(Warehouse(spark, warehouse_dir)).drain(
        _build_event_feed(spark, data_dir)
    )


def stream_daily_event_counts(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Count on-time and late-arriving events by date and type."""
    return DailyEventCounts(Warehouse(spark, warehouse_dir)).drain(
        _build_event_feed(spark, data_dir)
    )


def stream_daily_totals_upsert(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert payments and their updates, and maintain daily totals by currency and status."""
    delivery = Delivery(spark, data_dir)
    originals_feed, updates_feed = (
        delivery.stream(source)
        .transform(stage_transactions)
        .transform(as_versions, original=source is TRANSACTIONS)
        for source in (TRANSACTIONS, TRANSACTION_UPDATES)
    )
    return DailyTotals(Warehouse(spark, warehouse_dir)).drain(
        originals_feed.union(updates_feed)
    )


def stream_payment_outcomes(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Match each created payment with its outcome, or report a timeout after 15 minutes."""
    consumer = PaymentOutcomes(Warehouse(spark, warehouse_dir))
    return consumer.drain(_build_event_feed(spark, data_dir)).drop(
        consumer.table.day_column
    )


def stream_failure_spike_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    min_failures: int = 5,
    min_failure_rate: float = 0.5,
) -> DataFrame:
    """Alert on spikes in a merchant's payment failures within a one-hour sliding window."""
    consumer = FailureSpikeAlerts(
        Warehouse(spark, warehouse_dir), min_failures, min_failure_rate
    )
    return consumer.drain(_build_event_feed(spark, data_dir)).drop(
        consumer.table.day_column
    )


def stream_checkout_sessions(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Sessionize each customer's payment events and flag sessions abandoned after a failure."""
    consumer = CheckoutSessions(Warehouse(spark, warehouse_dir))
    return consumer.drain(_build_event_feed(spark, data_dir)).drop(
        consumer.table.day_column
    )


def stream_recovery_queue(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Route each failed-payment event to its recovery action using the failure reason lookup."""
    failure_reasons = Delivery(spark, data_dir).read(FAILURE_REASONS)
    consumer = RecoveryQueue(Warehouse(spark, warehouse_dir), failure_reasons)
    return consumer.drain(_build_event_feed(spark, data_dir)).drop(
        consumer.table.day_column
    )


def stream_lake_load(
    spark: SparkSession, *, lake_dir: str, warehouse_dir: str
) -> DataFrame:
    """Load daily batches delivered or redelivered since the last run; return counts for all dates."""
    lake = Lake(spark, lake_dir)
    warehouse = Warehouse(spark, warehouse_dir)

    def load_and_count(source: Source) -> DataFrame:
        loader = IncrementalLakeLoader(warehouse, lake, source)
        loaded_df = loader.drain(loader.feed())
        return loaded_df.groupBy(F.lit(source.name).alias("table_name"), LOAD_DATE).agg(
            F.count("*").alias("row_count"),
            F.count_distinct(source.key).alias("distinct_ids"),
        )

    return union_by_name(run_concurrently(spark, load_and_count, DAILY_SOURCES))


def staged_daily_activity(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage daily tables and ingest events without a raw load; report daily counts and time ranges."""
    models = Models.from_files(spark, data_dir)
    view_names = ("stg_transactions", "stg_refunds", "stg_disputes")
    staged_dfs = {name: models.named(name) for name in view_names}
    staged_dfs["event_log"] = stream_event_ingest(
        spark, data_dir, warehouse_dir=warehouse_dir
    )
    return union_by_name(
        df.groupBy(
            F.lit(name).alias("model"), to_utc_date(time_column).alias("activity_date")
        ).agg(
            F.count("*").alias("row_count"),
            F.min(time_column).alias("first_at"),
            F.max(time_column).alias("last_at"),
            F.max("record_created_at").alias("last_recorded_at"),
        )
        for (name, df), time_column in zip(
            staged_dfs.items(), (s.time_column for s in DAILY_SOURCES)
        )
    )


def event_log_compaction(
    spark: SparkSession, *, warehouse_dir: str, target_mb: float = 128
) -> DataFrame:
    """Compact small files in each event log partition; report row and file counts per date."""
    warehouse = Warehouse(spark, warehouse_dir)
    sort_columns = ("event_created_at", "event_id")
    file_stats_df = compact(
        warehouse, EventLog.table, sort_columns, int(target_mb * 2**20)
    )
    events_by_date = warehouse.read(EventLog.table).groupBy("event_date")
    arrival_dates = F.collect_set(F.struct(to_utc_date("record_created_at")))
    return events_by_date.agg(
        F.size(arrival_dates).cast("long").alias("deliveries"),
        F.count("*").alias("row_count"),
        F.count_distinct("event_id").alias("distinct_events"),
    ).join(file_stats_df, "event_date")
