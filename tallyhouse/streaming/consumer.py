"""Base consumer that applies each micro-batch of a stream to warehouse tables."""

from abc import ABC, abstractmethod
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.ranking import deduplicate_by_key
from tallyhouse.sources.scratch import cached
from tallyhouse.sources.typed_files import Feed
from tallyhouse.sources.warehouse import Table, Warehouse, collect_distinct_dates


class Consumer(ABC):
    """Keeps ``table`` up to date from a stream of staged rows.

    Spark replays the in-flight micro-batch after a restart, so ``apply`` must be idempotent,
    even if the previous attempt only partially completed.
    """

    table: Table

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def narrow(self, df: DataFrame) -> DataFrame:
        """Select the required rows and columns. The selection is pushed down to the file scan."""
        return df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        """Update the tables with one micro-batch, as returned by ``narrow``."""

    def settle(self) -> None:
        """Complete pending work after the stream is drained, even if no new files arrived."""

    def start(self, feed: Feed, trigger_interval: str | None = None) -> StreamingQuery:
        """Resume from the last checkpoint and run every ``trigger_interval``, e.g. "5 minutes".

        Without an interval, the query processes all available data and then stops.
        """
        spark_context = self.warehouse.spark.sparkContext

        def process_batch(files_df: DataFrame, batch_number: int) -> None:
            # Batch numbers restart with a new checkpoint, so prefix them with the unique query ID.
            batch_id = f"{spark_context.getLocalProperty('sql.streaming.queryId')}/{batch_number}"
            self.apply(self.narrow(feed.read(files_df)), batch_id)

        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            feed.files.writeStream.foreachBatch(process_batch)
            .option(
                "checkpointLocation",
                self.warehouse.root / f"_checkpoints/{self.table.name}",
            )
            .trigger(**trigger)
            .start()
        )

    def drain(self, feed: Feed) -> DataFrame:
        """Process all data that arrived since the last run and return the target table."""
        self.start(feed).awaitTermination()
        if not self.warehouse.exists(self.table):
            empty_df = self.warehouse.spark.createDataFrame([], feed.files.schema)
            self.apply(self.narrow(feed.read(empty_df)), "no files yet")
        self.settle()
        return self.warehouse.read(self.table)


def append_new_events(
    warehouse: Warehouse, log_table: Table, events_df: DataFrame
) -> list[date]:
    """Deduplicate events, append those not yet in the log, and return the dates in ``events_df``.

    Duplicates share an event date, so only those date partitions are checked for existing IDs.
    """
    events_df = deduplicate_by_key(events_df, "event_id")
    if not warehouse.exists(log_table):
        warehouse.replace(log_table, events_df)
        return warehouse.days(log_table)
    warehouse.finish_rewrite(log_table)
    with cached(events_df) as deduplicated_df:
        dates = collect_distinct_dates(deduplicated_df, log_table.day_column)
        warehouse.append(
            log_table,
            deduplicated_df.join(
                warehouse.read(log_table, dates), "event_id", "left_anti"
            ),
        )
    return dates
