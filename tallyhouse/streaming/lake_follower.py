"""Incremental loading of the raw daily tables as batches land in the lake."""

from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.plans.loading import load_batches
from tallyhouse.sources.lake import Lake, all_batches, batch_date_of
from tallyhouse.sources.raw_tables import RAW_TABLES
from tallyhouse.sources.schemas import BATCH_DATE, Source
from tallyhouse.sources.typed_files import MAX_BYTES_PER_BATCH, Feed
from tallyhouse.sources.warehouse import Warehouse, collect_distinct_dates
from tallyhouse.streaming.consumer import Consumer


class IncrementalLakeLoader(Consumer):
    """Loads each date partition of a source table in which the stream discovers a new file.

    Partitions are always loaded in full, regardless of how their files span micro-batches.
    A partition that is still being written is recorded as pending and loaded once complete.
    """

    def __init__(self, warehouse: Warehouse, lake: Lake, source: Source):
        super().__init__(warehouse)
        self.table = RAW_TABLES[source]
        self.lake = lake
        self.source = source
        self._waiting = f"awaited_{source.dataset}"

    def feed(self, max_bytes_per_batch: int = MAX_BYTES_PER_BATCH) -> Feed:
        pattern = self.lake.root / all_batches(self.source)
        return Feed.of_paths(self.lake.spark, pattern, max_bytes_per_batch)

    def narrow(self, df: DataFrame) -> DataFrame:
        return df.select(batch_date_of("path").alias(BATCH_DATE))

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        self._load(collect_distinct_dates(batch_df, BATCH_DATE))

    def settle(self) -> None:
        self._load([])

    def _load(self, new_dates: list[date]) -> None:
        pending_dates = {
            *new_dates,
            *map(date.fromisoformat, self.warehouse.note(self._waiting, [])),
        }
        ready_dates = self.lake.present(self.source, pending_dates)
        if ready_dates or not self.warehouse.exists(self.table):
            load_batches(self.lake, self.warehouse, ready_dates, [self.source])
        self.warehouse.save_note(
            self._waiting, sorted(map(str, pending_dates.difference(ready_dates)))
        )
