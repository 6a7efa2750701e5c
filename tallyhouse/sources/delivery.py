"""Readers for source files delivered by upstream producers."""

from collections.abc import Collection, Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.lake import Lake, all_batches, table_folder
from tallyhouse.sources.raw_tables import RAW_TABLES, read_raw
from tallyhouse.sources.schemas import BATCH_DATE, FAILURE_REASONS, TRANSACTIONS, Source
from tallyhouse.sources.typed_files import MAX_BYTES_PER_BATCH, Feed, read_conformed
from tallyhouse.sources.warehouse import Warehouse

_LOOKUP_CSV = f"{FAILURE_REASONS.name}.csv"


class Delivery:
    """An input directory: a lake, a warehouse, or one Parquet file or directory per source table.

    The table ``raw_refunds`` may be named ``raw_refunds.parquet``, ``refunds.parquet`` or
    ``raw_refunds``. The failure lookup may also be ``failure_reasons.csv``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._warehouse = Warehouse(spark, path)
        self.folder = self._warehouse.root

    def _file_name(self, source: Source) -> str:
        """Resolve a table's file or directory name, falling back to the default if none exists."""
        candidates = [
            f"{source.name}.parquet",
            f"{source.dataset}.parquet",
            source.name,
        ]
        candidates.append(
            _LOOKUP_CSV if source is FAILURE_REASONS else table_folder(source)
        )
        return next(filter(self.folder.contains, candidates), candidates[0])

    def _is_stored(self, source: Source, name: str) -> bool:
        table = RAW_TABLES.get(source)
        return (
            name == source.name and table is not None and self._warehouse.exists(table)
        )

    def require(self, sources: Iterable[Source]) -> None:
        """Raise ``FileNotFoundError`` listing all missing source tables, if there are any."""
        names = map(self._file_name, sources)
        missing = [name for name in names if not self.folder.contains(name)]
        if missing:
            raise FileNotFoundError(
                f"{self.folder.path} lacks the source files {missing}"
            )

    def read(self, source: Source, days: Collection[date] | None = None) -> DataFrame:
        """Read a table with its declared schema, optionally filtering a daily table to ``days``."""
        return source.as_declared(self.read_conformed(source, days))

    def read_conformed(
        self, source: Source, days: Collection[date] | None = None
    ) -> DataFrame:
        """Like ``read``, but return the delivered columns instead of the declared ones."""
        name = self._file_name(source)
        # Prune partitions only for payments: other rows may be outside their event date partition.
        partition_dates = days if source is TRANSACTIONS else None
        if self._is_stored(source, name):
            df = read_raw(self._warehouse, source, partition_dates)
        elif name == table_folder(source):
            lake = Lake(self.spark, self.folder.path)
            df = lake.read(
                source,
                lake.days(source) if partition_dates is None else partition_dates,
            )
            df = df.drop(BATCH_DATE)
        elif name == _LOOKUP_CSV:
            df = read_failure_lookup(self.spark, self.folder / name)
        else:
            df = read_conformed(self.spark, source, [self.folder / name])
        return df if days is None else source.on_days(df, days)

    def stream(
        self, source: Source, max_bytes_per_batch: int = MAX_BYTES_PER_BATCH
    ) -> Feed:
        """Read a table's files as a stream with its declared schema."""
        name = self._file_name(source)
        if self._is_stored(source, name):
            raise ValueError(
                "a stream follows delivered files or a lake, not a warehouse's tables"
            )
        # The streaming file source rejects a single file path but accepts a glob that matches it.
        pattern = all_batches(source) if name == table_folder(source) else f"{{{name}}}"
        return Feed.of_rows(
            self.spark, source, self.folder / pattern, max_bytes_per_batch
        )


def read_failure_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read the manually maintained failure lookup from a UTF-8 CSV file (RFC 4180) with a header.

    Quoted text is preserved exactly, but empty notes become null. A mismatched header or a row
    with the wrong number of fields raises an error.
    """
    lookup = spark.read.schema(FAILURE_REASONS.schema).csv(
        str(path),
        header=True,
        enforceSchema=False,
        multiLine=True,
        escape='"',
        # By default Spark would read a quoted empty field as null too.
        nullValue="\0",
        encoding="UTF-8",
        mode="FAILFAST",
    )
    return lookup.withColumn("notes", F.nullif("notes", F.lit("")))
