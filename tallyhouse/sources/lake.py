"""Raw data lake: unmodified source rows, stored in one directory per table and day.

Each batch is written to a staging directory and then moved into place. It is complete only once it
has a ``_SUCCESS`` marker. Re-ingesting a batch archives the previous version under ``_replaced``.
"""

import json
import uuid
from collections.abc import Collection, Iterable
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.times import date_range
from tallyhouse.operators.joins import union_by_name
from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import Folder
from tallyhouse.sources.layout import by_size, in_order
from tallyhouse.sources.schemas import BATCH_DATE, EVENTS, Source
from tallyhouse.sources.scratch import create_scratch_dir
from tallyhouse.sources.typed_files import (
    PathWithSchema,
    infer_schemas,
    build_scans_by_schema,
)

_EVENT_ORDER = ("event_created_at", "event_id")
_MARKER, _REPLACED = "_SUCCESS", "_replaced"


def table_folder(source: Source) -> str:
    return f"raw/{source.dataset}"


def batch_folder(source: Source, day: date) -> str:
    """Return the directory of a table's daily batch, relative to the lake root."""
    return f"{table_folder(source)}/{day:%Y/%m/%d}"


def all_batches(source: Source) -> str:
    """Return a glob pattern that matches every ``batch_folder`` of a table."""
    return f"{table_folder(source)}/[0-9][0-9][0-9][0-9]/[0-9][0-9]/[0-9][0-9]"


def batch_date_of(path_column: str) -> Column:
    """Extract the batch date from a column of file paths."""
    date_path = F.regexp_extract(path_column, r"(\d{4}/\d\d/\d\d)/[^/]+$", 1)
    return F.translate(date_path, "/", "-").cast("date")


class UnfinishedBatchError(OSError):
    """A batch write started but never completed, so the day's contents are unknown."""


class Lake:
    """Parquet batches stored under ``<root>/raw/<dataset>/YYYY/MM/DD``.

    The root defaults to a scratch directory that lasts for the lifetime of the Spark application.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = Folder(spark, root or create_scratch_dir(spark))

    @property
    def snapshots(self) -> "Lake":
        """The zone for full snapshots by load date, isolated so they aren't read as daily batches."""
        return Lake(self.spark, self.root / "snapshots")

    def land(
        self, source: Source, day: date, df: DataFrame, keep_order: bool = False
    ) -> None:
        """Write ``df`` as the batch for ``day``, replacing any existing one. ``df`` may be empty.

        Events are sorted by timestamp and ID unless ``keep_order`` is set.
        """
        if source is EVENTS and not keep_order:
            dated_df = df.withColumn(BATCH_DATE, F.lit(day))
            df = in_order(dated_df, BATCH_DATE, _EVENT_ORDER).drop(BATCH_DATE)
        with self.root.temporary_subfolder() as staging:
            df.write.parquet(self.root / f"{staging}/rows")
            self._swap_in(f"{staging}/rows", batch_folder(source, day), df.schema)

    def land_by_day(self, source: Source, df: DataFrame) -> list[date]:
        """Write one batch per UTC date in ``df`` and return the dates written.

        All dates are written in a single pass. Spark names partition directories ``column=value``,
        so they are staged first and then moved to their ``YYYY/MM/DD`` paths.
        """
        null_date_error = F.raise_error(
            f"{source.name} has a row without {source.time_column}"
        )
        dated_df = df.withColumn(
            BATCH_DATE, F.coalesce(source.day(df), null_date_error)
        )
        if source is EVENTS:
            partitioned_df = in_order(dated_df, BATCH_DATE, _EVENT_ORDER)
        else:
            partitioned_df = by_size(dated_df, BATCH_DATE)
        prefix = f"{BATCH_DATE}="

        with self.root.temporary_subfolder() as staging:
            partitioned_df.write.mode("append").partitionBy(BATCH_DATE).parquet(
                self.root / staging
            )
            days = [
                date.fromisoformat(name.removeprefix(prefix))
                for name in self.root.names_in(staging)
                if name.startswith(prefix)
            ]

            def commit_batch(day: date) -> None:
                self._swap_in(
                    f"{staging}/{prefix}{day}", batch_folder(source, day), df.schema
                )

            run_concurrently(self.spark, commit_batch, days)
        # An empty table has no batches; create its directory so readers don't treat it as missing.
        self.root.make(table_folder(source))
        return days

    def _swap_in(self, staging_dir: str, target_dir: str, schema: StructType) -> None:
        """Commit a staged batch, storing its schema in the marker so readers can skip inference."""
        self.root.write_bytes(
            f"{staging_dir}/{_MARKER}", schema.toNullable().json().encode()
        )
        if self.root.contains(target_dir):
            self.root.move(target_dir, f"{_REPLACED}/{target_dir}/{uuid.uuid4().hex}")
        self.root.move(staging_dir, target_dir)

    def _days_matching(self, pattern: str) -> set[date]:
        folders = (
            path.removesuffix(f"/{_MARKER}") for path in self.root.matches(pattern)
        )
        return {
            datetime.strptime(folder[-10:], "%Y/%m/%d").date() for folder in folders
        }

    def days(self, source: Source) -> list[date]:
        """Return all dates with a complete batch. Raise if a batch between them is incomplete."""
        days = sorted(self._days_matching(f"{all_batches(source)}/{_MARKER}"))
        if days:
            self.require_finished(
                [source], set(date_range(days[0], days[-1])).difference(days)
            )
        return days

    def _having(self, source: Source, days: Iterable[date], template: str) -> set[date]:
        """Return the ``days`` whose ``template`` path exists, where ``{}`` is the batch directory."""
        days = set(days)
        month_globs = {
            template.format(f"{table_folder(source)}/{day:%Y/%m}/[0-9][0-9]")
            for day in days
        }
        return {
            day
            for pattern in month_globs
            for day in self._days_matching(pattern) & days
        }

    def present(self, source: Source, days: Iterable[date]) -> list[date]:
        """Return the subset of ``days`` for which the table has a complete batch."""
        return sorted(self._having(source, days, f"{{}}/{_MARKER}"))

    def require_finished(
        self, sources: Iterable[Source], days: Collection[date]
    ) -> None:
        """Raise an error listing any batches left incomplete or removed by an unfinished write."""
        unfinished = []
        for source in sources:
            missing_days = set(days).difference(self.present(source, days))
            started = (
                self._having(source, missing_days, template)
                for template in ("{}", f"{_REPLACED}/{{}}")
            )
            unfinished += [
                batch_folder(source, day) for day in sorted(set.union(*started))
            ]
        if unfinished:
            raise UnfinishedBatchError(
                f"unfinished landings in {self.root.path}: {unfinished}"
            )

    def missing(self, sources: Iterable[Source], days: Collection[date]) -> list[str]:
        """Return the missing or incomplete batch directories for the given tables and dates."""
        return [
            batch_folder(source, day)
            for source in sources
            for day in sorted(set(days).difference(self.present(source, days)))
        ]

    def require(self, sources: Iterable[Source], day: date) -> None:
        """Raise an error listing any missing batches for ``day``."""
        if missing := self.missing(sources, [day]):
            raise FileNotFoundError(
                f"the lake {self.root.path} lacks the batches {missing}"
            )

    def read(self, source: Source, days: Iterable[date]) -> DataFrame:
        """Read the batches for ``days``, scanning only their directories, and add ``batch_date``.

        Dates without a complete batch are skipped. Batches may differ in their columns and in the
        data types of their time columns.
        """
        folders = [batch_folder(source, day) for day in self.present(source, days)]
        if not folders:
            return self.spark.createDataFrame([], f"{source.schema}, {BATCH_DATE} date")
        batch_schemas = run_concurrently(self.spark, self._types_in, folders)
        return union_by_name(
            source.conform(scan).withColumn(
                BATCH_DATE, batch_date_of("_metadata.file_path")
            )
            for scan in build_scans_by_schema(
                self.spark, (entry for batch in batch_schemas for entry in batch)
            )
        )

    def _types_in(self, folder: str) -> list[PathWithSchema]:
        """Read the schema from the batch marker, or infer it since external writers omit it."""
        marker = json.loads(self.root.read_text(f"{folder}/{_MARKER}") or "{}")
        if "fields" in marker:
            return [(self.root / folder, StructType.fromJson(marker))]
        return infer_schemas(self.spark, [self.root / folder])

    def folder_sizes(self, source: Source, days: Iterable[date]) -> DataFrame:
        """Return the ``folder`` and ``row_count`` of each non-empty batch in ``days``."""
        folder = F.concat(
            F.lit(f"raw/{source.dataset}/"), F.date_format(BATCH_DATE, "yyyy/MM/dd")
        )
        counts_df = (
            self.read(source, days)
            .groupBy(BATCH_DATE)
            .agg(F.count("*").alias("row_count"))
        )
        return counts_df.select(
            F.lit(source.dataset).alias("dataset"),
            BATCH_DATE,
            folder.alias("folder"),
            "row_count",
        )
