"""Warehouse of Parquet tables with metadata, supporting full and per-partition overwrites.

Each table assumes a single writer. Interrupted writes can be retried without losing or duplicating
rows. A table has two version directories, and its metadata file points to the active one. A full
overwrite writes to the other and updates the pointer last, so readers never see partial data.
"""

import json
import logging
import threading
from collections import Counter
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import Folder
from tallyhouse.sources.layout import Layout, by_size
from tallyhouse.sources.scratch import create_scratch_dir

log = logging.getLogger(__name__)

_METADATA_FILE = "_table.json"
_VERSION_DIRS = ("version-a", "version-b")
_WATCHED = "unchanged_tables"

_watch_lock = threading.Lock()


@dataclass(frozen=True, eq=False)
class Table:
    """A table's documentation and physical layout.

    A table with a ``day_column`` is partitioned by date, with files distributed by ``layout`` and
    sorted by ``sort_by``. Append-only tables can be subpartitioned by ``split_by``.
    """

    name: str
    description: str
    day_column: str | None = None
    split_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    layout: Layout = by_size
    column_descriptions: Mapping[str, str] = field(default_factory=dict)

    @property
    def folder_columns(self) -> tuple[str, ...]:
        return (self.day_column, *self.split_by) if self.day_column else ()

    def with_comments(self, df: DataFrame) -> DataFrame:
        """Attach the column descriptions as comments, which Spark stores in every Parquet file."""

        def add_comment(name: str) -> Column | str:
            comment = self.column_descriptions.get(name)
            return (
                F.col(name).alias(name, metadata={"comment": comment})
                if comment
                else name
            )

        return (
            df.select(*map(add_comment, df.columns)) if self.column_descriptions else df
        )


class MissingTableError(LookupError):
    """The table has never been written successfully."""


class Warehouse:
    """Tables stored under ``<root>/<name>``, each with a ``_table.json`` metadata file.

    The root defaults to a scratch directory that lasts for the lifetime of the Spark application.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = Folder(spark, root or create_scratch_dir(spark))

    def exists(self, table: Table) -> bool:
        return self.root.contains(f"{table.name}/{_METADATA_FILE}")

    def describe(self, table: Table) -> dict:
        """Return table metadata, including ``description`` and ``schema`` with column comments."""
        if not self.exists(table):
            raise MissingTableError(
                f"table {table.name} is missing from {self.root.path}"
            )
        return json.loads(self.root.read_text(f"{table.name}/{_METADATA_FILE}"))

    def location(self, table: Table) -> str:
        """Return the table's active data directory, for tools that read the files directly."""
        return self.root / self._folder(table)

    def read(self, table: Table, days: Collection[date] | None = None) -> DataFrame:
        """Read a table, or only the partitions for ``days`` without listing files in the others."""
        metadata = self.describe(table)
        schema = StructType.fromJson(metadata["schema"])
        folder = metadata["folder"]
        folders = [folder] if days is None else self._day_folders(table, folder, days)
        if not folders:
            return self._no_rows(schema)
        reader = self.spark.read.schema(schema).option("basePath", self.root / folder)
        return reader.parquet(*(self.root / folder for folder in folders)).to(schema)

    def days(self, table: Table) -> list[date]:
        """Return the table's partition dates, oldest first, including truncated partitions."""
        return self._days_in(table, self._folder(table)) if self.exists(table) else []

    def day_counts(self, table: Table) -> Counter[date | None]:
        """Return the row count of each non-empty date partition.

        Counts are cached, so only partitions written since the last call are scanned.
        """
        if not self.exists(table):
            return Counter()
        metadata = self.describe(table)
        counts = {
            day and date.fromisoformat(day): n for day, n in metadata.get("counts", [])
        }
        uncached_days = [day for day in self.days(table) if day not in counts]
        if uncached_days or not counts:
            counts_df = (
                self.read(table, uncached_days if counts else None)
                .groupBy(table.day_column)
                .count()
            )
            counts |= dict.fromkeys(uncached_days, 0) | dict(counts_df.collect())
            serialized_counts = [
                (day and day.isoformat(), count) for day, count in counts.items()
            ]
            self._save_descriptor(table, {**metadata, "counts": serialized_counts})
        return +Counter(counts)

    def replace(
        self, table: Table, df: DataFrame, change_id: str | None = None
    ) -> None:
        """Overwrite the entire table. On failure, the previous data and metadata are preserved.

        A retry overwrites any files left by a failed attempt. The previous version stays readable
        for in-flight queries until the next full overwrite.
        """
        previous = (
            self.describe(table)
            if self.exists(table)
            else {"folder": None, "databases": []}
        )
        inactive_dir = next(
            f for v in _VERSION_DIRS if (f := f"{table.name}/{v}") != previous["folder"]
        )
        schema = (
            self._write(table, df, inactive_dir, "overwrite").toNullable().jsonValue()
        )
        metadata = {
            "description": table.description,
            "schema": schema,
            "change_id": change_id,
        }
        self._save_descriptor(
            table,
            {**metadata, "folder": inactive_dir, "databases": previous["databases"]},
        )
        for database in previous["databases"]:
            self.register(table, database)
        log.info("replaced %s", table.name)

    def publish(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the entire table and read it back."""
        self.replace(table, df)
        return self.read(table)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to a table, creating it if it does not exist."""
        if self.exists(table):
            self._announce(table, df, days=None)
            self._write(table, df, self._folder(table), "append")
        else:
            self.replace(table, df)

    def replace_days(self, table: Table, df: DataFrame, days: Collection[date]) -> None:
        """Overwrite the partitions for ``days``, truncating any that have no rows in ``df``.

        Other partitions are untouched, and the table is created if needed. ``df`` must only contain
        dates in ``days``. If it is derived from the table itself, use ``rewrite_days``. New columns
        are added to the schema and read as null in partitions that lack them.
        """
        if table.split_by:
            raise ValueError(
                f"the days of {table.name} are split, so it can only be appended to"
            )
        if not self.exists(table):
            self.replace(table, df)
            return
        active_dir = self._folder(table)
        old_files = {
            folder: self.root.names_in(folder)
            for folder in self._day_folders(table, active_dir, days)
        }
        self._announce(table, df, days)
        self._write(table, df, active_dir, "overwrite", partition_mode="dynamic")
        # Dynamic overwrite skips partitions with no incoming rows, leaving their old files in place.
        stale_partitions = [
            folder
            for folder in old_files
            if self.root.names_in(folder) == old_files[folder]
        ]

        def truncate_partition(folder: str) -> None:
            empty_df = self._no_rows(df.drop(table.day_column).schema)
            empty_df.write.mode("overwrite").parquet(self.root / folder)

        run_concurrently(self.spark, truncate_partition, stale_partitions)
        log.info("replaced %d day(s) of %s", len(days), table.name)

    def rewrite_days(
        self,
        table: Table,
        df: DataFrame,
        days: Collection[date],
        change_id: str | None = None,
    ) -> None:
        """Like ``replace_days``, but safe when ``df`` is derived from the partitions it replaces.

        An interrupted overwrite would destroy the input needed to recompute ``df``, so it is first
        staged and recorded in the metadata for ``finish_rewrite`` to recover. ``change_id`` is an
        idempotency key that lets callers detect a change they have already applied.
        """
        if not self.exists(table):
            self.replace(table, df, change_id)
        elif days:
            with self.root.staging_subfolder() as staging:
                pending = {
                    "folder": f"{staging}/rows",
                    "days": [day.isoformat() for day in days],
                }
                df.write.parquet(self.root / pending["folder"])
                metadata = {
                    **self.describe(table),
                    "pending": pending,
                    "change_id": change_id,
                }
                self._save_descriptor(table, metadata)
                self.finish_rewrite(table)

    def finish_rewrite(self, table: Table) -> str | None:
        """Complete an interrupted ``rewrite_days``, if any, and return the latest ``change_id``.

        Call this before reading a table that you intend to rewrite.
        """
        if not self.exists(table):
            return None
        metadata = self.describe(table)
        if pending := metadata.get("pending"):
            reader = self.spark.read.schema(self._schema(table))
            staged_df = reader.parquet(self.root / pending["folder"])
            self.replace_days(
                table, staged_df, [date.fromisoformat(day) for day in pending["days"]]
            )
            self._save_descriptor(table, {**self.describe(table), "pending": None})
        return metadata["change_id"]

    def register(self, table: Table, database: str) -> None:
        """Register a table and its comments in the session catalog for SQL and BI tools.

        The catalog entry is updated on every subsequent full overwrite.
        """
        name = f"{database}.{table.name}"
        metadata = self.describe(table)
        catalog = self.spark.catalog
        if database not in metadata["databases"]:
            metadata["databases"].append(database)
            self._save_descriptor(table, metadata)
        elif (
            catalog.tableExists(name) and catalog.getTable(name).tableType == "EXTERNAL"
        ):
            self.spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": name})
        path = self.root.uri(metadata["folder"])
        columns_ddl = self._schema(table).toDDL()
        partition_ddl = (
            f"PARTITIONED BY ({', '.join(table.folder_columns)})"
            if table.day_column
            else ""
        )
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database}
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({columns_ddl}) USING parquet {partition_ddl} "
            "COMMENT :description LOCATION :path",
            {"name": name, "description": table.description, "path": path},
        )
        if table.day_column:
            self.spark.sql(
                "REPAIR TABLE IDENTIFIER(:name) SYNC PARTITIONS", {"name": name}
            )
        self.spark.catalog.refreshTable(name)

    def note(self, name: str, default=None):
        """Read a small JSON state value persisted between job runs."""
        file = f"_{name}.json"
        return (
            json.loads(self.root.read_text(file))
            if self.root.contains(file)
            else default
        )

    def save_note(self, name: str, value) -> None:
        self.root.write_text(f"_{name}.json", json.dumps(value))

    def watch(self, tables: Iterable[Table]) -> None:
        """Replace the list of tables watched for changes. A write to any of them clears the list."""
        self.save_note(_WATCHED, [table.name for table in tables])

    def is_unchanged(self) -> bool:
        """Return whether a watch is active, meaning no watched table has been written to since."""
        return bool(self.note(_WATCHED))

    def _folder(self, table: Table) -> str:
        return self.describe(table)["folder"]

    def _schema(self, table: Table) -> StructType:
        return StructType.fromJson(self.describe(table)["schema"])

    def _announce(
        self, table: Table, df: DataFrame, days: Collection[date] | None
    ) -> None:
        """Before a write, add new columns and invalidate cached counts for ``days`` (all if None)."""
        metadata = self.describe(table)
        stored_schema = StructType.fromJson(metadata["schema"])
        for name, dtype in df.dtypes:
            if (
                name in stored_schema.names
                and (expected := stored_schema[name].dataType.simpleString()) != dtype
            ):
                raise TypeError(
                    f"{table.name}.{name} is stored as {expected}, but arrives as {dtype}"
                )
        new_fields = [
            field
            for field in df.schema.toNullable()
            if field.name not in stored_schema.names
        ]
        counts = metadata.get("counts", [])
        target_days = set(map(str, days or ()))
        valid_counts = (
            []
            if days is None
            else [[day, n] for day, n in counts if day not in target_days]
        )
        if new_fields or valid_counts != counts:
            schema = StructType([*stored_schema, *new_fields]).jsonValue()
            self._save_descriptor(
                table, {**metadata, "schema": schema, "counts": valid_counts}
            )

    def _write(
        self,
        table: Table,
        df: DataFrame,
        folder: str,
        mode: str,
        partition_mode: str = "static",
    ) -> StructType:
        with _watch_lock:
            if table.name in self.note(_WATCHED, []):
                self.watch([])
        df = table.with_comments(df)
        if table.day_column:
            df = table.layout(df, table.day_column, (*table.split_by, *table.sort_by))
        writer = df.write.mode(mode).option("partitionOverwriteMode", partition_mode)
        writer.partitionBy(*table.folder_columns).parquet(self.root / folder)
        return df.schema

    def _days_in(self, table: Table, folder: str) -> list[date]:
        partition_paths = self.root.matches(f"{folder}/{table.day_column}=[0-9]*")
        return [date.fromisoformat(path.rpartition("=")[2]) for path in partition_paths]

    def _day_folders(
        self, table: Table, folder: str, days: Collection[date]
    ) -> list[str]:
        existing_days = (
            set(days).intersection(self._days_in(table, folder)) if days else ()
        )
        return [f"{folder}/{table.day_column}={day}" for day in sorted(existing_days)]

    def _save_descriptor(self, table: Table, metadata: dict) -> None:
        self.root.write_text(
            f"{table.name}/{_METADATA_FILE}", json.dumps(metadata, indent=2)
        )

    def _no_rows(self, schema: StructType) -> DataFrame:
        return self.spark.range(0).select().to(schema.toNullable()).limit(0)


def collect_distinct_dates(df: DataFrame, *day_columns: str) -> list[date]:
    """Return the sorted distinct dates in ``day_columns``. Low cardinality makes collecting safe."""
    dates_df = (
        df.select(F.explode(F.array(*day_columns)).alias("day")).dropna().distinct()
    )
    return sorted(row.day for row in dates_df.collect())
