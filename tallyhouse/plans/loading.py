"""Load the raw layer of the warehouse from the data lake.

Daily tables are partitioned by ``load_date``. Loading a day overwrites only that partition, so
retries are idempotent and no other partition is read or written.
"""

from collections import Counter
from collections.abc import Collection, Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import count_sum
from tallyhouse.functions.text import quoted
from tallyhouse.models.lineage import Models
from tallyhouse.models.vocabulary import FAILURE_CATEGORIES, RECOVERABILITIES
from tallyhouse.operators.joins import union_by_name
from tallyhouse.quality.checks import run_checks
from tallyhouse.quality.suites import LOOKUP_CHECKS
from tallyhouse.session import run_concurrently
from tallyhouse.sources.delivery import Delivery, read_failure_lookup
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.raw_tables import RAW_TABLES, read_raw
from tallyhouse.sources.schemas import (
    BATCH_DATE,
    DAILY_SOURCES,
    FAILURE_REASONS,
    LOAD_DATE,
    TRANSACTIONS,
    Source,
)
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Table, Warehouse

DayCounts = dict[Source, Counter[date]]


def get_warehouse_models(warehouse: Warehouse) -> Models:
    """Return models backed by the current state of the warehouse's raw tables."""

    def read_source(source: Source, days: Collection[date] | None = None) -> DataFrame:
        return source.as_declared(read_raw(warehouse, source, days))

    return Models(warehouse.spark, read_source)


def land_daily_tables(
    delivery: Delivery, lake: Lake, days: Collection[date] | None = None
) -> dict[Source, list[date]]:
    """Land the four daily tables, optionally limited to ``days``, and return each table's dates."""

    def land_source(source: Source) -> list[date]:
        return lake.land_by_day(source, delivery.read_conformed(source, days))

    delivery.require(DAILY_SOURCES)
    return dict(
        zip(DAILY_SOURCES, run_concurrently(lake.spark, land_source, DAILY_SOURCES))
    )


def replace_raw(warehouse: Warehouse, source: Source, df: DataFrame) -> None:
    """Overwrite an entire raw table. Daily tables are partitioned by each row's UTC date."""
    if source.time_column:
        df = df.withColumn(LOAD_DATE, source.day(df))
    warehouse.replace(RAW_TABLES[source], df)


def run_full_load(
    delivery: Delivery,
    lake: Lake,
    warehouse: Warehouse,
    sources: Collection[Source],
    run_date: date,
) -> None:
    """Land full source snapshots under ``run_date`` and overwrite the raw tables from them.

    Nothing is overwritten unless every table was delivered with its required columns.
    """
    spark, snapshots = warehouse.spark, lake.snapshots

    def land_source(source: Source) -> None:
        snapshots.land(
            source, run_date, delivery.read_conformed(source), keep_order=True
        )

    def load_source(source: Source) -> None:
        replace_raw(
            warehouse, source, snapshots.read(source, [run_date]).drop(BATCH_DATE)
        )

    delivery.require(sources)
    run_concurrently(spark, land_source, sources)
    snapshots.require(sources, run_date)
    run_concurrently(spark, load_source, sources)


def profile_raw(warehouse: Warehouse, sources: Iterable[Source]) -> DataFrame:
    """Return the row, column and null cell counts of the given raw tables."""

    def profile_source(source: Source) -> DataFrame:
        df = read_raw(warehouse, source)
        column_count = F.lit(len(df.columns)).cast("bigint")
        non_null_cells = sum(F.count(quoted(column)) for column in df.columns)
        return df.agg(
            F.lit(source.name).alias("table_name"),
            F.count("*").alias("row_count"),
            column_count.alias("column_count"),
            (F.count("*") * column_count - non_null_cells).alias("null_cells"),
        )

    return union_by_name(run_concurrently(warehouse.spark, profile_source, sources))


def profile_columns(warehouse: Warehouse, source: Source) -> DataFrame:
    """Return the non-null count and date range of every column ever delivered for a daily table."""
    df = warehouse.read(RAW_TABLES[source])

    def profile_column(name: str) -> Column:
        non_null_date = F.when(F.col(quoted(name)).isNotNull(), F.col(LOAD_DATE))
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(name in source.columns).alias("is_declared"),
            F.count("*").alias("row_count"),
            F.count(quoted(name)).alias("filled_rows"),
            F.min(non_null_date).alias("first_date"),
            F.max(non_null_date).alias("last_date"),
        )

    profiles = F.array(*map(profile_column, df.drop(LOAD_DATE).columns))
    return (
        df.agg(profiles.alias("columns"))
        .select(F.inline("columns"))
        .where("row_count > 0")
    )


def get_table_stats(warehouse: Warehouse, tables: Iterable[Table]) -> DataFrame:
    """Return the currently visible ``row_count`` and ``last_date`` of date-partitioned tables."""

    def compute_stats(table: Table) -> tuple:
        return (
            table.name,
            *warehouse.read(table).agg(F.count("*"), F.max(table.day_column)).first(),
        )

    stats = run_concurrently(warehouse.spark, compute_stats, tables)
    return warehouse.spark.createDataFrame(
        stats, "model string, row_count long, last_date date"
    )


def count_rows_per_load_day(source: Source, df: DataFrame) -> DataFrame:
    """Count delivered rows per target ``load_date``, regardless of the time column's type."""
    by_day = df.groupBy(source.day(df).alias(LOAD_DATE))
    return by_day.agg(F.count("*").alias("row_count"))


def _read_with_load_date(
    lake: Lake, source: Source, days: Collection[date]
) -> DataFrame:
    """Read batches from the lake and add their ``load_date``.

    Rows are partitioned by batch date, so an event timestamped after midnight is still overwritten
    with its batch. A payment whose date differs from its batch date fails the load, because the
    marts are refreshed by that date.
    """
    batches_df = lake.read(source, days)
    load_date = F.col(BATCH_DATE)
    if source is TRANSACTIONS:
        error_message = F.format_string(
            "payment %s is in the batch of another day", source.key
        )
        matches_batch_date = source.day(batches_df) == load_date
        load_date = F.when(matches_batch_date, load_date).otherwise(
            F.raise_error(error_message)
        )
    return batches_df.withColumn(LOAD_DATE, load_date).drop(BATCH_DATE)


def load_batches(
    lake: Lake,
    warehouse: Warehouse,
    days: Collection[date],
    sources: Collection[Source] = DAILY_SOURCES,
) -> None:
    """Overwrite the partitions for ``days`` from their batches, clearing any that never had one.

    Nothing is loaded if any of the days has an incomplete landing.
    """

    def load_source(source: Source) -> None:
        warehouse.replace_days(
            RAW_TABLES[source], _read_with_load_date(lake, source, days), days
        )

    lake.require_finished(sources, days)
    run_concurrently(warehouse.spark, load_source, sources)


def reload_table(
    lake: Lake, warehouse: Warehouse, source: Source, incremental_start: date
) -> None:
    """Rebuild a daily table from batches before ``incremental_start``, then load the rest."""
    days = lake.days(source)
    full_load_days = [day for day in days if day < incremental_start]
    warehouse.replace(
        RAW_TABLES[source], _read_with_load_date(lake, source, full_load_days)
    )
    load_batches(lake, warehouse, days[len(full_load_days) :], [source])


def count_stored_rows_by_day(warehouse: Warehouse) -> DayCounts:
    """Return the row count per partition for each daily table."""
    tables = [RAW_TABLES[source] for source in DAILY_SOURCES]
    return dict(
        zip(
            DAILY_SOURCES,
            run_concurrently(warehouse.spark, warehouse.day_counts, tables),
        )
    )


def build_load_report(
    warehouse: Warehouse, counts_before: DayCounts, days: Collection[date]
) -> DataFrame:
    """Report row counts per daily table and partition, before and after loading ``days``."""
    counts_after = count_stored_rows_by_day(warehouse)

    def build_row(source: Source, day: date) -> tuple:
        return (
            source.name,
            day,
            day in days,
            counts_before[source][day],
            counts_after[source][day],
        )

    return warehouse.spark.createDataFrame(
        [
            build_row(source, day)
            for source in DAILY_SOURCES
            for day in {*days, *counts_before[source]}
        ],
        "table_name string, load_date date, in_range boolean, rows_before long, rows_after long",
    )


def load_day(lake: Lake, warehouse: Warehouse, day: date) -> DataFrame:
    """Load one day's four batches and report each table's rows before, deleted, loaded and after.

    All four batches must be in the lake. An empty batch clears the partition. New rows are moved in
    only after the old ones are deleted, so a failed delete adds no rows.
    """
    lake.require(DAILY_SOURCES, day)
    counts_before = count_stored_rows_by_day(warehouse)
    load_batches(lake, warehouse, [day])
    by_table = build_load_report(warehouse, counts_before, [day]).groupBy("table_name")
    return by_table.agg(
        F.sum("rows_before").alias("rows_before"),
        count_sum("rows_before", F.col("in_range")).alias("rows_deleted"),
        count_sum("rows_after", F.col("in_range")).alias("rows_loaded"),
        F.sum("rows_after").alias("rows_after"),
    )


def load_failure_lookup(warehouse: Warehouse, csv_path: str) -> DataFrame:
    """Overwrite the failure lookup table from a CSV file and return it with an ``is_valid`` flag.

    A duplicate code would fan out payments in joins and an empty field would misclassify them, so
    either fails the load and leaves the existing table intact. Rows with an unknown category or
    recoverability are loaded and flagged as invalid.
    """
    lookup_df = materialize(read_failure_lookup(warehouse.spark, csv_path))
    blocking_checks = [
        check for check in LOOKUP_CHECKS if check.check_type != "accepted_values"
    ]
    if (
        failures := run_checks(blocking_checks, lambda _: lookup_df)
        .where(~F.col("passed"))
        .collect()
    ):
        failure_summary = ", ".join(
            f"{row.check_type} on {row.column_name}" for row in failures
        )
        raise ValueError(f"{csv_path} was not loaded; failed checks: {failure_summary}")
    is_valid_category = F.col("failure_category").isin(*FAILURE_CATEGORIES)
    is_valid_recoverability = F.col("failure_recoverability").isin(*RECOVERABILITIES)
    stored_df = warehouse.publish(RAW_TABLES[FAILURE_REASONS], lookup_df)
    return stored_df.withColumn("is_valid", is_valid_category & is_valid_recoverability)
