"""Source table audits: duplicate keys, orphan foreign keys, arrival lag and missing batches."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import ratio
from tallyhouse.functions.times import date_range, as_utc_date
from tallyhouse.models.lineage import SourceReader
from tallyhouse.operators.joins import union_by_name
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.schemas import (
    BATCH_DATE,
    DAILY_SOURCES,
    FOREIGN_KEYS,
    RAW_SOURCES,
    Source,
)


@dataclass(frozen=True)
class BatchInventory:
    report: DataFrame
    missing_folders: list[str]


def find_duplicate_keys(read_source: SourceReader) -> DataFrame:
    """Return the duplicate primary keys in each raw table, with their row counts."""
    keys = union_by_name(
        read_source(source).select(
            F.lit(source.name).alias("table_name"), F.col(source.key).alias("key_value")
        )
        for source in RAW_SOURCES
    )
    key_counts = keys.groupBy("table_name", "key_value").agg(
        F.count("*").alias("copies")
    )
    return key_counts.where(F.col("copies") > 1)


def find_orphan_keys(read_source: SourceReader) -> DataFrame:
    """Return foreign key values that have no parent row, with their orphan row counts.

    Keys from a parent and all its child tables are counted in a single aggregation. This avoids
    a join, so hot child keys cause no skew and duplicate parent keys cause no fan-out.
    """

    def count_orphans(parent: Source, children: tuple[Source, ...]) -> DataFrame:
        keys = union_by_name(
            read_source(table).select(
                F.col(parent.key).alias("missing_value"), F.lit(i).alias("table")
            )
            for i, table in enumerate((parent, *children))
        )
        count_exprs = (
            F.count_if(F.col("table") == i).alias(table.name)
            for i, table in enumerate((parent, *children))
        )
        return (
            keys.where(F.col("missing_value").isNotNull())
            .groupBy("missing_value")
            .agg(*count_exprs)
            .where(F.col(parent.name) == 0)
            .unpivot(
                "missing_value",
                [c.name for c in children],
                "child_table",
                "orphan_rows",
            )
            .withColumn("child_column", F.lit(parent.key))
        )

    orphans = union_by_name(
        count_orphans(parent, children) for parent, children in FOREIGN_KEYS.items()
    )
    return orphans.where(F.col("orphan_rows") > 0).select(
        "child_table", "child_column", "missing_value", "orphan_rows"
    )


def compute_arrival_lags(read_source: SourceReader) -> DataFrame:
    """Return row counts and cumulative share per table by days from event to record creation.

    Use this to size the lookback window for reloads. Duplicate deliveries are counted once.
    """

    def compute_row_lags(source: Source) -> DataFrame:
        df = read_source(source)
        days_late = F.datediff(as_utc_date(df, "record_created_at"), source.day(df))
        return df.select(
            F.lit(source.name).alias("table_name"),
            F.col(source.key).alias("id"),
            days_late.cast("bigint").alias("days_late"),
        )

    lag_counts = (
        union_by_name(map(compute_row_lags, DAILY_SOURCES))
        .distinct()
        .groupBy("table_name", "days_late")
        .agg(F.count("*").alias("row_count"))
    )
    window = Window.partitionBy("table_name")
    known_lag_count = F.sum(F.when(F.col("days_late").isNotNull(), F.col("row_count")))
    cumulative = known_lag_count.over(window.orderBy(F.asc_nulls_first("days_late")))
    return lag_counts.withColumn(
        "arrived_share", ratio(cumulative, known_lag_count.over(window))
    )


def build_batch_inventory(
    lake: Lake, start_date: date, end_date: date
) -> BatchInventory:
    """Report which daily batches in a date range exist, with their row and distinct ID counts."""
    days = date_range(start_date, end_date)
    present_days = {source: set(lake.present(source, days)) for source in DAILY_SOURCES}
    complete_days = set.intersection(*present_days.values())
    batches = [(source, day) for day in days for source in DAILY_SOURCES]
    expected_batches = lake.spark.createDataFrame(
        [
            (source.dataset, day, day in present_days[source], day in complete_days)
            for source, day in batches
        ],
        f"dataset string, {BATCH_DATE} date, is_present boolean, day_complete boolean",
    )
    ids = union_by_name(
        lake.read(source, days).select(
            F.lit(source.dataset).alias("dataset"),
            BATCH_DATE,
            F.col(source.key).alias("id"),
        )
        for source in DAILY_SOURCES
    )
    batch_counts = ids.groupBy("dataset", BATCH_DATE).agg(
        F.count("*").alias("row_count"), F.count_distinct("id").alias("distinct_ids")
    )
    report = (
        expected_batches.join(batch_counts, ["dataset", BATCH_DATE], "left")
        .fillna(0)
        .select(
            "dataset",
            BATCH_DATE,
            "is_present",
            "row_count",
            "distinct_ids",
            "day_complete",
        )
    )
    return BatchInventory(report, lake.missing(DAILY_SOURCES, days))
