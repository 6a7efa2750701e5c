"""Compaction of the small files that appends create in date-partitioned tables."""

import math
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.layout import Layout, in_order, task_per_day
from tallyhouse.sources.typed_files import list_data_files
from tallyhouse.sources.warehouse import Table, Warehouse


def compact(
    warehouse: Warehouse, table: Table, sort_cols: Sequence[str], target_bytes: int
) -> DataFrame:
    """Rewrite date partitions that have too many files for their size, sorted by ``sort_cols``.

    Rows are staged before their files are replaced, so an interrupted run loses no data. Partitions
    unchanged since the last compaction are skipped. Each task sorts one output file, so
    ``target_bytes`` bounds its memory. Returns ``files_before`` and ``files_after`` per partition.
    """
    table, state_key = (
        replace(table, sort_by=tuple(sort_cols)),
        f"compacted_{table.name}",
    )
    warehouse.finish_rewrite(table)
    stats_before = _get_file_stats_by_day(warehouse, table)
    last_run_stats = warehouse.note(state_key, {})
    target_file_counts = {
        day: math.ceil(size / target_bytes)
        for day, (num_files, size) in stats_before.items()
        if num_files > math.ceil(size / target_bytes)
        and last_run_stats.get(str(day)) != [num_files, size]
    }

    def rewrite_partitions(days: list[date], layout: Layout) -> None:
        warehouse.rewrite_days(
            replace(table, layout=layout), warehouse.read(table, days), days
        )

    single_file_days = [
        day for day, num_files in target_file_counts.items() if num_files == 1
    ]
    rewrite_partitions(single_file_days, partial(task_per_day, days=single_file_days))
    for day, num_files in target_file_counts.items():
        if num_files > 1:
            rewrite_partitions([day], partial(in_order, files=num_files))

    stats_after = _get_file_stats_by_day(warehouse, table)
    warehouse.save_note(
        state_key, {str(day): stats for day, stats in stats_after.items()}
    )
    return warehouse.spark.createDataFrame(
        [
            (day, stats_before[day][0], num_files)
            for day, (num_files, _) in stats_after.items()
        ],
        f"{table.day_column} date, files_before bigint, files_after bigint",
    )


def _get_file_stats_by_day(
    warehouse: Warehouse, table: Table
) -> dict[date, tuple[int, int]]:
    if not warehouse.days(table):
        return {}
    files_df = list_data_files(warehouse.spark, warehouse.location(table)).dropna()
    stats_df = files_df.groupBy(F.col(table.day_column).cast("date")).agg(
        F.count("*"), F.sum("length")
    )
    return {day: (num_files, size) for day, num_files, size in stats_df.collect()}
