"""Repartitioning strategies for writing date-partitioned tables.

Each strategy takes a DataFrame, its date column and the columns to sort each day's files by.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Layout = Callable[[DataFrame, str, Sequence[str]], DataFrame]


def by_size(rows: DataFrame, day_column: str, order: Sequence[str] = ()) -> DataFrame:
    """Rebalance by runtime size: a small day yields one file, a large day is split across tasks."""
    return rows.hint("rebalance", day_column).sortWithinPartitions(day_column, *order)


def whole_days(
    rows: DataFrame, day_column: str, order: Sequence[str] = ()
) -> DataFrame:
    """Repartition to one file per day, for aggregates that don't grow with payment volume.

    File-open overhead dominates these writes, so all cores are used regardless of row count.
    """
    num_partitions = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(num_partitions, day_column).sortWithinPartitions(
        day_column, *order
    )


def task_per_day(
    rows: DataFrame, day_column: str, order: Sequence[str], days: Sequence[date]
) -> DataFrame:
    """Repartition to one task and file per date in ``days``, so no task sorts more than one day."""
    partition_id = (
        F.array_position(F.lit(list(days)), F.col(day_column)).cast("int") - 1
    )
    return rows.repartitionById(len(days), partition_id).sortWithinPartitions(
        day_column, *order
    )


def in_order(
    rows: DataFrame, day_column: str, order: Sequence[str], files: int | None = None
) -> DataFrame:
    """Range-partition so each day is sorted by ``order`` across its files, in filename order.

    Computing the range boundaries requires an extra pass over the data. Spark chooses the number
    of partitions unless ``files`` is set.
    """
    # Use the input partition ID as a tiebreaker so that heavily duplicated rows can be split too.
    return (
        rows.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*([files] if files else []), day_column, *order, "_origin")
        .drop("_origin")
        .sortWithinPartitions(day_column, *order)
    )
