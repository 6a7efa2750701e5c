"""Deduplication and top-N selection without shuffling a whole group to one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    agg_fn: Callable[[Column], Column],
    *extra_aggs: Column
) -> DataFrame:
    non_key_struct = F.struct(*(name for name in df.columns if name not in keys))
    aggregated_df = df.groupBy(*keys).agg(
        agg_fn(non_key_struct).alias("_row"), *extra_aggs
    )
    extra_cols = aggregated_df.columns[len(keys) + 1 :]
    return aggregated_df.select("*", "_row.*").select(*df.columns, *extra_cols)


def deduplicate_by_key(
    df: DataFrame, key: str, count_as: str | None = None
) -> DataFrame:
    """Keep one row per ``key``, optionally adding the key's original row count as ``count_as``.

    Unlike ``distinct``, this leaves the output partitioned and sorted by the key alone, so joining
    on it needs no extra shuffle. Each task emits at most one row per key.
    """
    count_aggs = [F.count("*").alias(count_as)] if count_as else []
    return _pick_per_key(df, [key], F.first, *count_aggs)


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order`` columns for each key; nulls sort lowest.

    Implemented as an aggregation, so each task emits at most one row per key.
    """
    return _pick_per_key(df, keys, lambda row: F.max_by(row, F.struct(*order)))


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``position`` column.

    Spark applies the limit in each task before the shuffle, as long as ``n`` does not exceed
    ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).where(F.col("position") <= n)
