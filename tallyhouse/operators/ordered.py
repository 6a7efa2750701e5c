"""Window functions for groups that may be too large for one task.

A regular window sorts each group in a single task. ``scan_groups`` does that only for non-skewed
groups. It detects hot keys by sampling, range-partitions their rows into consecutive slices,
applies the window to each slice, and then combines the results using one summary row per slice.
Both paths produce the same exact result, so sampling only affects performance.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.operators.joins import null_safe_left_join
from tallyhouse.operators.skew import detect_hot_keys
from tallyhouse.sources.scratch import materialize


@dataclass(frozen=True)
class Scan:
    """A window function and the logic to carry its state across slice boundaries."""

    within: Callable[[WindowSpec], Column]
    """Evaluates the window function over a whole group or a single slice."""
    summary: Callable[[Column], Column]
    """Aggregates a slice into the state that other slices need, given each row's sort key."""
    across: Callable[[Column, WindowSpec], Column]
    """Computes a slice's carry-over value from the summaries of the other slices in its group."""
    complete: Callable[[Column, Column], Column] = F.coalesce
    """Combines the slice-local value and the carry-over value into the final result."""


def _through_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _before_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def lag_row(*columns: str) -> Scan:
    """Build a scan for the previous row's ``columns`` as a struct (null in a group's first row)."""
    row = F.struct(*columns)
    return Scan(
        within=lambda window: F.lag(row).over(window),
        summary=lambda sort_key: F.max_by(row, sort_key),
        across=lambda summary, window: F.lag(summary).over(window),
    )


def lead_row(*columns: str) -> Scan:
    """Build a scan for the next row's ``columns`` as a struct (null in a group's last row)."""
    row = F.struct(*columns)
    return Scan(
        within=lambda window: F.lead(row).over(window),
        summary=lambda sort_key: F.min_by(row, sort_key),
        across=lambda summary, window: F.lead(summary).over(window),
    )


def forward_fill(column: str) -> Scan:
    """Build a scan for the last non-null value up to and including the current row."""
    value = F.col(column)
    return Scan(
        within=lambda window: F.last(value, ignorenulls=True).over(
            _through_current_row(window)
        ),
        summary=lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        across=lambda summary, window: F.last(summary, ignorenulls=True).over(
            _before_current_row(window)
        ),
    )


def running_sum(value: Column) -> Scan:
    """Build a scan for the cumulative sum up to and including the current row."""
    return Scan(
        within=lambda window: F.sum(value).over(_through_current_row(window)),
        summary=lambda sort_key: F.sum(value),
        across=lambda summary, window: F.sum(summary).over(_before_current_row(window)),
        complete=lambda local_sum, prior_sum: F.coalesce(
            local_sum + prior_sum, local_sum, prior_sum
        ),
    )


def scan_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    scans: Mapping[str, Scan],
    drop_copies: bool = False,
    sizes_from: DataFrame | None = None,
) -> DataFrame:
    """Add one column per scan, partitioned by ``keys`` and sorted ascending by ``order``.

    ``lag_row`` and ``lead_row`` require an ``order`` with no ties. ``drop_copies`` removes exact
    duplicates, reusing the window's shuffle. The key columns are sampled eagerly. If ``df`` is
    expensive to compute, pass a cheaper DataFrame with similar group sizes, such as its source
    table, as ``sizes_from``.
    """
    is_hot = detect_hot_keys(df if sizes_from is None else sizes_from, keys)
    if is_hot is None:
        return _scan_unsliced(df, keys, order, scans, drop_copies)
    non_skewed_df = _scan_unsliced(df.where(~is_hot), keys, order, scans, drop_copies)
    skewed_df = df.where(is_hot).distinct() if drop_copies else df.where(is_hot)
    return non_skewed_df.unionByName(_scan_sliced(skewed_df, keys, order, scans))


def _scan_unsliced(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    scans: Mapping[str, Scan],
    drop_copies: bool = False,
) -> DataFrame:
    if drop_copies:
        df = df.repartition(*keys).distinct()
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumns({name: scan.within(window) for name, scan in scans.items()})


def _scan_sliced(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], scans: Mapping[str, Scan]
) -> DataFrame:
    # Range boundaries are sampled. Materialize the slices so that both consumers below see the
    # same partitioning, even when tasks are retried.
    sliced_df = materialize(
        df.repartitionByRange(*keys, *order, F.xxhash64(*df.columns)).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    slice_keys = [*keys, "_slice"]
    sort_key = F.struct(*order)
    summary_df = sliced_df.groupBy(*slice_keys).agg(
        *(scan.summary(sort_key).alias(name) for name, scan in scans.items())
    )
    window = Window.partitionBy(*keys).orderBy("_slice")
    carryover_df = summary_df.select(
        *slice_keys,
        *(
            scan.across(F.col(name), window).alias(f"_from_{name}")
            for name, scan in scans.items()
        ),
    )
    partial_df = _scan_unsliced(sliced_df, slice_keys, order, scans)
    return null_safe_left_join(partial_df, carryover_df, slice_keys).select(
        *df.columns,
        *(
            scan.complete(F.col(name), F.col(f"_from_{name}")).alias(name)
            for name, scan in scans.items()
        ),
    )
