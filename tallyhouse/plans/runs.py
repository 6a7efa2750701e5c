"""Warehouse run modes: baseline build, daily run and backfill.

Failed checks are recorded and logged but do not fail these runs. Each run can be restarted after an
interruption at any step and produces the same tables as an uninterrupted run.

Stored check results always cover the full history. Daily runs and backfills check only the data they
changed, unless another job or an interrupted run has written to the tables since the last check.
"""

import logging
from collections.abc import Collection, Iterable
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import date_range
from tallyhouse.models.lineage import INTERMEDIATE_VIEWS, STAGING_VIEWS
from tallyhouse.models.tables import FACT_TRANSACTIONS, MART_LAYER, MARTS
from tallyhouse.operators.joins import union_by_name
from tallyhouse.plans import layers
from tallyhouse.plans.layers import INTERMEDIATE, MART, RAW, STAGING
from tallyhouse.plans.loading import (
    load_batches,
    run_full_load,
    build_load_report,
    count_stored_rows_by_day,
    get_warehouse_models,
)
from tallyhouse.plans.rechecks import CHECKED_SOURCES, check_models, get_affected_keys
from tallyhouse.plans.refresh import StaleDays, find_stale_days, refresh_marts
from tallyhouse.session import run_concurrently
from tallyhouse.sources.delivery import Delivery
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.raw_tables import RAW_TABLES, read_raw
from tallyhouse.sources.schemas import (
    DAILY_SOURCES,
    DISPUTES,
    REFUNDS,
    TRANSACTIONS,
    WAREHOUSE_SOURCES,
    Source,
)
from tallyhouse.sources.scratch import Workspace
from tallyhouse.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

_STALE_DAYS_KEY = "stale_days"
_CHECKED_TABLES = (
    *RAW_TABLES.values(),
    *MART_LAYER,
    *(layer.findings_table for layer in layers.MODEL_LAYERS.values()),
)


def build_baseline(
    delivery: Delivery, lake: Lake, warehouse: Warehouse, run_date: date
) -> DataFrame:
    """Build the warehouse from a full delivery and return row counts for every table and model."""
    run_full_load(delivery, lake, warehouse, WAREHOUSE_SOURCES, run_date)
    models = get_warehouse_models(warehouse)
    for layer in (RAW, STAGING, INTERMEDIATE, MART):
        layers.build_layer(layer, models, warehouse)
    warehouse.watch(_CHECKED_TABLES)

    mart_dfs = run_concurrently(warehouse.spark, warehouse.read, MART_LAYER)
    datasets = [
        *((RAW, source.name, models.source(source)) for source in WAREHOUSE_SOURCES),
        *((STAGING, name, models.named(name)) for name in STAGING_VIEWS),
        *((INTERMEDIATE, name, models.named(name)) for name in INTERMEDIATE_VIEWS),
        *((MART, table.name, df) for table, df in zip(MART_LAYER, mart_dfs)),
    ]
    return union_by_name(
        df.agg(
            F.lit(layer.name).alias("layer"),
            F.lit(name).alias("model"),
            F.count("*").alias("row_count"),
        )
        for layer, name, df in datasets
    )


def run_day(
    delivery: Delivery,
    lake: Lake,
    warehouse: Warehouse,
    day: date,
    whole_delivery: bool = False,
) -> DataFrame:
    """Land and load one day's batch, then refresh and check all models.

    By default, the delivery is filtered to ``day``. Set ``whole_delivery`` to load all of its rows,
    for producers that deliver one day at a time and whose last events may fall after midnight.
    Returns the row counts before and after for each daily table, each mart and the fact table.
    """

    def land_source(source: Source) -> None:
        lake.land(
            source,
            day,
            delivery.read_conformed(source, None if whole_delivery else [day]),
        )

    delivery.require(DAILY_SOURCES)
    tables = [
        *(RAW_TABLES[source] for source in DAILY_SOURCES),
        *MARTS,
        FACT_TRANSACTIONS,
    ]
    counts_before = _count_rows(warehouse, tables)
    run_concurrently(warehouse.spark, land_source, DAILY_SOURCES)
    _load_and_refresh(lake, warehouse, [day])
    return warehouse.spark.createDataFrame(
        list(
            zip(
                (table.name for table in tables),
                counts_before,
                _count_rows(warehouse, tables),
            )
        ),
        "model string, rows_before bigint, rows_after bigint",
    )


def backfill(
    lake: Lake, warehouse: Warehouse, start_date: date, end_date: date
) -> DataFrame:
    """Reload a date range from its batches in the lake, then refresh and check all models.

    The range is loaded in one write per table and the models are refreshed once at the end, so
    checks never see a partially loaded range. Partitions without a batch are cleared, but an
    incomplete landing fails the run. Returns the row counts before and after per daily table, for
    every date in the range and every other non-empty partition.
    """
    days = date_range(start_date, end_date)
    lake.require_finished(DAILY_SOURCES, days)
    if missing_batches := lake.missing(DAILY_SOURCES, days):
        log.warning(
            "clearing the days that have no batch: %s", ", ".join(missing_batches)
        )
    counts_before = count_stored_rows_by_day(warehouse)
    _load_and_refresh(lake, warehouse, days)
    return build_load_report(warehouse, counts_before, days)


def _load_and_refresh(lake: Lake, warehouse: Warehouse, days: Collection[date]) -> None:
    changed_rows = {
        source: _get_changed_rows(lake, warehouse, source, days)
        for source in CHECKED_SOURCES
    }
    # A load may delete refunds and disputes, after which the dates they were attributed to are
    # lost. Checkpoint the stale dates first and keep them until the marts are refreshed.
    stale_days = _load_stale_days(warehouse) | StaleDays(payments=frozenset(days))
    if warehouse.exists(RAW_TABLES[TRANSACTIONS]):
        payments_df = get_warehouse_models(warehouse).stg_transactions
        stale_days |= find_stale_days(
            payments_df, None, changed_rows[REFUNDS], changed_rows[DISPUTES]
        )
    _save_stale_days(warehouse, stale_days)

    with Workspace(warehouse.spark) as scratch:
        affected_keys_df = (
            scratch.keep(get_affected_keys(changed_rows))
            if warehouse.is_unchanged()
            else None
        )
        load_batches(lake, warehouse, days)
        models = get_warehouse_models(warehouse)
        refresh_marts(models, warehouse, MART_LAYER, stale_days)
        _save_stale_days(warehouse, StaleDays())
        check_models(models, warehouse, affected_keys_df, stale_days)
    warehouse.watch(_CHECKED_TABLES)


def _get_changed_rows(
    lake: Lake, warehouse: Warehouse, source: Source, days: Collection[date]
) -> DataFrame:
    """Return the rows that loading ``days`` will insert into or delete from a raw table."""
    dfs = [lake.read(source, days)]
    if warehouse.exists(RAW_TABLES[source]):
        dfs.append(read_raw(warehouse, source, days))
    return union_by_name(map(source.as_declared, dfs))


def _load_stale_days(warehouse: Warehouse) -> StaleDays:
    state = warehouse.note(_STALE_DAYS_KEY, {})
    return StaleDays(
        **{kind: frozenset(map(date.fromisoformat, state[kind])) for kind in state}
    )


def _save_stale_days(warehouse: Warehouse, stale_days: StaleDays) -> None:
    state = {
        kind: sorted(map(date.isoformat, days))
        for kind, days in asdict(stale_days).items()
    }
    warehouse.save_note(_STALE_DAYS_KEY, state)


def _count_rows(warehouse: Warehouse, tables: Iterable[Table]) -> list[int]:
    counts = run_concurrently(warehouse.spark, warehouse.day_counts, tables)
    return [day_counts.total() for day_counts in counts]
