"""Incrementally update stored check results based on inserted or deleted rows."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.models import staging
from tallyhouse.models.lineage import Models
from tallyhouse.models.tables import MART_LAYER
from tallyhouse.operators.joins import union_by_name
from tallyhouse.plans.layers import MODEL_LAYERS, check_layer, publish_views
from tallyhouse.plans.refresh import StaleDays, find_stale_days, refresh_marts
from tallyhouse.quality.findings import CHECK_KEY_COLUMNS, Changes
from tallyhouse.quality.suites import WHOLE_ROW
from tallyhouse.session import run_concurrently
from tallyhouse.sources.schemas import DISPUTES, REFUNDS, TRANSACTIONS, Source
from tallyhouse.sources.scratch import materialized
from tallyhouse.sources.warehouse import Table, Warehouse

CHECKED_SOURCES = (TRANSACTIONS, REFUNDS, DISPUTES)

_PREVIOUS_RESULTS = Table(
    "checks_before_cutoff", "Check results before the latest new rows came."
)


def get_affected_keys(changed_rows: Mapping[Source, DataFrame]) -> DataFrame:
    """Return the ``source``, ``day`` and each primary or referenced ``id`` of changed raw rows."""
    return union_by_name(
        df.select(
            F.lit(source.name).alias("source"),
            source.day(df).alias("day"),
            F.explode(F.array(*{source.key, "transaction_id"})).alias("id"),
        )
        for source, df in changed_rows.items()
    )


def check_models(
    models: Models,
    warehouse: Warehouse,
    affected_keys_df: DataFrame | None,
    stale_days: StaleDays,
) -> None:
    """Publish views and update all layers' check results for the keys from ``get_affected_keys``.

    Falls back to a full check if ``affected_keys_df`` is None or contains a null ``day``.
    """
    changes = (
        None
        if affected_keys_df is None
        else _build_changes(models, warehouse, affected_keys_df, stale_days)
    )
    layers = MODEL_LAYERS.values()
    for layer in layers:
        publish_views(layer, models)
    run_concurrently(
        models.spark,
        lambda model_layer: check_layer(model_layer, models, warehouse, changes),
        layers,
    )


def _build_changes(
    models: Models,
    warehouse: Warehouse,
    affected_keys_df: DataFrame,
    stale_days: StaleDays,
) -> Changes | None:
    source_days = affected_keys_df.select("source", "day").distinct().collect()
    if any(row.day is None for row in source_days):
        return None
    payment_days, refund_days, dispute_days = (
        [row.day for row in source_days if row.source == source.name]
        for source in CHECKED_SOURCES
    )
    payment_models = models.for_payments(payment_days)
    marts = {table.name: table for table in MART_LAYER if table.day_column}
    payment_model_names = (
        "stg_transactions",
        "int_transactions_failure",
        "int_transactions_customer_daily",
    )
    days_by_model = {
        **dict.fromkeys(payment_model_names, payment_days),
        "stg_refunds": refund_days,
        "stg_disputes": dispute_days,
        **{name: stale_days.of(table) for name, table in marts.items()},
    }

    def read_days(name: str) -> DataFrame:
        if name == "stg_refunds":
            return staging.stage_refunds(
                REFUNDS.on_days(models.source(REFUNDS), refund_days)
            )
        if name == "stg_disputes":
            return staging.stage_disputes(
                DISPUTES.on_days(models.source(DISPUTES), dispute_days)
            )
        return (
            warehouse.read(marts[name], days_by_model[name])
            if name in marts
            else payment_models.named(name)
        )

    return Changes(
        days_by_model, read_days, affected_keys_df.select("id").dropna().distinct()
    )


def process_new_rows(
    models: Models, warehouse: Warehouse, cutoff: datetime
) -> DataFrame:
    """Refresh the marts and check results for the rows recorded since ``cutoff``.

    Returns the violation counts before and after for each column-level check. The previous counts
    are saved with the cutoff, so a rerun produces the same report.
    """

    def read_check_results() -> DataFrame:
        return union_by_name(
            warehouse.read(layer.results_table) for layer in MODEL_LAYERS.values()
        )

    if warehouse.finish_rewrite(_PREVIOUS_RESULTS) != cutoff.isoformat():
        warehouse.replace(_PREVIOUS_RESULTS, read_check_results(), cutoff.isoformat())
    increment = models.recorded_since(cutoff)
    stale_days = find_stale_days(
        models.stg_transactions,
        increment.stg_transactions,
        increment.stg_refunds,
        increment.stg_disputes,
    )
    refresh_marts(models, warehouse, MART_LAYER, stale_days)
    with materialized(
        get_affected_keys({s: increment.source(s) for s in CHECKED_SOURCES})
    ) as affected_keys_df:
        check_models(models, warehouse, affected_keys_df, stale_days)

    before_df = warehouse.read(_PREVIOUS_RESULTS).selectExpr(
        *CHECK_KEY_COLUMNS, "violations violations_before"
    )
    after_df = read_check_results().withColumnRenamed("violations", "violations_after")
    return before_df.join(after_df, list(CHECK_KEY_COLUMNS)).where(
        F.col("column_name") != WHOLE_ROW
    )
