"""Jobs that load and build a warehouse from a directory of source files.

``lake_dir`` and ``warehouse_dir`` set the storage locations. Where optional, they default to
scratch space, which is useful for a trial run.
"""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.models.lineage import Models
from tallyhouse.models.storing import materialize_tables
from tallyhouse.models.tables import MART_LAYER, MARTS
from tallyhouse.operators.joins import union_by_name
from tallyhouse.plans import (
    incremental,
    layers,
    loading,
    payment_versions,
    rechecks,
    runs,
)
from tallyhouse.plans.payment_versions import (
    CURRENT_PAYMENTS,
    as_versions,
    get_latest_versions,
)
from tallyhouse.quality.suites import WHOLE_ROW
from tallyhouse.session import run_concurrently
from tallyhouse.sources.delivery import Delivery
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.raw_tables import RAW_TABLES
from tallyhouse.sources.schemas import (
    DAILY_SOURCES,
    RAW_SOURCES,
    SOURCES,
    TRANSACTIONS,
    Source,
)
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse


def _utc_today() -> date:
    return datetime.now(UTC).date()


def _check_results(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, layer: layers.Layer
) -> DataFrame:
    models = Models.from_files(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    return layers.build_layer(layer, models, warehouse).results


def baseline_build(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    warehouse_dir: str | None = None,
    load_date: date | None = None,
) -> DataFrame:
    """Run the full pipeline from ingestion to validation, and return row counts per model."""
    lake = Lake(spark, lake_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    delivery = Delivery(spark, data_dir)
    return runs.build_baseline(delivery, lake, warehouse, load_date or _utc_today())


def daily_run(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str,
    warehouse_dir: str,
    run_date: date,
    whole_delivery: bool = False,
) -> DataFrame:
    """Ingest the rows for ``run_date``, refresh and validate all models, and return row counts.

    Set ``whole_delivery`` if the files contain only that date's batch, to keep events past midnight.
    """
    lake = Lake(spark, lake_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    delivery = Delivery(spark, data_dir)
    return runs.run_day(delivery, lake, warehouse, run_date, whole_delivery)


def backfill_range(
    spark: SparkSession, *, lake_dir: str, warehouse_dir: str, first: date, last: date
) -> DataFrame:
    """Reload a date range from its lake batches, then refresh and validate all models."""
    lake = Lake(spark, lake_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    return runs.backfill(lake, warehouse, first, last)


def daily_load(
    spark: SparkSession, *, lake_dir: str, warehouse_dir: str, run_date: date
) -> DataFrame:
    """Overwrite one day of the four daily tables from the lake without refreshing the models."""
    return loading.load_day(
        Lake(spark, lake_dir), Warehouse(spark, warehouse_dir), run_date
    )


def failure_mapping_load(
    spark: SparkSession, csv_path: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate the manually maintained failure lookup CSV and overwrite its warehouse table."""
    return loading.load_failure_lookup(Warehouse(spark, warehouse_dir), csv_path)


def raw_full_load(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    warehouse_dir: str | None = None,
    load_date: date | None = None,
) -> DataFrame:
    """Land the seven raw tables, overwrite them in the warehouse, and profile the loaded data."""
    lake = Lake(spark, lake_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    delivery = Delivery(spark, data_dir)
    loading.run_full_load(
        delivery, lake, warehouse, RAW_SOURCES, load_date or _utc_today()
    )
    return loading.profile_raw(warehouse, RAW_SOURCES)


def daily_lake_landing(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Write the four daily tables to the lake by date, and return counts per partition."""
    lake = Lake(spark, lake_dir)
    landed = loading.land_daily_tables(Delivery(spark, data_dir), lake)
    return union_by_name(
        run_concurrently(spark, lambda s: lake.folder_sizes(s, landed[s]), landed)
    )


def lake_table_load(
    spark: SparkSession,
    *,
    lake_dir: str,
    daily_from: date,
    table: str = TRANSACTIONS.name,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Load a daily table from all its batches, allowing for schema drift, and profile each column.

    Batches before ``daily_from`` overwrite the table; the rest are loaded as daily increments.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    source = SOURCES[table]
    loading.reload_table(Lake(spark, lake_dir), warehouse, source, daily_from)
    return loading.profile_columns(warehouse, source)


def load_day_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each daily table's source rows by target date partition."""
    delivery = Delivery(spark, data_dir)

    def preview_source(source: Source) -> DataFrame:
        counts_df = loading.count_rows_per_load_day(source, delivery.read(source))
        return counts_df.select(F.lit(source.name).alias("table_name"), "*")

    return union_by_name(run_concurrently(spark, preview_source, DAILY_SOURCES))


def payment_tables_replace(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str
) -> DataFrame:
    """Replace the raw payments table and the five marts, each atomically, and return table stats."""
    delivery = Delivery(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    loading.replace_raw(warehouse, TRANSACTIONS, delivery.read_conformed(TRANSACTIONS))
    materialize_tables(Models(spark, delivery.read), warehouse, MARTS)
    return loading.get_table_stats(warehouse, [RAW_TABLES[TRANSACTIONS], *MARTS])


def staging_layer_build(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the staging views, then save and return their check results."""
    return _check_results(spark, data_dir, warehouse_dir, layers.STAGING)


def intermediate_layer_build(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the intermediate views, then save and return their check results."""
    return _check_results(spark, data_dir, warehouse_dir, layers.INTERMEDIATE)


def mart_layer_build(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the marts and star schema, save all check results, and return the column-level ones."""
    results_df = _check_results(spark, data_dir, warehouse_dir, layers.MART)
    return results_df.where(F.col("column_name") != WHOLE_ROW)


def strict_build(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    start_at: str = layers.STAGING.name,
) -> DataFrame:
    """Build the layers in order until one fails its checks, and return each layer's status."""
    models = Models.from_files(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    return layers.build_until_failure(models, warehouse, layers.MODEL_LAYERS[start_at])


def incremental_merchant_health(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str, cutoff: datetime
) -> DataFrame:
    """Recompute the merchant mart partitions affected by rows recorded since ``cutoff``."""
    models = Models.from_files(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    return incremental.refresh_merchant_health(models, warehouse, cutoff)


def incremental_daily_marts(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str, cutoff: datetime
) -> DataFrame:
    """Recompute the monetization, card and failure mart partitions affected by new rows."""
    models = Models.from_files(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    return incremental.refresh_daily_marts(models, warehouse, cutoff)


def incremental_customer_health(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str, cutoff: datetime
) -> DataFrame:
    """Recompute the customer mart's rolling 30-day counts affected by newly recorded payments."""
    models = Models.from_files(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    return incremental.refresh_customer_health(models, warehouse, cutoff)


def incremental_checks(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str, cutoff: datetime
) -> DataFrame:
    """Incrementally update the marts and saved check results; totals match a full validation."""
    models = Models.from_files(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    return rechecks.process_new_rows(models, warehouse, cutoff)


def register_marts(
    spark: SparkSession, *, warehouse_dir: str, database: str
) -> DataFrame:
    """Register the stored marts and star schema in a catalog database for SQL and BI tools."""
    warehouse = Warehouse(spark, warehouse_dir)
    for table in MART_LAYER:
        warehouse.register(table, database)
    return spark.sql("SHOW TABLES IN IDENTIFIER(:database)", {"database": database})


def transaction_upsert(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert newer payment versions and return each payment with its merge action.

    If the target table does not exist, it is initialized from the original payments.
    """
    models = Models.from_files(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.exists(CURRENT_PAYMENTS):
        originals_df = as_versions(models.stg_transactions, original=True)
        warehouse.replace(CURRENT_PAYMENTS, originals_df.distinct())
    updates_df = get_latest_versions(
        as_versions(models.stg_transaction_updates, original=False)
    )
    changes_df = materialize(payment_versions.find_changes(warehouse, updates_df))
    payment_versions.apply_changes(warehouse, changes_df)
    return payment_versions.with_merge_actions(
        warehouse.read(CURRENT_PAYMENTS), changes_df
    ).select(
        "transaction_id",
        "merchant_id",
        "transaction_created_at",
        "transaction_date",
        "amount",
        "currency",
        "status",
        "failure_code",
        "data_version",
        "merge_action",
    )
