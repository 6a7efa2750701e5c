"""Materialize mart-layer tables and read them in the sort order their consumers expect."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.models.lineage import Models
from tallyhouse.models.tables import FAILURE_OPPORTUNITY, MART_LAYER
from tallyhouse.session import run_concurrently
from tallyhouse.sources.warehouse import Table, Warehouse


def materialize_tables(
    models: Models, warehouse: Warehouse, tables: Iterable[Table] = MART_LAYER
) -> None:
    """Fully rebuild and overwrite the given mart-layer tables concurrently.

    Staged payments are not cached: each table reads only a few of their columns, and a
    column-pruned Parquet scan is cheaper than keeping the full history in cluster memory.
    """
    table_dfs = {table: models.named(table.name) for table in tables}
    run_concurrently(
        warehouse.spark,
        lambda table: warehouse.replace(table, table_dfs[table]),
        table_dfs,
    )


def read_mart_newest_first(
    warehouse: Warehouse, mart: Table, since: date | None = None
) -> DataFrame:
    """Read a mart in descending date order, optionally limited to dates on or after ``since``.

    Within a day, the failure mart is sorted by descending failed value and the others by their
    ``sort_by`` columns. Sorting happens on read because stored tables have no global order.
    """
    days = (
        None if since is None else [day for day in warehouse.days(mart) if day >= since]
    )
    secondary_sort = (
        [F.desc("failed_payment_value")]
        if mart is FAILURE_OPPORTUNITY
        else mart.sort_by
    )
    return warehouse.read(mart, days).orderBy(F.desc(mart.day_column), *secondary_sort)
