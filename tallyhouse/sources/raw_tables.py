"""The warehouse's raw layer: the source tables as they were loaded."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.sources.schemas import LOAD_DATE, WAREHOUSE_SOURCES, Source
from tallyhouse.sources.warehouse import Table, Warehouse

RAW_TABLES = {
    source: Table(
        source.name, source.description, LOAD_DATE if source.time_column else None
    )
    for source in WAREHOUSE_SOURCES
}


def read_raw(
    warehouse: Warehouse, source: Source, days: Collection[date] | None = None
) -> DataFrame:
    """Read a raw table with all declared and extra columns, optionally filtered by load date."""
    return source.with_all_columns(
        warehouse.read(RAW_TABLES[source], days).drop(LOAD_DATE)
    )
