"""Payment filters by date, currency and merchant, shared by all models and metrics."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import normalize_upper
from tallyhouse.functions.times import date_range
from tallyhouse.models.lineage import Models
from tallyhouse.models.marts import ROLLING_DAYS
from tallyhouse.models.tables import (
    CUSTOMER_HEALTH,
    DIM_DATE,
    DIM_MERCHANT,
    FACT_TRANSACTIONS,
    MERCHANT_HEALTH,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.warehouse import Table, Warehouse

# The first and last full days representable as nanoseconds since the Unix epoch.
_EARLIEST = date(1677, 9, 22)
_LATEST = date(2262, 4, 10)


def _optional_isin(column: Column, allowed_values: tuple[str, ...]) -> Column:
    return column.isin(*allowed_values) if allowed_values else F.lit(True)


@dataclass(frozen=True)
class Selection:
    """A filter on payment date (``first`` to ``last``, inclusive), currency and merchant.

    An unset filter matches all rows; a set filter excludes nulls. Tiers and risk categories are
    matched against the merchant's current attributes.
    """

    first: date | None = None
    last: date | None = None
    currencies: tuple[str, ...] = ()
    tiers: tuple[str, ...] = ()
    risk_categories: tuple[str, ...] = ()

    @property
    def is_by_merchant(self) -> bool:
        return bool(self.tiers or self.risk_categories)

    def days(self, lookback_days: int = 0) -> list[date] | None:
        """Return the selected dates plus ``lookback_days`` prior days, or None for all dates."""
        if self.first is None and self.last is None:
            return None
        start_date = self.first - timedelta(lookback_days) if self.first else _EARLIEST
        return date_range(start_date, self.last or _LATEST)

    def on_days(self, df: DataFrame, day_column: str) -> DataFrame:
        if self.first is None and self.last is None:
            return df
        return df.where(
            F.col(day_column).between(self.first or _EARLIEST, self.last or _LATEST)
        )

    def has_merchant(self) -> Column:
        tier = F.col("merchant_tier")
        risk = F.col("risk_category")
        return _optional_isin(tier, self.tiers) & _optional_isin(
            risk, self.risk_categories
        )

    def at_merchants(self, df: DataFrame, merchants: DataFrame) -> DataFrame:
        merchant_ids = merchants.where(self.has_merchant()).select("merchant_id")
        return lookup_join(df, merchant_ids, "merchant_id", "left_semi").select(
            *df.columns
        )

    def models(self, base_models: Models, lookback_days: int = 0) -> Models:
        """Return models built from the filtered payments, reading only the required dates."""

        def filter_payments(raw: DataFrame) -> DataFrame:
            raw = raw.where(
                _optional_isin(normalize_upper("currency"), self.currencies)
            )
            return (
                self.at_merchants(raw, base_models.stg_merchants)
                if self.is_by_merchant
                else raw
            )

        if self == NO_FILTER:
            return base_models
        return base_models.for_payments(self.days(lookback_days), filter_payments)


NO_FILTER = Selection()


def make_filtered_mart_reader(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    payment_filter: Selection = NO_FILTER,
) -> Callable[[Table], DataFrame]:
    """Return a function that reads mart-layer tables as if built from only the filtered payments.

    The customer mart's rolling 30-day counts still include days before the start date. A stored
    table is used if its grain supports the filter; otherwise it is recomputed from ``data_dir``.
    """
    models = Models.from_files(spark, data_dir)

    def can_use_stored(table: Table) -> bool:
        if payment_filter.is_by_merchant and table.day_column:
            return table in (MERCHANT_HEALTH, FACT_TRANSACTIONS)
        return not (payment_filter.currencies and table is CUSTOMER_HEALTH)

    def read_stored(table: Table) -> DataFrame:
        warehouse = Warehouse(spark, warehouse_dir)
        if not table.day_column:
            return warehouse.read(table)
        df = warehouse.read(table, payment_filter.days())
        df = df.where(_optional_isin(F.col("currency"), payment_filter.currencies))
        if payment_filter.is_by_merchant and table is FACT_TRANSACTIONS:
            return payment_filter.at_merchants(df, warehouse.read(DIM_MERCHANT))
        return df.where(payment_filter.has_merchant())

    def recompute(table: Table) -> DataFrame:
        lookback_days = ROLLING_DAYS - 1 if table is CUSTOMER_HEALTH else 0
        source_models = (
            payment_filter.models(models, lookback_days) if table.day_column else models
        )
        return source_models.named(table.name)

    def read_table(table: Table) -> DataFrame:
        df = (
            read_stored(table)
            if warehouse_dir and can_use_stored(table)
            else recompute(table)
        )
        day_column = "calendar_date" if table is DIM_DATE else table.day_column
        return payment_filter.on_days(df, day_column) if day_column else df

    return read_table
