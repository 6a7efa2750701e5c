"""Model lineage: the dependency graph of source tables and models."""

from collections.abc import Callable, Collection
from datetime import date, datetime
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import to_epoch_nanos
from tallyhouse.models import intermediate, marts, staging, star
from tallyhouse.operators.joins import bloom_semi_join
from tallyhouse.sources import schemas
from tallyhouse.sources.delivery import Delivery
from tallyhouse.sources.schemas import Source

STAGING_VIEWS = (
    "stg_transactions",
    "stg_refunds",
    "stg_disputes",
    "stg_merchants",
    "stg_customers",
)
INTERMEDIATE_VIEWS = (
    "int_transactions_failure",
    "int_transactions_customer_daily",
    "int_transaction_refunds",
    "int_transaction_disputes",
)
# The view that is materialized as fact_transactions.
ATTEMPTS_VIEW = "int_transactions_auth"


class SourceReader(Protocol):
    def __call__(
        self, source: Source, days: Collection[date] | None = None
    ) -> DataFrame:
        """Read a source table from input files or the warehouse, optionally limited to ``days``."""


class Models:
    """Exposes every model as a lazy DataFrame over one set of source tables."""

    def __init__(self, spark: SparkSession, reader: SourceReader):
        self.spark = spark
        self._read = reader
        self._sources: dict[Source, DataFrame] = {}

    @classmethod
    def from_files(cls, spark: SparkSession, data_dir: str) -> "Models":
        """Create models from a directory of source files or from a warehouse directory."""
        return cls(spark, Delivery(spark, data_dir).read)

    def source(self, table: Source) -> DataFrame:
        if table not in self._sources:
            self._sources[table] = self._read(table)
        return self._sources[table]

    def for_payments(
        self,
        days: Collection[date] | None,
        filter_payments: Callable[[DataFrame], DataFrame] = lambda payments: payments,
        own_aftermath: bool = True,
    ) -> "Models":
        """Return models scoped to the raw payments on ``days`` that pass ``filter_payments``.

        Refunds and disputes are restricted to those payments unless ``own_aftermath`` is False.
        """
        payments = filter_payments(self._read(schemas.TRANSACTIONS, days))

        def read(
            source: Source, requested_days: Collection[date] | None = None
        ) -> DataFrame:
            df = payments if source is schemas.TRANSACTIONS else self.source(source)
            if own_aftermath and source in (schemas.REFUNDS, schemas.DISPUTES):
                df = bloom_semi_join(df, payments, "transaction_id")
            return df if requested_days is None else source.on_days(df, requested_days)

        return Models(self.spark, read)

    def recorded_since(self, cutoff: datetime) -> "Models":
        """Return models with daily sources limited to rows that arrived at or after ``cutoff``."""

        def read(source: Source, days: Collection[date] | None = None) -> DataFrame:
            df = self.source(source) if days is None else self._read(source, days)
            if source not in schemas.DAILY_SOURCES:
                return df
            return df.where(F.col("record_created_at") >= to_epoch_nanos(cutoff))

        return Models(self.spark, read)

    def named(self, name: str) -> DataFrame:
        """Look up a source table or model by name."""
        if name in schemas.SOURCES:
            return self.source(schemas.SOURCES[name])
        return getattr(self, name)

    def publish_view(self, name: str) -> DataFrame:
        """Register a model as a temporary view of the same name and return its DataFrame."""
        df = self.named(name)
        df.createOrReplaceTempView(name)
        return df

    @cached_property
    def stg_transactions(self) -> DataFrame:
        return staging.stage_transactions(self.source(schemas.TRANSACTIONS))

    @cached_property
    def stg_refunds(self) -> DataFrame:
        return staging.stage_refunds(self.source(schemas.REFUNDS))

    @cached_property
    def stg_refunds_with_minor_units(self) -> DataFrame:
        return staging.stage_refunds(
            self.source(schemas.REFUNDS), with_minor_units=True
        )

    @cached_property
    def stg_disputes(self) -> DataFrame:
        return staging.stage_disputes(self.source(schemas.DISPUTES))

    @cached_property
    def stg_merchants(self) -> DataFrame:
        return staging.stage_merchants(self.source(schemas.MERCHANTS))

    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stage_customers(self.source(schemas.CUSTOMERS))

    @cached_property
    def stg_payment_methods(self) -> DataFrame:
        return staging.stage_payment_methods(self.source(schemas.PAYMENT_METHODS))

    @cached_property
    def stg_events(self) -> DataFrame:
        return staging.stage_events(self.source(schemas.EVENTS))

    @cached_property
    def stg_transaction_updates(self) -> DataFrame:
        return staging.stage_transactions(self.source(schemas.TRANSACTION_UPDATES))

    @cached_property
    def stg_merchant_updates(self) -> DataFrame:
        return staging.stage_merchants(self.source(schemas.MERCHANT_UPDATES))

    @cached_property
    def int_transactions_auth(self) -> DataFrame:
        return intermediate.build_authorization_attempts(self.stg_transactions)

    @cached_property
    def int_transactions_failure(self) -> DataFrame:
        reasons = self.source(schemas.FAILURE_REASONS)
        return intermediate.classify_failures(self.stg_transactions, reasons)

    @cached_property
    def int_transactions_customer_daily(self) -> DataFrame:
        return intermediate.aggregate_customer_days(self.stg_transactions)

    @cached_property
    def int_transaction_refunds(self) -> DataFrame:
        return intermediate.aggregate_refunds_per_payment(self.stg_refunds)

    @cached_property
    def int_transaction_disputes(self) -> DataFrame:
        return intermediate.aggregate_disputes_per_payment(self.stg_disputes)

    @cached_property
    def mart_card_auth_rates_daily(self) -> DataFrame:
        return marts.build_card_auth_rates(self.int_transactions_auth)

    @cached_property
    def mart_customer_payment_health(self) -> DataFrame:
        return marts.build_customer_payment_health(self.int_transactions_customer_daily)

    @cached_property
    def mart_payment_failure_opportunity(self) -> DataFrame:
        return marts.build_failure_opportunity(self.int_transactions_failure)

    @cached_property
    def mart_merchant_health(self) -> DataFrame:
        return marts.build_merchant_health(
            self.stg_transactions,
            self.int_transaction_refunds,
            self.int_transaction_disputes,
            self.stg_merchants,
        )

    @cached_property
    def mart_payment_monetization_daily(self) -> DataFrame:
        return marts.build_monetization(
            self.stg_transactions, self.int_transaction_refunds
        )

    @cached_property
    def dim_customer(self) -> DataFrame:
        return star.build_customer_dimension(self.stg_customers)

    @cached_property
    def dim_merchant(self) -> DataFrame:
        return star.build_merchant_dimension(self.stg_merchants)

    @cached_property
    def dim_date(self) -> DataFrame:
        return star.build_date_dimension(self.spark)

    @property
    def fact_transactions(self) -> DataFrame:
        return self.int_transactions_auth
