"""Schema definitions for the source tables."""

import logging
from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import quoted
from tallyhouse.functions.times import (
    as_utc_date,
    group_consecutive_days,
    to_epoch_nanos,
    utc_midnight,
    as_timestamp,
)

log = logging.getLogger(__name__)

# Logical type for timestamps stored as bigint nanoseconds since the Unix epoch.
NANOS = "nanos"

# Date partition columns of the lake and the warehouse, respectively.
BATCH_DATE, LOAD_DATE = "batch_date", "load_date"

_ESSENTIAL = ("amount_minor", "currency", "event_type", "object_type", "data_version")


def _any_of(conditions: list[Column]) -> Column:
    """Combine conditions with OR as a balanced tree to avoid deep recursion in Spark."""
    mid = len(conditions) // 2
    return (
        _any_of(conditions[:mid]) | _any_of(conditions[mid:]) if mid else conditions[0]
    )


@dataclass(frozen=True, eq=False)
class Source:
    """A source table definition. The first column is the record key.

    ``time_column`` is set for tables delivered in daily batches and determines the UTC date of
    each row.
    """

    name: str
    description: str
    columns: dict[str, str]
    time_column: str | None = None

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def dataset(self) -> str:
        """The table's directory name in the lake."""
        return self.name.removeprefix("raw_")

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} {self.stored_type(name)}" for name in self.columns)

    def stored_type(self, column: str) -> str:
        return "bigint" if self.columns[column] == NANOS else self.columns[column]

    def day(self, df: DataFrame) -> Column:
        """Return the UTC date of each row in a daily table."""
        return as_utc_date(df, self.time_column)

    def on_days(self, df: DataFrame, days: Collection[date]) -> DataFrame:
        """Filter a daily table to the given UTC dates. ``df`` must have the declared types."""
        if not days:
            return df.limit(0)

        def build_range_filter(first_day: date, last_day: date) -> Column:
            """Filter on the stored column, as Parquet can't skip row groups by a derived date."""
            start = to_epoch_nanos(utc_midnight(first_day) - timedelta(microseconds=1))
            end = to_epoch_nanos(utc_midnight(last_day) + timedelta(days=1))
            return F.col(self.time_column).between(start, end)

        date_ranges = group_consecutive_days(days)
        day = self.day(df)
        pushdown_filter = _any_of(
            [build_range_filter(*bounds) for bounds in date_ranges]
        )
        return df.where(
            pushdown_filter & _any_of([day.between(*bounds) for bounds in date_ranges])
        )

    def is_required(self, column: str) -> bool:
        """Return whether a column is required.

        Daily batches may omit descriptive columns, but not IDs, timestamps, statuses or
        aggregation inputs. Other tables require every column.
        """
        if not self.time_column or self.columns[column] == NANOS:
            return True
        return column.endswith(("_id", "status")) or column in _ESSENTIAL

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast columns to their declared types, raising if a required column is missing.

        Producers encode times differently, so timestamps and dates are normalized to epoch
        nanoseconds and unsupported time types raise. Undeclared columns are placed last, unchanged.
        """
        dtypes = dict(df.dtypes)
        missing = [name for name in self.columns if name not in dtypes]
        if missing_required := [name for name in missing if self.is_required(name)]:
            raise ValueError(
                f"{self.name} lacks the columns {missing_required}; available columns: {df.columns}"
            )
        undeclared = [name for name in dtypes if name not in self.columns]
        if reserved := {BATCH_DATE, LOAD_DATE}.intersection(map(str.lower, undeclared)):
            raise ValueError(
                f"{self.name} has columns with reserved names: {sorted(reserved)}"
            )
        if missing or undeclared:
            log.warning("%s: missing %s, undeclared %s", self.name, missing, undeclared)

        def cast_column(name: str, dtype: str) -> Column:
            if dtype != NANOS:
                return F.col(name).cast(dtype)
            return F.unix_micros(as_timestamp(df, name)) * 1000

        present = [name for name in self.columns if name in dtypes]
        mismatched = [
            name for name in present if dtypes[name] != self.stored_type(name)
        ]
        if not mismatched and list(dtypes) == present + undeclared:
            return df
        cast_df = df.withColumns(
            {name: cast_column(name, self.columns[name]) for name in mismatched}
        )
        return cast_df.select(*present, *map(quoted, undeclared))

    def as_declared(self, df: DataFrame) -> DataFrame:
        """Select only the declared columns of a conformed DataFrame, using null for missing ones."""
        if df.columns == list(self.columns):
            return df
        return self.with_all_columns(df).select(*self.columns)

    def with_all_columns(self, df: DataFrame) -> DataFrame:
        """Add any missing declared columns to a conformed DataFrame as nulls."""
        missing = [name for name in self.columns if name not in df.columns]
        if not missing:
            return df
        filled_df = df.withColumns(
            {name: F.lit(None).cast(self.stored_type(name)) for name in missing}
        )
        undeclared = (quoted(name) for name in df.columns if name not in self.columns)
        return filled_df.select(*self.columns, *undeclared)


_AUDIT_COLUMNS = {
    "record_created_at": NANOS,
    "record_last_updated": NANOS,
    "data_version": "int",
    "source_system": "string",
}

CUSTOMERS = Source(
    "raw_customers",
    "One row per customer account.",
    {
        "customer_id": "string",
        "customer_unique_id": "string",
        "customer_name_token": "string",
        "home_country": "string",
        "preferred_currency": "string",
        "customer_segment": "string",
        "customer_value_segment": "string",
        "risk_level": "string",
        "account_status": "string",
        "customer_since_date": NANOS,
        **_AUDIT_COLUMNS,
    },
)

MERCHANTS = Source(
    "raw_merchants",
    "One row per merchant account.",
    {
        "merchant_id": "string",
        "merchant_name_token": "string",
        "mcc": "string",
        "merchant_category": "string",
        "merchant_country": "string",
        "merchant_tier": "string",
        "risk_category": "string",
        "settlement_currency": "string",
        "processing_fee_pct": "double",
        "account_status": "string",
        "onboarding_date": NANOS,
        **_AUDIT_COLUMNS,
    },
)

PAYMENT_METHODS = Source(
    "raw_payment_methods",
    "One row per card, wallet or bank account of a customer.",
    {
        "payment_method_id": "string",
        "customer_id": "string",
        "payment_method_type": "string",
        "card_brand": "string",
        "card_funding": "string",
        "issuer_country": "string",
        "card_fingerprint_token": "string",
        "wallet_type": "string",
        "bank_network": "string",
        "method_status": "string",
        "created_at": NANOS,
        "record_last_updated": NANOS,
        "source_system": "string",
    },
)

TRANSACTIONS = Source(
    "raw_transactions",
    "One row per delivery of a payment attempt.",
    {
        "transaction_id": "string",
        "customer_id": "string",
        "merchant_id": "string",
        "payment_method_id": "string",
        "transaction_created_at": NANOS,
        "amount_minor": "bigint",
        "currency": "string",
        "payment_method_type": "string",
        "card_brand": "string",
        "card_funding": "string",
        "cardholder_present": "boolean",
        "authorization_method": "string",
        "mcc": "string",
        "merchant_country": "string",
        "issuer_country": "string",
        "is_cross_border": "boolean",
        "capture_method": "string",
        "status": "string",
        "failure_code": "string",
        "risk_score": "double",
        "processing_time_ms": "bigint",
        **_AUDIT_COLUMNS,
    },
    time_column="transaction_created_at",
)

REFUNDS = Source(
    "raw_refunds",
    "One row per delivery of a refund. A payment may have several refunds.",
    {
        "refund_id": "string",
        "transaction_id": "string",
        "refund_created_at": NANOS,
        "amount_minor": "bigint",
        "currency": "string",
        "refund_reason": "string",
        "refund_status": "string",
        "initiated_by": "string",
        **_AUDIT_COLUMNS,
    },
    time_column="refund_created_at",
)

DISPUTES = Source(
    "raw_disputes",
    "One row per delivery of a dispute case. A payment may have several cases.",
    {
        "dispute_id": "string",
        "transaction_id": "string",
        "dispute_created_at": NANOS,
        "amount_minor": "bigint",
        "currency": "string",
        "dispute_reason": "string",
        "dispute_status": "string",
        "evidence_due_at": NANOS,
        "closed_at": NANOS,
        **_AUDIT_COLUMNS,
    },
    time_column="dispute_created_at",
)

EVENTS = Source(
    "raw_events",
    "One row per delivery of a webhook event.",
    {
        "event_id": "string",
        "event_type": "string",
        "object_type": "string",
        "object_id": "string",
        "transaction_id": "string",
        "customer_id": "string",
        "merchant_id": "string",
        "event_created_at": NANOS,
        "api_version": "string",
        "livemode": "boolean",
        "source_system": "string",
        "payload_json": "string",
        "record_created_at": NANOS,
    },
    time_column="event_created_at",
)

TRANSACTION_UPDATES = replace(
    TRANSACTIONS,
    name="transaction_updates",
    description="Later versions of whole payment rows.",
)

MERCHANT_UPDATES = replace(
    MERCHANTS,
    name="merchant_updates",
    description="Later versions of whole merchant rows.",
)

FAILURE_REASONS = Source(
    "failure_reasons",
    "The hand-kept lookup of failure codes.",
    {
        "failure_code": "string",
        "failure_category": "string",
        "failure_recoverability": "string",
        "recovery_action": "string",
        "notes": "string",
    },
)

FX_RATES = Source(
    "fx_rates",
    "Euro rates by date and currency, with later corrections.",
    {
        "rate_date": "date",
        "currency": "string",
        "eur_per_unit": "decimal(18,8)",
        "published_at": "timestamp",
    },
)

RETRY_TRIALS = Source(
    "retry_trials",
    "Test retries of failed payments, each after a wait that was drawn at random.",
    {
        "trial_id": "bigint",
        "transaction_id": "string",
        "wait_minutes": "int",
        "retry_at": NANOS,
        "succeeded": "boolean",
    },
)

DAILY_SOURCES = (TRANSACTIONS, REFUNDS, DISPUTES, EVENTS)
RAW_SOURCES = (CUSTOMERS, MERCHANTS, PAYMENT_METHODS, *DAILY_SOURCES)
WAREHOUSE_SOURCES = (*RAW_SOURCES, FAILURE_REASONS)
_ADDITIONAL_SOURCES = (TRANSACTION_UPDATES, MERCHANT_UPDATES, FX_RATES, RETRY_TRIALS)
SOURCES = {source.name: source for source in (*WAREHOUSE_SOURCES, *_ADDITIONAL_SOURCES)}

# Maps each parent table to the child tables that reference its key by the same column name.
FOREIGN_KEYS = {
    CUSTOMERS: (PAYMENT_METHODS, TRANSACTIONS, EVENTS),
    MERCHANTS: (TRANSACTIONS, EVENTS),
    PAYMENT_METHODS: (TRANSACTIONS,),
    TRANSACTIONS: (REFUNDS, DISPUTES, EVENTS),
}
