"""Staging models that cast raw columns and normalize codes.

Each model is a single projection. No rows are filtered or deduplicated, and nulls are preserved.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import to_major_units
from tallyhouse.functions.text import normalize_lower, trim_whitespace, normalize_upper
from tallyhouse.functions.times import as_utc_date, as_timestamp


def _upper_code_columns(*names: str) -> list[Column]:
    return [normalize_upper(name).alias(name) for name in names]


def _lower_code_columns(*names: str) -> list[Column]:
    return [normalize_lower(name).alias(name) for name in names]


def _timestamp_columns(raw: DataFrame, *names: str) -> list[Column]:
    return [as_timestamp(raw, name).alias(name) for name in names]


def _audit_timestamp_columns(raw: DataFrame) -> list[Column]:
    return _timestamp_columns(raw, "record_created_at", "record_last_updated")


def _data_version_column() -> Column:
    return F.col("data_version").cast("bigint")


def stage_transactions(raw: DataFrame) -> DataFrame:
    """Stage payment attempts with timestamps, UTC date, major-unit amounts and normalized codes."""
    return raw.select(
        "transaction_id",
        "customer_id",
        "merchant_id",
        "payment_method_id",
        "amount_minor",
        "cardholder_present",
        "mcc",
        "is_cross_border",
        "risk_score",
        "processing_time_ms",
        _data_version_column(),
        *_timestamp_columns(raw, "transaction_created_at"),
        as_utc_date(raw, "transaction_created_at").alias("transaction_date"),
        to_major_units("amount_minor", "currency").alias("amount"),
        *_upper_code_columns("currency"),
        *_lower_code_columns(
            "payment_method_type", "card_brand", "card_funding", "authorization_method"
        ),
        *_upper_code_columns("merchant_country", "issuer_country"),
        *_lower_code_columns("capture_method", "status", "failure_code"),
        *_audit_timestamp_columns(raw),
        *_lower_code_columns("source_system"),
    )


def stage_customers(raw: DataFrame) -> DataFrame:
    """Stage customer accounts with normalized codes. Names are trimmed but keep their case."""
    return raw.select(
        "customer_id",
        "customer_unique_id",
        _data_version_column(),
        trim_whitespace("customer_name_token").alias("customer_name_token"),
        *_upper_code_columns("home_country", "preferred_currency"),
        *_lower_code_columns(
            "customer_segment", "customer_value_segment", "risk_level", "account_status"
        ),
        as_utc_date(raw, "customer_since_date").alias("customer_since_date"),
        *_audit_timestamp_columns(raw),
        *_lower_code_columns("source_system"),
    )


def stage_merchants(raw: DataFrame) -> DataFrame:
    """Stage merchant accounts with normalized codes and a decimal fee (null if non-numeric)."""
    return raw.select(
        "merchant_id",
        "mcc",
        F.col("processing_fee_pct")
        .try_cast("decimal(38,9)")
        .alias("processing_fee_pct"),
        _data_version_column(),
        trim_whitespace("merchant_name_token").alias("merchant_name_token"),
        *_lower_code_columns("merchant_category"),
        *_upper_code_columns("merchant_country"),
        *_lower_code_columns("merchant_tier", "risk_category"),
        *_upper_code_columns("settlement_currency"),
        *_lower_code_columns("account_status"),
        as_utc_date(raw, "onboarding_date").alias("onboarding_date"),
        *_audit_timestamp_columns(raw),
        *_lower_code_columns("source_system"),
    )


def stage_payment_methods(raw: DataFrame) -> DataFrame:
    """Stage payment methods, normalizing shared codes the same way as ``stage_transactions``."""
    return raw.select(
        "payment_method_id",
        "customer_id",
        *_lower_code_columns("payment_method_type", "card_brand", "card_funding"),
        *_upper_code_columns("issuer_country"),
        "card_fingerprint_token",
        *_lower_code_columns("wallet_type", "bank_network", "method_status"),
        *_timestamp_columns(raw, "created_at", "record_last_updated"),
        *_lower_code_columns("source_system"),
    )


def stage_refunds(raw: DataFrame, with_minor_units: bool = False) -> DataFrame:
    """Stage refunds with timestamps, UTC date and major-unit amounts. Strings are unchanged.

    ``with_minor_units`` also keeps ``amount_minor``, for comparing a refund with its payment.
    """
    return raw.select(
        "refund_id",
        "transaction_id",
        *(["amount_minor"] if with_minor_units else []),
        "currency",
        "refund_reason",
        "refund_status",
        _data_version_column(),
        "source_system",
        *_timestamp_columns(raw, "refund_created_at"),
        as_utc_date(raw, "refund_created_at").alias("refund_date"),
        to_major_units("amount_minor", "currency").alias("refund_amount"),
        *_audit_timestamp_columns(raw),
    )


def stage_disputes(raw: DataFrame) -> DataFrame:
    """Stage disputes with timestamps. Amounts stay in minor units and strings are unchanged."""
    return raw.select(
        "dispute_id",
        "transaction_id",
        "amount_minor",
        "currency",
        "dispute_reason",
        "dispute_status",
        _data_version_column(),
        "source_system",
        *_timestamp_columns(raw, "dispute_created_at", "evidence_due_at", "closed_at"),
        *_audit_timestamp_columns(raw),
    )


def stage_events(raw: DataFrame) -> DataFrame:
    """Stage webhook events with timestamps and UTC date. Strings and payloads are unchanged."""
    return raw.select(
        "event_id",
        "event_type",
        "object_type",
        "object_id",
        "transaction_id",
        "customer_id",
        "merchant_id",
        *_timestamp_columns(raw, "event_created_at"),
        as_utc_date(raw, "event_created_at").alias("event_date"),
        "api_version",
        "livemode",
        "source_system",
        "payload_json",
        *_timestamp_columns(raw, "record_created_at"),
    )
