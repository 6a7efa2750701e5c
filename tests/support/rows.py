"""Source row factories for tests. All IDs, names and tokens are synthetic."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tallyhouse.sources.schemas import NANOS, SOURCES

_ARROW_TYPES = {
    NANOS: pa.int64(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(18,8)": pa.decimal128(18, 8),
}

FAILED_STATUS = "requires_payment_method"

FAILURE_REASONS = [
    dict(zip(SOURCES["failure_reasons"].columns, values))
    for values in [
        ("timeout", "soft_decline", "high", "resend_now", "Safe to send again"),
        ("no_funds", "soft_decline", "medium", "wait", None),
        ("blocked", "hard_decline", "low", "stop", ""),
    ]
]


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def epoch_nanos(text: str, nanos: int = 0, **timedelta_kwargs: float) -> int:
    """Convert a UTC time to epoch nanoseconds, offset by ``nanos`` and ``timedelta`` arguments."""
    since_epoch = (
        parse_utc(text) + timedelta(**timedelta_kwargs) - parse_utc("1970-01-01")
    )
    return since_epoch // timedelta(microseconds=1) * 1000 + nanos


NOON = epoch_nanos("2026-09-01 12:00")


def payment(transaction_id: str, time: int = NOON, **values) -> dict:
    return {
        "transaction_id": transaction_id,
        "customer_id": "c1",
        "merchant_id": "m1",
        "payment_method_id": "k1",
        "transaction_created_at": time,
        "amount_minor": 1000,
        "currency": "EUR",
        "payment_method_type": "card",
        "card_brand": "acme",
        "card_funding": "debit",
        "merchant_country": "DE",
        "issuer_country": "DE",
        "is_cross_border": False,
        "status": "succeeded",
        "risk_score": 0.1,
        "processing_time_ms": 200,
        "record_created_at": time,
        "data_version": 1,
        **values,
    }


def failure(transaction_id: str, time: int = NOON, **values) -> dict:
    return payment(
        transaction_id,
        time,
        **{"status": FAILED_STATUS, "failure_code": "timeout", **values},
    )


def make_refund(
    refund_id: str, transaction_id: str, time: int = NOON, **values
) -> dict:
    return {
        "refund_id": refund_id,
        "transaction_id": transaction_id,
        "refund_created_at": time,
        "amount_minor": 300,
        "currency": "EUR",
        "refund_status": "succeeded",
        "record_created_at": time,
        **values,
    }


def make_dispute(
    dispute_id: str, transaction_id: str, time: int = NOON, **values
) -> dict:
    return {
        "dispute_id": dispute_id,
        "transaction_id": transaction_id,
        "dispute_created_at": time,
        "amount_minor": 1000,
        "currency": "EUR",
        "dispute_status": "lost",
        "record_created_at": time,
        **values,
    }


def make_event(
    event_id: str, stage: str = "created", time: int = NOON, **values
) -> dict:
    return {
        "event_id": event_id,
        "event_type": f"payment_intent.{stage}",
        "object_type": "payment_intent",
        "object_id": "t1",
        "customer_id": "c1",
        "merchant_id": "m1",
        "event_created_at": time,
        "record_created_at": time,
        **values,
    }


def make_merchant(merchant_id: str, **values) -> dict:
    return {
        "merchant_id": merchant_id,
        "merchant_tier": "starter",
        "risk_category": "low",
        "processing_fee_pct": 0.02,
        "account_status": "active",
        "data_version": 1,
        **values,
    }


def make_customer(customer_id: str, **values) -> dict:
    return {
        "customer_id": customer_id,
        "customer_unique_id": f"person-{customer_id}",
        "account_status": "active",
        **values,
    }


def make_payment_method(payment_method_id: str, customer_id: str, **values) -> dict:
    return {
        "payment_method_id": payment_method_id,
        "customer_id": customer_id,
        **values,
    }


def to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with a source table's schema; omitted columns are null."""
    columns = SOURCES[table_name].columns
    assert all(row.keys() <= columns.keys() for row in rows)
    return pa.Table.from_pylist(
        rows, pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()})
    )


def append_source_file(folder: Path | str, table_name: str, rows: list[dict]) -> None:
    """Append rows to a source table as a new Parquet file."""
    table_dir = Path(folder, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_source_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all source tables. Omitted tables are empty, except the failure reasons lookup."""
    for name, rows in {
        **dict.fromkeys(SOURCES, []),
        "failure_reasons": FAILURE_REASONS,
        **tables,
    }.items():
        append_source_file(folder, name, rows)
    return str(folder)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as tuples in ascending order. Timestamps are UTC."""
    selected_df = df.select(*columns) if columns else df
    return [
        tuple(row.values())
        for row in selected_df.orderBy(*selected_df.columns).toArrow().to_pylist()
    ]
