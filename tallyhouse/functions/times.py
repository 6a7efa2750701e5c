"""Helpers for source timestamps and UTC dates, independent of the session time zone."""

from collections.abc import Iterable
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, TimestampNTZType, TimestampType

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
MICROS_PER_WEEK = 7 * MICROS_PER_DAY


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero. ``/`` would cast to double and lose precision."""
    return F.call_function("div", dividend, F.lit(divisor))


def as_timestamp(df: DataFrame, column: str) -> Column:
    """Convert a time column of any supported source type to a timestamp.

    Epoch nanoseconds are truncated toward zero to microseconds. Dates and timestamps without a
    time zone are interpreted as UTC.
    """
    if column not in df.columns:
        raise ValueError(
            f"time column {column} is missing; available columns: {df.columns}"
        )
    value = F.col(column)
    match df.schema[column].dataType:
        case LongType():
            return F.timestamp_micros(integer_divide(value, 1000))
        case TimestampType():
            return value
        case TimestampNTZType():
            seconds = (value - F.expr("TIMESTAMP_NTZ '1970-01-01'")).cast(
                "decimal(18,6)"
            )
            return F.timestamp_seconds(seconds)
        case DateType():
            return F.timestamp_micros(F.unix_date(value).cast("long") * MICROS_PER_DAY)
        case unsupported_type:
            raise TypeError(
                f"time column {column} has type {unsupported_type.simpleString()}; "
                "expected nanoseconds as bigint, a timestamp or a date"
            )


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )


def as_utc_date(df: DataFrame, column: str) -> Column:
    """Return the UTC date of a time column of any type that ``as_timestamp`` accepts."""
    return to_utc_date(as_timestamp(df, column))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def month_label(day: Column | str) -> Column:
    """Format a date as ``YYYY-MM``."""
    return F.date_format(day, "yyyy-MM")


def utc_midnight(day: date) -> datetime:
    """Return midnight UTC at the start of the given date."""
    return datetime.combine(day, time.min, UTC)


def to_epoch_nanos(dt: datetime) -> int:
    """Convert a datetime to epoch nanoseconds, the source format. Naive values are read as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return (
        (aware_dt - datetime.fromtimestamp(0, UTC)) // timedelta(microseconds=1) * 1000
    )


def date_range(start: date, end: date) -> list[date]:
    """Return all dates from ``start`` to ``end``, inclusive."""
    if end < start:
        raise ValueError(f"the range ends on {end}, before it starts on {start}")
    return [start + timedelta(offset) for offset in range((end - start).days + 1)]


def expand_dates(days: Iterable[date], before: int = 0, after: int = 0) -> list[date]:
    """Return the given dates plus those up to ``before`` days earlier and ``after`` days later."""
    return sorted(
        {
            day + timedelta(offset)
            for day in days
            for offset in range(-before, after + 1)
        }
    )


def group_consecutive_days(days: Iterable[date]) -> list[tuple[date, date]]:
    """Group consecutive dates into inclusive ``(start, end)`` ranges, oldest first."""
    dates, one_day = set(days), timedelta(1)
    range_starts = sorted(day for day in dates if day - one_day not in dates)
    return list(
        zip(range_starts, sorted(day for day in dates if day + one_day not in dates))
    )
