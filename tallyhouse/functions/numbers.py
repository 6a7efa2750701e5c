"""Money and rate arithmetic. Money stays decimal, and results are rounded at most once."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(18,2)"
MONEY_TYPE = "decimal(28,2)"


def to_major_units(amount_minor_col: str, currency_col: str) -> Column:
    """Convert minor currency units to major units. Only the exact code ``JPY`` is zero-decimal.

    An amount that overflows the result type fails the job, with or without ANSI mode.
    """
    minor = F.col(amount_minor_col)
    amount = F.when(
        F.col(currency_col) == "JPY", minor.try_cast(AMOUNT_TYPE)
    ).otherwise((minor * Decimal("0.01")).try_cast(AMOUNT_TYPE))
    overflow_error = F.raise_error(
        F.format_string(f"{amount_minor_col} %d is too large", minor)
    )
    return F.coalesce(amount, F.when(minor.isNotNull(), overflow_error))


def money_sum(amount: Column | str, condition: Column | None = None) -> Column:
    """Return the exact sum of amounts matching an optional condition, or 0 if there are none."""
    value = F.col(amount) if isinstance(amount, str) else amount
    if condition is not None:
        value = F.when(condition, value)
    return F.coalesce(F.sum(value), F.lit(0)).cast(MONEY_TYPE)


def count_sum(count_col: str, condition: Column) -> Column:
    """Return the sum of pre-aggregated counts matching a condition, or 0 if none match."""
    return F.sum(F.when(condition, F.col(count_col)).otherwise(0))


def ratio(part: Column | str, total: Column | str) -> Column:
    """Return ``part / total`` unrounded, or null when ``total`` is 0."""
    numerator = F.col(part) if isinstance(part, str) else part
    return F.try_divide(numerator.cast("double"), total)


def z_score(observed: Column, trials: Column, baseline_rate: Column) -> Column:
    """Return the binomial z-score of a count against a baseline rate; null if the variance is 0."""
    expected = trials * baseline_rate
    return F.try_divide(observed - expected, F.sqrt(expected * (1 - baseline_rate)))


def count_percent(part: str, total: str) -> Column:
    """Return one count as a percentage of another, rounded half up to 2 decimals.

    Uses integer arithmetic because floating-point error can round a tie the wrong way. Returns
    null when ``total`` is 0.
    """
    return F.expr(
        f"((20000 * `{part}` + `{total}`) div nullif(2 * `{total}`, 0)) / 100"
    )


def money_percent(part: str, total: str) -> Column:
    """Return one amount as a percentage of another, rounded half away from zero to 2 decimals.

    Spark rounds decimal quotients to a limited scale, so double rounding could change the last
    digit. Subtracting the remainder first makes the division exact. Returns null when ``total``
    is 0.
    """
    dividend = F.abs(part) * 20_000 + F.abs(total)
    divisor = F.abs(total) * 2
    basis_points = F.try_divide(dividend - F.try_mod(dividend, divisor), divisor)
    signs_differ = (F.col(part) < 0) != (F.col(total) < 0)
    return (F.when(signs_differ, -basis_points).otherwise(basis_points) / 100).cast(
        "double"
    )


def multiply_by_rate(amount: Column, rate: Column) -> Column:
    """Multiply an amount by a rate of up to 9 decimals, rounding half away from zero to cents.

    The full product would exceed 38 digits of precision and Spark would reduce its scale before
    rounding, so the integer and fractional parts of the rate are applied separately.
    """
    frac_part = (rate % 1).cast("decimal(9,9)")
    int_part = (rate - frac_part).cast("decimal(29,0)")
    return ((amount * int_part).cast(MONEY_TYPE) + F.round(amount * frac_part, 2)).cast(
        MONEY_TYPE
    )
