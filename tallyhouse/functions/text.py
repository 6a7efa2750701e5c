"""String helpers for normalizing codes and categories and building label arrays."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points with the Unicode White_Space property.
_WHITE_SPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODE_POINTS))


def trim_whitespace(column: str) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` strips only spaces.

    Trimming by a character set is slow, so a fast path skips values that begin and end with a
    visible ASCII character, which nearly all do. The check reads the last byte because finding
    the last character would take two passes over the value.
    """
    value = f"`{column}`"
    last_byte = f"substring(binary({value}), -1)"
    is_trimmed = (
        f"{value} >= '!' AND {value} <= '~' AND {last_byte} BETWEEN X'21' AND X'7E'"
    )
    return F.expr(f"if({is_trimmed}, {value}, btrim({value}, '{WHITE_SPACE}'))")


def normalize_upper(column: str) -> Column:
    """Trim and uppercase a country or currency code."""
    return F.upper(trim_whitespace(column))


def normalize_lower(column: str) -> Column:
    """Trim and lowercase a status, category or other code."""
    return F.lower(trim_whitespace(column))


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an alphabetically sorted array of the names of the conditions that are true."""
    names = (F.when(conditions[name], name) for name in sorted(conditions))
    return F.array_compact(F.array(*names))


def quoted(column: str) -> str:
    """Quote a column name so Spark treats any dots or backticks in it literally."""
    return "`" + column.replace("`", "``") + "`"
