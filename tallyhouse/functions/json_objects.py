"""Strict, type-preserving parsing of JSON objects.

``from_json`` alone is too permissive for an audit trail: it ignores trailing text after the first
value and returns ``12`` and ``"12"`` as the same string. (``parse_json`` preserves types, but
rejects valid objects with duplicate keys.) Two preprocessing steps address both problems:

* every string, key or value, is prefixed with a marker character, so strings can be distinguished
  from other types after parsing;
* the input is wrapped as the first member of an outer object, followed by an unmarked sentinel key.
  No payload can supply that key, so it comes second only if the payload is exactly one value.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType, StringType, StructField, StructType

_STRING_MARKER = "s"
_STRING_TOKEN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def _parse(raw_json: Column, content_type: DataType) -> Column:
    marked = F.regexp_replace(raw_json, _STRING_TOKEN, f'"{_STRING_MARKER}$1')
    wrapped = F.concat(F.lit('{"pair":{"content":'), marked, F.lit(',"end":null}}'))
    schema = (
        StructType()
        .add("pair", MapType(StringType(), content_type))
        .add("broken", "string")
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        pair = parsed["pair"]
        is_valid = parsed["broken"].isNull() & (F.get(F.map_keys(pair), 1) == "end")
        return F.when(is_valid, pair["content"])

    # Bind the result to a lambda variable so the JSON is parsed once rather than per reference.
    return F.transform(
        F.array(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)), unwrap_if_valid
    )[0]


def _members(keys: Sequence[str]) -> StructType:
    return StructType([StructField(_STRING_MARKER + key, StringType()) for key in keys])


def _strip_marker(value: Column) -> Column:
    return F.substr(value, F.lit(2))


def parse_object(raw_json: Column, keys: Sequence[str]) -> Column:
    """Parse the given top-level keys, for use with the ``get_*_member`` functions.

    Returns null unless ``raw_json`` is one valid JSON object. Duplicate keys keep the last value.
    """
    return _parse(raw_json, _members(keys))


def get_string_member(parsed: Column, key: str) -> Column:
    """Return a member as an unescaped string, or null if it is missing or not a string."""
    value = parsed[_STRING_MARKER + key]
    return F.when(value.startswith(_STRING_MARKER), _strip_marker(value))


def get_integer_member(parsed: Column, key: str) -> Column:
    """Return a member as a long if it is a 64-bit integer, quoted or not; otherwise null."""
    return F.regexp_extract(
        parsed[_STRING_MARKER + key], rf"\A{_STRING_MARKER}?(-?[0-9]+)\z", 1
    ).try_cast("long")


def get_object_member(parsed: Column, key: str, nested_keys: Sequence[str]) -> Column:
    """Parse a nested object as in ``parse_object``; null if the member is not an object."""
    value = parsed[_STRING_MARKER + key]
    return F.from_json(F.when(value.startswith("{"), value), _members(nested_keys))


def get_member_types(raw_json: Column) -> Column:
    """Return an array of ``(key, json_type)`` structs, one per top-level key.

    Returns null unless ``raw_json`` is one valid JSON object.
    """

    def infer_member_type(member: Column) -> Column:
        value = member["value"]
        json_type = (
            F.when(value.isNull(), "null")
            .when(value.startswith(_STRING_MARKER), "string")
            .when(value.startswith("{"), "object")
            .when(value.startswith("["), "array")
            .when(value.isin("true", "false"), "boolean")
            .otherwise("number")
        )
        return F.struct(
            _strip_marker(member["key"]).alias("key"), json_type.alias("json_type")
        )

    def keep_last_per_key(entries: Column) -> Column:
        return F.filter(
            entries, lambda x, i: ~x["key"].eqNullSafe(F.get(entries, i + 1)["key"])
        )

    members = F.transform(
        F.map_entries(_parse(raw_json, MapType(StringType(), StringType()))),
        lambda x, i: F.struct(
            x["key"].alias("key"), i.alias("at"), x["value"].alias("value")
        ),
    )
    return F.transform(
        F.transform(F.array(F.sort_array(members)), keep_last_per_key)[0],
        infer_member_type,
    )


def to_compact_json(**members: Column) -> Column:
    """Serialize columns to a compact JSON object, preserving key order and null fields."""
    fields = [value.alias(key) for key, value in members.items()]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
