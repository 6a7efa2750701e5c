"""Deterministic ID generation."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F


def deterministic_id(
    prefix: str, name: Column, namespace: uuid.UUID = uuid.NAMESPACE_DNS
) -> Column:
    """Return ``prefix`` plus the first 24 hex digits of the UUIDv5 of ``name`` (RFC 9562).

    Within a namespace the ID depends only on the name, so it is stable across task retries and
    reruns.
    """
    digest = F.sha1(F.concat(F.lit(namespace.bytes), name.cast("binary")))
    variant_digit = F.translate(digest.substr(17, 1), "0123456789abcdef", "89ab" * 4)
    return F.concat(
        F.lit(prefix),
        digest.substr(1, 12),
        F.lit("5"),
        digest.substr(14, 3),
        variant_digit,
        digest.substr(18, 7),
    )
