"""Skew-tolerant many-to-one joins and union helpers.

A regular join is sufficient when both inputs have a bounded number of rows per key.
"""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import quoted
from tallyhouse.operators.ranking import deduplicate_by_key
from tallyhouse.operators.skew import (
    can_broadcast,
    detect_hot_keys,
    get_shuffle_partitions,
)

# Bloom filter size for ``bloom_semi_join``, in 64-bit words (a bit array of at most 16 MiB).
_BLOOM_FILTER_WORDS = 1 << 21


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    sizes_from: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` that has one row per join key.

    Broadcasts ``lookup_df`` if it is small enough. Otherwise, eagerly detects hot keys in ``df``
    and salts them in a shuffle join. If ``df`` is expensive to compute, pass a cheaper DataFrame
    with the same hot keys, such as its source table, as ``sizes_from``.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if can_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), keys, how)
    is_hot = detect_hot_keys(df if sizes_from is None else sizes_from, keys)
    return salted_join(df, lookup_df, keys, how, is_hot)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    is_hot: Column | None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting hot keys to spread them across all tasks.

    The salt is derived from the input partition ID. Unlike a random number or a row hash, it both
    distributes exact duplicates and stays the same when a task is retried.
    """
    if is_hot is None:
        return df.join(lookup_df, list(keys), how)
    if df.select(*keys).dtypes != lookup_df.select(*keys).dtypes:
        raise TypeError(
            f"hot keys are known by their hash, so {keys} need one type on both sides"
        )
    num_salts = F.when(is_hot, get_shuffle_partitions(df.sparkSession)).otherwise(1)
    salted_df = df.withColumn("_salt", F.spark_partition_id() % num_salts)
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def prefiltered_lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str, keys_df: DataFrame
) -> DataFrame:
    """Run ``lookup_join`` against a ``lookup_df`` that has duplicates and is far larger than ``df``.

    ``lookup_df`` is first filtered to the keys in ``keys_df`` (``df`` or its source table), so it
    is shuffled at most once and only the matching rows are deduplicated.
    """
    matched_df = lookup_join(lookup_df, keys_df.select(on).distinct(), on, "left_semi")
    return lookup_join(df, deduplicate_by_key(matched_df, on), on, sizes_from=keys_df)


def bloom_semi_join(df: DataFrame, keys_df: DataFrame, on: str) -> DataFrame:
    """Run a semi join whose shuffle size scales with ``keys_df`` rather than ``df``.

    Builds a bounded-size Bloom filter from the keys, setting three bits per key in a single word.
    Only the rows of ``df`` that pass the filter reach the exact join.
    """
    word_index = F.pmod(F.shiftright(F.xxhash64(on), 18), F.lit(_BLOOM_FILTER_WORDS))
    bit_positions = (
        f"int(shiftright(xxhash64(`{on}`), {shift}) & 63)" for shift in (0, 6, 12)
    )
    mask = F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    if df.sparkSession._jconf.autoBroadcastJoinThreshold() >= 0:
        df = df.join(F.broadcast(bloom_df), might_contain, "left_semi")
    return df.join(keys_df.select(on), on, "left_semi").select(*map(quoted, df.columns))


def flag_matches(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str,
    flag_col: str,
    sizes_from: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean column indicating whether each row's key appears in ``lookup_df`` at least once."""
    keys_df = lookup_df.select(on).distinct().withColumn(flag_col, F.lit(True))
    return lookup_join(df, keys_df, on, sizes_from=sizes_from).fillna(False, [flag_col])


def null_safe_left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join using null-safe equality, so null keys match as they do in ``groupBy``."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        operator.and_, (F.col(k).eqNullSafe(F.col(a)) for k, a in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, "left").drop(
        *aliases.values()
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
