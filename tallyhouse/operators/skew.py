"""Skew detection and size estimation ahead of a shuffle.

These checks only choose between equivalent plans and never affect query results.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Minimum row count for a hot key. Smaller keys are never worth splitting.
HOT_KEY_SETTING = "spark.tallyhouse.hotKeyRows"
HOT_KEY_ROWS = 100_000

_SAMPLED_ROWS_PER_HOT_KEY = 50


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_in_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, which is the file size for stored data."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    return (
        estimate_size_in_bytes(df)
        <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def detect_hot_keys(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching keys with more rows than an average shuffle partition.

    Returns None if there are no hot keys. Triggers a job that samples the key columns. Uses row
    counts because adaptive query execution measures bytes and misses highly compressible duplicates.
    """
    spark = df.sparkSession
    key_hash = F.xxhash64(*keys)
    num_partitions = get_shuffle_partitions(spark)
    min_rows = int(spark.conf.get(HOT_KEY_SETTING, str(HOT_KEY_ROWS)))
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
    top_keys_df = (
        df.select(key_hash.alias("key"))
        .sample(fraction, seed=0)
        .rollup("key")
        .count()
        .where(F.col("count") >= min_rows * fraction)
        .orderBy(F.desc("count"))
        .limit(num_partitions + 1)
    )
    key_counts = dict(top_keys_df.collect())
    avg_partition_rows = key_counts.pop(None, 0) / num_partitions
    hot_hashes = [
        hashed for hashed, count in key_counts.items() if count > avg_partition_rows
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else None
