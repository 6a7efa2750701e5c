"""Spark session setup and concurrent execution of independent jobs."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS = 8

# A build compiles several hundred classes, so enlarge the codegen cache. Disable DataFrame
# debugging because capturing each column expression's Python call site costs more than building it.
STARTUP_SETTINGS = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Results do not depend on these settings: dates use UTC regardless of the session time zone.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.legacy.parquet.nanosAsLong": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# In local mode, tables are small and opening files costs more than writing them. Spread even
# small datasets across all cores, and list directories on the driver without a Spark job.
SINGLE_MACHINE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
}


def build_session(
    app_name: str = "tallyhouse",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a session configured with ``settings``, using recommended defaults for unset keys."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()

    sc = spark.sparkContext
    defaults = dict(RECOMMENDED_SETTINGS)
    if is_single_machine(spark):
        defaults |= SINGLE_MACHINE_SETTINGS
        defaults["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    configured_keys = {*dict(sc.getConf().getAll()), *(settings or {})}
    for key in defaults.keys() - configured_keys:
        spark.conf.set(key, defaults[key])
    return spark


def is_single_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` for each item concurrently so straggler tasks do not leave the cluster idle.

    Results are returned in the order of ``items``. The first error is raised after all jobs finish.
    """
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
