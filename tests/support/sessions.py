"""The test Spark session, and settings that exercise large-data code paths on small inputs."""

import re
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.skew import HOT_KEY_SETTING
from tallyhouse.session import build_session
from tallyhouse.sources.scratch import CHECKPOINT_SETTING

# Disable automatic broadcast joins and lower the hot key threshold to a few rows.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    HOT_KEY_SETTING: "3",
}


def build_test_session(base_dir: Path) -> SparkSession:
    return build_session(
        "tests",
        "local[*]",
        {
            CHECKPOINT_SETTING: str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        },
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_physical_plan(df: DataFrame) -> str:
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}):
        return df._jdf.queryExecution().executedPlan().toString()


def get_max_task_share(df: DataFrame) -> float:
    """Return the fraction of rows produced by the largest task in the final stage."""
    partition_ids = df.select("*", F.spark_partition_id().alias("_task")).toPandas()[
        "_task"
    ]
    return partition_ids.value_counts(normalize=True).max()


def count_shuffled_rows(
    spark: SparkSession, job: Callable[[], object], log_dir: Path
) -> int:
    """Run a job and sum shuffle records written from its event log. ``log_dir`` must not exist."""
    log_dir.mkdir()
    jvm, sc = spark._jvm, spark.sparkContext._jsc.sc()
    log_conf = sc.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "job", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), log_conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        job()
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    event_log = "".join(file.read_text() for file in log_dir.rglob("events_*"))
    return sum(map(int, re.findall(r'"Shuffle Records Written":(\d+)', event_log)))
