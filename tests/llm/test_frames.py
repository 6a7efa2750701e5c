import pytest
from pyspark.sql import functions as F

from tallyhouse import cli
from tallyhouse.llm import frames
from tallyhouse.llm.__main__ import COMMANDS
from tallyhouse.operators.skew import HOT_KEY_SETTING
from tests.llm.corpora import documents
from tests.support.rows import values
from tests.support.sessions import (
    LARGE_DATA_SETTINGS,
    get_max_task_share,
    get_physical_plan,
    settings,
)


@pytest.mark.parametrize("limit, is_broadcast", [(10_000, True), (1000, False)])
def test_broadcasts_doc_attributes_only_within_size_limit(
    spark, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(frames, "BROADCAST_FACT_BYTES", limit)
    attributes_df = spark.range(1).selectExpr(
        "id AS doc_id", "sequence(1, 500) AS numbers"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "0"}):
        joined_df = frames.join_doc_attributes(
            documents(spark, ["a", "b"]), attributes_df, "left_anti"
        )
        assert ("BroadcastExchange" in get_physical_plan(joined_df)) == is_broadcast
        assert values(joined_df) == [(1, "b")]


def test_duplicate_group_below_hot_key_threshold_does_not_cause_skew(spark):
    remainder = F.col("id") % 3
    digest = F.when(remainder == 0, -1).when(remainder == 1, F.col("id"))
    df = spark.range(9000, numPartitions=1).withColumn("digest", digest)
    spark_conf = {
        **LARGE_DATA_SETTINGS,
        HOT_KEY_SETTING: "100000",
        "spark.sql.shuffle.partitions": "48",
    }
    with settings(spark, spark_conf):
        members_df = frames.with_copies(df, "id")
        assert get_max_task_share(members_df) < 0.1
        expected = [(n, n, 1) if n % 3 else (n, 0, 3000) for n in range(9000)]
        assert values(members_df, "id", "node", "copies") == expected


def test_corpus_job_runs_from_cli(spark, tmp_path):
    documents(spark, ["a b c"]).write.parquet(f"{tmp_path}/documents.parquet")
    arguments = [
        "packed_documents",
        str(tmp_path),
        "--capacity=3",
        f"--output={tmp_path}/packed",
    ]
    assert cli.main(arguments, COMMANDS) == 0
    assert values(spark.read.parquet(f"{tmp_path}/packed"), "length") == [(1,), (3,)]
