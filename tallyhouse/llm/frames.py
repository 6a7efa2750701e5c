"""Shared Spark helpers for corpus operators: deduplication, joins, grouping and Python tasks."""

import io
import logging
import weakref
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import tallyhouse
from tallyhouse.llm.caches import clear_model_cache, release_unused_memory
from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.skew import get_shuffle_partitions
from tallyhouse.sources.files import Folder
from tallyhouse.sources.scratch import create_scratch_dir

log = logging.getLogger(__name__)

# Text is much wider than its attributes, so a broadcast threshold above Spark's default pays off.
BROADCAST_FACT_BYTES = 64 << 20
_BYTES_PER_FACT_ROW, _BYTES_PER_ARRAY_ITEM = 64, 8

# With Spark's 64 MB default, each task uses several times that much in both the JVM and Python.
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = "6m"

_contexts_with_package = weakref.WeakSet()


def prepare_python_tasks(spark: SparkSession) -> None:
    """Ship this package to executors and cap the Arrow batch size unless already configured."""
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)
    if spark.sparkContext in _contexts_with_package:
        return
    root = Path(tallyhouse.__file__).parent
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zip_file:
        for path in root.rglob("*.py"):
            zip_file.writestr(
                path.relative_to(root.parent).as_posix(), path.read_bytes()
            )
    folder = Folder(spark, create_scratch_dir(spark))
    archive_name = f"{Path(folder.path).name}.zip"
    folder.write_bytes(archive_name, archive.getvalue())
    spark.sparkContext.addPyFile(folder.uri(archive_name))
    _contexts_with_package.add(spark.sparkContext)


def map_batches(
    df: DataFrame,
    func: Callable[..., Iterator[pa.RecordBatch]],
    schema: str,
    *args,
    uses_model: bool = False,
) -> DataFrame:
    """Apply ``func(batches, *args)`` to the Arrow batches of each partition.

    Unless ``uses_model`` is set, the worker first evicts any model cached by an earlier job.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if not uses_model:
            clear_model_cache()
        yield from func(batches, *args)
        release_unused_memory()

    prepare_python_tasks(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Return one row per non-null ID, logging a warning if any IDs are null or duplicated.

    Among duplicates, a row with the greatest ``content`` is kept. Detection reads only the ID
    column, and rows with unique IDs bypass the deduplication aggregate.
    """
    id_counts = df.groupBy(F.col(key).alias("id")).count()
    invalid_id_counts = id_counts.where("id IS NULL OR count > 1")
    affected_count = invalid_id_counts.agg(F.sum("count")).first()[0]
    if not affected_count:
        return df
    log.warning(
        "%d rows have a null or repeated %s; each id is used once", affected_count, key
    )
    packed = df.where(F.col(key).isNotNull()).select(
        F.col(key).alias("id"), F.struct("*").alias("row")
    )
    duplicate_ids = invalid_id_counts.select("id")
    deduplicated = (
        lookup_join(packed, duplicate_ids, "id", "left_semi")
        .groupBy("id")
        .agg(F.max_by("row", F.struct(F.col("row")[content])).alias("row"))
    )
    return (
        lookup_join(packed, duplicate_ids, "id", "left_anti")
        .union(deduplicated)
        .select("row.*")
    )


def join_doc_attributes(docs: DataFrame, attributes: DataFrame, how: str) -> DataFrame:
    """Join materialized ``attributes`` (numbers and numeric arrays) to documents on ``doc_id``.

    Both sides must have one row per ID. If the attributes' estimated size is small enough, they
    are broadcast to avoid shuffling the text; otherwise both sides are shuffled.
    """
    num_array_items = sum(
        F.size(name) for name, dtype in attributes.dtypes if dtype.startswith("array")
    )
    row_bytes = F.lit(_BYTES_PER_FACT_ROW) + _BYTES_PER_ARRAY_ITEM * num_array_items
    broadcast_enabled = docs.sparkSession._jconf.autoBroadcastJoinThreshold() >= 0
    if (
        broadcast_enabled
        and (attributes.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_FACT_BYTES
    ):
        attributes = F.broadcast(attributes)
    return docs.join(attributes, "doc_id", how)


def salted_join_by_group(
    members: DataFrame, attributes: DataFrame, group_key: str, key: str
) -> DataFrame:
    """Left-join ``attributes`` (one row per ``group_key``) to materialized ``members``.

    Members are salted by their unique ``key``, and attributes are replicated only for the salts in
    their group. This spreads every group across tasks without having to detect skew first.
    """
    num_salts = F.lit(get_shuffle_partitions(members.sparkSession))
    salted = members.withColumn("_salt", F.pmod(F.xxhash64(key), num_salts))
    replicated = (
        salted.select(group_key, "_salt").distinct().join(attributes, group_key)
    )
    return salted.join(replicated, [group_key, "_salt"], "left").drop("_salt")


def with_components(members: DataFrame, edges: DataFrame, key: str) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to rows whose exact duplicates were compared only once.

    Each row of ``members`` has a ``node``, the smallest ID among its ``copies``. Each row
    ``(node, links, root)`` of ``edges`` records that a task linked the node to ``links`` rows and
    found it connected to ``root``. This describes a group of any size without listing its pairs.
    """
    labels = connected_components(edges.selectExpr("node AS a", "root AS b"))
    component_ids = labels.groupBy("label").agg(F.min("node").alias("component_id"))
    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    linked_nodes = salted_join_by_group(labels, component_ids, "label", "node").join(
        link_counts, "node"
    )
    return salted_join_by_group(members, linked_nodes, "node", key).withColumns(
        {
            "n_links": F.coalesce("links", F.lit(0)) + F.col("copies") - 1,
            "component_id": F.coalesce("component_id", "node"),
        }
    )


def with_copies(df: DataFrame, key: str) -> DataFrame:
    """Replace ``digest`` with its smallest key (``node``) and row count (``copies``).

    Rows with a null digest are treated as unique.
    """
    duplicate_groups = (
        df.where(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(F.min(key).alias("node"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    singleton_defaults = {
        "node": F.coalesce("node", key),
        "copies": F.coalesce("copies", F.lit(1)),
    }
    return (
        salted_join_by_group(df, duplicate_groups, "digest", key)
        .withColumns(singleton_defaults)
        .drop("digest")
    )
