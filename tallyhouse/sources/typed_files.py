"""Batch and streaming Parquet readers that use each file's actual schema.

Spark silently reads a timestamp column declared as ``bigint``, so microseconds would be
misinterpreted as nanoseconds. Declared schemas are therefore never applied at read time.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.operators.joins import union_by_name
from tallyhouse.session import run_concurrently
from tallyhouse.sources.schemas import Source

MAX_BYTES_PER_BATCH = 64 * 1024**3

_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# A file or directory path paired with the schema of its data.
PathWithSchema = tuple[str, StructType]


def list_data_files(spark: SparkSession, *paths: str) -> DataFrame:
    """List the ``path`` and ``length`` of the data files under ``paths`` without opening them."""
    return spark.read.format("binaryFile").load(list(paths)).drop("content")


def infer_schemas(spark: SparkSession, paths: Sequence[str]) -> list[PathWithSchema]:
    """Infer the schema of each path, or of each of its files if their column types conflict.

    A single Spark job that merges the Parquet footers is usually enough. Paths are inspected
    individually only if the merge fails.
    """
    if not paths:
        return []
    try:
        schema = spark.read.parquet(*paths, mergeSchema=True).schema
        return [(path, schema) for path in paths]
    except Py4JJavaError as error:
        if "CANNOT_MERGE" not in str(error):
            raise
    if len(paths) == 1:
        paths = [
            file.path
            for file in list_data_files(spark, *paths).select("path").collect()
        ]
    results = run_concurrently(spark, lambda path: infer_schemas(spark, [path]), paths)
    return [entry for path_schemas in results for entry in path_schemas]


def build_scans_by_schema(
    spark: SparkSession, path_schemas: Iterable[PathWithSchema]
) -> list[DataFrame]:
    """Group paths by schema and return one Parquet scan per group."""
    schema_groups = defaultdict(list)
    for path, schema in path_schemas:
        schema_groups[schema.json()].append((path, schema))
    return [
        spark.read.schema(group[0][1]).parquet(*dict(group))
        for group in schema_groups.values()
    ]


def read_conformed(
    spark: SparkSession, source: Source, paths: Sequence[str]
) -> DataFrame:
    """Read files or directories with their actual schemas, then cast to the declared types."""
    if not paths:
        return spark.createDataFrame([], source.schema)
    return union_by_name(
        map(source.conform, build_scans_by_schema(spark, infer_schemas(spark, paths)))
    )


@dataclass(frozen=True)
class Feed:
    """A stream of incoming ``files`` and a ``read`` function that loads each micro-batch's rows.

    Streaming the rows directly would impose a single schema on all current and future files.
    """

    files: DataFrame
    read: Callable[[DataFrame], DataFrame]

    @classmethod
    def of_paths(
        cls,
        spark: SparkSession,
        pattern: str,
        max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
    ) -> "Feed":
        """Create a feed of each new file's ``path``, regardless of its modification time."""
        reader = spark.readStream.format("binaryFile").schema(_FILE_LISTING_SCHEMA)
        files = reader.load(
            pattern, maxBytesPerTrigger=max_bytes_per_batch, maxFileAge="36500d"
        )
        return cls(files.select("path"), lambda batch: batch)

    @classmethod
    def of_rows(
        cls, spark: SparkSession, source: Source, pattern: str, max_bytes_per_batch: int
    ) -> "Feed":
        """Create a feed of a source table's rows, conformed to its declared schema."""

        def read_batch(batch: DataFrame) -> DataFrame:
            paths = [
                file.path
                for file in batch.where(F.col("source") == source.name).collect()
            ]
            return source.as_declared(read_conformed(spark, source, paths))

        files = cls.of_paths(spark, pattern, max_bytes_per_batch).files
        return cls(files.withColumn("source", F.lit(source.name)), read_batch)

    def transform(self, func: Callable[..., DataFrame], **kwargs) -> "Feed":
        return Feed(self.files, lambda batch: func(self.read(batch), **kwargs))

    def union(self, other: "Feed") -> "Feed":
        """Union this feed with a feed from a different source table."""
        files = self.files.unionByName(other.files)
        return Feed(
            files, lambda batch: self.read(batch).unionByName(other.read(batch))
        )
