"""Scratch storage for intermediate results that must survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import is_single_machine
from tallyhouse.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _get_shared_folder(spark: SparkSession) -> Folder:
    """Return the session's checkpoint directory, falling back to its SQL warehouse directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return Folder(spark, checkpoint_dir)
    warehouse_dir = Folder(spark, spark.conf.get("spark.sql.warehouse.dir"))
    if warehouse_dir.uri("").startswith("file:") and not is_single_machine(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return warehouse_dir


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a directory in the shared checkpoint location, retained until the application exits."""
    shared_dir = _get_shared_folder(spark)
    return shared_dir / shared_dir.subfolder_until_exit("tallyhouse")


def _parquet_round_trip(rows: DataFrame, folder: str, rows_per_file: int) -> DataFrame:
    rows.write.option("maxRecordsPerFile", rows_per_file).parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def materialize(rows: DataFrame, rows_per_file: int = 0) -> DataFrame:
    """Write a DataFrame to scratch storage, retained until the application exits, and read it back.

    This truncates the lineage, isolates the result from later source changes and gives the
    optimizer accurate size statistics. Set ``rows_per_file`` to spread reads of very wide rows
    across tasks.
    """
    return _parquet_round_trip(
        rows, create_scratch_dir(rows.sparkSession), rows_per_file
    )


class Workspace:
    """Scratch tables scoped to a ``with`` block. Each can be freed early once no longer needed."""

    def __init__(self, spark: SparkSession):
        self._shared = _get_shared_folder(spark)
        self._tables: dict[str, DataFrame | None] = {}

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *exc_info) -> None:
        for name in self._tables:
            self._shared.discard(name)

    def keep(self, rows: DataFrame, rows_per_file: int = 0) -> DataFrame:
        """Like ``materialize``, but delete the files when the ``with`` block exits."""
        name = self._shared.new_subfolder("tallyhouse")
        self._tables[name] = None
        self._tables[name] = _parquet_round_trip(
            rows, self._shared / name, rows_per_file
        )
        return self._tables[name]

    def free(self, *dfs: DataFrame) -> None:
        """Delete the files backing DataFrames returned by ``keep``. Ignore other DataFrames."""
        for name, table in list(self._tables.items()):
            if any(table is df for df in dfs):
                self._shared.discard(name)
                del self._tables[name]


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a single DataFrame for the duration of a ``with`` block."""
    with Workspace(rows.sparkSession) as workspace:
        yield workspace.keep(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse within a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
