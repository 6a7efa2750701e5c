"""Fault injection for warehouse writes, simulating a node failure in the middle of a job."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.warehouse import Table, Warehouse


class Stopped(Exception):
    """A crash injected by a test."""


@contextmanager
def stopping(should_stop: Callable[[Table], bool]) -> Iterator[None]:
    """Raise ``Stopped`` before a data or descriptor write if ``should_stop`` returns true."""

    def with_crash_injection(write_method: Callable) -> Callable:
        def wrapper(warehouse: Warehouse, table: Table, *args, **kwargs):
            if should_stop(table):
                raise Stopped(table.name)
            return write_method(warehouse, table, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in ("_write", "_save_descriptor"):
            patch.setattr(
                Warehouse, name, with_crash_injection(getattr(Warehouse, name))
            )
        yield


def inject_task_failure(df: DataFrame) -> DataFrame:
    """Add a partition whose task fails with a ``midway`` error while the other tasks write."""
    error_expr = F.raise_error(F.format_string("midway %d", "id")).cast("boolean")
    failing_df = df.sparkSession.range(1, numPartitions=1).where(error_expr).select()
    return df.unionByName(failing_df, allowMissingColumns=True)


def run_with_restarts(job: Callable[[], object]) -> int:
    """Rerun a job until it completes, allowing one more write each time; return the crash count."""
    for max_writes in count():
        counter = count()
        try:
            with stopping(
                lambda table, counter=counter, max_writes=max_writes: next(counter)
                >= max_writes
            ):
                job()
            return max_writes
        except Stopped:
            continue
        except StreamingQueryException as error:
            if Stopped.__name__ not in str(error):
                raise
