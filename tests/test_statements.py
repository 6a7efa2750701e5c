"""Every job with a reference SQL query returns exactly the same rows as that query."""

from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from tallyhouse import plain_sql
from tallyhouse.cli import JOBS
from tests.support.comparing import assert_matches_sql, assert_same_rows
from tests.support.sessions import LARGE_DATA_SETTINGS, get_physical_plan, settings

JOBS_WITH_SQL = [
    name for name in JOBS if name in plain_sql.find_sql_files(plain_sql.PACKAGE_ROOT)
]

# Job results must not depend on these Spark settings.
NON_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "Pacific/Chatham",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


class SqlParityBase:
    """Run the selected jobs concurrently and compare each result with its reference SQL.

    Subclasses set ``tables`` to the input fixture name and ``tuning`` to Spark config overrides.
    """

    tables: str
    tuning: dict[str, str] = {}
    unwanted_steps = ("CartesianProduct", "NestedLoop", "EvalPython")

    @pytest.fixture(scope="class")
    @classmethod
    def comparisons(cls, spark, request) -> dict[str, Future]:
        def check_job(name):
            result_df = JOBS[name](spark, data_dir)
            plan = get_physical_plan(result_df)
            assert [
                operator for operator in cls.unwanted_steps if operator in plan
            ] == []
            assert_matches_sql(result_df, name, data_dir)

        data_dir = request.getfixturevalue(cls.tables)
        job_names = [
            test.callspec.params["name"]
            for test in request.session.items
            if test.cls is cls
        ]
        with settings(spark, cls.tuning), ThreadPoolExecutor(6) as pool:
            return {name: pool.submit(check_job, name) for name in job_names}

    @pytest.mark.parametrize("name", JOBS_WITH_SQL)
    def test_job_matches_sql(self, comparisons, name):
        comparisons[name].result()


class TestOnSampleData(SqlParityBase):
    tables, tuning = "sample_dir", NON_DEFAULT_SETTINGS


class TestOnEdgeCasesWithLargeDataSettings(SqlParityBase):
    tables, tuning = "awkward_dir", LARGE_DATA_SETTINGS
    unwanted_steps = (*SqlParityBase.unwanted_steps, "BroadcastExchange")


class TestOnEmptyTables(SqlParityBase):
    tables = "empty_dir"


@pytest.mark.parametrize(
    "other",
    [
        {"key": ["a", "b"], "rate": [0.5, 0.0]},
        {"key": ["a", None], "rate": [0.5, None]},
        {"key": ["a", "b"], "rate": [0.5001, None]},
        {"key": ["a", "b"], "rate": [None, 0.5]},
        {"key": ["a", "b"], "share": [0.5, None]},
        {"key": ["a", "b", "b"], "rate": [0.5, None, None]},
    ],
)
def test_assert_same_rows_detects_differences(other):
    table = pa.table({"key": ["a", "b"], "rate": [0.5, None]})
    assert_same_rows(table, table.take([1, 0]))
    with pytest.raises(AssertionError):
        assert_same_rows(table, pa.table(other))
