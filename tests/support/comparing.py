"""Compare Spark DataFrames with each other and with DuckDB results, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyhouse import plain_sql


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with the Parquet tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(query).to_arrow_table()


def run_named_query(query_name: str, data_dir: str) -> list[dict]:
    """Run the named `plain_sql` query in DuckDB and return its rows."""
    return run_sql(plain_sql.build_statement(query_name), data_dir).to_pylist()


def assert_matches_sql(df: DataFrame, query_name: str, data_dir: str) -> None:
    assert_same_rows(df, run_sql(plain_sql.build_statement(query_name), data_dir))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, within a floating-point tolerance."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        mismatches = np.flatnonzero(~_compare_columns(actual[name], expected[name]))
        assert not mismatches.size, (
            f"{mismatches.size} rows differ in {name}, the first being\n"
            f"  actual:   {actual.take(mismatches[:1]).to_pylist()}\n"
            f"  expected: {expected.take(mismatches[:1]).to_pylist()}"
        )


def _normalize_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    table = pa.table(
        [_normalize_column(column) for column in table.columns],
        names=table.column_names,
    )
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _normalize_column(column: pa.ChunkedArray) -> pa.ChunkedArray:
    if pa.types.is_timestamp(column.type):
        return column.cast(pa.timestamp("us"))
    if pa.types.is_nested(column.type):
        return pa.chunked_array(
            [[repr(value) for value in column.to_pylist()]], pa.large_string()
        )
    if column.type in (pa.string(), pa.string_view()):
        return column.cast(pa.large_string())
    return column


def _compare_columns(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> np.ndarray:
    nulls_match = actual.is_null().to_numpy() == expected.is_null().to_numpy()
    if pa.types.is_floating(actual.type):
        left = actual.to_numpy()
        right = expected.to_numpy()
        return nulls_match & np.isclose(
            left, right, rtol=1e-9, atol=1e-12, equal_nan=True
        )
    return nulls_match & pc.equal(actual, expected).fill_null(True).to_numpy()
