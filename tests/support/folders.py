"""Helpers for inspecting Parquet files on disk."""

from pathlib import Path

import pyarrow.parquet as pq


def list_parquet_files(directory: Path | str) -> set[Path]:
    """Return the Parquet files under a directory. Spark always gives a rewritten file a new name."""
    return set(Path(directory).rglob("part-*.parquet"))


def days_written_since(directory: Path | str, previous_files: set[Path]) -> set[str]:
    """Return the date partitions of a table that contain new files."""
    return {
        file.parent.name.partition("=")[2]
        for file in list_parquet_files(directory) - previous_files
    }


def read_in_file_order(directory: Path | str, *columns: str) -> list[tuple]:
    """Read the given columns from every Parquet file, in file name order."""
    tables = (
        pq.ParquetFile(file).read(columns)
        for file in sorted(list_parquet_files(directory))
    )
    return [
        tuple(row[name] for name in columns)
        for table in tables
        for row in table.to_pylist()
    ]
