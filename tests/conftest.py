import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyhouse.sources.warehouse import Warehouse
from tests.support.awkward import generate_edge_case_tables
from tests.support.rows import write_source_tables
from tests.support.sessions import build_test_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    return build_test_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_source_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_source_tables(tmp_path_factory.mktemp("empty"), failure_reasons=[])


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
