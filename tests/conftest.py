"""Fixtures shared by all tests."""

import os

import pytest

from tests.odd_tables import write_empty_tables, write_edge_case_tables
from tillsight.frames import create_local_df
from tillsight.session import session_builder


@pytest.fixture(scope="session")
def spark():
    session = (
        session_builder("tillsight-tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the root directory of the test tables for all scale factors."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def medium_tables(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd_tables(small_tables, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(small_tables, output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_tables(small_tables, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("empty")
    write_empty_tables(small_tables, output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, rows: create_local_df(spark, rows, schema)


@pytest.fixture(scope="session")
def series(table):
    """Return a factory that builds a DataFrame with index column ``n`` and value column ``x``."""
    return lambda data_type, values: table(
        f"n bigint, x {data_type}", enumerate(values)
    )
