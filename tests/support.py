"""Helpers for building small tables and comparing results."""

import csv
import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tillsight.sources.tables import SCHEMAS, table_path


def rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def column(df: DataFrame, name: str, order_by: str) -> list:
    """Collect the values of column ``name``, sorted by ``order_by``."""
    return [row[name] for row in df.orderBy(order_by).collect()]


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, comparing floats with a tolerance."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(actual, expected, strict=True):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def run_sql(sql: str, tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Run a DuckDB query against the Parquet tables in ``tables_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(table_path(tables_dir, name)).create_view(name)
    return connection.execute(sql)


def assert_matches_sql(df: DataFrame, sql: str, tables_dir: str) -> None:
    expected = run_sql(sql, tables_dir)
    assert df.columns == [name for name, *_ in expected.description]
    assert_same_rows(df, expected.fetchall())


def read_csv_output(output_dir: Path) -> list[dict[str, str]]:
    """Read CSV output in file order without Spark, as an external consumer would."""
    files = sorted(output_dir.glob("*.csv"))
    assert files, f"{output_dir} holds no CSV file"
    records = []
    for file in files:
        with file.open(encoding="utf-8", newline="") as lines:
            records += csv.DictReader(lines)
    return records


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Temporarily override the Spark session configuration."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def executed_plans(spark: SparkSession):
    """Capture the final physical plan of each query executed inside the ``with`` block."""
    store = spark._jsparkSession.sharedState().statusStore()

    def get_latest_execution_id() -> int:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            store.executionsList().last().executionId()
            if store.executionsCount()
            else -1
        )

    plans, previous_id = [], get_latest_execution_id()
    yield plans
    executions = map(
        store.execution, range(previous_id + 1, get_latest_execution_id() + 1)
    )
    plans += [
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    ]


def _sorted_rows(table) -> list[tuple]:
    return rows(table) if isinstance(table, DataFrame) else sorted(table, key=_sort_key)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float | int):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value:.6e}" for value in row if isinstance(value, float)
    ]
