"""Small DataFrame helpers shared by all operators."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, FloatType, StructType

from tillsight.functions.sql import Sql, quoted
from tillsight.storage import file_size

MAX_BROADCAST_ROWS = 1_000_000
MAX_CONCURRENT_JOBS = 8

_MIN_REPARTITION_BYTES = 256 * 2**10
_SPLIT_BYTES = 128 * 2**20


class TooManyRowsError(ValueError):
    """Raised when a table that must fit in a single process exceeds its row limit."""


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``ValueError`` listing the available columns if any required column is missing."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"The table has no column {missing}; it has {df.columns}.")


def nan_as_null_expr(df: DataFrame, column: str) -> Sql:
    """Return SQL that converts NaN to null, so missing values have a single representation."""
    if isinstance(df.schema[column].dataType, DoubleType | FloatType):
        return f"if(isnan({quoted(column)}), NULL, {quoted(column)})"
    return quoted(column)


def with_columns(df: DataFrame, expressions: Mapping[str, Sql]) -> DataFrame:
    """Add or replace columns from SQL expressions in a single projection."""
    return df.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def with_costly_columns(df: DataFrame, expressions: Mapping[str, Sql]) -> DataFrame:
    """Append columns that are evaluated once per row, even if a downstream filter uses them.

    Predicate pushdown through a projection inlines the expression at every reference. Wrapping
    the columns in a generator blocks that pushdown.
    """
    fields = ", ".join(f"{sql} AS {quoted(name)}" for name, sql in expressions.items())
    other_cols = map(quoted, df.drop(*expressions).columns)
    return df.selectExpr(*other_cols, f"inline(array(struct({fields})))")


def with_positional_names(df: DataFrame) -> DataFrame:
    """Rename columns by position, because ``mapInArrow`` does not support dots in names."""
    return df.toDF(*(f"column_{position}" for position in range(len(df.columns))))


def aggregate(df: DataFrame, keys: Sequence[Sql], *agg_exprs: Sql) -> DataFrame:
    """Group by SQL expressions and compute SQL aggregates."""
    return df.groupBy(*map(F.expr, keys)).agg(*map(F.expr, agg_exprs))


def build_lookup_table(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Sql
) -> DataFrame:
    """Aggregate by ``keys`` into a lookup table for joining back on potentially skewed keys.

    Adaptive query execution splits a skewed partition only if both join sides come directly from
    a shuffle. Returning the keys as aggregates hides their partitioning, forcing that shuffle.
    """
    aliases = [f"group_{position}" for position in range(len(keys))]
    group_exprs = [
        f"{quoted(key)} AS {alias}" for key, alias in zip(keys, aliases, strict=True)
    ]
    key_aggs = [f"min({quoted(key)}) AS {quoted(key)}" for key in keys]
    return aggregate(df, group_exprs, *key_aggs, *agg_exprs).drop(*aliases)


def stack_expr(rows: Sequence[Sequence[Sql]], /, **types: str) -> Sql:
    """Build a SQL generator that expands each input row into ``rows`` with typed columns."""
    if not rows:
        fields = ", ".join(f"{quoted(name)}: {dtype}" for name, dtype in types.items())
        return f"inline(cast(array() AS ARRAY<STRUCT<{fields}>>))"
    cast_exprs = (
        f"cast({value} AS {dtype})"
        for row in rows
        for value, dtype in zip(row, types.values(), strict=True)
    )
    return f"stack({len(rows)}, {', '.join(cast_exprs)}) AS ({', '.join(map(quoted, types))})"


def unpivot(df: DataFrame, values: Iterable[Sql], data_type: str) -> DataFrame:
    """Unpivot into one (``position``, ``value``) row per input row and expression."""
    rows = [(str(position), value) for position, value in enumerate(values)]
    return df.selectExpr(stack_expr(rows, position="int", value=data_type))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python rows, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect to the driver as an Arrow table, raising if the row count exceeds ``max_rows``."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise TooManyRowsError(f"There are more than {max_rows:,} {description}.")
    return table


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if a narrow, materialized table is small enough, else sort-merge."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df.hint("merge")


def sort_small(df: DataFrame, *sort_exprs: Sql) -> DataFrame:
    """Sort a small DataFrame in a single partition, avoiding the extra stages of ``orderBy``."""
    return df.coalesce(1).sortWithinPartitions(*map(F.expr, sort_exprs))


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Conform data-dependent types to a fixed schema; missing or mismatched columns become null."""
    actual = dict(df.dtypes)
    expected = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    return df.selectExpr(
        *(
            (
                quoted(col)
                if actual.get(col) == dtype
                else f"cast(NULL AS {dtype}) AS {quoted(col)}"
            )
            for col, dtype in expected.items()
        )
    )


def repartition_for_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition an input of a few medium-sized files by a unique key to use all cores.

    Such files often have too few row groups to parallelize expensive per-row work. Inputs with
    many files or splits already have enough parallelism and are returned without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    files = [] if df.isStreaming else df.inputFiles()
    if len(files) > cores // 2:
        return df
    total_bytes = sum(file_size(df.sparkSession, file) for file in files)
    should_repartition = _MIN_REPARTITION_BYTES < total_bytes < cores * _SPLIT_BYTES
    return df.repartition(cores, quoted(key)) if should_repartition else df


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so straggler tasks don't leave cores idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
