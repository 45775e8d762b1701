"""Count and remove exact duplicate rows. Nulls compare equal, and NaN is treated as null.

Large tables are repartitioned to a bounded partition size before deduplication. Only hot keys are
pre-aggregated before the shuffle, so a row repeated a billion times shuffles one row per task.
"""

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, DoubleType, FloatType, StringType

from tillsight.frames import aggregate, with_columns, with_positional_names
from tillsight.functions.sql import literal, literals, quoted
from tillsight.operators.columns import get_columns_by_type, nan_to_null

# Target and maximum bytes of row data per task.
_TASK_BYTES = 64 * 2**20
_MAX_TASK_BYTES = 384 * 2**20
# Up to this many partitions, Spark writes shuffle output without buffering rows in memory.
_UNBUFFERED_PARTITIONS = 200
_TRACKED_ROWS = 10_000


def distinct_rows(df: DataFrame) -> DataFrame:
    """Deduplicate rows. On a stream, duplicates are dropped no matter how late they arrive."""
    rows = nan_to_null(df)
    if df.isStreaming:
        # Unlike the batch operator, streaming deduplication has no partial aggregation before
        # its shuffle, and it treats -0.0 and 0.0 as distinct.
        float_columns = get_columns_by_type(df, (DoubleType, FloatType))
        rows = with_columns(
            rows, {name: f"{quoted(name)} + 0F" for name in float_columns}
        )
        positional_df = with_positional_names(rows)
        rows = positional_df.mapInArrow(
            _distinct_in_batches, positional_df.schema
        ).toDF(*df.columns)
        return rows.dropDuplicates()
    return _aggregate_duplicates(
        rows, df.columns, lambda subset_df: subset_df.dropDuplicates()
    )


def drop_duplicate_rows(
    df: DataFrame, order: str, copies: str | None = None
) -> DataFrame:
    """Deduplicate on all columns except ``order``, keeping the row with the lowest ``order``.

    If ``copies`` is given, add a column of that name with the row count of each duplicate group.
    """
    key_columns = [name for name in df.columns if name != order]
    keys = list(map(quoted, key_columns)) or ["true"]
    min_order_expr = f"min({quoted(order)}) AS {quoted(order)}"
    count_exprs = [] if copies is None else [f"count(*) AS {quoted(copies)}"]
    deduplicated_df = _aggregate_duplicates(
        nan_to_null(df),
        key_columns,
        lambda subset_df: aggregate(subset_df, keys, min_order_expr, *count_exprs),
    )
    return deduplicated_df.selectExpr(
        *map(quoted, df.columns if copies is None else [*df.columns, copies])
    )


def duplicate_count(df: DataFrame) -> DataFrame:
    """Return a single row with the total, distinct and duplicate row counts."""
    keys = list(map(quoted, df.columns))
    counts_df = _aggregate_duplicates(
        nan_to_null(df),
        df.columns,
        lambda subset_df: aggregate(subset_df, keys, "count(*) AS _copies"),
    )
    return counts_df.selectExpr(
        "coalesce(sum(_copies), 0) AS row_count",
        "count(*) AS distinct_rows",
        "coalesce(sum(_copies), 0) - count(*) AS duplicate_count",
    )


def _aggregate_duplicates(
    rows: DataFrame, columns: list[str], agg_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``agg_fn``, an aggregation grouped by ``columns``, with bounded data per task.

    Most rows are unique, so partial aggregation would hold a whole decompressed split in memory
    for almost no benefit. One scan estimates the table size and sketches its hot keys. These only
    affect partitioning: equal rows always take the same path and are compared in full.
    """
    # Maps are not hashable, and strings that are equal under a collation may hash differently.
    hash_columns = [
        quoted(name)
        for name, dtype in rows.dtypes
        if name in columns and "map<" not in dtype and "collate" not in dtype
    ]
    if not hash_columns:
        return agg_fn(rows)
    hash_expr = f"xxhash64({', '.join(hash_columns)})"
    variable_width_columns = [
        name
        for name in get_columns_by_type(rows, (StringType, BinaryType))
        if name in columns
    ]
    length_exprs = [
        f"coalesce(octet_length({quoted(name)}), 0)" for name in variable_width_columns
    ]
    row_size_expr = " + ".join([literal(8 * (len(columns) + 1)), *length_exprs])
    row_stats_df = rows.selectExpr(
        f"{hash_expr} AS digest", f"{row_size_expr} AS width"
    )
    top_k_expr = f"approx_top_k(digest, {_TRACKED_ROWS}, {_TRACKED_ROWS})"
    row_count, total_bytes, top_hashes = row_stats_df.selectExpr(
        "count(*)", "nvl(sum(width), 0)", top_k_expr
    ).first()
    if total_bytes <= _TASK_BYTES:
        return agg_fn(rows)
    num_partitions = max(
        min(math.ceil(total_bytes / _TASK_BYTES), _UNBUFFERED_PARTITIONS),
        math.ceil(total_bytes / _MAX_TASK_BYTES),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    hot_hashes = [
        row_hash
        for row_hash, copies in top_hashes
        if 2 * copies * num_partitions > row_count
    ]
    if not hot_hashes:
        return agg_fn(rows.repartition(num_partitions, *hash_columns))
    is_hot_key = f"{hash_expr} IN ({literals(hot_hashes)})"
    non_skewed_df = rows.filter(f"NOT ({is_hot_key})").repartition(
        num_partitions, *hash_columns
    )
    return agg_fn(non_skewed_df).union(agg_fn(rows.filter(is_hot_key)))


def _distinct_in_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
        yield from groups.aggregate([]).to_batches()
