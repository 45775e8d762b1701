"""Row numbering and top-N selection without shuffling a table into a single partition."""

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.frames import aggregate, unpivot, with_columns
from tillsight.functions.sql import literal, quoted
from tillsight.operators.order_statistics import OrderStatistics
from tillsight.storage import checkpoint

# ``monotonically_increasing_id`` stores the position within a partition in this many low bits.
_POSITION_BITS = 33
# An ordered limit merges the first n rows of every partition in one task. These bound n when the
# number of partitions is unknown, and the merged row count when it is known.
_MAX_MERGED_LIMIT = 100
_MAX_MERGED_ROWS = 1_000_000


def with_rank(
    df: DataFrame, order_by: Sequence[Column | str], rank_column: str
) -> DataFrame:
    """Add a one-based bigint row number in the given total order.

    The table is range-partitioned and sorted; a row's number is its position in its partition plus
    the row counts of all preceding partitions.
    """
    ordered = checkpoint(
        df.orderBy(*order_by).withColumn(rank_column, F.monotonically_increasing_id())
    )
    partition_id = f"int(shiftright({quoted(rank_column)}, {_POSITION_BITS}))"
    position = f"({quoted(rank_column)} & {literal(2**_POSITION_BITS - 1)})"
    num_partitions = ordered.rdd.getNumPartitions()
    sizes = (
        dict(aggregate(ordered, [partition_id], "count(*)").collect())
        if num_partitions > 1
        else {}
    )
    offsets = list(
        itertools.accumulate(
            (sizes.get(p, 0) for p in range(num_partitions)), initial=1
        )
    )
    offset = f"from_json({literal(str(offsets))}, 'array<bigint>')[{partition_id}]"
    return with_columns(ordered, {rank_column: f"{offset} + {position}"})


def top_rows(
    df: DataFrame, order_by: Sequence[Column | str], n: int, rank_column: str
) -> DataFrame:
    """Return the top ``n`` rows of an aggregate in the given total order, ranked from 1.

    With very many shuffle partitions, the top ``n`` of each group of partitions are selected first.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if num_partitions * n > _MAX_MERGED_ROWS:
        with_group_id = df.withColumn(
            "_heat", F.spark_partition_id() % math.isqrt(num_partitions)
        )
        local_rank = F.row_number().over(Window.partitionBy("_heat").orderBy(*order_by))
        df = (
            with_group_id.withColumn(rank_column, local_rank)
            .filter(F.col(rank_column) <= n)
            .drop("_heat", rank_column)
        )
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).withColumn(rank_column, rank)


def first_rows(df: DataFrame, order_key: str, n: int = 5) -> DataFrame:
    """Return the ``n`` rows with the lowest values of the unique integer column ``order_key``.

    The cutoff key is looked up first, which reads only one column. The result is a plain filter,
    so predicate pushdown skips most of a sorted Parquet table.
    """
    if n <= _MAX_MERGED_LIMIT:
        lowest_keys = (
            df.selectExpr(quoted(order_key)).orderBy(quoted(order_key)).take(n)
        )
        last_key = lowest_keys[-1][0] if lowest_keys else None
    else:
        keys = unpivot(df, [quoted(order_key)], "bigint")
        statistics = OrderStatistics(keys.withColumnRenamed("position", "group"))
        last_rank = min(statistics.counts.get(0, 0), n) - 1
        last_key = (
            statistics.values_at({0: [last_rank]})[0][last_rank]
            if last_rank >= 0
            else None
        )
    return df.filter(f"{quoted(order_key)} <= {literal(last_key)}")
