"""Table profiling: null counts, distinct counts, modes and summary statistics.

Each scan covers all columns. Exact counts unpivot the table and group by column and value, so they
are partially aggregated before the shuffle and no task ever holds all the values of a column.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.frames import (
    aggregate,
    create_local_df,
    sort_small,
    stack_expr,
    nan_as_null_expr,
    with_columns,
)
from tillsight.functions.numbers import percent
from tillsight.functions.sql import Sql, literal, quoted
from tillsight.operators.columns import (
    NUMERIC,
    get_columns_by_type,
    drop_missing,
    has_column_type,
)
from tillsight.operators.order_statistics import QUARTILES, column_statistics
from tillsight.operators.ranking import with_rank

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14
_MERGE_GROUPS = 256


def table_overview(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, type, null count and the table's shape."""
    counts = ", ".join(f"count({nan_as_null_expr(df, name)})" for name in df.columns)
    rows = [
        (literal(name), str(index + 1), literal(dtype), f"row_count - filled[{index}]")
        for index, (name, dtype) in enumerate(df.dtypes)
    ]
    return df.selectExpr(
        "count(*) AS row_count", f"array({counts}) AS filled"
    ).selectExpr(
        stack_expr(
            rows,
            column_name="string",
            ordinal="int",
            data_type="string",
            null_count="long",
        ),
        "row_count",
        f"{len(rows)} AS column_count",
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Count the null and NaN values in each column."""
    return table_overview(df).selectExpr("column_name", "null_count")


def quality_report(df: DataFrame, weight_column: str | None = None) -> DataFrame:
    """Report each column's type, missing values and exact distinct count.

    ``weight_column`` names a column with the number of identical rows each row represents.
    """
    columns = [name for name in df.columns if name != weight_column]
    counts, _ = _count_column_values(
        df, columns, "1L" if weight_column is None else quoted(weight_column)
    )
    metrics = aggregate(
        counts,
        ["position"],
        "sum(occurrences) AS row_count",
        "sum(if(is_missing, occurrences, 0)) AS null_count",
        "count_if(NOT is_missing) AS unique_values",
    )
    return _format_quality_report(_join_column_metadata(df, columns, metrics))


def approx_quality_report(df: DataFrame) -> DataFrame:
    """Build the quality report with HyperLogLog distinct counts, to avoid shuffling values.

    Sketches are merged in two stages, since merging them all at once would overload one task.
    """
    hashes = {
        f"hash_{i}": f"if({nan_as_null_expr(df, name)} IS NULL, NULL, xxhash64({quoted(name)}))"
        for i, name in enumerate(df.columns)
    }
    agg_exprs = ", ".join(
        f"struct(count({name}) AS filled, hll_sketch_agg({name}, {_SKETCH_BITS}) AS sketch)"
        for name in hashes
    )
    partial_aggs = aggregate(
        with_columns(
            df, hashes | {"_group": f"spark_partition_id() % {_MERGE_GROUPS}"}
        ),
        ["_group"],
        "count(*) AS rows",
        f"array({agg_exprs}) AS tallies",
    )
    metrics = aggregate(
        partial_aggs.selectExpr("rows", "posexplode(tallies) AS (position, tally)"),
        ["position"],
        "sum(rows) AS row_count",
        "sum(rows - tally.filled) AS null_count",
        "hll_sketch_estimate(hll_union_agg(tally.sketch)) AS unique_values",
    )
    return _format_quality_report(_join_column_metadata(df, df.columns, metrics))


def column_modes(df: DataFrame) -> DataFrame:
    """Return each column's mode and its frequency, breaking ties by the smallest value.

    Numeric modes are in ``mode_number``; all others are cast to string in ``mode_text``.
    """
    counts, slots = _count_column_values(df, df.columns, "1L")
    sort_fields = ", ".join(["-occurrences AS rarity", *slots])
    non_null_counts = counts.filter("NOT is_missing")
    modes = aggregate(
        non_null_counts, ["position"], f"min(struct({sort_fields})) AS best"
    )
    number_exprs = [
        f"double(best.{slot})" for slot, is_numeric in slots.items() if is_numeric
    ]
    text_exprs = [
        f"string(best.{slot})" for slot, is_numeric in slots.items() if not is_numeric
    ]
    return _join_column_metadata(df, df.columns, modes).selectExpr(
        "column_name",
        f"coalesce({', '.join([*number_exprs, 'double(NULL)'])}) AS mode_number",
        f"coalesce({', '.join([*text_exprs, 'string(NULL)'])}) AS mode_text",
        "coalesce(-best.rarity, 0) AS occurrences",
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Count rows per value of a column, ranked by descending count and then by value."""
    counts = aggregate(
        drop_missing(df, [column]), [quoted(column)], "count(*) AS row_count"
    )
    ranked = with_rank(counts, [F.desc("row_count"), quoted(column)], "count_rank")
    return ranked.selectExpr(
        quoted(column), "row_count", "int(count_rank) AS count_rank"
    )


def describe_numeric(df: DataFrame, rank_error: float = 0.0) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and quartiles per numeric column.

    All are exact, except that setting ``rank_error`` approximates the quartiles to save scans.
    """
    columns = get_columns_by_type(df, NUMERIC)
    statistics = column_statistics(df, columns)
    quartiles = statistics.quantiles(range(len(columns)), QUARTILES, rank_error)

    def build_summary_row(i: int) -> tuple:
        mean, std, minimum, maximum = statistics.moments(i)
        return (
            columns[i],
            statistics.counts.get(i, 0),
            mean,
            std,
            minimum,
            *quartiles[i],
            maximum,
        )

    return create_local_df(
        df.sparkSession,
        map(build_summary_row, range(len(columns))),
        "column_name string, value_count bigint, mean double, std double, min_value double, "
        "q1 double, median double, q3 double, max_value double",
    )


def _count_column_values(
    df: DataFrame, columns: Sequence[str], weight: Sql
) -> tuple[DataFrame, dict[str, bool]]:
    """Count each distinct value of each column, including missing values.

    Values are unpivoted into one slot column per data type to preserve their types. Also returns
    a mapping from each slot name to whether it is numeric.
    """
    dtypes = dict(df.dtypes)
    column_by_slot = {
        f"slot_{i}": name
        for i, name in enumerate({dtypes[c]: c for c in columns}.values())
    }
    slot_types = {slot: dtypes[name] for slot, name in column_by_slot.items()}
    rows = [
        (
            str(i),
            *(
                nan_as_null_expr(df, c) if dtype == dtypes[c] else "NULL"
                for dtype in slot_types.values()
            ),
        )
        for i, c in enumerate(columns)
    ]
    counts = aggregate(
        df.selectExpr(
            stack_expr(rows, position="int", **slot_types), f"{weight} AS weight"
        ),
        ["position", *slot_types],
        "sum(weight) AS occurrences",
        " AND ".join(["true", *(f"{slot} IS NULL" for slot in slot_types)])
        + " AS is_missing",
    )
    return counts, {
        slot: has_column_type(df, name, NUMERIC)
        for slot, name in column_by_slot.items()
    }


def _join_column_metadata(
    df: DataFrame, columns: Sequence[str], metrics: DataFrame
) -> DataFrame:
    """Join column names and types to ``metrics`` on ``position``, keeping unmatched columns."""
    dtypes = dict(df.dtypes)
    metadata = create_local_df(
        df.sparkSession,
        [(index, name, dtypes[name]) for index, name in enumerate(columns)],
        "position int, column_name string, data_type string",
    )
    return sort_small(
        metadata.join(F.broadcast(metrics), "position", "left"), "position"
    )


def _format_quality_report(metrics: DataFrame) -> DataFrame:
    return metrics.selectExpr(
        "column_name",
        "data_type",
        "coalesce(null_count, 0) AS null_count",
        f"{percent('null_count', 'row_count')} AS null_percent",
        "coalesce(unique_values, 0) AS unique_values",
    )
