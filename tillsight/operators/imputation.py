"""Impute missing values with a column's median or mode."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillsight.frames import create_local_df, with_columns
from tillsight.functions.sql import Sql, literal, quoted
from tillsight.operators.columns import (
    NUMERIC,
    TEMPORAL,
    TEXT,
    has_column_type,
    numeric_expr,
)
from tillsight.operators.order_statistics import (
    column_quantiles,
    column_statistics,
    interpolate,
    neighbour_ranks,
)
from tillsight.operators.profile import column_modes, null_counts

# The fill value for all-null text columns, and the strategy labels used in the audit table.
UNKNOWN_TEXT = "Unknown"
MEDIAN_STRATEGY = "Filled with median"
FORWARD_BACKWARD_FILL_STRATEGY = "Filled with forward fill then backward fill"
MODE_STRATEGY = "Filled with mode"

# Maps each column to its fill value, as a number or a string; None if no value is available.
FillValues = Mapping[str, float | str | None]


class MedianFill(NamedTuple):
    """A column's median, its quartiles after median imputation and its missing count (``gaps``)."""

    median: float | None = None
    q1: float | None = None
    q3: float | None = None
    gaps: int = 0


def fill_missing(df: DataFrame, fill_values: FillValues) -> DataFrame:
    """Replace missing values with constants. Numeric columns are cast to double."""
    dtypes = dict(df.dtypes)

    def build_fill_expr(name: str) -> Sql:
        if has_column_type(df, name, NUMERIC):
            return f"coalesce({numeric_expr(df, name)}, {literal(fill_values[name])})"
        return f"coalesce({quoted(name)}, cast({literal(fill_values[name])} AS {dtypes[name]}))"

    return with_columns(df, {name: build_fill_expr(name) for name in fill_values})


def impute_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill missing values in numeric columns with their exact medians."""
    medians = column_quantiles(df, columns, [0.5])
    return fill_missing(df, {name: median for name, (median,) in medians.items()})


def fit_modes(
    df: DataFrame, columns: Sequence[str], default: str = UNKNOWN_TEXT
) -> FillValues:
    """Return each column's mode as its fill value, using ``default`` for all-null text columns."""
    modes = column_modes(df.selectExpr(*map(quoted, columns))).collect()
    fallbacks = {name: default for name in columns if has_column_type(df, name, TEXT)}
    return {
        name: (
            (numeric_mode if text_mode is None else text_mode)
            if occurrences
            else fallbacks.get(name)
        )
        for name, numeric_mode, text_mode, occurrences in modes
    }


def impute_mode(
    df: DataFrame, columns: Sequence[str], default: str = UNKNOWN_TEXT
) -> DataFrame:
    """Fill missing values in categorical columns with their modes."""
    return fill_missing(df, fit_modes(df, columns, default))


def fit_median_fills(df: DataFrame, columns: Sequence[str]) -> dict[str, MedianFill]:
    """Compute the medians and the post-imputation quartiles in the same scans.

    Imputation inserts a block of medians into the middle of the sorted column, so every rank in
    the imputed column either falls in that block or maps to a known rank in the original column.
    """
    statistics = column_statistics(df, columns)
    median_fills = {
        name: MedianFill(gaps=statistics.missing.get(i, 0))
        for i, name in enumerate(columns)
    }
    column_counts = {
        i: (count, statistics.missing[i])
        for i, count in statistics.counts.items()
        if count
    }
    source_ranks = {
        i: _quartile_source_ranks(count, missing_count)
        for i, (count, missing_count) in column_counts.items()
    }
    values = statistics.values_at(
        {
            i: {*neighbour_ranks(count, 0.5), *source_ranks[i].values()} - {None}
            for i, (count, _) in column_counts.items()
        }
    )
    for i, (count, missing_count) in column_counts.items():
        median = interpolate(values[i], count, 0.5)
        imputed_values = {
            rank: values[i].get(source_rank, median)
            for rank, source_rank in source_ranks[i].items()
        }
        q1, q3 = (
            interpolate(imputed_values, count + missing_count, p) for p in (0.25, 0.75)
        )
        median_fills[columns[i]] = MedianFill(median, q1, q3, missing_count)
    return median_fills


def count_missing_values(df: DataFrame) -> dict[str, int]:
    """Count missing values per column, omitting columns that have none."""
    return {
        name: missing_count
        for name, missing_count in null_counts(df).collect()
        if missing_count
    }


def imputation_notes(
    df: DataFrame, missing_counts: Mapping[str, int], fill_values: FillValues
) -> DataFrame:
    """Build the audit table with each imputed column's missing count, strategy and fill value."""

    def build_audit_row(name: str) -> tuple:
        if has_column_type(df, name, NUMERIC):
            return name, missing_counts[name], MEDIAN_STRATEGY, fill_values[name], None
        if has_column_type(df, name, TEMPORAL):
            return (
                name,
                missing_counts[name],
                FORWARD_BACKWARD_FILL_STRATEGY,
                None,
                None,
            )
        return name, missing_counts[name], MODE_STRATEGY, None, fill_values[name]

    return create_local_df(
        df.sparkSession,
        map(build_audit_row, missing_counts),
        "column_name string, missing_before bigint, strategy string, fill_number double, "
        "fill_text string",
    )


def _quartile_source_ranks(count: int, missing_count: int) -> dict[int, int | None]:
    """Map the ranks around the post-imputation quartiles to original ranks, or None if imputed."""
    imputed_start = (count + 1) // 2

    def get_source_rank(rank: int) -> int | None:
        if rank < imputed_start:
            return rank
        return rank - missing_count if rank >= imputed_start + missing_count else None

    return {
        r: get_source_rank(r)
        for p in (0.25, 0.75)
        for r in neighbour_ranks(count + missing_count, p)
    }
