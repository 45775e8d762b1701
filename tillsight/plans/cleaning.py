"""Data cleaning pipeline: produce a cleaned table and audit reports from a raw flat table."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.frames import aggregate, require_columns, run_concurrently, stack_expr
from tillsight.functions.dates import STANDARD_FORMATS
from tillsight.functions.sql import quoted
from tillsight.operators import imputation, outliers, repair
from tillsight.operators.columns import (
    NUMERIC,
    TEMPORAL,
    get_columns_by_type,
    has_column_type,
    normalize_column_names,
    require_distinct_names,
    normalize_column_name,
)
from tillsight.operators.date_formats import DateParseResult, build_date_report
from tillsight.operators.duplicates import drop_duplicate_rows
from tillsight.operators.ordered_fill import forward_backward_fill
from tillsight.operators.profile import quality_report
from tillsight.sources.csv_output import Tables, write_report
from tillsight.sources.inputs import ROW_ORDER, Location, open_input
from tillsight.storage import stage

_ROW_COUNT_COLUMN = "_copies"


@dataclass(frozen=True)
class Cleaning:
    """Fitted cleaning state for one table, from which all outputs are derived.

    The steps run in a fixed sequence: normalise column names, deduplicate keeping the first row,
    parse dates and numbers stored as strings, normalise the remaining text, impute missing values
    and cap outliers. Rows that become duplicates as a result of cleaning are kept.

    Only the deduplicated rows are materialised. The repair step is a projection over them, so each
    scan reads and parses only the columns it needs.
    """

    order: str
    original_names: list[str]
    distinct: DataFrame
    repaired: DataFrame
    dates: list[DateParseResult]
    gaps: dict[str, int]
    fills: imputation.FillValues
    fences: dict[str, outliers.Fences]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        order: str,
        *,
        exclude: Collection[str] = (),
        date_formats: Sequence[str] | None = STANDARD_FORMATS,
    ) -> "Cleaning":
        """Compute cleaning statistics for a table ordered by the unique integer column ``order``.

        Columns in ``exclude``, such as identifiers, are used for deduplication but their values are
        left unchanged. If ``date_formats`` is None, formats are detected per column.
        """
        require_columns(df, [order, *exclude])
        original_names = [name for name in df.columns if name != order]
        order, excluded_cols = normalize_column_name(order), [
            normalize_column_name(name) for name in (order, *exclude)
        ]
        distinct_df = stage(
            drop_duplicate_rows(normalize_column_names(df), order, _ROW_COUNT_COLUMN)
        )
        repaired_df, date_results = repair.repair_text(
            distinct_df.drop(_ROW_COUNT_COLUMN), excluded_cols, date_formats
        )

        data_df = repaired_df.drop(*excluded_cols)
        numeric_cols = get_columns_by_type(data_df, NUMERIC)
        temporal_results = [
            result
            for result in date_results
            if has_column_type(data_df, result.column_name, TEMPORAL)
        ]
        null_counts = {result.column_name: result.gaps for result in temporal_results}
        medians, (other_null_counts, modes) = run_concurrently(
            df.sparkSession,
            lambda: imputation.fit_median_fills(data_df, numeric_cols),
            lambda: _compute_null_counts_and_modes(
                data_df.drop(*numeric_cols, *null_counts)
            ),
        )
        null_counts |= other_null_counts | {
            name: fill.gaps for name, fill in medians.items()
        }
        nonzero_null_counts = {
            name: null_counts[name] for name in data_df.columns if null_counts.get(name)
        }
        fill_values = {name: fill.median for name, fill in medians.items()} | modes
        fences = {
            name: outliers.Fences.around(fill.q1, fill.q3)
            for name, fill in medians.items()
        }
        return cls(
            order,
            original_names,
            distinct_df,
            repaired_df,
            date_results,
            nonzero_null_counts,
            fill_values,
            fences,
        )

    def cleaned(self) -> DataFrame:
        """Return the cleaned table, including its order column."""
        date_cols = [
            name for name in self.gaps if has_column_type(self.repaired, name, TEMPORAL)
        ]
        dates_filled_df = forward_backward_fill(self.repaired, date_cols, self.order)
        return outliers.clip(
            imputation.fill_missing(dates_filled_df, self.fills), self.fences
        )

    def quality_before(self) -> DataFrame:
        """Build the raw table's quality report with its original column names, without rereading it."""
        counted_df = self.distinct.drop(self.order).toDF(
            *self.original_names, _ROW_COUNT_COLUMN
        )
        return quality_report(counted_df, _ROW_COUNT_COLUMN)

    def quality_after(self, cleaned_df: DataFrame) -> DataFrame:
        """Build the cleaned table's quality report."""
        return quality_report(cleaned_df.drop(self.order))

    def imputation_notes(self) -> DataFrame:
        """Report how many values were missing in each affected column and how they were imputed."""
        return imputation.imputation_notes(self.repaired, self.gaps, self.fills)

    def outlier_notes(self) -> DataFrame:
        """Report the IQR fences and outlier count for each capped column."""
        return outliers.outlier_notes(
            imputation.fill_missing(self.repaired, self.fills), self.fences
        )

    def summary(self, cleaned_df: DataFrame) -> DataFrame:
        """Compare row, duplicate, null and column counts before and after cleaning."""
        data_cols = [quoted(name) for name in cleaned_df.columns if name != self.order]
        before_df = _compute_quality_metrics(self.distinct, data_cols, "before_value")
        after_df = _compute_quality_metrics(
            aggregate(cleaned_df, data_cols, f"count(*) AS {_ROW_COUNT_COLUMN}"),
            data_cols,
            "after_value",
        )
        return before_df.join(F.broadcast(after_df), "metric")


def clean_table(
    spark: SparkSession,
    source: Location,
    output_dir: str,
    *,
    order: str | None = None,
    exclude: Collection[str] = (),
    date_formats: Sequence[str] = STANDARD_FORMATS,
    detect_dates: bool = False,
) -> Tables:
    """Clean a flat table and write it along with five audit tables.

    Rows are ordered by the unique integer column ``order``. If it is omitted, the source row order
    is used and preserved in the output. ``detect_dates`` infers each date column's format instead
    of using ``date_formats``. Either way, the ``date_formats`` table reports the parsing results.
    """
    input_table = open_input(spark, source, order).ordered()
    require_distinct_names([normalize_column_name(name) for name in input_table.header])
    formats = None if detect_dates else date_formats
    cleaning = Cleaning.fit(
        input_table.rows, input_table.order, exclude=exclude, date_formats=formats
    )
    input_notes = input_table.close()
    cleaned_df = stage(cleaning.cleaned())
    tables = {
        "cleaned_table": (
            cleaned_df if order else cleaned_df.orderBy(ROW_ORDER).drop(ROW_ORDER)
        ),
        "cleaning_summary": cleaning.summary(cleaned_df),
        "quality_before": cleaning.quality_before(),
        "quality_after": cleaning.quality_after(cleaned_df),
        "imputation_notes": cleaning.imputation_notes(),
        "outlier_notes": cleaning.outlier_notes(),
        "date_formats": build_date_report(spark, cleaning.dates),
    }
    return write_report(spark, tables | input_notes, output_dir) | {
        "cleaned_table": cleaned_df
    }


def _compute_null_counts_and_modes(
    df: DataFrame,
) -> tuple[dict[str, int], imputation.FillValues]:
    """Count nulls before computing modes, to avoid shuffling columns with no missing values."""
    null_counts = imputation.count_missing_values(df) if df.columns else {}
    categorical_cols = [
        name for name in null_counts if not has_column_type(df, name, TEMPORAL)
    ]
    return null_counts, imputation.fit_modes(df, categorical_cols)


def _compute_quality_metrics(
    counted_df: DataFrame, data_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute row, duplicate, null and column counts from distinct rows and their frequencies."""
    null_count_expr = (
        " + ".join(f"int({column} IS NULL)" for column in data_cols) or "0"
    )
    totals_df = counted_df.selectExpr(
        f"coalesce(sum({_ROW_COUNT_COLUMN}), 0) AS all_rows",
        "count(*) AS distinct_rows",
        f"coalesce(sum({_ROW_COUNT_COLUMN} * ({null_count_expr})), 0) AS gaps",
    )
    metrics = [
        ("'row_count'", "all_rows"),
        ("'duplicate_count'", "all_rows - distinct_rows"),
        ("'total_null_count'", "gaps"),
        ("'columns'", f"{len(data_cols)}L"),
    ]
    return totals_df.selectExpr(
        stack_expr(metrics, metric="string", **{value_col: "long"})
    )
