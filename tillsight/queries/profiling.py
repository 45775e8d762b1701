"""Data profiling queries: table dimensions, null counts, summary statistics and data quality."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillsight.functions.dates import COMMON_FORMATS
from tillsight.functions.sql import literal
from tillsight.operators import correlation, duplicates, profile
from tillsight.operators.date_formats import build_date_report, detect_date_formats
from tillsight.operators.order_statistics import RANK_ERROR
from tillsight.operators.ranking import first_rows
from tillsight.operators.repair import date_columns
from tillsight.operators.rfm import add_total_amount
from tillsight.operators.roles import (
    SALES_ROLES,
    SEGMENTATION_ROLES,
    Binding,
    bind_roles,
    role_report,
)
from tillsight.sources.tables import read_with_inferred_schema, read_table

_SALES_TABLES = ("retail_orders", "invoice_lines", "till_receipts")
_WORKFLOWS = {"sales": SALES_ROLES, "segmentation": SEGMENTATION_ROLES}


def bind_column_roles(
    spark: SparkSession,
    sf_dir: str,
    overrides: Mapping[tuple[str, str], Binding] | None = None,
) -> DataFrame:
    """Return the column bound to each role in each sales table, with its non-null count.

    ``overrides`` provides explicit column bindings, keyed by ``(table, workflow)``.
    """

    def build_table_report(table_name: str) -> DataFrame:
        df = read_with_inferred_schema(spark, sf_dir, table_name)
        bindings = {
            workflow: bind_roles(
                df, roles, (overrides or {}).get((table_name, workflow))
            )
            for workflow, roles in _WORKFLOWS.items()
        }
        return role_report(df, bindings).selectExpr(
            f"{literal(table_name)} AS table_name", "*"
        )

    return reduce(DataFrame.union, map(build_table_report, _SALES_TABLES))


def detect_date_format(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each date column's format and parse results for branch orders and legacy invoices."""
    reports = []
    for table_name in ("branch_orders", "legacy_invoices"):
        df = read_table(spark, sf_dir, table_name)
        detected_formats = detect_date_formats(df, date_columns(df), COMMON_FORMATS)
        report = build_date_report(spark, detected_formats).drop("missing_count")
        reports.append(report.selectExpr(f"{literal(table_name)} AS table_name", "*"))
    return reduce(DataFrame.union, reports)


def table_overview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the dimensions of the retail orders table and each column's type and null count."""
    return profile.table_overview(
        read_with_inferred_schema(spark, sf_dir, "retail_orders")
    )


def null_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the missing values in each column of the invoice lines."""
    return profile.null_counts(
        read_with_inferred_schema(spark, sf_dir, "invoice_lines")
    )


def preview_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first five retail order lines, in source order."""
    return first_rows(read_table(spark, sf_dir, "retail_orders"), "row_id")


def describe_numeric(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return count, mean, stddev, min, max and exact quartiles of numeric retail order columns."""
    return profile.describe_numeric(_read_orders(spark, sf_dir))


def column_modes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the most frequent value in each column of the retail orders."""
    return profile.column_modes(_read_orders(spark, sf_dir))


def correlation_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the Pearson correlation for every pair of numeric retail order columns."""
    return correlation.correlation_matrix(_read_orders(spark, sf_dir))


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the type, null count and distinct count of each column of the raw member records."""
    return profile.quality_report(
        read_with_inferred_schema(spark, sf_dir, "member_records").drop("row_ord")
    )


def duplicate_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count duplicate invoice lines, comparing all columns."""
    return duplicates.duplicate_count(read_table(spark, sf_dir, "invoice_lines"))


def approx_quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report invoice line column quality, approximating distinct counts in one cheap scan."""
    return profile.approx_quality_report(
        read_with_inferred_schema(spark, sf_dir, "invoice_lines")
    )


def approx_describe_numeric(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize invoice quantities, prices and amounts, using approximate quartiles."""
    lines = read_table(spark, sf_dir, "invoice_lines").selectExpr(
        "quantity", "unit_price"
    )
    lines_with_total = add_total_amount(
        lines, total=None, quantity="quantity", price="unit_price"
    )
    return profile.describe_numeric(lines_with_total, RANK_ERROR)


def _read_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "retail_orders").drop("row_id")
