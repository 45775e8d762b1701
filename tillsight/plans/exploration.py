"""Sales exploration pipeline: profile order lines and compute revenue breakdowns."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillsight.frames import aggregate, create_local_df, with_columns
from tillsight.functions.sql import literal
from tillsight.operators import correlation, distribution, profile, revenue
from tillsight.operators.columns import (
    NUMERIC,
    coerce_numeric,
    has_column_type,
    select_by_type,
    timestamp_expr,
)
from tillsight.operators.date_formats import DateColumn
from tillsight.operators.roles import (
    SALES_ROLES,
    SEGMENTATION_ROLES,
    Binding,
    bind_roles,
    role_report,
    select_roles,
)
from tillsight.sources.csv_output import Tables, run_and_write_analyses, write_report
from tillsight.sources.inputs import Input, Location, open_input
from tillsight.storage import checkpoint, list_folder

logger = logging.getLogger(__name__)

REQUIRED_ROLES = {
    "monthly_sales": ("date", "sales"),
    "quarterly_sales": ("date", "sales"),
    "seasonal_peaks": ("date", "sales"),
    "category_revenue": ("category", "sales"),
    "monthly_category_revenue": ("date", "category", "sales"),
    "monthly_category_pivot": ("date", "category", "sales"),
    "top_products": ("product", "sales"),
    "gender_breakdown": ("gender",),
    "age_histogram": ("age",),
    "age_density": ("age",),
    "revenue_by_age_and_gender": ("age", "gender", "sales"),
}

# Headers of the empty tables that overwrite stale output when an analysis is skipped.
HEADERS = {
    "monthly_sales": "month_end revenue",
    "quarterly_sales": "quarter_end revenue",
    "seasonal_peaks": "month_of_year years mean_revenue seasonal_index peak_rank",
    "category_revenue": "category revenue revenue_rank",
    "monthly_category_revenue": "order_month category revenue",
    "monthly_category_pivot": "order_month",
    "top_products": "product revenue revenue_rank",
    "gender_breakdown": "gender row_count count_rank",
    "age_histogram": "bin lower_edge upper_edge row_count",
    "age_density": "point_no age density scaled_count",
    "revenue_by_age_and_gender": "age_bin gender row_count customers revenue",
}

# Maps each summary section to its source table, label expression and amount column.
_SUMMARY_SECTIONS = {
    "month": ("monthly_sales", "month_end", "revenue"),
    "quarter": ("quarterly_sales", "quarter_end", "revenue"),
    "product": ("top_products", "product", "revenue"),
    "category": ("category_revenue", "category", "revenue"),
    "month_category": (
        "monthly_category_revenue",
        "order_month || ' ' || category",
        "revenue",
    ),
    "gender": ("gender_breakdown", "gender", "row_count"),
    "age": ("age_histogram", "bin", "row_count"),
}
_DATE_COUNTS = (
    "stack(3, 'read', read_count, 'missing', missing_count, 'unread', unread_count)"
)
_ADVICE_SECTIONS = {
    "product": ("top_products", "product", "revenue"),
    "category": ("category_revenue", "category", "revenue"),
    "season": ("seasonal_peaks", "lpad(month_of_year, 2, '0')", "mean_revenue"),
    "buyers": ("revenue_by_age_and_gender", "age_bin || ' ' || gender", "revenue"),
    "dates": ("date_formats", _DATE_COUNTS),
}


def explore_sales(
    spark: SparkSession,
    source: Location,
    output_dir: str,
    *,
    order: str | None = None,
    roles: Binding | None = None,
    date_formats: Sequence[str] | None = None,
) -> Tables:
    """Run every analysis whose required roles are bound, and write the data for each chart.

    Columns are matched to roles by name unless overridden in ``roles``. If ``date_formats`` is
    omitted, the date column's format is detected. The ``date_formats`` table counts unparsed dates,
    and ``skipped_analyses`` lists each skipped analysis with the reason.
    """
    input_table = open_input(spark, source, order)
    binding = bind_roles(input_table.data, SALES_ROLES, roles)
    sales_df = select_roles(input_table.data, binding)
    date_column = DateColumn(input_table.data, binding["date"], date_formats)
    formats = date_column.formats()
    tables = run_and_write_analyses(
        spark,
        output_dir,
        lambda: _build_revenue_tables(sales_df, formats),
        lambda: {"date_formats": date_column.report()},
        lambda: _build_demographic_tables(input_table.data, binding),
        lambda: {"numeric_statistics": profile.describe_numeric(input_table.data)},
        lambda: _build_profile_tables(input_table, binding),
        lambda: _build_product_tables(sales_df),
        lambda: _build_gender_tables(sales_df),
        lambda: _build_age_tables(sales_df),
    )
    return tables | _report_skipped(spark, tables, binding, output_dir)


def build_sales_summary(spark: SparkSession, tables: Tables) -> DataFrame:
    """Union the revenue and demographic tables into rows of section, label and amount."""
    section_dfs = [
        tables[name].selectExpr(
            literal(section), f"string({label})", f"double({amount})"
        )
        for section, (name, label, amount) in _SUMMARY_SECTIONS.items()
        if name in tables
    ]
    empty_df = create_local_df(spark, [], "section string, label string, amount double")
    return reduce(DataFrame.union, section_dfs, empty_df)


def build_sales_advice(spark: SparkSession, tables: Tables) -> DataFrame:
    """Report top products, categories, peak months and buyer groups, plus date parsing counts.

    Rows are ranked by amount within each section.
    """
    section_dfs = []
    for section, (name, *select_exprs) in _ADVICE_SECTIONS.items():
        if name in tables:
            amounts_df = tables[name].selectExpr(*select_exprs).toDF("label", "amount")
            ranked_df = revenue.category_revenue(amounts_df, "label", "amount")
            columns = (literal(section), "string(label)", "revenue", "revenue_rank")
            section_dfs.append(ranked_df.selectExpr(*columns))
    empty_df = create_local_df(
        spark, [], "section string, label string, amount double, advice_rank int"
    )
    return reduce(DataFrame.union, section_dfs, empty_df)


def build_pivot_tables(monthly_category_df: DataFrame, category_col: str) -> Tables:
    """Pivot monthly revenue by category, splitting into column blocks if too wide for one table."""
    blocks = revenue.monthly_category_pivot(monthly_category_df, category_col)
    return {"monthly_category_pivot": blocks if len(blocks) > 1 else blocks[0]}


def _build_profile_tables(input_table: Input, binding: Binding) -> Tables:
    numeric_df = select_by_type(input_table.data, NUMERIC)
    return input_table.notes | {
        "overview": profile.table_overview(input_table.data),
        "preview": input_table.preview(),
        "column_roles": role_report(input_table.data, {"sales": binding}),
        "numeric_modes": profile.column_modes(numeric_df).drop("mode_text"),
        "correlations": correlation.correlation_matrix(numeric_df),
    }


def _build_revenue_tables(sales_df: DataFrame, date_formats: Sequence[str]) -> Tables:
    """Sum revenue by month and category in one scan, then derive the trend and category tables."""
    group_keys = ["category"] if _can_run("category_revenue", sales_df) else []
    if _can_run("monthly_sales", sales_df):
        date_expr = timestamp_expr(sales_df, "date", date_formats)
        group_keys.append(f"trunc(date({date_expr}), 'month') AS date")
    if not group_keys:
        return {}
    totals_df = checkpoint(
        aggregate(
            sales_df, group_keys, f"{revenue.sum_revenue(sales_df, 'sales')} AS sales"
        )
    )
    tables = {}
    if _can_run("monthly_sales", totals_df):
        tables["monthly_sales"] = revenue.monthly_sales(totals_df, "date", "sales")
        tables["quarterly_sales"] = revenue.quarterly_sales(totals_df, "date", "sales")
        tables["seasonal_peaks"] = revenue.seasonal_peaks(tables["monthly_sales"])
    if _can_run("category_revenue", totals_df):
        tables["category_revenue"] = revenue.category_revenue(
            totals_df, "category", "sales"
        )
    if _can_run("monthly_category_revenue", totals_df):
        monthly_category_df = revenue.monthly_category_revenue(
            totals_df, "date", "category", "sales"
        )
        tables["monthly_category_revenue"] = monthly_category_df.drop("row_count")
        tables |= build_pivot_tables(monthly_category_df, "category")
    return tables


def _build_product_tables(sales_df: DataFrame) -> Tables:
    if not _can_run("top_products", sales_df):
        return {}
    return {
        "top_products": checkpoint(revenue.top_products(sales_df, "product", "sales"))
    }


def _build_gender_tables(sales_df: DataFrame) -> Tables:
    if not _can_run("gender_breakdown", sales_df):
        return {}
    return {"gender_breakdown": profile.value_counts(sales_df, "gender")}


def _build_age_tables(sales_df: DataFrame) -> Tables:
    if not _can_run("age_histogram", sales_df):
        return {}
    ages_df = _with_numeric_age(sales_df)
    return {
        "age_histogram": checkpoint(distribution.histogram(ages_df, "age")),
        "age_density": distribution.density_curve(ages_df, "age"),
    }


def _build_demographic_tables(order_lines_df: DataFrame, binding: Binding) -> Tables:
    customer_col = bind_roles(order_lines_df, SEGMENTATION_ROLES)["customer"]
    sales_df = select_roles(order_lines_df, binding | {"customer": customer_col})
    if not _can_run("revenue_by_age_and_gender", sales_df):
        return {}
    typed_df = with_columns(_with_numeric_age(sales_df), {"gender": "string(gender)"})
    columns = ("age", "gender", customer_col and "customer", "sales")
    return {
        "revenue_by_age_and_gender": revenue.revenue_by_age_and_gender(
            typed_df, *columns
        )
    }


def _with_numeric_age(sales_df: DataFrame) -> DataFrame:
    return (
        sales_df
        if has_column_type(sales_df, "age", NUMERIC)
        else coerce_numeric(sales_df, "age")
    )


def _can_run(analysis: str, sales_df: DataFrame) -> bool:
    return all(role in sales_df.columns for role in REQUIRED_ROLES[analysis])


def _report_skipped(
    spark: SparkSession, completed_tables: Tables, binding: Binding, output_dir: str
) -> Tables:
    """Report skipped analyses and overwrite their stale output with empty tables."""
    reasons = {}
    for analysis in sorted(REQUIRED_ROLES.keys() - completed_tables.keys()):
        missing_roles = [
            role for role in REQUIRED_ROLES[analysis] if binding[role] is None
        ]
        reasons[analysis] = f"no {' or '.join(missing_roles)} column"
        logger.warning("Skipped %s: %s.", analysis, reasons[analysis])
    skipped_df = create_local_df(
        spark, reasons.items(), "analysis string, reason string"
    ).coalesce(1)
    empty_tables = {
        stale_table: create_local_df(
            spark,
            [],
            ", ".join(f"{name} string" for name in HEADERS[stale_table].split()),
        )
        for stale_table in reasons.keys() & list_folder(spark, output_dir)
    }
    write_report(spark, {"skipped_analyses": skipped_df} | empty_tables, output_dir)
    return {"skipped_analyses": skipped_df}
