"""Sales queries: revenue trends, product rankings and customer demographics."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.frames import aggregate
from tillsight.functions.dates import ISO_DATE
from tillsight.operators import distribution, revenue, roles
from tillsight.operators.columns import coerce_numeric, coerce_timestamp
from tillsight.operators.date_formats import resolve_date_formats
from tillsight.operators.duplicates import drop_duplicate_rows
from tillsight.operators.imputation import fill_missing, fit_median_fills
from tillsight.operators.ordered_fill import forward_backward_fill
from tillsight.operators.outliers import Fences, clip
from tillsight.operators.profile import value_counts
from tillsight.plans import exploration
from tillsight.queries.files import read_shop_export
from tillsight.sources.csv_output import write_report
from tillsight.sources.tables import read_table
from tillsight.storage import checkpoint, new_temp_path


def explore_sales(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the full retail orders EDA report and return its revenue and demographics summary."""
    tables = exploration.explore_sales(
        spark,
        read_table(spark, sf_dir, "retail_orders"),
        output_dir or new_temp_path(spark, "sales"),
        order="row_id",
        date_formats=[ISO_DATE],
    )
    return exploration.build_sales_summary(spark, tables)


def explore_sales_export(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the sales EDA on the web shop's raw CSV export, which has no category to group by."""
    tables = exploration.explore_sales(
        spark,
        read_shop_export(spark, sf_dir),
        output_dir or new_temp_path(spark, "sales"),
        date_formats=[ISO_DATE],
    )
    return exploration.build_sales_summary(spark, tables)


def sales_advice_report(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the branch orders EDA report, inferring the date format, and return recommendations."""
    tables = exploration.explore_sales(
        spark,
        read_table(spark, sf_dir, "branch_orders"),
        output_dir or new_temp_path(spark, "sales"),
        order="row_id",
    )
    return exploration.build_sales_advice(spark, tables)


def select_roles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Project order lines to the EDA input schema, with one typed column per business role."""
    orders = read_table(spark, sf_dir, "retail_orders")
    lines = roles.select_roles(orders, roles.bind_roles(orders, roles.SALES_ROLES))
    parsed_lines = coerce_timestamp(
        lines, "date", resolve_date_formats(lines, "date").formats
    )
    return coerce_numeric(parsed_lines, "sales")


def age_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count order lines in ten equal-width bins of customer age."""
    return distribution.histogram(read_table(spark, sf_dir, "retail_orders"), "age")


def age_density_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a kernel density estimate of customer age, scaled to overlay the histogram."""
    return distribution.density_curve(read_table(spark, sf_dir, "retail_orders"), "age")


def gender_breakdown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count order lines per raw gender value, most frequent first."""
    return value_counts(read_table(spark, sf_dir, "retail_orders"), "gender")


def monthly_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return monthly revenue, zero-filling months with no sales."""
    return revenue.monthly_sales(
        _read_dated_orders(spark, sf_dir), "order_date", "sales_amount"
    )


def quarterly_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return quarterly revenue, zero-filling quarters with no sales."""
    return revenue.quarterly_sales(
        _read_dated_orders(spark, sf_dir), "order_date", "sales_amount"
    )


def seasonal_sales_peaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the months of the year by mean revenue, for inventory and discount planning."""
    return revenue.seasonal_peaks(monthly_sales(spark, sf_dir))


def top_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten products by revenue."""
    orders = read_table(spark, sf_dir, "retail_orders")
    return revenue.top_products(orders, "product_name", "sales_amount")


def top_products_per_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each category's top ten products by revenue and their share of its total."""
    orders = read_table(spark, sf_dir, "retail_orders")
    return revenue.top_products_per_category(
        orders, "category", "product_name", "sales_amount"
    )


def category_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return revenue per category, highest first."""
    orders = read_table(spark, sf_dir, "retail_orders")
    return revenue.category_revenue(orders, "category", "sales_amount")


def monthly_category_pivot(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a month-by-category revenue pivot table and return all its cells in long format."""
    orders = _read_dated_orders(spark, sf_dir)
    monthly_revenue = checkpoint(
        revenue.monthly_category_revenue(
            orders, "order_date", "category", "sales_amount"
        )
    )
    pivot_tables = exploration.build_pivot_tables(monthly_revenue, "category")
    write_report(spark, pivot_tables, output_dir or new_temp_path(spark, "pivot"))
    return revenue.monthly_category_grid(monthly_revenue, "category")


def revenue_by_age_and_gender(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate revenue by age bin and gender, for targeting promotions."""
    orders = read_table(spark, sf_dir, "retail_orders")
    return revenue.revenue_by_age_and_gender(
        orders, "age", "gender", "customer_ref", "sales_amount"
    )


def monthly_sales_after_cleaning(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare monthly revenue before and after deduplication, imputation and outlier clipping."""
    deduped = drop_duplicate_rows(read_table(spark, sf_dir, "retail_orders"), "row_id")
    lines = checkpoint(
        with_order_time(deduped.selectExpr("row_id", "order_date", "sales_amount"))
    )
    amount_stats = fit_median_fills(lines, ["sales_amount"])["sales_amount"]
    dates_filled = forward_backward_fill(lines, ["order_date"], "row_id")
    imputed = fill_missing(dates_filled, {"sales_amount": amount_stats.median})
    cleaned = clip(
        imputed, {"sales_amount": Fences.around(amount_stats.q1, amount_stats.q3)}
    )
    cleaned_monthly = aggregate(
        cleaned,
        ["last_day(order_date) AS month_end"],
        "count(*) AS cleaned_rows",
        "sum(sales_amount) AS cleaned_revenue",
    )
    raw_monthly = monthly_sales(spark, sf_dir).withColumnRenamed(
        "revenue", "raw_revenue"
    )
    return raw_monthly.join(cleaned_monthly, "month_end", "left").fillna(0)


def with_order_time(orders: DataFrame) -> DataFrame:
    """Parse ``order_date`` as a timestamp; values that are not valid ISO dates become null."""
    return coerce_timestamp(orders, "order_date", [ISO_DATE])


def _read_dated_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    return with_order_time(read_table(spark, sf_dir, "retail_orders"))
