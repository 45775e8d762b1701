"""Revenue by period, product, category and customer demographics.

``date`` names a timestamp column and ``sales`` a numeric one. Missing amounts are ignored, and a
group with no amounts has revenue 0. Rankings round revenue to cents, which keeps them independent
of floating-point summation order, and break ties by name.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.frames import aggregate, sort_small
from tillsight.functions.dates import month_label
from tillsight.functions.numbers import is_finite
from tillsight.functions.sql import Sql, quoted
from tillsight.functions.strings import normalize_gender, strip_whitespace
from tillsight.operators.columns import deduplicate_names, drop_missing, numeric_expr
from tillsight.operators.distribution import fit_bins
from tillsight.operators.ranking import top_rows, with_rank
from tillsight.storage import checkpoint

TOP_PRODUCTS = 10
PIVOT_COLUMNS = 10_000

# Smaller totals count as zero: they are floating-point error from amounts that cancel out.
_ROUNDING_TOLERANCE = 1e-9


def sum_revenue(df: DataFrame, sales: str) -> Sql:
    """Return the aggregate expression that sums a sales column."""
    return f"coalesce(sum({numeric_expr(df, sales)}), 0D)"


def monthly_sales(df: DataFrame, date: str, sales: str) -> DataFrame:
    """Return revenue for every month in the data's date range, labelled by month end."""
    return _period_sales(df, date, sales, "month", months=1)


def quarterly_sales(df: DataFrame, date: str, sales: str) -> DataFrame:
    """Return revenue for every quarter in the data's date range, labelled by quarter end."""
    return _period_sales(df, date, sales, "quarter", months=3)


def seasonal_peaks(monthly: DataFrame) -> DataFrame:
    """Rank the twelve months of the year by their mean revenue in a ``monthly_sales`` table.

    ``seasonal_index`` is the ratio of that mean to the mean of all months.
    """
    by_month = aggregate(
        monthly,
        ["month(month_end) AS month_of_year"],
        "int(count(*)) AS years",
        "sum(revenue) AS total",
    )
    grand_total = "sum(total) OVER ()"
    is_zero = f"abs({grand_total}) < {_ROUNDING_TOLERANCE}"
    overall_mean = f"if({is_zero}, NULL, {grand_total} / sum(years) OVER ())"
    return by_month.selectExpr(
        "month_of_year",
        "years",
        "total / years AS mean_revenue",
        f"total / years / {overall_mean} AS seasonal_index",
        "row_number() OVER (ORDER BY total / years DESC, month_of_year) AS peak_rank",
    )


def revenue_by(df: DataFrame, key: str, sales: str) -> DataFrame:
    """Sum revenue for each non-null value of the ``key`` column."""
    return aggregate(
        drop_missing(df, [key]), [quoted(key)], f"{sum_revenue(df, sales)} AS revenue"
    )


def top_products(
    df: DataFrame, product: str, sales: str, n: int = TOP_PRODUCTS
) -> DataFrame:
    """Return the top ``n`` products, ranked by revenue."""
    return top_rows(
        revenue_by(df, product, sales), _revenue_sort_order(product), n, "revenue_rank"
    )


def category_revenue(df: DataFrame, category: str, sales: str) -> DataFrame:
    """Rank all categories by revenue."""
    ranked = with_rank(
        revenue_by(df, category, sales), _revenue_sort_order(category), "revenue_rank"
    )
    return ranked.selectExpr(
        quoted(category), "revenue", "int(revenue_rank) AS revenue_rank"
    )


def top_products_per_category(
    df: DataFrame, category: str, product: str, sales: str, n: int = TOP_PRODUCTS
) -> DataFrame:
    """Return each category's top ``n`` products and their share of its total revenue.

    Spark applies the rank limit inside each task before the shuffle, so a skewed category with
    most of the products does not overload one task.
    """
    product_revenue = checkpoint(
        aggregate(
            drop_missing(df, [category]),
            [quoted(category), quoted(product)],
            f"{sum_revenue(df, sales)} AS revenue",
        )
    )
    category_totals = aggregate(
        product_revenue, [quoted(category)], "sum(revenue) AS total"
    )
    category_window = Window.partitionBy(quoted(category)).orderBy(
        *_revenue_sort_order(product)
    )
    top_ranked = (
        drop_missing(product_revenue, [product])
        .withColumn("revenue_rank", F.row_number().over(category_window))
        .filter(f"revenue_rank <= {n}")
    )
    return top_ranked.join(category_totals, category).selectExpr(
        quoted(category),
        quoted(product),
        "revenue",
        "revenue_rank",
        f"if({_to_cents('total')} = 0, NULL, revenue / total) AS category_share",
    )


def monthly_category_revenue(
    df: DataFrame, date: str, category: str, sales: str
) -> DataFrame:
    """Aggregate row count and revenue per observed month and category. Supports streaming.

    Undated rows are grouped as a separate month, so a category's rows add up to its total revenue.
    """
    return aggregate(
        drop_missing(df, [category]),
        [f"trunc(date({quoted(date)}), 'month') AS _month", quoted(category)],
        "count(*) AS row_count",
        f"{sum_revenue(df, sales)} AS revenue",
    ).selectExpr(
        f"{month_label('_month')} AS order_month",
        quoted(category),
        "row_count",
        "revenue",
    )


def monthly_category_grid(monthly_revenue: DataFrame, category: str) -> DataFrame:
    """Densify ``monthly_category_revenue``, with null revenue for missing month-category pairs.

    Each category is paired with the list of observed months, whose size is bounded by the calendar.
    """
    months = monthly_revenue.selectExpr("collect_set(order_month)").scalar()
    categories = monthly_revenue.selectExpr(quoted(category)).distinct()
    grid = categories.select(F.explode(months).alias("order_month"), quoted(category))
    return grid.join(
        monthly_revenue.drop("row_count"), ["order_month", category], "left"
    )


def monthly_category_pivot(
    monthly_revenue: DataFrame, category: str
) -> list[DataFrame]:
    """Pivot ``monthly_category_revenue`` to one row per month and one column per category.

    Returns a single table unless there are more than ``PIVOT_COLUMNS`` categories, in which case
    they are split across several tables, each with all months.
    """
    revenue = monthly_revenue.selectExpr(
        "order_month", f"string({quoted(category)}) AS name", "revenue"
    )
    tables = []
    remaining = revenue.select("name").distinct()
    while True:
        names = (
            remaining.orderBy("name")
            .limit(PIVOT_COLUMNS + 1)
            .toArrow()["name"]
            .to_pylist()
        )
        names, overflow = names[:PIVOT_COLUMNS], names[PIVOT_COLUMNS:]
        pivoted = revenue.groupBy("order_month").pivot("name", names).sum("revenue")
        pivoted = pivoted.toDF(*deduplicate_names(["order_month", *names]))
        tables.append(sort_small(pivoted, "order_month"))
        if not overflow:
            return tables
        remaining = remaining.filter(F.col("name") > names[-1])


def revenue_by_age_and_gender(
    df: DataFrame, age: str, gender: str, customer: str | None, sales: str
) -> DataFrame:
    """Aggregate row count, distinct customers and revenue by age bin and standardised gender."""
    customer_count = (
        "bigint(NULL)" if customer is None else f"count(DISTINCT {quoted(customer)})"
    )
    return aggregate(
        df.filter(
            f"{is_finite(quoted(age))} AND {strip_whitespace(quoted(gender))} != ''"
        ),
        [
            f"{fit_bins(df, age).number_of(quoted(age))} AS age_bin",
            f"{normalize_gender(quoted(gender))} AS gender",
        ],
        "count(*) AS row_count",
        f"{customer_count} AS customers",
        f"{sum_revenue(df, sales)} AS revenue",
    )


def _period_sales(
    df: DataFrame, date: str, sales: str, period: str, months: int
) -> DataFrame:
    """Sum revenue per period and zero-fill gaps. The list of periods is bounded by the calendar."""
    totals = aggregate(
        df,
        [f"trunc(date({quoted(date)}), '{period}') AS start"],
        f"{sum_revenue(df, sales)} AS revenue",
    )
    date_spine = f"sequence(min(start), max(start), INTERVAL {months} MONTH)"
    periods = totals.selectExpr(
        "collect_list(struct(start, revenue)) FILTER (WHERE start IS NOT NULL) AS sold",
        f"array_except({date_spine}, collect_list(start)) AS gaps",
    )
    return periods.selectExpr(
        "inline(sort_array(concat(sold, transform(gaps, start -> struct(start, 0D AS revenue)))))"
    ).selectExpr(
        f"last_day(add_months(start, {months - 1})) AS {period}_end", "revenue"
    )


def _to_cents(amount: Sql) -> Sql:
    return f"rint({amount} * 100)"


def _revenue_sort_order(name: str) -> list[Column | str]:
    return [F.expr(f"-{_to_cents('revenue')}"), quoted(name)]
