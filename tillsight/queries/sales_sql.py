"""DuckDB SQL equivalents of the sales queries."""

from tillsight.queries.files_sql import TYPED_EXPORT
from tillsight.queries.rules_sql import (
    capped,
    parse_common_timestamp,
    forward_backward_fill,
    standardize_gender,
    present,
    parse_strict_timestamp,
)

_ORDER_DATE = parse_strict_timestamp("order_date", "%Y-%m-%d")
_REVENUE = "coalesce(sum(amount), 0)"

_SHOP_LINES_CTE = f"""
lines AS (SELECT *, {_ORDER_DATE} AS day, {present("sales_amount")} AS amount FROM retail_orders)"""

_EXPORT_LINES_CTE = f"""
lines AS MATERIALIZED (
    SELECT {_ORDER_DATE} AS day, total_amount AS amount, item_name AS product_name, sex AS gender, age
    FROM ({TYPED_EXPORT}))"""

_BREAKDOWN_CTES = f"""
calendar AS (
    SELECT last_day(unnest(generate_series(
        date_trunc('month', min(day)), max(day), INTERVAL 1 MONTH))) AS month_end
    FROM lines),
months AS (
    SELECT month_end, {_REVENUE} AS revenue
    FROM calendar LEFT JOIN lines ON last_day(day) = month_end GROUP BY month_end),
quarters AS (
    SELECT last_day(date_trunc('quarter', month_end) + INTERVAL 2 MONTH) AS quarter_end,
        sum(revenue) AS revenue
    FROM months GROUP BY quarter_end),
products AS (
    SELECT product_name, {_REVENUE} AS revenue,
        row_number() OVER (ORDER BY round({_REVENUE}, 2) DESC, product_name)::INT AS revenue_rank
    FROM lines WHERE product_name IS NOT NULL GROUP BY product_name QUALIFY revenue_rank <= 10),
genders AS (
    SELECT gender, count(*) AS row_count,
        row_number() OVER (ORDER BY count(*) DESC, gender)::INT AS count_rank
    FROM lines WHERE gender IS NOT NULL GROUP BY gender),
aged AS (
    SELECT *, if(lo = hi, 5, least(10 * (age - lo) // (hi - lo), 9))::INT AS age_bin
    FROM (SELECT *, min(age) OVER () AS lo, max(age) OVER () AS hi FROM lines)
    WHERE age IS NOT NULL),
bins AS (
    SELECT unnest(range(10))::INT AS bin, min(age) - if(min(age) = max(age), 0.5, 0) AS start,
        greatest(max(age) - min(age), 1) / 10 AS width
    FROM aged HAVING count(*) > 0),
ages AS (
    SELECT bin, start + bin * width AS lower_edge, start + (bin + 1) * width AS upper_edge,
        count(age) AS row_count
    FROM bins LEFT JOIN aged ON bin = age_bin GROUP BY ALL)"""

_CATEGORY_BREAKDOWN_CTES = f"""
categories AS (
    SELECT category, {_REVENUE} AS revenue,
        row_number() OVER (ORDER BY round({_REVENUE}, 2) DESC, category)::INT AS revenue_rank
    FROM lines WHERE category IS NOT NULL GROUP BY category),
cells AS (
    SELECT coalesce(strftime(day, '%Y-%m'), 'NaT') AS order_month, category,
        count(*) AS row_count, {_REVENUE} AS revenue
    FROM lines WHERE category IS NOT NULL GROUP BY ALL)"""

_SHOP_CTES = f"WITH {_SHOP_LINES_CTE}, {_BREAKDOWN_CTES}, {_CATEGORY_BREAKDOWN_CTES}"

_SUMMARY_SECTIONS = """
SELECT 'month' AS section, month_end::VARCHAR AS label, revenue AS amount FROM months
UNION ALL SELECT 'quarter', quarter_end::VARCHAR, revenue FROM quarters
UNION ALL SELECT 'product', product_name, revenue FROM products
UNION ALL SELECT 'gender', gender, row_count FROM genders
UNION ALL SELECT 'age', bin::VARCHAR, row_count FROM ages
"""

MONTHLY_SALES = f"{_SHOP_CTES} SELECT * FROM months"
QUARTERLY_SALES = f"{_SHOP_CTES} SELECT * FROM quarters"
TOP_PRODUCTS = f"{_SHOP_CTES} SELECT * FROM products"
CATEGORY_REVENUE = f"{_SHOP_CTES} SELECT * FROM categories"
GENDER_BREAKDOWN = f"{_SHOP_CTES} SELECT * FROM genders"
AGE_HISTOGRAM = f"{_SHOP_CTES} SELECT * FROM ages"
MONTHLY_CATEGORY_REVENUE = f"{_SHOP_CTES} SELECT * FROM cells"

LINES_BY_ROLE = f"""
SELECT {parse_common_timestamp("order_date", "yyyy-M-d")} AS date, {present("sales_amount")} AS sales,
    product_name AS product, category, gender, age
FROM retail_orders
"""

SHOP_SUMMARY = f"""{_SHOP_CTES} {_SUMMARY_SECTIONS}
UNION ALL SELECT 'category', category, revenue FROM categories
UNION ALL SELECT 'month_category', order_month || ' ' || category, revenue FROM cells
"""

EXPORT_SUMMARY = f"WITH {_EXPORT_LINES_CTE}, {_BREAKDOWN_CTES} {_SUMMARY_SECTIONS}"

MONTHLY_CATEGORY_GRID = f"""{_SHOP_CTES}
SELECT order_month, category, revenue
FROM (
    SELECT unnest((SELECT list(DISTINCT order_month) FROM cells)) AS order_month, category
    FROM categories)
LEFT JOIN cells USING (order_month, category)
"""

AGE_DENSITY_CURVE = """
WITH measured AS (
    SELECT age AS a, count(*) OVER () AS n, min(age) OVER () AS lo, max(age) OVER () AS hi,
        stddev_samp(age) OVER () * pow(count(*) OVER (), -0.2) AS h
    FROM retail_orders WHERE age IS NOT NULL),
points AS (SELECT *, unnest(range(200))::INT AS point_no FROM measured WHERE lo < hi),
grid AS (SELECT *, lo + point_no * (hi - lo) / 199 AS age FROM points)
SELECT point_no, age, avg(exp(-pow((age - a) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density,
    density * n * (hi - lo) / 10 AS scaled_count
FROM grid GROUP BY point_no, age, n, lo, hi
"""

SEASONAL_SALES_PEAKS = f"""{_SHOP_CTES}
SELECT month(month_end)::INT AS month_of_year, count(*)::INT AS years,
    avg(revenue) AS mean_revenue,
    avg(revenue) / (SELECT nullif(avg(revenue), 0) FROM months) AS seasonal_index,
    row_number() OVER (ORDER BY avg(revenue) DESC, month_of_year)::INT AS peak_rank
FROM months GROUP BY month_of_year
"""

TOP_PRODUCTS_PER_CATEGORY = f"""{_SHOP_CTES}
SELECT category, product_name, {_REVENUE} AS revenue,
    row_number() OVER (
        PARTITION BY category
        ORDER BY round({_REVENUE}, 2) DESC, product_name)::INT AS revenue_rank,
    if(round(total, 2) = 0, NULL, {_REVENUE} / total) AS category_share
FROM lines JOIN (SELECT category, revenue AS total FROM categories) USING (category)
WHERE product_name IS NOT NULL
GROUP BY category, product_name, total QUALIFY revenue_rank <= 10
"""

REVENUE_BY_AGE_AND_GENDER = f"""{_SHOP_CTES}
SELECT age_bin, gender, count(*) AS row_count, count(DISTINCT customer_ref) AS customers,
    {_REVENUE} AS revenue
FROM (SELECT * REPLACE ({standardize_gender("gender")} AS gender) FROM aged)
WHERE gender IS NOT NULL GROUP BY age_bin, gender
"""

MONTHLY_SALES_AFTER_CLEANING = f"""{_SHOP_CTES},
kept AS (
    SELECT min(row_id) AS first_row, * EXCLUDE (row_id)
    FROM (
        SELECT * EXCLUDE (sales_amount) REPLACE (
            {present("unit_price")} AS unit_price,
            {present("discount_percentage")} AS discount_percentage,
            {present("tax_rate")} AS tax_rate)
        FROM lines)
    GROUP BY ALL),
filled AS (
    SELECT {forward_backward_fill("day", "first_row")} AS day,
        coalesce(amount, median(amount) OVER ()) AS amount
    FROM kept),
cleaned AS (SELECT last_day(day) AS cleaned_month, {capped("amount")} AS amount FROM filled)
SELECT month_end, revenue AS raw_revenue, count(cleaned_month) AS cleaned_rows,
    {_REVENUE} AS cleaned_revenue
FROM months LEFT JOIN cleaned ON month_end = cleaned_month GROUP BY month_end, revenue
"""
