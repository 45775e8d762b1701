"""Tests for revenue tables and customer features against hand-computed results."""

import math
from datetime import date, datetime

import pytest

from tests.support import column, rows, read_csv_output
from tillsight.operators import feedback, revenue, rfm
from tillsight.operators.columns import coerce_timestamp
from tillsight.plans import exploration
from tillsight.plans.segmentation import customer_features
from tillsight.sources.csv_output import write_report


@pytest.fixture(scope="module")
def sales(table):
    order_lines = [
        ("2024-01-05", 10.0, "pen", "office"),
        ("2024-01-31", 5.0, "ink", "office"),
        ("2024-03-01", 20.0, "pen", "home"),
        ("2024-07-15", math.nan, "mug", "home"),
        ("oops", 7.0, None, "office"),
    ]
    schema = "day string, amount double, item string, kind string"
    return coerce_timestamp(table(schema, order_lines), "day")


@pytest.fixture(scope="module")
def invoices(table):
    return table(
        "`Customer ID` bigint, InvoiceDate string, Quantity bigint, Price double",
        [
            (1, "2024-01-01 23:00:00", 2, 5.0),
            (1, "2024-01-01 23:00:00", -1, -4.0),
            (1, "bad", 1, 6.0),
            (2, "2024-01-03 01:00:00", 3, 10.0),
            (2, "2024-02-01 00:00:00", -1, 10.0),
            (2, "2024-02-01 00:00:00", 1, math.nan),
            (None, "2024-03-01 00:00:00", 1, 1.0),
            (3, "bad", 1, 8.0),
        ],
    )


def test_trends_fill_missing_periods_and_exclude_undated_rows(sales):
    monthly_df = revenue.monthly_sales(sales, "day", "amount")
    assert column(monthly_df, "revenue", "month_end") == [15, 0, 20, 0, 0, 0, 0]
    assert rows(revenue.quarterly_sales(sales, "day", "amount")) == [
        (date(2024, 3, 31), 35),
        (date(2024, 6, 30), 0),
        (date(2024, 9, 30), 0),
    ]


def test_rankings_keep_undated_rows_and_groups_without_amounts(sales):
    assert rows(revenue.top_products(sales, "item", "amount")) == [
        ("ink", 5, 2),
        ("mug", 0, 3),
        ("pen", 30, 1),
    ]
    assert rows(revenue.category_revenue(sales, "kind", "amount")) == [
        ("home", 20, 2),
        ("office", 22, 1),
    ]


def test_revenues_equal_to_the_cent_are_ranked_by_name(table):
    df = table(
        "item string, amount double", [("b", 0.1), ("b", 0.2), ("a", 0.3), ("B", 0.301)]
    )
    top_df = revenue.top_products(df, "item", "amount", 2)
    assert column(top_df, "item", "revenue_rank") == ["B", "a"]


def test_ratios_are_null_when_total_is_zero(table):
    lines_df = table(
        "item string, amount double", [("a", 0.1), ("a", 0.2), (None, -0.3)]
    )
    df = lines_df.selectExpr("*", "'k' AS kind", "DATE '2024-01-01' AS day")
    top_df = revenue.top_products_per_category(df, "kind", "item", "amount")
    assert column(top_df, "category_share", "item") == [None]
    peaks_df = revenue.seasonal_peaks(revenue.monthly_sales(df, "day", "amount"))
    assert column(peaks_df, "seasonal_index", "peak_rank") == [None]


def test_pivot_distinguishes_missing_rows_from_missing_amounts(sales):
    long_df = revenue.monthly_category_revenue(sales, "day", "kind", "amount")
    (pivot_df,) = revenue.monthly_category_pivot(long_df, "kind")
    assert pivot_df.columns == ["order_month", "home", "office"]
    assert rows(pivot_df) == [
        ("2024-01", None, 15),
        ("2024-03", 20, None),
        ("2024-07", 0, None),
        ("NaT", None, 7),
    ]


def test_pivot_separates_categories_that_differ_only_in_case(table):
    df = table(
        "order_month string, kind string, revenue double",
        [("m", "a", 1), ("m", "A", 2)],
    )
    (pivot_df,) = revenue.monthly_category_pivot(df, "kind")
    assert pivot_df.first().asDict() == {"order_month": "m", "A": 2, "a (2)": 1}


def test_pivot_output_has_all_categories_and_no_stale_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(revenue, "PIVOT_COLUMNS", 10)
    output_dir = tmp_path / "monthly_category_pivot"
    for num_categories, num_files in ((3, 1), (21, 3), (11, 2), (10, 1)):
        df = spark.range(num_categories).selectExpr(
            "id % 2 AS order_month", "id", "id AS revenue"
        )
        write_report(spark, exploration.build_pivot_tables(df, "id"), str(tmp_path))
        parts = [read_csv_output(file.parent) for file in output_dir.rglob("*.csv")]
        assert [row.pop("order_month") for part in parts for row in part] == [
            "0",
            "1",
        ] * num_files
        non_empty = [
            cell for part in parts for row in part for cell in row.items() if cell[1]
        ]
        assert sorted(non_empty) == sorted(
            (str(n), str(n)) for n in range(num_categories)
        )


def test_seasonal_index_is_defined_for_sub_cent_total(table):
    monthly_df = table("month_end date, revenue double", [(date(2024, 1, 31), 0.004)])
    assert column(
        revenue.seasonal_peaks(monthly_df), "seasonal_index", "peak_rank"
    ) == [1]


def test_recency_counts_elapsed_days_and_returns_are_dropped(invoices):
    assert rows(customer_features(invoices)) == [
        (1, 2, 2, 20, 10),
        (2, 1, 1, 30, 30),
        (3, None, 0, 8, None),
    ]


def test_frequency_counts_all_purchases_when_date_column_is_missing(invoices):
    features_df = customer_features(invoices.drop("InvoiceDate"))
    assert rows(features_df.select("recency", "frequency")) == [(0, 1), (0, 1), (0, 3)]


def test_total_column_overrides_quantity_times_price(invoices):
    features_df = customer_features(invoices.selectExpr("*", "' 1e1' AS Total"))
    assert column(features_df, "monetary", "Customer ID") == [30, 30, 10]


@pytest.mark.parametrize(
    ("missing", "message"), [("Customer ID", "customer"), ("Price", "total")]
)
def test_features_require_customer_and_amount_columns(invoices, missing, message):
    with pytest.raises(ValueError, match=message):
        customer_features(invoices.drop(missing))


def test_assigns_first_matching_marketing_action(table):
    customers_df = table(
        "id int, recency bigint, frequency bigint, monetary double",
        [
            (1, 1, 9, 90),
            (2, 9, 1, 99),
            (3, 9, 9, 50.004),
            (4, 5, 5, 50),
            (5, 1, 1, 9),
            (6, None, 0, 1),
        ],
    )
    actions = column(rfm.marketing_actions(customers_df), "action", "id")
    assert actions == ["reward", "win_back", "upsell", "onboard", "onboard"]


def test_unhappy_customers_breaks_timestamp_ties_by_highest_id(table):
    noon = datetime(2024, 1, 1, 12)
    night = datetime(2024, 1, 1, 23)
    posts_df = table(
        "id bigint, who int, at timestamp_ntz, label string",
        [
            (1, 1, night, "positive"),
            (2, 1, night, "negative"),
            (3, 1, noon, "negative"),
            (4, 2, noon, "negative"),
            (5, 2, noon, "neutral"),
            (6, 2, None, "negative"),
        ],
    )
    assert rows(feedback.unhappy_customers(posts_df, "who", "at", "id")) == [
        (1, night, 2)
    ]
