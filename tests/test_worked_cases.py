"""Tests for queries on small synthetic tables against hand-computed results."""

import math
from datetime import date, datetime

import pytest

from tests.support import assert_same_rows, column
from tillsight.operators.repair import standardize_gender
from tillsight.operators.segments import cluster_scatter
from tillsight.queries import sales, sentiment, streams
from tillsight.sources.tables import table_path


@pytest.fixture(scope="module")
def shop(table, tmp_path_factory) -> str:
    tables_dir = str(tmp_path_factory.mktemp("shop"))
    table(
        "row_id bigint, order_date string, customer_ref string, gender string, age bigint, "
        "product_name string, sales_amount double",
        [
            (1, "2024-01-05", "a", "f", 20, "pen", 10.0),
            (2, "2024-01-05", "a", "f", 20, "pen", 10.0),
            (3, "soon", "b", " Female", None, "ink", 20.0),
            (4, "2024-03-01", "c", "M", 50, "ink", None),
            (5, "2024-03-02", "d", None, None, None, 30.0),
            (6, "2024-03-03", "e", "M", None, "mug", 1_000.0),
        ],
    ).write.parquet(table_path(tables_dir, "retail_orders"))
    table(
        "posted_at timestamp_ntz, product_name string, post_text string, sentiment string",
        [
            (datetime(2024, 1, 1, 23, 59), "pen", "leaks", " NEGATIVE"),
            (datetime(2024, 1, 1), "pen", "fine", "positive"),
            (datetime(2024, 1, 1), "pen", "not judged", None),
            (datetime(2024, 1, 3), "cap", "tight", "negative"),
            (None, "ink", "blue", "neutral"),
        ],
    ).write.parquet(table_path(tables_dir, "feedback_posts"))
    return tables_dir


EXPECTED = {
    sales.gender_breakdown: [("M", 2, 1), ("f", 2, 2), (" Female", 1, 3)],
    sales.revenue_by_age_and_gender: [
        (0, "Female", 2, 1, 20.0),
        (9, "Male", 1, 1, 0.0),
    ],
    # The deduplicated median is 25. The quartiles are then 20 and 30, so 1,000 is capped at 45.
    sales.monthly_sales_after_cleaning: [
        (date(2024, 1, 31), 20.0, 2, 30.0),
        (date(2024, 2, 29), 0.0, 0, 0.0),
        (date(2024, 3, 31), 1_030.0, 3, 100.0),
    ],
    sentiment.product_revenue_and_sentiment: [
        ("pen", 20.0, 2, 1, 0.5),
        ("ink", 20.0, 1, 0, 0.0),
        ("mug", 1_000.0, 0, 0, None),
        ("cap", 0.0, 1, 1, 1.0),
    ],
    streams.stream_daily_sentiment: [
        (date(2024, 1, 1), 2, 1, 0.5),
        (date(2024, 1, 3), 1, 1, 1.0),
    ],
}


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, shop, query):
    assert_same_rows(query(spark, shop), EXPECTED[query])


def test_age_density_matches_gaussian_kde(spark, shop):
    bandwidth = math.sqrt(300) * 3**-0.2
    density = (2 + math.exp(-((30 / bandwidth) ** 2) / 2)) / (
        3 * bandwidth * math.sqrt(math.tau)
    )
    first_point_df = sales.age_density_curve(spark, shop).filter("point_no = 0")
    assert_same_rows(first_point_df, [(0, 20.0, density, density * 3 * 3)])


def test_scatter_bins_are_equal_width_and_last_bin_is_right_inclusive(table):
    points = [
        (0, 0, 0.0),
        (0, 4, 2.0),
        (1, 4, 0.0),
        (0, 5, 8.0),
        (0, 10, 4.0),
        (None, 99, 0.0),
    ]
    df = cluster_scatter(
        table("cluster int, x int, y double", points), "x", "y", bins=2
    )
    assert_same_rows(
        df, [(0, 0, 0, 2, 2.0, 1.0), (1, 0, 0, 1, 4.0, 0.0), (0, 1, 1, 2, 7.5, 6.0)]
    )


def test_standardize_gender_applies_full_unicode_title_case(series):
    texts = ["ßa", "ﬁn", "ǆx", "中a", "ΑΣ", "won't say"]
    actual = column(standardize_gender(series("string", texts), ["x"]), "x", "n")
    assert actual == ["Ssa", "Fin", "ǅx", "中A", "Ας", "Won'T Say"]
