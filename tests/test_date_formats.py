"""Tests for date format detection and queries on tables with non-ISO dates."""

from datetime import datetime

import numpy as np
import pytest

from tests.support import assert_same_rows, column, rows, run_sql, read_csv_output
from tillsight.operators.columns import coerce_timestamp
from tillsight.operators.date_formats import DateColumn, resolve_date_formats
from tillsight.queries import cleaning, customers, sales
from tillsight.queries.rules_sql import (
    parse_common_timestamp,
    forward_backward_fill,
    present,
)


@pytest.mark.parametrize(
    ("texts", "first", "unread"),
    [
        (["08/11/2017", "15/04/2018", "junk"], datetime(2017, 11, 8), 1),
        (["12/1/2010 8:26", "1/4/2011 10:00"], datetime(2010, 12, 1, 8, 26), 0),
        (["12/1/10 8:26", "2/30/10", "2/3/10 24:00"], datetime(2010, 12, 1, 8, 26), 2),
        (["\t1.1.69 ", "1.1.68", " ", None], datetime(1969, 1, 1), 0),
        (["05-JAN-2024", "5-Foo-2024", "1-Jan-0000"], datetime(2024, 1, 5), 2),
        (["2024-01-05T10:00:00Z", "2024-01-05Z"], datetime(2024, 1, 5, 10), 1),
        (
            ["2024-01-05T10:00:00.5", "2024-01-05 10:00"],
            datetime(2024, 1, 5, 10, 0, 0, 500000),
            0,
        ),
        (
            ["2024-01-05 10:00:00", "2024-01-05", "2024-1-5"],
            datetime(2024, 1, 5, 10),
            0,
        ),
    ],
)
def test_detects_most_common_date_format(series, texts, first, unread):
    df = series("string", texts)
    detection = resolve_date_formats(df, "x")
    assert column(coerce_timestamp(df, "x", detection.formats), "x", "n")[0] == first
    assert detection.unread_count == unread


def test_detection_reports_ambiguity_and_handles_blank_columns(series):
    assert resolve_date_formats(series("string", ["1/2/2024"]), "x")[1:3] == (
        ["M/d/yyyy"],
        True,
    )
    assert resolve_date_formats(series("string", [None, " "]), "x")[1:6] == (
        (),
        False,
        0,
        0,
        2,
    )


def test_sales_advice_uses_day_first_dates(spark, odd_tables):
    advice_pdf = (
        sales.sales_advice_report(spark, odd_tables).orderBy("advice_rank").toPandas()
    )
    day_sql = parse_common_timestamp("order_date", "d/M/yyyy")
    amount_sql = present("sales_amount")
    orders_pdf = run_sql(
        f"SELECT {day_sql} AS day, {amount_sql} AS amount FROM branch_orders",
        odd_tables,
    ).df()
    monthly_sales = (
        orders_pdf.dropna(subset="day").resample("ME", on="day").amount.sum()
    )
    sections = {
        name: section.set_index("label")
        for name, section in advice_pdf.groupby("section")
    }
    seasonal_means = monthly_sales.groupby(monthly_sales.index.strftime("%m")).mean()
    assert sections["season"].amount.to_dict() == pytest.approx(
        seasonal_means.to_dict()
    )
    assert sections["dates"].amount["read"] == orders_pdf.day.count()
    assert sections["dates"].amount.sum() == len(orders_pdf)
    assert sorted(sections) == ["buyers", "category", "dates", "product", "season"]
    for section in sections.values():
        assert section.advice_rank.tolist() == list(range(1, len(section) + 1))
        assert section.amount.round(2).is_monotonic_decreasing


def test_sales_advice_reports_only_date_counts_for_empty_input(spark, empty_tables):
    expected = [
        ("dates", "missing", 0, 1),
        ("dates", "read", 0, 2),
        ("dates", "unread", 0, 3),
    ]
    assert rows(sales.sales_advice_report(spark, empty_tables)) == expected


def test_customer_campaigns_use_month_first_dates(spark, odd_tables, tmp_path):
    campaigns_df = customers.plan_customer_campaigns(spark, odd_tables, str(tmp_path))
    expected_sql = f"""
        SELECT customer_id, floor(epoch(max(max(day)) OVER () - max(day)) / 86400)::BIGINT + 1,
            count(day), sum(amount)
        FROM (
            SELECT customer_id, {parse_common_timestamp("invoice_date", "M/d/yyyy")} AS day,
                {present("(quantity * unit_price)")} AS amount
            FROM legacy_invoices)
        WHERE customer_id IS NOT NULL AND amount > 0 GROUP BY customer_id"""
    assert_same_rows(
        campaigns_df.drop("cluster", "action"),
        run_sql(expected_sql, odd_tables).fetchall(),
    )
    campaigns_pdf = campaigns_df.toPandas()
    assert campaigns_pdf.action.isna().equals(campaigns_pdf.frequency == 0)
    assert (
        len(read_csv_output(tmp_path / "marketing_actions"))
        == campaigns_pdf.cluster.count()
    )
    scatter_points = read_csv_output(tmp_path / "frequency_vs_monetary")
    assert (
        sum(int(point["customers"]) for point in scatter_points)
        == campaigns_pdf.cluster.count()
    )


def test_cleaning_detects_date_format_per_column(spark, small_tables):
    formats = {
        "order_date": "d/M/yyyy",
        "ship_date": "d-MMM-yyyy",
        "joined_date": "d.M.yy",
    }
    fill_exprs = (
        forward_backward_fill(parse_common_timestamp(*pair), "first_id")
        for pair in formats.items()
    )
    dedup_sql = "SELECT min(row_id) AS first_id, * EXCLUDE (row_id) FROM branch_orders GROUP BY ALL"
    expected = run_sql(
        f"SELECT first_id, {', '.join(fill_exprs)} FROM ({dedup_sql})", small_tables
    )
    cleaned_df = cleaning.clean_table_local_dates(spark, small_tables)
    assert_same_rows(cleaned_df.select("row_id", *formats), expected.fetchall())
    assert cleaned_df.dropna().count() == cleaned_df.count()


def test_segment_migration_assigns_nearest_prior_period_centroid(
    spark, medium_tables, tmp_path
):
    migration_pdf = customers.segment_migration(
        spark, medium_tables, str(tmp_path)
    ).toPandas()
    model_pdf = spark.read.parquet(str(tmp_path / "segment_model")).toPandas()
    mean, stddev, centroids = (
        model_pdf.pivot(index="cluster", columns="feature", values=name)
        for name in ("mean", "deviation", "centre")
    )
    cluster_sizes = migration_pdf.cluster_before.value_counts().sort_index().to_numpy()
    np.testing.assert_allclose(cluster_sizes @ centroids.to_numpy(), 0, atol=1e-6)
    active_pdf = migration_pdf.dropna(subset="recency")
    scaled = (
        (active_pdf[centroids.columns] - mean.iloc[0]) / stddev.iloc[0]
    ).to_numpy()
    distances = np.linalg.norm(scaled[:, None] - centroids.to_numpy(), axis=2)
    np.testing.assert_allclose(active_pdf.distance, distances.min(axis=1))
    assert active_pdf.cluster_after.tolist() == distances.argmin(axis=1).tolist()
    assert (migration_pdf.movement == "stayed").equals(
        migration_pdf.cluster_before == migration_pdf.cluster_after
    )
    assert (migration_pdf.movement == "lapsed").equals(migration_pdf.recency.isna())
    assert (migration_pdf.movement == "new").equals(migration_pdf.cluster_before.isna())


def test_segment_migration_is_empty_without_prior_period(spark, empty_tables):
    assert rows(customers.segment_migration(spark, empty_tables)) == []


def test_explicit_formats_do_not_trigger_scan(series):
    failing_df = series("string", ["2024-01-05"]).selectExpr(
        "string(raise_error(x)) AS x"
    )
    assert DateColumn(failing_df, "x", ["yyyy-MM-dd"]).formats() == ["yyyy-MM-dd"]
    assert rows(DateColumn(failing_df, None).report()) == []


@pytest.mark.parametrize("given", [None, ["yyyy-MM-dd"]])
def test_report_counts_include_duplicate_values(series, given):
    date_column = DateColumn(
        series("string", ["2024-01-05"] * 3 + ["soon"] * 2 + [None]), "x", given
    )
    assert rows(
        date_column.report().select("read_count", "unread_count", "missing_count")
    ) == [(3, 2, 1)]
