"""Test column roles, table profiles and distributions."""

import math
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.support import assert_same_rows, column, rows, run_sql
from tillsight.operators import columns, distribution, profile, roles
from tillsight.operators.correlation import correlation_matrix
from tillsight.queries import profiling


def test_roles_bind_by_keyword_priority_then_column_order(table):
    df = table(
        "`Unit Price` int, Total int, `Grand.Total` int, Percentage int, Age int", []
    )
    assert roles.bind_roles(df, roles.SALES_ROLES) == {
        "date": None,
        "sales": "Total",
        "product": None,
        "category": None,
        "gender": None,
        "age": "Percentage",
    }


def test_overrides_can_bind_or_disable_roles(table):
    df = table("`Grand.Total` int, Percentage int, Age int, item int", [(1, 2, 3, 4)])
    binding = roles.bind_roles(df, roles.SALES_ROLES, {"age": "Age", "product": None})
    assert roles.select_roles(df, binding).first().asDict() == {"sales": 1, "age": 3}


@pytest.mark.parametrize("overrides", [{"age": "years"}, {"height": "Age"}])
def test_rejects_override_with_unknown_role_or_column(table, overrides):
    with pytest.raises(ValueError, match="years|height"):
        roles.bind_roles(table("Age int", []), roles.SALES_ROLES, overrides)


def test_role_report_applies_overrides(spark, small_tables):
    overrides = {("retail_orders", "sales"): {"date": "ship_date"}}
    report = profiling.bind_column_roles(spark, small_tables, overrides)
    date_bindings = report.where("table_name = 'retail_orders' AND role_name = 'date'")
    assert column(date_bindings, "column_name", "workflow") == [
        "ship_date",
        "order_date",
    ]


def test_normalize_column_names_does_not_collapse_separators(table):
    df = table("` Order-Date` int, `Unit - Price` int", [])
    assert columns.normalize_column_names(df).columns == ["order_date", "unit___price"]


def test_normalize_column_names_rejects_collisions(table):
    with pytest.raises(ValueError, match="a_b"):
        columns.normalize_column_names(table("`a b` int, `A-B` int", []))


def test_drop_missing_removes_rows_with_missing_values_in_subset(table):
    df = table(
        "a double, b string, c boolean", [(1.0, "", None), (math.nan, "x", True)]
    )
    assert rows(columns.drop_missing(df, ["a", "b"])) == [(1.0, "", None)]
    assert columns.select_by_type(df, columns.NUMERIC).columns == ["a"]


def test_typed_columns_are_coerced_without_parsing(table):
    df = table("day date, price decimal(5, 2)", [(date(2024, 1, 5), Decimal("1.50"))])
    coerced = columns.coerce_numeric(columns.coerce_timestamp(df, "day"), "price")
    assert rows(coerced) == [(datetime(2024, 1, 5), 1.5)]


def test_null_counts_include_nan_but_not_blank_strings(table):
    df = table(
        "`a.b` double, t string", [(math.nan, ""), (None, " "), (0.0, ""), (-0.0, None)]
    )
    assert rows(profile.null_counts(df)) == [("a.b", 2), ("t", 1)]
    assert rows(profile.quality_report(df)) == [
        ("a.b", "double", 2, 50.0, 1),
        ("t", "string", 1, 25.0, 2),
    ]


def test_mode_ties_resolve_to_smallest_value(table):
    df = table(
        "n bigint, t string, flag boolean, gone double",
        [
            (10, "a", True, None),
            (9, "B", False, math.nan),
            (None, None, None, math.nan),
        ],
    )
    assert rows(profile.column_modes(df)) == [
        ("flag", None, "false", 1),
        ("gone", None, None, 0),
        ("n", 9.0, None, 1),
        ("t", None, "B", 1),
    ]


def test_correlation_uses_pairwise_complete_rows(spark):
    rng = np.random.default_rng(4)
    pdf = pd.DataFrame(
        rng.normal(size=(300, 3)) + [0, 1e4, 0], columns=list("abc")
    ).assign(k=0.1)
    pdf = pdf.mask(rng.random(pdf.shape) < 0.2)
    matrix = correlation_matrix(spark.createDataFrame(pdf).repartition(7))
    expected = [
        (
            a,
            b,
            len(pdf[[a, b]].dropna()),
            None if "k" in (a, b) else pdf[a].corr(pdf[b]),
        )
        for a in pdf
        for b in pdf
    ]
    assert_same_rows(matrix, expected)


def test_statistics_are_empty_without_numeric_columns(table):
    df = table("t string", [("a",)])
    assert rows(profile.describe_numeric(df)) == rows(correlation_matrix(df)) == []


def test_profiles_all_columns_of_wide_table(spark):
    wide_df = spark.range(9).selectExpr(*(f"id * {n} AS c{n}" for n in range(120)))
    assert sorted(
        row.median for row in profile.describe_numeric(wide_df).collect()
    ) == [4.0 * n for n in range(120)]
    assert (
        sum(row.unique_values for row in profile.quality_report(wide_df).collect())
        == 1 + 119 * 9
    )


@pytest.mark.parametrize(
    ("data_type", "values", "counts"),
    [
        ("bigint", [20, 30, 40, None, 70], [1, 0, 1, 0, 1, 0, 0, 0, 0, 1]),
        ("bigint", [7, 7], [0, 0, 0, 0, 0, 2, 0, 0, 0, 0]),
        ("bigint", [-(2**63), -1, 0, 2**63 - 1], [1, 0, 0, 0, 1, 1, 0, 0, 0, 1]),
        (
            "double",
            [0.0, 0.75, 2.5, math.nan, math.inf],
            [1, 0, 0, 1, 0, 0, 0, 0, 0, 1],
        ),
        ("bigint", [None], []),
    ],
)
def test_histogram_assigns_boundary_values_to_upper_bin(
    series, data_type, values, counts
):
    bins = distribution.histogram(series(data_type, values), "x")
    assert column(bins, "row_count", "bin") == counts


def test_density_curve_is_empty_for_constant_column(series):
    assert rows(distribution.density_curve(series("bigint", [5, 5, None]), "x")) == []


@pytest.mark.parametrize("tables", ["medium_tables", "odd_tables"])
def test_approx_distinct_counts_are_within_tolerance(spark, request, tables):
    tables = request.getfixturevalue(tables)
    for row in profiling.approx_quality_report(spark, tables).collect():
        values = (
            run_sql(f"SELECT {row.column_name} AS x FROM invoice_lines", tables).df().x
        )
        assert row.null_count == values.isna().sum()
        assert row.unique_values == pytest.approx(values.nunique(), rel=0.03, abs=1)


def test_approx_quartiles_are_within_rank_error(spark, medium_tables):
    sql = "SELECT quantity, unit_price, quantity * unit_price AS total_amount FROM invoice_lines"
    invoice_lines = run_sql(sql, medium_tables).df().astype(float)
    for row in profiling.approx_describe_numeric(spark, medium_tables).collect():
        values = invoice_lines[row.column_name].dropna()
        expected = (
            len(values),
            values.mean(),
            values.std(),
            values.min(),
            values.max(),
        )
        result = (row.value_count, row.mean, row.std, row.min_value, row.max_value)
        assert result == pytest.approx(expected)
        for p, estimate in {0.25: row.q1, 0.5: row.median, 0.75: row.q3}.items():
            assert (
                (values < estimate).mean() - 0.001
                <= p
                <= (values <= estimate).mean() + 0.001
            )


def test_wide_table_correlation_is_numerically_stable_across_batches(spark):
    rng = np.random.default_rng(4)
    values = 1e6 + rng.normal(size=(50_000, 40)) + rng.normal(size=(50_000, 1))
    values[:, :5][rng.random((50_000, 5)) < 0.2] = np.nan
    values[0, :2] = np.nan, 1e15
    pdf = pd.DataFrame(values, columns=[f"c{n:02}" for n in range(40)])
    df = spark.createDataFrame(pa.Table.from_pandas(pdf)).repartition(2)
    result = correlation_matrix(df).toPandas().correlation.to_numpy().reshape(40, 40)
    np.testing.assert_allclose(result, pdf.corr(), atol=1e-8)
