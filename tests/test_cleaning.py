"""Tests for the cleaning stages, checked against hand-computed results and pandas."""

import math
import random
import re
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.support import assert_same_rows, column, physical_plan, rows, run_sql
from tillsight.operators import duplicates, imputation, outliers, repair
from tillsight.operators.ordered_fill import forward_backward_fill
from tillsight.plans.cleaning import Cleaning
from tillsight.queries import cleaning


def test_deduplication_keeps_first_row_and_treats_nan_as_null(table):
    df = table(
        "n bigint, t string, x double",
        [
            (5, "a", None),
            (2, "a", math.nan),
            (3, "a ", None),
            (4, None, None),
            (9, None, None),
        ],
    )
    assert rows(duplicates.drop_duplicate_rows(df, "n")) == [
        (2, "a", None),
        (3, "a ", None),
        (4, None, None),
    ]
    assert rows(duplicates.duplicate_count(df.drop("n"))) == [(5, 3, 2)]


@pytest.mark.parametrize(
    "operator",
    [
        duplicates.duplicate_count,
        duplicates.distinct_rows,
        lambda df: duplicates.drop_duplicate_rows(df, "id"),
    ],
)
def test_large_table_is_repartitioned_by_size_before_aggregation(spark, operator):
    def count_shuffle_partitions(num_rows: int) -> int:
        df = spark.range(num_rows).selectExpr(
            "id", "id / 2 AS x", "repeat('ab', 5000) || id AS t"
        )
        plan = physical_plan(operator(df))
        (partitions,) = re.findall(r"Exchange hashpartitioning\(.*, (\d+)\), ", plan)
        assert "Aggregate" not in plan.partition("Exchange hashpartitioning")[2]
        return int(partitions)

    cores = spark.sparkContext.defaultParallelism
    assert [count_shuffle_partitions(100_000), count_shuffle_partitions(400_000)] == [
        max(15, cores),
        max(60, cores),
    ]


@pytest.mark.parametrize("hot_copies", [1, 5_000])
def test_repartitioned_deduplication_compares_full_rows_and_preaggregates_hot_keys(
    table, monkeypatch, hot_copies
):
    null_rows = [
        ("a", None, None),
        ("a", None, math.nan),
        (None, "a", None),
        (None, None, None),
    ]
    zero_rows = [("z", "", 0.0), ("z", "", -0.0), ("z ", "", 0.0)]
    regular_rows = [(str(i % 900), "b", 1.0) for i in range(1_000)]
    records = [
        *null_rows,
        *zero_rows,
        *regular_rows,
        *[("hot", None, 2.0)] * hot_copies,
    ]
    df = table(
        "n bigint, `t.u` string, v string, x double",
        [(n, *row) for n, row in enumerate(records)],
    )
    expected = rows(duplicates.drop_duplicate_rows(df, "n", "copies"))
    monkeypatch.setattr(duplicates, "_TASK_BYTES", 2**13)
    counts_df = duplicates.duplicate_count(df.drop("n"))
    assert ("Union" in physical_plan(counts_df)) == (hot_copies > 1)
    assert rows(counts_df) == [(len(records), 906, len(records) - 906)]
    assert rows(duplicates.drop_duplicate_rows(df, "n", "copies")) == expected
    assert_same_rows(
        duplicates.distinct_rows(df.drop("n")), [row[1:4] for row in expected]
    )


def test_repartitioning_colocates_duplicates_with_maps_and_collated_strings(
    spark, monkeypatch
):
    monkeypatch.setattr(duplicates, "_TASK_BYTES", 2**10)
    df = spark.range(600).selectExpr(
        "id % 100 AS x",
        "map('k', id % 3) AS m",
        "if(id < 300, 'a', 'A') COLLATE UTF8_LCASE AS t",
    )
    assert rows(duplicates.duplicate_count(df)) == [(600, 300, 300)]
    assert rows(duplicates.duplicate_count(df.drop("x"))) == [(600, 3, 597)]


@pytest.mark.parametrize(("nulls", "data_type"), [(1, "timestamp_ntz"), (2, "string")])
def test_converts_date_columns_when_at_least_half_of_rows_parse(
    table, nulls, data_type
):
    texts = ["2024-01-01", " 01/02/2024", "x", *[None] * nulls]
    df = table(
        "UpDATEd string, born string, lifetime int", [(text, text, 1) for text in texts]
    )
    assert [dtype for _, dtype in repair.convert_date_columns(df).dtypes] == [
        data_type,
        "string",
        "int",
    ]


@pytest.mark.parametrize(("numbers", "data_type"), [(7, "double"), (6, "string")])
def test_converts_numeric_columns_when_at_least_70_percent_of_rows_parse(
    series, numbers, data_type
):
    df = series("string", ["$1,200"] * numbers + [None] * (9 - numbers) + ["tbd"])
    assert dict(repair.convert_numeric_columns(df).dtypes)["x"] == data_type


def test_numeric_conversion_writes_full_table(spark, small_tables, tmp_path):
    cleaning.promote_numbers(spark, small_tables, str(tmp_path))
    written_df = spark.read.parquet(str(tmp_path / "promoted_table"))
    original_df = spark.read.parquet(f"{small_tables}/member_records.parquet")
    assert dict(written_df.dtypes) == dict(original_df.dtypes) | {
        "total_spend": "double"
    }
    assert (
        original_df.drop("total_spend")
        .exceptAll(written_df.drop("total_spend"))
        .isEmpty()
    )


def test_median_imputation_averages_two_middle_values(series):
    imputed_df = imputation.impute_median(series("bigint", [1, 2, None, 3, 10]), ["x"])
    assert column(imputed_df, "x", "n") == [1, 2, 2.5, 3, 10]


def test_mode_imputation_uses_placeholder_only_for_all_null_string_columns(table):
    df = table(
        "t string, none string, flag boolean",
        [(t, None, None) for t in ("b", "a", None)],
    )
    assert rows(imputation.impute_mode(df, df.columns)) == [
        (t, "Unknown", None) for t in "aab"
    ]


def test_fitted_quartiles_match_quartiles_after_imputation(table):
    rng = np.random.default_rng(6)
    values = rng.normal(size=(23, 23))
    values[np.tril_indices(23, -1)] = np.nan
    pdf = pd.DataFrame(values).add_prefix("c")
    df = table(", ".join(f"{name} double" for name in pdf), values.tolist())
    for name, fill_stats in imputation.fit_median_fills(df, df.columns).items():
        imputed = pdf[name].fillna(pdf[name].median())
        assert fill_stats[:3] == pytest.approx(
            imputed.quantile([0.5, 0.25, 0.75]).tolist()
        )
        assert fill_stats.gaps == pdf[name].isna().sum()


@pytest.mark.parametrize(
    ("values", "capped"),
    [
        ([1, 2, 3, 10, None, math.nan], [1, 2, 3, 9.25, None, None]),
        ([0, 0, 0, 0, 1], [0] * 5),
        ([None], [None]),
    ],
)
def test_caps_outliers_at_iqr_bounds_and_preserves_nulls(series, values, capped):
    assert (
        column(outliers.cap_outliers(series("double", values), ["x"]), "x", "n")
        == capped
    )


@pytest.mark.parametrize("block_bits", [3, 12])
def test_fills_dates_across_blocks_sparse_keys_and_long_null_runs(table, block_bits):
    rng = random.Random(8)
    keys = sorted(
        {-(2**63), 2**63 - 1, *range(-40, 300), *rng.sample(range(50_000), 300)}
    )

    def sample_date_or_null(probability):
        return (
            datetime(2024, 1, 1) + timedelta(rng.randrange(99))
            if rng.random() < probability
            else None
        )

    records = [
        (key, sample_date_or_null(0.5), sample_date_or_null(0.01), None) for key in keys
    ]
    df = table(
        "n bigint, often timestamp_ntz, rare timestamp_ntz, never timestamp_ntz",
        records,
    )
    repartitioned_df = df.repartition(5)
    filled_pdf = (
        forward_backward_fill(repartitioned_df, df.columns[1:], "n", block_bits)
        .orderBy("n")
        .toPandas()
    )
    expected_pdf = (
        pd.DataFrame(records, columns=df.columns)[["often", "rare"]].ffill().bfill()
    )
    pd.testing.assert_frame_equal(filled_pdf[["often", "rare"]], expected_pdf)
    assert filled_pdf.never.isna().all() and filled_pdf.n.tolist() == keys


def test_iqr_bounds_are_computed_after_imputation(series):
    fitted = Cleaning.fit(series("bigint", [1, 2, None, 3, 10]), "n")
    assert rows(fitted.outlier_notes()) == [
        ("x", 0.5, 4.5, 1, "Capped using IQR limits")
    ]


def test_duplicates_introduced_by_cleaning_are_retained(series):
    fitted = Cleaning.fit(series("string", ["a", "a", "a ", " "]), "n")
    assert rows(fitted.summary(fitted.cleaned())) == [
        ("columns", 1, 1),
        ("duplicate_count", 1, 2),
        ("row_count", 4, 3),
        ("total_null_count", 0, 0),
    ]


def test_string_columns_are_not_converted_in_empty_table(table):
    fitted = Cleaning.fit(table("n bigint, `Sign-up Date` string, age bigint", []), "n")
    assert rows(fitted.quality_after(fitted.cleaned())) == [
        ("age", "double", 0, None, 0),
        ("sign_up_date", "string", 0, None, 0),
    ]
    assert rows(fitted.outlier_notes()) == [
        ("age", None, None, 0, "Capped using IQR limits")
    ]


def test_caps_outliers_using_approximate_quartiles(spark, medium_tables, tmp_path):
    report = cleaning.approx_outlier_fences(
        spark, medium_tables, str(tmp_path)
    ).collect()
    lines_pdf = run_sql(
        "SELECT quantity, unit_price FROM invoice_lines", medium_tables
    ).df()
    capped_pdf = pd.read_parquet(tmp_path / "capped_table")
    assert len(capped_pdf) == len(lines_pdf) and len(report) == 2
    for row in report:
        values = lines_pdf[row.column_name].dropna().astype(float)
        for p, estimate in {0.25: row.q1, 0.75: row.q3}.items():
            assert (
                (values < estimate).mean() - 0.001
                <= p
                <= (values <= estimate).mean() + 0.001
            )
        bounds = (row.q1 - 1.5 * (row.q3 - row.q1), row.q3 + 1.5 * (row.q3 - row.q1))
        assert (row.lower_limit, row.upper_limit) == bounds
        assert row.values_capped == (~values.between(*bounds)).sum()
        assert row.value_count == len(values) == capped_pdf[row.column_name].count()
        assert row.capped_mean == pytest.approx(values.clip(*bounds).mean())
        assert row.capped_mean == pytest.approx(capped_pdf[row.column_name].mean())
