"""Tests for source mixing by Poisson replication."""

import math
from collections import Counter

import pytest

from tests.llm.support import SCHEMA
from tests.support import physical_plan, rows, settings
from tillsight.llm import mixing, queries

RATES_SCHEMA = "source string, rate double"


def test_sampling_rates_achieve_target_shares(table):
    texts = [
        ("x" * 59, "web"),
        ("é" * 9 + "x", "books"),
        (None, None),
        ("x" * 18, "spam"),
    ]
    sizes_df = mixing.compute_source_sizes(table(SCHEMA, [(1, *row) for row in texts]))
    weights = {"web": 3.0, "books": 6.0, None: 1.0, "spam": float("nan"), "absent": 5.0}
    rates_df = mixing.compute_sampling_rates(sizes_df, weights, epochs=2).select(
        "source", "rate"
    )
    assert dict(rows(rates_df)) == pytest.approx(
        {"web": 1, "books": 6, None: 20, "spam": 0}
    )


def test_copy_counts_follow_poisson_distribution(spark, table):
    source_expr = "if(id < 20000, 'many', 'few') AS source"
    docs = spark.range(20_020).selectExpr("id AS doc_id", "'text' AS text", source_expr)
    mixed_df = mixing.mix_sources(
        docs, table(RATES_SCHEMA, [("many", 1.5), ("few", 2_000.0)])
    )
    copy_counts = dict(rows(mixed_df.groupBy("doc_id").count()))
    observed = Counter(copy_counts.get(doc_id, 0) for doc_id in range(20_000))
    for count in range(7):
        expected = 20_000 * math.exp(-1.5) * 1.5**count / math.factorial(count)
        assert abs(observed[count] - expected) < 4 * math.sqrt(expected)
    assert all(
        abs(copy_counts[doc_id] - 2_000) < 200 for doc_id in range(20_000, 20_020)
    )


def test_edge_case_row_order_is_independent_of_partitioning(spark, odd_docs, odd_rows):
    mixed_df = queries.mix_by_temperature(odd_docs)
    actual = mixed_df.collect()
    assert sorted(mixed_df.columns) == sorted(odd_docs.columns)
    assert {row[:3] for row in actual} <= set(odd_rows)
    assert {row.source for row in actual} == {"web", "books", None}
    assert [row.shuffle_key for row in actual] == sorted(
        row.shuffle_key for row in actual
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert queries.mix_by_temperature(odd_docs.repartition(5)).collect() == actual


def test_duplicate_rows_are_distributed_evenly_across_partitions(spark, table):
    id_expr = "if(id % 3 = 0, NULL, id) AS doc_id"
    docs = spark.range(30_000).selectExpr(id_expr, "'text' AS text", "'web' AS source")
    mixed_df = mixing.mix_sources(docs, table(RATES_SCHEMA, [("web", 0.8)]))
    sampled_rows = mixed_df.selectExpr(
        "doc_id", "shuffle_key", "spark_partition_id() AS part"
    ).collect()
    sampled_rows = [row for row in sampled_rows if row.doc_id is None]
    assert len({row.shuffle_key for row in sampled_rows}) == len(sampled_rows)
    assert list(Counter(row.part for row in sampled_rows).values()) == pytest.approx(
        [1_000] * 8, abs=130
    )


def test_rows_differing_only_in_extra_column_are_all_sampled(spark, table):
    extra_columns = ["timestamp_micros(id) AS seen", "map('key', 1) AS notes"]
    docs = spark.range(3).selectExpr(
        "1 AS doc_id", "'text' AS text", "'web' AS source", *extra_columns
    )
    mixed_df = mixing.mix_sources(docs, table(RATES_SCHEMA, [("web", 400.0)]))
    assert [row[1] for row in rows(mixed_df.groupBy("seen").count())] == pytest.approx(
        [400] * 3, 0.2
    )


def test_duplicate_row_does_not_affect_sampling_of_other_rows(spark, table):
    docs = spark.range(200).selectExpr(
        "id AS doc_id", "'text' AS text", "'web' AS source"
    )
    rates_df = table(RATES_SCHEMA, [("web", 1.5)])
    baseline_df = mixing.mix_sources(docs, rates_df)
    with_duplicate_df = mixing.mix_sources(docs.union(docs.limit(1)), rates_df)
    assert (
        with_duplicate_df.where("doc_id > 0").collect()
        == baseline_df.where("doc_id > 0").collect()
    )


def test_empty_input_returns_no_rows(no_docs):
    assert rows(queries.mix_by_temperature(no_docs)) == []


def test_query_plan_has_one_shuffle_and_no_python_operators(spark, medium_tables):
    mixed_df = queries.mixed_sources(spark, medium_tables)
    plan = physical_plan(mixed_df)
    assert plan.count("- Exchange") == 1
    assert not any(node in plan for node in ("Python", "Pandas", "Arrow", "RDD"))
    assert 850 < mixed_df.count() < 1_150
