"""Test quantiles and ranks against an in-memory sort."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import column, settings
from tillsight.operators.order_statistics import OrderStatistics, column_quantiles
from tillsight.operators.ranking import first_rows, top_rows, with_rank

RNG = np.random.default_rng(3)
PROBABILITIES = [0, 0.01, 0.25, 0.5, 0.75, 1]
SAMPLES = {
    "one value": [4.5],
    "four values": [1.0, 2.0, 3.0, 10.0],
    "both signs": RNG.normal(size=5001),
    "a third equal": np.append(RNG.lognormal(size=4000), [1.25] * 2000),
    "far from zero": 1e15 + RNG.integers(0, 500, 3000),
    "all magnitudes": RNG.choice([-1, 0, 1], 3000)
    * 10.0 ** RNG.uniform(-320, 300, 3000),
    "nested crowds": 1 + RNG.integers(1, 9, 3000) * 10.0 ** -RNG.integers(3, 16, 3000),
}


@pytest.mark.parametrize("name", SAMPLES)
def test_exact_quantiles_match_numpy(series, name):
    df = series("double", [*SAMPLES[name], None, math.nan]).repartition(5)
    expected = np.quantile(SAMPLES[name], PROBABILITIES)
    assert column_quantiles(df, ["x"], PROBABILITIES)["x"] == pytest.approx(
        expected, 1e-14, 0
    )


@pytest.mark.parametrize("name", ["both signs", "a third equal", "far from zero"])
def test_approx_quantiles_are_monotonic_and_within_rank_error(series, name):
    sample = SAMPLES[name]
    estimates = column_quantiles(series("double", sample), ["x"], PROBABILITIES, 0.01)[
        "x"
    ]
    assert estimates == sorted(estimates)
    for p, estimate in zip(PROBABILITIES, estimates, strict=True):
        assert (
            (sample < estimate).mean() - 0.011
            <= p
            <= (sample <= estimate).mean() + 0.011
        )


def test_infinite_values_rank_first_and_last(series):
    df = series("double", [math.inf, 1.0, -math.inf, 2.0, 3.0])
    assert column_quantiles(df, ["x"], [0, 0.5, 1]) == {"x": [-math.inf, 2.0, math.inf]}


@pytest.mark.parametrize("values", [[], [None, math.nan]])
def test_quantiles_are_null_for_empty_or_all_missing_column(series, values):
    assert column_quantiles(series("double", values), ["x"], [0.5]) == {"x": [None]}


def test_bigint_ranks_are_exact_beyond_double_precision(series):
    keys = [-(2**63), *range(2**63 - 40, 2**63)]
    statistics = OrderStatistics(
        series("bigint", keys).selectExpr("'g' AS group", "x AS value")
    )
    assert statistics.values_at({"g": range(len(keys))}) == {"g": dict(enumerate(keys))}


def test_ranks_are_consecutive_across_partitions(spark):
    scores = spark.range(1000).selectExpr("id", "if(id < 400, 0, id % 7) AS score")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked = with_rank(scores, [F.desc("score"), "id"], "rank")
    assert ranked.rdd.getNumPartitions() > 1
    expected = sorted(scores.collect(), key=lambda row: (-row.score, row.id))
    assert column(ranked, "id", "rank") == [row.id for row in expected]
    assert column(ranked, "rank", "rank") == list(range(1, 1001))


@pytest.mark.parametrize("n", [3, 150, 700, 5000])
def test_first_rows_returns_lowest_keys(series, n):
    keys = (RNG.permutation(700) - 90) ** 5
    result = first_rows(series("bigint", keys.tolist()), "x", n)
    assert column(result, "x", "x") == sorted(keys)[:n]


def test_top_rows_is_correct_with_two_stage_merge(spark):
    df = spark.range(0, 40_000, numPartitions=40).selectExpr("id * 7919 % 40000 AS x")
    with settings(spark, {"spark.sql.shuffle.partitions": "1200"}):
        result = top_rows(df, ["x"], 900, "rank").collect()
    assert sorted(result) == [(x, x + 1) for x in range(900)]
