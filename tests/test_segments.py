"""Tests for k-means against the best of many converged single-node runs."""

import math

import numpy as np
import pytest

from tests import brute_force
from tests.support import assert_matches_sql, assert_same_rows, column, rows, run_sql
from tillsight.operators import segments
from tillsight.operators.kmeans import fit_best_clusterings
from tillsight.operators.rfm import FEATURES, MEASURES
from tillsight.queries import customers, customers_sql

RNG = np.random.default_rng(11)
POINT_CLOUDS = {
    "one blob": RNG.normal(size=(9000, 3)),
    "long tails": RNG.lognormal(sigma=1.5, size=(9000, 3)),
    "one giant": np.vstack([RNG.random((9000, 3)), [[1e7, 1e7, 1e7]]]),
    "a third equal": np.vstack([RNG.integers(0, 30, (6000, 3)), np.ones((3000, 3))]),
}


@pytest.fixture(scope="module")
def points(table):
    """Return a factory that builds a customer DataFrame with sequential IDs from RFM values."""
    schema = "id bigint, recency double, frequency double, monetary double"
    return lambda values: table(schema, ((n, *row) for n, row in enumerate(values)))


def assert_valid_clustering(df, k=4):
    """Assert no empty clusters, at least 99% nearest-centroid assignments, and low inertia."""
    clustered_pdf = df.where("cluster IS NOT NULL").toPandas()
    scaled = brute_force.z_scores(clustered_pdf[list(FEATURES)].to_numpy(float))
    labels = clustered_pdf.cluster.to_numpy()
    assert set(labels) == set(range(k))
    distances = brute_force.squared_distances(
        scaled, brute_force.cluster_means(scaled, labels)
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    inertia = distances[np.arange(len(labels)), labels].sum()
    assert inertia <= 1.03 * brute_force.compute_best_inertia(scaled, k)


def test_z_scores_use_population_stddev_of_complete_rows(points):
    df = points([(1, 0.1, 5), (3, 0.1, 9), (None, 7, 7), (1, 1, math.inf)]).repartition(
        3
    )
    scaled_df = segments.standardize(df, FEATURES).drop(*FEATURES)
    assert_same_rows(scaled_df, [(0, -1.0, 0.0, -1.0), (1, 1.0, 0.0, 1.0)])


def test_recovers_ground_truth_clusters(points):
    true_labels = np.repeat(np.arange(4), [500, 50, 5, 1])
    centroids = np.array([[0, 0, 0], [10, 0, 20], [20, 20, 0], [30, 20, 20]])
    df = points(
        centroids[true_labels] + RNG.normal(scale=0.01, size=(len(true_labels), 3))
    )
    feature_cols = ["days.idle", "Visits `n`", "spend"]
    clustered_df = segments.kmeans_segments(df.toDF("id", *feature_cols), feature_cols)
    assert column(clustered_df, "cluster", "id") == true_labels.tolist()


@pytest.mark.parametrize("name", POINT_CLOUDS)
def test_clustering_quality_matches_reference(points, name):
    assert_valid_clustering(
        segments.kmeans_segments(points(POINT_CLOUDS[name]), FEATURES)
    )


def test_clustering_is_independent_of_partitioning(points):
    df = points(POINT_CLOUDS["one blob"])
    single_df, multi_df = (
        segments.kmeans_segments(df.repartition(n), FEATURES) for n in (1, 7)
    )
    assert rows(single_df) == rows(multi_df)


def test_best_initialization_is_selected_by_final_inertia(table):
    df = table("x double", zip([0.0, 1.0, 10.0, 11.0, 20.0, 21.0]))
    stuck_init = np.array([[0.0], [1.0], [15.0]])
    slow_init = np.array([[-9.0], [10.0], [31.0]])

    def compute_inertia(*inits: np.ndarray, iterations: int) -> float:
        return fit_best_clusterings(df, {3: inits}, max_iterations=iterations)[
            3
        ].inertia

    assert compute_inertia(stuck_init, iterations=1) < compute_inertia(
        slow_init, iterations=1
    )
    assert compute_inertia(stuck_init, slow_init, iterations=20) == pytest.approx(1.5)


def test_one_cluster_per_distinct_point_when_fewer_than_k(points):
    df = points([(1, 1, 0.1)] * 3 + [(2, 1, 0.7)] * 2 + [(None, 0, 5)])
    assert column(segments.kmeans_segments(df, FEATURES), "cluster", "id") == [
        0,
        0,
        0,
        1,
        1,
        None,
    ]
    curve = column(segments.elbow_curve(df, FEATURES), "inertia", "k")
    assert curve == pytest.approx([10, 0, 0, 0, 0])


def test_separates_nearby_points_despite_extreme_outlier(points):
    df = points([(0, 0, 0), (0, 0, 0), (0, 0, 1), (0, 0, 3), (0, 0, 1e8)])
    clusters = column(segments.kmeans_segments(df, FEATURES), "cluster", "id")
    assert clusters[0] == clusters[1] and sorted(clusters[1:]) == [0, 1, 2, 3]


@pytest.mark.parametrize("tables", ["medium_tables", "odd_tables"])
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (customers.segment_customers, customers_sql.CUSTOMER_RFM),
        (customers.segment_customers_undated, customers_sql.CUSTOMER_RFM_UNDATED),
        (customers.segment_customers_after_cleaning, customers_sql.CAPPED_RFM),
    ],
    ids=["online", "till", "cleaned"],
)
def test_segment_queries(spark, request, tables, query, sql):
    tables = request.getfixturevalue(tables)
    result_df = query(spark, tables)
    assert_matches_sql(result_df.drop("cluster"), sql, tables)
    assert result_df.where("(cluster IS NULL) != (recency IS NULL)").isEmpty()
    assert_valid_clustering(result_df)


def test_elbow_curve_matches_reference(spark, medium_tables):
    scaled = (
        run_sql(customers_sql.STANDARDIZED_RFM, medium_tables)
        .df()
        .iloc[:, 1:]
        .to_numpy()
    )
    curve = dict(customers.elbow_curve(spark, medium_tables).collect())
    assert list(curve) == list(range(1, 11))
    assert curve[1] == pytest.approx(3 * len(scaled), rel=1e-12)
    for k, inertia in curve.items():
        assert inertia == pytest.approx(
            brute_force.compute_best_inertia(scaled, k), rel=0.05
        )


def test_profile_scatter_and_sizes_match_segments(spark, small_tables):
    by_cluster = (
        customers.segment_customers(spark, small_tables).toPandas().groupby("cluster")
    )
    profile_pdf = (
        customers.cluster_profile(spark, small_tables).orderBy("cluster").toPandas()
    )
    assert profile_pdf.customers.tolist() == by_cluster.size().tolist()
    means = by_cluster[list(MEASURES)].mean()
    np.testing.assert_allclose(profile_pdf[list(MEASURES)], means, atol=0.00501)

    scatter_pdf = customers.cluster_scatter(spark, small_tables).toPandas()
    spend = (
        (scatter_pdf.customers * scatter_pdf.monetary)
        .groupby(scatter_pdf.cluster)
        .sum()
    )
    np.testing.assert_allclose(spend, by_cluster.monetary.sum())

    sizes_df = (
        customers.segment_customers_undated(spark, small_tables)
        .groupBy("cluster")
        .count()
    )
    assert_same_rows(customers.cluster_sizes(spark, small_tables), sizes_df)


@pytest.mark.parametrize(
    "query", [customers.segment_customers, customers.segment_customers_after_cleaning]
)
def test_empty_input_returns_no_segments(spark, empty_tables, query):
    assert rows(query(spark, empty_tables)) == []
