"""Feature scaling, k-means segmentation and cluster profiling."""

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tillsight.frames import (
    aggregate,
    collect_bounded,
    create_local_df,
    sort_small,
    stack_expr,
    with_columns,
)
from tillsight.functions.numbers import is_finite, round_to_two_places
from tillsight.functions.sql import Sql, literal, quoted
from tillsight.operators.columns import drop_missing
from tillsight.operators.kmeans import RESTARTS, SEED, Clustering, fit_kmeans
from tillsight.storage import checkpoint

CLUSTERS = 4
ELBOW_CLUSTER_COUNTS = range(1, 11)

# Points are small but CPU-intensive, so Spark's size-based partitioning would leave most cores idle.
_POINTS_PER_TASK = 3_000
# A standard deviation this small relative to the mean is treated as floating-point error.
_ROUNDING_TOLERANCE = 1e-14
_MAX_MODEL_ROWS = 100_000


@dataclass(frozen=True)
class Scaler:
    """Z-score scaler using the population standard deviation of rows with all-finite features.

    Constant features scale to 0. MLlib's scaler uses the sample standard deviation instead.
    """

    row_count: int
    moments: dict[str, tuple[float, float]]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "Scaler":
        """Compute each feature's mean and standard deviation in one pass."""
        feature_exprs = [f"double({quoted(name)})" for name in features]
        complete_df = df.where(" AND ".join(map(is_finite, feature_exprs)))
        stat_exprs = (
            f"array(avg({expr}), stddev_pop({expr}))" for expr in feature_exprs
        )
        row_count, *stats = complete_df.selectExpr("count(*)", *stat_exprs).first()
        moments = {}
        for name, (mean, stddev) in zip(features, stats, strict=True):
            has_variance = row_count and math.inf > stddev > _ROUNDING_TOLERANCE * abs(
                mean
            )
            moments[name] = (mean, stddev if has_variance else 0.0)
        return cls(row_count, moments)

    @property
    def is_complete(self) -> Sql:
        """SQL predicate that is true when all of a row's features are finite."""
        return " AND ".join(
            is_finite(f"double({quoted(name)})") for name in self.moments
        )

    @property
    def z_scores(self) -> dict[str, Sql]:
        """SQL expression for each feature's z-score, keyed by ``<feature>_z``."""
        score_exprs = {}
        for name, (mean, stddev) in self.moments.items():
            scaled_expr = (
                f"(double({quoted(name)}) - {literal(mean)}) / {literal(stddev)}"
            )
            score_exprs[f"{name}_z"] = scaled_expr if stddev else "0D"
        return score_exprs

    def transform(self, df: DataFrame) -> DataFrame:
        """Filter to rows with all-finite features and add a ``<feature>_z`` column per feature."""
        return with_columns(df.where(self.is_complete), self.z_scores)


@dataclass(frozen=True)
class Segmentation:
    """K-means clusterings of a table's standardised features, for one or more cluster counts."""

    table: DataFrame
    scaler: Scaler
    clusterings: dict[int, Clustering]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        cluster_counts: Collection[int] = (),
        elbow_counts: Collection[int] = (),
        restarts: int = RESTARTS,
        seed: int = SEED,
    ) -> "Segmentation":
        """Fit k-means for ``cluster_counts`` (segmentation) and ``elbow_counts`` (elbow curve only).

        The input is scanned several times, so materialise it first.
        """
        if min(*cluster_counts, *elbow_counts, restarts) < 1:
            raise ValueError("K-means needs at least one cluster and one start.")
        scaler = Scaler.fit(df, features)
        points_df = scaler.transform(df).selectExpr(*map(quoted, scaler.z_scores))
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        num_partitions = min(scaler.row_count // _POINTS_PER_TASK, parallelism)
        if points_df.rdd.getNumPartitions() < num_partitions:
            points_df = checkpoint(points_df.repartition(num_partitions))
        return cls(
            df,
            scaler,
            fit_kmeans(points_df, cluster_counts, elbow_counts, restarts, seed),
        )

    def segments(self, k: int) -> DataFrame:
        """Return the table with a ``cluster`` column, null if any feature is null or non-finite."""
        cluster_expr = "int(NULL)"
        if self.clusterings:
            cluster_expr = f"{_nearest_centroid_expr(self.scaler, self.clusterings[k].centres)}.cluster"
        return with_columns(self.table, {"cluster": cluster_expr})

    def model(self, k: int) -> DataFrame:
        """Export the scaling and mean z-score per cluster and feature for ``assign_clusters``."""
        mean_exprs = (
            f"avg({quoted(name)}) AS {quoted(name)}" for name in self.scaler.z_scores
        )
        centroids_df = aggregate(
            self.scaler.transform(self.segments(k)), ["cluster"], *mean_exprs
        )
        rows = [
            (*map(literal, (name, *moments)), quoted(f"{name}_z"))
            for name, moments in self.scaler.moments.items()
        ]
        unpivot_expr = stack_expr(
            rows, feature="string", mean="double", deviation="double", centre="double"
        )
        return centroids_df.selectExpr("cluster", unpivot_expr)

    def elbow_curve(self) -> DataFrame:
        """Return the inertia for each fitted cluster count up to the number of points."""
        curve = [
            (k, clustering.inertia)
            for k, clustering in sorted(self.clusterings.items())
            if k <= self.scaler.row_count
        ]
        return create_local_df(self.table.sparkSession, curve, "k int, inertia double")


def standardize(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add a ``<feature>_z`` column per feature, dropping rows with null or non-finite features."""
    return Scaler.fit(df, features).transform(df)


def kmeans_segments(
    df: DataFrame,
    features: Sequence[str],
    k: int = CLUSTERS,
    restarts: int = RESTARTS,
    seed: int = SEED,
) -> DataFrame:
    """Fit k-means on the standardised features and add a ``cluster`` column."""
    return Segmentation.fit(df, features, [k], restarts=restarts, seed=seed).segments(k)


def elbow_curve(
    df: DataFrame,
    features: Sequence[str],
    cluster_counts: Collection[int] = ELBOW_CLUSTER_COUNTS,
    restarts: int = RESTARTS,
    seed: int = SEED,
) -> DataFrame:
    """Compute the within-cluster sum of squares of the standardised features per cluster count."""
    segmentation = Segmentation.fit(
        df, features, elbow_counts=cluster_counts, restarts=restarts, seed=seed
    )
    return segmentation.elbow_curve()


def assign_clusters(df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Add each row's nearest ``cluster`` in a saved model and its ``distance`` in z-score space."""
    model_pdf = collect_bounded(
        model_df, _MAX_MODEL_ROWS, "rows in the model"
    ).to_pandas()
    if model_pdf.empty:
        return with_columns(df, {"cluster": "int(NULL)", "distance": "double(NULL)"})
    scaler = Scaler(
        0, {row.feature: (row.mean, row.deviation) for row in model_pdf.itertuples()}
    )
    centroids = model_pdf.pivot(index="cluster", columns="feature", values="centre")
    nearest_expr = _nearest_centroid_expr(
        scaler, centroids[list(scaler.moments)].to_numpy()
    )
    assignment_exprs = {
        "cluster": f"{nearest_expr}.cluster",
        "distance": f"sqrt({nearest_expr}.squares)",
    }
    return with_columns(df, assignment_exprs)


def cluster_profile(segments_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return each cluster's customer count and measure means, rounded to two decimal places."""
    mean_exprs = (
        f"{round_to_two_places(f'avg({quoted(name)})')} AS {quoted(name)}"
        for name in measures
    )
    assigned_df = drop_missing(segments_df, ["cluster"])
    return sort_small(
        aggregate(assigned_df, ["cluster"], "count(*) AS customers", *mean_exprs),
        "cluster",
    )


def cluster_sizes(segments_df: DataFrame) -> DataFrame:
    """Count the customers in each cluster."""
    return cluster_profile(segments_df, measures=[])


def cluster_scatter(
    segments_df: DataFrame, x: str, y: str, bins: int = 50
) -> DataFrame:
    """Build binned scatter plot data whose size is bounded for any number of customers.

    Customers are counted in a grid of equal-width bins. Each combination of grid cell and cluster
    yields one point at the mean position of its customers.
    """
    assigned_df = drop_missing(segments_df, ["cluster"])
    bound_exprs = (
        f"double({agg}({quoted(axis)}))" for axis in (x, y) for agg in ("min", "max")
    )
    x_min, x_max, y_min, y_max = map(
        literal, assigned_df.selectExpr(*bound_exprs).first()
    )

    def bin_expr(axis: str, low: Sql, high: Sql) -> Sql:
        bucket_expr = f"width_bucket(double({quoted(axis)}), double({low}), double({high}), {bins})"
        return f"int(least(coalesce({bucket_expr}, 1), {bins}) - 1)"

    return aggregate(
        assigned_df,
        [
            "cluster",
            f"{bin_expr(x, x_min, x_max)} AS x_bin",
            f"{bin_expr(y, y_min, y_max)} AS y_bin",
        ],
        "count(*) AS customers",
        f"avg({quoted(x)}) AS {quoted(x)}",
        f"avg({quoted(y)}) AS {quoted(y)}",
    )


def _nearest_centroid_expr(scaler: Scaler, centroids: np.ndarray) -> Sql:
    """Build a struct of the nearest centroid's squared distance (``squares``) and ``cluster`` ID."""
    candidates = []
    for cluster_id, centroid in enumerate(centroids.tolist()):
        coordinate_pairs = zip(scaler.z_scores.values(), centroid, strict=True)
        squared_distance = " + ".join(
            f"power({x} - {literal(c)}, 2)" for x, c in coordinate_pairs
        )
        candidates.append(
            f"struct({squared_distance} AS squares, {cluster_id} AS cluster)"
        )
    return f"if({scaler.is_complete}, array_min(array({', '.join(candidates)})), NULL)"
