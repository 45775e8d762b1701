"""Fit k-means for multiple cluster counts and restarts at once.

An elbow curve needs a hundred runs. MLlib fits one run at a time with a pass over the data per
iteration, which adds up to thousands of passes. Here, all runs share each pass:

1. K-means|| (Bahmani et al., 2012) samples a bounded set of candidates, favouring points far from
   those already sampled, and weights each candidate by the number of points nearest to it.
2. Each run initialises its centroids from the weighted candidates, as MLlib does.
3. Lloyd's algorithm iterates each run to convergence on the full dataset. One pass advances all
   runs: tasks emit partial sums per run and cluster, and Spark aggregates them.
4. Only then is the run with the lowest inertia selected for each cluster count.
"""

import itertools
import math
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row

from tillsight.frames import aggregate, with_positional_names
from tillsight.functions.sql import literal
from tillsight.operators.ranking import top_rows

RESTARTS = 10
SEED = 42
MAX_ITERATIONS = 300

_SAMPLING_ROUNDS = 2
_CANDIDATES_PER_ROUND = 1_000
# Refinement on the candidates stops when an iteration lowers the cost by less than this fraction.
_CANDIDATE_COST_TOLERANCE = 1e-6
# A run has converged when at most this fraction of the points is reassigned to another cluster.
_REASSIGNMENT_TOLERANCE = 0.002
# Inertia has converged when both the total squared centroid shift and the relative drop in inertia
# are within these tolerances. The shift tolerance is the usual one for standardised features.
_CENTROID_SHIFT_TOLERANCE = 1e-4
_INERTIA_TOLERANCE = 1e-3
# Squared distances below this threshold are treated as rounding error.
_ZERO_DISTANCE_TOLERANCE = 1e-18

_SUMS_SCHEMA = (
    "run int, cluster int, size bigint, moved bigint, cost double, "
    "pull array<double>, reach double, farthest array<double>"
)


@dataclass(frozen=True)
class Clustering:
    """A k-means solution in which each point is assigned to its nearest centroid.

    ``inertia`` is the sum of squared distances from each point to its cluster mean. There are
    fewer than k centroids only if there are fewer than k distinct points.
    """

    centres: np.ndarray
    inertia: float


@dataclass(frozen=True)
class _RunState:
    """The state of one run: its next centroids and the clustering they were computed from."""

    k: int
    centres: np.ndarray
    division: Clustering | None = None
    is_done: bool = False


def fit_kmeans(
    points: DataFrame,
    cluster_counts: Collection[int],
    inertia_only: Collection[int] = (),
    restarts: int = RESTARTS,
    seed: int = SEED,
) -> dict[int, Clustering]:
    """Return the best clustering found for each cluster count, or an empty dict for empty input.

    All columns of ``points`` must be features: finite, standardised doubles. The input is scanned
    several times. Runs for the additional counts in ``inertia_only`` stop as soon as their inertia
    converges, even if points are still being reassigned between neighbouring clusters.
    """
    points = with_positional_names(points)
    k_values = sorted({*cluster_counts, *inertia_only})
    candidates, weights = _sample_candidates(
        points, max(_CANDIDATES_PER_ROUND, *k_values), seed
    )
    initial_centroids = {}
    for k in k_values if len(candidates) else []:
        rngs = (
            np.random.default_rng([seed, k, restart]) for restart in range(restarts)
        )
        seed_centroids = (_init_centroids(candidates, weights, k, rng) for rng in rngs)
        initial_centroids[k] = [
            _refine_centroids(candidates, weights, centroids)
            for centroids in seed_centroids
        ]
    return fit_best_clusterings(
        points, initial_centroids, inertia_only={*inertia_only} - {*cluster_counts}
    )


def fit_best_clusterings(
    points: DataFrame,
    initial_centroids: Mapping[int, Sequence[np.ndarray]],
    inertia_only: Collection[int] = (),
    max_iterations: int = MAX_ITERATIONS,
) -> dict[int, Clustering]:
    """Run each initialisation to convergence on all points and keep the best per cluster count.

    Identical initialisations would produce identical iterations, so they are deduplicated.
    """
    unique_runs = {
        (k, centroids.tobytes()): _RunState(k, centroids)
        for k in initial_centroids
        for centroids in initial_centroids[k]
    }
    runs = list(unique_runs.values())
    for _ in range(max_iterations):
        active_ids = [run_id for run_id, run in enumerate(runs) if not run.is_done]
        if not active_ids:
            break
        stats_by_run = _lloyd_pass(points, [runs[run_id] for run_id in active_ids])
        for run_id, cluster_stats in zip(active_ids, stats_by_run, strict=True):
            runs[run_id] = _update_run(
                runs[run_id], cluster_stats, runs[run_id].k in inertia_only
            )
    # Round the inertia: Spark's summation order changes the last digits for identical clusterings.
    ranked_runs = sorted(runs, key=lambda run: float(f"{run.division.inertia:.9e}"))
    return {
        k: next(run.division for run in ranked_runs if run.k == k)
        for k in initial_centroids
    }


def _sample_candidates(
    points: DataFrame, samples_per_round: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample candidates and return the mean and count of the points nearest to each one.

    Each round selects the points with the smallest sampling keys. A key is a hash-seeded
    exponential variate divided by the squared distance to the nearest earlier sample, so the
    sample does not depend on how the points are partitioned.
    """
    features = points.columns
    drawn = np.empty((0, len(features)))
    for round_index in range(_SAMPLING_ROUNDS):
        hash_expr = f"xxhash64({literal(seed)}, {round_index}, {', '.join(f'float({x})' for x in features)})"
        uniform_expr = f"(shiftrightunsigned({hash_expr}, 11) + 1) / pow(2, 53)"
        keyed_df = points.selectExpr("*", f"-ln({uniform_expr}) AS wait")
        partition_samples_df = keyed_df.mapInArrow(
            partial(_sample_partition, drawn, samples_per_round), keyed_df.schema
        ).distinct()
        samples = top_rows(
            partition_samples_df, ["wait", *features], samples_per_round, "turn"
        ).toArrow()
        drawn = np.vstack(
            [drawn, _to_feature_matrix(samples.sort_by("turn").select(features))]
        )
        if len(samples) < samples_per_round:
            break
    if not len(drawn):
        return drawn, np.empty(0)
    (cluster_stats,) = _lloyd_pass(points, [_RunState(len(drawn), drawn)])
    means = [
        drawn[row.cluster] + np.divide(row.pull, row.size) for row in cluster_stats
    ]
    return np.round(means, 10), np.array([row.size for row in cluster_stats], float)


def _sample_partition(
    drawn: np.ndarray, count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's ``count`` distinct points with the smallest weighted sampling keys."""
    reservoir = None
    for batch in filter(len, batches):
        rows = _to_feature_matrix(batch)
        if len(drawn):
            distances = _find_nearest_centroids(rows[:, :-1], drawn)[1]
            rows = rows[distances > 0]
            rows[:, -1] /= distances[distances > 0]
        rows = rows if reservoir is None else np.vstack([reservoir, rows])
        rows = rows[np.lexsort(rows.T)]
        reservoir = rows[np.diff(rows, axis=0, prepend=np.nan).any(axis=1)][:count]
    if reservoir is not None:
        yield pa.record_batch(list(reservoir.T), names=batch.schema.names)


def _init_centroids(
    candidates: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run greedy k-means++: sample a few trials by squared distance, keep the lowest-cost one."""
    selected_indices = [rng.choice(len(candidates), p=weights / weights.sum())]
    min_distances = _squared_distances(candidates, candidates[selected_indices[0]])
    while len(selected_indices) < k and min_distances.any():
        sampling_weights = weights * min_distances
        trial_indices = rng.choice(
            len(candidates),
            size=2 + int(math.log(k)),
            p=sampling_weights / sampling_weights.sum(),
        )
        trial_distances = np.minimum(
            min_distances,
            [
                _squared_distances(candidates, trial)
                for trial in candidates[trial_indices]
            ],
        )
        best_trial = (trial_distances * weights).sum(axis=1).argmin()
        selected_indices.append(trial_indices[best_trial])
        min_distances = trial_distances[best_trial]
    return candidates[selected_indices]


def _refine_centroids(
    candidates: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Run weighted Lloyd iterations on the candidates until the cost converges."""
    weighted_features = candidates.T * weights
    cost = math.inf
    for _ in range(MAX_ITERATIONS):
        labels, distances = _find_nearest_centroids(candidates, centroids)
        previous_cost = cost
        cost = float((weights * distances).sum())
        if cost >= previous_cost * (1 - _CANDIDATE_COST_TOLERANCE):
            break
        sizes = np.bincount(labels, weights)
        sums = np.column_stack(
            [np.bincount(labels, feature) for feature in weighted_features]
        )
        centroids = sums[sizes > 0] / sizes[sizes > 0, None]
    return np.unique(centroids, axis=0)


def _lloyd_pass(points: DataFrame, runs: Sequence[_RunState]) -> list[list[Row]]:
    """Aggregate statistics for each run's non-empty clusters in one pass over all points."""
    offset_sum_exprs = ", ".join(
        f"sum(pull[{axis}])" for axis in range(len(points.columns))
    )
    cluster_stats = aggregate(
        points.mapInArrow(partial(_cluster_sums, runs), _SUMS_SCHEMA),
        ["run", "cluster"],
        "sum(size) AS size",
        "sum(moved) AS moved",
        "sum(cost) AS cost",
        f"array({offset_sum_exprs}) AS pull",
        "max(struct(reach, farthest)) AS outlier",
    ).collect()
    return [
        list(rows)
        for _, rows in itertools.groupby(sorted(cluster_stats), key=lambda row: row.run)
    ]


def _cluster_sums(
    runs: Sequence[_RunState], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign a partition's points to clusters for every run and yield partial sums per cluster.

    ``pull`` sums offsets from the centroid rather than raw coordinates, so the inertia of a tight
    cluster far from the origin is not lost to rounding error.
    """
    for batch in filter(len, batches):
        points, sums_by_run = _to_feature_matrix(batch), []
        for run_id, run in enumerate(runs):
            k = len(run.centres)
            labels, costs = _find_nearest_centroids(points, run.centres)
            previous_labels = (
                labels
                if run.division is None
                else _find_nearest_centroids(points, run.division.centres)[0]
            )
            offsets = points.T - run.centres.T.take(labels, axis=1)
            sums_by_run.append(
                {
                    "run": np.full(k, run_id, np.int32),
                    "cluster": np.arange(k, dtype=np.int32),
                    "size": np.bincount(labels, minlength=k),
                    "moved": np.bincount(
                        labels[labels != previous_labels], minlength=k
                    ),
                    "cost": np.bincount(labels, costs, k),
                    "pull": np.transpose(
                        [
                            np.bincount(labels, axis_offsets, k)
                            for axis_offsets in offsets
                        ]
                    ),
                    "reach": np.full(k, costs.max()),
                    "farthest": np.tile(points[costs.argmax()], (k, 1)),
                }
            )
        sums = {
            name: np.concatenate([run_sums[name] for run_sums in sums_by_run])
            for name in sums_by_run[0]
        }
        columns = {
            name: list(values) if values.ndim > 1 else values
            for name, values in sums.items()
        }
        yield pa.record_batch(columns).filter(sums["size"] > 0)


def _update_run(
    run: _RunState, cluster_stats: Sequence[Row], inertia_only: bool
) -> _RunState:
    """Apply one Lloyd update, or mark the run as done if its assignments have converged.

    A run with fewer than k clusters seeds a new one at the point farthest from its centroid.
    """
    sizes = np.array([row.size for row in cluster_stats])
    max_distance, farthest_point = max(row.outlier for row in cluster_stats)
    needs_new_cluster = (
        len(cluster_stats) < run.k and max_distance > _ZERO_DISTANCE_TOLERANCE
    )
    assignments_converged = (
        run.division is not None
        and len(run.division.centres) == len(cluster_stats)
        and sum(row.moved for row in cluster_stats)
        <= _REASSIGNMENT_TOLERANCE * sizes.sum()
    )
    if assignments_converged and not needs_new_cluster:
        return replace(run, is_done=True)
    centroids = run.centres[[row.cluster for row in cluster_stats]]
    shifts = np.array([row.pull for row in cluster_stats]) / sizes[:, None]
    cost = sum(row.cost for row in cluster_stats)
    cost_reduction = float(sizes @ (shifts**2).sum(axis=1))
    clustering = Clustering(centroids, max(cost - cost_reduction, 0.0))
    if needs_new_cluster:
        return _RunState(
            run.k, np.vstack([centroids + shifts, farthest_point]), clustering
        )
    inertia_converged = (
        shifts**2
    ).sum() <= _CENTROID_SHIFT_TOLERANCE and cost_reduction <= _INERTIA_TOLERANCE * cost
    return _RunState(
        run.k, centroids + shifts, clustering, inertia_only and inertia_converged
    )


def _find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centroid index (the lowest on ties) and squared distance."""
    labels = np.zeros(len(points), np.intp)
    min_distances = np.full(len(points), np.inf)
    for cluster_id, centroid in enumerate(centroids):
        distances = _squared_distances(points, centroid)
        np.maximum(labels, cluster_id * (distances < min_distances), out=labels)
        np.minimum(min_distances, distances, out=min_distances)
    return labels, min_distances


def _squared_distances(points: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    offsets = points.T - centroid[:, None]
    return np.einsum("fp,fp->p", offsets, offsets)


def _to_feature_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Convert Arrow data to a column-major matrix with one row per point."""
    return np.array([column.to_numpy() for column in table.columns]).T
