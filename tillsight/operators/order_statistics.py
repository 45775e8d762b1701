"""Exact order statistics and quantiles of columns of any size.

Spark's exact ``percentile`` collects every distinct value of a column in one task. This module uses
iterative histogram refinement instead. The first scan counts values in buckets under 1% wide and
records each bucket's min and max. That identifies the bucket containing each requested rank; later
scans split only those buckets. A rank is resolved as soon as it is the first or last of its bucket
or the bucket has a single distinct value, which takes one or two scans for counts and prices and
never more than six. Only partial aggregates are shuffled, so skewed values add no cost.

The size of a column's initial histogram is bounded by the range of a double, regardless of row
count. Later scans collect only the bucket containing each requested rank.
"""

import math
from collections.abc import Hashable, Iterable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.frames import aggregate, create_local_df, unpivot
from tillsight.operators.columns import numeric_expr

QUARTILES = (0.25, 0.5, 0.75)
# Maximum rank error of approximate quantiles, as a fraction of the value count. It is usually met
# by the second scan, regardless of cardinality.
RANK_ERROR = 0.0005

# Buckets per factor e of magnitude in the first scan, and sub-buckets per bucket in later scans.
_BUCKETS_PER_E = 128
_PARTS_PER_BUCKET = 4096
# Makes the log of even the smallest double positive, so only negative values get negative keys.
_LOG_OFFSET = 746

_BUCKET_AGGREGATES = ("count(*) AS rows", "min(value) AS low", "max(value) AS high")

Number = int | float


class _Bucket(NamedTuple):
    group: Hashable
    low: Number
    high: Number
    first_rank: int
    last_rank: int

    def value_at(self, rank: int, tolerance: float) -> Number | None:
        """Return a value within ``tolerance`` ranks of ``rank``, or None if a split is needed."""
        if rank == self.last_rank or self.low == self.high:
            return self.high
        return self.low if rank - self.first_rank <= tolerance else None


class Moments(NamedTuple):
    """Mean, sample standard deviation, minimum and maximum of a set of values."""

    mean: float | None = None
    std: float | None = None
    least: Number | None = None
    greatest: Number | None = None


class _Histogram:
    """Sorted, disjoint buckets that cover all ranks of one group."""

    def __init__(self, group: Hashable, buckets: pa.Table):
        self._group = group
        self._buckets = buckets
        self._starts = np.concatenate([[0], np.cumsum(buckets["rows"].to_numpy())])
        self.size = int(self._starts[-1])

    def bucket_of(self, rank: int) -> _Bucket:
        index = int(np.searchsorted(self._starts, rank, side="right")) - 1
        low = self._buckets["low"][index].as_py()
        high = self._buckets["high"][index].as_py()
        start, next_start = self._starts[index : index + 2].tolist()
        return _Bucket(self._group, low, high, start, next_start - 1)

    def moments(self) -> Moments:
        if not self.size:
            return Moments()
        counts, means, variances = map(
            np.asarray, self._buckets.select(["rows", "mean", "var"])
        )
        mean = float(np.average(means, weights=counts))
        sum_of_squares = float(counts @ (variances + (means - mean) ** 2))
        std = math.sqrt(sum_of_squares / (self.size - 1)) if self.size > 1 else None
        return Moments(
            mean, std, self.bucket_of(0).low, self.bucket_of(self.size - 1).high
        )


class OrderStatistics:
    """Looks up values by rank within each of a small number of groups.

    ``values`` has a non-null ``group`` and a bigint or double ``value`` that is never NaN. The
    constructor runs the first scan, after which ``counts`` and ``missing`` hold each group's
    non-null and null counts.
    """

    def __init__(self, values: DataFrame):
        self._values = values
        self._histograms: dict[Hashable, _Histogram] = {}
        self.missing: dict[Hashable, int] = {}
        magnitude = f"(ln(abs(double(value))) + {_LOG_OFFSET}) * {_BUCKETS_PER_E}"
        bucket_expr = f"if(value = 0, 0, floor(signum(value) * {magnitude}))"
        for group, buckets in _build_initial_histograms(values, bucket_expr).items():
            histogram = _Histogram(group, buckets.drop_null())
            self._histograms[group] = histogram
            self.missing[group] = pc.sum(buckets["rows"]).as_py() - histogram.size
        self.counts = {
            group: histogram.size for group, histogram in self._histograms.items()
        }

    def moments(self, group: Hashable) -> Moments:
        """Return a group's exact moments, derived from the first scan."""
        return (
            self._histograms[group].moments()
            if group in self._histograms
            else Moments()
        )

    def values_at(
        self, ranks: Mapping[Hashable, Iterable[int]], rank_error: float = 0.0
    ) -> dict[Hashable, dict[int, Number]]:
        """Return the values at the given zero-based ranks for each group."""
        results: dict[Hashable, dict[int, Number]] = {group: {} for group in ranks}
        pending = [
            (rank, self._histograms[g].bucket_of(rank))
            for g in ranks
            for rank in ranks[g]
        ]
        while True:
            for rank, b in pending:
                results[b.group][rank] = b.value_at(
                    rank, rank_error * self.counts[b.group]
                )
            pending = [
                (rank, b) for rank, b in pending if results[b.group][rank] is None
            ]
            if not pending:
                return results
            pending = self._narrow(pending)

    def quantiles(
        self,
        groups: Iterable[Hashable],
        probabilities: Sequence[float],
        rank_error: float = 0.0,
    ) -> list[list[float | None]]:
        """Return each group's linearly interpolated quantiles, all None if it has no values."""
        counts = {group: self.counts.get(group, 0) for group in groups}
        ranks = {
            group: [
                rank
                for p in probabilities
                for rank in neighbour_ranks(count, p)
                if count
            ]
            for group, count in counts.items()
        }
        values = self.values_at(ranks, rank_error)
        return [
            [
                interpolate(values[group], count, p) if count else None
                for p in probabilities
            ]
            for group, count in counts.items()
        ]

    def _narrow(
        self, pending: Sequence[tuple[int, _Bucket]]
    ) -> list[tuple[int, _Bucket]]:
        """Split the buckets in one scan and pair each rank with the sub-bucket containing it."""
        bucket_ranks: dict[_Bucket, list[int]] = {}
        for rank, bucket in pending:
            bucket_ranks.setdefault(bucket, []).append(rank)
        dtypes = dict(self._values.dtypes)
        parents = create_local_df(
            self._values.sparkSession,
            [
                (i, *bucket[:4], bucket_ranks[bucket])
                for i, bucket in enumerate(bucket_ranks)
            ],
            f"parent int, group {dtypes['group']}, start {dtypes['value']}, stop {dtypes['value']}, "
            "first_rank bigint, ranks array<bigint>",
        )
        in_range = self._values.join(F.broadcast(parents), "group").filter(
            "value >= start AND value <= stop"
        )
        sub_bucket_expr = (
            f"floor((value - start) / (stop - start) * {_PARTS_PER_BUCKET}) AS part"
        )
        sub_buckets = aggregate(
            in_range, ["parent", sub_bucket_expr], *_BUCKET_AGGREGATES
        ).join(F.broadcast(parents), "parent")
        next_start_expr = (
            "first_rank + sum(rows) OVER (PARTITION BY parent ORDER BY part)"
        )
        matched_buckets = (
            sub_buckets.withColumn("following", F.expr(next_start_expr))
            .selectExpr("*", "explode(ranks) AS rank")
            .filter("rank >= following - rows AND rank < following")
            .selectExpr(
                "rank", "group", "low", "high", "following - rows", "following - 1"
            )
        )
        return [(rank, _Bucket(*bucket)) for rank, *bucket in matched_buckets.collect()]


def _build_initial_histograms(
    values: DataFrame, bucket_expr: str
) -> dict[Hashable, pa.Table]:
    """Return each group's buckets in ascending order, with count, min, max, mean and variance."""
    bucket_stats = aggregate(
        values,
        ["group", f"{bucket_expr} AS bucket"],
        *_BUCKET_AGGREGATES,
        "avg(value) AS mean",
        "if(min(value) = max(value), 0, var_pop(value)) AS var",
    )
    table = (
        bucket_stats.drop("bucket")
        .toArrow()
        .sort_by([("group", "ascending"), ("low", "ascending")])
    )
    tables, offset = {}, 0
    for group_count in pc.value_counts(table["group"]).to_pylist():
        tables[group_count["values"]] = table.slice(offset, group_count["counts"])
        offset += group_count["counts"]
    return tables


def column_statistics(df: DataFrame, columns: Sequence[str]) -> OrderStatistics:
    """Build order statistics of numeric columns as doubles, grouped by index in ``columns``."""
    unpivoted = unpivot(df, (numeric_expr(df, name) for name in columns), "double")
    return OrderStatistics(unpivoted.withColumnRenamed("position", "group"))


def neighbour_ranks(count: int, probability: float) -> tuple[int, int]:
    """Return the lower and upper ranks that bound a quantile of ``count`` values."""
    position = probability * (count - 1)
    return math.floor(position), math.ceil(position)


def interpolate(values: Mapping[int, float], count: int, probability: float) -> float:
    """Linearly interpolate a quantile from the values at its neighbouring ranks."""
    lower, upper = (values[rank] for rank in neighbour_ranks(count, probability))
    if lower == upper:
        return lower
    fraction = probability * (count - 1) % 1
    return lower * (1 - fraction) + upper * fraction


def column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float = 0.0,
) -> dict[str, list[float | None]]:
    """Compute each column's quantiles, which are exact unless ``rank_error`` is set."""
    quantiles = column_statistics(df, columns).quantiles(
        range(len(columns)), probabilities, rank_error
    )
    return dict(zip(columns, quantiles, strict=True))
