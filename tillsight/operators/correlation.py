"""Pairwise Pearson correlations of numeric columns in one scan, without exploding rows into pairs.

Each task reduces its partition to matrices of centred moments, which Spark then merges per pair.
"""

import itertools
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.frames import aggregate, create_local_df, sort_small
from tillsight.operators.columns import NUMERIC, get_columns_by_type, numeric_expr

_PER_COLUMN_STATS = ("mean", "squares", "low", "high")
_SCHEMA = "pair bigint, rows double, products double, " + ", ".join(
    f"{name}_{side} double" for name in _PER_COLUMN_STATS for side in "xy"
)


class _Moments(NamedTuple):
    """Pairwise statistics: ``[i, j]`` covers column ``i`` where column ``j`` is also non-null."""

    rows: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray
    low: np.ndarray
    high: np.ndarray


def correlation_matrix(df: DataFrame) -> DataFrame:
    """Compute the Pearson correlation for each ordered pair of numeric columns.

    Each pair uses only the rows where both values are present. The coefficient is null if either
    column is constant over those rows.
    """
    columns = get_columns_by_type(df, NUMERIC)
    value_exprs = [
        f"{numeric_expr(df, name)} AS value_{i}" for i, name in enumerate(columns)
    ]
    moments_df = df.selectExpr(*value_exprs or ["double(NULL) AS nothing"]).mapInArrow(
        _compute_partition_moments, _SCHEMA
    )
    pair_window = "OVER (PARTITION BY pair)"
    mean_delta_exprs = (
        f"mean_{side} - sum(rows * mean_{side}) {pair_window} / sum(rows) {pair_window} AS {side}"
        for side in "xy"
    )
    denominator = " * ".join(
        f"sqrt(sum(squares_{side} + rows * {side} * {side}))" for side in "xy"
    )
    coefficient = (
        f"nanvl(try_divide(sum(products + rows * x * y), {denominator}), NULL)"
    )
    correlations_df = aggregate(
        moments_df.selectExpr("*", *mean_delta_exprs),
        ["pair"],
        "bigint(sum(rows)) AS pair_count",
        f"if(min(low_x) < max(high_x) AND min(low_y) < max(high_y), {coefficient}, NULL) AS r",
    )
    pairs = enumerate(itertools.combinations_with_replacement(columns, 2))
    cells = sorted(
        {(pair_id, *cell) for pair_id, (a, b) in pairs for cell in [(a, b), (b, a)]}
    )
    grid_df = create_local_df(
        df.sparkSession, cells, "pair bigint, column_a string, column_b string"
    )
    matrix_df = sort_small(
        grid_df.join(F.broadcast(correlations_df), "pair", "left"),
        "column_a",
        "column_b",
    )
    return matrix_df.selectExpr(
        "column_a",
        "column_b",
        "coalesce(pair_count, 0) AS pair_count",
        "if(column_a = column_b OR abs(r) > 1, signum(r), r) AS correlation",
    )


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    with np.errstate(all="ignore"):
        batch_moments = map(_compute_batch_moments, filter(len, batches))
        if (first := next(batch_moments, None)) is None:
            return
        moments = reduce(_merge_moments, batch_moments, first)
    x, y = np.triu_indices(len(moments.rows))
    pair_stats = {"pair": np.arange(len(x)), "rows": moments.rows[x, y]}
    pair_stats["products"] = moments.products[x, y]
    for name in _PER_COLUMN_STATS:
        matrix = getattr(moments, name)
        pair_stats |= {f"{name}_x": matrix[x, y], f"{name}_y": matrix[y, x]}
    yield pa.record_batch(pair_stats).filter(pair_stats["rows"] > 0)


def _compute_batch_moments(batch: pa.RecordBatch) -> _Moments:
    """Compute a batch's pairwise moments, processing columns with the same null mask together."""
    values = np.array(
        [column.to_numpy(zero_copy_only=False) for column in batch.columns]
    )
    not_null = ~np.isnan(values)
    columns_by_mask: dict[bytes, list[int]] = {}
    for column, mask in enumerate(not_null):
        columns_by_mask.setdefault(mask.tobytes(), []).append(column)
    moments = _Moments(*np.zeros((len(_Moments._fields), len(values), len(values))))
    for columns in columns_by_mask.values():
        pair_mask = not_null & not_null[columns[0]]
        counts = pair_mask.sum(axis=1, keepdims=True)
        mean = values.sum(axis=1, where=pair_mask, keepdims=True) / counts.clip(1)
        centred = np.where(pair_mask, values - mean, 0)
        group_values = np.where(np.isfinite(values[columns]), values[columns], 0)
        group_values -= np.median(group_values, axis=1, keepdims=True)
        correction = (
            centred.sum(axis=1, keepdims=True)
            * (pair_mask @ group_values.T)
            / counts.clip(1)
        )
        moments.rows[:, columns], moments.mean[:, columns] = counts, mean
        moments.squares[:, columns] = np.einsum("ij,ij->i", centred, centred)[:, None]
        moments.products[:, columns] = centred @ group_values.T - correction
        moments.low[:, columns] = values.min(
            axis=1, where=pair_mask, initial=np.inf, keepdims=True
        )
        moments.high[:, columns] = values.max(
            axis=1, where=pair_mask, initial=-np.inf, keepdims=True
        )
    return moments


def _merge_moments(one: _Moments, other: _Moments) -> _Moments:
    counts = one.rows + other.rows
    delta = other.mean - one.mean
    weight = other.rows / counts.clip(1)
    return _Moments(
        counts,
        one.mean + delta * weight,
        one.squares + other.squares + one.rows * weight * delta * delta,
        one.products + other.products + one.rows * weight * delta * delta.T,
        np.minimum(one.low, other.low),
        np.maximum(one.high, other.high),
    )
