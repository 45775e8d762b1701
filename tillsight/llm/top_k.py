"""Exact top-k search by inner product, with no-random-access aggregation (Fagin et al., 2001).

Queries and candidates are hash-partitioned into blocks of bounded size, and each block pair is
searched in one task. The per-block results are then merged into each query's global top k.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.frames import require_columns, with_columns
from tillsight.functions.sql import literal, quoted
from tillsight.llm.arrays import concat_ranges
from tillsight.storage import stage

_QUERY_BATCH_SIZE = 64
_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "id": pa.int64(), "score": pa.int64()}
)


def quantize(
    vectors: DataFrame, scale: float = 64, vector_column: str = "embedding"
) -> DataFrame:
    """Replace each component x with ``floor(scale * x)``, or with null if it is not finite."""
    component_expr = (
        f"if(abs(x) < double('inf'), floor({literal(float(scale))} * double(x)), NULL)"
    )
    vector_expr = f"transform({quoted(vector_column)}, x -> {component_expr})"
    return with_columns(vectors, {vector_column: vector_expr})


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    exclude_own: bool = True,
    block_rows: int = 8_192,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's top ``k`` candidates by the inner product of their integer vectors.

    The output has ``query_id``, a 1-based ``rank``, the candidate id and ``score``. Ties are broken
    by ascending id, and ``exclude_own`` skips candidates with the query's id. Rows with a null id,
    vector or component are dropped, and duplicate rows are removed. Shorter vectors are
    zero-padded, and queries with the same id are ranked together. The search fails if scores could
    overflow 64 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    query_df, num_query_blocks = _assign_blocks(
        queries, block_rows // 4 + 1, id_column, vector_column
    )
    candidate_df, num_candidate_blocks = _assign_blocks(
        candidates, block_rows, id_column, vector_column
    )
    query_df = query_df.withColumn(
        "partner", F.expr(f"explode(sequence(0L, {num_candidate_blocks - 1}))")
    )
    candidate_df = candidate_df.withColumn(
        "partner", F.expr(f"explode(sequence(0L, {num_query_blocks - 1}))")
    )
    block_pairs = query_df.groupBy("block", "partner").cogroup(
        candidate_df.groupBy("partner", "block")
    )
    search = partial(_search_block_pair, k=k, exclude_own=exclude_own)
    hits = block_pairs.applyInArrow(search, "query_id bigint, id bigint, score bigint")
    return hits.selectExpr(
        "query_id",
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, id) AS rank",
        f"id AS {quoted(id_column)}",
        "score",
    ).filter(f"rank <= {k}")


def select_top_k_candidates(
    queries: np.ndarray, candidates: np.ndarray, allowed: np.ndarray, k: int
) -> tuple[np.ndarray, int]:
    """Return a mask of each query's top ``k`` allowed candidates, including ties at rank ``k``.

    Each round of sorted access gives every score a lower and an upper bound. A candidate is pruned
    once its upper bound is below the k-th largest lower bound, and a query stops when only ``k``
    candidates remain. Also returns the number of entries read from each sorted list.
    """
    candidate_mask = allowed.copy()
    pending = np.flatnonzero(candidate_mask.sum(axis=1) > k)
    entries_read = 0
    bounds_iter = _read_sorted_lists(candidates)
    while len(pending) and entries_read < len(candidates):
        entries_read, low, high = next(bounds_iter)
        midpoint, width = high + low, high - low
        for start in range(0, len(pending), _QUERY_BATCH_SIZE):
            batch = pending[start : start + _QUERY_BATCH_SIZE]
            batch_mask = candidate_mask[batch]
            active = np.flatnonzero(batch_mask.any(axis=0))
            active = slice(None) if 2 * len(active) > len(candidates) else active
            # Both bounds are doubled so that they remain integers.
            centre = queries[batch] @ midpoint[active].T
            radius = np.abs(queries[batch]) @ width[active].T
            lower = centre - radius
            np.putmask(lower, ~allowed[batch][:, active], lower.min())
            lower.partition(-k, axis=1)
            batch_mask[:, active] &= centre + radius >= lower[:, -k, None]
            candidate_mask[batch] = batch_mask
        pending = pending[np.count_nonzero(candidate_mask[pending], axis=1) > k]
    return candidate_mask, entries_read


def _read_sorted_lists(
    candidates: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Scan each dimension's sorted list, yielding the scan depth and bounds on all components.

    Each round reads half of the remaining entries, from both ends to cover positive and negative
    query weights. An unseen component is bounded by the values at the two scan positions.
    """
    order = np.argsort(candidates, axis=0)
    sorted_lists = np.take_along_axis(candidates, order, axis=0)
    seen = np.zeros_like(candidates)
    is_seen = np.zeros(candidates.shape, bool)
    front, back = 0, len(candidates)
    while front < back:
        step = -(-(back - front) // 4)
        for entries in (slice(front, front + step), slice(back - step, back)):
            np.put_along_axis(seen, order[entries], sorted_lists[entries], axis=0)
            np.put_along_axis(is_seen, order[entries], True, axis=0)
        front, back = front + step, back - step
        low = np.where(is_seen, seen, sorted_lists[front - 1])
        high = np.where(is_seen, seen, sorted_lists[back])
        yield min(2 * front, len(candidates)), low, high


def _search_block_pair(
    asking: pa.Table, block: pa.Table, *, k: int, exclude_own: bool
) -> pa.Table:
    if not len(asking) or not len(block):
        return _HITS_SCHEMA.empty_table()
    query_ids = asking["id"].to_numpy()
    candidate_ids = block["id"].to_numpy()
    vectors = _to_matrix(
        pa.concat_arrays([*asking["vector"].chunks, *block["vector"].chunks])
    )
    queries, candidates = np.split(vectors, [len(asking)])
    dtype = _select_exact_dtype(queries, candidates)
    allowed = (query_ids[:, None] != candidate_ids) | (not exclude_own)
    candidate_mask, _ = select_top_k_candidates(
        queries.astype(dtype), candidates.astype(dtype), allowed, k
    )
    hits = []
    for query_id, query, mask in zip(query_ids, queries, candidate_mask, strict=True):
        selected = np.flatnonzero(mask)
        scores = candidates[selected] @ query
        top_indices = np.lexsort((candidate_ids[selected], -scores))[:k]
        hits.append(
            (
                np.full(len(top_indices), query_id),
                candidate_ids[selected[top_indices]],
                scores[top_indices],
            )
        )
    return pa.table(
        list(map(np.concatenate, zip(*hits, strict=True))), schema=_HITS_SCHEMA
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=1)), np.int64)
    matrix[np.repeat(np.arange(len(lengths)), lengths), concat_ranges(0, lengths)] = (
        vectors.flatten()
    )
    return matrix


def _select_exact_dtype(queries: np.ndarray, candidates: np.ndarray) -> type:
    """Return the fastest dtype that computes every score bound without rounding."""
    magnitudes = [
        np.abs(vectors.astype(float)).clip(1) for vectors in (queries, candidates)
    ]
    max_bound = 4 * magnitudes[0].sum(axis=1).max() * magnitudes[1].max()
    for dtype, exact_bits in ((np.float32, 24), (np.float64, 53), (np.int64, 63)):
        if max_bound < 2**exact_bits:
            return dtype
    raise OverflowError(
        "The inner products may not fit in 64 bits; use a smaller scale."
    )


def _assign_blocks(
    vectors: DataFrame, block_rows: int, id_column: str, vector_column: str
) -> tuple[DataFrame, int]:
    require_columns(vectors, [id_column, vector_column])
    typed_df = vectors.selectExpr(
        f"cast({quoted(id_column)} AS bigint) AS id",
        f"explode(array(cast({quoted(vector_column)} AS array<bigint>))) AS vector",
    )
    valid_df = stage(
        typed_df.filter(
            "id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
        ).distinct()
    )
    num_blocks = max(1, -(-valid_df.count() // block_rows))
    return (
        valid_df.withColumn(
            "block", F.expr(f"pmod(xxhash64(id, vector), {num_blocks})")
        ),
        num_blocks,
    )
