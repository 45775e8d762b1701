"""Tests for exact top-k search."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import run_corpus_sql
from tests.support import assert_same_rows, rows
from tillsight.llm import queries, queries_sql
from tillsight.llm.top_k import quantize, select_top_k_candidates, top_k


def brute_force_top_k(vectors: dict[int, list[int]], k: int) -> list[tuple]:
    results = []
    for query_id, query in vectors.items():
        scores = [
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        ranked = enumerate(sorted(scores)[:k], 1)
        results += [
            (query_id, rank, vec_id, -score) for rank, (score, vec_id) in ranked
        ]
    return results


@settings(deadline=None)
@given(st.integers(0, 2**32), st.integers(1, 90), st.integers(1, 6), st.integers(1, 8))
def test_candidates_are_top_k_rows_including_ties(seed, num_vectors, dimensions, k):
    rng = np.random.default_rng(seed)
    query_vectors, block = np.split(
        rng.integers(-4, 5, (70 + num_vectors, dimensions)), [70]
    )
    allowed_mask = rng.random((70, num_vectors)) < 0.9
    scores = np.where(allowed_mask, query_vectors @ block.T, -np.inf)
    kth_scores = np.sort(scores, axis=1)[:, -min(k, num_vectors), None]
    candidate_mask, _ = select_top_k_candidates(
        query_vectors.astype("f4"), block.astype("f4"), allowed_mask, k
    )
    assert np.array_equal(candidate_mask, allowed_mask & (scores >= kth_scores))


def test_scan_stops_early_when_no_other_row_can_qualify():
    block = np.random.default_rng(0).integers(0, 10, (1_000, 4))
    block[:3] += 100
    candidate_mask, entries_read = select_top_k_candidates(
        np.ones((1, 4), int), block, np.ones((1, 1_000), bool), 3
    )
    assert np.flatnonzero(candidate_mask).tolist() == [0, 1, 2] and entries_read <= 500


@pytest.mark.parametrize("largest", [2, 2**29])
def test_block_merge_is_exact_with_ties_or_large_scores(table, largest):
    embeddings = np.random.default_rng(1).integers(-largest, largest, (50, 3))
    vectors = dict(enumerate(embeddings.tolist()))
    df = table("vec_id bigint, embedding array<bigint>", vectors.items())
    assert_same_rows(top_k(df, df, k=4, block_rows=16), brute_force_top_k(vectors, 4))


def test_handles_edge_case_vectors(table):
    invalid_vectors = [None, [None, 1.0], [float("nan"), 1.0], [float("-inf"), 1.0]]
    records = [
        *enumerate([[0.5, -0.01], [0.26], [], *invalid_vectors]),
        (0, [0.5, -0.01]),
        (None, [1.0]),
    ]
    df = table("vec_id bigint, embedding array<float>", records)
    vectors_df = quantize(
        df.selectExpr("*", "1 AS score", "2 AS id", "3 AS block"), scale=4
    )
    assert_same_rows(
        top_k(vectors_df, vectors_df),
        brute_force_top_k({0: [2, -1], 1: [1], 2: []}, 20),
    )
    assert (
        rows(top_k(vectors_df, vectors_df.limit(0)))
        == rows(top_k(vectors_df.limit(0), vectors_df))
        == []
    )


def test_nearest_embeddings_matches_reference_sql(spark, medium_tables):
    expected = run_corpus_sql(queries_sql.NEAREST_EMBEDDINGS, medium_tables)
    assert_same_rows(queries.nearest_embeddings(spark, medium_tables), expected)
