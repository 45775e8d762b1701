"""Tests for SimHash fingerprints, covering masks and near-duplicate connected components."""

import random
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as example_settings
from hypothesis import strategies as st

from tests.llm.support import (
    find_hamming_components,
    compute_reference_simhash,
    doc_id_sort_key,
    read_document_texts,
)
from tests.support import assert_same_rows, rows
from tillsight.llm import queries, simhash
from tillsight.llm.components import connected_components


def expected_groups(texts: list[tuple]) -> list[tuple]:
    fingerprints = [
        (doc_id, compute_reference_simhash(text)) for doc_id, text, *_ in texts
    ]
    roots = find_hamming_components({value for _, value in fingerprints}, 3)
    canonical_ids = {}
    for doc_id, value in sorted(
        fingerprints, key=lambda pair: doc_id_sort_key(pair[0])
    ):
        canonical_ids.setdefault(roots[value], doc_id)
    return [
        (doc_id, f"{value:016x}", canonical_ids[roots[value]])
        for doc_id, value in fingerprints
    ]


@example_settings(deadline=None)
@given(
    st.lists(st.text("aAÉé \t\n ", max_size=30), min_size=1, max_size=6),
    st.integers(1, 4),
)
def test_fingerprints_match_reference_simhash(texts, shingle_size):
    actual = (
        simhash.compute_fingerprints(pa.array(texts), shingle_size).view("u8").tolist()
    )
    assert actual == [compute_reference_simhash(text, shingle_size) for text in texts]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_guarantee_collision_within_hamming_radius(radius):
    masks = simhash.build_covering_masks(radius)
    refined_masks = [
        mask | submask
        for mask in masks
        for submask in simhash.build_covering_masks(radius, ~mask)
    ]
    for positions in combinations(range(64), radius):
        diff_bits = sum(1 << position for position in positions)
        assert any(mask & diff_bits == 0 for mask in masks)
        assert any(mask & diff_bits == 0 for mask in refined_masks)
    assert min(mask.bit_count() for mask in refined_masks) >= 48


@pytest.mark.parametrize("plain_bucket", [1, 512])
def test_edges_preserve_connectivity_of_chains_and_dense_clusters(
    table, monkeypatch, plain_bucket
):
    monkeypatch.setattr(simhash, "MAX_PLAIN_BUCKET", plain_bucket)
    rng = random.Random(3)
    random_walk = [0]
    for _ in range(150):
        flipped_bits = rng.sample(range(64), rng.choice([1, 3, 3, 3, 3, 4]))
        random_walk.append(random_walk[-1] ^ sum(1 << bit for bit in flipped_bits))
    cluster = [random_walk[70] ^ rng.getrandbits(14) << 50 for _ in range(80)]
    fingerprints = {value - 2**63 for value in random_walk + cluster}
    edges_df = simhash.build_similarity_edges(
        table("fingerprint bigint", zip(fingerprints)), 3
    )
    expected = [
        (value, root)
        for value, root in find_hamming_components(fingerprints, 3).items()
        if value != root
    ]
    assert_same_rows(connected_components(edges_df), expected)


def test_long_path_forms_single_component(table):
    path = random.Random(5).sample(range(40), 40)
    edges_df = table(
        "node bigint, root bigint", [sorted(pair)[::-1] for pair in zip(path, path[1:])]
    )
    assert_same_rows(
        connected_components(edges_df), [(node, 0) for node in range(1, 40)]
    )


def test_groups_edge_case_rows_and_keeps_one_per_group(odd_docs, odd_rows):
    expected = expected_groups(odd_rows)
    assert_same_rows(simhash.find_near_duplicates(odd_docs), expected)
    deduped_df = simhash.drop_near_duplicates(odd_docs)
    canonical_rows = {
        row
        for row, (doc_id, _, canonical_id) in zip(odd_rows, expected)
        if doc_id == canonical_id
    }
    assert deduped_df.dtypes == odd_docs.dtypes
    assert_same_rows(deduped_df.select(deduped_df.columns[:3]), canonical_rows)


def test_empty_input_returns_no_groups(no_docs):
    assert rows(simhash.find_near_duplicates(no_docs)) == []


def test_query_matches_brute_force(spark, small_tables):
    expected = expected_groups(read_document_texts(small_tables))
    assert_same_rows(queries.near_duplicate_groups(spark, small_tables), expected)
