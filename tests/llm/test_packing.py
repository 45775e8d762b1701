"""Tests for length bucketing and token-budget batching."""

import os
from collections import Counter, defaultdict
from itertools import combinations

import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import SCHEMA, read_document_texts
from tests.support import rows
from tillsight.llm import packing, queries
from tillsight.llm.tokens import Tokenizer


@pytest.fixture(scope="module")
def encode():
    """Return a reference encoder that loads the same vocabulary with Hugging Face tokenizers."""
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    )
    reference_tokenizer.encode_special_tokens = True
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


def count_padded_tokens(histogram: dict[int, int], boundaries) -> int:
    return sum(
        count * min(boundary for boundary in boundaries if boundary >= length)
        for length, count in histogram.items()
    )


def assert_valid_packing_plan(
    plan: list, expected_lengths: Counter, buckets: int, budget: int
) -> None:
    """Assert that every token is packed exactly once, in the smallest optimal bucket that fits.

    All batches must be full, except for the last one in each bucket.
    """
    doc_lengths = defaultdict(int)
    batches = defaultdict(list)
    boundaries = packing.find_optimal_buckets(
        Counter(row.n_tokens for row in plan), buckets
    )
    for row in sorted(plan, key=lambda row: row.token_start):
        assert row.token_start == doc_lengths[row[:3]]
        doc_lengths[row[:3]] += row.n_tokens
        batches[row.batch_id].append(row)
        assert (
            row.padded_length
            == boundaries[row.bucket]
            == count_padded_tokens({row.n_tokens: 1}, boundaries)
        )
    assert (
        Counter((key[0], length) for key, length in doc_lengths.items())
        == expected_lengths
    )
    assert sorted(batches) == list(range(len(batches)))
    for batch_id, batch_rows in batches.items():
        (padded_length,) = {row.padded_length for row in batch_rows}
        assert sorted(row.slot for row in batch_rows) == list(range(len(batch_rows)))
        is_last = all(
            row.padded_length != padded_length for row in batches.get(batch_id + 1, [])
        )
        assert (
            len(batch_rows) == budget // padded_length
            or is_last
            and len(batch_rows) * padded_length <= budget
        )


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 9), min_size=1, max_size=11),
    st.integers(1, 5),
)
def test_optimal_buckets_minimize_padding(histogram, buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = combinations(shorter_lengths, min(buckets - 1, len(shorter_lengths)))
    min_padded_tokens = min(
        count_padded_tokens(histogram, [*boundaries, max_length])
        for boundaries in candidates
    )
    boundaries = packing.find_optimal_buckets(histogram, buckets)
    assert (
        len(boundaries) <= buckets
        and count_padded_tokens(histogram, boundaries) == min_padded_tokens
    )


def test_edge_case_packing_is_independent_of_slice_size(
    odd_docs, odd_rows, encode, monkeypatch
):
    pack_kwargs = {"max_length": 256, "buckets": 4, "token_budget": 1_000}
    plan = packing.pack(odd_docs, Tokenizer.load(), **pack_kwargs).collect()
    expected_lengths = Counter(
        (doc_id, len(encode(text)) + 1) for doc_id, text, _ in odd_rows
    )
    assert_valid_packing_plan(plan, expected_lengths, buckets=4, budget=1_000)
    monkeypatch.setattr(packing, "_SLICE_SEQUENCES", 8)
    monkeypatch.setattr(packing, "_COPIES_AT_ONCE", 1)
    assert set(
        packing.pack(odd_docs.coalesce(1), Tokenizer.load(), **pack_kwargs).collect()
    ) == set(plan)


def test_materialized_batches_match_document_tokens(table, encode):
    texts = {1: "A text  that is cut,\n\n twice <|endoftext|>", 2: None, None: "Short"}
    docs = table(SCHEMA, [(*row, None) for row in texts.items()] * 2)
    tokenizer = Tokenizer.load()
    plan = packing.pack(docs, tokenizer, max_length=8, buckets=2, token_budget=24)
    batches_df = packing.materialize_batches(
        plan, docs, tokenizer, end_token=50_256, pad_token=-1
    )
    batches = {batch.batch_id: batch for batch in batches_df.collect()}
    for row in plan.collect():
        expected_tokens = [*encode(texts[row.doc_id]), 50_256][row.token_start :][:8]
        assert batches[row.batch_id].lengths[row.slot] == len(expected_tokens)
        assert (
            batches[row.batch_id].token_ids[row.slot]
            == (expected_tokens + [-1] * 8)[: row.padded_length]
        )


def test_token_count_handles_very_long_whitespace_run(table):
    docs = table(SCHEMA, [(1, " " * 2_000_000 + "x", None)])
    assert rows(docs.select(Tokenizer.load().count())) == [(2_000_000,)]


def test_empty_input_returns_no_batches(no_docs):
    assert rows(packing.pack(no_docs, Tokenizer.load())) == []


def test_query_packs_every_document(spark, small_tables, encode):
    texts = read_document_texts(small_tables)
    expected_lengths = Counter(
        (doc_id, len(encode(text)) + 1) for doc_id, text in texts
    )
    assert_valid_packing_plan(
        queries.packed_sequences(spark, small_tables).collect(),
        expected_lengths,
        16,
        65_536,
    )
