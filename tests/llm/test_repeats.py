"""Tests for byte-level and passage-level substring deduplication."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    SCHEMA,
    run_corpus_sql,
    generate_random_text,
    read_document_texts,
    remove_repeats_brute_force,
    words_of,
)
from tests.support import assert_same_rows, rows
from tillsight.llm import queries, queries_sql, shared_windows
from tillsight.llm.arrays import rebatch_by_key
from tillsight.llm.substring_dedup import equal_windows, remove_repeated_passages
from tillsight.llm.suffix_dedup import (
    build_lcp_array,
    equal_strings,
    remove_repeated_bytes,
    build_suffix_array,
)
from tillsight.llm.texts import Bytes, Words

repetitive_bytes = st.lists(st.sampled_from([0, 1, 97, 255]), max_size=120).map(bytes)


def collect_results(df, size_col: str, kept_col: str) -> list[tuple]:
    result_rows = df.select(
        "doc_id", size_col, "n_removed", "spans", kept_col
    ).collect()
    return [
        (*row[:3], list(map(tuple, row.spans)), row[kept_col]) for row in result_rows
    ]


def group_starts_by_label(starts, labels) -> list[list[int]]:
    groups = defaultdict(list)
    for start, label in sorted(zip(starts, labels, strict=True)):
        groups[label].append(start)
    return sorted(groups.values())


def expected_duplicate_groups(texts, length: int) -> list[list[int]]:
    groups, offset = defaultdict(list), 0
    for tokens in texts:
        for start in range(len(tokens) - length + 1):
            groups[tokens[start : start + length]].append(offset + start)
        offset += len(tokens)
    return sorted(starts for starts in groups.values() if len(starts) > 1)


@settings(deadline=None, max_examples=300)
@given(repetitive_bytes | st.binary(max_size=60), st.sampled_from([1, 3, 9, 20, 200]))
def test_suffix_and_lcp_arrays_match_brute_force(text, depth):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data, depth)
    prefixes = [
        text[start : start + depth].ljust(depth, b"\0") for start in suffix_array
    ]
    assert sorted(suffix_array) == list(range(len(text)))
    assert prefixes == sorted(prefixes)
    expected_lcp = [
        next((i for i in range(depth) if left[i] != right[i]), depth)
        for left, right in zip(prefixes, prefixes[1:])
    ]
    assert build_lcp_array(data, suffix_array, depth)[1:].tolist() == expected_lcp


@settings(deadline=None)
@given(st.lists(repetitive_bytes, min_size=1, max_size=5), st.integers(1, 12))
def test_substring_matches_do_not_cross_document_boundaries(texts, length):
    matches = equal_strings(Bytes.of(pa.array(texts)), length)
    assert group_starts_by_label(*matches) == expected_duplicate_groups(texts, length)


@settings(deadline=None)
@given(
    st.lists(st.text("ab \n", max_size=90), min_size=1, max_size=5), st.integers(1, 7)
)
def test_prefix_doubling_finds_duplicate_windows(texts, length):
    matches = equal_windows(Words.of(pa.array(texts)), length)
    assert group_starts_by_label(*matches) == expected_duplicate_groups(
        list(map(words_of, texts)), length
    )


@given(st.lists(st.integers(0, 5), max_size=30).map(sorted), st.integers(1, 7))
def test_rebatch_splits_only_at_key_boundaries(keys, batch_size):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_size)
    batch_keys = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert sum(batch_keys, []) == keys
    assert all(left[-1] != right[0] for left, right in zip(batch_keys, batch_keys[1:]))


@pytest.mark.parametrize(
    "length, keep_first, crowd", [(200, False, 256), (40, True, 2)]
)
def test_removes_repeated_bytes_from_edge_case_rows(
    odd_docs, odd_rows, monkeypatch, length, keep_first, crowd
):
    monkeypatch.setattr(shared_windows, "MAX_ANCHOR_RUNS", crowd)
    deduped_df = remove_repeated_bytes(odd_docs, length, keep_first)
    texts = [(doc_id, (text or "").encode()) for doc_id, text, _ in odd_rows]
    expected = [
        (*row, bytes(kept_bytes))
        for *row, kept_bytes in remove_repeats_brute_force(texts, length, keep_first)
    ]
    assert_same_rows(collect_results(deduped_df, "n_bytes", "kept_bytes"), expected)
    assert deduped_df.columns.count("spans") == 1 and {"a.b", "tag", "source"} < set(
        deduped_df.columns
    )


@pytest.mark.parametrize("length, keep_first, crowd", [(50, True, 2), (3, False, 256)])
def test_removes_repeated_passages_from_edge_case_rows(
    odd_docs, odd_rows, monkeypatch, length, keep_first, crowd
):
    monkeypatch.setattr(shared_windows, "MAX_ANCHOR_RUNS", crowd)
    deduped_df = remove_repeated_passages(odd_docs, length, keep_first)
    texts = [(doc_id, words_of(text)) for doc_id, text, _ in odd_rows]
    expected = [
        (*row, " ".join(kept_words))
        for *row, kept_words in remove_repeats_brute_force(texts, length, keep_first)
    ]
    assert_same_rows(collect_results(deduped_df, "n_words", "kept_text"), expected)


def test_passage_shared_by_all_documents_does_not_skew_shards(table, monkeypatch):
    rng = random.Random(1)
    passage = generate_random_text(rng, 60)
    texts = [
        (
            doc_id,
            f"{generate_random_text(rng, 50)} {passage} {generate_random_text(rng, 50)}",
        )
        for doc_id in range(900)
    ]

    def match_small_shard(words, length):
        assert len(words.bounds) < 300
        return equal_windows(words, length)

    monkeypatch.setattr(shared_windows, "_MATCH_BYTES", 1)
    matcher = shared_windows.WindowMatcher(50, Words, match_small_shard)
    docs = table(SCHEMA, [(*row, None) for row in texts])
    deduped_df = shared_windows.remove_repeats(
        docs, matcher, True, "doc_id", "text", n="remains.removed"
    )
    expected = remove_repeats_brute_force(
        [(doc_id, words_of(text)) for doc_id, text in texts], 50, True
    )
    assert_same_rows(
        deduped_df.select("doc_id", "n"), [(row[0], row[2]) for row in expected]
    )


@pytest.mark.parametrize("keep_first", [True, False])
def test_recurring_segment_yields_one_row_per_document(table, monkeypatch, keep_first):
    # Synthetic texts with a long run of two alternating words.
    rng = random.Random(2)
    texts = [
        (
            doc_id,
            f"{generate_random_text(rng, 20)} {'tick tock ' * (60 + doc_id)}{generate_random_text(rng, 20)}",
        )
        for doc_id in range(30)
    ]
    original_find_segments = shared_windows._pieces_that_may_repeat
    max_row_counts = []

    def spy_find_segments(*args):
        segments_df = original_find_segments(*args)
        counts_df = segments_df.groupBy("id", "tag", "text_id", "text_tag").count()
        max_row_counts.append(counts_df.selectExpr("max(count)").first()[0])
        return segments_df

    monkeypatch.setattr(shared_windows, "MAX_ANCHOR_RUNS", 2)
    monkeypatch.setattr(shared_windows, "_pieces_that_may_repeat", spy_find_segments)
    deduped_df = remove_repeated_passages(
        table(SCHEMA, [(*row, None) for row in texts]), 50, keep_first
    )
    tokenized_texts = [(doc_id, words_of(text)) for doc_id, text in texts]
    expected = [
        (*row, " ".join(kept_words))
        for *row, kept_words in remove_repeats_brute_force(
            tokenized_texts, 50, keep_first
        )
    ]
    assert_same_rows(collect_results(deduped_df, "n_words", "kept_text"), expected)
    assert max_row_counts == [1, 1, 1]


def test_segment_repeats_are_aggregated_into_one_row():
    segments = pa.record_batch(
        {
            "id": [1, 2, 3, 4],
            "tag": [0, 0, 0, 0],
            "text": [b"a b", b"d e", b"a b c d e", b"x y"],
            "copies": [1, 1, 1, 1],
            "earliest": [10, 20, 30, 40],
        }
    )
    repeats = shared_windows._find_segment_repeats(
        segments, shared_windows.WindowMatcher(2, Words, equal_windows)
    )
    assert repeats["id"].to_pylist() == [1, 2, 3]
    assert [tuple(run.values()) for run in repeats["runs"][2].as_py()] == [
        (0, 1, 10),
        (3, 4, 20),
    ]


def test_empty_input_returns_no_repeats(no_docs):
    assert (
        rows(remove_repeated_bytes(no_docs))
        == rows(remove_repeated_passages(no_docs))
        == []
    )


def test_repeated_bytes_query_matches_brute_force(spark, small_tables):
    texts = [
        (doc_id, text.encode()) for doc_id, text in read_document_texts(small_tables)
    ]
    expected = [
        (*counts, len(spans), hashlib.sha256(bytes(kept_bytes)).hexdigest())
        for *counts, spans, kept_bytes in remove_repeats_brute_force(
            texts, 200, keep_first=False
        )
    ]
    assert_same_rows(queries.repeated_bytes(spark, small_tables), expected)


def test_repeated_passages_query_matches_reference_sql(spark, small_tables):
    expected = run_corpus_sql(queries_sql.REPEATED_PASSAGES, small_tables)
    assert_same_rows(queries.repeated_passages(spark, small_tables), expected)
