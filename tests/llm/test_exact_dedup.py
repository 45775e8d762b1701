"""Tests for perfect hashing and index-based exact deduplication."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.support import SCHEMA, run_corpus_sql, doc_id_sort_key
from tests.support import assert_same_rows, rows
from tillsight.llm import exact_dedup, queries, queries_sql
from tillsight.llm.exact_dedup import (
    build_index,
    drop_exact_duplicates,
    extend_index,
    find_exact_duplicates,
)
from tillsight.llm.perfect_hash import PerfectHash


def group_by_normalized_text(doc_rows) -> dict[str, list[tuple]]:
    groups = defaultdict(list)
    for row in sorted(doc_rows, key=lambda row: doc_id_sort_key(row[0])):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", row[1] or "")].append(row)
    return groups


@pytest.mark.parametrize("count", [0, 1, 2, 65, 20_000])
def test_hash_is_minimal_perfect_and_compact(count):
    keys = np.random.default_rng(count).integers(0, 2**64, (count, 4), np.uint64)
    keys[:, :3] = 7
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert all(-1 <= slot < count for slot in perfect_hash.slots(keys + 1))
    assert 8 * perfect_hash.bits.nbytes <= 4 * count + 128


def test_deduplicates_edge_case_rows_by_text(odd_docs, odd_rows, monkeypatch):
    monkeypatch.setattr(exact_dedup, "SHARD_DIGESTS", 4)
    index = queries.build_history_index(odd_docs)
    groups = group_by_normalized_text(odd_rows)
    expected = [
        (
            row[0],
            group[0][0],
            len(group),
            rank == 0,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, group in groups.items()
        for rank, row in enumerate(group)
    ]
    assert index.count() > 1
    assert_same_rows(find_exact_duplicates(odd_docs, index), expected)
    deduped_df = drop_exact_duplicates(odd_docs, index)
    assert deduped_df.dtypes == odd_docs.dtypes
    assert_same_rows(
        deduped_df.select(deduped_df.columns[:3]),
        [group[0] for group in groups.values()],
    )


def test_saved_index_deduplicates_new_batch(spark, table, tmp_path):
    history = [
        (10, "old  news", None),
        (11, "edited later", None),
        (12, "never again", None),
    ]
    build_index(table(SCHEMA, history)).write.parquet(str(tmp_path / "index"))
    history[1] = (11, "now different", None)
    texts = {
        1: "old news",
        2: "fresh",
        3: "fresh",
        4: "edited later",
        5: "edited\tlater",
    }
    result_df = find_exact_duplicates(
        table(SCHEMA, [(*row, None) for row in texts.items()]),
        spark.read.parquet(str(tmp_path / "index")),
        table(SCHEMA, history),
    )
    assert rows(result_df.drop("text_sha256")) == [
        (1, 10, 1, False),
        (2, 2, 2, True),
        (3, 2, 2, False),
        (4, 4, 2, True),
        (5, 4, 2, False),
    ]


def test_extend_index_preserves_canonical_ids_and_adds_new_texts(
    table, no_docs, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "SHARD_DIGESTS", 2)
    first_batch = table(
        SCHEMA, [(10, "old  news", None), (11, None, None), (None, "lost", None)]
    )
    second_batch = table(
        SCHEMA, [(1, "old news", None), (3, "fresh", None), (2, "fresh", None)]
    )
    index = build_index(no_docs)
    for batch in (first_batch, second_batch, no_docs, second_batch):
        index = extend_index(index, batch)
    texts = ["old news", "", "lost", "fresh", "unseen"]
    third_batch = table(SCHEMA, [(*row, None) for row in enumerate(texts, start=20)])
    result_df = find_exact_duplicates(
        third_batch, index, first_batch.union(second_batch)
    ).select("doc_id", "keep_id")
    assert dict(rows(result_df)) == {20: 10, 21: 11, 22: None, 23: 2, 24: 24}


def test_hash_collisions_do_not_merge_distinct_texts(table, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "_DIGEST", "unhex(sha2(string(length(text)), 256))"
    )
    docs = table(
        SCHEMA, [(*row, None) for row in enumerate(["cat", "dog", "cat", "dog", "owl"])]
    )
    result_df = find_exact_duplicates(docs, build_index(docs.filter("doc_id = 0")))
    assert [row[1:4] for row in rows(result_df)] == [
        (0, 2, True),
        (1, 2, True),
        (0, 2, False),
        (1, 2, False),
        (4, 1, True),
    ]


def test_handles_empty_history_and_empty_batches(table, no_docs):
    index = queries.build_history_index(no_docs)
    assert rows(find_exact_duplicates(no_docs, index)) == []
    docs = table(SCHEMA, [(2, "same", None), (1, "same", None)])
    assert rows(drop_exact_duplicates(docs, index)) == [(1, "same", None)]


def test_query_matches_reference_sql(spark, medium_tables):
    expected = run_corpus_sql(queries_sql.EXACT_COPIES, medium_tables)
    assert_same_rows(queries.exact_copies(spark, medium_tables), expected)
