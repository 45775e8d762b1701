"""Tests for incrementally updating token totals with signed deltas."""

from collections import Counter

import pytest

from tests.support import assert_same_rows, rows
from tillsight import storage
from tillsight.llm import token_ledger
from tillsight.llm.token_ledger import TokenLedger, count_tokens
from tillsight.llm.tokens import Tokenizer

COUNTS_SCHEMA = (
    "doc_id bigint, source string, lang string, tokenizer string, tokens bigint"
)
INITIAL_LOAD = [
    (1, "web", "en", "v1", 10),
    (1, "web", "en", "v2", 8),
    (2, "web", "en", "v1", 20),
    (2, "web", "en", "v2", 15),
    (3, "books", None, "v1", 5),
    (3, "books", None, "v1", 5),
    (None, None, "de", "v1", None),
]


@pytest.fixture
def ledger(spark, tmp_path) -> TokenLedger:
    return TokenLedger(spark, str(tmp_path))


def test_totals_reflect_inserts_updates_and_deletes(
    spark, table, ledger, tmp_path, monkeypatch
):
    monkeypatch.setattr(token_ledger, "MAX_JOURNALS", 1)
    ledger.commit("load", table(COUNTS_SCHEMA, INITIAL_LOAD))
    updates = [(2, "news", "fr", "v1", 21), (3, "books", None, "v1", 7)]
    ledger.commit("revise", table(COUNTS_SCHEMA, updates))
    assert ledger.commit(
        3, deleted=table("doc_id bigint", [(1,), (1,), (99,), (None,)])
    )
    reopened = TokenLedger(spark, str(tmp_path))
    assert not reopened.commit("load", table(COUNTS_SCHEMA, INITIAL_LOAD))
    expected = [
        ("web", "en", "v2", 1, 15),
        ("news", "fr", "v1", 1, 21),
        ("books", None, "v1", 1, 7),
        (None, "de", "v1", 1, 0),
    ]
    assert_same_rows(reopened.totals(), expected)
    totals_df = reopened.rollup().filter("all_sources AND all_langs")
    assert rows(totals_df.select("tokenizer", "documents", "tokens")) == [
        ("v1", 3, 28),
        ("v2", 1, 15),
    ]


def test_retry_after_failed_commit_counts_batch_once(table, ledger, monkeypatch):
    def fail(*_):
        raise OSError("The application was lost.")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(storage, "publish_note", fail)
        ledger.commit("load", table(COUNTS_SCHEMA, INITIAL_LOAD[:1]))
    assert rows(ledger.totals()) == []
    assert ledger.commit("load", table(COUNTS_SCHEMA, INITIAL_LOAD[:1]))
    assert rows(ledger.totals()) == [("web", "en", "v1", 1, 10)]


def test_handles_edge_case_rows_and_empty_batches(odd_docs, odd_rows, ledger):
    tokenizer = Tokenizer.load()
    counts_df = count_tokens(odd_docs, tokenizer, lang_column="a.b")
    ledger.commit("nothing", counts_df.limit(0))
    ledger.commit("odd", counts_df)
    tokens_by_source = Counter()
    for source, token_ids in odd_docs.select("source", tokenizer.token_ids()).collect():
        tokens_by_source[source] += len(token_ids)
    expected = [
        (source, "extra", tokenizer.version, doc_count, tokens_by_source[source])
        for source, doc_count in Counter(row[2] for row in odd_rows).items()
    ]
    assert_same_rows(ledger.totals(), expected)


def test_tokenizer_version_changes_with_vocabulary():
    assert (
        Tokenizer("bytes", b"YQ== 0").version != Tokenizer("bytes", b"Yg== 0").version
    )
