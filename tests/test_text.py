"""Tests for loading, cleaning and splitting documents. All reviews in this file are synthetic."""

import math
from collections import Counter

import pytest

from tests.support import assert_matches_sql, assert_same_rows, column, rows
from tillsight.operators import lemmas, text
from tillsight.operators.split import stratified_split
from tillsight.queries import text as queries
from tillsight.queries import text_sql
from tillsight.sources.labelled_lines import read_labelled_lines
from tillsight.sources.stop_words import english_stop_words
from tillsight.sources.tables import read_table


@pytest.fixture(scope="module")
def lexicon(table):
    bases = "star box boxe battery mouse glass glasses ax axe axis man men wolf news new bu".split()
    irregular = [
        ("mice", "mouse"),
        ("axes", "axis"),
        ("axes", "axe"),
        ("bus", "omnibus"),
    ]
    return table(
        "form string, lemma string", [(base, base) for base in bases] + irregular
    )


def test_labelled_lines_are_read_in_file_order(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes(
        b"__label__2 Great\xff pens \r\n\nno prefix\n__label__2\n"
    )
    (tmp_path / "b.txt").write_text(
        " __label__22  Fine\n__label__2\tx y\n__label__1 __label__2 z"
    )
    reviews_df = read_labelled_lines(spark, str(tmp_path)).orderBy("line_id")
    assert reviews_df.select("sentiment", "review_text").collect() == [
        ("positive", "Great pens"),
        ("negative", " Fine"),
        ("negative", "y"),
        ("negative", "__label__2 z"),
    ]


def test_missing_column_error_lists_available_columns(table):
    with pytest.raises(ValueError, match=r"mood.*\['body', 'stars'\]"):
        text.labelled_documents(table("body string, stars int", []), "body", "mood")


@pytest.mark.parametrize("max_broadcast_forms", [1000, 1], ids=["lookup", "join"])
def test_lemmatizes_to_shortest_base_noun(series, lexicon, max_broadcast_forms):
    expected = {
        "boxes": "box",
        "batteries": "battery",
        "wolves": "wolf",
        "mice": "mouse",
        "glasses": "glass",
        "axes": "axe",
        "men": "men",
        "bus": "bus",
        "newses": "news",
        "unknowns": "unknowns",
    }
    df = series("array<string>", [list(expected) * 2, [], None])
    lemmatized_df = lemmas.lemmatize_tokens(df, "n", "x", lexicon, max_broadcast_forms)
    assert column(lemmatized_df, "x", "n") == [list(expected.values()) * 2, [], None]


def test_join_and_lookup_produce_same_lemmas(spark, odd_tables):
    df = queries.filter_tokens(spark, odd_tables)
    lexicon_df = read_table(spark, odd_tables, "noun_lexicon")
    joined_df = lemmas.lemmatize_tokens(
        df, "post_id", "tokens", lexicon_df, max_broadcast_forms=10
    )
    assert_same_rows(joined_df, queries.lemmatize_tokens(spark, odd_tables))


def test_cleaning_does_not_truncate_text_or_drop_empty_results(spark, series, lexicon):
    texts = [
        "Don't buy http://x.example NOT well-made, 3.5 stars",
        "The 100!",
        "would " * 10**5,
    ]
    df = text.clean_documents(
        series("string", texts), "n", "x", english_stop_words(), lexicon
    )
    assert column(df, "clean_text", "n") == [
        "dont buy wellmade star",
        "",
        texts[2].strip(),
    ]


def test_top_words_break_ties_alphabetically_including_at_cutoff(table):
    df = table("label string, text string", [("a", "z z y x"), ("a", ""), ("b", "")])
    assert rows(text.label_top_words(df, "label", "text", top=2)) == [
        ("a", "x", 1, 2, 0.5),
        ("a", "z", 2, 1, 1.0),
    ]


@pytest.mark.parametrize(
    "sizes", [[10, 5], [3, 3, 3, 3, 3], [9000, 1, 2, 700], [1], []]
)
def test_split_has_exact_size_and_class_proportions(series, sizes):
    labels = [str(label) for label, size in enumerate(sizes) for _ in range(size)]
    split_rows = stratified_split(series("string", labels), "n", "x").collect()
    test_counts = Counter(row.x for row in split_rows if row.is_test)
    assert sorted(row.n for row in split_rows) == list(range(len(labels)))
    assert test_counts.total() == math.ceil(len(labels) / 5)
    for label, size in enumerate(sizes):
        assert (
            abs(test_counts[str(label)] - size * test_counts.total() / len(labels)) < 1
        )


def test_split_is_deterministic_and_uniform_across_keys(series):
    df = series("string", ["a"] * 10_000)
    keys = column(stratified_split(df, "n", "x").filter("is_test"), "n", "n")
    assert (
        column(
            stratified_split(df.repartition(3), "n", "x").filter("is_test"), "n", "n"
        )
        == keys
    )
    assert (
        column(stratified_split(df, "n", "x", seed=1).filter("is_test"), "n", "n")
        != keys
    )
    for bucket_counts in (
        Counter(n // 2000 for n in keys),
        Counter(n % 5 for n in keys),
    ):
        assert all(340 < count < 460 for count in bucket_counts.values())


def test_split_includes_every_labelled_post(spark, odd_tables):
    split_df = queries.stratified_split(spark, odd_tables)
    labelled_sql = f"SELECT post_id, label FROM ({text_sql.LABELLED_POSTS_ALL_COLUMNS})"
    assert_matches_sql(split_df.drop("is_test"), labelled_sql, odd_tables)
    assert split_df.filter("is_test").count() == math.ceil(split_df.count() / 5)


def test_split_is_proportional_with_skewed_high_cardinality_labels(spark):
    df = spark.range(300_001).selectExpr("id", "if(id % 3 = 0, -1, id % 8000) AS label")
    split = stratified_split(df, "id", "label").selectExpr(
        "label", "1 AS one", "int(is_test) test"
    )
    counts = [row[1:] for row in rows(split.groupBy("label").sum("one", "test"))]
    assert sum(test_count for _, test_count in counts) == 60_001
    assert all(
        abs(test_count - size * 60_001 / 300_001) < 1 for size, test_count in counts
    )
