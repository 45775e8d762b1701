"""Text preprocessing, class counts and word frequencies for labelled documents."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.frames import (
    MAX_BROADCAST_ROWS,
    aggregate,
    collect_bounded,
    repartition_for_parallelism,
    with_columns,
)
from tillsight.functions.sql import quoted
from tillsight.functions.strings import normalize_label
from tillsight.functions.words import extract_content_tokens, normalized
from tillsight.operators.columns import drop_missing
from tillsight.operators.lemmas import lemmatize_tokens
from tillsight.operators.ranking import with_rank

TOP_WORDS = 200


def normalize_labels(df: DataFrame, label_col: str) -> DataFrame:
    """Add ``label``: the given column cast to string, trimmed and lowercased."""
    return with_columns(df, {"label": normalize_label(f"string({quoted(label_col)})")})


def labelled_documents(df: DataFrame, text: str, label_col: str) -> DataFrame:
    """Drop rows with a missing text or label and add the normalised ``label`` column."""
    return normalize_labels(drop_missing(df, [text, label_col]), label_col)


def normalize_text(df: DataFrame, text: str) -> DataFrame:
    """Add ``normalized_text``: the lowercased text with URLs and ASCII punctuation removed."""
    return with_columns(df, {"normalized_text": normalized(quoted(text))})


def filter_tokens(df: DataFrame, text: str, stop_words: Collection[str]) -> DataFrame:
    """Tokenise normalised text into a ``tokens`` column, excluding stop words and numbers."""
    return with_columns(
        df, {"tokens": extract_content_tokens(quoted(text), stop_words)}
    )


def clean_documents(
    df: DataFrame,
    key: str,
    text: str,
    stop_words: Collection[str],
    lexicon_df: DataFrame | None,
) -> DataFrame:
    """Replace the text column with ``clean_text``: filtered, lemmatised, space-separated tokens.

    Documents with no remaining tokens are kept with an empty string. Supports streaming DataFrames.
    """
    normalized_df = normalize_text(repartition_for_parallelism(df, key), text)
    tokenized_df = filter_tokens(normalized_df, "normalized_text", stop_words)
    lemmatized_df = lemmatize_tokens(
        tokenized_df.drop(text, "normalized_text"), key, "tokens", lexicon_df
    )
    return with_columns(lemmatized_df, {"clean_text": "array_join(tokens, ' ')"}).drop(
        "tokens"
    )


def class_sizes(df: DataFrame, label_col: str) -> dict[str, int]:
    """Count documents per class, in the code point order used by models and reports."""
    counts_df = aggregate(
        df, [f"{quoted(label_col)} AS label"], "count(*) AS documents"
    )
    table = collect_bounded(counts_df, MAX_BROADCAST_ROWS, "classes").sort_by("label")
    return dict(
        zip(table["label"].to_pylist(), table["documents"].to_pylist(), strict=True)
    )


def distinct_labels(df: DataFrame, label_col: str) -> list[str]:
    """Return the distinct labels in code point order."""
    return list(class_sizes(df, label_col))


def label_distribution(df: DataFrame, label_col: str) -> DataFrame:
    """Return each class's document count, rank by size and index in code point order."""
    counts_df = aggregate(
        df, [f"{quoted(label_col)} AS label"], "count(*) AS documents"
    )
    ranked_df = with_rank(counts_df, [F.desc("documents"), "label"], "size_rank")
    return with_rank(ranked_df, ["label"], "class_rank").selectExpr(
        "label",
        "documents",
        "int(size_rank) AS size_rank",
        "int(class_rank - 1) AS class_index",
    )


def label_top_words(
    df: DataFrame, label_col: str, text: str, top: int = TOP_WORDS
) -> DataFrame:
    """Return each class's top words in cleaned text, weighted relative to its most frequent word.

    Spark applies the rank limit within each task, so no single task has to gather all of a class's words.
    """
    exploded_df = df.selectExpr(
        quoted(label_col), f"explode(split({quoted(text)}, ' ')) AS word"
    )
    words_df = exploded_df.filter("word != ''")
    counts_df = aggregate(
        words_df, [quoted(label_col), "word"], "count(*) AS occurrences"
    )
    frequency_window = (
        f"OVER (PARTITION BY {quoted(label_col)} ORDER BY occurrences DESC, word)"
    )
    return (
        counts_df.selectExpr("*", f"row_number() {frequency_window} AS word_rank")
        .filter(f"word_rank <= {top}")
        .selectExpr("*", f"occurrences / max(occurrences) {frequency_window} AS weight")
    )
