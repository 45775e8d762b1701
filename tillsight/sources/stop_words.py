"""Load stop words from the built-in English list or from a table."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame

from tillsight.frames import collect_bounded

MAX_STOP_WORDS = 100_000

# Modal verbs in Spark's English list that carry sentiment and so are kept in the text.
_STOP_WORD_EXCEPTIONS = "cannot could ought would"
# Fragments of contractions written with a space instead of an apostrophe.
_CONTRACTION_PARTS = (
    "ain aren couldn d didn doesn hadn hasn haven isn ll m ma mightn mustn needn o re shan "
    "shouldn ve wasn weren won wouldn y"
)


def english_stop_words() -> frozenset[str]:
    """Return the default English stop words. Requires an active Spark session."""
    built_in = frozenset(StopWordsRemover.loadDefaultStopWords("english"))
    return built_in.difference(_STOP_WORD_EXCEPTIONS.split()).union(
        _CONTRACTION_PARTS.split()
    )


def collect_stop_words(df: DataFrame) -> frozenset[str]:
    """Collect the non-null values of the ``word`` column to the driver."""
    words = collect_bounded(
        df.selectExpr("string(word) AS word"), MAX_STOP_WORDS, "stop words"
    )
    return frozenset(words["word"].drop_null().to_pylist())
