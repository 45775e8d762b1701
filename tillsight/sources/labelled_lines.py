"""Read reviews in fastText format, one per line: ``__label__2 the text``."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.frames import with_columns
from tillsight.functions.sql import literal, quoted
from tillsight.functions.strings import strip_whitespace, decode_valid_utf8
from tillsight.operators.feedback import NEGATIVE, POSITIVE
from tillsight.sources.lines import read_lines

# The prefix shared by all labels, and the only label that marks a positive review.
LABEL_PREFIX = "__label__"
POSITIVE_LABEL = "__label__2"

_LABELLED_LINE_PATTERN = rf"(?U)^\s*+{LABEL_PREFIX}[^ ]*+ \s*+\S"


def parse_labelled_lines(lines: DataFrame, line_column: str = "line_text") -> DataFrame:
    """Replace the line column with ``sentiment`` and ``review_text``, split at the first space.

    Lines missing a label or text are skipped.
    """
    text = strip_whitespace(quoted(line_column))
    is_positive = f"startswith({text}, {literal(POSITIVE_LABEL + ' ')})"
    valid_lines = lines.filter(
        f"{quoted(line_column)} RLIKE {literal(_LABELLED_LINE_PATTERN)}"
    )
    return with_columns(
        valid_lines,
        {
            "sentiment": f"if({is_positive}, {literal(POSITIVE)}, {literal(NEGATIVE)})",
            "review_text": f"substr({text}, instr({text}, ' ') + 1)",
        },
    ).drop(line_column)


def read_labelled_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read reviews from a text file, folder or glob, with ``line_id`` increasing in file order."""
    lines = read_lines(spark, path).selectExpr(
        "line_id", "file_name", f"{decode_valid_utf8('binary(line)')} AS line_text"
    )
    return parse_labelled_lines(lines)
