"""Split CSV files into records in parallel, even within a single large file.

In multiline mode, Spark's reader assigns each file to a single task. This module reads files as
plain lines instead and merges only the lines that belong to the same record.

Whether a line ends inside quotes depends on whether it began inside them. That state is computed
within fixed-size blocks of lines and propagated between blocks, so the work per task does not grow
with file size.
"""

import re

from pyspark.sql import DataFrame, SparkSession

from tillsight.frames import aggregate, with_costly_columns
from tillsight.functions.sql import Sql, literal
from tillsight.operators.ordered_fill import forward_backward_fill
from tillsight.operators.ranking import with_rank
from tillsight.sources.lines import read_lines
from tillsight.storage import checkpoint, read_file_head

# A quote left open for more lines is treated as malformed, as it would merge the file into one record.
MAX_LINES_PER_RECORD = 1_000_000

_QUOTE = literal('"')
# A quote opens a field only at the field's start; elsewhere it is an ordinary character.
_UNCLOSED_QUOTED_FIELD = r'"(?:[^"]++|"")*+'
_ENDS_INSIDE_QUOTES = (
    rf'^(?:(?:{_UNCLOSED_QUOTED_FIELD}"|(?!"))[^,]*+,)*+{_UNCLOSED_QUOTED_FIELD}\z'
)

_HEADER = rf'^[\r\n]*+(?:(?:{_UNCLOSED_QUOTED_FIELD}")?[^,\r\n]*+,)*+(?:{_UNCLOSED_QUOTED_FIELD}")?[^,\r\n]*+'
_HEAD_BYTES = 2**20


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each CSV record as ``record_id``, ``file_name``, ``record_no`` and ``raw_bytes``.

    A record takes the number of its first line, so headers are record 0. Lines end with LF or CRLF,
    or with a bare CR if the first header does; mixing both kinds of file in one input is an error.
    """
    separator = _detect_line_separator(spark, path)
    lines = read_lines(spark, path, separator).filter("line_no >= 0")
    transitions = checkpoint(_find_quote_transitions(lines))
    if not transitions.filter("opens").isEmpty():
        lines = _merge_multiline_records(
            lines, checkpoint(_map_lines_to_multiline_records(transitions)), separator
        )
    content = r"substr(binary(line), 1, octet_length(line) - int(endswith(line, '\r')))"
    line_ending_error = "raise_error(concat('Lines end otherwise than in the first file in ', file_name))"
    return lines.selectExpr(
        "line_id AS record_id",
        "file_name",
        "line_no AS record_no",
        f"if({_has_mixed_line_endings(separator)}, {line_ending_error}, {content}) AS raw_bytes",
    )


def _detect_line_separator(spark: SparkSession, path: str) -> str:
    for file in sorted(spark.read.text(path).inputFiles()):
        head = read_file_head(spark, file, _HEAD_BYTES).decode(
            "utf-8-sig", errors="ignore"
        )
        if header_match := re.match(rf"{_HEADER}(\r\n|\r|\n)", head):
            return header_match[1][-1]
    return "\n"


def _has_mixed_line_endings(separator: str) -> Sql:
    unsplit_header_pattern = literal(rf"(?s){_HEADER}[\r\n]++.")
    is_unsplit = f"line_no = 0 AND line RLIKE {unsplit_header_pattern}"
    return (
        is_unsplit if separator == "\n" else rf"{is_unsplit} OR startswith(line, '\n')"
    )


def _find_quote_transitions(lines: DataFrame) -> DataFrame:
    """Return each file's first line and every line that can change the quote state.

    ``opens`` is true if the line ends inside quotes when it starts outside them, and ``stays`` is
    true if it ends inside quotes when it starts inside them.
    """
    pattern = literal(_ENDS_INSIDE_QUOTES)
    flagged = with_costly_columns(
        lines.filter(f"line_no = 0 OR contains(line, {_QUOTE})"),
        {
            "opens": f"line RLIKE {pattern}",
            "stays": f"concat({_QUOTE}, line) RLIKE {pattern}",
        },
    )
    return flagged.filter("line_no = 0 OR opens OR NOT stays").drop("line")


def _map_lines_to_multiline_records(transitions: DataFrame) -> DataFrame:
    """Map each ``line_id`` in a multiline record to the record's ``first_line``.

    A transition either sets the quote state or toggles it, so the state after a line follows from
    the last state set and the parity of the toggles since then.
    """
    state_expr = "if(line_no = 0 OR opens = stays, int(opens) + turn, NULL) AS setting"
    numbered = with_rank(transitions, ["line_id"], "turn").selectExpr("*", state_expr)
    record_end_expr = (
        "if((setting + turn) % 2 = 0, struct(file_name, line_id), NULL) AS ending"
    )
    states = forward_backward_fill(numbered, ["setting"], "turn").selectExpr(
        "file_name", "line_id", record_end_expr, "-turn AS backwards"
    )
    inside_quotes = forward_backward_fill(
        checkpoint(states), ["ending"], "backwards"
    ).filter("ending.file_name = file_name AND ending.line_id > line_id")
    group_keys = ["file_name", "ending.line_id AS closing"]
    records = aggregate(inside_quotes, group_keys, "min(line_id) AS first_line")
    quote_error = "raise_error(concat('A quote is not closed in time in ', file_name))"
    last_line = (
        f"if(closing - first_line < {MAX_LINES_PER_RECORD}, closing, {quote_error})"
    )
    return records.selectExpr(
        "first_line", f"explode(sequence(first_line, {last_line})) line_id"
    )


def _merge_multiline_records(
    lines: DataFrame, line_to_record: DataFrame, separator: str
) -> DataFrame:
    merged = aggregate(
        lines.join(line_to_record, "line_id"),
        ["first_line", "file_name"],
        "min(line_no)",
        f"array_join(sort_array(collect_list(struct(line_id, line))).line, {literal(separator)})",
    )
    return lines.join(line_to_record, "line_id", "anti").union(merged)
