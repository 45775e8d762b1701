"""Detect a date column's format from all of its values and count the values that fail to parse."""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillsight.frames import aggregate, create_local_df, unpivot
from tillsight.functions.dates import KNOWN_FORMATS, parse_timestamp
from tillsight.functions.sql import quoted
from tillsight.functions.strings import null_if_blank
from tillsight.operators.columns import TEMPORAL, has_column_type

logger = logging.getLogger(__name__)


class DateParseResult(NamedTuple):
    """Date parsing statistics for a column. Nulls and blanks count as missing, not as failures."""

    column_name: str
    formats: Sequence[str] = ()
    ambiguous: bool = False
    read_count: int = 0
    unread_count: int = 0
    missing_count: int = 0
    earliest: datetime | None = None
    latest: datetime | None = None

    @property
    def gaps(self) -> int:
        """The number of rows whose date is missing or unparseable."""
        return self.unread_count + self.missing_count


@dataclass(frozen=True)
class DateColumn:
    """A job's optional date column, scanned lazily and at most once.

    Explicit formats are available without the scan, so the report can run alongside the main job.
    """

    table: DataFrame
    name: str | None
    given: Sequence[str] | None = None

    @cached_property
    def readings(self) -> list[DateParseResult]:
        """The column's parse result as a list, empty if there is no date column."""
        return (
            [resolve_date_formats(self.table, self.name, self.given)]
            if self.name
            else []
        )

    def formats(self) -> Sequence[str]:
        """Return the explicit formats, falling back to the detected format."""
        return self.given or [fmt for result in self.readings for fmt in result.formats]

    def report(self) -> DataFrame:
        """Report the formats used and the number of values that failed to parse."""
        return build_date_report(self.table.sparkSession, self.readings)


def detect_date_formats(
    df: DataFrame, columns: Sequence[str], candidates: Sequence[str] = KNOWN_FORMATS
) -> list[DateParseResult]:
    """Detect the format that parses the most values in each column, if any format matches.

    Ties go to the earlier candidate and are flagged as ambiguous.
    """
    return _detect_best_formats(df, columns, [[fmt] for fmt in candidates])


def try_date_formats(
    df: DataFrame, columns: Sequence[str], formats: Sequence[str]
) -> list[DateParseResult]:
    """Return each column's parse result, using the first matching format for each value."""
    return _detect_best_formats(df, columns, [formats])


def resolve_date_formats(
    df: DataFrame, column: str, formats: Sequence[str] | None = None
) -> DateParseResult:
    """Return a date column's parse result using the given formats, or else the detected format.

    Logs the number of parse failures. Raises ``ValueError`` if no formats are given and the column
    has values, but none of them matches a known format.
    """
    if has_column_type(df, column, TEMPORAL):
        row_count, non_null_count = df.selectExpr(
            "count(*)", f"count({quoted(column)})"
        ).first()
        return DateParseResult(
            column, read_count=non_null_count, missing_count=row_count - non_null_count
        )
    format_groups = [formats] if formats else [[fmt] for fmt in KNOWN_FORMATS]
    (result,) = _detect_best_formats(df, [column], format_groups)
    if result.unread_count and not (result.read_count or formats):
        raise ValueError(
            f"No value of the date column {column!r} is in a known format. Name its format with "
            "--date-format, or another column with --role date=COLUMN."
        )
    if result.unread_count:
        logger.warning(
            "%d values of %r are not read as dates.", result.unread_count, column
        )
    if result.ambiguous:
        logger.warning(
            "%r is read as %s, but another format fits too.", column, *result.formats
        )
    return result


def build_date_report(
    spark: SparkSession, results: Iterable[DateParseResult]
) -> DataFrame:
    """Convert date parse results to a report DataFrame."""
    return create_local_df(
        spark,
        [
            (name, " or ".join(formats) or None, *rest)
            for name, formats, *rest in results
        ],
        "column_name string, date_format string, ambiguous boolean, read_count bigint, "
        "unread_count bigint, missing_count bigint, earliest timestamp_ntz, latest timestamp_ntz",
    ).coalesce(1)


def _detect_best_formats(
    df: DataFrame, columns: Sequence[str], format_groups: Sequence[Sequence[str]]
) -> list[DateParseResult]:
    """Select the format group that parses the most values per column, in a single scan.

    With multiple groups, values are deduplicated first. A single group is not worth that shuffle.
    """
    values_df = unpivot(df, map(quoted, columns), "string").selectExpr(
        "*", "1L AS rows"
    )
    if len(format_groups) > 1:
        values_df = aggregate(values_df, ["position", "value"], "count(*) AS rows")
    parse_exprs = ", ".join(
        parse_timestamp("value", formats) for formats in format_groups
    )
    parse_stats = aggregate(
        values_df.selectExpr(
            "*", f"posexplode(array({parse_exprs})) AS (choice, time)"
        ),
        ["position", "choice"],
        "sum(if(time IS NULL, 0, rows)) AS read",
        f"sum(if(time IS NULL AND {null_if_blank('value')} IS NOT NULL, rows, 0))",
        f"sum(if({null_if_blank('value')} IS NULL, rows, 0))",
        "min(time)",
        "max(time)",
    ).collect()
    results = [DateParseResult(name) for name in columns]
    for position in {row.position for row in parse_stats}:
        column_stats = [row for row in parse_stats if row.position == position]
        best, *others = sorted(column_stats, key=lambda row: (-row.read, row.choice))
        is_tied = any(0 < best.read == row.read for row in others)
        formats = format_groups[best.choice] if best.read else ()
        results[position] = DateParseResult(
            columns[position], formats, is_tied, *best[2:]
        )
    return results
