"""Strict parsing of date strings into timestamps without a time zone (``TIMESTAMP_NTZ``)."""

import itertools
import re
from collections.abc import Sequence

from tillsight.functions.sql import Sql, literal, literals
from tillsight.functions.strings import strip_whitespace

ISO_DATE = "yyyy-MM-dd"
ISO_TIME = "yyyy-MM-dd HH:mm:ss"
MONTH_FIRST_DATE = "MM/dd/yyyy"
MONTH_FIRST_TIME = "MM/dd/yyyy HH:mm:ss"

STANDARD_FORMATS = (ISO_DATE, ISO_TIME, MONTH_FIRST_DATE, MONTH_FIRST_TIME)

# Candidate formats for columns with no explicit format; ties go to the earlier entry. Each also
# accepts padding and an optional time of day. Two-digit years map to 1969-2068.
COMMON_FORMATS = (
    "yyyy-M-d",
    "M/d/yyyy",
    "d/M/yyyy",
    "M/d/yy",
    "d/M/yy",
    "d.M.yyyy",
    "d.M.yy",
    "d-MMM-yyyy",
)
_LENIENT_FORMATS = (*COMMON_FORMATS, "yyyy/M/d", "M-d-yyyy", "d-M-yyyy")
KNOWN_FORMATS = (*_LENIENT_FORMATS, "yyyy-MM-dd[ ]['T']HH:mm[:ss[.SSSSSS]]['Z']")

MONTH_NAMES = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

# Month label for rows with a missing or unparseable date.
UNDATED_MONTH = "NaT"

_FORMAT_TOKEN = re.compile(r"'[^']*'|([A-Za-z])\1*|.")
# Regexes for the numeric fields and optional sections of a datetime pattern. Year 0 is invalid.
_TOKEN_PATTERNS = {
    "yyyy": r"(?!0000)\d\d\d\d",
    **{letter: r"\d\d?" for letter in "MdHms"},
    **{letter * 2: r"\d\d" for letter in "MdHms"},
    "[": "(?:",
    "]": ")?",
}
_FIELD_PATTERNS = {
    "yyyy": r"(?<year>(?!0000)\d{4})",
    "yy": r"(?<year>\d\d)",
    "M": r"(?<month>\d\d?)",
    "MMM": "[A-Za-z]{3}",
    "d": r"(?<day>\d\d?)",
}
_TIME_OF_DAY = r"(?:[ T](?<time>\d\d?:\d\d(?::\d\d)?)Z?)?"


def parse_timestamp(text: Sql, formats: Sequence[str] = STANDARD_FORMATS) -> Sql:
    """Parse ``text`` with the first format that matches exactly, or return null if none does.

    Formats are ``KNOWN_FORMATS`` or Spark datetime patterns without a time zone. The result is
    independent of the session time zone.
    """
    parse_exprs = [] if formats else ["cast(NULL AS TIMESTAMP_NTZ)"]
    for is_standard, group in itertools.groupby(formats, STANDARD_FORMATS.__contains__):
        if is_standard:
            parse_exprs.append(_cast_standard(text, list(group)))
        else:
            parse_exprs.extend(
                (_cast_lenient if form in _LENIENT_FORMATS else _parse_pattern)(
                    text, form
                )
                for form in group
            )
    return f"coalesce({', '.join(parse_exprs)})"


def month_label(timestamp: Sql) -> Sql:
    """Format a timestamp as ``yyyy-MM``, falling back to ``UNDATED_MONTH`` for nulls."""
    return f"coalesce(left(string(date({timestamp})), 7), {literal(UNDATED_MONTH)})"


def _cast_standard(text: Sql, formats: Sequence[str]) -> Sql:
    """Validate with a regex, then cast, which is several times faster than a pattern parser."""
    year = f"substr({text}, 7, 4)"
    month = f"substr({text}, 1, 2)"
    day = f"substr({text}, 4, 2)"
    reordered = f"concat({year}, '-', {month}, '-', {day}, substr({text}, 11))"
    iso_exprs = {
        (ISO_DATE, ISO_TIME): text,
        (MONTH_FIRST_DATE, MONTH_FIRST_TIME): reordered,
    }
    branches = [f"WHEN {text} < '0' OR {text} >= ':' THEN NULL"]
    for format_group, iso_text in iso_exprs.items():
        if requested := [form for form in formats if form in format_group]:
            branches.append(
                f"WHEN {_matches_format_layout(text, requested)} THEN {iso_text}"
            )
    return f"try_cast(CASE {' '.join(branches)} END AS TIMESTAMP_NTZ)"


def _cast_lenient(text: Sql, form: str) -> Sql:
    """Rearrange the date fields into ISO order and cast to ``TIMESTAMP_NTZ``."""
    text = strip_whitespace(text)
    date_regex = _FORMAT_TOKEN.sub(
        lambda m: _FIELD_PATTERNS.get(m[0], re.escape(m[0])), form
    )
    regex = literal(rf"^{date_regex}{_TIME_OF_DAY}\z")
    month = literal("${month}")
    if "MMM" in form:
        month = f"array_position(array({literals(MONTH_NAMES)}), lower(split_part({text}, '-', 2)))"
    replacement = (
        f"concat({literal('${year}-')}, {month}, {literal('-${day} ${time}')})"
    )
    iso_text = f"regexp_replace({text}, {regex}, {replacement})"
    if "yyyy" not in form:
        iso_text = f"concat(if({iso_text} < '69', '20', '19'), {iso_text})"
    return f"try_cast(if({text} RLIKE {regex}, {iso_text}, NULL) AS TIMESTAMP_NTZ)"


def _parse_pattern(text: Sql, form: str) -> Sql:
    """Parse in UTC to avoid daylight saving gaps and overlaps, then drop the time zone.

    Each parse failure throws a costly internal exception, so values are prefiltered by regex.
    """
    utc_text = f"if({_matches_format_layout(text, [form])}, concat({text}, ' Z'), NULL)"
    instant = f"try_to_timestamp({utc_text}, {literal(form + ' X')})"
    return (
        f"timestampadd(MICROSECOND, unix_micros({instant}), TIMESTAMP_NTZ '1970-01-01')"
    )


def _matches_format_layout(text: Sql, formats: Sequence[str]) -> Sql:
    """Check whether the digits and separators in ``text`` match the layout of any format."""

    def token_to_regex(match: re.Match[str]) -> str:
        token = match.group()
        return _TOKEN_PATTERNS.get(
            token, ".*" if token.isalpha() or "'" in token else re.escape(token)
        )

    alternatives = "|".join(_FORMAT_TOKEN.sub(token_to_regex, form) for form in formats)
    anchored_regex = literal(rf"^(?:{alternatives})\z")
    return f"{text} RLIKE {anchored_regex}"
