"""DuckDB SQL builders for the parsing, cleaning and profiling rules shared across queries."""

from collections.abc import Iterable

WHITESPACE_CHARS = r"\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"

# Maps each common date format to a regex for its date part and its ``strptime`` equivalent.
COMMON_DATE_FORMATS = {
    "yyyy-M-d": (r"\d{4}-\d\d?-\d\d?", "%Y-%m-%d"),
    "M/d/yyyy": (r"\d\d?/\d\d?/\d{4}", "%m/%d/%Y"),
    "d/M/yyyy": (r"\d\d?/\d\d?/\d{4}", "%d/%m/%Y"),
    "M/d/yy": (r"\d\d?/\d\d?/\d\d", "%m/%d/%y"),
    "d/M/yy": (r"\d\d?/\d\d?/\d\d", "%d/%m/%y"),
    "d.M.yyyy": (r"\d\d?\.\d\d?\.\d{4}", "%d.%m.%Y"),
    "d.M.yy": (r"\d\d?\.\d\d?\.\d\d", "%d.%m.%y"),
    "d-MMM-yyyy": (r"\d\d?-[A-Za-z]{3}-\d{4}", "%d-%b-%Y"),
}


def strip(text: str) -> str:
    """Trim leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def present(number: str) -> str:
    """Cast a number to double, replacing NaN with null."""
    return f"if(isnan({number}::DOUBLE), NULL, {number}::DOUBLE)"


def number(text: str) -> str:
    """Trim and parse a decimal or scientific-notation number; null if invalid or non-finite."""
    parsed = f"try_cast({strip(text)} AS DOUBLE)"
    return f"if(regexp_full_match({strip(text)}, '{NUMBER_PATTERN}') AND isfinite({parsed}), {parsed}, NULL)"


def money(text: str) -> str:
    """Parse a currency amount with ``number``, ignoring commas and dollar signs."""
    return number(f"translate({text}, ',$', '')")


def parse_strict_timestamp(text: str, fmt: str) -> str:
    """Parse a timestamp; null unless it round-trips exactly through the ``strftime`` format."""
    parsed = f"try_strptime({text}, '{fmt}')"
    return f"if(strftime({parsed}, '{fmt}') = {text} AND year({parsed}) > 0, {parsed}, NULL)"


def typed_timestamp(text: str) -> str:
    """Trim and parse a manually entered ISO or month-first date, with an optional time."""
    formats = (
        date + time for date in ("%Y-%m-%d", "%m/%d/%Y") for time in ("", " %H:%M:%S")
    )
    return f"coalesce({', '.join(parse_strict_timestamp(strip(text), fmt) for fmt in formats)})"


def parse_common_timestamp(text: str, fmt: str) -> str:
    """Trim and parse a date in the given ``COMMON_DATE_FORMATS`` format, with an optional time."""
    pattern, date_fmt = COMMON_DATE_FORMATS[fmt]
    formats = [
        date_fmt + time for time in ("", " %H:%M", " %H:%M:%S", "T%H:%M", "T%H:%M:%S")
    ]
    parsed = f"try_strptime(rtrim({strip(text)}, 'Z'), {formats})"
    is_match = (
        rf"regexp_full_match({strip(text)}, '{pattern}([ T]\d\d?:\d\d(:\d\d)?Z?)?')"
    )
    return f"if({is_match} AND year({parsed}) > 0, {parsed}, NULL)"


def standardize_gender(text: str) -> str:
    """Map known variants to ``Male`` or ``Female`` and blanks to null; title-case other values."""
    tokens = rf"regexp_extract_all({strip(text)}, '\pL+|\PL+')"
    title_cased = (
        f"array_to_string([upper(run[1]) || lower(run[2:]) FOR run IN {tokens}], '')"
    )
    return f"""CASE lower({strip(text)}) WHEN '' THEN NULL
        WHEN 'm' THEN 'Male' WHEN 'male' THEN 'Male'
        WHEN 'f' THEN 'Female' WHEN 'female' THEN 'Female' ELSE {title_cased} END"""


def forward_backward_fill(value: str, order_by: str) -> str:
    """Forward-fill nulls in a column, then backward-fill any that remain."""
    return f"""coalesce(
        last_value({value} IGNORE NULLS) OVER (ORDER BY {order_by}),
        last_value({value} IGNORE NULLS) OVER (ORDER BY {order_by} DESC))"""


def fences(value: str, over_clause: str = "") -> tuple[str, str]:
    """Return a column's lower and upper IQR outlier bounds, as aggregate or window expressions."""
    q1, q3 = (f"quantile_cont({value}, {p}) {over_clause}" for p in (0.25, 0.75))
    return f"{q1} - 1.5 * ({q3} - {q1})", f"{q3} + 1.5 * ({q3} - {q1})"


def capped(value: str) -> str:
    """Clip a column to its IQR outlier bounds, preserving nulls."""
    lower, upper = fences(value, "OVER ()")
    return f"if({value} IS NULL, NULL, least(greatest({value}, {lower}), {upper}))"


def union(queries: Iterable[str]) -> str:
    """Combine queries with ``UNION ALL``."""
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def describe(table: str, columns: Iterable[str], name_alias: str) -> str:
    """Build a query for descriptive statistics of numeric columns."""
    return union(
        f"""SELECT '{column}' AS {name_alias}, count(x) AS value_count, avg(x) AS mean,
            stddev_samp(x) AS std, min(x) AS min_value, quantile_cont(x, 0.25) AS q1,
            quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
        FROM (SELECT {present(column)} AS x FROM {table})""" for column in columns
    )


def parse_schema(schema: str) -> dict[str, str]:
    """Parse a ``name type, name type`` schema string into a mapping of column name to type."""
    return dict(column.split() for column in schema.split(", "))


def nan_to_null(column: str, dtype: str) -> str:
    """Replace NaN with null in a double column; leave other types unchanged."""
    return present(column) if dtype == "double" else column


def build_quality_query(table: str, column_types: dict[str, str]) -> str:
    """Build a query for each column's null count, null percentage and distinct count."""
    return union(
        f"""SELECT '{column}' AS column_name, '{dtype}' AS data_type,
            count(*) - count(x) AS null_count,
            round_even(10000 * null_count / nullif(count(*), 0), 0) / 100 AS null_percent,
            count(DISTINCT x) AS unique_values
        FROM (SELECT {nan_to_null(column, dtype)} AS x FROM {table})"""
        for column, dtype in column_types.items()
    )
