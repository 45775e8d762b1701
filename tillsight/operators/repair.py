"""Text column cleaning: blanks, whitespace, gender labels, and dates or numbers stored as text."""

from collections.abc import Callable, Collection, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillsight.frames import (
    aggregate,
    run_concurrently,
    stack_expr,
    unpivot,
    with_columns,
)
from tillsight.functions.dates import STANDARD_FORMATS, parse_timestamp
from tillsight.functions.numbers import parsed_number
from tillsight.functions.sql import Sql, literal, literals, quoted
from tillsight.functions.strings import (
    normalize_gender,
    strip_whitespace,
    strip_to_null,
    null_if_blank,
)
from tillsight.operators.columns import TEXT, get_columns_by_type
from tillsight.operators.date_formats import (
    DateParseResult,
    detect_date_formats,
    try_date_formats,
)

# Column name substrings that identify date and gender columns.
DATE_KEYWORDS = ("date", "time")
GENDER_KEYWORDS = ("gender", "sex")
# Thousands separators and currency symbols, which are ignored when parsing numbers.
NUMBER_FORMATTING_CHARS = ",$"
# Minimum fraction of all rows, including nulls, that must parse for a text column to be converted.
MIN_DATE_PARSE_RATE = 0.5
MIN_NUMBER_PARSE_RATE = 0.7


class ParseRule(NamedTuple):
    """A text parser, its candidate columns and the minimum parse rate required to apply it."""

    parse: Callable[[Sql], Sql]
    columns: Sequence[str]
    min_share: float


class TypeConversion(NamedTuple):
    """The expression that converts a text column, and the fraction of rows it parses."""

    parsed: Sql
    share: float


def gender_columns(df: DataFrame) -> list[str]:
    """Return the text columns whose names contain a gender keyword."""
    return _find_text_columns(df, GENDER_KEYWORDS)


def date_columns(df: DataFrame) -> list[str]:
    """Return the text columns whose names contain a date or time keyword."""
    return _find_text_columns(df, DATE_KEYWORDS)


def blank_to_null(df: DataFrame) -> DataFrame:
    """Replace empty and whitespace-only strings with null, leaving other strings unchanged."""
    return with_columns(
        df,
        {name: null_if_blank(quoted(name)) for name in get_columns_by_type(df, TEXT)},
    )


def trim_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim whitespace, and replace blanks and the string ``nan`` with null."""
    return with_columns(df, {name: strip_to_null(quoted(name)) for name in columns})


def standardize_gender(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Standardise the spellings of male and female, and convert other values to title case."""
    return with_columns(df, {name: normalize_gender(quoted(name)) for name in columns})


def build_date_rule(
    df: DataFrame,
    formats: Sequence[str] = STANDARD_FORMATS,
    min_parse_rate: float = MIN_DATE_PARSE_RATE,
) -> ParseRule:
    """Build a rule that trims text columns with date or time names and parses timestamps."""
    columns = date_columns(df)
    return ParseRule(
        lambda text: parse_timestamp(strip_whitespace(text), formats),
        columns,
        min_parse_rate,
    )


def build_number_rule(
    df: DataFrame, min_parse_rate: float = MIN_NUMBER_PARSE_RATE
) -> ParseRule:
    """Build a rule that parses all text columns as doubles, ignoring commas and dollar signs."""
    parse = partial(parsed_number, ignore=NUMBER_FORMATTING_CHARS)
    return ParseRule(parse, get_columns_by_type(df, TEXT), min_parse_rate)


def infer_type_conversions(
    df: DataFrame, *rules: ParseRule
) -> dict[str, TypeConversion]:
    """For each column, select the first rule that meets its minimum parse rate. Takes one scan."""
    columns = [
        name for name in df.columns if any(name in rule.columns for rule in rules)
    ]
    if not columns:
        return {}

    def parse_rate_expr(rule: ParseRule) -> Sql:
        is_candidate = (
            f"array({literals(name in rule.columns for name in columns)})[position]"
        )
        return f"count({rule.parse(f'if({is_candidate}, value, NULL)')}) / count(*)"

    unpivoted = unpivot(df, map(quoted, columns), "string")
    metrics = aggregate(
        unpivoted,
        ["position"],
        f"array({', '.join(map(parse_rate_expr, rules))}) AS shares",
    )
    conversions: dict[str, TypeConversion] = {}
    for position, parse_rates in sorted(metrics.collect()):
        name = columns[position]
        for rule, parse_rate in zip(rules, parse_rates, strict=True):
            if name in rule.columns and parse_rate >= rule.min_share:
                conversions.setdefault(
                    name, TypeConversion(rule.parse(quoted(name)), parse_rate)
                )
    return conversions


def apply_type_conversions(
    df: DataFrame, conversions: dict[str, TypeConversion]
) -> DataFrame:
    """Convert the given columns to their new types; unparseable values become null."""
    return with_columns(
        df, {name: conversion.parsed for name, conversion in conversions.items()}
    )


def convert_date_columns(
    df: DataFrame,
    formats: Sequence[str] = STANDARD_FORMATS,
    min_parse_rate: float = MIN_DATE_PARSE_RATE,
) -> DataFrame:
    """Convert text columns with date-like names to timestamps if they meet ``min_parse_rate``."""
    return apply_type_conversions(
        df, infer_type_conversions(df, build_date_rule(df, formats, min_parse_rate))
    )


def convert_numeric_columns(
    df: DataFrame, min_parse_rate: float = MIN_NUMBER_PARSE_RATE
) -> DataFrame:
    """Convert text columns to doubles if they meet ``min_parse_rate``."""
    return apply_type_conversions(
        df, infer_type_conversions(df, build_number_rule(df, min_parse_rate))
    )


def repair_text(
    df: DataFrame,
    exclude: Collection[str] = (),
    date_formats: Sequence[str] | None = STANDARD_FORMATS,
) -> tuple[DataFrame, list[DateParseResult]]:
    """Convert date and then numeric columns, standardise genders and trim all other text.

    Without ``date_formats``, each date column uses the single format that parses the most values.
    Also returns the parse result for each candidate date column.
    """
    included = df.drop(*exclude)
    date_candidates = date_columns(included)
    trimmed = with_columns(
        included, {name: strip_whitespace(quoted(name)) for name in date_candidates}
    )
    evaluate_formats = (
        partial(try_date_formats, formats=date_formats)
        if date_formats
        else detect_date_formats
    )
    date_results, conversions = run_concurrently(
        df.sparkSession,
        lambda: evaluate_formats(trimmed, date_candidates),
        lambda: infer_type_conversions(included, build_number_rule(included)),
    )
    for result in date_results:
        parse_rate = result.read_count / max(result.read_count + result.gaps, 1)
        if parse_rate >= MIN_DATE_PARSE_RATE:
            parsed = parse_timestamp(
                strip_whitespace(quoted(result.column_name)), result.formats
            )
            conversions[result.column_name] = TypeConversion(parsed, parse_rate)
    unconverted = included.drop(*conversions)
    genders = gender_columns(unconverted)
    repaired = standardize_gender(apply_type_conversions(df, conversions), genders)
    return (
        trim_text(repaired, get_columns_by_type(unconverted, TEXT, exclude=genders)),
        date_results,
    )


def unpivot_converted_columns(
    df: DataFrame,
    order_key: str,
    conversions: dict[str, TypeConversion],
    value_column: str,
    value_type: str,
) -> DataFrame:
    """Unpivot converted columns to one row per value, so the schema does not depend on the data."""
    rows = [
        (literal(name), quoted(name), literal(conversions[name].share))
        for name in conversions
    ]
    unpivot_expr = stack_expr(
        rows, column_name="string", **{value_column: value_type}, parsed_share="double"
    )
    return df.selectExpr(quoted(order_key), unpivot_expr)


def _find_text_columns(df: DataFrame, keywords: Sequence[str]) -> list[str]:
    return [
        name
        for name in get_columns_by_type(df, TEXT)
        if any(keyword in name.lower() for keyword in keywords)
    ]
