"""Parsing, rounding and clipping of numbers."""

from tillsight.functions.sql import Sql, literal
from tillsight.functions.strings import WHITE_SPACE

# Decimal or scientific notation only. Spark's cast also accepts '2f', '0x1p3', 'nan' and 'inf'.
NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"


def is_finite(number: Sql) -> Sql:
    """Check that a number is neither infinite nor NaN."""
    return f"abs(double({number})) < double('inf')"


def parsed_number(text: Sql, ignore: str = "") -> Sql:
    """Parse text as a finite double after removing the symbols in ``ignore``; null if invalid."""
    cleaned = text
    for symbol in ignore:
        cleaned = f"replace({cleaned}, {literal(symbol)})"
    padding = r"\p{IsWhite_Space}*+"
    pattern = literal(rf"^{padding}{NUMBER_PATTERN}{padding}\z")
    number = f"""CASE
        WHEN {text} >= 'A' AND {text} < 'z' THEN NULL
        WHEN {cleaned} RLIKE {pattern} THEN double(btrim({cleaned}, {literal(WHITE_SPACE)})) END"""
    return f"if({number} > double('-inf') AND {number} < double('inf'), {number}, NULL)"


def round_to_two_places(number: Sql) -> Sql:
    """Round a double to two decimal places using half-even rounding."""
    return f"rint(({number}) * 100) / 100"


def percent(numerator: Sql, denominator: Sql) -> Sql:
    """Compute a percentage, rounded half-even to two places, or null if the denominator is 0.

    Scaling before the single division avoids floating-point error on exact ties.
    """
    return f"rint(try_divide(double({numerator}) * 10000, {denominator})) / 100"


def clipped(number: Sql, lower: Sql, upper: Sql) -> Sql:
    """Clip a number to the given bounds. Unlike ``least``, this preserves nulls."""
    return (
        f"CASE WHEN {number} < {lower} THEN {lower} "
        f"WHEN {number} > {upper} THEN {upper} ELSE {number} END"
    )
