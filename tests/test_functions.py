"""Tests for row-level SQL expressions, checked against plain Python on edge-case values."""

import math
import random
import re
import string
from datetime import datetime

import pytest

from tests.support import column, settings
from tillsight.functions import dates, numbers, strings, words
from tillsight.functions.sql import literal, quoted

PADDING = "\t\n \N{NO-BREAK SPACE}\N{EM SPACE}\N{IDEOGRAPHIC SPACE}"


@pytest.fixture(scope="module")
def apply(series):
    """Evaluate a SQL expression over column ``x`` for each input value."""

    def evaluate(expression, values, data_type="string"):
        return column(
            series(data_type, values).selectExpr("n", f"{expression} AS y"), "y", "n"
        )

    return evaluate


@pytest.fixture(scope="module")
def check(apply):
    """Assert that a SQL expression over column ``x`` maps each input to its expected output."""

    def assert_cases(expression, cases, data_type="string"):
        assert (
            dict(zip(cases, apply(expression, cases, data_type), strict=True)) == cases
        )

    return assert_cases


def random_texts(fragments, count=500):
    rng = random.Random(1)
    return ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(count)]


def test_sql_literals_round_trip(spark):
    values = [
        "it's \\n \0\n",
        "${env:HOME}",
        "é👍",
        "",
        -(2**63),
        5e-324,
        -math.inf,
        True,
        None,
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_quotes_column_names_with_special_characters(spark):
    name = " a.b`c "
    assert spark.range(1).toDF(name).selectExpr(quoted(name)).columns == [name]


def test_strip_whitespace_matches_python(apply):
    texts = random_texts(
        [*strings.WHITE_SPACE, *"a~é!" * 6, "\N{ZERO WIDTH SPACE}", "👍"]
    )
    assert apply(strings.strip_whitespace("x"), texts) == [
        text.strip() for text in texts
    ]


def test_strip_to_null_converts_blanks_and_lowercase_nan_to_null(check):
    check(
        strings.strip_to_null("x"),
        {PADDING: None, " nan ": None, "NaN": "NaN", " a  B ": "a  B"},
    )


def test_null_if_blank_preserves_non_blank_strings(check):
    check(
        strings.null_if_blank("x"),
        {PADDING: None, "": None, " nan ": " nan ", None: None},
    )


def test_normalizes_gender_values(check):
    cases = {" m ": "Male", "FEMALE": "Female", "nan": "Nan", " ": None, None: None}
    check(
        strings.normalize_gender("x"),
        cases | {"won't  SAY": "Won'T  Say", "é2é": "É2É"},
    )


def test_title_case_matches_python(apply):
    texts = random_texts("aBéÖя -'1_")
    assert apply(strings.to_title_case("x"), texts) == [text.title() for text in texts]


def test_invalid_utf8_decoding_matches_python(apply):
    # Synthetic test data with deliberately invalid UTF-8 sequences.
    rng = random.Random(2)
    fragments = [
        bytes([n]) for n in b"a\x80\x90\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf4\xff"
    ]
    fragments += [text.encode() for text in "é€👍\N{REPLACEMENT CHARACTER}"]
    raw = [b"".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(3000)]
    decoded = apply(strings.decode_valid_utf8("x"), raw, "binary")
    assert decoded == [value.decode(errors="ignore") for value in raw]


def test_parses_only_finite_decimal_numbers(check):
    valid_cases = {
        "-12": -12.0,
        ".5": 0.5,
        "3.": 3.0,
        "4.478e+02": 447.8,
        f"+7{PADDING}": 7.0,
    }
    invalid_inputs = [
        "2f",
        "12d",
        "0x1p3",
        "nan",
        "Infinity",
        "1e999",
        "",
        ".",
        "1 2",
        "$1",
        "1,2",
        "٣",
    ]
    check(numbers.parsed_number("x"), valid_cases | dict.fromkeys(invalid_inputs))


def test_currency_symbols_can_be_ignored(check):
    cases = {"$1,204.50": 1204.5, "$ 5": 5.0, "€5": None, "$": None}
    check(numbers.parsed_number("x", ",$"), cases)


def test_rounds_half_to_even(check):
    check(
        numbers.round_to_two_places("x"),
        {0.125: 0.12, 0.375: 0.38, -0.125: -0.12},
        "double",
    )
    check(
        numbers.percent("x", "20000"),
        {1: 0.0, 3: 0.02, 203: 1.02, 20000: 100.0},
        "bigint",
    )
    check(numbers.percent("x", "0"), {0: None}, "bigint")


def test_parses_only_valid_dates_in_exact_format(check):
    valid_cases = {
        "2024-02-29": datetime(2024, 2, 29),
        "02/03/2024": datetime(2024, 2, 3),
        "12/31/2024 23:59:59": datetime(2024, 12, 31, 23, 59, 59),
        "1582-10-10 00:00:01": datetime(1582, 10, 10, 0, 0, 1),
    }
    invalid_inputs = [
        "2023-02-29",
        "0000-01-01",
        "2024-1-5",
        "2024-01-05\n",
        " 2024-01-05",
        "13/01/2024",
    ]
    invalid_inputs += [
        "2024-01-05T10:00:00",
        "2024-01-05 24:00:00",
        "2024-01-05 10:00",
        "2024",
        "",
    ]
    check(dates.parse_timestamp("x"), valid_cases | dict.fromkeys(invalid_inputs))


def test_formats_are_tried_in_the_given_order(check):
    cases = {"02/03/2024": datetime(2024, 3, 2), "02/13/2024": datetime(2024, 2, 13)}
    check(
        dates.parse_timestamp("x", ["dd/MM/yyyy", "MM/dd/yyyy"]),
        cases | {"2024-01-01": None},
    )


def test_supports_custom_spark_datetime_patterns(check):
    cases = {
        "5 Mar 24 at 1:05 PM": datetime(2024, 3, 5, 13, 5),
        "5 Mar 24": datetime(2024, 3, 5),
    }
    check(
        dates.parse_timestamp("x", ["d MMM yy[ 'at' h:mm a]"]),
        cases | {"5 Mur 24": None},
    )


def test_parses_timestamps_in_session_time_zone_dst_gap(spark, check):
    cases = dict.fromkeys(
        ["31.3.2024 2:30", "2024-03-31 02:30:00"], datetime(2024, 3, 31, 2, 30)
    )
    with settings(spark, {"spark.sql.session.timeZone": "Europe/Oslo"}):
        check(dates.parse_timestamp("x", ["d.M.yyyy H:mm", dates.ISO_TIME]), cases)


def test_normalization_and_tokenization_match_python(apply):
    texts = random_texts(
        [*PADDING, *"HTTP www the Not é ΟΣ İ 3 ٣ ' _ - . … 👍 k".split()], 2000
    )
    texts_without_urls = [re.sub(r"(http|www)\S+", " ", text.lower()) for text in texts]
    normalized_texts = [
        "".join(c for c in text if c not in string.punctuation)
        for text in texts_without_urls
    ]
    assert apply(words.normalized("x"), texts) == normalized_texts

    stop_words = {"the", "not", "don't"}
    assert apply(words.extract_content_tokens("x", stop_words), normalized_texts) == [
        [
            token
            for token in text.split()
            if not (token.isdecimal() or token in stop_words)
        ]
        for text in normalized_texts
    ]
