"""Cleaning of manually entered text: whitespace, blanks, case, gender values and invalid UTF-8."""

from tillsight.functions.sql import Sql, literal, literals

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Maps each canonical gender value to its accepted lowercase spellings.
GENDER_SPELLINGS = {"Male": ("m", "male"), "Female": ("f", "female")}

_CASED = r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"

# The well-formed multi-byte sequences of UTF-8 (RFC 3629), one character per byte.
_UTF8_SEQUENCE = (
    r"[\xC2-\xDF][\x80-\xBF]"
    r"|\xE0[\xA0-\xBF][\x80-\xBF]"
    r"|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}"
    r"|\xED[\x80-\x9F][\x80-\xBF]"
    r"|\xF0[\x90-\xBF][\x80-\xBF]{2}"
    r"|[\xF1-\xF3][\x80-\xBF]{3}"
    r"|\xF4[\x80-\x8F][\x80-\xBF]{2}"
)


def strip_whitespace(text: Sql) -> Sql:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` removes only U+0020."""
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def null_if_blank(text: Sql) -> Sql:
    """Convert empty or whitespace-only text to null, leaving other values unchanged."""
    return f"if({strip_whitespace(text)} = '', NULL, {text})"


def strip_to_null(text: Sql) -> Sql:
    """Strip whitespace, returning null if the result is empty or the string ``nan``."""
    stripped = strip_whitespace(text)
    return f"if({stripped} = '' OR {stripped} = 'nan', NULL, {stripped})"


def to_title_case(text: Sql) -> Sql:
    """Capitalise each run of letters, so ``non-binary`` becomes ``Non-Binary``."""
    segments = f"split({text}, {literal(f'(?<!{_CASED})(?={_CASED})')})"
    # Prepend a dummy letter so ``lower`` can treat a sigma right after the capital as word-final.
    lowered_tail = "substr(lower(concat('a', substr(piece, 2))), 2)"
    capitalize_lambda = f"piece -> concat(initcap(left(piece, 1)), {lowered_tail})"
    return f"array_join(transform({segments}, {capitalize_lambda}), '')"


def normalize_gender(text: Sql) -> Sql:
    """Map known spellings to ``Male`` or ``Female`` and blanks to null; title-case the rest."""
    lowered = normalize_label(text)
    when_clauses = " ".join(
        f"WHEN {lowered} IN ({literals(spellings)}) THEN {literal(gender)}"
        for gender, spellings in GENDER_SPELLINGS.items()
    )
    is_blank = f"{lowered} IS NULL OR {lowered} = ''"
    return f"CASE WHEN {is_blank} THEN NULL {when_clauses} ELSE {to_title_case(strip_whitespace(text))} END"


def normalize_label(text: Sql) -> Sql:
    """Strip and lowercase a class label."""
    return f"lower({strip_whitespace(text)})"


def decode_valid_utf8(raw_bytes: Sql) -> Sql:
    """Decode bytes as UTF-8, dropping any byte that is not part of a valid sequence.

    Unlike deleting what ``make_valid_utf8`` inserts, this preserves any U+FFFD in the input.
    """
    text = f"string({raw_bytes})"
    repair_pattern = literal(rf"({_UTF8_SEQUENCE})|[\x80-\xFF]")
    repaired = (
        f"regexp_replace(decode({raw_bytes}, 'ISO-8859-1'), {repair_pattern}, '$1')"
    )
    return (
        f"if(is_valid_utf8({text}), {text}, string(encode({repaired}, 'ISO-8859-1')))"
    )
