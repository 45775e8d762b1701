"""Normalisation and tokenisation of free text."""

import re
import string
from collections.abc import Collection

from tillsight.functions.sql import Sql, literal, literals

# A URL runs from 'http' or 'www' to the next whitespace, and may start inside a word.
_URL_PATTERN = r"(?U)(?:http|www)\S+"
_ASCII_PUNCTUATION = f"[{re.escape(string.punctuation)}]"
# A whitespace-delimited token with at least one non-digit character.
_TOKEN = r"(?U)(?<!\S)\d*+\S+"
# Two or more letters, numbers or underscores.
_FEATURE_WORD = r"[\p{L}\p{N}_]{2,}"


def normalized(text: Sql) -> Sql:
    """Lowercase text, replace each URL with a space and remove ASCII punctuation."""
    lowered = f"lower({text})"
    may_have_url = f"contains({lowered}, 'http') OR contains({lowered}, 'www')"
    without_urls = f"if({may_have_url}, regexp_replace({lowered}, {literal(_URL_PATTERN)}, ' '), {lowered})"
    return f"regexp_replace({without_urls}, {literal(_ASCII_PUNCTUATION)}, '')"


def extract_content_tokens(text: Sql, stop_words: Collection[str]) -> Sql:
    """Split text on whitespace, preserving order and dropping stop words and digit-only tokens."""
    tokens = f"regexp_extract_all({text}, {literal(_TOKEN)}, 0)"
    if not stop_words:
        return tokens
    return f"filter({tokens}, token -> token NOT IN ({literals(sorted(stop_words))}))"


def extract_feature_words(text: Sql) -> Sql:
    """Extract the words used to build model features."""
    return f"regexp_extract_all({text}, {literal(_FEATURE_WORD)}, 0)"
