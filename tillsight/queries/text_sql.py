"""DuckDB SQL equivalents of the text queries."""

from tillsight.queries.rules_sql import WHITESPACE_CHARS, strip


def _normalize_text(text: str) -> str:
    without_urls = (
        f"regexp_replace(lower({text}), '(http|www)[^{WHITESPACE_CHARS}]+', ' ', 'g')"
    )
    return f"regexp_replace({without_urls}, '[[:punct:]]', '', 'g')"


def build_text_cleaning_ctes(source_query: str) -> str:
    """Build the text-cleaning CTEs for a query that returns ``id`` and ``text``.

    The final CTE, ``cleaned``, adds ``tokens``, ``lemmas`` and ``clean_text``.
    """
    return rf"""
    source AS MATERIALIZED ({source_query}),
    pieces AS (
        SELECT id, regexp_extract_all({_normalize_text("text")}, '[^{WHITESPACE_CHARS}]+') AS parts FROM source),
    kept AS MATERIALIZED (
        FROM (SELECT id, generate_subscripts(parts, 1) AS place, unnest(parts) AS token FROM pieces)
        WHERE token NOT IN (FROM stop_words) AND NOT regexp_full_match(token, '\p{{Nd}}+')),
    endings(plural, singular) AS (VALUES
        ('s', ''), ('ses', 's'), ('ves', 'f'), ('xes', 'x'), ('zes', 'z'),
        ('ches', 'ch'), ('shes', 'sh'), ('men', 'man'), ('ies', 'y')),
    spellings AS (SELECT DISTINCT token FROM kept),
    irregular AS (SELECT form AS token, lemma AS candidate FROM noun_lexicon WHERE form != lemma),
    candidates AS (
        SELECT token, token AS candidate FROM spellings
        UNION ALL SELECT * FROM irregular
        UNION ALL SELECT token, left(token, length(token) - length(plural)) || singular
        FROM spellings JOIN endings ON ends_with(token, plural)
        WHERE token NOT IN (SELECT token FROM irregular)),
    chosen AS (
        SELECT token,
            first(candidate ORDER BY length(candidate), candidate != token, candidate) AS lemma
        FROM candidates WHERE candidate IN (SELECT form FROM noun_lexicon WHERE form = lemma)
        GROUP BY token),
    rebuilt AS (
        SELECT id, list(token ORDER BY place) AS tokens,
            list(coalesce(lemma, token) ORDER BY place) AS lemmas
        FROM kept LEFT JOIN chosen USING (token) GROUP BY id),
    cleaned AS MATERIALIZED (
        SELECT source.*, coalesce(tokens, []) AS tokens, coalesce(lemmas, []) AS lemmas,
            coalesce(array_to_string(lemmas, ' '), '') AS clean_text
        FROM source LEFT JOIN rebuilt USING (id))"""


PARSED_REVIEWS = f"""
SELECT line_id, file_name,
    if(split_part(line, ' ', 1) = '__label__2', 'positive', 'negative') AS sentiment,
    line[strpos(line, ' ') + 1:] AS review_text
FROM (SELECT *, {strip("line_text")} AS line FROM review_lines)
WHERE starts_with(line, '__label__') AND contains(line, ' ')
"""

FIRST_REVIEWS = f"""
SELECT line_id, row_number() OVER (ORDER BY line_id) AS record_no, sentiment, review_text
FROM ({PARSED_REVIEWS}) QUALIFY record_no <= 50000
"""

LABELLED_POSTS_ALL_COLUMNS = f"""
SELECT *, lower({strip("sentiment")}) AS label
FROM feedback_posts WHERE post_text IS NOT NULL AND sentiment IS NOT NULL
"""

LABELLED_POSTS = f"SELECT post_id, post_text, label FROM ({LABELLED_POSTS_ALL_COLUMNS})"

LABEL_DISTRIBUTION = f"""
SELECT label, count(*) AS documents,
    row_number() OVER (ORDER BY count(*) DESC, label)::INT AS size_rank,
    (row_number() OVER (ORDER BY label) - 1)::INT AS class_index
FROM ({LABELLED_POSTS_ALL_COLUMNS}) GROUP BY label
"""

NORMALIZED_POSTS = f"""
SELECT post_id, {_normalize_text("post_text")} AS normalized_text
FROM feedback_posts WHERE post_text IS NOT NULL
"""

_POST_CTES = build_text_cleaning_ctes(
    "SELECT post_id AS id, post_text AS text FROM feedback_posts WHERE post_text IS NOT NULL"
)
_REVIEW_CTES = build_text_cleaning_ctes(
    f"SELECT *, line_id AS id, review_text AS text FROM ({PARSED_REVIEWS})"
)

POST_TOKENS = f"WITH {_POST_CTES} SELECT id AS post_id, tokens FROM cleaned"

POST_LEMMAS = f"WITH {_POST_CTES} SELECT id AS post_id, lemmas FROM cleaned"

CLEANED_REVIEWS = (
    f"WITH {_REVIEW_CTES} SELECT line_id, sentiment, clean_text FROM cleaned"
)

TOP_WORDS = f"""
WITH {_REVIEW_CTES}
SELECT sentiment, word, count(*) AS occurrences,
    row_number() OVER (PARTITION BY sentiment ORDER BY count(*) DESC, word)::INT AS word_rank,
    count(*) / max(count(*)) OVER (PARTITION BY sentiment) AS weight
FROM (SELECT sentiment, unnest(lemmas) AS word FROM cleaned)
GROUP BY sentiment, word QUALIFY word_rank <= 200
"""
