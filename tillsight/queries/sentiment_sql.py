"""DuckDB SQL equivalents of the sentiment queries.

Logistic regression has no SQL equivalent; tests check it against an exact solution.
"""

from tillsight.queries.customers_sql import CUSTOMER_RFM
from tillsight.queries.rules_sql import present
from tillsight.queries.text_sql import (
    LABELLED_POSTS_ALL_COLUMNS,
    PARSED_REVIEWS,
    build_text_cleaning_ctes,
)


def _build_naive_bayes_ctes(documents_sql: str) -> str:
    """Build the CTEs that compute TF-IDF weights and Naive Bayes predictions.

    ``documents_sql`` must return ``id``, ``text``, ``label`` and ``is_train`` columns.
    """
    return rf"""
    WITH {build_text_cleaning_ctes(documents_sql)},
    worded AS (
        SELECT id, label, is_train, regexp_extract_all(clean_text, '[\pL\pN_]{{2,}}') AS words
        FROM cleaned),
    counted AS MATERIALIZED (
        SELECT id, label, is_train, term, count(*) AS n
        FROM (
            SELECT id, label, is_train,
                unnest(words || [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))])
                    AS term
            FROM worded)
        GROUP BY ALL),
    classes AS (SELECT label, count(*) AS size FROM cleaned WHERE is_train GROUP BY label),
    vocabulary AS MATERIALIZED (
        SELECT term, sum(n)::BIGINT AS term_count, count(*) AS document_count,
            ln((1 + (SELECT sum(size) FROM classes)) / (1 + count(*))) + 1 AS idf
        FROM counted WHERE is_train GROUP BY term ORDER BY term_count DESC, term LIMIT 5000),
    weights AS MATERIALIZED (
        SELECT id, label, is_train, term,
            n * idf / sqrt(sum(pow(n * idf, 2)) OVER (PARTITION BY id)) AS weight
        FROM counted JOIN vocabulary USING (term)),
    seen AS (
        SELECT label AS guess, term, sum(weight) AS w FROM weights WHERE is_train GROUP BY ALL),
    priors AS (
        SELECT label AS guess, ln(size / sum(size) OVER ()) AS prior,
            (SELECT count(*) FROM vocabulary)
                + (SELECT coalesce(sum(w), 0) FROM seen WHERE seen.guess = label) AS divisor
        FROM classes),
    scores AS (
        SELECT id, guess,
            prior + coalesce(sum(weight * ln((coalesce(w, 0) + 1) / divisor)), 0) AS score
        FROM (
            SELECT id, unnest((SELECT list(label) FROM classes)) AS guess
            FROM cleaned WHERE NOT is_train)
        JOIN priors USING (guess) LEFT JOIN weights USING (id) LEFT JOIN seen USING (guess, term)
        GROUP BY id, guess, prior),
    winners AS (
        SELECT id, first(guess ORDER BY score DESC, guess) AS predicted,
            1 / sum(exp(score - best)) AS probability
        FROM (SELECT *, max(score) OVER (PARTITION BY id) AS best FROM scores) GROUP BY id),
    predictions AS MATERIALIZED (SELECT *, label AS actual FROM cleaned JOIN winners USING (id))
    """


_REVIEW_CTES = _build_naive_bayes_ctes(f"""
    SELECT line_id AS id, review_text AS text, sentiment AS label, file_name,
        file_name = 'train.txt' AS is_train
    FROM ({PARSED_REVIEWS})""")

_POST_CTES = _build_naive_bayes_ctes(f"""
    SELECT post_id AS id, post_text AS text, label,
        coalesce(posted_at < TIMESTAMP '2025-08-01', false) AS is_train
    FROM ({LABELLED_POSTS_ALL_COLUMNS})""")

_REVIEW_AND_POST_CTES = _build_naive_bayes_ctes(f"""
    SELECT 'review ' || line_id AS id, review_text AS text, sentiment AS label, true AS is_train
    FROM ({PARSED_REVIEWS}) WHERE file_name = 'train.txt'
    UNION ALL BY NAME
    SELECT 'post ' || post_id AS id, post_text AS text, false AS is_train,
        post_id, posted_at, product_name
    FROM feedback_posts WHERE post_text IS NOT NULL""")

TFIDF_VOCABULARY = f"{_REVIEW_CTES} SELECT * FROM vocabulary"

TFIDF_WEIGHTS = f"{_REVIEW_CTES} SELECT id AS line_id, term, weight FROM weights"

NAIVE_BAYES_PREDICTIONS = f"""{_REVIEW_CTES}
SELECT id AS line_id, actual, predicted, probability FROM predictions WHERE file_name = 'test.txt'
"""

NEGATIVE_FEEDBACK_ALERTS = f"""{_REVIEW_AND_POST_CTES}
SELECT post_id, posted_at, product_name, probability AS negative_probability
FROM predictions WHERE predicted = 'negative'
"""

CONFUSION_MATRIX = f"""{_POST_CTES}
SELECT actual, predicted, count(id) AS documents
FROM (
    SELECT label AS actual, unnest((SELECT list(DISTINCT label) FROM cleaned)) AS predicted
    FROM (SELECT DISTINCT label FROM cleaned) WHERE EXISTS (FROM classes))
LEFT JOIN predictions USING (actual, predicted) GROUP BY actual, predicted
"""

CLASSIFICATION_REPORT = f"""{_POST_CTES},
tallies AS (
    SELECT class, count(*) FILTER (actual = class) AS support,
        count(*) FILTER (predicted = class) AS guesses, count(*) FILTER (actual = predicted) AS hits
    FROM (SELECT *, unnest(list_distinct([actual, predicted])) AS class FROM predictions)
    GROUP BY class),
per_class AS (
    SELECT class, coalesce(hits / nullif(guesses, 0), 0) AS p,
        coalesce(hits / nullif(support, 0), 0) AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f, support AS n
    FROM tallies)
SELECT 'class' AS row_kind, class AS label, p AS precision, r AS recall, f AS f1, n AS support
FROM per_class
UNION ALL
SELECT 'average', 'macro avg', avg(p), avg(r), avg(f), sum(n)::BIGINT
FROM per_class HAVING count(*) > 0
UNION ALL
SELECT 'average', 'weighted avg', sum(p * n) / sum(n), sum(r * n) / sum(n), sum(f * n) / sum(n),
    sum(n)::BIGINT
FROM per_class HAVING count(*) > 0
"""

DAILY_SENTIMENT = f"""
SELECT posted_at::DATE AS post_day, count(*) AS posts,
    count(*) FILTER (label = 'negative') AS negative_posts, negative_posts / posts AS negative_share
FROM ({LABELLED_POSTS_ALL_COLUMNS}) WHERE posted_at IS NOT NULL GROUP BY post_day
"""

PRODUCT_REVENUE_AND_SENTIMENT = f"""
SELECT product_name, coalesce(sum(amount), 0) AS revenue, count(label) AS judged_posts,
    count(*) FILTER (label = 'negative') AS negative_posts,
    negative_posts / nullif(judged_posts, 0) AS negative_share
FROM (
    SELECT product_name, {present("sales_amount")} AS amount FROM retail_orders
    UNION ALL BY NAME SELECT product_name, label FROM ({LABELLED_POSTS_ALL_COLUMNS}))
WHERE product_name IS NOT NULL GROUP BY product_name
"""

UNHAPPY_CUSTOMER_VALUE = f"""
SELECT customer_id, last_post_at, negative_posts, recency, frequency, monetary
FROM (
    SELECT customer_id, max(posted_at) AS last_post_at,
        count(*) FILTER (label = 'negative') AS negative_posts
    FROM ({LABELLED_POSTS_ALL_COLUMNS}) WHERE posted_at IS NOT NULL
    GROUP BY customer_id HAVING last(label ORDER BY posted_at, post_id) = 'negative')
JOIN ({CUSTOMER_RFM}) USING (customer_id)
"""
