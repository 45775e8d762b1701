"""The CSV queries in DuckDB SQL."""

from tillsight.queries.rules_sql import NUMBER_PATTERN

# DuckDB cannot decode invalid UTF-8, so valid sequences are extracted from the hex-encoded bytes.
_UTF8_CONTINUATION_BYTE = "[89AB]. "
_UTF8_SEQUENCE = (
    f"[0-7]. |(?:C[2-9A-F]|D.) {_UTF8_CONTINUATION_BYTE}|E0 [AB]. {_UTF8_CONTINUATION_BYTE}|ED [89]. {_UTF8_CONTINUATION_BYTE}|E[1-9ABCEF] {_UTF8_CONTINUATION_BYTE * 2}"
    f"|F0 [9AB]. {_UTF8_CONTINUATION_BYTE * 2}|F[1-3] {_UTF8_CONTINUATION_BYTE * 3}|F4 8. {_UTF8_CONTINUATION_BYTE * 2}"
)

_RECORD_CTES = rf"""
decoded AS (
    SELECT *, decode(unhex(replace(array_to_string(regexp_extract_all(
        regexp_replace(hex(raw_bytes), '(..)', '\1 ', 'g'), '{_UTF8_SEQUENCE}'), ''), ' ', ''))) AS text
    FROM export_records),
records AS MATERIALIZED (
    SELECT *, [
        if(field[1] = '"', replace(field[2:-3], '""', '"'), field[:-2])
        FOR field IN regexp_extract_all(text || ',', '(?:"(?:[^"]|"")*"|[^,]*),')] AS fields
    FROM decoded),
header AS (SELECT fields FROM records WHERE record_no = 0 ORDER BY record_id LIMIT 1),
accepted AS (
    SELECT record_id, [
        if(field IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan',
            '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'),
            NULL, field)
        FOR field IN fields] AS f
    FROM records
    WHERE record_no != 0 AND text != '' AND len(fields) <= (SELECT len(fields) FROM header))"""

TYPED_EXPORT = f"""
WITH {_RECORD_CTES}
SELECT record_id, f[1] AS order_ref, f[2] AS order_date, f[3] AS client, f[4] AS sex,
    f[5]::BIGINT AS age, f[6] AS item_name, f[7]::BIGINT AS qty, f[8] AS unit___price,
    f[9]::DOUBLE AS total_amount, f[10]::BOOLEAN AS gift_wrap, f[11] AS remarks
FROM accepted
"""

INFERRED_SCHEMA = rf"""
WITH {_RECORD_CTES},
names AS (SELECT generate_subscripts(fields, 1) AS ordinal, unnest(fields) AS name FROM header),
cells AS (
    SELECT ordinal, f[ordinal] AS x
    FROM (SELECT f, unnest((SELECT list(ordinal) FROM names)) AS ordinal FROM accepted))
SELECT names.ordinal::INT AS ordinal, name AS header_name,
    lower(translate(trim(name), ' -', '__')) AS column_name,
    CASE count(x)
        WHEN 0 THEN 'double'
        WHEN count(try_cast(x AS BIGINT)) FILTER (regexp_full_match(trim(x), '[+-]?\d+'))
            THEN 'bigint'
        WHEN count_if(regexp_full_match(trim(x), '{NUMBER_PATTERN}')) THEN 'double'
        WHEN count_if(lower(x) IN ('true', 'false')) THEN 'boolean'
        ELSE 'string' END AS data_type,
    count(cells.ordinal) - count(x) AS null_count
FROM names LEFT JOIN cells ON names.ordinal = cells.ordinal
GROUP BY names.ordinal, name
"""

RECORD_PROBLEMS = f"""
WITH {_RECORD_CTES}
SELECT record_id, 'invalid_utf8' AS problem, file_name, record_no
FROM records WHERE encode(text) != raw_bytes
UNION ALL
SELECT record_id, 'extra_fields', file_name, record_no
FROM records WHERE len(fields) > (SELECT len(fields) FROM header)
"""

POSTS_AFTER_ROUND_TRIP = """
SELECT post_id, posted_at, nullif(channel, '') AS channel, customer_id,
    nullif(product_name, '') AS product_name, nullif(post_text, '') AS post_text,
    nullif(sentiment, '') AS sentiment
FROM feedback_posts
"""
