"""DuckDB SQL equivalents of the profiling queries."""

from tillsight.queries.rules_sql import (
    COMMON_DATE_FORMATS,
    describe,
    parse_common_timestamp,
    present,
    build_quality_query,
    strip,
    parse_schema,
    union,
    nan_to_null,
)
from tillsight.sources.tables import SCHEMAS

_ORDER_TYPES = parse_schema(SCHEMAS["retail_orders"])
_ORDER_NUMERIC_COLUMNS = [
    name for name, dtype in _ORDER_TYPES.items() if dtype != "string"
][1:]
_MEMBER_TYPES = parse_schema(SCHEMAS["member_records"].removeprefix("row_ord bigint, "))

_NON_NULL_COUNTS = union(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {position} AS position,
        count({nan_to_null(column, dtype)}) AS filled_rows FROM {table}"""
    for table in ("retail_orders", "invoice_lines", "till_receipts")
    for position, (column, dtype) in enumerate(parse_schema(SCHEMAS[table]).items())
)

COLUMN_ROLES = f"""
WITH filled AS ({_NON_NULL_COUNTS}),
roles(workflow, role_name, keywords) AS (VALUES
    ('sales', 'date', ['date', 'order date', 'invoice']),
    ('sales', 'sales', ['sales', 'revenue', 'amount', 'total', 'price']),
    ('sales', 'product', ['product', 'item']),
    ('sales', 'category', ['category', 'segment']),
    ('sales', 'gender', ['gender', 'sex']),
    ('sales', 'age', ['age']),
    ('segmentation', 'customer', ['customerid', 'customer id', 'customer', 'client']),
    ('segmentation', 'date', ['invoice date', 'date']),
    ('segmentation', 'total', ['total', 'sales', 'revenue', 'amount']),
    ('segmentation', 'quantity', ['quantity', 'qty']),
    ('segmentation', 'price', ['unitprice', 'unit price', 'price', 'amount'])),
wanted AS (
    SELECT *, unnest((SELECT list(DISTINCT table_name) FROM filled)) AS table_name FROM roles),
tried AS (SELECT *, unnest(keywords) AS keyword FROM wanted)
SELECT tried.table_name, workflow, role_name, column_name, coalesce(filled_rows, 0) AS filled_rows
FROM tried LEFT JOIN filled
    ON tried.table_name = filled.table_name AND contains(lower(column_name), keyword)
QUALIFY row_number() OVER (
    PARTITION BY tried.table_name, workflow, role_name
    ORDER BY column_name IS NULL, list_position(keywords, keyword), position) = 1
"""

TABLE_OVERVIEW = union(
    f"""SELECT '{column}' AS column_name, {ordinal} AS ordinal, '{dtype}' AS data_type,
        count(*) - count({nan_to_null(column, dtype)}) AS null_count, count(*) AS row_count,
        {len(_ORDER_TYPES)} AS column_count
    FROM retail_orders"""
    for ordinal, (column, dtype) in enumerate(_ORDER_TYPES.items(), start=1)
)

NULL_COUNTS = union(
    f"""SELECT '{column}' AS column_name,
        count(*) - count({nan_to_null(column, dtype)}) AS null_count
    FROM invoice_lines"""
    for column, dtype in parse_schema(SCHEMAS["invoice_lines"]).items()
)

PREVIEW_ROWS = "SELECT * FROM retail_orders ORDER BY row_id LIMIT 5"

DESCRIBE_NUMERIC = describe("retail_orders", _ORDER_NUMERIC_COLUMNS, "column_name")

COLUMN_MODES = union(
    f"""SELECT '{column}' AS column_name,
        {"NULL" if dtype == "string" else "min(x)"}::DOUBLE AS mode_number,
        {"min(x)" if dtype == "string" else "NULL"}::VARCHAR AS mode_text,
        coalesce(min(n), 0) AS occurrences
    FROM (
        SELECT {nan_to_null(column, dtype)} AS x, count(*) AS n FROM retail_orders
        WHERE x IS NOT NULL GROUP BY x ORDER BY n DESC, x LIMIT 1)"""
    for column, dtype in _ORDER_TYPES.items()
    if column != "row_id"
)

CORRELATION_MATRIX = union(
    f"""SELECT '{column_a}' AS column_a, '{column_b}' AS column_b, count(*) AS pair_count,
        if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(x, y), NULL) AS correlation
    FROM (SELECT {present(column_a)} AS x, {present(column_b)} AS y FROM retail_orders)
    WHERE x IS NOT NULL AND y IS NOT NULL"""
    for column_a in _ORDER_NUMERIC_COLUMNS
    for column_b in _ORDER_NUMERIC_COLUMNS
)

QUALITY_REPORT = build_quality_query("member_records", _MEMBER_TYPES)

DUPLICATE_COUNT = f"""
SELECT (SELECT count(*) FROM invoice_lines) AS row_count, count(*) AS distinct_rows,
    (SELECT count(*) FROM invoice_lines) - count(*) AS duplicate_count
FROM (SELECT DISTINCT * REPLACE ({present("unit_price")} AS unit_price) FROM invoice_lines)
"""

_DATE_STRINGS = union(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, {text_expr} AS text {from_clause}"
    for table in ("branch_orders", "legacy_invoices")
    for column, dtype in parse_schema(SCHEMAS[table]).items()
    if dtype == "string" and ("date" in column or "time" in column)
    for text_expr, from_clause in ((column, f"FROM {table}"), ("''", ""))
)
_DATE_PARSE_ATTEMPTS = union(
    f"""SELECT *, {index} AS turn, '{fmt}' AS form, {parse_common_timestamp("text", fmt)} AS moment
    FROM texts"""
    for index, fmt in enumerate(COMMON_DATE_FORMATS)
)

DATE_FORMATS = f"""
WITH texts AS ({_DATE_STRINGS}),
tried AS (
    SELECT table_name, column_name, turn, form, count(moment) AS read_count,
        count(nullif({strip("text")}, '')) - count(moment) AS unread_count,
        min(moment) AS earliest, max(moment) AS latest
    FROM ({_DATE_PARSE_ATTEMPTS}) GROUP BY ALL)
SELECT table_name, column_name, if(read_count > 0, form, NULL) AS date_format,
    read_count > 0 AND read_count = lead(read_count) OVER best_first AS ambiguous,
    read_count, unread_count, earliest, latest
FROM tried
WINDOW best_first AS (PARTITION BY table_name, column_name ORDER BY read_count DESC, turn)
QUALIFY row_number() OVER best_first = 1
"""
