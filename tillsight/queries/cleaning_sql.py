"""The cleaning queries in DuckDB SQL.

SQL cannot infer a column's type from its values at runtime, so the end-to-end cleaning queries
assume that each column resolves to its expected type.
"""

from collections.abc import Callable, Iterable

from tillsight.queries import rules_sql as rules
from tillsight.queries.cleaning import CLEAN_EXPORT_SCHEMA, CLEAN_MEMBERS_SCHEMA
from tillsight.queries.files_sql import TYPED_EXPORT
from tillsight.sources.tables import SCHEMAS

_RAW_TYPES = rules.parse_schema(
    SCHEMAS["member_records"].removeprefix("row_ord bigint, ")
)
_CLEAN_TYPES = rules.parse_schema(CLEAN_MEMBERS_SCHEMA.removeprefix("row_ord bigint, "))
_EXPORT_TYPES = rules.parse_schema(
    CLEAN_EXPORT_SCHEMA.removeprefix("record_id bigint, ")
)
_TEXT_COLUMNS = [
    column for column, data_type in _RAW_TYPES.items() if data_type == "string"
]
_NUMERIC_COLUMNS = ("age", "lifetime_points", "rating", "complaints")
_CATEGORICAL_COLUMNS = (
    "gender",
    "city",
    "delivery_time",
    "promo_code",
    "newsletter",
    "fax",
    "notes",
)

_MEMBERS = f"SELECT * REPLACE ({rules.present('rating')} AS rating) FROM member_records"


def _build_select_list(columns: Iterable[str], build_expr: Callable[[str], str]) -> str:
    return ", ".join(f"{build_expr(column)} AS {column}" for column in columns)


def _trim_to_null(column: str) -> str:
    return f"nullif(nullif({rules.strip(column)}, ''), 'nan')"


def _mode(column: str, data_type: str, table: str) -> str:
    most_frequent = f"""(
        SELECT {column} FROM {table} WHERE {column} IS NOT NULL
        GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1)"""
    return (
        f"coalesce({most_frequent}, 'Unknown')"
        if data_type == "string"
        else most_frequent
    )


def _blank_to_null(column: str) -> str:
    return f"if({rules.strip(column + '::VARCHAR')} = '', NULL, {column})"


def _fill_with_mode(column: str) -> str:
    return f"coalesce({column}, {_mode(column, _RAW_TYPES[column], 'gaps')})"


def _build_cleaning_ctes(
    source_query: str, order_column: str, column_types: dict[str, str]
) -> str:
    """Build the ``raw``, ``kept``, ``repaired``, ``filled`` and ``cleaned`` CTEs."""

    def build_repair_expr(column: str) -> str:
        text_expr = (
            rules.standardize_gender(column)
            if column in ("gender", "sex")
            else _trim_to_null(column)
        )
        return {
            "double": rules.money(f"{column}::VARCHAR"),
            "timestamp_ntz": rules.typed_timestamp(column),
            "string": text_expr,
            "boolean": column,
        }[column_types[column]]

    def build_imputation_expr(column: str) -> str:
        if column_types[column] == "double":
            return f"coalesce({column}, median({column}) OVER ())"
        if column_types[column] == "timestamp_ntz":
            return rules.forward_backward_fill(column, order_column)
        return f"coalesce({column}, {_mode(column, column_types[column], 'repaired')})"

    def build_capping_expr(column: str) -> str:
        return rules.capped(column) if column_types[column] == "double" else column

    return f"""
    WITH raw AS MATERIALIZED ({source_query}),
    kept AS (SELECT min({order_column}) AS {order_column}, {", ".join(column_types)} FROM raw GROUP BY ALL),
    repaired AS MATERIALIZED (SELECT {order_column}, {_build_select_list(column_types, build_repair_expr)} FROM kept),
    filled AS MATERIALIZED (SELECT {order_column}, {_build_select_list(column_types, build_imputation_expr)} FROM repaired),
    cleaned AS MATERIALIZED (SELECT {order_column}, {_build_select_list(column_types, build_capping_expr)} FROM filled)
    """


def _build_conversion_query(
    columns: Iterable[str],
    build_expr: Callable[[str], str],
    value_column: str,
    min_parse_rate: float,
) -> str:
    return rules.union(
        f"""SELECT *, count({value_column}) OVER () / count(*) OVER () AS parsed_share
        FROM (
            SELECT row_ord, '{column}' AS column_name, {build_expr(column)} AS {value_column} FROM member_records)
        QUALIFY parsed_share >= {min_parse_rate}""" for column in columns
    )


def _build_imputation_query(column: str, data_type: str) -> str:
    strategy, fill_number, fill_text = {
        "double": ("median", f"median({column})", "NULL"),
        "timestamp_ntz": ("forward fill then backward fill", "NULL", "NULL"),
    }.get(data_type, ("mode", "NULL", _mode(column, data_type, "repaired")))
    return f"""SELECT '{column}' AS column_name, count(*) - count({column}) AS missing_before,
        'Filled with {strategy}' AS strategy, {fill_number}::DOUBLE AS fill_number,
        {fill_text}::VARCHAR AS fill_text
    FROM repaired HAVING missing_before > 0"""


def _build_outlier_query(column: str) -> str:
    lower, upper = rules.fences(column, "OVER ()")
    return f"""SELECT '{column}' AS column_name, min(lo) AS lower_limit, min(hi) AS upper_limit,
        count(*) FILTER ({column} NOT BETWEEN lo AND hi) AS values_capped,
        'Capped using IQR limits' AS decision
    FROM (SELECT {column}, {lower} AS lo, {upper} AS hi FROM filled)"""


def _build_quality_metrics_query(table: str) -> str:
    null_count_expr = " + ".join(f"count(*) - count({column})" for column in _RAW_TYPES)
    distinct_count_query = (
        f"SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (row_ord) FROM {table})"
    )
    return f"(SELECT [count(*), count(*) - ({distinct_count_query}), {null_count_expr}, {len(_RAW_TYPES)}] FROM {table})"


_MEMBER_CTES = _build_cleaning_ctes(_MEMBERS, "row_ord", _CLEAN_TYPES)

CLEANED_MEMBERS = f"{_MEMBER_CTES} SELECT * FROM cleaned"

CLEANED_EXPORT = f"{_build_cleaning_ctes(TYPED_EXPORT, 'record_id', _EXPORT_TYPES)} SELECT * FROM cleaned"

DEDUPLICATED_MEMBERS = f"SELECT min(row_ord) AS row_ord, * EXCLUDE (row_ord) FROM ({_MEMBERS}) GROUP BY ALL"

DISTINCT_RECEIPTS = f"""
SELECT DISTINCT * REPLACE ({rules.present("price")} AS price) FROM till_receipts
"""

CONVERTED_DATES = _build_conversion_query(
    ("signup_date", "last_visit_time", "delivery_time"),
    rules.typed_timestamp,
    "time_value",
    0.5,
)

CONVERTED_NUMBERS = _build_conversion_query(
    _TEXT_COLUMNS, rules.money, "number_value", 0.7
)

TRIMMED_TEXT = f"""
SELECT row_ord, {_build_select_list([column for column in _TEXT_COLUMNS if column != "gender"], _trim_to_null)}
FROM member_records
"""

STANDARDIZED_GENDERS = f"SELECT row_ord, {rules.standardize_gender('gender')} AS gender FROM member_records"

FILLED_DATES = f"""
SELECT row_ord, {rules.forward_backward_fill("signup_date", "row_ord")} AS signup_date,
    {rules.forward_backward_fill("last_visit_time", "row_ord")} AS last_visit_time
FROM (
    SELECT row_ord, {_build_select_list(("signup_date", "last_visit_time"), rules.typed_timestamp)}
    FROM member_records)
"""

MEDIAN_FILLED = f"""
SELECT row_ord, {_build_select_list(_NUMERIC_COLUMNS, "coalesce({0}, median({0}) OVER ())".format)}
FROM (SELECT row_ord, {_build_select_list(_NUMERIC_COLUMNS, rules.present)} FROM member_records)
"""

MODE_FILLED = f"""
WITH gaps AS (SELECT row_ord, {_build_select_list(_CATEGORICAL_COLUMNS, _blank_to_null)} FROM member_records)
SELECT row_ord, {_build_select_list(_CATEGORICAL_COLUMNS, _fill_with_mode)} FROM gaps
"""

CAPPED_NUMBERS = f"""
SELECT row_ord, {_build_select_list(_NUMERIC_COLUMNS, rules.capped)}
FROM (SELECT row_ord, {_build_select_list(_NUMERIC_COLUMNS, rules.present)} FROM member_records)
"""

IMPUTATION_NOTES = _MEMBER_CTES + rules.union(
    _build_imputation_query(column, data_type)
    for column, data_type in _CLEAN_TYPES.items()
)

OUTLIER_NOTES = _MEMBER_CTES + rules.union(
    _build_outlier_query(column)
    for column, data_type in _CLEAN_TYPES.items()
    if data_type == "double"
)

CLEANED_QUALITY_REPORT = _MEMBER_CTES + rules.build_quality_query(
    "cleaned", _CLEAN_TYPES
)

CLEANING_SUMMARY = f"""{_MEMBER_CTES}
SELECT unnest(['row_count', 'duplicate_count', 'total_null_count', 'columns']) AS metric,
    unnest({_build_quality_metrics_query("raw")}) AS before_value, unnest({_build_quality_metrics_query("cleaned")}) AS after_value
"""
