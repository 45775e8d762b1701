"""Helpers for keying and selecting document rows.

Operators use the composite key ``(id, tag)``, where ``tag`` is a hash of the text. Each row
therefore gets the result for its own text, even when ids are duplicated or null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.frames import require_columns
from tillsight.functions.sql import Sql, literal, quoted

KEY_COLUMNS = ["id", "tag"]

_NULL_ID_SENTINEL = literal(2**63 - 1)


def text_or_empty(text_column: str) -> Sql:
    """Return the text column with nulls replaced by empty strings."""
    return f"coalesce({quoted(text_column)}, '')"


def select_keyed_text(
    docs: DataFrame, id_column: str, text_column: str, *extra_exprs: Sql
) -> DataFrame:
    """Select non-null ``id``, ``tag`` and ``text`` columns, plus any extra expressions."""
    require_columns(docs, [id_column, text_column])
    return docs.selectExpr(
        f"coalesce(cast({quoted(id_column)} AS bigint), {_NULL_ID_SENTINEL}) AS id",
        f"xxhash64({text_or_empty(text_column)}) AS tag",
        f"{text_or_empty(text_column)} AS text",
        *extra_exprs,
    )


def restore_null_id(id_expr: Sql, name: str) -> Sql:
    """Alias an id from ``select_keyed_text`` as ``name``, converting the sentinel back to null."""
    return f"nullif({id_expr}, {_NULL_ID_SENTINEL}) AS {quoted(name)}"


def pack_columns(docs: DataFrame) -> Sql:
    """Pack all columns into a struct to avoid name collisions with intermediate columns."""
    return f"struct({', '.join(map(quoted, docs.columns))})"


def serialize_row(docs: DataFrame) -> Sql:
    """Serialise all columns to one string, so that even rows with maps can be compared and sorted.

    JSON alone truncates timestamps to milliseconds, and a cast alone loses field boundaries.
    """
    return f"concat(to_json({pack_columns(docs)}), string({pack_columns(docs)}))"


def unpack_columns(df: DataFrame, name: str, **result_columns: Column) -> DataFrame:
    """Expand a ``pack_columns`` struct and append result columns, replacing same-named fields."""
    fields = [
        field
        for field in df.schema[name].dataType.names
        if field.lower() not in result_columns
    ]
    return df.select(
        *(F.col(name)[field].alias(field) for field in fields),
        *(column.alias(field) for field, column in result_columns.items()),
    )


def select_rows_by_key(
    docs: DataFrame, keys: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Select one row of ``docs`` for each of the distinct ``keys``. Texts are shuffled once."""
    tiebreaker = f"{serialize_row(docs.drop(text_column))} AS others"
    rows = select_keyed_text(
        docs, id_column, text_column, f"{pack_columns(docs)} AS document", tiebreaker
    )
    numbered = rows.selectExpr(
        *KEY_COLUMNS,
        "document",
        "row_number() OVER (PARTITION BY id, tag ORDER BY others) AS copy",
    )
    return unpack_columns(
        numbered.filter("copy = 1").join(keys.select(*KEY_COLUMNS), KEY_COLUMNS),
        "document",
    )
