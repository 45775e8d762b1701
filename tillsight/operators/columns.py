"""Helpers for selecting, renaming and casting columns."""

from collections import Counter
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tillsight.frames import require_columns, nan_as_null_expr, with_columns
from tillsight.functions.dates import STANDARD_FORMATS, parse_timestamp
from tillsight.functions.numbers import parsed_number
from tillsight.functions.sql import Sql, quoted

TypeGroup = tuple[type[DataType], ...]

NUMERIC: TypeGroup = (NumericType,)
TEXT: TypeGroup = (StringType,)
TEMPORAL: TypeGroup = (DateType, TimestampType, TimestampNTZType)


def has_column_type(df: DataFrame, name: str, type_group: TypeGroup) -> bool:
    """Return whether the column's data type belongs to ``type_group``."""
    return isinstance(df.schema[name].dataType, type_group)


def get_columns_by_type(
    df: DataFrame, type_group: TypeGroup, exclude: Collection[str] = ()
) -> list[str]:
    """Return the names of the columns whose type belongs to ``type_group``, in schema order."""
    return [
        name
        for name in df.columns
        if has_column_type(df, name, type_group) and name not in exclude
    ]


def select_by_type(df: DataFrame, type_group: TypeGroup) -> DataFrame:
    """Select the columns whose type belongs to ``type_group``."""
    return df.selectExpr(*map(quoted, get_columns_by_type(df, type_group)))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all numeric columns."""
    return with_columns(
        df,
        {name: nan_as_null_expr(df, name) for name in get_columns_by_type(df, NUMERIC)},
    )


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null or NaN in any of the given columns."""
    require_columns(df, columns)
    return df.filter(
        " AND ".join(f"{nan_as_null_expr(df, name)} IS NOT NULL" for name in columns)
    )


def normalize_column_name(name: str) -> str:
    """Trim and lowercase a column name, replacing each space or hyphen with an underscore."""
    return name.strip().lower().translate(str.maketrans(" -", "__"))


def require_distinct_names(names: Sequence[str]) -> None:
    """Raise if any column names collide under Spark's case-insensitive resolution."""
    name_counts = Counter(name.lower() for name in names)
    duplicates = sorted(name for name, count in name_counts.items() if count > 1)
    if duplicates:
        raise ValueError(f"Column names collide: {duplicates}.")


def deduplicate_names(names: Sequence[str]) -> list[str]:
    """Add a numeric suffix to case-insensitive duplicates, which would be ambiguous in Spark."""
    seen: dict[str, str] = {}
    for name in names:
        unique_name, suffix = name, 1
        while unique_name.lower() in seen:
            suffix += 1
            unique_name = f"{name} ({suffix})"
        seen[unique_name.lower()] = unique_name
    return list(seen.values())


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Normalize all column names, raising if any of the results collide."""
    names = [normalize_column_name(name) for name in df.columns]
    require_distinct_names(names)
    return df.toDF(*names)


def numeric_expr(df: DataFrame, column: str, ignore: str = "") -> Sql:
    """Return SQL that converts a column of any type to double; non-numeric values become null."""
    if has_column_type(df, column, NUMERIC):
        return f"double({nan_as_null_expr(df, column)})"
    return parsed_number(f"string({quoted(column)})", ignore)


def timestamp_expr(
    df: DataFrame, column: str, formats: Sequence[str] = STANDARD_FORMATS
) -> Sql:
    """Return SQL that converts a column of any type to ``TIMESTAMP_NTZ``; null if unparseable."""
    if has_column_type(df, column, TEMPORAL):
        return f"cast({quoted(column)} AS TIMESTAMP_NTZ)"
    return parse_timestamp(f"string({quoted(column)})", formats)


def coerce_numeric(df: DataFrame, column: str, ignore: str = "") -> DataFrame:
    """Convert a column to double. Values that do not parse after removing ``ignore`` become null."""
    return with_columns(df, {column: numeric_expr(df, column, ignore)})


def coerce_timestamp(
    df: DataFrame, column: str, formats: Sequence[str] = STANDARD_FORMATS
) -> DataFrame:
    """Convert a column to ``TIMESTAMP_NTZ``. Strings matching none of ``formats`` become null."""
    return with_columns(df, {column: timestamp_expr(df, column, formats)})
