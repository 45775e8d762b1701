"""Read CSV into typed DataFrames, handling null markers, quoting, ragged records and invalid bytes.

Spark's CSV reader infers a numeric column with one ``NA`` as string, guesses at dates and treats a
backslash as an escape, so fields are read as strings here and cast afterwards.
"""

import csv
import io
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillsight.frames import (
    aggregate,
    create_local_df,
    repartition_for_parallelism,
    unpivot,
    with_columns,
    with_costly_columns,
)
from tillsight.functions.numbers import NUMBER_PATTERN
from tillsight.functions.sql import Sql, literal, literals
from tillsight.functions.strings import decode_valid_utf8
from tillsight.operators.columns import deduplicate_names, normalize_column_name
from tillsight.sources.csv_records import read_records
from tillsight.storage import interim_tables, delete_staged, stage

logger = logging.getLogger(__name__)

# Field values that are read as null.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# A quote inside a quoted field is doubled, and a backslash is an ordinary character.
DIALECT = {"quote": '"', "escape": '"'}

_PARSER_OPTIONS = {**DIALECT, "columnNameOfCorruptRecord": "ragged"}
_POSITION_COLUMNS = ("record_id", "file_name", "record_no")
# One bit flag per candidate type, in order of preference.
_TYPE_BITS = {"bigint": 1, "double": 2, "boolean": 4}
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
# Spark's parser treats U+FFFF as end of input, so it is escaped before parsing.
_ESCAPE_SEQUENCES = [("\ufffe", "\ufffe0"), ("\uffff", "\ufffe1")]


class CsvColumn(NamedTuple):
    """A CSV column's header name, inferred type and null count."""

    header_name: str
    data_type: str
    null_count: int


@dataclass(frozen=True)
class CsvDelivery:
    """Parsed records from one or more CSV files that share the columns of the first header.

    Empty records are skipped, short ones are padded with nulls, and those with more fields than the
    header are rejected. Bytes that are not valid UTF-8 are dropped.

    ``records`` has each record's position, the flags ``is_data``, ``invalid_utf8``,
    ``extra_fields`` and ``other_header``, and a string column ``value_<n>`` for each header field.
    """

    header: list[str]
    records: DataFrame
    is_stored: bool = False

    @classmethod
    def from_records(cls, raw_df: DataFrame) -> "CsvDelivery":
        """Parse raw records with ``record_id``, ``file_name``, ``record_no`` and ``raw_bytes``.

        Headers are the records whose ``record_no`` is 0.
        """
        header_row = raw_df.filter("record_no = 0").orderBy("record_id").first()
        header = [] if header_row is None else _split_header(header_row.raw_bytes)
        options = literals(
            part for option in _PARSER_OPTIONS.items() for part in option
        )
        decoded = with_columns(
            repartition_for_parallelism(raw_df, "record_id"),
            {"text": decode_valid_utf8("raw_bytes")},
        )
        text = f"if(record_no = 0, trim(LEADING {literal(_BYTE_ORDER_MARK)} FROM text), text)"
        text = _replace_all(text, _ESCAPE_SEQUENCES)
        unescape_pairs = [pair[::-1] for pair in reversed(_ESCAPE_SEQUENCES)]
        fields = [
            _replace_all(f"fields.field_{n}", unescape_pairs)
            for n in range(len(header))
        ]
        parsed = with_costly_columns(
            decoded,
            {
                "fields": f"from_csv({text}, '{_text_schema(header)}', map({options}))",
                "is_data": "record_no != 0 AND text != ''" if header else "false",
                "invalid_utf8": "octet_length(text) < octet_length(raw_bytes)",
            },
        )
        # The parser flags short and long records alike, so count unquoted commas to tell them apart.
        comma_count = """length(regexp_replace(fields.ragged, '"[^"]*"|[^,"]+', ''))"""
        has_extra_fields = (
            f"coalesce({comma_count} >= {len(header)}, false)" if header else "false"
        )
        names = ", ".join(f"coalesce({field}, '')" for field in fields)
        header_differs = (
            f"fields.ragged IS NOT NULL OR array({names}) != array({literals(header)})"
        )
        records = parsed.selectExpr(
            *_POSITION_COLUMNS,
            "is_data",
            "invalid_utf8",
            f"{has_extra_fields} AS extra_fields",
            f"record_no = 0 AND ({header_differs}) AS other_header",
            *(
                f"{_marker_to_null(field)} AS value_{n}"
                for n, field in enumerate(fields)
            ),
        )
        return cls([name or f"Unnamed: {n}" for n, name in enumerate(header)], records)

    @classmethod
    def from_files(cls, spark: SparkSession, path: str) -> "CsvDelivery":
        """Read and stage a file, folder or glob of files that each start with a header."""
        with interim_tables() as staged_dfs:
            raw_df = read_records(spark, path)
        delivery = cls.from_records(raw_df).stored()
        delete_staged(*staged_dfs)
        return delivery

    def stored(self) -> "CsvDelivery":
        """Return this delivery with its records staged, so repeated scans do not reparse them."""
        return (
            self
            if self.is_stored
            else CsvDelivery(self.header, stage(self.records), True)
        )

    @cached_property
    def names(self) -> list[str]:
        """The header names, with duplicates suffixed ``.1``, ``.2`` and so on."""
        names: dict[str, None] = {}
        for header_name in self.header:
            name, suffix = header_name, 0
            while name in names or suffix and name in self.header:
                suffix += 1
                name = f"{header_name}.{suffix}"
            names[name] = None
        return list(names)

    @cached_property
    def columns(self) -> list[CsvColumn]:
        """Each column's inferred type and null count, computed in one full scan.

        The type is the first of bigint, double and boolean that fits every value, otherwise string.
        Dates remain strings, and all-null columns default to double.
        """
        stats_df = aggregate(
            unpivot(
                self._accepted(),
                (f"value_{n}" for n in range(len(self.header))),
                "string",
            ),
            ["position"],
            f"bit_and({_compatible_type_mask('value')}) AS bits",
            "count_if(value IS NULL) AS nulls",
        )
        stats = {
            n: (_preferred_type(mask), nulls) for n, mask, nulls in stats_df.collect()
        }
        return [
            CsvColumn(name, *stats.get(n, ("double", 0)))
            for n, name in enumerate(self.names)
        ]

    def table(self, order_column: str, infer_types: bool = True) -> DataFrame:
        """Return the accepted records, with their position in ``order_column``, then ``names``.

        Spark column names are case-insensitive, so an ``ID`` after ``id`` becomes ``ID (2)``.
        """
        values = [f"value_{n}" for n in range(len(self.header))]
        if infer_types:
            typed = zip(values, self.columns, strict=True)
            values = [
                f"try_cast({value} AS {column.data_type})" for value, column in typed
            ]
        accepted_df = self._accepted().selectExpr("record_id", *values)
        return accepted_df.toDF(*deduplicate_names([order_column, *self.names]))

    def schema_report(self) -> DataFrame:
        """Return one row per column with its normalised name, inferred type and null count."""
        return create_local_df(
            self.records.sparkSession,
            [
                (ordinal, name, normalize_column_name(name), data_type, null_count)
                for ordinal, (name, data_type, null_count) in enumerate(
                    self.columns, start=1
                )
            ],
            "ordinal int, header_name string, column_name string, data_type string, "
            "null_count bigint",
        )

    def problems(self) -> DataFrame:
        """Return one row per record and validation error that would fail a strict read."""
        reasons = "if(invalid_utf8, 'invalid_utf8', NULL), if(extra_fields, 'extra_fields', NULL)"
        return self.records.filter("invalid_utf8 OR extra_fields").selectExpr(
            "record_id",
            f"explode(array_compact(array({reasons}))) AS problem",
            "file_name",
            "record_no",
        )

    def rejected(self) -> DataFrame:
        """Return the positions of records that ``table`` excludes for having too many fields."""
        return self.records.filter("is_data AND extra_fields").selectExpr(
            *_POSITION_COLUMNS
        )

    def differing_headers(self) -> DataFrame:
        """Return files whose header differs from the first. Their fields are mapped by position."""
        return self.records.filter("other_header").select("file_name")

    def _accepted(self) -> DataFrame:
        return self.records.filter("is_data AND NOT extra_fields")


def read_csv(
    spark: SparkSession, path: str, order_column: str = "record_id"
) -> DataFrame:
    """Read CSV with type inference; fail on invalid bytes, extra fields or mismatched headers."""
    delivery = CsvDelivery.from_files(spark, path)
    if mismatch := delivery.differing_headers().first():
        raise ValueError(
            f"The header of {mismatch.file_name} is not {delivery.header}."
        )
    error = delivery.problems().orderBy("record_id").first()
    if error is not None:
        raise ValueError(
            f"Record {error.record_no} of {error.file_name}: {error.problem}."
        )
    return delivery.table(order_column)


def read_csv_lenient(
    spark: SparkSession, path: str, order_column: str = "record_id"
) -> DataFrame:
    """Read CSV with type inference, dropping invalid bytes and records with too many fields."""
    delivery = CsvDelivery.from_files(spark, path)
    if rejected_count := delivery.rejected().count():
        logger.warning(
            "%d records of %s have more fields than the header.", rejected_count, path
        )
    if mismatch_count := delivery.differing_headers().count():
        example_file = delivery.differing_headers().first().file_name
        logger.warning(
            "%d files, such as %s, have another header.", mismatch_count, example_file
        )
    return delivery.table(order_column)


def _split_header(raw_bytes: bytes) -> list[str]:
    text = raw_bytes.decode("utf-8", errors="ignore").removeprefix(_BYTE_ORDER_MARK)
    return next(csv.reader(io.StringIO(text, newline="")), [""])


def _text_schema(header: Sequence[str]) -> str:
    """Build an all-string DDL schema with a corrupt-record column for field count mismatches."""
    return (
        "".join(f"field_{n} string, " for n in range(max(len(header), 1)))
        + "ragged string"
    )


def _replace_all(text: Sql, replacements: Sequence[tuple[str, str]]) -> Sql:
    for pair in replacements:
        text = f"replace({text}, {literals(pair)})"
    return text


def _marker_to_null(field: Sql) -> Sql:
    return f"if({field} IN ({literals(NULL_MARKERS)}), NULL, {field})"


def _compatible_type_mask(value: Sql) -> Sql:
    """Build a bitmask of the types that fit a value. Cheap checks let most text skip the regexes."""
    bigint, double, boolean = _TYPE_BITS.values()
    return rf"""CASE
        WHEN {value} IS NULL THEN NULL
        WHEN {value} >= ':' THEN
            if(octet_length({value}) <= 5 AND {value} RLIKE r'(?i)^(true|false)\z', {boolean}, 0)
        WHEN {value} NOT RLIKE r'^ *+{NUMBER_PATTERN} *+\z' THEN 0
        WHEN contains({value}, '.') OR try_cast({value} AS BIGINT) IS NULL THEN {double}
        ELSE {bigint | double} END"""


def _preferred_type(type_mask: int | None) -> str:
    if type_mask is None:
        return "double"
    return next((name for name, bit in _TYPE_BITS.items() if type_mask & bit), "string")
