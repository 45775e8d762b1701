"""Edge-case variants of the retailer's tables. All injected values are synthetic test data."""

import math
import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillsight.sources.tables import SCHEMAS, table_path

_ORDER_KEYS = {"row_id", "row_ord", "record_id", "line_id", "post_id"}
_NON_NULLABLE_COLUMNS = {
    "batch_no",
    "invoice_no",
    "receipt_id",
    "file_name",
    "line_text",
    "raw_bytes",
}

_TEXTS = [
    "",
    " ",
    "\t nan\n",
    "NaN",
    "\N{IDEOGRAPHIC SPACE}Été ",
    'a,"b"\\',
    "${x}'",
    "x\r\ny\r",
]
_DATES = [
    "2024-02-30",
    "2024-02-29",
    "2024-1-05",
    "0000-01-01",
    "2024-03-01\n",
    "02/29/2023",
]
_TIMES = [
    f"2024-02-29{time}" for time in (" 24:00:00", "T10:00:00", " 10:00:60", " 10:00:0Z")
]
_NUMBERS = [
    "1e999",
    "0x1p3",
    "-.5",
    "3.",
    " +7\t",
    "$,",
    "1 000",
    "\N{FULLWIDTH DIGIT ONE}2",
]
_PROSE = [
    "The 100!",
    "http",
    "seewww.x.example mice",
    "Axes,\tleaves and boxes",
    "good " * 3000,
]

_EDGE_CASES_BY_TYPE = {
    pa.string(): _TEXTS,
    pa.int64(): [0, -1, 1],
    pa.float64(): [math.nan, -0.0, 0.0, -2.5],
    pa.timestamp("us"): [
        datetime(2025, 8, 1),
        datetime(2025, 7, 31, 23, 59, 59, 999999),
    ],
}
_EDGE_CASES_BY_COLUMN = {
    "invoice_date": _DATES + _TIMES,
    "order_date": _DATES + _TIMES,
    "signup_date": _DATES + _TIMES,
    "total_spend": _NUMBERS,
    "total_paid": _NUMBERS,
    "post_text": _PROSE,
    "sentiment": ["macro avg", "NEGATIVE\N{NO-BREAK SPACE}"],
    "category": ["order_month", "OFFICE", "a.b`c"],
    "line_text": ["__label__2", "__label__2\tx y", " __label__22  z"]
    + [f"__label__2 {text}" for text in _PROSE],
    "raw_bytes": [
        b"",
        b"\xff",
        b" ",
        b'""',
        b"#1,,,,,,,,,,",
        b"W1,,,,,,,,,,,",
        b'\xff"W,2",2024-02-29,"NA",m, 7 ,\xef\xbf\xbd\xe2\x82,+1,$1,1e1,TRUE,"a\r\n""b"""',
        b"W3\xc3,,,,,,,,,,,x",
    ],
}


def write_edge_case_tables(source_dir: str, output_dir: Path) -> None:
    """Copy the tables, adding nulls, edge cases and duplicates of one row, in random row order."""
    rng = random.Random(5)
    for name in SCHEMAS:
        table = pq.read_table(table_path(source_dir, name))
        records = table.to_pylist()
        if name not in ("stop_words", "noun_lexicon"):
            records += [dict(records[7]) for _ in range(len(records) // 10)]
            for row_index, record in enumerate(records):
                _inject_edge_cases(record, table.schema, row_index, rng)
        rng.shuffle(records)
        pq.write_table(
            pa.Table.from_pylist(records, table.schema), table_path(output_dir, name)
        )


def write_empty_tables(source_dir: str, output_dir: Path) -> None:
    """Write empty tables with the same schemas as the source tables."""
    for name in SCHEMAS:
        schema = pq.read_schema(table_path(source_dir, name))
        pq.write_table(schema.empty_table(), table_path(output_dir, name))


def _inject_edge_cases(
    record: dict, schema: pa.Schema, row_index: int, rng: random.Random
) -> None:
    for field in schema:
        choices = (
            _EDGE_CASES_BY_TYPE.get(field.type, [])
            + _EDGE_CASES_BY_COLUMN.get(field.name, []) * 2
        )
        if field.name in _ORDER_KEYS:
            record[field.name] = (row_index - 50) ** 5
        elif choices and record.get("record_no") != 0 and rng.random() < 0.12:
            record[field.name] = rng.choice(
                choices + [None] * 3 * (field.name not in _NON_NULLABLE_COLUMNS)
            )
