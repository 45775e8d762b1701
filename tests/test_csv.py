"""Tests for reading and writing CSV. The corrupt records in this file are synthetic test data."""

import csv
import gzip
import io
import random
import re
from datetime import datetime

import pytest

from tests.support import column, executed_plans, rows, settings, read_csv_output
from tillsight.frames import conform_to_schema
from tillsight.sources.csv_input import (
    NULL_MARKERS,
    CsvDelivery,
    read_csv,
    read_csv_lenient,
)
from tillsight.sources.csv_output import read_written_csv, write_csv

SPECIAL_CSV_TOKENS = [*'a,"\\\n\r \t#é👍', '""', "\r\n", "NA"]


@pytest.fixture(params=["records", "files"])
def delivery(request, spark, table, tmp_path):
    """Build a CsvDelivery from lists of raw records, via ``from_records`` or ``from_files``."""

    def build(*files: list[bytes]) -> CsvDelivery:
        if request.param == "files":
            for i, records in enumerate(files):
                (tmp_path / f"part {i}.csv").write_bytes(b"\n".join(records))
            return CsvDelivery.from_files(spark, str(tmp_path))
        indexed_records = [
            (str(f), n, raw)
            for f, file in enumerate(files)
            for n, raw in enumerate(file)
        ]
        schema = "record_id bigint, file_name string, record_no int, raw_bytes binary"
        return CsvDelivery.from_records(
            table(schema, [(n, *r) for n, r in enumerate(indexed_records)])
        )

    return build


def collect_ordered_rows(df) -> list[tuple]:
    return [tuple(row) for row in df.orderBy("record_id").drop("record_id").collect()]


def random_fields(num_records: int) -> list[list[str]]:
    rng = random.Random(9)
    fields = [
        "".join(rng.choices(SPECIAL_CSV_TOKENS, k=rng.randrange(5)))
        for _ in range(3 * num_records)
    ]
    return [fields[start : start + 3] for start in range(0, len(fields), 3)]


def encoded(fields: list[str]) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n").encode()


def replace_null_markers(records: list[list[str]]) -> list[tuple]:
    return [
        tuple(None if f in NULL_MARKERS else f for f in fields) for fields in records
    ]


def test_correctly_quoted_records_round_trip(delivery):
    records = random_fields(3000)
    df = delivery([b"a,b,c", *map(encoded, records)]).table("record_id")
    assert collect_ordered_rows(df) == replace_null_markers(records)


def test_schema_is_inferred_from_all_files(delivery):
    header = b"whole,big,real,flag,mixed,day,money,none,padded"
    source = delivery(
        [header, b"1,1,1,true,1,2024-01-01,$1,NA, true"],
        [header, b' -2 ,9223372036854775808,1e3,FALSE,true,,,"",false', b"#N/A,,.5"],
    )
    assert [(stats.data_type, stats.null_count) for stats in source.columns] == [
        ("bigint", 1),
        ("double", 1),
        ("double", 0),
        ("boolean", 1),
        ("string", 1),
        ("string", 2),
        ("string", 2),
        ("double", 3),
        ("string", 1),
    ]
    assert collect_ordered_rows(source.table("record_id"))[1][:4] == (
        -2,
        2.0**63,
        1000.0,
        False,
    )


def test_short_records_are_padded_and_long_ones_rejected(delivery):
    source = delivery([b"a,b", b"x", b"", b'"1,2",y', b"x,y,", b"x,\xff,z", b",,,"])
    assert collect_ordered_rows(source.table("record_id")) == [
        ("x", None),
        ("1,2", "y"),
    ]
    assert column(source.rejected(), "record_no", "record_id") == [4, 5, 6]
    assert rows(source.problems().select("record_no", "problem")) == [
        (4, "extra_fields"),
        (5, "extra_fields"),
        (5, "invalid_utf8"),
        (6, "extra_fields"),
    ]


def test_drops_invalid_utf8_but_preserves_literal_replacement_character(delivery):
    source = delivery(
        [b'\xef\xbb\xbf"a\xe9,1",,c', b"N\xffA,caf\xc3\xa9\xe2\x82,\xef\xbf\xbd\xff"]
    )
    assert source.header == ["a,1", "Unnamed: 1", "c"]
    assert collect_ordered_rows(source.table("record_id")) == [
        (None, "café", "\N{REPLACEMENT CHARACTER}")
    ]


def test_quote_in_unquoted_field_is_literal(delivery):
    df = delivery([b"a,b", b'ruler 12",x', b'y,"two\nlines"', b'3" nail,z']).table(
        "record_id"
    )
    assert collect_ordered_rows(df) == [
        ('ruler 12"', "x"),
        ("y", "two\nlines"),
        ('3" nail', "z"),
    ]


def test_duplicate_header_names_get_numeric_suffixes(delivery):
    source = delivery([b"id,ID,name,name,name.1,name", b"1,2,3,4,5,6"])
    assert source.names == ["id", "ID", "name", "name.2", "name.1", "name.3"]
    assert source.table("record_id").columns[1:3] == ["id", "ID (2)"]
    assert collect_ordered_rows(source.table("record_id")) == [(1, 2, 3, 4, 5, 6)]


def test_unicode_noncharacters_do_not_truncate_records(delivery):
    field = "x\uffffy\ufffe1\ufffe"
    source = delivery([b"a,b,c", f"1,{field},3".encode(), f"1,{field},3,4,5".encode()])
    assert collect_ordered_rows(source.table("record_id")) == [(1, field, 3)]
    assert column(source.rejected(), "record_no", "record_id") == [2]


def test_header_mismatch_raises_when_strict_and_logs_when_lenient(
    spark, tmp_path, caplog
):
    headers = ["qty,price", '\ufeff"qty",price', "price,qty"]
    for i, header in enumerate(headers):
        (tmp_path / f"{i}.csv").write_text(f"{header}\n1,2\n", encoding="utf-8")
    with pytest.raises(ValueError, match="header of .*2.csv"):
        read_csv(spark, str(tmp_path))
    assert read_csv_lenient(spark, str(tmp_path)).count() == 3
    assert "1 files, such as" in caplog.text


def test_incompatible_line_endings_raise(spark, tmp_path):
    (tmp_path / "0.csv").write_bytes(b"a,b\n1,2\n")
    (tmp_path / "1.csv").write_bytes(b"a,b\r3,4\r")
    with pytest.raises(Exception, match="Lines end otherwise .*1.csv"):
        read_csv_lenient(spark, str(tmp_path))


def test_fields_with_trailing_newlines_are_reassembled_per_block(spark, tmp_path):
    records = "".join(f'{i},"hello\n",1\n' for i in range(6_000))
    (tmp_path / "all.csv").write_text(f"a,b,c\n{records}")
    with executed_plans(spark) as plans:
        df = read_csv(spark, str(tmp_path))
    assert collect_ordered_rows(df) == [(i, "hello\n", 1) for i in range(6_000)]
    partition_key_pattern = (
        r"last\((?:setting|ending)#\w+, true\) windowspecdefinition\((\w+)"
    )
    assert set(re.findall(partition_key_pattern, "".join(plans))) == {"_block"}


@pytest.mark.parametrize("line_end", [b"\n", b"\r\n", b"\r"])
def test_records_stay_intact_across_input_splits(spark, tmp_path, line_end):
    records = random_fields(4000)
    (tmp_path / "all.csv").write_bytes(
        line_end.join([b"a,b,c", *map(encoded, records), b""])
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        df = read_csv(spark, str(tmp_path / "all.csv"))
    assert collect_ordered_rows(df) == replace_null_markers(records)


def test_files_are_ordered_by_name_regardless_of_size_or_compression(spark, tmp_path):
    (tmp_path / "0.csv").write_bytes(b"")
    (tmp_path / "1.csv.gz").write_bytes(gzip.compress(b"\nx\n0\n"))
    (tmp_path / "2.csv").write_text("x\n" + "\n".join(map(str, range(1, 900))))
    assert column(read_csv(spark, str(tmp_path)), "x", "record_id") == list(range(900))


def test_only_strict_reader_raises_on_malformed_records(spark, tmp_path, caplog):
    (tmp_path / "a.csv").write_bytes(b"x\nok\nbad\xff\n1,2\n")
    with pytest.raises(ValueError, match="Record 2 of .*a.csv: invalid_utf8"):
        read_csv(spark, str(tmp_path))
    assert collect_ordered_rows(read_csv_lenient(spark, str(tmp_path))) == [
        ("ok",),
        ("bad",),
    ]
    assert "1 records" in caplog.text


def test_csv_write_and_read_round_trip(spark, table, tmp_path):
    timestamp = datetime(1500, 3, 1, 2, 30, 0, 1)
    records = [
        (a, 2**62 + n, timestamp, b, c)
        for n, (a, b, c) in enumerate(random_fields(3000))
    ]
    df = table("a string, n bigint, at timestamp_ntz, b string, c string", records)
    write_csv(df.repartition(9), str(tmp_path))
    write_csv(df.repartition(2), str(tmp_path))
    actual = read_written_csv(spark, str(tmp_path), df.schema).orderBy("n").collect()
    assert actual == [tuple(value or None for value in record) for record in records]
    csv_records = sorted(read_csv_output(tmp_path), key=lambda record: record["n"])
    assert [(r["a"], r["b"], r["c"]) for r in csv_records] == [
        (a, b, c) for a, _, _, b, c in records
    ]


def test_write_csv_overwrites_only_previous_output(table, tmp_path):
    df = table("a int", [(1,)])
    output_dir = tmp_path / "out [1]"
    write_csv(df, str(output_dir))
    write_csv(df, str(output_dir))
    (output_dir / "notes.txt").write_text("keep me")
    for existing_path in (output_dir, output_dir / "notes.txt"):
        with pytest.raises(FileExistsError):
            write_csv(df, str(existing_path))
    assert (output_dir / "notes.txt").read_text() == "keep me"


def test_conform_to_schema_returns_nulls_on_type_mismatch(table):
    conformed_df = conform_to_schema(
        table("a string, b bigint", [("x", 1)]), "b bigint, a double, c boolean"
    )
    assert conformed_df.dtypes == [("b", "bigint"), ("a", "double"), ("c", "boolean")]
    assert rows(conformed_df) == [(1, None, None)]
