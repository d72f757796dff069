"""Tests for CSV reading and writing, using Python's ``csv`` module as the reference."""

import csv
import io
import random
import re
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.functions import transform

from bitacora.functions.csv_text import csv_fields, format_csv_record, csv_records
from bitacora.jobs import ledger, steps
from bitacora.sources import csv_blocks
from bitacora.sources.csv_blocks import read_record_blocks
from bitacora.sources.csv_tables import read_csv, read_written_csv, write_csv
from bitacora.sources.damage import UnreadableExportError
from tests.support.frames import (
    evaluate_on_texts,
    assert_rows,
    make_df,
    read_output,
    records,
)
from tests.support.landed import csv_text, land, read_rows
from tests.support.plans import physical_plan, written_plans

EDGE_CASE_TOKENS = [
    "a",
    "ñ",
    ",",
    '"',
    "\\",
    "\n",
    "\r\n",
    "\r",
    " ",
    "\t",
    "#",
    "NA",
    "\ufeff",
    "\u2028",
    "\x00",
    "\U0001f50b",
]


@pytest.fixture
def awkward_rows():
    """Generate three-column rows from tokens that can break a CSV reader or writer."""
    rng = random.Random(8)
    return [
        ["".join(rng.choices(EDGE_CASE_TOKENS, k=rng.randint(0, 3))) for _ in range(3)]
        for _ in range(2000)
    ]


@pytest.fixture
def small_splits(spark):
    """Force Spark to split even small files into many input partitions."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", 3000)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def blocks_by_file(spark, data_dir, lines_per_chunk):
    file_blocks = {}
    for block in records(
        read_record_blocks(spark, str(data_dir), lines_per_chunk).orderBy("place")
    ):
        file_blocks.setdefault(block["file"].rpartition("/")[2], []).append(
            block["lines"]
        )
    return file_blocks


def parsed(text):
    return transform(csv_records(text), csv_fields)


def test_parses_python_csv_writer_output(spark, awkward_rows):
    rows = [["a", "b"], *awkward_rows, ['"' * 50_000]]
    assert evaluate_on_texts(spark, parsed, [csv_text(*rows)]) == [rows]


def test_parser_handles_bom_empty_lines_and_missing_trailing_newline(spark):
    texts = ['\ufeff"a",b\r\n\r\n\n,\n \n5" x,\\', "", "\ufeff\n"]
    assert evaluate_on_texts(spark, parsed, texts) == [
        [["a", "b"], ["", ""], [" "], ['5" x', "\\"]],
        [],
        [],
    ]


def test_formatted_records_round_trip_through_python_csv_reader(spark, awkward_rows):
    rows = [*awkward_rows, [""]]
    lines_df = make_df(spark, "cells array<string>", [(row,) for row in rows]).select(
        format_csv_record("cells").alias("line")
    )
    text = "".join(row["line"] + "\n" for row in records(lines_df))
    assert list(csv.reader(io.StringIO(text, newline=""))) == rows


def test_round_trip_preserves_values_except_empty_strings(spark, out_dir, awkward_rows):
    df = make_df(spark, "a string, b string, c string", awkward_rows).toDF(
        "N° AP ", " N°", "a,b"
    )
    write_csv(df, str(out_dir))
    header, rows = read_output(out_dir)
    assert header == df.columns
    assert Counter(map(tuple, rows)) == Counter(map(tuple, awkward_rows))
    expected = [tuple(cell or None for cell in row) for row in awkward_rows]
    assert_rows(read_written_csv(spark, str(out_dir), df.schema), expected)


@pytest.mark.parametrize("start", ["", "\ufeff"])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_csv_returns_strings_and_preserves_raw_headers(
    spark, data_dir, start, line_end
):
    lines = [
        '"N° AP ",a,A,a',
        '007,NA,"x\ny", 2019.0 ',
        "",
        '"""q""",na,"C:\\"',
        ",,,,surplus",
    ]
    (data_dir / "export.csv").write_bytes((start + line_end.join(lines)).encode())
    df = read_csv(spark, str(data_dir / "export.csv"))
    assert df.columns == ["N° AP ", "a", "A", "a"]
    assert_rows(
        df.toDF(*"wxyz"),
        [("007", None, "x\ny", " 2019.0 "), ('"q"', "na", "C:\\", None), (None,) * 4],
    )


@pytest.mark.parametrize("lines_per_run", [1, 7])
def test_split_read_matches_whole_file_parse(
    spark, data_dir, small_splits, lines_per_run
):
    # Synthetic fuzz input with opening, closing and stray quotes at arbitrary positions.
    tokens = ['"', '"', ",", "\n", "\n", "\r\n", "\r", "ñ", "\ufeff"]
    texts = [
        "h" + "".join(random.Random(size).choices(tokens, k=size)) + "x"
        for size in (0, 9, 40, 41, 42, 300, 9000)
    ]
    texts.append('a\n"never closed\nb,""\nc')
    for index, text in enumerate(texts):
        (data_dir / str(index)).write_bytes(text.encode())
    file_blocks = blocks_by_file(spark, data_dir, lines_per_run)
    assert [
        sum(file_blocks[str(index)], []) for index in range(len(texts))
    ] == evaluate_on_texts(spark, csv_records, texts)


def test_block_size_is_bounded_when_every_chunk_starts_inside_quotes(spark, data_dir):
    (data_dir / "export.csv").write_text("header\n" + '"two\nlines"\n' * 500)
    sizes = [len(block) for block in blocks_by_file(spark, data_dir, 10)["export.csv"]]
    assert (sum(sizes), max(sizes)) == (501, 6)


def test_block_size_is_bounded_after_unclosed_quote(spark, data_dir, small_splits):
    # Synthetic malformed input: an unclosed quote in the header, in a record, and after a multiline field.
    prefixes = [
        '"header\n',
        'header\n1,"open\n',
        'header\n"' + "line\n" * 25 + '","open\n',
    ]
    texts = [prefix + '2,"",5"" disk,""""\n' * 2000 for prefix in prefixes]
    for index, text in enumerate(texts):
        (data_dir / str(index)).write_text(text)
    file_blocks = blocks_by_file(spark, data_dir, 10)
    assert [
        sum(file_blocks[str(index)], []) for index in range(len(texts))
    ] == evaluate_on_texts(spark, csv_records, texts)
    assert max(len(block) for blocks in file_blocks.values() for block in blocks) == 10


def test_read_csv_rejects_export_with_oversized_record(spark, data_dir, monkeypatch):
    # Two deliberate stray quotes merge all the lines between them into a single field.
    (data_dir / "export.csv").write_text(
        'a,b\n1,"open\n' + "2,x\n" * 5000 + '3,"again\n4,y\n'
    )
    assert_rows(read_csv(spark, str(data_dir)).select("a"), [("1",), ("4",)])
    monkeypatch.setattr(csv_blocks, "MAX_RECORD_LENGTH", 10_000)
    with pytest.raises(UnreadableExportError, match="a quote may be astray"):
        read_csv(spark, str(data_dir))


def test_split_read_drops_only_the_header_of_each_file(
    spark, data_dir, small_splits, awkward_rows
):
    rows = [*awkward_rows, ["a", "b", "c"]]
    for name, prefix in [("first.csv", ""), ("second.csv", "\n" * 4000)]:
        (data_dir / name).write_bytes(
            (prefix + csv_text(["a", "b", "c"], *rows)).encode()
        )
    assert_rows(
        read_csv(spark, str(data_dir), keep_na_text=True),
        [tuple(row) for row in rows] * 2,
    )


@pytest.mark.parametrize("note", ["one line", "two\nlines"])
def test_read_csv_does_not_shuffle_file_contents(spark, data_dir, note):
    rows = [(str(number), note) for number in range(30_000)]
    (data_dir / "export.csv").write_bytes(csv_text(["n", "note"], *rows).encode())
    with written_plans() as plans:
        df = read_csv(spark, str(data_dir))
    assert_rows(df, rows)
    assert not re.search(r"\bExchange", plans[0] + physical_plan(df))


def test_read_csv_rejects_invalid_utf8_in_later_split(spark, data_dir, small_splits):
    (data_dir / "export.csv").write_bytes(b"a,b\n" * 3000 + "ñ,b\n".encode("latin-1"))
    with pytest.raises(UnreadableExportError, match="not UTF-8"):
        read_csv(spark, str(data_dir))


@pytest.mark.parametrize("content", ["", "\ufeff", "\r\n\n"])
def test_empty_export_has_no_columns(spark, data_dir, content):
    (data_dir / "export.csv").write_bytes(content.encode())
    df = read_csv(spark, str(data_dir / "export.csv"))
    assert (df.columns, df.count()) == ([], 0)


def test_csv_sink_round_trips_raw_loans(spark, small_dir):
    expected = [
        tuple(None if cell == "" else cell for cell in row.values())
        for row in read_rows(small_dir, "ap_raw")
    ]
    assert_rows(steps.csv_sink(spark, small_dir), expected)


def test_ledger_export_rerun_removes_stale_year_partitions(spark, data_dir, out_dir):
    land(
        data_dir,
        ae_raw=[
            {"fecha": "1/1/2023", "serie": "A"},
            {"fecha": "1/1/2024", "serie": "B"},
        ],
    )
    ledger.ledger_export(spark, data_dir, out_dir)
    land(data_dir, ae_raw=[{"fecha": "8/9/2024 0:30", "serie": "na"}])
    exported_df = ledger.ledger_export(spark, data_dir, out_dir)
    assert_rows(
        exported_df.select("event_year", "fecha", "serie"),
        [(2024, datetime(2024, 9, 8, 0, 30), "NA")],
    )
    assert [path.name for path in (out_dir / "ledger_export").glob("event_year=*")] == [
        "event_year=2024"
    ]
