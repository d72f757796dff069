"""Tests for on-disk upload folders: file and sheet selection, and storage of decoded sheets.

The oversized and corrupt files are synthetic test cases.
"""

import re
import shutil
import zlib

import pytest

from bitacora.jobs import sites, workbooks
from bitacora.jobs.tables import Tables
from bitacora.sources import csv_blocks, uploads, xlsx_parts
from tests.support.frames import assert_rows, row_multiset, read_output
from tests.support.landed import (
    csv_text,
    land,
    write_files,
    read_rows,
    upload,
    write_rows,
)
from tests.support.plans import physical_plan, written_plans
from tests.support.workbooks import device_sheet, index_sheet, sheet_rows, xlsx_file

# Spark fails when loading a file of this size as a single value.
OVERSIZED_FILE_BYTES = 2**31 + 1
ORDER_HEADER = [
    "OT",
    "IDENTIFICACIÓN DEL EQUIPO",
    "OBS CLÍNICA",
    "OBS EEMM",
    "FECHA CIERRE",
]
WORKBOOK = [
    index_sheet("eq", "other"),
    device_sheet("eq", "first", "second"),
    device_sheet("other", "third"),
]


def orders(count):
    return csv_text(
        ORDER_HEADER,
        *(
            [n, f"s{n}", 'it says "no",\nthen\r\nstops', "NA", "5/3/24"]
            for n in range(count)
        ),
    )


def corrupt_last_checksum(path):
    """Write a Hadoop .crc sidecar file (one checksum per 512 bytes) whose last checksum is invalid."""
    content = path.read_bytes()
    checksums = [
        zlib.crc32(content[start : start + 512])
        for start in range(0, len(content), 512)
    ]
    crc_fields = [512, *checksums[:-1], checksums[-1] ^ 1]
    path.with_name(f".{path.name}.crc").write_bytes(
        b"crc\0" + b"".join(field.to_bytes(4) for field in crc_fields)
    )


@pytest.fixture
def without_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_skips_unrelated_files_and_reports_empty_files(spark, data_dir):
    unrelated = dict.fromkeys(
        ["a/backup.zip", "b/video.csv", "a/old/ae_raw.csv", "ae_raw.csv"],
        OVERSIZED_FILE_BYTES,
    )
    write_files(
        data_dir, {"a/ot2025_raw.csv": orders(2), "c d+ñ/cs_raw.csv": "", **unrelated}
    )

    assert_rows(
        sites.csv_scan(spark, data_dir).select("file_path", "ot"),
        [("a/ot2025_raw.csv", n) for n in "01"],
    )
    report = sites.run_site_folders(spark, data_dir)
    assert row_multiset(report, "site") == {("a",): 9, ("b",): 9, ("c d+ñ",): 9}
    expected = [("a", "ot2025_raw", "ok", 2, 2), ("c d+ñ", "cs_raw", "empty", 0, 0)]
    assert_rows(report.filter("status != 'missing'"), expected)


def test_split_reads_of_large_files_match_whole_file_reads(
    spark, data_dir, tmp_path, monkeypatch
):
    files = {
        "a [1]%20*/ot2025_raw.csv": "\ufeff" + "\n" * 9 + orders(40),
        "garbled/ot2025_raw.csv": orders(30).encode() + b"\xf1",
        "blank/ot2025_raw.csv": "\r\n" * 200,
        "reshaped/ot2025_raw.csv": orders(20).replace("FECHA CIERRE", "CIERRE"),
        "small/ot2025_raw.csv": orders(1),
    }
    whole_dir = land(
        tmp_path / "landed", source_files=[upload(*file) for file in files.items()]
    )
    write_files(data_dir, files)
    monkeypatch.setattr(uploads, "WHOLE_FILE_BYTES", 300)
    monkeypatch.setattr(csv_blocks, "LINES_PER_RUN", 4)
    assert (
        Tables(spark, data_dir).sheet_uploads.filter("file_bytes IS NULL").count() == 4
    )

    assert row_multiset(sites.csv_scan(spark, data_dir)) == row_multiset(
        sites.csv_scan(spark, whole_dir)
    )
    split_out = tmp_path / "split"
    whole_out = tmp_path / "whole"
    report = row_multiset(sites.run_site_folders(spark, whole_dir, whole_out))
    assert row_multiset(sites.run_site_folders(spark, data_dir, split_out)) == report
    assert read_output(split_out / "processed") == read_output(whole_out / "processed")
    assert row_multiset(sites.land_site_folders(spark, data_dir)) == report
    state = sites.keep_last_good_outputs(spark, data_dir, runs=1)
    assert_rows(
        state.select("site", "source", "last_status", "rows_out"),
        [(*row[:3], row[4]) for row in report],
    )


def test_oversized_or_empty_workbook_is_reported_as_unreadable(spark, data_dir):
    oversized = dict.fromkeys(["a/huge.xlsx", "a/backup.zip"], OVERSIZED_FILE_BYTES)
    write_files(
        data_dir,
        {
            "a/good.xlsx": xlsx_file(("Tab", {1: ["x"]})),
            "a/empty.xlsx": "",
            **oversized,
        },
    )
    expected = [
        (f"a/{name}.xlsx", 0, 0, 0, None, "unreadable", None)
        for name in ("huge", "empty")
    ]
    assert_rows(
        workbooks.workbook_scan(spark, data_dir),
        [*expected, ("a/good.xlsx", 1, 1, 1, "Tab", "cell", "x")],
    )


@pytest.mark.parametrize(
    "whole_bytes", [1, 1000, 10**6], ids=["both split", "bad one split", "both whole"]
)
def test_csv_checksum_error_does_not_affect_other_files(
    spark, data_dir, monkeypatch, whole_bytes
):
    write_files(
        data_dir, {"good/ot2025_raw.csv": orders(2), "bad/ot2025_raw.csv": orders(5000)}
    )
    corrupt_last_checksum(data_dir / "bad/ot2025_raw.csv")
    monkeypatch.setattr(uploads, "WHOLE_FILE_BYTES", whole_bytes)
    expected = [
        ("good", "ot2025_raw", "ok", 2, 2),
        ("bad", "ot2025_raw", "unreadable", 0, 0),
    ]
    assert_rows(
        sites.run_site_folders(spark, data_dir).filter("source = 'ot2025_raw'"),
        expected,
    )


def test_oversized_csv_record_does_not_affect_other_files(spark, data_dir, monkeypatch):
    malformed_csv = orders(1) + '1,"open\n' + "2,x\n" * 3000 + '3,"again\n'
    write_files(
        data_dir,
        {"good/ot2025_raw.csv": orders(2000), "bad/ot2025_raw.csv": malformed_csv},
    )
    monkeypatch.setattr(uploads, "WHOLE_FILE_BYTES", 1000)
    monkeypatch.setattr(csv_blocks, "MAX_RECORD_LENGTH", 1000)
    expected = [
        ("good", "ot2025_raw", "ok", 2000, 2000),
        ("bad", "ot2025_raw", "unreadable", 0, 0),
    ]
    assert_rows(
        sites.run_site_folders(spark, data_dir).filter("source = 'ot2025_raw'"),
        expected,
    )


def test_workbook_with_checksum_error_is_reported_as_unreadable(spark, data_dir):
    write_files(
        data_dir,
        dict.fromkeys(["good.xlsx", "bad.xlsx"], xlsx_file(("Tab", {1: ["x"]}))),
    )
    corrupt_last_checksum(data_dir / "bad.xlsx")
    expected = [
        ("good.xlsx", 1, 1, 1, "Tab", "cell", "x"),
        ("bad.xlsx", 0, 0, 0, None, "unreadable", None),
    ]
    assert_rows(workbooks.workbook_scan(spark, data_dir), expected)


def test_read_uploads_snapshots_file_contents(spark, data_dir):
    files = uploads.read_uploads(
        spark, write_files(data_dir, {"a/ae_raw.csv": "first"})
    )
    write_files(data_dir, {"a/ae_raw.csv": "uploaded again"})
    assert_rows(
        files.selectExpr("file_path", "string(file_bytes)"), [("a/ae_raw.csv", "first")]
    )


def test_decodes_only_selected_sheets(spark, data_dir):
    tabs = [("Notes", "<not xml"), (" a E", {1: ["x"]}), ("AP", {1: ["y"]})]
    write_files(data_dir, {"a.xlsx": xlsx_file(*tabs), "b.xlsx": xlsx_file(tabs[0])})
    cells = workbooks.workbook_scan(spark, data_dir, only_sheets=["AE", "CS"])
    assert_rows(
        cells,
        [
            ("a.xlsx", 2, 1, 1, " a E", "cell", "x"),
            ("b.xlsx", 0, 0, 0, None, "empty", None),
        ],
    )
    assert row_multiset(sites.sheet_snapshot(spark, data_dir), "site") == {
        ("a",): 9,
        ("b",): 9,
    }


def test_workbook_splits_exclude_bytes_of_unselected_sheets():
    content = xlsx_file(
        *(
            (f"t{tab}", {row: [f"{tab} {row**3}"] for row in range(1, 900)})
            for tab in range(12)
        )
    )
    selected = ["t3", "t4", "t9"]
    splits = xlsx_parts.split_workbook(content, 5000, selected)
    assert (
        len(splits) > 1
        and sum(len(chunk) for split in splits for chunk in split.values())
        < len(content) / 2
    )
    rows = [
        row
        for index, split in enumerate(splits)
        for row in xlsx_parts.iter_workbook_rows(
            "f",
            xlsx_parts._reassemble_file(split.items()),
            index,
            len(splits),
            selected,
        )
    ]
    assert sorted(rows) == [
        row for row in xlsx_parts.iter_workbook_rows("f", content) if row[2] in selected
    ]


def test_scanned_sheets_join_without_shuffle_and_push_down_name_filter(
    spark, small_dir, out_dir, tmp_path, without_broadcasts
):
    workbooks.workbook_scan(spark, small_dir, out_dir)
    baseline_dir = land(tmp_path / "plain", sheet_rows=read_rows(out_dir, "sheet_rows"))
    with written_plans() as plans:
        history = workbooks.workbook_history(spark, out_dir)
    assert history.count() and row_multiset(history) == row_multiset(
        workbooks.workbook_history(spark, baseline_dir)
    )

    index = workbooks.asset_index(spark, out_dir)
    assert row_multiset(index) == row_multiset(
        workbooks.asset_index(spark, baseline_dir)
    )
    pushdown_re, shuffle_re = (
        r"PushedFilters: .*EqualTo\(sheet_key,EQUIPOSCRITICOS2019\)",
        r"Exchange\nInput .*\bcells#",
    )
    assert re.search(pushdown_re, physical_plan(index)) and re.search(
        pushdown_re, "\n".join(plans)
    )
    assert not re.search(shuffle_re, "\n".join(plans))
    assert re.search(
        shuffle_re, physical_plan(workbooks.extract_sheet_events(spark, baseline_dir))
    )
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("bitacora")
    ]


def test_scanned_table_is_readable_after_copy_and_append(
    spark, data_dir, out_dir, tmp_path
):
    workbooks.workbook_scan(
        spark, write_files(data_dir, {"a.xlsx": xlsx_file(*WORKBOOK)}), out_dir
    )
    copy_dir = shutil.copytree(out_dir, tmp_path / "it's a copy")
    assert row_multiset(workbooks.asset_index(spark, copy_dir), "workbook") == {
        ("a.xlsx",): 2
    }
    write_rows(
        copy_dir / "sheet_rows.parquet/part-added.parquet",
        "sheet_rows",
        sheet_rows("b", *WORKBOOK),
    )
    assert row_multiset(workbooks.asset_index(spark, copy_dir), "workbook") == {
        ("a.xlsx",): 2,
        ("b",): 2,
    }


def test_scan_without_workbooks_writes_readable_empty_table(spark, data_dir, out_dir):
    assert_rows(
        workbooks.workbook_scan(
            spark, write_files(data_dir, {"a/notes.txt": "x"}), out_dir
        ),
        [],
    )
    assert_rows(workbooks.asset_index(spark, out_dir), [])
