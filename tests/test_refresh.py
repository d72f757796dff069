"""Test the jobs that persist a single ledger: full refresh across all channels and date inference."""

from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter

from bitacora.jobs import ledger, quality, refresh, sites, workbooks
from bitacora.plans.ledger import LEDGER_COLUMNS
from bitacora.plans.terms import EVENT_COLUMNS, UNTYPED
from bitacora.sources import text_files
from bitacora.sources.templates import EVENT_SHEETS
from tests.support.frames import assert_rows, row_multiset, part_files, read_output
from tests.support.landed import csv_text, land, corrupt_parquet_page, upload
from tests.support.workbooks import (
    HEADER,
    device_sheet,
    index_sheet,
    sheet_rows,
    xlsx_file,
)

MARCH_5 = datetime(2024, 3, 5)


def test_full_refresh_matches_per_channel_jobs(spark, small_dir):
    ledger_df = refresh.full_refresh(spark, small_dir)
    assert row_multiset(
        ledger_df.filter("channel = 'tables'"), *LEDGER_COLUMNS
    ) == row_multiset(ledger.equipment_ledger(spark, small_dir))
    online_cols = ["site", "source", *EVENT_COLUMNS]
    assert row_multiset(
        ledger_df.filter("channel = 'online'"), *online_cols
    ) == row_multiset(sites.online_refresh(spark, small_dir), *online_cols)

    files_df = ledger_df.filter("channel = 'files'")
    visit_cols = ["site", "nic", *EVENT_COLUMNS]
    latest_history_df = workbooks.workbook_refresh(spark, small_dir)
    assert row_multiset(
        files_df.filter("source = 'sheet_rows'"), *visit_cols
    ) == row_multiset(latest_history_df, *visit_cols)
    sources = [template.table for template in EVENT_SHEETS]
    report_df = sites.run_site_folders(spark, small_dir)
    row_counts = {
        (site, source): count
        for site, source, _, _, count in row_multiset(report_df)
        if count and source in sources
    }
    assert (
        row_multiset(files_df.filter("source != 'sheet_rows'"), "site", "source")
        == row_counts
    )


def test_full_refresh_combines_site_channels_and_skips_bad_sources(
    spark, data_dir, out_dir
):
    header = ["N°", "FECHA", "SERIE"]
    workbook = [index_sheet("eq", "absent"), device_sheet("eq", "visit")]
    # The corrupt files are synthetic test data.
    files = [
        upload("h1/ae_raw.csv", csv_text(header, ["1", "5/3/2024", "filed"])),
        upload("h1/pmp_im_raw.csv", "SERIE\na\n"),
        upload("h1/cs_raw.csv", b"\xf1"),
        upload("h1/1.xlsx", xlsx_file(*workbook)),
        upload("h1/2.xlsx", b"cut short"),
    ]
    deliveries = [{"fecha": "5/3/2024", "serie": "landed"}]
    land(
        data_dir,
        ae_raw=deliveries,
        sheet_rows=sheet_rows("h1", *workbook),
        source_files=files,
    )
    (data_dir / "ap_raw.parquet").write_bytes(b"this is no table")
    (data_dir / "online_rows.parquet").unlink()

    for _ in range(2):
        ledger_df = refresh.full_refresh(spark, data_dir, out_dir).select(
            "channel", "site", "nic", "serie"
        )
        events = [
            ("tables", None, "LANDED"),
            ("tables", "EQ", "S7"),
            ("files", None, "FILED"),
            ("files", "EQ", "S7"),
        ]
        assert_rows(ledger_df, [(channel, "h1", *event) for channel, *event in events])
    report = {
        (channel, source, status)
        for channel, source, _, _, status, *_ in read_output(out_dir / "report")[1]
    }
    assert {
        ("tables", "ap_raw", "missing"),
        ("online", "online_rows", "missing"),
    } < report
    assert {
        ("files", "cs_raw", "unreadable"),
        ("files", "sheet_rows", "unreadable"),
    } < report
    outputs = [
        "tables/error_reports",
        "files/error_reports",
        "files/processed/site=h1/source=pmp_im_raw",
    ]
    assert all(part_files(out_dir / name) for name in outputs)


def test_full_refresh_avoids_per_site_spark_commits_and_file_listing(
    spark, data_dir, out_dir, monkeypatch
):
    rows = [["N°", "FECHA", "SERIE"], ["1", "5/3/2024", "a100"]]
    online_rows = [
        {"sheet": "AE", "row_no": row_no, "cells": cells}
        for row_no, cells in enumerate(rows, 1)
    ]
    files = [upload("h1/ae_raw.csv", csv_text(*rows))]
    workbook_rows = sheet_rows("h1", index_sheet("absent"))
    land(
        data_dir, online_rows=online_rows, source_files=files, sheet_rows=workbook_rows
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "text",
        lambda *_, **__: pytest.fail("files are committed one by one"),
    )
    monkeypatch.setattr(
        text_files,
        "_stored_files",
        lambda *_: pytest.fail("files are listed one by one"),
    )

    ledger_df = refresh.full_refresh(spark, data_dir, out_dir)
    assert_rows(
        ledger_df.select("channel", "serie"), [("online", "A100"), ("files", "A100")]
    )
    outputs = [
        "online/raw",
        "online/processed",
        "files/processed",
        "tables/error_reports",
    ]
    assert [len(part_files(out_dir / name)) for name in outputs] == [1] * 4


def test_date_inference_adds_exactly_the_rescued_events_to_ledger(
    spark, medium_dir, out_dir
):
    report_df = ledger.rescue_undated_events(spark, medium_dir, out_dir)
    rescued = row_multiset(
        report_df.filter("rescued"), "source", "site", *EVENT_COLUMNS
    )
    ledger_df = spark.read.parquet(str(out_dir / "ledger"))
    baseline_df = ledger.equipment_ledger(spark, medium_dir)
    assert rescued and row_multiset(baseline_df) < row_multiset(ledger_df)
    assert (
        row_multiset(ledger_df.exceptAll(baseline_df), "source", "site", *EVENT_COLUMNS)
        == rescued
    )
    inferred_dates = set(
        row_multiset(quality.guess_dates(spark, medium_dir), "date_text", "fecha")
    )
    assert (
        set(
            row_multiset(
                report_df.filter("source != 'sheet_rows'"), "date_text", "fecha"
            )
        )
        <= inferred_dates
    )


def test_rescue_report_lists_only_otherwise_valid_events_with_unparseable_dates(
    spark, data_dir
):
    cells = [
        ("5 mar 2024", "a a"),
        ("ayer", "b"),
        ("5 mar 2024", "/"),
        (" ", "c"),
        ("NA", "c"),
        ("5/3/2024", "c"),
    ]
    sheet = ("eq", {8: HEADER, 9: ["5 mar 2024"], 10: ["5 mar 2024"]})
    deliveries = [
        {"fecha": date_text, "serie": serials} for date_text, serials in cells
    ]
    land(
        data_dir,
        ae_raw=deliveries,
        sheet_rows=sheet_rows("h1", index_sheet("eq"), sheet),
    )
    expected = [
        *[(1, None, None, "5 mar 2024", MARCH_5, True, "2024-03-05_A__ENTREGA")] * 2,
        (2, None, None, "ayer", None, False, None),
        (None, 7, 9, "5 mar 2024", MARCH_5, True, f"2024-03-05_S7__{UNTYPED}"),
    ]
    report_df = ledger.rescue_undated_events(spark, data_dir)
    assert_rows(
        report_df.select(
            "row_id", "index_row", "row_no", "date_text", "fecha", "rescued", "id_unico"
        ),
        expected,
    )


def land_every_channel(data_dir, date_text, index_name):
    """Write one input event for each of the five ingestion routes."""
    header = ["N°", "FECHA", "SERIE"]
    index_rows = index_sheet("eq")[1]
    workbook = [(index_name, index_rows), ("eq", {8: HEADER, 9: [date_text]})]
    sheet = {1: header, 2: ["1", date_text, "b"]}
    online_rows = [
        {"site": "h1", "sheet": "AE", "row_no": row_no, "cells": cells}
        for row_no, cells in sheet.items()
    ]
    files = [
        upload("h1/ae_raw.csv", csv_text(header, ["1", date_text, "c"])),
        upload("h1/1.xlsx", xlsx_file(*workbook)),
    ]
    tables = {
        "ae_raw": [{"fecha": date_text, "serie": "a"}],
        "sheet_rows": sheet_rows("h1", *workbook),
    }
    land(data_dir, online_rows=online_rows, source_files=files, **tables)


INGEST_CHANNELS = {
    "ae_raw": [("tables", "ae_raw")],
    "sheet_rows": [("tables", "sheet_rows")],
    "online_rows": [("online", "ae_raw")],
    "source_files": [("files", "ae_raw"), ("files", "sheet_rows")],
}


@pytest.mark.parametrize(
    "damaged",
    [
        {"online_rows": None, "source_files": "file_bytes"},
        {"sheet_rows": "cells", "source_files": None, "ae_raw": "fecha"},
    ],
    ids=" and ".join,
)
def test_full_refresh_reports_corrupt_tables_and_loads_valid_ones(
    spark, data_dir, out_dir, damaged
):
    land_every_channel(data_dir, "5/3/2024", "Equipos Criticos 2019")
    # Simulate corruption of either a single column page or the whole file.
    for table, column in damaged.items():
        if column:
            corrupt_parquet_page(data_dir / f"{table}.parquet", column)
        else:
            (data_dir / f"{table}.parquet").write_bytes(b"this is no table")
    ledger_df = refresh.full_refresh(spark, data_dir, out_dir)
    assert_rows(
        ledger_df.select("channel", "source"),
        [
            route
            for name in INGEST_CHANNELS.keys() - damaged
            for route in INGEST_CHANNELS[name]
        ],
    )
    source_level_rows = (
        row for row in read_output(out_dir / "report")[1] if row[2:4] == ["", ""]
    )
    report = [(row[1], row[4]) for row in source_level_rows if row[1] in damaged]
    assert sorted(report) == sorted((table, "missing") for table in damaged)


def test_guess_dates_and_index_sheet_options_apply_to_all_channels(spark, data_dir):
    land_every_channel(data_dir, "5 mar 2024", "Lista")
    options = {"index_sheet": "lista", "guess_dates": True}
    ledger_df = refresh.full_refresh(spark, data_dir, **options).select(
        "channel", "source", "fecha"
    )
    assert_rows(
        ledger_df,
        [(*route, MARCH_5) for routes in INGEST_CHANNELS.values() for route in routes],
    )
    assert_rows(
        workbooks.workbook_refresh(spark, data_dir, runs=1, **options).select("fecha"),
        [(MARCH_5,)],
    )
