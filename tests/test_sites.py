"""Tests for ingesting online spreadsheets and CSV uploads from sites with different templates."""

from collections import Counter
from datetime import datetime

import pytest

from bitacora import storage
from bitacora.functions.text import NA_VALUES
from bitacora.jobs import quality, sites, streams, worksheets
from bitacora.operators import grids
from bitacora.plans import site_sheets, snapshot
from bitacora.plans.terms import DELIVERY
from bitacora.sources.batch_tables import AppendTable
from bitacora.sources.templates import TEMPLATES, WORK_ORDERS
from bitacora.sources.text_files import open_csv
from tests.support.frames import (
    assert_rows,
    row_multiset,
    make_df,
    part_files,
    read_output,
    records,
)
from tests.support.landed import csv_text, land, write_files, read_rows, upload
from tests.support.plans import physical_plan, written_plans
from tests.support.uploads import reference_upload_report, raw_rows, reference_read_csv
from tests.support.workbooks import xlsx_file

DELIVERY_HEADER = ["N°", "FECHA", "SERIE"]


def online(site, sheet, rows):
    return [
        {"site": site, "sheet": sheet, "row_no": row_no, "cells": cells}
        for row_no, cells in rows.items()
    ]


def outputs(directory):
    return sorted(
        str(path.relative_to(directory)) for path in directory.glob("site=*/source=*")
    )


def sheet_records(spark, texts):
    return site_sheets.read_records(
        open_csv(make_df(spark, "site string, source string, text string", texts))
    )


@pytest.fixture(scope="module")
def expected_account(medium_dir, tmp_path_factory):
    files = {
        row["file_path"]: row["file_bytes"]
        for row in read_rows(medium_dir, "source_files")
    }
    return reference_upload_report(files, tmp_path_factory.mktemp("landed"))


@pytest.mark.parametrize("rows_per_block", [2, 50_000])
def test_snapshot_preserves_raw_values_and_row_order(
    spark, data_dir, out_dir, monkeypatch, rows_per_block
):
    monkeypatch.setattr(grids, "ROWS_PER_BLOCK", rows_per_block)
    sheet = {
        11: ["last"],
        1: [" N°", "", " N°"],
        3: ["NA", ' "a",\r\nb ', "007", "cut off"],
        2: None,
    }
    skipped = [
        *online("a", "AE", {1: ["N°"]}),
        *online("a", "AP", {0: None}),
        *online("b", "cs", sheet),
    ]
    land(data_dir, online_rows=[*online("a", "CS", sheet), *skipped])

    report = sites.sheet_snapshot(spark, data_dir, out_dir)
    assert_rows(
        report.filter("status != 'missing'").drop("raw_table"),
        [
            ("a", "CS", "landed", 3, 3),
            ("a", "AE", "empty", 0, 0),
            ("a", "AP", "empty", 0, 0),
        ],
    )
    assert outputs(out_dir / "raw") == ["site=a/source=cs_raw"]
    assert len(part_files(out_dir / "raw")) == len(
        {row_no // rows_per_block for row_no in sheet}
    )
    assert read_output(out_dir / "raw") == (
        sheet[1],
        [["", "", ""], sheet[3][:3], ["last", "", ""]],
    )


def test_refresh_keeps_site_names_and_row_numbers_and_reports_skipped_sheets(
    spark, data_dir, out_dir, monkeypatch
):
    monkeypatch.setattr(grids, "ROWS_PER_BLOCK", 4)
    names = [
        "007",
        "7",
        "",
        " a/b=c%20:*",
        "_Ñuñoa",
        "x" * 300,
        "{[\"#'?\\^]}",
        "__HIVE_DEFAULT_PARTITION__",
    ]
    sheet = {
        1: DELIVERY_HEADER,
        3: ["1", "5/3/2024", "a"],
        8: [],
        9: ["2", "5/3/2024", "b\nc"],
    }
    valid_rows = [row for name in names for row in online(name, "AE", sheet)]
    land(
        data_dir,
        online_rows=[
            *valid_rows,
            *online("7", "CS", sheet),
            *online("7", "AP", {0: None}),
        ],
    )

    events = sites.online_refresh(spark, data_dir, out_dir)
    expected = [(name, *event) for name in names for event in [(3, "A"), (9, "B\nC")]]
    assert_rows(events.select("site", "row_no", "serie"), expected)
    report = {
        row[1]: row[2]
        for row in read_output(out_dir / "report")[1]
        if row[0] == "7" and row[2] != "missing"
    }
    assert report == {"ae_raw": "ok", "cs_raw": "failed", "ap_raw": "empty"}


def test_refresh_overwrites_only_reingested_sheets(
    spark, data_dir, out_dir, monkeypatch
):
    monkeypatch.setattr(grids, "ROWS_PER_BLOCK", 4)
    special_site = "a+b c/ñ%"
    long_sheet = {
        1: DELIVERY_HEADER,
        **{row_no: ["1", "5/3/2024", "old"] for row_no in (2, 5, 9)},
    }
    names = [special_site, "x y=+", "b", "c"]
    land(
        data_dir,
        online_rows=[row for site in names for row in online(site, "AE", long_sheet)],
    )
    sites.online_refresh(spark, data_dir, out_dir)

    short_sheet = {1: DELIVERY_HEADER, 2: ["2", "5/3/2024", "new"]}
    rows = [
        *online(special_site, "AE", short_sheet),
        *online("x y=+", "AE", short_sheet),
        *online("b", "AE", {0: None}),
    ]
    events = sites.online_refresh(spark, land(data_dir, online_rows=rows), out_dir)
    assert_rows(
        events.select("site", "serie"), [(special_site, "NEW"), ("x y=+", "NEW")]
    )
    for layer_dir in (out_dir / "raw", out_dir / "processed"):
        row_counts = {
            site.name: len(read_output(site)[1]) for site in layer_dir.glob("site=*")
        }
        assert row_counts.pop("site=b") == row_counts.pop("site=c") == 3 and list(
            row_counts.values()
        ) == [1, 1]


def test_single_site_refresh_does_not_list_other_partitions(
    spark, data_dir, out_dir, monkeypatch
):
    sheet = {1: DELIVERY_HEADER, 2: ["1", "5/3/2024", "a"]}
    files_discovered = (
        spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics.METRIC_FILES_DISCOVERED()
    )

    def count_listed_files(site_names):
        land(
            data_dir,
            online_rows=[
                row for name in site_names for row in online(name, "AE", sheet)
            ],
        )
        before = files_discovered.getCount()
        assert sites.online_refresh(spark, data_dir, out_dir).count() == len(site_names)
        return files_discovered.getCount() - before

    assert count_listed_files([f"site {number}" for number in range(120)]) < 60
    # Add an unreadable part file so that any task scanning this other site's partition fails.
    (out_dir / "raw/site=site 8/source=ae_raw/block=00000/part-unreadable").mkdir()
    assert count_listed_files(["site 7"]) < 60

    monkeypatch.setattr(storage, "mounted_path", lambda path: None)
    assert count_listed_files([f"site {number}" for number in range(120)]) > 120
    assert count_listed_files(["site 7"]) < 60


def test_snapshot_clears_stale_blocks_when_manifest_is_missing(
    spark, data_dir, out_dir, monkeypatch
):
    monkeypatch.setattr(grids, "ROWS_PER_BLOCK", 4)
    write_files(
        out_dir,
        {
            f"raw/site=a/source=ae_raw/block=0000{block}/part-0.txt": "x\nold\n"
            for block in range(3)
        },
    )
    sites.sheet_snapshot(
        spark,
        land(data_dir, online_rows=online("a", "AE", {1: ["x"], 2: ["new"]})),
        out_dir,
    )
    assert read_output(out_dir / "raw") == (["x"], [["new"]])


def test_unreadable_or_missing_upload_preserves_previous_output(
    spark, data_dir, out_dir
):
    first_batch = [upload(f"{site}/pmp_im_raw.csv", "SERIE\nold\n") for site in "abc"]
    # The non-UTF-8 file is a synthetic test case.
    second_batch = [
        upload("a/pmp_im_raw.csv", "SERIE\nnew\n"),
        upload("b/pmp_im_raw.csv", b"\xf1"),
    ]
    for uploads in (first_batch, second_batch):
        sites.run_site_folders(spark, land(data_dir, source_files=uploads), out_dir)
    assert [row[0] for row in read_output(out_dir / "processed")[1]] == [
        "NEW",
        "OLD",
        "OLD",
    ]


def test_reads_arbitrary_sheet_using_its_header_row(spark, data_dir, out_dir):
    notes = {1: ["title"], 2: ["x", "", "x"], 3: ["NA", None], 5: [" a", "b", "c", "d"]}
    other_rows = [
        *online("a", "notas", notes),
        *online("b", "Notas", {2: ["x"]}),
        *online("c", "AE", notes),
    ]
    land(data_dir, online_rows=[*online("a", "Notas", notes), *other_rows])

    cells = sites.own_header_sheets(
        spark, data_dir, out_dir, sheets=["Notas"], header_row=2
    )
    headers = ["x", "", "x", ""]
    rows = {3: ["NA", "", "", ""], 5: notes[5]}
    assert_rows(
        cells,
        [
            ("a", "Notas", row, n + 1, headers[n], rows[row][n])
            for row in rows
            for n in range(4)
        ],
    )
    expected_report = [
        ["a", "Notas", "ok", "2"],
        ["b", "Notas", "empty", "0"],
        ["c", "Notas", "missing", "0"],
    ]
    assert sorted(read_output(out_dir / "sheets_read")[1]) == expected_report

    df = snapshot.read_site_sheet(
        spark.read.parquet(str(data_dir / "online_rows.parquet")),
        "a",
        "Notas",
        header_row=2,
    )
    assert df.columns == ["row_no", *headers] and sorted(df.collect()) == [
        (row, *rows[row]) for row in rows
    ]


def test_refresh_reads_downloaded_xlsx_files(spark, data_dir):
    (data_dir / "norte.xlsx").write_bytes(
        xlsx_file(("AE", {1: DELIVERY_HEADER, 2: ["1", "5/3/2024", "a"]}))
    )
    events = sites.online_refresh(spark, data_dir)
    assert_rows(
        events.select("site", "id_unico"), [("norte", "2024-03-05_A_1_ENTREGA")]
    )


def test_cleans_uploads_using_per_site_headers(spark, data_dir, out_dir):
    # The non-UTF-8 and misnamed files are synthetic test cases.
    files = {
        "a/ae_raw.csv": csv_text(
            ["SERIE", "FECHA", "N°", "SERIE"], ["s1 s2", "5/3/2024", "1", "other"]
        ),
        "b/ae_raw.csv": "\ufeff"
        + csv_text([*DELIVERY_HEADER, "OBSERVACIÓN"], ["2", "5/3/2024", "s3", "x,\ny"]),
        "b/cs_raw.csv": csv_text(DELIVERY_HEADER, ["3", "5/3/2024", "s4"]),
        "b/ap_raw.csv": "N°\n1\n".encode("latin-1"),
        "b/amfe_raw.csv": "",
        "b/old/pmp_im_raw.csv": "SERIE\ns5\n",
        "pmp_im_raw.csv": "SERIE\ns6\n",
    }
    land(data_dir, source_files=[upload(*file) for file in files.items()])

    report = sites.run_site_folders(spark, data_dir, out_dir)
    assert row_multiset(report, "site") == {("a",): 9, ("b",): 9}
    assert_rows(
        report.filter("status != 'missing'"),
        [
            ("a", "ae_raw", "ok", 1, 2),
            ("b", "ae_raw", "ok", 1, 1),
            ("b", "cs_raw", "failed", 1, 0),
            ("b", "ap_raw", "unreadable", 0, 0),
            ("b", "amfe_raw", "empty", 0, 0),
        ],
    )
    assert outputs(out_dir / "processed") == [
        "site=a/source=ae_raw",
        "site=b/source=ae_raw",
    ]
    assert read_output(out_dir / "processed/site=a")[0] == [
        "FECHA",
        "TIPO",
        "DOCUMENTO",
        "SERIE",
        "id_unico",
    ]
    assert read_output(out_dir / "processed/site=b")[1] == [
        [
            "2024-03-05 00:00:00",
            "ENTREGA",
            "x,\ny",
            "2",
            "S3",
            "2024-03-05_S3_2_ENTREGA",
        ]
    ]


def test_materialized_records_write_one_file_per_source_per_core(spark):
    conf_key = "spark.sql.shuffle.partitions"
    cores = spark.sparkContext.defaultParallelism
    texts = [
        (f"h{number}", template.table, "SERIE\na")
        for number in range(20 * cores)
        for template in TEMPLATES
    ]
    original_partitions = spark.conf.get(conf_key)
    spark.conf.set(conf_key, len(TEMPLATES) * cores)
    try:
        materialized = storage.materialize(
            sheet_records(spark, texts), partition_by=["source"]
        )
    finally:
        spark.conf.set(conf_key, original_partitions)

    assert_rows(materialized.select("site", "source"), [text[:2] for text in texts])
    file_counts = Counter(path.split("/")[-2] for path in materialized.inputFiles())
    assert file_counts == {f"source={template.table}": cores for template in TEMPLATES}


def test_write_cleaned_validates_sheets_once_and_avoids_higher_order_functions(
    spark, out_dir
):
    texts = [
        (
            "h1",
            "ae_raw",
            csv_text(
                [*DELIVERY_HEADER, "OBSERVACIÓN"], ["1,2", "5/3/2024", "a", 'un "eco"']
            ),
        ),
        ("h2", "ae_raw", csv_text(DELIVERY_HEADER, ["", "5/3/2024", "b"])),
    ]
    with written_plans() as plans:
        cleaned = site_sheets.write_cleaned(sheet_records(spark, texts), str(out_dir))

    assert dict(row_multiset(cleaned.lines, "site", "line").keys()) == {
        "h1": f'2024-03-05 00:00:00,{DELIVERY},"un ""eco""","1,2",A,"2024-03-05_A_1,2_{DELIVERY}"',
        "h2": f"2024-03-05 00:00:00,{DELIVERY},,B,2024-03-05_B__{DELIVERY}",
    }
    assert (
        sum("collect_set" in plan for plan in [*plans, physical_plan(cleaned.sheets)])
        == 1
    )
    assert [
        "lambdafunction" in plan
        for plan in plans
        if DELIVERY in plan and "Scan parquet" in plan
    ] == [False]


def test_ingested_site_folders_are_readable_by_downstream_jobs(
    spark, data_dir, out_dir
):
    (data_dir / "sur").mkdir()
    (data_dir / "sur/ae_raw.csv").write_bytes(
        csv_text(DELIVERY_HEADER, *(["1", "5/3/24", s] for s in "ba")).encode()
    )
    sites.land_site_folders(spark, data_dir, out_dir)
    events = records(
        worksheets.delivery_events(spark, out_dir)
        .orderBy("row_id")
        .select("site", "fecha", "serie")
    )
    assert events == [
        {"site": "sur", "fecha": datetime(2024, 3, 5), "serie": serial}
        for serial in "BA"
    ]


def make_delivery_upload(site, serials, month=6):
    content = csv_text(
        DELIVERY_HEADER, *(["1", "5/3/24", serial] for serial in serials)
    )
    return upload(f"{site}/ae_raw.csv", content, datetime(2025, month, 1))


def test_reingestion_streams_each_event_once_with_stable_row_id(
    spark, data_dir, out_dir, tmp_path
):
    def ingest_to_ledger(*uploads):
        sites.land_site_folders(spark, land(data_dir, source_files=uploads), out_dir)
        return row_multiset(
            streams.stream_ledger_ingest(spark, out_dir, tmp_path / "stream"),
            "site",
            "serie",
            "row_id",
        )

    first = ingest_to_ledger(
        make_delivery_upload("a", "xx"), make_delivery_upload("c", "w")
    )
    second = ingest_to_ledger(
        make_delivery_upload("a", "yxx", 7),
        make_delivery_upload("b", "z", 1),
        make_delivery_upload("c", "w", 7),
    )
    assert first < second and len({row_id for *_, row_id in second}) == 5
    assert sorted(row[:2] for row in second.elements()) == [
        ("a", "X"),
        ("a", "X"),
        ("a", "Y"),
        ("b", "Z"),
        ("c", "W"),
    ]


def test_ingestion_keeps_max_duplicate_count_across_uploads(
    spark, data_dir, out_dir, monkeypatch
):
    monkeypatch.setattr(grids, "ROWS_PER_BLOCK", 3)
    upload_versions = {"cut": ["abc", "a", "abc"], "pasted": ["a", "aaa", "baaaa"]}
    notes = ["", "N/A", "nan"]
    for month, note in enumerate(notes):
        files = [
            make_delivery_upload(site, serials[month], month + 1)
            for site, serials in upload_versions.items()
        ]
        retyped = upload(
            "retyped/ae_raw.csv",
            csv_text([*DELIVERY_HEADER, "OBSERVACIÓN"], ["1", "5/3/24", "a", note]),
        )
        sites.land_site_folders(
            spark, land(data_dir, source_files=[*files, retyped]), out_dir
        )
    ingested = sorted(
        (row["site"], row["serie"]) for row in read_rows(out_dir, "ae_raw")
    )
    expected = {"cut": "abc", "pasted": "aaaab", "retyped": "a"}
    assert ingested == [
        (site, serial) for site, serials in expected.items() for serial in serials
    ]


def test_interrupted_ingestion_recovers_on_next_run(
    spark, data_dir, out_dir, monkeypatch
):
    original_append = AppendTable.append

    def fail_on_file_log_append(table, *args):
        if table.path.endswith("landed_files"):
            raise OSError("stopped with the rows appended")
        return original_append(table, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(AppendTable, "append", fail_on_file_log_append)
        sites.land_site_folders(
            spark,
            land(data_dir, source_files=[make_delivery_upload("a", "x")]),
            out_dir,
        )
    sites.land_site_folders(
        spark,
        land(data_dir, source_files=[make_delivery_upload(site, "x") for site in "ab"]),
        out_dir,
    )
    assert sorted(row["site"] for row in read_rows(out_dir, "ae_raw")) == ["a", "b"]


def test_ingestion_tracks_missing_columns_per_file(spark, data_dir, out_dir):
    files = [
        upload("a/amfe_raw.csv", "Serie\nx\n"),
        upload("b/amfe_raw.csv", "Serie,Fecha\ny,\n"),
    ]
    sites.land_site_folders(spark, land(data_dir, source_files=files), out_dir)
    assert_rows(
        worksheets.risk_register(spark, out_dir).select("serie", "id_unico"),
        [("X", None)],
    )
    assert_rows(
        quality.rejected_rows(spark, out_dir).select("site", "reason"),
        [("b", "no_date")],
    )


def test_csv_scan_matches_python_csv_reader(spark, medium_dir, data_dir, out_dir):
    uploads = [
        *read_rows(medium_dir, "source_files"),
        upload("x/ot2025_raw.csv", b"OT\n\xf1\n"),
    ]
    files = {
        row["file_path"]: row["file_bytes"]
        for row in uploads
        if row["file_path"].endswith("/ot2025_raw.csv")
    }
    expected = [
        (
            path,
            *(
                None if row.get(name) in NA_VALUES else row.get(name)
                for name in WORK_ORDERS.names
            ),
        )
        for path, content in files.items()
        if reference_read_csv(content)
        for row in raw_rows(WORK_ORDERS, *reference_read_csv(content))
    ]
    assert_rows(
        sites.csv_scan(spark, land(data_dir, source_files=uploads), out_dir), expected
    )
    reported = {row[0] for row in read_output(out_dir / "unreadable_files")[1]}
    assert reported == {
        path for path, content in files.items() if not reference_read_csv(content)
    }
