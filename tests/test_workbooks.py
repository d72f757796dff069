"""Tests for building a maintenance history from workbooks with one sheet per device."""

import re
from datetime import date, datetime

import pytest

from bitacora.jobs import steps, workbooks
from bitacora.jobs.tables import Tables
from bitacora.operators import grids
from bitacora.plans.terms import CORRECTIVE, PREVENTIVE, UNTYPED
from bitacora.plans.workbook_history import Workbooks
from bitacora.plans.workbook_sheets import Conventions
from bitacora.sources.batch_tables import MergeTable
from bitacora.sources.uploads import UPLOADS_SCHEMA
from tests.support.frames import (
    assert_rows,
    assert_same_tables,
    make_df,
    part_files,
    read_output,
)
from tests.support.landed import land, read_rows, upload
from tests.support.plans import written_plans
from tests.support.stated import SqlReference
from tests.support.workbooks import (
    HEADER,
    device_sheet,
    index_sheet,
    sheet_rows,
    xlsx_file,
)

VISIT = ["05/03/2024", "x"]
WORKBOOK = [
    index_sheet("eq 1", "EQ1", "eq2", "eq3", "eq4", "CPAP-01", "N/A"),
    device_sheet("eq 1", "from an older copy"),
    (
        "EQ1",
        {
            8: HEADER,
            9: ["05/03/2024", None, None, "no mark"],
            10: ["05/03/2024", "x", "x", "both", "marks", " doc "],
            11: ["05/03/2024", None, "x", "no", "mark"],
            12: ["2024-03-05 00:00:00", None, "x", "no mark"],
            13: HEADER,
            14: [None, "x", None, "undated"],
        },
    ),
    ("eq3", {8: ["Fecha", "MC"], 9: VISIT}),
    ("eq4", "<cut"),
    device_sheet("CPAP-01", "of an invalid id"),
    device_sheet("eq9", "of an unlisted device"),
]


def test_detects_first_row_matching_all_header_criteria(spark, data_dir):
    cases = [
        ({7: HEADER, 8: VISIT}, (False, 7, 1)),
        ({12: HEADER, 99: VISIT}, (False, 12, 1)),
        ({6: HEADER, 8: VISIT}, (False, None, None)),
        ({13: HEADER, 14: VISIT}, (False, None, None)),
        ({7: ["FECHA DE COMPRA"], 9: ["empleado", "FECHA"], 10: VISIT}, (False, 9, 2)),
        ({7: ["MC", None, "FECHA"], 8: ["FECHA", "MP"], 9: VISIT}, (False, 8, 1)),
        ({7: ["FECHA ", "MC"], 8: VISIT}, (False, None, None)),
        ({7: ["FECHA", "M", "C"], 8: VISIT}, (False, None, None)),
        ({7: HEADER, 8: ["N/A", "x"]}, (False, None, None)),
        ({1: ["title"], 7: ["NA", *HEADER], 8: [None, *VISIT]}, (True, 7, 2)),
        ({7: [*[None] * 200, *HEADER], 8: [*[None] * 200, *VISIT]}, (True, 7, 201)),
        ({}, (True, None, None)),
    ]
    land(data_dir, sheet_rows=sheet_rows("h1", *(("eq", sheet) for sheet, _ in cases)))
    expected = [
        ("h1", sheet_idx, *layout) for sheet_idx, (_, layout) in enumerate(cases, 1)
    ]
    assert_rows(workbooks.detect_header_row(spark, data_dir), expected)


def test_resolves_columns_by_first_matching_header_or_position(spark, data_dir):
    sheets = [
        {
            7: ["FECHA", "mp ", "obs", "OBS", "Link informe", "DOCUMENTO"],
            8: ["d", "X", "first", "second", "url", "n"],
        },
        {7: [None, "FECHA", "OBSERVACIONES", "MC"], 8: [None, "d", "second used", "X"]},
        {7: ["fecha", "FECHA", "MC"], 8: ["loose", "exact"], 9: ["loose only"]},
    ]
    land(data_dir, sheet_rows=sheet_rows("h1", *(("eq", sheet) for sheet in sheets)))
    assert_rows(
        workbooks.extract_sheet_events(spark, data_dir).select(
            "fecha_text", "tipo", "reporte", "documento"
        ),
        [
            ("d", PREVENTIVE, "first", "url"),
            ("d", CORRECTIVE, "", "second used"),
            ("loose", UNTYPED, "", "exact"),
        ],
    )


def test_workbook_file_produces_ordered_history_and_reports(spark, data_dir, out_dir):
    (data_dir / "hdv.xlsx").write_bytes(xlsx_file(*WORKBOOK))
    (data_dir / "~$hdv.xlsx").write_bytes(b"a lock file, made up for the test")
    workbooks.workbook_file_history(spark, data_dir, out_dir)

    header, history_rows = read_output(out_dir / "hdv_processed")
    assert header[3:10] == [
        "FECHA",
        "TIPO",
        "REPORTE",
        "DOCUMENTO",
        "NIC",
        "SERIE",
        "id_unico",
    ]
    assert [row[4:10] for row in history_rows] == [
        [PREVENTIVE, "no mark", "", "EQ1", "S7", f"2024-03-05_S7__{PREVENTIVE}"],
        [
            CORRECTIVE,
            "both marks",
            " doc ",
            "EQ1",
            "S7",
            f"2024-03-05_S7_DOC_{CORRECTIVE}",
        ],
        [UNTYPED, "no mark", "", "EQ1", "S7", f"2024-03-05_S7__{UNTYPED}"],
    ]
    [report_file] = part_files(out_dir / "error_reports")
    assert [
        line.split(" - ")[0]
        for line in report_file.read_text(encoding="utf-8").splitlines()
    ] == [
        "NIC eq2: Hoja no encontrada",
        "NIC eq3: Estructura de datos no válida o vacía",
        "NIC eq4: Error inesperado",
    ]
    assert sorted(read_output(out_dir / "summary")[1]) == [
        ["hdv.xlsx", "ok", "3", "2", "4", "3"],
        ["~$hdv.xlsx", "unreadable", "0", "0", "0", "0"],
    ]
    unreadable_sheets = sorted(
        row[:3] for row in read_output(out_dir / "unreadable_sheets")[1]
    )
    assert unreadable_sheets == [["hdv.xlsx", "5", "eq4"], ["~$hdv.xlsx", "0", ""]]


def test_error_report_is_removed_after_workbook_is_fixed(spark, data_dir, out_dir):
    land(data_dir, sheet_rows=sheet_rows("h1", index_sheet("b", "a\n")))
    report_df = steps.error_report_sink(spark, data_dir, out_dir)
    assert_rows(
        report_df,
        [("h1", 0, "NIC b: Hoja no encontrada\nNIC a\n: Hoja no encontrada\n")],
    )
    land(
        data_dir,
        sheet_rows=sheet_rows("h1", index_sheet("a"), device_sheet("a", "visit")),
    )
    assert_rows(workbooks.error_report(spark, data_dir, out_dir), [])
    assert part_files(out_dir / "error_reports") == []


def test_error_report_preserves_original_workbook_name(spark, data_dir):
    names = ["Ñuñoa", "x" * 200, "plain"]
    land(
        data_dir,
        sheet_rows=[
            row for name in names for row in sheet_rows(name, index_sheet("a"))
        ],
    )
    assert_rows(steps.error_report_sink(spark, data_dir).select("workbook"), zip(names))


def test_duplicate_index_entries_each_match_the_asset_sheet(spark, data_dir):
    land(
        data_dir,
        sheet_rows=sheet_rows("h1", index_sheet("a", "A"), device_sheet("a", "visit")),
    )
    assert_rows(
        steps.match_asset_sheets(spark, data_dir).select("index_row", "serie"),
        [(7, "S7"), (8, "S8")],
    )
    assert_rows(
        workbooks.workbook_history(spark, data_dir).select("index_row", "serie"),
        [(7, "S7")],
    )


def test_history_scans_cells_three_times_without_exploding_them(spark, small_dir):
    with written_plans() as plans:
        workbooks.workbook_history(spark, small_dir)
    assert len(re.findall("ReadSchema: .*[<,]cells:", "\n".join(plans))) == 3
    assert not re.search(r"explode\(cells", "\n".join(plans))


def test_run_with_custom_index_sheet_produces_history_errors_and_report(
    spark, data_dir, out_dir
):
    custom_index = ("Lista 1", index_sheet("a", "b", "0", "b")[1])
    rows = sheet_rows("h1", custom_index, device_sheet("a", "x", "y")) + sheet_rows(
        "h2", index_sheet("a")
    )
    land(data_dir, sheet_rows=rows)
    report_df = workbooks.workbook_run_report(
        spark, data_dir, out_dir, index_sheet="LISTA1"
    )
    metrics = ["history_rows", "accepted_ids", "rejected_ids", "errors"]
    expected = [
        ("h1", "status", 1, "ok", None),
        *(
            ("h1", "summary", i + 1, metrics[i], count)
            for i, count in enumerate([2, 1, 2, 2])
        ),
        ("h1", "rejected_id", 1, "0", None),
        ("h1", "rejected_id", 2, "b", None),
        ("h1", "common_error", 1, "Hoja no encontrada", 2),
        ("h2", "status", 1, "no_index", None),
        *(("h2", "summary", i + 1, name, 0) for i, name in enumerate(metrics)),
    ]
    assert_rows(report_df, expected)
    assert (
        len(read_output(out_dir / "hdv_processed")[1]) == 2
        and len(part_files(out_dir / "error_reports")) == 1
    )


def test_diffs_each_valid_upload_against_previous_valid_upload(spark, data_dir):
    def make_upload(path, month, *visits):
        rows = {
            row: [day, None, "x", text, None, document]
            for row, (day, text, document) in enumerate(visits, 9)
        }
        return upload(
            path,
            xlsx_file(index_sheet("eq"), ("eq", {8: HEADER, **rows})),
            datetime(2025, month, 1),
        )

    updated_visits = [
        ("5/3/2024 10:30", "same", None),
        ("2024-03-05", "same", "ignored"),
        ("5/3/2024", "edited", "7"),
    ]
    uploads = [
        make_upload(
            "a/z.xlsx",
            1,
            ("5/3/2024", "same", None),
            ("5/3/2024", "edited", None),
            ("5/3/2024", "lost", "1"),
        ),
        upload("a/broken.xlsx", b"made up for the test", datetime(2025, 2, 1)),
        make_upload("a/b.xlsx", 3, *updated_visits, ("5/3/2024", "new", None)),
        make_upload("a/c.xlsx", 3, *updated_visits, ("5/3/2024", "new", None)),
        make_upload("b/only.xlsx", 4, *updated_visits),
    ]
    changes_df = workbooks.workbook_changes(spark, land(data_dir, source_files=uploads))
    common_fields = ("a", "a/b.xlsx", "a/z.xlsx", "EQ", date(2024, 3, 5))
    expected = [
        (
            *common_fields,
            "edited",
            "changed",
            PREVENTIVE,
            PREVENTIVE,
            None,
            "7",
            "S7",
            "S7",
        ),
        (*common_fields, "lost", "removed", PREVENTIVE, None, "1", None, "S7", None),
        (*common_fields, "new", "added", None, PREVENTIVE, None, None, None, "S7"),
    ]
    assert_rows(changes_df, expected)


def test_validation_reports_status_for_each_index_failure(spark, data_dir):
    index_name = index_sheet()[0]
    cases = {
        "unreadable": [(index_name, "cut short")],
        "no_index": [("Equipos Críticos 2019", index_sheet()[1])],
        "too_short": [index_sheet("a"), (index_name, {5: ["EQUIPO", "NIC", "SERIE"]})],
        "missing_columns": [(index_name, {6: [" nic"], 7: ["a"]})],
        "ok": [index_sheet("a"), (index_name, "cut short")],
    }
    land(
        data_dir,
        sheet_rows=[
            row
            for status, sheets in cases.items()
            for row in sheet_rows(status, *sheets)
        ],
    )
    expected = [
        (status, status, "EQUIPO,SERIE" if status == "missing_columns" else None)
        for status in cases
    ]
    assert_rows(
        workbooks.workbook_validation(spark, data_dir).drop("index_sheet_idx"), expected
    )
    assert_rows(
        workbooks.asset_index(spark, data_dir).select("workbook", "nic"), [("ok", "a")]
    )


@pytest.mark.parametrize("other_name", [None, "other"])
def test_asset_index_includes_rows_with_null_or_mismatched_sheet_name(
    spark, data_dir, other_name
):
    rows = sheet_rows("h1", index_sheet("a", "b"))
    rows[-1]["sheet"] = other_name
    assert_rows(
        workbooks.asset_index(spark, land(data_dir, sheet_rows=rows)).select("nic"),
        [("a",), ("b",)],
    )


def test_reads_workbooks_with_custom_conventions(spark, data_dir):
    sheets = [
        ("lista", {1: ["NIC", "SERIE", "EQUIPO"], 2: ["a", "s"]}),
        ("a", {2: HEADER, 3: VISIT}),
    ]
    sheet_rows_df = Tables(
        spark, land(data_dir, sheet_rows=sheet_rows("h1", *sheets))
    ).sheet_rows
    history_df = Workbooks(sheet_rows_df, Conventions("LISTA", 1, 1, 3)).history
    assert_rows(history_df.select("id_unico"), [(f"2024-03-05_S__{CORRECTIVE}",)])


def test_history_is_independent_of_partitioning_and_block_size(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr(grids, "ROWS_PER_BLOCK", 3)
    history_df = Workbooks(Tables(spark, small_dir).sheet_rows.repartition(7)).history
    assert_same_tables(
        history_df.toArrow(), SqlReference(small_dir).table("workbook_history")
    )


def test_sample_file_history_matches_sql_reference_on_decoded_sheets(
    spark, medium_dir, data_dir, out_dir
):
    workbooks.workbook_scan(spark, medium_dir, out_dir)
    sql_ref = SqlReference(land(data_dir, sheet_rows=read_rows(out_dir, "sheet_rows")))
    assert_same_tables(
        workbooks.workbook_file_history(spark, medium_dir).toArrow(),
        sql_ref.table("workbook_history"),
    )

    valid_paths = {
        row["workbook"]
        for row in sql_ref.records("workbook_validation")
        if row["status"] == "ok"
    }
    sorted_uploads = sorted(
        (row["modified_at"], row["file_path"])
        for row in read_rows(medium_dir, "source_files")
    )
    latest_by_site = {
        path.split("/")[0]: path for _, path in sorted_uploads if path in valid_paths
    }
    refreshed_df = workbooks.workbook_refresh(spark, medium_dir).drop("site")
    expected_rows = [
        row
        for row in sql_ref.records("workbook_history")
        if row["workbook"] in latest_by_site.values()
    ]
    assert_rows(
        refreshed_df,
        [tuple(row[name] for name in refreshed_df.columns) for row in expected_rows],
    )


def test_site_history_reflects_latest_valid_upload(spark, out_dir, monkeypatch):
    histories = workbooks.SiteHistories(spark, out_dir)

    def apply_uploads(*uploads):
        files = [
            (path, datetime(2025, month, 1), xlsx_file(*sheets))
            for path, month, sheets in uploads
        ]
        histories.apply(make_df(spark, UPLOADS_SCHEMA, files))

    def make_sheets(report_text):
        return [index_sheet("eq"), device_sheet("eq", report_text)]

    def fail_upsert(*_):
        raise OSError("stopped before the switch")

    apply_uploads(
        ("a/2.xlsx", 2, make_sheets("a2")),
        ("b/2.xlsx", 2, make_sheets("b2")),
        ("c/2.xlsx", 2, make_sheets("c2")),
    )
    batch = [
        ("a/1.xlsx", 1, make_sheets("a1")),
        ("b/3.xlsx", 3, [("no index", {})]),
        ("c/3.xlsx", 3, [index_sheet()]),
    ]
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(MergeTable, "upsert", fail_upsert)
        apply_uploads(*batch, ("d/1.xlsx", 1, make_sheets("d1")))
    assert_rows(histories.read().select("reporte"), [("a2",), ("b2",), ("c2",)])

    apply_uploads(
        *batch, ("d/1.xlsx", 1, make_sheets("d1")), ("b/2.xlsx", 2, make_sheets("b2"))
    )
    assert_rows(
        histories.read().select("site", "reporte"),
        [("a", "a2"), ("b", "b2"), ("d", "d1")],
    )
    assert_rows(
        histories.refused().select("workbook", "status"), [("b/3.xlsx", "no_index")]
    )


def test_skips_processed_uploads_and_does_not_read_superseded_runs(spark, out_dir):
    histories = workbooks.SiteHistories(spark, out_dir)
    content_by_month = {
        month: xlsx_file(index_sheet("eq"), device_sheet("eq", str(month)))
        for month in (1, 2)
    }
    files = [
        (f"a/{month}.xlsx", datetime(2025, month, 1), content)
        for month, content in content_by_month.items()
    ]
    for count in (1, 2):
        histories.apply(make_df(spark, UPLOADS_SCHEMA, files[:count]))
    with written_plans() as plans:
        histories.apply(make_df(spark, UPLOADS_SCHEMA, files))
    assert plans == [] and not any(
        "history/0000000000" in file for file in histories.read().inputFiles()
    )
    assert_rows(histories.read().select("reporte"), [("2",)])
