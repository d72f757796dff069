"""Tests for cleaning the nine worksheets, individually and in a resumable run."""

from datetime import datetime

import pytest
from pyspark.sql.functions import raise_error

from bitacora.jobs import worksheets as jobs
from bitacora.jobs.tables import Tables
from bitacora.operators.columns import MissingColumnsError
from bitacora.sources import templates
from bitacora.sources.csv_tables import write_csv
from tests.support.frames import (
    assert_rows,
    row_multiset,
    part_files,
    read_output,
    records,
)
from tests.support.landed import csv_text, land

MARCH_5 = datetime(2024, 3, 5)


def export(data_dir, table, *rows):
    (data_dir / f"{table}.csv").write_bytes(csv_text(*rows).encode())


def test_loan_export_produces_one_keyed_event_per_serial(
    spark, data_dir, out_dir, caplog
):
    export(
        data_dir,
        "ap_raw",
        [
            "SN EQUIPO EN PRESTAMO",
            "N°",
            "N° AP ",
            "FECHA",
            "UNIDAD QUE ENTREGA",
            "FECHA",
        ],
        ["0044 / b7.", "1.-", " ap-9 ", "05-03-24", "UCI A PABELLÓN", "ignored"],
        ["NA", "2.-", "AP-10", "05-03-24", ""],
        ["/", "3.-", "AP-11", "05-03-24", ""],
        ["c8", "4.-", "AP-12", "0503-2024", ""],
    )
    with caplog.at_level("INFO", "bitacora"):
        jobs.loan_events(spark, data_dir, out_dir)
    event = ["2024-03-05 00:00:00", "PRESTAMO", "UCI A PABELLÓN", " ap-9 "]
    assert read_output(out_dir / "ap_processed") == (
        ["FECHA", "TIPO", "REPORTE", "DOCUMENTO", "SERIE", "id_unico"],
        [
            [*event, "0044", "2024-03-05_0044_AP-9_PRESTAMO"],
            [*event, "B7", "2024-03-05_B7_AP-9_PRESTAMO"],
        ],
    )
    assert "4 rows read, 2 written" in caplog.text


def test_missing_optional_columns_are_omitted(spark, data_dir, out_dir):
    export(
        data_dir,
        "pmp2025_raw",
        ["SITUACIÓN (LPF)", "SERIE", "CATEGORÍA"],
        ["hecho", " a1", "EC"],
        ["", "", "ec"],
    )
    export(
        data_dir,
        "catastro_raw",
        ["AÑO DE ADQUISICIÓN", "NOMBRE EQUIPO", "SERIE"],
        ["2019.0", "Bomba ", "a1"],
    )
    export(data_dir, "cs_raw", [" N°", "FECHA", "SERIE"], ["", "never", "a1"])
    jobs.run_all(spark, data_dir, out_dir)
    assert read_output(out_dir / "pmp2025_processed") == (
        ["SERIE", "CATEGORIA", "ESTADO", "id_unico"],
        [["A1", "Equipo crítico", "HECHO", "A1"], ["", "NO_DEFINIDO", "", ""]],
    )
    assert read_output(out_dir / "catastro_processed") == (
        ["SERIE", "EQUIPO", "AÑO DE ADQUISICIÓN", "id_unico"],
        [["A1", "Bomba ", "2019", "A1"]],
    )
    assert read_output(out_dir / "cs_processed") == (
        ["FECHA", "TIPO", "DOCUMENTO", "SERIE", "id_unico"],
        [],
    )


def test_service_history_fills_missing_text_columns(spark, data_dir):
    export(
        data_dir, "hdv_im_raw", ["SERIE", "FECHA", "TIPO"], ["a / b", "5/3/2024", "NA"]
    )
    assert_rows(
        jobs.high_index_history(spark, data_dir),
        [(MARCH_5, None, "", "", "A / B", "2024-03-05_A / B__")],
    )


def test_risk_register_without_dates_keeps_rows_with_null_keys(spark, data_dir):
    export(data_dir, "amfe_raw", ["criticidad", "ESTADO"], ["Alta", "abierto"])
    assert records(jobs.risk_register(spark, data_dir)) == [
        {
            "criticidad": "Alta",
            "fecha": None,
            "serie": "",
            "estado": "abierto",
            "id_unico": None,
        }
    ]


def test_numeric_source_columns_are_read_as_strings(spark, data_dir):
    spark.sql("SELECT 7 AS numero, 20240305 AS fecha, 123 AS serie").write.parquet(
        str(data_dir / "ae_raw.parquet")
    )
    assert_rows(
        jobs.delivery_events(spark, data_dir),
        [(MARCH_5, "ENTREGA", "7", "123", "2024-03-05_123_7_ENTREGA")],
    )


def test_missing_required_column_raises(spark, data_dir, out_dir):
    export(data_dir, "cs_raw", ["N°", "FECHA", "SERIE"], ["1", "5/3/2024", "a"])
    with pytest.raises(MissingColumnsError):
        jobs.service_dispatch_events(spark, data_dir, out_dir)
    assert not out_dir.exists()


def test_empty_source_writes_no_output(spark, data_dir, out_dir):
    assert_rows(jobs.delivery_events(spark, land(data_dir), out_dir), [])
    assert not out_dir.exists()


def test_run_all_reports_every_source_and_is_idempotent(spark, data_dir, out_dir):
    export(
        data_dir,
        "ae_raw",
        ["N°", "FECHA", "SERIE"],
        ["1", "5/3/2024", "a b c"],
        ["", "", ""],
    )
    export(data_dir, "ap_raw", ["FECHA"], ["5/3/2024"])
    export(data_dir, "cs_raw", [" N°", "FECHA", "SERIE"])
    export(data_dir, "amfe_raw")
    # Simulate a corrupt Parquet file.
    (data_dir / "ot2025_raw.parquet").write_bytes(b"this is no table")
    expected = {
        template.table: ("missing", 0, 0) for template in templates.TEMPLATES
    } | {
        "ae_raw": ("ok", 2, 3),
        "ap_raw": ("failed", 1, 0),
        "cs_raw": ("empty", 0, 0),
        "amfe_raw": ("empty", 0, 0),
    }
    for _ in range(2):
        assert_rows(
            jobs.run_all(spark, data_dir, out_dir),
            [(source, *result) for source, result in expected.items()],
        )
        assert [path.name for path in out_dir.glob("*_processed")] == ["ae_processed"]
        assert len(read_output(out_dir / "ae_processed")[1]) == 3


def test_non_utf8_export_is_reported_as_missing(spark, data_dir, out_dir):
    # Simulate an export saved with the wrong encoding.
    (data_dir / "pmp_im_raw.csv").write_bytes("SERIE\nAÑ1\n".encode("latin-1"))
    assert row_multiset(
        jobs.run_all(spark, data_dir, out_dir), "status", "rows_in"
    ) == {("missing", 0): 9}
    assert row_multiset(jobs.tolerant_load(spark, data_dir), "status") == {
        ("missing",): 9
    }
    assert not list(out_dir.glob("*_processed"))


def test_handles_mixed_line_endings_and_preserves_quoted_newlines(spark, data_dir):
    text = 'SERIE,FECHA,ACTIVIDAD\r\na,5/3/2024,one\nb,5/3/2024,"two\r\nlines"\r\nc,5/3/2024,three\r\n'
    (data_dir / "hdv_im_raw.csv").write_bytes(text.encode())
    history_df = jobs.high_index_history(spark, data_dir).select("serie", "reporte")
    assert_rows(history_df, [("A", "one"), ("B", "two\r\nlines"), ("C", "three")])
    assert_rows(
        jobs.run_all(spark, data_dir).filter("status = 'ok'"),
        [("hdv_im_raw", "ok", 3, 3)],
    )


def test_parquet_risk_register_descriptive_column_names_are_case_insensitive(
    spark, data_dir
):
    raw_df = spark.sql(
        "SELECT 'a' AS serie, '5/3/2024' AS fecha, 'Alta' AS CRITICIDAD, 'abierto' AS Estado"
    )
    raw_df.write.parquet(str(data_dir / "amfe_raw.parquet"))
    assert_rows(
        jobs.risk_register(spark, data_dir),
        [("Alta", MARCH_5, "A", "abierto", "A_2024-03-05")],
    )


def test_date_format_inference_is_opt_in(spark, data_dir):
    def make_rows(template):
        return [
            {template.raw_name("serie"): "a", template.raw_name("fecha"): day}
            for day in ("5 mar 2024", "ayer")
        ]

    land(
        data_dir,
        **{template.table: make_rows(template) for template in templates.DATED_SHEETS},
    )
    for enabled in (False, True):
        report_df = jobs.run_all(spark, data_dir, guess_dates=enabled).filter(
            "status = 'ok' AND source != 'catastro_raw'"
        )
        assert row_multiset(report_df, "rows_out") == {(int(enabled),): 6}
        inventory_df = jobs.asset_inventory(spark, data_dir, guess_dates=enabled)
        assert_rows(
            inventory_df.select("fecha"), [(MARCH_5 if enabled else None,), (None,)]
        )


class SimulatedCrash(BaseException):
    """Simulates abrupt process termination."""


def test_resumed_run_reprocesses_only_unfinished_sources(
    spark, small_dir, out_dir, tmp_path, monkeypatch
):
    def write_partial_and_crash(df, path):
        if path.endswith(templates.LOANS.output):
            write_csv(df.limit(3), path)
            raise SimulatedCrash
        write_csv(df, path)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(jobs, "write_csv", write_partial_and_crash)
        jobs.run_all(spark, small_dir, out_dir)
    finished_files = part_files(out_dir / templates.DELIVERIES.output)

    resumed_df = jobs.finish_run(spark, small_dir, out_dir)
    assert set(
        row_multiset(resumed_df.filter("attempt != 1"), "source", "attempt")
    ) == {("ap_raw", 2)}
    assert part_files(out_dir / templates.DELIVERIES.output) == finished_files
    uninterrupted_df = jobs.finish_run(spark, small_dir, tmp_path / "uninterrupted")
    assert row_multiset(resumed_df.drop("attempt")) == row_multiset(
        uninterrupted_df.drop("attempt")
    )


def test_task_failure_in_one_source_does_not_block_others(
    spark, data_dir, out_dir, monkeypatch
):
    def write_with_task_failure(df, path):
        should_fail = path.endswith(templates.INVENTORY.output)
        write_csv(
            (
                df.withColumn("site", raise_error("site").cast("string"))
                if should_fail
                else df
            ),
            path,
        )

    land(data_dir, catastro_raw=[{"serie": "a"}], pmp_im_raw=[{"serie": "a"}])
    monkeypatch.setattr(jobs, "write_csv", write_with_task_failure)
    report_df = jobs.run_all(spark, data_dir, out_dir).filter("status != 'empty'")
    assert_rows(
        report_df, [("catastro_raw", "failed", 1, 0), ("pmp_im_raw", "ok", 1, 1)]
    )


def test_new_run_does_not_reuse_previous_run_outputs(spark, data_dir, out_dir):
    jobs.run_all(spark, land(data_dir, pmp_im_raw=[{"serie": "a"}]), out_dir)
    jobs.CleaningRun(spark, land(data_dir, pmp_im_raw=[{"serie": "a"}] * 2), out_dir)
    assert_rows(
        jobs.finish_run(spark, data_dir, out_dir), [("pmp_im_raw", "h1", 2, 2, 2)]
    )


@pytest.mark.parametrize("template", templates.TEMPLATES, ids=str)
def test_cleaning_plan_has_no_shuffle_or_python_udf_and_parses_dates_once(
    spark, small_dir, template
):
    plan = (
        Tables(spark, small_dir)
        .cleaned(template)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("lpad(") == (template in templates.DATED_SHEETS)


def test_filters_and_projections_are_pushed_down_to_scan(spark, small_dir):
    serials_df = Tables(spark, small_dir).repairs.filter("site = 'h1'").select("serie")
    scan_metadata = (
        serials_df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metadata()
    )
    assert "EqualTo(site,h1)" in scan_metadata.apply("PushedFilters")
    assert (
        scan_metadata.apply("ReadSchema")
        == "struct<site:string,identificacion_equipo:string,fecha_cierre:string>"
    )
