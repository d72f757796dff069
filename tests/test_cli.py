"""Tests for the command-line interface."""

import pytest

from bitacora import cli
from tests.support.frames import read_output
from tests.support.landed import csv_text, land, read_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda master: spark)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_tokens = capsys.readouterr().out.split()
    assert all(name in help_tokens for name in cli.find_jobs())


def test_run_all_cleans_exports_and_prints_report(data_dir, out_dir, capsys):
    (data_dir / "pmp_im_raw.csv").write_text(csv_text(["SERIE"], ["a"]))
    cli.main(["run_all", str(data_dir), "--out-dir", str(out_dir)])
    assert "|pmp_im_raw|ok|1|1|" in capsys.readouterr().out.replace(" ", "")
    assert read_output(out_dir / "pmp_im_processed")[0] == [
        "SERIE",
        "CATEGORIA",
        "id_unico",
    ]


def test_passes_parsed_options_to_job_and_saves_result(data_dir, out_dir):
    land(data_dir, ot2025_raw=[{"ot": "1", "fecha_ingreso": "1/1/2025"}])
    period_args = ["--first-day", "2025-01-01", "--last-day", "2025-01-31"]
    cli.main(
        ["work_order_backlog", str(data_dir), *period_args, "--save", str(out_dir)]
    )
    assert read_output(out_dir)[1] == [["h1", "2025-01-01", "1", "0", "1", "30.0"]]


def test_template_option_selects_worksheet_by_table_name(data_dir, out_dir):
    land(
        data_dir,
        online_rows=[
            {"sheet": "AE", "row_no": n, "cells": [text]}
            for n, text in [(1, "N°"), (2, "7")]
        ],
    )
    save_args = ["--save", str(out_dir / "result.parquet"), "--save-as", "parquet"]
    cli.main(["grid_to_table", str(data_dir), "--template", "ae_raw", *save_args])
    assert [row["numero"] for row in read_rows(out_dir, "result")] == ["7"]


def test_save_does_not_overwrite_existing_directory(data_dir):
    with pytest.raises(SystemExit):
        cli.main(["fleet_age", land(data_dir), "--save", str(data_dir)])
    assert (data_dir / "catastro_raw.parquet").exists()


def test_missing_input_table_raises(data_dir):
    with pytest.raises(FileNotFoundError, match="sheet_rows"):
        cli.main(["workbook_history", str(data_dir)])
