"""Jobs that ingest and clean site worksheets from spreadsheet exports and CSV uploads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from bitacora import storage
from bitacora.jobs.tables import Tables
from bitacora.operators import grids
from bitacora.operators.cleaning import nullify_na_text
from bitacora.plans import site_sheets, snapshot
from bitacora.plans.landing import LandedTables
from bitacora.plans.last_good import LastGoodOutputs
from bitacora.plans.site_sheets import SHEET_KEY
from bitacora.plans.terms import EVENT_COLUMNS
from bitacora.sources import templates, text_files
from bitacora.sources.arrivals import DEFAULT_NUM_BATCHES, compute_arrival_periods
from bitacora.sources.csv_tables import write_csv
from bitacora.sources.templates import Template


def write_snapshot(online_rows: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Overwrite each site's non-empty worksheets as CSV in ``raw``; return all sheet statuses and the written records.

    Missing or empty sheets keep their output from the previous run.
    """
    sheet_statuses = storage.materialize(snapshot.assess_online_sheets(online_rows))
    landed_sheets = sheet_statuses.filter("status = 'landed'")
    records = snapshot.landed_records(online_rows, landed_sheets)
    text_files.write_csv_files(
        landed_sheets, records, storage.join(out_dir, "raw"), SHEET_KEY
    )
    return sheet_statuses, records


def write_processed(
    records: DataFrame, sites: DataFrame, out_dir: str, guess_dates: bool
) -> tuple[DataFrame, DataFrame]:
    """Overwrite each valid sheet's CSV in ``processed``; return the events and a status report for all sources."""
    cleaned = site_sheets.write_cleaned(
        records, storage.join(out_dir, "processed"), guess_dates
    )
    return cleaned.events, site_sheets.account(sites, cleaned.sheets, cleaned.lines)


def process_uploads(
    tables: Tables, out_dir: str, guess_dates: bool
) -> tuple[DataFrame, DataFrame]:
    """Clean every uploaded ``<site>/<raw table>.csv``; return the events and a status report for all sources."""
    files = site_sheets.select_sheet_files(tables.sheet_uploads).drop("modified_at")
    records = site_sheets.read_records(text_files.open_uploads(files))
    return write_processed(records, tables.uploading_sites, out_dir, guess_dates)


def process_online(
    tables: Tables, out_dir: str, guess_dates: bool
) -> tuple[DataFrame, DataFrame]:
    """Write a snapshot and clean its files; return the events and a status report for all sources.

    The CSV files do not store spreadsheet row numbers, so these are joined back onto the records.
    """
    sheet_statuses, written_records = write_snapshot(tables.online_rows, out_dir)
    files = text_files.read_outputs_of(
        storage.join(out_dir, "raw"),
        sheet_statuses.filter("status = 'landed'"),
        SHEET_KEY,
    )
    records = snapshot.read_snapshot_records(
        files, snapshot.row_numbers(written_records)
    )
    events, report = write_processed(records, sheet_statuses, out_dir, guess_dates)
    skipped_sheets = sheet_statuses.filter("status != 'landed'").selectExpr(
        *SHEET_KEY, "status AS skipped"
    )
    merged_report = report.join(skipped_sheets, SHEET_KEY, "left").withColumn(
        "status", coalesce("skipped", "status")
    )
    return events, merged_report.drop("skipped")


def sheet_snapshot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every site's exported worksheets as unmodified raw CSV and return each sheet's status."""
    sheet_statuses, _ = write_snapshot(
        Tables(spark, data_dir).online_rows,
        storage.resolve_output_folder(spark, out_dir),
    )
    return sheet_statuses.selectExpr(
        "site", "sheet", "source AS raw_table", "status", "records", "header_cells"
    )


def online_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    guess_dates: bool = False,
) -> DataFrame:
    """Snapshot the exported worksheets, clean all nine from that snapshot, and return the events.

    The ``report`` output shows which sheets were missing, were empty or lacked a required column.
    """
    out_dir = storage.resolve_output_folder(spark, out_dir)
    events, report = process_online(Tables(spark, data_dir), out_dir, guess_dates)
    write_csv(report, storage.join(out_dir, "report"))
    return events.select(*SHEET_KEY, "row_no", *EVENT_COLUMNS)


def run_site_folders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    guess_dates: bool = False,
) -> DataFrame:
    """Clean every site's uploaded CSV files, tolerating missing files, unreadable files and schema drift."""
    _, report = process_uploads(
        Tables(spark, data_dir),
        storage.resolve_output_folder(spark, out_dir),
        guess_dates,
    )
    return report


def keep_last_good_outputs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    runs: int = DEFAULT_NUM_BATCHES,
    guess_dates: bool = False,
) -> DataFrame:
    """Update each site's nine cleaned outputs from their latest valid uploads and report their freshness.

    The initial uploads and ``later_uploads`` are applied in ``runs`` batches, in arrival order. An invalid upload
    leaves the existing output unchanged and is listed in ``refused_uploads``.
    """
    tables = Tables(spark, data_dir)
    out_dir = storage.resolve_output_folder(spark, out_dir)
    outputs = LastGoodOutputs(spark, out_dir, guess_dates)
    uploads = tables.upload_history
    for period in compute_arrival_periods([uploads], runs, "modified_at"):
        outputs.apply(period.rows_of(uploads, "modified_at"))
    write_csv(outputs.refused(), storage.join(out_dir, "refused_uploads"))
    return outputs.state(
        tables.uploading_sites.union(site_sheets.uploading_sites(uploads))
    )


def land_site_folders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally load the sites' CSV uploads into the nine raw tables used by the reports and streams."""
    tables = Tables(spark, data_dir)
    return LandedTables(spark, storage.resolve_output_folder(spark, out_dir)).land(
        tables.sheet_uploads, tables.uploading_sites
    )


def csv_scan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    template: Template = templates.WORK_ORDERS,
) -> DataFrame:
    """Read all sites' CSV files for one worksheet as string columns; list read failures in ``unreadable_files``.

    When reading directly from a directory, only matching files are opened and large files are split across tasks.
    """
    file_name = f"{template.table}.csv"
    uploads = (
        Tables(spark, data_dir)
        .uploads(file_name)
        .filter(col("file_path").endswith(f"/{file_name}"))
    )
    files = text_files.open_uploads(uploads).withColumn("source", lit(template.table))
    records = storage.materialize(site_sheets.read_records(files, ["file_path"]))
    unreadable_files = records.filter("NOT readable").select("file_path", "modified_at")
    write_csv(
        unreadable_files,
        storage.join(storage.resolve_output_folder(spark, out_dir), "unreadable_files"),
    )
    raw_df = site_sheets.raw_table(records, template)
    return nullify_na_text(raw_df, template.names).select("file_path", *template.names)


def grid_to_table(
    spark: SparkSession,
    data_dir: str,
    template: Template = templates.LOANS,
    header_row: int = 1,
) -> DataFrame:
    """Convert one worksheet from every site's exported spreadsheet to a table, without cleaning it."""
    grid = (
        Tables(spark, data_dir)
        .online_sheets(template.sheet)
        .filter(col("sheet") == template.sheet)
    )
    return grids.grid_to_table(grid, ["site"], template.headers, header_row)


def own_header_sheets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sheets: Sequence[str] = (),
    header_row: int = 1,
) -> DataFrame:
    """Unpivot arbitrary worksheets (all by default) to one row per cell, using each site's own headers.

    The ``sheets_read`` output lists record counts per site and sheet, and flags missing or empty sheets.
    """
    grid = Tables(spark, data_dir).online_sheets(*sheets)
    key_cols = ["site", "sheet"]
    selected_rows = grid.filter(col("sheet").isin(*sheets)) if sheets else grid
    sheet_headers = storage.materialize(
        grids.extract_sheet_headers(selected_rows, key_cols, header_row)
    )
    report = snapshot.report_sheet_status(grid, sheet_headers, sheets)
    write_csv(
        report,
        storage.join(storage.resolve_output_folder(spark, out_dir), "sheets_read"),
    )
    return grids.unpivot_cells(selected_rows, sheet_headers, key_cols, header_row)


def header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing, differently spelled and duplicate headers in the exported worksheets before cleaning."""
    return site_sheets.check_headers(Tables(spark, data_dir).online_rows)
