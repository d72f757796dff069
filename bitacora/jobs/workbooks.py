"""Jobs that build a maintenance history from workbooks with one sheet per device and report excluded data."""

import logging
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from bitacora import storage
from bitacora.jobs.tables import Tables
from bitacora.operators.columns import rename_columns
from bitacora.operators.ordering import keep_last, sort_by_category
from bitacora.plans import workbook_history as histories
from bitacora.plans import workbook_sheets as sheets
from bitacora.plans.workbook_history import Workbooks
from bitacora.plans.workbook_sheets import DEFAULT_CONVENTIONS, Conventions
from bitacora.session import run_concurrently
from bitacora.sources import xlsx
from bitacora.sources.arrivals import compute_arrival_periods
from bitacora.sources.batch_tables import AppendTable, MergeTable
from bitacora.sources.csv_tables import write_csv
from bitacora.sources.folders import table_path, write_table
from bitacora.sources.sheet_tables import write_sheet_table
from bitacora.sources.text_files import write_text_files
from bitacora.sources.uploads import extract_site

log = logging.getLogger(__name__)

HISTORY_HEADERS = {
    name: name.upper()
    for name in ("fecha", "tipo", "reporte", "documento", "nic", "serie")
}


def write_error_reports(errors: DataFrame, out_dir: str) -> str:
    """Overwrite ``error_reports`` with a text report per workbook that has errors, in index order."""
    path = storage.join(out_dir, "error_reports")
    write_text_files(
        errors.selectExpr("workbook", "index_row AS row_no", "message AS line"),
        path,
        ["workbook"],
    )
    return path


class WorkbookRun(NamedTuple):
    """Results of a workbook processing run. ``history`` and ``outcomes`` are materialized."""

    history: DataFrame
    outcomes: DataFrame
    summary: DataFrame


def process_workbooks(workbooks: Workbooks, out_dir: str) -> WorkbookRun:
    """Write the maintenance history to ``hdv_processed``, along with its reports.

    The history is range-partitioned and sorted, so a large workbook spans several files in order.
    ``summary`` has each workbook's status and counts, ``error_reports`` lists its rejected devices, and
    ``unreadable_sheets`` lists the files and sheets that could not be decoded.
    """
    spark = workbooks.sheet_rows.sparkSession
    result_dfs = [workbooks.history, workbooks.outcomes]
    history, outcomes = run_concurrently(
        spark, (partial(storage.materialize, df) for df in result_dfs)
    )

    sorted_history = sort_by_category(
        history,
        "tipo",
        histories.KIND_ORDER,
        ["index_row", "row_no"],
        within=["workbook"],
    )
    summary_metrics = Observation()
    summary = histories.summarize(workbooks.validation, history, outcomes)
    sum_exprs = (zeroifnull(F.sum(name)).alias(name) for name in histories.TOTALS)
    observed_summary = summary.observe(
        summary_metrics, count("*").alias("workbooks"), *sum_exprs
    )
    unreadable_sheets = workbooks.sheet_rows.filter("read_error IS NOT NULL").select(
        *sheets.SHEET, "sheet", "read_error"
    )
    write_tasks = [
        partial(
            write_csv,
            rename_columns(sorted_history, HISTORY_HEADERS),
            storage.join(out_dir, "hdv_processed"),
        ),
        partial(write_error_reports, histories.filter_errors(outcomes), out_dir),
        partial(
            write_csv, unreadable_sheets, storage.join(out_dir, "unreadable_sheets")
        ),
        partial(write_csv, observed_summary, storage.join(out_dir, "summary")),
    ]
    run_concurrently(spark, write_tasks)
    log.info("workbooks written to %s: %s", out_dir, summary_metrics.get)
    return WorkbookRun(history, outcomes, summary)


def decode_uploads(uploads: DataFrame) -> DataFrame:
    """Decode the uploaded ``.xlsx`` files into rows, materializing the result to avoid decoding them again."""
    return storage.materialize(xlsx.read_workbooks(uploads))


def validate_uploads(uploads: DataFrame, workbooks: Workbooks) -> DataFrame:
    """Return each uploaded ``workbook`` with its ``site``, ``modified_at`` and validation result."""
    files = uploads.select(
        extract_site("file_path").alias("site"),
        col("file_path").alias("workbook"),
        "modified_at",
    )
    return files.join(
        workbooks.validation.select("workbook", "status", "missing_columns"), "workbook"
    )


class SiteHistories:
    """Persisted maintenance history for all sites, built from each site's latest valid workbook.

    A run appends the rows of its latest valid upload per site, then updates the site pointers in one small
    upsert. Each site is therefore updated atomically, without touching other sites' rows. Finally, the
    run records its uploads as applied, by path and modification time, so later runs skip decoding them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        conventions: Conventions = DEFAULT_CONVENTIONS,
        guess_dates: bool = False,
    ):
        self._open = partial(
            Workbooks, conventions=conventions, guess_dates=guess_dates
        )
        self._newest = partial(
            keep_last, keys=["site"], order=["modified_at", "workbook", "run_no"]
        )
        self._rows = AppendTable(spark, storage.join(path, "history"))
        self._current = MergeTable(
            spark, storage.join(path, "current_uploads"), self._newest
        )
        self._applied = AppendTable(spark, storage.join(path, "applied_uploads"))

    def apply(self, uploads: DataFrame) -> None:
        """Ingest uploads, including late arrivals. Invalid uploads are recorded as rejected and replace no data."""
        run_no = self._rows.batch_count()
        applied_run_count = self._applied.batch_count()
        if applied_run_count:
            applied_uploads = self._applied.read().selectExpr(
                "workbook AS file_path", "modified_at"
            )
            uploads = uploads.join(
                applied_uploads, ["file_path", "modified_at"], "left_anti"
            )
            if xlsx.filter_workbook_files(uploads).isEmpty():
                return
        with storage.scratch_scope(uploads.sparkSession):
            workbooks = self._open(decode_uploads(uploads))
            validation_results = storage.materialize(
                validate_uploads(uploads, workbooks)
            )
            valid_uploads = validation_results.filter("status = 'ok'").select(
                "site", "workbook", "modified_at"
            )
            latest_uploads = self._newest(
                valid_uploads.withColumn("run_no", lit(run_no))
            )

            self._rows.append(
                workbooks.history.join(latest_uploads.drop("modified_at"), "workbook"),
                run_no,
            )
            self._current.upsert(latest_uploads)
            self._applied.append(validation_results, applied_run_count)

    def read(self) -> DataFrame:
        """Return every site's current history, reading only the runs that a site references."""
        current_uploads = self._current.read()
        runs = [
            row.run_no for row in current_uploads.select("run_no").distinct().collect()
        ]
        history = self._rows.read(runs or [0]).join(
            current_uploads, ["site", "run_no"], "left_semi"
        )
        detail_columns = [
            "fecha",
            "tipo",
            "reporte",
            "documento",
            "nic",
            "serie",
            "id_unico",
        ]
        return history.select(
            "site", "index_row", "row_no", "workbook", *detail_columns
        )

    def refused(self) -> DataFrame:
        """Return the rejected uploads with their rejection reasons."""
        return self._applied.read().filter("status != 'ok'")


def workbook_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    index_sheet: str = DEFAULT_CONVENTIONS.index_sheet,
    guess_dates: bool = False,
) -> DataFrame:
    """Build one deduplicated, dated and keyed history from the decoded workbooks, and write it with its reports."""
    workbooks = Workbooks(
        Tables(spark, data_dir).sheet_rows, Conventions(index_sheet), guess_dates
    )
    return process_workbooks(
        workbooks, storage.resolve_output_folder(spark, out_dir)
    ).history


def workbook_run_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    index_sheet: str = DEFAULT_CONVENTIONS.index_sheet,
    guess_dates: bool = False,
) -> DataFrame:
    """Write the history, its reports and a ``closing_report`` of counts, rejected ids and most frequent errors."""
    out_dir = storage.resolve_output_folder(spark, out_dir)
    workbooks = Workbooks(
        Tables(spark, data_dir).sheet_rows, Conventions(index_sheet), guess_dates
    )
    run = process_workbooks(workbooks, out_dir)
    return write_table(
        histories.closing_report(run.summary, run.outcomes),
        storage.join(out_dir, "closing_report"),
    )


def workbook_file_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    index_sheet: str = DEFAULT_CONVENTIONS.index_sheet,
    guess_dates: bool = False,
) -> DataFrame:
    """Decode the uploaded ``.xlsx`` files and write the history and its reports."""
    sheet_rows = decode_uploads(Tables(spark, data_dir).workbook_uploads())
    workbooks = Workbooks(sheet_rows, Conventions(index_sheet), guess_dates)
    return process_workbooks(
        workbooks, storage.resolve_output_folder(spark, out_dir)
    ).history


def workbook_changes(
    spark: SparkSession,
    data_dir: str,
    index_sheet: str = DEFAULT_CONVENTIONS.index_sheet,
) -> DataFrame:
    """List the visits that each valid upload added, removed or changed, to help detect data loss."""
    uploads = Tables(spark, data_dir).workbook_uploads()
    workbooks = Workbooks(decode_uploads(uploads), Conventions(index_sheet))
    return histories.compare_uploads(
        validate_uploads(uploads, workbooks).filter("status = 'ok'"), workbooks.history
    )


def workbook_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    runs: int = 2,
    index_sheet: str = DEFAULT_CONVENTIONS.index_sheet,
    guess_dates: bool = False,
) -> DataFrame:
    """Refresh each site's stored history from its latest valid upload, processing uploads in arrival order."""
    out_dir = storage.resolve_output_folder(spark, out_dir)
    site_histories = SiteHistories(
        spark, out_dir, Conventions(index_sheet), guess_dates
    )
    uploads = Tables(spark, data_dir).workbook_uploads()
    for period in compute_arrival_periods([uploads], runs, "modified_at"):
        site_histories.apply(period.rows_of(uploads, "modified_at"))
    write_csv(site_histories.refused(), storage.join(out_dir, "refused_uploads"))
    return site_histories.read()


def workbook_scan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    only_sheets: Sequence[str] = (),
    max_file_bytes: int = xlsx.MAX_WORKBOOK_BYTES,
) -> DataFrame:
    """Decode the uploaded ``.xlsx`` files, or selected sheets, into ``sheet_rows.parquet`` and list their cells.

    The table is bucketed and keyed for the other workbook jobs. When the uploads are files in a directory, other file
    types are not opened, and workbooks larger than ``max_file_bytes`` are reported as ``unreadable``.
    """
    path = table_path(storage.resolve_output_folder(spark, out_dir), "sheet_rows")
    sheet_rows = xlsx.read_workbooks(
        Tables(spark, data_dir).workbook_uploads(max_file_bytes), only_sheets
    )
    return xlsx.list_cells(write_sheet_table(sheet_rows, path))


def sheet_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every sheet with its standardized name, and flag the sheet selected for each name."""
    return sheets.catalog_sheets(Tables(spark, data_dir).sheet_rows)


def workbook_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each workbook has a usable index sheet, and list any missing columns."""
    return sheets.validate_workbooks(
        sheets.profile_sheets(Tables(spark, data_dir).sheet_rows)
    )


def asset_index(
    spark: SparkSession,
    data_dir: str,
    index_sheet: str = DEFAULT_CONVENTIONS.index_sheet,
) -> DataFrame:
    """Read the devices in each workbook's index, with their standardized codes and validity."""
    return histories.list_devices(
        Tables(spark, data_dir).workbook_sheets(index_sheet), Conventions(index_sheet)
    )


def detect_header_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the header row position, the date column and any empty first column of every readable sheet."""
    layouts = Tables(spark, data_dir).workbooks.layouts.filter("read_error IS NULL")
    return layouts.select(*sheets.SHEET, "lead_dropped", "header_row", "date_col")


def extract_sheet_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract visits with unparsed dates from every sheet that has a header, including sheets not in the index."""
    workbooks = Tables(spark, data_dir).workbooks
    return sheets.read_visits(workbooks.body_rows, workbooks.layouts)


def asset_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each indexed device's history was read, with the reason if it was not."""
    return Tables(spark, data_dir).workbooks.outcomes


def error_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a report per workbook of devices whose sheet is missing, is corrupt or has an invalid layout."""
    errors = storage.materialize(
        histories.filter_errors(asset_outcomes(spark, data_dir))
    )
    write_error_reports(errors, storage.resolve_output_folder(spark, out_dir))
    return histories.number_errors(errors)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each workbook's history rows, accepted ids, rejected ids and errors."""
    workbooks = Tables(spark, data_dir).workbooks
    return histories.summarize(
        workbooks.validation, workbooks.history, workbooks.outcomes
    ).drop("status")


def index_sheet_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find indexed devices without a readable sheet, and sheets that have visits but no index entry."""
    return Tables(spark, data_dir).workbooks.mismatches


def error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each workbook's errors by reason."""
    return histories.count_reasons(
        histories.filter_errors(asset_outcomes(spark, data_dir))
    )


def top_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent device rejection reasons per workbook."""
    return histories.top_error_reasons(
        histories.filter_errors(asset_outcomes(spark, data_dir))
    )


def sample_rejected_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workbook's ten smallest rejected ids as examples of what to fix."""
    return histories.smallest_rejected_ids(asset_outcomes(spark, data_dir))
