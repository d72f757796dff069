"""Full refresh that loads every site's data, from all ingestion channels, into a single ledger."""

import logging
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from bitacora import storage
from bitacora.jobs import sites, workbooks, worksheets
from bitacora.jobs.tables import Tables
from bitacora.operators.columns import add_constant_columns, union_by_name
from bitacora.operators.ordering import keep_last
from bitacora.plans.ledger import WORKBOOK_SOURCE
from bitacora.plans.workbook_history import Workbooks
from bitacora.plans.workbook_sheets import DEFAULT_CONVENTIONS
from bitacora.plans.worksheets import clean_events
from bitacora.session import run_concurrently
from bitacora.sources import damage
from bitacora.sources.csv_tables import write_csv
from bitacora.sources.folders import has_table, write_table
from bitacora.sources.templates import EVENT_SHEETS

log = logging.getLogger(__name__)

LEDGER_SCHEMA = (
    "channel string, source string, site string, fecha timestamp_ntz, tipo string, reporte string, documento string,"
    " nic string, serie string, id_unico string"
)
REPORT_SCHEMA = "channel string, source string, site string, workbook string, status string, rows_in long, rows_out long"


class _IngestResult(NamedTuple):
    """The events from one ingestion route (None if no event source was usable) and its per-source status report."""

    events: DataFrame | None
    account: DataFrame


def _ingest_landed_worksheets(tables: Tables, out_dir: str) -> _IngestResult:
    run = worksheets.CleaningRun(
        tables.spark, tables.data_dir, out_dir, guess_dates=tables.guess_dates
    )
    report_df = worksheets.reports_to_dataframe(tables.spark, run.process())
    raw_tables = {
        template: run.sources[template]
        for template in EVENT_SHEETS
        if template in run.sources
    }
    return _IngestResult(
        clean_events(raw_tables, tables.guess_dates) if raw_tables else None, report_df
    )


def _ingest_workbooks(
    books: Workbooks, selected_df: DataFrame, out_dir: str
) -> _IngestResult:
    """Write histories and reports for all workbooks, and return events for the selected ``(workbook, site)`` pairs."""
    run = workbooks.process_workbooks(books, out_dir)
    input_counts_df = books.sheet_rows.filter("row_no > 0").groupBy("workbook").count()
    counts_df = run.summary.join(input_counts_df, "workbook", "left")
    report_df = counts_df.selectExpr(
        "workbook",
        "status",
        "coalesce(count, 0) AS rows_in",
        "history_rows AS rows_out",
    )
    events_df = run.history.join(storage.materialize(selected_df), "workbook")
    source = {"source": WORKBOOK_SOURCE}
    return _IngestResult(
        add_constant_columns(events_df, source), add_constant_columns(report_df, source)
    )


def _ingest_landed_workbooks(tables: Tables, out_dir: str) -> _IngestResult:
    workbook_sites_df = tables.workbooks.validation.selectExpr(
        "workbook", "workbook AS site"
    )
    return _ingest_workbooks(tables.workbooks, workbook_sites_df, out_dir)


def _ingest_online_sheets(tables: Tables, out_dir: str) -> _IngestResult:
    return _IngestResult(*sites.process_online(tables, out_dir, tables.guess_dates))


def _ingest_uploaded_worksheets(tables: Tables, out_dir: str) -> _IngestResult:
    return _IngestResult(*sites.process_uploads(tables, out_dir, tables.guess_dates))


def _ingest_uploaded_workbooks(tables: Tables, out_dir: str) -> _IngestResult:
    uploads_df = tables.workbook_uploads()
    books = Workbooks(
        workbooks.decode_uploads(uploads_df), tables.conventions, tables.guess_dates
    )
    valid_df = workbooks.validate_uploads(uploads_df, books).filter("status = 'ok'")
    latest_df = keep_last(valid_df, ["site"], ["modified_at", "workbook"]).select(
        "workbook", "site"
    )
    return _ingest_workbooks(books, latest_df, out_dir)


class _IngestRoute(NamedTuple):
    """An ingestion function with its channel, its source table, and whether to skip it if that table is missing."""

    channel: str
    intake: Callable[[Tables, str], _IngestResult]
    source: str
    needs_table: bool = False

    def take(self, tables: Tables, out_dir: str) -> _IngestResult:
        """Run the ingestion. On failure, report one row: ``missing`` if the source can't be read, else ``failed``."""
        status = "missing"
        try:
            if not self.needs_table or has_table(
                tables.spark, tables.data_dir, self.source
            ):
                return self.intake(tables, storage.join(out_dir, self.channel))
        except damage.READ_EXCEPTIONS as error:
            log.exception("%s could not be taken in", self.source)
            status = "missing" if damage.is_read_failure(error) else "failed"
        row = (self.channel, self.source, None, None, status, 0, 0)
        return _IngestResult(None, tables.spark.createDataFrame([row], REPORT_SCHEMA))


_INGEST_ROUTES = (
    _IngestRoute("tables", _ingest_landed_worksheets, "worksheets"),
    _IngestRoute("tables", _ingest_landed_workbooks, "sheet_rows", needs_table=True),
    _IngestRoute("online", _ingest_online_sheets, "online_rows", needs_table=True),
    _IngestRoute("files", _ingest_uploaded_worksheets, "source_files"),
    _IngestRoute("files", _ingest_uploaded_workbooks, "source_files"),
)


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    index_sheet: str = DEFAULT_CONVENTIONS.index_sheet,
    guess_dates: bool = False,
) -> DataFrame:
    """Clean the landed tables, online spreadsheets and uploaded files, and overwrite ``ledger`` with their events.

    Each channel's cleaned outputs and error reports are written to its own directory: ``tables``, ``online`` or
    ``files``. Of a site's uploaded workbooks, only the latest valid one is loaded into the ledger. ``report`` lists
    the status and row counts of every source. An absent or corrupt source, even a whole channel's table, is marked
    ``missing``, and one that cannot be processed is marked ``failed``. Neither blocks other sources, and the ledger
    is built from the remaining ones.
    """
    tables = Tables(spark, data_dir, index_sheet=index_sheet, guess_dates=guess_dates)
    out_dir = storage.resolve_output_folder(spark, out_dir)
    results = run_concurrently(
        spark, (partial(route.take, tables, out_dir) for route in _INGEST_ROUTES)
    )

    def union_routes(schema: str, dfs: list[DataFrame | None]) -> DataFrame:
        empty_df = spark.createDataFrame([], schema).limit(0)
        route_outputs = (
            (route, df) for route, df in zip(_INGEST_ROUTES, dfs) if df is not None
        )
        tagged_dfs = (
            add_constant_columns(df, {"channel": route.channel})
            for route, df in route_outputs
        )
        return union_by_name([empty_df, *tagged_dfs]).select(*empty_df.columns)

    report_df = union_routes(REPORT_SCHEMA, [result.account for result in results])
    write_csv(report_df.distinct(), storage.join(out_dir, "report"))
    return write_table(
        union_routes(LEDGER_SCHEMA, [result.events for result in results]),
        storage.join(out_dir, "ledger"),
    )
