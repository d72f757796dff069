"""Jobs that run the streaming flows over all available data in the landed tables.

Each job reads its tables as streams, stops once all input is processed, and returns the output stored in
``out_dir``. Rerunning with the same directory resumes the flow and processes only new files.
To run a flow continuously, start it from :mod:`bitacora.streaming`.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from bitacora import storage
from bitacora.jobs.tables import Tables
from bitacora.session import run_concurrently
from bitacora.sources import templates
from bitacora.sources.folders import table_path
from bitacora.sources.templates import Template
from bitacora.sources.uploads import UPLOADS_SCHEMA
from bitacora.streaming import boards, events, intake
from bitacora.streaming.flow import Streams
from bitacora.streaming.landing import read_table_stream


def _read_stream(
    spark: SparkSession, data_dir: str, out_dir: str, table: str, schema: str
) -> DataFrame:
    return read_table_stream(
        spark,
        table_path(data_dir, table),
        schema,
        storage.join(out_dir, "pieces", table),
    )


def _read_sheet_streams(
    spark: SparkSession, data_dir: str, out_dir: str, *sheets: Template
) -> Streams:
    schemas = {sheet.table: f"{sheet.schema}, absent array<string>" for sheet in sheets}
    readers = (
        partial(_read_stream, spark, data_dir, out_dir, table, schema)
        for table, schema in schemas.items()
    )
    return dict(zip(sheets, run_concurrently(spark, readers)))


def stream_ledger_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean incoming rows from the five event sheets and append their events to a ledger exactly once."""
    out_dir = storage.resolve_output_folder(spark, out_dir)
    streams = _read_sheet_streams(spark, data_dir, out_dir, *templates.EVENT_SHEETS)
    return events.ingest_ledger(streams, out_dir).catch_up()


def stream_unique_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate service history events, whether repeated in the source or re-ingested."""
    out_dir = storage.resolve_output_folder(spark, out_dir)
    streams = _read_sheet_streams(spark, data_dir, out_dir, templates.SERVICE_HISTORY)
    return events.deduplicate_events(streams, out_dir).catch_up()


def stream_daily_activity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain daily counts of deliveries, loans and dispatches, updating past days as late rows arrive."""
    out_dir = storage.resolve_output_folder(spark, out_dir)
    streams = _read_sheet_streams(spark, data_dir, out_dir, *templates.MOVEMENTS)
    return boards.count_daily_activity(streams, out_dir).catch_up()


def stream_asset_status(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track each device's latest status: delivered, loaned or dispatched for repair."""
    out_dir = storage.resolve_output_folder(spark, out_dir)
    streams = _read_sheet_streams(spark, data_dir, out_dir, *templates.MOVEMENTS)
    return boards.track_asset_status(streams, out_dir).catch_up()


def stream_open_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    state_buckets: int | None = None,
) -> DataFrame:
    """Maintain each unit's count of open work orders as orders are opened, closed and corrected."""
    out_dir = storage.resolve_output_folder(spark, out_dir)
    streams = _read_sheet_streams(spark, data_dir, out_dir, templates.WORK_ORDERS)
    return boards.count_open_orders(streams, out_dir, state_buckets).catch_up()


def stream_critical_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit one alert each time a device marked as critical in the plan is dispatched for repair."""
    out_dir = storage.resolve_output_folder(spark, out_dir)
    streams = _read_sheet_streams(spark, data_dir, out_dir, templates.DISPATCHES)
    return events.alert_on_critical(
        streams, out_dir, Tables(spark, data_dir).plan
    ).catch_up()


def stream_repair_returns(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    salts: int = events.SALTS_PER_PERIOD,
) -> DataFrame:
    """Join the dispatch and delivery streams, matching dispatches to deliveries in the following 90 days."""
    out_dir = storage.resolve_output_folder(spark, out_dir)
    streams = _read_sheet_streams(
        spark, data_dir, out_dir, templates.DISPATCHES, templates.DELIVERIES
    )
    return events.pair_returns(streams, out_dir, salts=salts).catch_up()


def stream_workbook_intake(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest workbook files as they are uploaded, storing their histories and a per-file processing log."""
    out_dir = storage.resolve_output_folder(spark, out_dir)
    uploads = _read_stream(spark, data_dir, out_dir, "source_files", UPLOADS_SCHEMA)
    return intake.ingest_workbook_stream(uploads, out_dir).catch_up()
