"""Jobs that write, export and query the event ledger.

When given ``stored_ledger``, a job reads that table instead of rebuilding the ledger. The table is the output of
:func:`equipment_ledger` or :func:`rescue_undated_events`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year

from bitacora import storage
from bitacora.jobs.tables import Tables
from bitacora.plans import ledger, quality, worksheets
from bitacora.plans.terms import EVENT_COLUMNS
from bitacora.plans.workbook_history import parse_visit_dates, deduplicate_visits
from bitacora.plans.workbook_sheets import DEFAULT_CONVENTIONS
from bitacora.sources.csv_tables import read_written_csv, write_csv
from bitacora.sources.folders import write_table
from bitacora.sources.templates import EVENT_SHEETS


def equipment_ledger(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    index_sheet: str = DEFAULT_CONVENTIONS.index_sheet,
) -> DataFrame:
    """Overwrite ``ledger`` with deliveries, loans, dispatches, work orders and both histories."""
    path = storage.join(storage.resolve_output_folder(spark, out_dir), "ledger")
    return write_table(Tables(spark, data_dir, index_sheet=index_sheet).ledger(), path)


def rescue_undated_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    index_sheet: str = DEFAULT_CONVENTIONS.index_sheet,
) -> DataFrame:
    """Overwrite ``ledger`` using lenient date parsing, and list the events that are recovered or still rejected."""
    tables = Tables(spark, data_dir, index_sheet=index_sheet, guess_dates=True)
    visits_df = storage.materialize(
        deduplicate_visits(tables.workbooks.first_listed_visits)
    )
    ledger_df = ledger.build_ledger(
        tables.events(), parse_visit_dates(visits_df, guess_dates=True)
    )
    write_table(
        ledger_df, storage.join(storage.resolve_output_folder(spark, out_dir), "ledger")
    )
    events_df = worksheets.clean_events_with_raw_dates(tables.raws(*EVENT_SHEETS))
    return quality.recover_rejected_events(
        ledger.union_with_visits(
            events_df, visits_df.withColumnRenamed("fecha_text", "date_text")
        )
    )


def ledger_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export worksheet events as CSV partitioned by year, then read the export back and return it."""
    path = storage.join(storage.resolve_output_folder(spark, out_dir), "ledger_export")
    events_df = Tables(spark, data_dir).events()
    export_df = events_df.select(
        year("fecha").alias("event_year"), "source", "site", "row_id", *EVENT_COLUMNS
    )
    write_csv(export_df, path, partition_by=["event_year"])
    return read_written_csv(spark, path, export_df.schema).select(*export_df.columns)


def asset_timeline(
    spark: SparkSession, data_dir: str, stored_ledger: str | None = None
) -> DataFrame:
    """Order each device's events from all sources chronologically, with the days since the previous event."""
    return ledger.build_timeline(Tables(spark, data_dir, stored_ledger).ledger())


def narrative_search(
    spark: SparkSession,
    data_dir: str,
    search_words: Sequence[str] = ("bateria", "carga"),
    stored_ledger: str | None = None,
) -> DataFrame:
    """Find devices whose narratives contain all search words, by default the Spanish for battery and charge."""
    return ledger.search_narratives(
        Tables(spark, data_dir, stored_ledger).ledger(), search_words
    )


def activity_rollup(
    spark: SparkSession, data_dir: str, stored_ledger: str | None = None
) -> DataFrame:
    """Count events by type per site and month, with year, site and grand totals."""
    return ledger.roll_up_activity(Tables(spark, data_dir, stored_ledger).ledger())
