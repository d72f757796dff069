"""Data quality checks on the raw sheets, and reconciliation between registers."""

from pyspark.sql import DataFrame, SparkSession

from bitacora import storage
from bitacora.jobs.tables import Tables
from bitacora.plans import quality, reconciliation
from bitacora.plans.workbook_history import list_devices
from bitacora.sources import templates
from bitacora.sources.folders import write_table


def rejected_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the raw rows rejected during cleaning to ``quarantine``, with all their cells and the rejection reason."""
    standardized_df = quality.standardize_raw_rows(
        Tables(spark, data_dir).raws(*templates.EVENT_SHEETS, templates.RISKS)
    )
    path = storage.join(storage.resolve_output_folder(spark, out_dir), "quarantine")
    quarantine_df = write_table(quality.find_rejects(standardized_df), path)
    return quarantine_df.select(
        "source", "row_id", "site", "reason", "serial_text", "date_text"
    )


def key_collisions(
    spark: SparkSession, data_dir: str, stored_ledger: str | None = None
) -> DataFrame:
    """Find non-unique event keys, and distinguish harmless duplicates from conflicting versions."""
    return quality.find_key_collisions(Tables(spark, data_dir, stored_ledger).ledger())


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column for empty cells, missing-value markers, padding, spelling variants and long values."""
    return quality.profile_columns(Tables(spark, data_dir).raws(*templates.TEMPLATES))


def date_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, unparseable, ambiguous, month-first and future dates per site and sheet."""
    return quality.profile_dates(
        quality.standardize_raw_rows(
            Tables(spark, data_dir).raws(*templates.DATED_SHEETS)
        )
    )


def guess_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a date for each value that matches no accepted format, using lenient, day-first parsing."""
    return quality.infer_unparsed_dates(
        quality.standardize_raw_rows(
            Tables(spark, data_dir).raws(*templates.DATED_SHEETS)
        )
    )


def orphan_serials(spark: SparkSession, data_dir: str) -> DataFrame:
    """List serials that occur in events but not in their site's inventory."""
    tables = Tables(spark, data_dir)
    devices_df = reconciliation.known_devices(tables.cleaned(templates.INVENTORY))
    return reconciliation.with_other_sites(
        reconciliation.find_orphans(tables.events(), devices_df), devices_df
    )


def serial_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest inventory serials that differ from an unmatched serial by a single typo."""
    tables = Tables(spark, data_dir)
    devices_df = reconciliation.known_devices(tables.cleaned(templates.INVENTORY))
    return reconciliation.suggest_serials(
        reconciliation.find_orphans(tables.events(), devices_df), devices_df
    )


def history_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the workbook history with the tabular service history by date, for devices present in both."""
    tables = Tables(spark, data_dir)
    return reconciliation.reconcile_histories(
        tables.workbooks.history, tables.cleaned(templates.SERVICE_HISTORY)
    )


def work_order_audit(
    spark: SparkSession, data_dir: str, stored_ledger: str | None = None
) -> DataFrame:
    """Check that closed work orders appear in their devices' histories, and that referenced orders exist and match."""
    tables = Tables(spark, data_dir, stored_ledger)
    return reconciliation.audit_orders(
        tables.orders, tables.ledger(templates.SERVICE_HISTORY)
    )


def register_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which registers contain each device, and where their inventory codes conflict."""
    tables = Tables(spark, data_dir)
    return reconciliation.compare_registers(
        {
            "inventory": tables.cleaned(templates.INVENTORY),
            "plan": tables.cleaned(templates.YEARLY_PLAN),
            "high_index_plan": tables.cleaned(templates.HIGH_INDEX_PLAN),
            "workbook_index": list_devices(tables.sheet_rows).withColumnRenamed(
                "workbook", "site"
            ),
        }
    )
