"""Jobs that each run a single cleaning step on its most relevant table.

The full jobs chain these steps. Running a step in isolation shows its effect on real data, which is
the quickest way to debug an unexpected output row.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    posexplode_outer,
    sort_array,
    when,
)

from bitacora import storage
from bitacora.jobs.tables import Tables
from bitacora.jobs.workbooks import write_error_reports
from bitacora.operators import cleaning, columns, grids, ordering
from bitacora.plans import (
    site_sheets,
    terms,
    workbook_history,
    workbook_sheets,
    worksheets,
)
from bitacora.plans.workbook_sheets import SHEET
from bitacora.sources import csv_tables, templates, text_files
from bitacora.sources.templates import Template


def _read_raw_cells(
    spark: SparkSession, data_dir: str, template: Template, *col_names: str
) -> DataFrame:
    """Read ``row_id`` and the given columns from a raw table, converting NA strings to null."""
    return cleaning.nullify_na_text(
        Tables(spark, data_dir).raw(template).select("row_id", *col_names), col_names
    )


def _read_visit_cells(spark: SparkSession, data_dir: str, *col_names: str) -> DataFrame:
    workbooks = Tables(spark, data_dir).workbooks
    return workbook_sheets.extract_visit_cells(
        workbooks.body_rows, workbooks.layouts
    ).select(*SHEET, "row_no", *col_names)


def select_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the columns of the cleaned plan schema that exist in the raw high-index plan."""
    raw_df = Tables(spark, data_dir).raw(templates.HIGH_INDEX_PLAN)
    return columns.select_present(raw_df, ["row_id", *worksheets.PLAN_COLUMNS])


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the raw loan columns to match the event schema."""
    column_mapping = {
        field.name: field.cleaned_name for field in templates.LOANS.fields
    }
    return columns.rename_columns(
        Tables(spark, data_dir).raw(templates.LOANS), column_mapping
    )


def tag_constants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a constant event type column to the raw deliveries."""
    return columns.add_constant_columns(
        Tables(spark, data_dir).raw(templates.DELIVERIES), {"tipo": terms.DELIVERY}
    )


def default_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add any missing event text columns to the raw risk register, defaulting to empty strings."""
    raw_df = Tables(spark, data_dir).raw(templates.RISKS)
    return columns.add_missing_columns(
        raw_df, {"tipo": "", "reporte": "", "documento": ""}
    )


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risk register with its original sheet headers, trimmed and uppercased."""
    raw_df = Tables(spark, data_dir).raw(templates.RISKS)
    return columns.normalize_headers(
        columns.rename_columns(raw_df, templates.RISKS.headers)
    )


def drop_duplicate_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the inventory and plan on the device key, keeping the first column of each duplicated name."""
    tables = Tables(spark, data_dir)
    return columns.drop_duplicate_columns(
        tables.inventory.join(tables.plan, terms.DEVICE_KEY)
    )


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each exported worksheet's missing required headers; accept the sheet if none are missing."""
    missing_headers = sort_array(collect_list(when(col("blocking"), col("header"))))
    return (
        site_sheets.check_headers(Tables(spark, data_dir).online_rows)
        .groupBy("site", "sheet")
        .agg(
            (~bool_or("blocking")).alias("accepted"),
            array_join(missing_headers, ",").alias("missing_columns"),
        )
    )


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop loans with a null serial number or date."""
    key_cols = ["sn_equipo", "fecha"]
    return cleaning.drop_null_keys(
        _read_raw_cells(spark, data_dir, templates.LOANS, *key_cols), key_cols
    )


def drop_blank_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop inventory rows with a blank serial number."""
    serials = cleaning.normalize_text(
        _read_raw_cells(spark, data_dir, templates.INVENTORY, "serie"), ["serie"]
    )
    return cleaning.drop_blank_keys(serials, "serie")


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the service history's serial numbers and inventory codes, and flag invalid codes."""
    col_names = ["serie", "nic"]
    codes = cleaning.normalize_text(
        _read_raw_cells(spark, data_dir, templates.SERVICE_HISTORY, *col_names),
        col_names,
    )
    return cleaning.flag_valid_ids(
        cleaning.standardize_keys(codes, "nic", "nic_key"), "nic_key", "nic_valid"
    )


def standardize_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the yearly plan's inventory codes to lookup keys."""
    return cleaning.standardize_keys(
        _read_raw_cells(spark, data_dir, templates.YEARLY_PLAN, "nic"), "nic", "nic_key"
    )


def valid_asset_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag valid inventory codes in the loan sheet's NIC column, which also holds loan numbers and malformed values."""
    keyed_df = cleaning.standardize_keys(
        _read_raw_cells(spark, data_dir, templates.LOANS, "nic"), "nic", "nic_key"
    )
    return cleaning.flag_valid_ids(keyed_df, "nic_key", "nic_valid")


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse work order closing dates in day-first format; unparseable values become null."""
    raw_df = Tables(spark, data_dir).raw(templates.WORK_ORDERS)
    return cleaning.parse_dates(
        raw_df.selectExpr("row_id", "fecha_cierre AS fecha"), ["fecha"]
    )


def coerce_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the inventory's acquisition years to integers; non-integer values become null."""
    years = _read_raw_cells(spark, data_dir, templates.INVENTORY, "anio_adquisicion")
    return cleaning.coerce_integers(
        years.withColumn("typed", col("anio_adquisicion")), ["anio_adquisicion"]
    )


def split_serials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each loan's list of serial numbers into numbered tokens."""
    serial_lists = cleaning.split_serials(
        _read_raw_cells(spark, data_dir, templates.LOANS, "sn_equipo"),
        "sn_equipo",
        "tokens",
    )
    tokens = serial_lists.select(
        "row_id", posexplode_outer("tokens").alias("offset", "serie")
    )
    return tokens.filter("serie IS NOT NULL").selectExpr(
        "row_id", "offset + 1 AS token_no", "serie"
    )


def explode_serials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode deliveries to one row per serial number, including undated deliveries."""
    return cleaning.explode_serials(
        _read_raw_cells(spark, data_dir, templates.DELIVERIES, "numero", "serie"),
        "serie",
        "serie",
    )


def labelled_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each work order's reported problem and work performed into one labelled report column."""
    cols_by_label = worksheets.WORK_ORDER_NARRATIVE
    raw_df = _read_raw_cells(
        spark, data_dir, templates.WORK_ORDERS, *cols_by_label.values()
    )
    return cleaning.concat_labelled_columns(raw_df, cols_by_label, "reporte").select(
        "row_id", "reporte"
    )


def map_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the yearly plan's category codes to their labels."""
    codes = (
        Tables(spark, data_dir)
        .raw(templates.YEARLY_PLAN)
        .selectExpr("row_id", "categoria AS code")
    )
    return cleaning.map_codes(
        codes, "code", worksheets.CATEGORY_CODES, terms.UNDEFINED, "categoria"
    )


def event_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each service history row's key from date, serial number, document and type; undated rows get null."""
    raw_df = _read_raw_cells(
        spark,
        data_dir,
        templates.SERVICE_HISTORY,
        "fecha",
        "serie",
        "documento",
        "tipo",
    )
    normalized_df = cleaning.normalize_text(
        cleaning.parse_dates(raw_df, ["fecha"]), ["serie"]
    )
    return cleaning.with_event_key(normalized_df).select("row_id", "id_unico")


def asset_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each risk register row's key from serial number and date; undated rows get null."""
    raw_df = _read_raw_cells(spark, data_dir, templates.RISKS, "fecha", "serie")
    normalized_df = cleaning.normalize_text(
        cleaning.parse_dates(raw_df, ["fecha"]), ["serie"]
    )
    return cleaning.with_asset_key(normalized_df, "fecha").select("row_id", "id_unico")


def drop_empty_lead_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop each sheet's first column if it is empty, and return every row's width and first cell."""
    shifted_rows = grids.drop_empty_first_column(
        Tables(spark, data_dir).sheet_rows, SHEET
    )
    return shifted_rows.selectExpr(
        *SHEET,
        "row_no",
        "lead_dropped",
        "array_size(cells) AS width",
        "get(cells, 0) AS first_cell"
    )


def resolve_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of the document column in each device sheet."""
    layouts = Tables(spark, data_dir).workbooks.layouts.filter(
        "read_error IS NULL AND header_row IS NOT NULL"
    )
    return layouts.selectExpr(*SHEET, "positions.documento AS document_col")


def append_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each visit's activity and note into the report column."""
    return cleaning.append_notes(
        _read_visit_cells(spark, data_dir, "actividad", "obs"),
        "actividad",
        "obs",
        "reporte",
    )


def classify_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify visits as corrective or preventive based on which flag column contains an X."""
    flags = _read_visit_cells(spark, data_dir, *workbook_sheets.KIND_BY_FLAG)
    return cleaning.classify_flags(
        flags, workbook_sheets.KIND_BY_FLAG, terms.UNTYPED, "tipo"
    )


def match_asset_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the code and serial number of each valid index row, including duplicates, to its sheet's visits."""
    return Tables(spark, data_dir).workbooks.visits


def assets_without_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the valid index rows that have no readable sheet."""
    workbooks = Tables(spark, data_dir).workbooks
    return workbook_history.find_missing_sheets(
        workbooks.index, workbooks.named_sheets
    ).drop("nic_valid")


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate visits by device, date as entered and report text, keeping the first occurrence."""
    return workbook_history.deduplicate_visits(
        Tables(spark, data_dir).workbooks.first_listed_visits
    )


def sort_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort each workbook's history by visit type: preventive, corrective, then unclassified."""
    history = Tables(spark, data_dir).workbooks.history
    tiebreak_cols = ["index_row", "row_no"]
    return ordering.sort_by_category(
        history, "tipo", workbook_history.KIND_ORDER, tiebreak_cols, within=["workbook"]
    )


def union_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the tabular service history and the workbook history by column name."""
    return Tables(spark, data_dir).ledger(templates.SERVICE_HISTORY)


def csv_sink(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the raw loans to ``loans_export`` with their original sheet headers, then read the CSV back."""
    raw_df = Tables(spark, data_dir).raw(templates.LOANS)
    export_df = columns.rename_columns(raw_df, templates.LOANS.headers)
    path = storage.join(storage.resolve_output_folder(spark, out_dir), "loans_export")
    csv_tables.write_csv(export_df, path)
    return csv_tables.read_written_csv(spark, path, export_df.schema).toDF(
        *raw_df.columns
    )


def error_report_sink(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the workbooks' error reports, and return the text of each written file."""
    errors = workbook_history.filter_errors(Tables(spark, data_dir).workbooks.outcomes)
    path = write_error_reports(errors, storage.resolve_output_folder(spark, out_dir))
    return text_files.read_text_files(spark, path, ["workbook"])
