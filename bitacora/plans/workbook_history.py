"""Build a single maintenance history from workbooks, with a validation outcome for every listed device.

Every join and grouping key includes ``workbook``, so each workbook's results are independent of the others.
"""

from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    desc,
    expr,
    format_string,
    isnotnull,
    isnull,
    lit,
    struct,
    substring_index,
    to_date,
    when,
)

from bitacora.functions.text import strip_whitespace
from bitacora.operators import cleaning
from bitacora.operators.columns import union_by_name
from bitacora.operators.ordering import (
    category_rank,
    with_sequence_columns,
    keep_first,
    top_per_group,
)
from bitacora.plans import terms, workbook_sheets
from bitacora.plans.workbook_sheets import SHEET, DEFAULT_CONVENTIONS, Conventions
from bitacora.sources.sheet_tables import SHEET_KEY
from bitacora.storage import materialize, materialize_and_check

INDEX_JOIN_KEY = ["workbook", "nic_key"]
# Sort order of visit kinds in the history output.
KIND_ORDER = (terms.PREVENTIVE, terms.CORRECTIVE, terms.UNTYPED)
# Visits that match on these columns are duplicates, even if their kinds or documents differ.
VISIT_DEDUP_KEY = ["workbook", "nic", "fecha_text", "reporte"]
HISTORY_COLUMNS = [
    "workbook",
    "index_row",
    "row_no",
    "fecha",
    "tipo",
    "reporte",
    "documento",
    "nic",
    "serie",
    "id_unico",
    "tipo_rank",
]
TOTALS = ("history_rows", "accepted_ids", "rejected_ids", "errors")

# Per-device messages for the error report, which prefixes them with "NIC <id>: ".
NO_SHEET = "Hoja no encontrada"
BAD_STRUCTURE = "Estructura de datos no válida o vacía"
UNEXPECTED_ERROR = "Error inesperado - "


def _rename_to_index_key(named_sheets: DataFrame) -> DataFrame:
    return named_sheets.withColumnRenamed("sheet_key", "nic_key")


def match_visits(
    sheet_rows: DataFrame, index: DataFrame, named_sheets: DataFrame
) -> DataFrame:
    """Return the visits from each valid index row's sheet, with that row's ``nic``, ``serie`` and ``index_row``.

    The matched sheets are materialized first. Without their size statistics, Spark would shuffle the cell data.
    """
    matched_sheets = (
        index.filter("nic_valid")
        .join(_rename_to_index_key(named_sheets), INDEX_JOIN_KEY)
        .withColumn("nic", col("nic_key"))
    )
    return workbook_sheets.read_visits(
        sheet_rows, materialize(matched_sheets), carry=["index_row", "nic", "serie"]
    )


def deduplicate_visits(visits: DataFrame) -> DataFrame:
    """Keep the first occurrence of each visit. Dates are compared as raw text, so different formats stay distinct."""
    return keep_first(visits, VISIT_DEDUP_KEY, ["index_row", "row_no"])


def parse_visit_dates(visits: DataFrame, guess_dates: bool = False) -> DataFrame:
    """Keep visits whose date parses (leniently with ``guess_dates``) and add the event key and kind rank."""
    dated_visits = cleaning.with_event_key(
        cleaning.filter_valid_dates(
            visits, "fecha_text", out="fecha", guess=guess_dates
        )
    )
    return dated_visits.withColumn(
        "tipo_rank", category_rank("tipo", KIND_ORDER)
    ).select(*HISTORY_COLUMNS)


def find_missing_sheets(index: DataFrame, named_sheets: DataFrame) -> DataFrame:
    """Return the valid index rows whose sheet is missing or unreadable."""
    readable_sheets = _rename_to_index_key(named_sheets).filter("read_error IS NULL")
    return index.filter("nic_valid").join(readable_sheets, INDEX_JOIN_KEY, "left_anti")


def validate_assets(index: DataFrame, named_sheets: DataFrame) -> DataFrame:
    """Assign each index row a status: ``invalid_id``, ``no_sheet``, ``error``, ``bad_structure`` or ``ok``.

    ``no_sheet``, ``error`` and ``bad_structure`` include an error message; an invalid id is rejected without one.
    """
    status = (
        when(~col("nic_valid"), "invalid_id")
        .when(isnull("sheet_idx"), "no_sheet")
        .when(isnotnull("read_error"), "error")
        .when(isnull("header_row"), "bad_structure")
        .otherwise("ok")
    )
    # Salt invalid ids to avoid join skew from common values like "0". Sheet keys have no spaces, so these never match.
    salted_key = when(col("nic_valid"), col("nic_key")).otherwise(
        format_string(" %d", "index_row")
    )
    salted_index = index.withColumn("nic_key", salted_key)
    validated = salted_index.join(
        _rename_to_index_key(named_sheets), INDEX_JOIN_KEY, "left"
    ).withColumn("status", status)
    status_col = col("status")
    reason = (
        when(status_col == "no_sheet", NO_SHEET)
        .when(status_col == "bad_structure", BAD_STRUCTURE)
        .when(status_col == "error", concat(lit(UNEXPECTED_ERROR), "read_error"))
    )
    return validated.select(
        "workbook",
        "index_row",
        "nic",
        "status",
        when(status_col.isin("ok", "bad_structure"), col("sheet_idx")).alias(
            "sheet_idx"
        ),
        concat(lit("NIC "), "nic", lit(": "), reason).alias("message"),
    )


def find_mismatches(
    sheet_rows: DataFrame, index: DataFrame, named_sheets: DataFrame
) -> DataFrame:
    """Find listed NICs with ``no_sheet``, and ``unlisted`` sheets whose visits are excluded from the history."""
    missing_counts = (
        find_missing_sheets(index, named_sheets)
        .groupBy(*INDEX_JOIN_KEY)
        .agg(lit("no_sheet").alias("problem"), count("*").alias("index_rows"))
    )
    unlisted_sheets = _rename_to_index_key(named_sheets).join(
        index.filter("nic_valid"), INDEX_JOIN_KEY, "left_anti"
    )
    unlisted_counts = (
        workbook_sheets.extract_visit_cells(
            sheet_rows, unlisted_sheets, carry=["nic_key"]
        )
        .groupBy(*SHEET, "nic_key")
        .agg(lit("unlisted").alias("problem"), count("*").alias("lost_visits"))
    )
    mismatches = union_by_name([missing_counts, unlisted_counts]).fillna(
        0, ["index_rows", "lost_visits"]
    )
    return mismatches.select(
        *INDEX_JOIN_KEY, "problem", "sheet_idx", "index_rows", "lost_visits"
    )


def filter_errors(outcomes: DataFrame) -> DataFrame:
    """Return the outcomes that have an error message, for the error report."""
    return outcomes.filter("message IS NOT NULL").select(
        "workbook", "index_row", "message"
    )


def number_errors(errors: DataFrame) -> DataFrame:
    """Number each workbook's errors in index row order."""
    numbered = with_sequence_columns(errors, ["workbook"], ["index_row"])
    return numbered.selectExpr(
        "workbook", "position AS entry_no", "index_row", "message"
    )


def count_reasons(errors: DataFrame) -> DataFrame:
    """Return the error count and first index row per workbook and reason (the text after a message's last colon)."""
    reason = strip_whitespace(substring_index("message", ":", -1)).alias("reason")
    return errors.groupBy("workbook", reason).agg(
        count("*").alias("errors"), F.min("index_row").alias("first_index_row")
    )


def top_error_reasons(errors: DataFrame, k: int = 5) -> DataFrame:
    """Return each workbook's ``k`` most frequent error reasons, breaking ties by first occurrence."""
    order_by = [desc("errors"), "first_index_row"]
    top_reasons = top_per_group(
        count_reasons(errors), ["workbook"], order_by, k, "error_rank"
    )
    return top_reasons.select(
        "workbook", "error_rank", "reason", "errors", "first_index_row"
    )


def smallest_rejected_ids(outcomes: DataFrame, n: int = 10) -> DataFrame:
    """Return each workbook's ``n`` smallest distinct rejected ids, as raw text."""
    rejected_ids = (
        outcomes.filter("status != 'ok'").select("workbook", "nic").distinct()
    )
    return top_per_group(rejected_ids, ["workbook"], ["nic"], n, "sample_no").select(
        "workbook", "sample_no", "nic"
    )


def summarize(
    validation: DataFrame, history: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Return each workbook's status and counts of history rows, distinct accepted and rejected raw ids, and errors."""
    row_counts = history.groupBy("workbook").agg(count("*").alias("history_rows"))
    id_counts = (
        outcomes.groupBy("workbook", "nic", (col("status") == "ok").alias("accepted"))
        .agg(count("message").alias("errors"))
        .groupBy("workbook")
        .agg(
            count_if("accepted").alias("accepted_ids"),
            count_if(~col("accepted")).alias("rejected_ids"),
            F.sum("errors").alias("errors"),
        )
    )
    workbooks = validation.select("workbook", "status")
    return (
        workbooks.join(row_counts, "workbook", "left")
        .join(id_counts, "workbook", "left")
        .fillna(0)
    )


def closing_report(summary: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Build numbered items per workbook in sections ``status``, ``summary``, ``rejected_id`` and ``common_error``."""
    totals_sql = ", ".join(
        f"'summary', {item_no}, '{name}', {name}"
        for item_no, name in enumerate(TOTALS, 1)
    )
    unpivot_expr = f"stack({len(TOTALS) + 1}, 'status', 1, status, NULL, {totals_sql}) AS (section, item_no, label, amount)"
    rejected_ids = smallest_rejected_ids(outcomes)
    top_reasons = top_error_reasons(filter_errors(outcomes))
    return union_by_name(
        [
            summary.selectExpr("workbook", unpivot_expr),
            rejected_ids.selectExpr(
                "workbook",
                "'rejected_id' AS section",
                "sample_no AS item_no",
                "nic AS label",
            ),
            top_reasons.selectExpr(
                "workbook",
                "'common_error' AS section",
                "error_rank AS item_no",
                "reason AS label",
                "errors AS amount",
            ),
        ]
    )


def compare_uploads(uploads: DataFrame, history: DataFrame) -> DataFrame:
    """Return the visits ``added``, ``removed`` or ``changed`` between each site's consecutive uploads.

    ``uploads`` has ``site``, ``workbook`` and ``modified_at``. A visit is keyed by NIC, day and report text, and
    takes its kind, document and serial from its first row.
    """
    visit_key = ["nic", "visit_day", "reporte"]
    detail_columns = ["tipo", "documento", "serie"]
    pair_key = ["site", "workbook", "previous_workbook"]
    upload_pairs = with_sequence_columns(
        uploads, ["site"], ["modified_at", "workbook"], previous=["workbook"]
    ).filter("position > 1")
    pair_sides = upload_pairs.selectExpr(
        *pair_key,
        "stack(2, 'old', previous_workbook, 'new', workbook) AS (side, upload)",
    )
    visits = history.withColumnRenamed("workbook", "upload").withColumn(
        "visit_day", to_date("fecha")
    )

    sortable_details = struct(
        "index_row", "row_no", struct(*detail_columns).alias("details")
    )
    version_aggs = (
        F.min(when(col("side") == side, sortable_details))["details"].alias(side)
        for side in ("old", "new")
    )
    compared = (
        visits.join(materialize(pair_sides), "upload")
        .groupBy(*pair_key, *visit_key)
        .agg(*version_aggs)
    )
    return compared.filter("old IS DISTINCT FROM new").selectExpr(
        *pair_key,
        *visit_key,
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change",
        *(
            f"{side}.{name} AS {side}_{name}"
            for name in detail_columns
            for side in ("old", "new")
        ),
    )


class _StoredSheets(NamedTuple):
    """Materialized sheets deduplicated by name, and whether any index sheet's rows have inconsistent sheet names."""

    named: DataFrame
    any_index_renamed: bool


def _store_by_name(sheets: DataFrame) -> _StoredSheets:
    return _StoredSheets(
        *materialize_and_check(
            workbook_sheets.deduplicate_sheets_by_name(sheets),
            expr("is_index AND renamed"),
        )
    )


def _read_indexes(
    sheet_rows: DataFrame, stored_sheets: _StoredSheets, conventions: Conventions
) -> DataFrame:
    """Read the index rows, filtering by sheet name before the join when the names are consistent."""
    rows = (
        sheet_rows
        if stored_sheets.any_index_renamed
        else workbook_sheets.filter_by_index_name(sheet_rows, conventions)
    )
    return workbook_sheets.read_index(
        rows, workbook_sheets.select_valid_indexes(stored_sheets.named), conventions
    )


def list_devices(
    sheet_rows: DataFrame, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Compute :attr:`Workbooks.index` without the cost of detecting the device sheet layouts.

    In a table written by the scan, every row has its sheet's key, so non-index sheets are skipped entirely.
    """
    if SHEET_KEY in sheet_rows.columns:
        sheet_rows = workbook_sheets.filter_by_index_name(sheet_rows, conventions)
    stored_sheets = _store_by_name(
        workbook_sheets.profile_sheets(sheet_rows, conventions).filter("is_index")
    )
    return _read_indexes(sheet_rows, stored_sheets, conventions)


class Workbooks:
    """Pipeline from ``sheet_rows`` to the history, with each step built lazily on first access.

    Every downstream step needs the sheet layouts, so they are materialized once, as one small row per sheet
    name. This gives Spark their size, so it can broadcast them when small and avoid a shuffle. The index is also
    materialized, so the cells are scanned three times in total: for the layouts, the index and the visits.
    """

    def __init__(
        self,
        sheet_rows: DataFrame,
        conventions: Conventions = DEFAULT_CONVENTIONS,
        guess_dates: bool = False,
    ):
        self.sheet_rows = sheet_rows
        self.conventions = conventions
        self.guess_dates = guess_dates

    @cached_property
    def body_rows(self) -> DataFrame:
        """Rows below the first possible header row, which may contain visits."""
        return self.sheet_rows.filter(col("row_no") > self.conventions.first_header_row)

    @cached_property
    def layouts(self) -> DataFrame:
        """One row per sheet, with its header row and column positions."""
        return workbook_sheets.detect_layouts(self.sheet_rows, self.conventions)

    @cached_property
    def _stored(self) -> _StoredSheets:
        return _store_by_name(self.layouts)

    @property
    def named_sheets(self) -> DataFrame:
        """Sheet layouts, deduplicated by workbook and standardized sheet name."""
        return self._stored.named

    @cached_property
    def validation(self) -> DataFrame:
        """Validation status of each workbook."""
        return workbook_sheets.validate_workbooks(self.named_sheets, self.conventions)

    @cached_property
    def index(self) -> DataFrame:
        """Devices listed in the index sheets of valid workbooks."""
        return materialize(
            _read_indexes(self.sheet_rows, self._stored, self.conventions)
        )

    @cached_property
    def outcomes(self) -> DataFrame:
        """Validation outcome of each listed device."""
        return validate_assets(self.index, self.named_sheets)

    @cached_property
    def visits(self) -> DataFrame:
        """Visits for every valid index row, including duplicates and those without a valid date."""
        return match_visits(self.body_rows, self.index, self.named_sheets)

    @cached_property
    def first_listed_visits(self) -> DataFrame:
        """Visits for each NIC's first index row. Later rows only produce duplicates, so the history skips them."""
        deduplicated_index = keep_first(
            self.index.filter("nic_valid"), INDEX_JOIN_KEY, ["index_row"]
        )
        return match_visits(self.body_rows, deduplicated_index, self.named_sheets)

    @cached_property
    def history(self) -> DataFrame:
        """Deduplicated visits with parsed dates and event keys."""
        return parse_visit_dates(
            deduplicate_visits(self.first_listed_visits), self.guess_dates
        )

    @cached_property
    def mismatches(self) -> DataFrame:
        """Mismatches between the index and the sheets of each valid workbook."""
        sheets = self.named_sheets.join(
            workbook_sheets.select_valid_indexes(self.named_sheets),
            "workbook",
            "left_semi",
        )
        return find_mismatches(self.body_rows, self.index, sheets)
