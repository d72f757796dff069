"""Layout detection and parsing for maintenance workbooks: an index sheet, then one ragged sheet per device.

``sheet_rows`` holds the rows of every sheet in every workbook. Layouts are computed by aggregating
to one small row per sheet, then joined back to only the rows that need to be read.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_join,
    array_min,
    array_position,
    array_size,
    bool_or,
    coalesce,
    col,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    upper,
    when,
)

from bitacora.functions.base import nested_literal
from bitacora.functions.cells import (
    normalize_cells,
    position_of,
    resolve_column,
    value_at,
)
from bitacora.functions.text import standardized
from bitacora.operators import cleaning
from bitacora.operators.columns import select_present
from bitacora.operators.grids import (
    BLOCK_COLUMN,
    block_id,
    has_value_below,
    explode_strips,
    join_sheets,
    last_filled_rows,
)
from bitacora.plans import terms
from bitacora.sources.sheet_tables import SHEET_KEY

SHEET = ["workbook", "sheet_idx"]

# Required index sheet headers.
INDEX_COLUMNS = ["EQUIPO", "NIC", "SERIE"]

# Headers read from a device sheet, and the visit kind indicated by an X under MC or MP.
DATE_HEADER = "FECHA"
VISIT_HEADERS = {
    "fecha_text": DATE_HEADER,
    "mc": "MC",
    "mp": "MP",
    "actividad": "ACTIVIDAD",
    "obs": "OBS",
}
DOCUMENT_KEYWORDS = ("DOCUMENTO", "LINK")
KIND_BY_FLAG = {"mc": terms.CORRECTIVE, "mp": terms.PREVENTIVE}


@dataclass(frozen=True)
class Conventions:
    """Expected index sheet name and header locations of a workbook.

    Attributes:
        index_sheet: name of the sheet that lists the devices, matched ignoring case and spaces.
        index_header_row: row number of the index sheet's header.
        first_header_row: first row to search for a device sheet's header.
        last_header_row: last row to search for a device sheet's header.
    """

    index_sheet: str = "EQUIPOS CRITICOS 2019"
    index_header_row: int = 6
    first_header_row: int = 7
    last_header_row: int = 12


DEFAULT_CONVENTIONS = Conventions()


def _count_rows(
    sheet_rows: DataFrame,
    extra_keys: Sequence[Column | str] = (),
    more: Sequence[Column] = (),
) -> DataFrame:
    """Compute the first and last row number per sheet, sheet name, read error and ``extra_keys``.

    Only numeric values are aggregated, so Spark can use hash aggregation for this full scan.
    """
    return sheet_rows.groupBy(*SHEET, "sheet", "read_error", *extra_keys).agg(
        F.min("row_no").alias("first_row"), F.max("row_no").alias("last_row"), *more
    )


def _aggregate_per_sheet(row_stats: DataFrame, *more: Column) -> DataFrame:
    """Roll up :func:`_count_rows` to one row per sheet, taking the name and read error from its first row."""
    sheets = row_stats.groupBy(*SHEET).agg(
        min_by("sheet", "first_row").alias("sheet"),
        min_by("read_error", "first_row").alias("read_error"),
        *more,
    )
    return cleaning.standardize_keys(sheets, "sheet", "sheet_key")


def catalog_sheets(sheet_rows: DataFrame) -> DataFrame:
    """List every sheet, flagging the last readable one per workbook and standardized name as ``chosen``."""
    row_stats = _count_rows(
        sheet_rows, more=[count_if(col("row_no") >= 1).alias("stored_rows")]
    )
    totals = _aggregate_per_sheet(row_stats, F.sum("stored_rows").alias("stored_rows"))
    sheets = totals.select(*SHEET, "sheet", "sheet_key", "read_error", "stored_rows")
    chosen_sheets = (
        sheets.filter("read_error IS NULL")
        .groupBy("workbook", "sheet_key")
        .agg(F.max("sheet_idx").alias("sheet_idx"))
        .selectExpr(*SHEET, "true AS chosen")
    )
    return sheets.join(chosen_sheets, SHEET, "left").fillna({"chosen": False})


def profile_sheets(
    sheet_rows: DataFrame,
    conventions: Conventions = DEFAULT_CONVENTIONS,
    columns: bool = False,
) -> DataFrame:
    """Return one row per sheet with its name, extent and candidate header rows.

    ``candidates`` are the rows in the header range that have a cell equal to ``FECHA`` and a cell
    containing ``MC`` or ``MP``. ``index_header`` is set for index sheets. ``renamed`` flags sheets whose
    rows have inconsistent sheet names. Setting ``columns`` inspects every cell in the same pass and adds
    ``strips``, which records the last non-empty row of each column.
    """
    row_no = col("row_no")
    flag_pattern = "|".join(VISIT_HEADERS[name] for name in KIND_BY_FLAG)
    is_candidate = (
        row_no.between(conventions.first_header_row, conventions.last_header_row)
        & array_contains("cells", DATE_HEADER)
        & upper(array_join("cells", " ")).rlike(flag_pattern)
    )
    extra_keys = [
        block_id(sheet_rows).alias("block"),
        when(is_candidate, struct("row_no", "cells")).alias("candidate"),
        when(row_no == conventions.index_header_row, col("cells")).alias(
            "index_header"
        ),
    ]
    agg_exprs = [
        "max(last_row) AS last_row",
        "collect_set(block) AS blocks",
        "collect_list(candidate) AS candidates",
        "max(index_header) AS index_header",
        "min(sheet) != max(sheet) OR count(sheet) != count(first_row) AS renamed",
    ]
    if columns:
        row_stats = _count_rows(
            explode_strips(sheet_rows), [*extra_keys, "strip"], [last_filled_rows()]
        )
        agg_exprs.append("collect_list(struct(strip, last_filled)) AS strips")
    else:
        row_stats = _count_rows(sheet_rows, extra_keys)
    is_index = col("sheet_key") == standardized(lit(conventions.index_sheet))
    return _aggregate_per_sheet(row_stats, *map(expr, agg_exprs)).withColumns(
        {"is_index": is_index, "index_header": when(is_index, col("index_header"))}
    )


def detect_layouts(
    sheet_rows: DataFrame, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Profile each sheet and detect its header row and visit column positions.

    ``header_row`` is the first candidate with a value anywhere below its ``FECHA`` cell, which is in
    column ``date_col``; both are null if no candidate qualifies. ``lead_dropped`` is true if column A is empty
    after row 1. ``positions`` maps each visit field to its column. If a sheet has no document
    header, that field falls back to the second used column, regardless of its contents.
    """

    def has_visits(candidate: Column) -> Column:
        return has_value_below(
            "strips", candidate["row_no"], position_of(candidate["cells"], DATE_HEADER)
        )

    profiles = profile_sheets(sheet_rows, conventions, columns=True).withColumns(
        {
            "header": array_min(F.filter("candidates", has_visits)),
            "lead_dropped": ~has_value_below("strips", lit(1), lit(1)),
        }
    )
    layouts = profiles.withColumns(
        {
            "header_row": col("header.row_no"),
            "date_col": array_position("header.cells", DATE_HEADER).cast("int"),
            "names": normalize_cells("header.cells"),
        }
    )
    fallback_position = when(col("lead_dropped"), 3).otherwise(2)
    positions = struct(
        *(
            position_of("names", header).alias(name)
            for name, header in VISIT_HEADERS.items()
        ),
        resolve_column("names", DOCUMENT_KEYWORDS, fallback_position).alias(
            "documento"
        ),
    )
    return layouts.withColumn("positions", positions).drop(
        "candidates", "strips", "header", "names"
    )


def deduplicate_sheets_by_name(sheets: DataFrame) -> DataFrame:
    """Keep one sheet per workbook and standardized name: the last readable one, or the last if none is readable."""
    dedup_key = ["workbook", "sheet_key"]
    sheet_struct = struct(*(name for name in sheets.columns if name not in dedup_key))
    priority = struct(isnull("read_error"), "sheet_idx")
    return (
        sheets.groupBy(*dedup_key)
        .agg(max_by(sheet_struct, priority).alias("best"))
        .select(*dedup_key, "best.*")
    )


def _index_positions(header_col: str) -> Column:
    header_names = normalize_cells(header_col)
    return struct(
        *(position_of(header_names, name).alias(name) for name in INDEX_COLUMNS)
    )


def _missing_index_columns(header_col: str) -> Column:
    return array_except(
        nested_literal(sorted(INDEX_COLUMNS)),
        coalesce(normalize_cells(header_col), nested_literal([])),
    )


def validate_workbooks(
    sheets: DataFrame, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Validate each workbook's index sheet using the sheet profiles.

    ``status`` is the first match among ``unreadable``, ``no_index``, ``too_short``,
    ``missing_columns`` and ``ok``.
    """
    is_readable = isnull("read_error")
    workbooks = sheets.groupBy("workbook").agg(
        bool_or(is_readable).alias("readable"),
        F.max(
            when(
                is_readable & col("is_index"),
                struct("sheet_idx", "last_row", "index_header"),
            )
        ).alias("index"),
    )
    missing_columns = array_join(_missing_index_columns("index.index_header"), ",")
    status = (
        when(~col("readable"), "unreadable")
        .when(isnull("index"), "no_index")
        .when(col("index.last_row") < conventions.index_header_row, "too_short")
        .when(missing_columns != "", "missing_columns")
        .otherwise("ok")
    )
    return workbooks.withColumn("status", status).select(
        "workbook",
        "status",
        col("index.sheet_idx").alias("index_sheet_idx"),
        when(col("status") == "missing_columns", missing_columns).alias(
            "missing_columns"
        ),
    )


def select_valid_indexes(named_sheets: DataFrame) -> DataFrame:
    """Return the index sheet of each valid workbook, with the ``positions`` of its required columns."""
    return (
        named_sheets.filter("is_index AND read_error IS NULL")
        .filter(array_size(_missing_index_columns("index_header")) == 0)
        .select(*SHEET, "blocks", _index_positions("index_header").alias("positions"))
    )


def filter_by_index_name(
    sheet_rows: DataFrame, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Filter to the small fraction of rows with the index sheet's name. A stored key enables predicate pushdown."""
    sheet_key = (
        col(SHEET_KEY) if SHEET_KEY in sheet_rows.columns else standardized("sheet")
    )
    return sheet_rows.filter(sheet_key == standardized(lit(conventions.index_sheet)))


def read_index(
    sheet_rows: DataFrame,
    indexes: DataFrame,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Read the devices listed in :func:`select_valid_indexes` sheets: one per index row with a NIC, valid or not."""
    index_rows = join_sheets(
        sheet_rows.filter(col("row_no") > conventions.index_header_row), indexes, SHEET
    ).select(
        "workbook",
        col("row_no").alias("index_row"),
        *(
            value_at("cells", col(f"positions.{name}")).alias(name.lower())
            for name in INDEX_COLUMNS
        ),
    )
    devices = cleaning.normalize_text(
        cleaning.drop_null_keys(index_rows, ["nic"]), ["serie"]
    )
    return cleaning.flag_valid_ids(
        cleaning.standardize_keys(devices, "nic", "nic_key"), "nic_key", "nic_valid"
    )


def extract_visit_cells(
    sheet_rows: DataFrame, layouts: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Extract the visit cells from every row that has a value under a readable sheet's ``FECHA`` header.

    This includes footers and repeated headers, which are dropped later when their dates fail to parse. The
    ``layouts`` columns named in ``carry`` are passed through to the output.
    """
    valid_layouts = layouts.filter("read_error IS NULL AND header_row IS NOT NULL")
    rows = join_sheets(
        select_present(sheet_rows, [*SHEET, "row_no", "cells", BLOCK_COLUMN]),
        valid_layouts,
        SHEET,
    )
    visit_columns = (
        value_at("cells", col(f"positions.{name}")).alias(name)
        for name in [*VISIT_HEADERS, "documento"]
    )
    return (
        rows.filter("row_no > header_row")
        .filter(isnotnull(value_at("cells", "date_col")))
        .select(*SHEET, "row_no", *carry, *visit_columns)
    )


def read_visits(
    sheet_rows: DataFrame, layouts: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Return one visit per row of :func:`extract_visit_cells`, with its raw date, kind, report text and document."""
    visit_cells = extract_visit_cells(sheet_rows, layouts, carry)
    classified = cleaning.classify_flags(
        visit_cells, KIND_BY_FLAG, terms.UNTYPED, "tipo"
    )
    visits = cleaning.append_notes(classified, "actividad", "obs", "reporte")
    return visits.select(
        *SHEET, "row_no", *carry, "fecha_text", "tipo", "reporte", "documento"
    )
