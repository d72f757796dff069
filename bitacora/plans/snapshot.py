"""Snapshot ingestion of online spreadsheet exports: sheet status and raw records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    explode,
    get,
    isnull,
    lit,
    sequence,
    sort_array,
    transform,
    when,
)

from bitacora.functions.base import nested_literal
from bitacora.functions.csv_text import format_csv_record
from bitacora.operators.grids import join_sheets, sheet_as_table, extract_sheet_headers
from bitacora.plans import site_sheets
from bitacora.plans.site_sheets import SHEET_KEY
from bitacora.sources.text_files import open_csv


def assess_online_sheets(online_rows: DataFrame) -> DataFrame:
    """Return the status (``missing``, ``empty`` or ``landed``), size and header of each site's expected worksheets."""
    found_sheets = extract_sheet_headers(online_rows, ["site", "sheet"])
    header_width = array_size("header")
    has_data = (header_width > 0) & (col("records") > 0)
    status = (
        when(has_data, "landed").when(isnull("records"), "missing").otherwise("empty")
    )
    return (
        site_sheets.expected_sheets(online_rows)
        .join(found_sheets, ["site", "sheet"], "left")
        .select(
            "site",
            "sheet",
            "source",
            status.alias("status"),
            when(has_data, col("records")).otherwise(0).alias("records"),
            when(has_data, header_width).otherwise(0).alias("header_cells"),
            "header",
            "blocks",
        )
    )


def report_sheet_status(
    online_rows: DataFrame, found_sheets: DataFrame, wanted: Sequence[str]
) -> DataFrame:
    """Report the status (``missing``, ``empty`` or ``ok``) and record count per site and sheet.

    Covers all sheets found, plus those in ``wanted``, which are expected from every site.
    """
    expected = (
        online_rows.select("site")
        .distinct()
        .withColumn("sheet", explode(nested_literal(sorted(set(wanted)))))
    )
    record_count = when(col("has_header"), col("records")).otherwise(0)
    status = (
        when(isnull("records"), "missing")
        .when(record_count > 0, "ok")
        .otherwise("empty")
    )
    sheets = (
        found_sheets.join(expected, ["site", "sheet"], "full")
        if wanted
        else found_sheets
    )
    return sheets.select(
        "site", "sheet", status.alias("status"), record_count.alias("records")
    )


def read_site_sheet(
    online_rows: DataFrame, site: str, sheet: str, header_row: int = 1
) -> DataFrame:
    """Read any of a site's worksheets as a table, taking the column names from its header row."""
    return sheet_as_table(
        online_rows.filter((col("site") == site) & (col("sheet") == sheet)), header_row
    )


def landed_records(online_rows: DataFrame, landed_sheets: DataFrame) -> DataFrame:
    """Serialize each record of the landed sheets to a CSV ``line``, padded or truncated to the header width."""
    rows = join_sheets(
        online_rows.filter("row_no > 1"),
        landed_sheets.drop("header"),
        ["site", "sheet"],
    )
    aligned_cells = transform(
        sequence(lit(0), col("header_cells") - 1), lambda index: get("cells", index)
    )
    return rows.select(
        *SHEET_KEY, "block", "row_no", format_csv_record(aligned_cells).alias("line")
    )


def row_numbers(records: DataFrame) -> DataFrame:
    """Collect the sorted spreadsheet row numbers for each snapshot file. A file contains at most one block."""
    return records.groupBy(*SHEET_KEY, "block").agg(
        sort_array(collect_list("row_no")).alias("row_numbers")
    )


def read_snapshot_records(files: DataFrame, file_row_numbers: DataFrame) -> DataFrame:
    """Read the snapshot files listed in ``file_row_numbers``, restoring each record's spreadsheet row number."""
    return site_sheets.read_records(
        open_csv(files.join(file_row_numbers, [*SHEET_KEY, "block"]).drop("block"))
    )
