"""Distributed reader for ``.xlsx`` workbooks."""

from collections.abc import Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    regexp_replace,
    when,
)

from bitacora.operators.salting import spread
from bitacora.sources import xlsx_parts

SHEET_ROWS_SCHEMA = "workbook string, sheet_idx bigint, sheet string, row_no bigint, cells array<string>, read_error string"
BYTES_PER_SPLIT = 2 << 20
# A workbook must fit in a single task's memory while it is split by sheet.
MAX_WORKBOOK_BYTES = 256 << 20
_SPLITS_SCHEMA = "file_path string, pieces map<bigint, binary>, share int, shares int"

# Pickle the decoder by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(xlsx_parts)


def filter_workbook_files(uploads: DataFrame) -> DataFrame:
    """Filter uploads to files with an ``.xlsx`` extension."""
    return uploads.filter(col("file_path").endswith(".xlsx"))


def read_workbooks(
    uploads: DataFrame,
    sheets: Sequence[str] = (),
    bytes_per_split: int = BYTES_PER_SPLIT,
) -> DataFrame:
    """Decode uploaded workbooks into one row per non-empty spreadsheet row.

    Dates are formatted as ``yyyy-MM-dd HH:mm:ss``, numbers have no trailing ``.0`` and formulas return their cached
    result. An empty or corrupt sheet produces one marker row with ``row_no`` 0; a corrupt file's marker also has
    ``sheet_idx`` 0. ``read_error`` holds the error message, and other sheets and files are unaffected.
    Files with null ``file_bytes`` (too large or unreadable) are marked like corrupt files, as are files whose
    uncompressed shared strings are too large for a task's memory. Sheets have no uncompressed size limit.

    If ``sheets`` is given, only those sheets are decoded, ignoring case and spaces in their names. A file with no
    matching sheet produces one marker row without an error.

    Large files are split by sheet across several tasks, each of which receives only the bytes it needs.
    Decoding is expensive, so materialize the result if more than one step reads it.
    """
    files = filter_workbook_files(uploads).select("file_path", "file_bytes")
    splits = files.mapInArrow(
        partial(xlsx_parts.share_batches, bytes_per_split, sheets), _SPLITS_SCHEMA
    )
    return spread(splits, "file_path", "share").mapInArrow(
        partial(xlsx_parts.decode_batches, sheets), SHEET_ROWS_SCHEMA
    )


def to_online_rows(sheet_rows: DataFrame) -> DataFrame:
    """Convert rows from online spreadsheets downloaded as ``<site>.xlsx`` to the ``online_rows`` schema."""
    return sheet_rows.select(
        regexp_replace("workbook", r"\.xlsx\z", "").alias("site"),
        "sheet",
        "row_no",
        "cells",
    )


def list_cells(sheet_rows: DataFrame) -> DataFrame:
    """Return one row per non-empty cell, plus one per ``empty`` or ``unreadable`` sheet or file."""
    status = when(isnotnull("read_error"), "unreadable").when(isnull("offset"), "empty")
    return (
        sheet_rows.select("*", posexplode_outer("cells").alias("offset", "cell_text"))
        .filter("cell_text IS NOT NULL OR offset IS NULL")
        .select(
            "workbook",
            "sheet_idx",
            "row_no",
            coalesce(col("offset") + 1, lit(0)).alias("col_no"),
            "sheet",
            status.otherwise("cell").alias("status"),
            "cell_text",
        )
    )
