"""Operators for grids: tables with one row per spreadsheet row, holding ``row_no`` and ``cells``.

Sheet-level metadata, such as the header, is aggregated and then joined back to the sheet's rows.
The join key includes a row block ID, which distributes a very large sheet across many tasks and
adds no overhead for a typical sheet that fits in a single block.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    array_size,
    bool_and,
    bool_or,
    col,
    collect_set,
    count_if,
    exists,
    explode_outer,
    expr,
    first,
    floor,
    get,
    greatest,
    lit,
    posexplode,
    when,
)

from bitacora.functions.cells import cell_at, position_of
from bitacora.functions.text import NA_VALUES, null_na, null_to_empty

ROWS_PER_BLOCK = 50_000
COLUMNS_PER_STRIP = 10
# Optional column holding each row's block ID, so that a stored grid can be bucketed by the join key.
BLOCK_COLUMN = "row_block"


def row_block(row_number: str = "row_no") -> Column:
    """Compute the block ID from a row number column."""
    return expr(f"{row_number} div {ROWS_PER_BLOCK}")


def block_id(grid: DataFrame) -> Column:
    """Return the grid's stored block ID column if present, otherwise derive it from the row number."""
    return col(BLOCK_COLUMN) if BLOCK_COLUMN in grid.columns else row_block()


def collect_block_ids() -> Column:
    """Aggregate a sheet's distinct block IDs into ``blocks``."""
    return collect_set(row_block()).alias("blocks")


def explode_blocks(sheets: DataFrame) -> DataFrame:
    """Explode ``blocks`` into one row per sheet and ``block``."""
    return sheets.withColumn("block", explode_outer("blocks")).drop("blocks")


def join_sheets(grid: DataFrame, sheets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner-join grid rows to their sheet's metadata. ``sheets`` must have a ``blocks`` column."""
    return grid.withColumn("block", block_id(grid)).join(
        explode_blocks(sheets), [*keys, "block"]
    )


def extract_sheet_headers(
    grid: DataFrame, keys: Sequence[str], header_row: int = 1
) -> DataFrame:
    """Return ``has_header``, ``header``, ``records`` (the data row count), ``width`` and ``blocks`` per sheet."""
    is_header = col("row_no") == header_row
    return grid.groupBy(*keys).agg(
        bool_or(is_header).alias("has_header"),
        first(when(is_header, col("cells")), ignorenulls=True).alias("header"),
        count_if(col("row_no") > header_row).alias("records"),
        greatest(F.max(array_size("cells")), lit(0)).alias("width"),
        collect_block_ids(),
    )


def grid_to_table(
    grid: DataFrame,
    keys: Sequence[str],
    columns: Mapping[str, str],
    header_row: int = 1,
) -> DataFrame:
    """Convert the rows below the header to a table with one column per entry in ``columns``.

    ``columns`` maps output names to exact header text. A header may be at any position or missing from a sheet.
    If a header is duplicated, its first occurrence is used. Cell values are left unchanged.
    """
    positions = array(*(position_of("header", header) for header in columns.values()))
    sheets = extract_sheet_headers(grid, keys, header_row).filter("has_header")
    data_rows = join_sheets(
        grid.filter(col("row_no") > header_row),
        sheets.select(*keys, "blocks", positions.alias("positions")),
        keys,
    )
    cells = (
        cell_at("cells", col("positions")[index]).alias(name)
        for index, name in enumerate(columns)
    )
    return data_rows.select(*keys, "row_no", *cells)


def unpivot_cells(
    grid: DataFrame, sheets: DataFrame, keys: Sequence[str], header_row: int = 1
) -> DataFrame:
    """Unpivot data rows to one row per cell, with ``col_no``, ``header`` and ``cell_text``.

    ``sheets`` is the output of :func:`extract_sheet_headers`. Rows are padded to the length of the sheet's longest
    row. Text is left unchanged, and null or missing cells become empty strings.
    """
    data_rows = join_sheets(
        grid.filter(col("row_no") > header_row), sheets.filter("has_header"), keys
    )
    exploded = data_rows.select(
        "*", posexplode(array_repeat(lit(0), col("width"))).alias("offset", "unused")
    )
    return exploded.select(
        *keys,
        "row_no",
        (col("offset") + 1).alias("col_no"),
        null_to_empty(get("header", "offset")).alias("header"),
        null_to_empty(get("cells", "offset")).alias("cell_text"),
    )


def sheet_as_table(sheet: DataFrame, header_row: int = 1) -> DataFrame:
    """Convert one sheet to a table with ``row_no`` and a column per header, including empty and duplicate headers.

    Raises:
        LookupError: if the sheet has no such header row.
    """
    metadata = extract_sheet_headers(sheet, [], header_row).first()
    if not metadata.has_header:
        raise LookupError(f"the sheet has no row {header_row} to take its headers from")
    headers = [*(metadata.header or ()), *[None] * metadata.width][: metadata.width]
    cells = (
        null_to_empty(get("cells", offset)).alias(header or "")
        for offset, header in enumerate(headers)
    )
    return sheet.filter(col("row_no") > header_row).select("row_no", *cells)


def explode_strips(grid: DataFrame) -> DataFrame:
    """Explode each row into one row per strip (a group of ten columns) that it spans, indexed by ``strip``."""
    last_strip = f"int(greatest(array_size(cells) - 1, 0) div {COLUMNS_PER_STRIP})"
    return grid.withColumn("strip", expr(f"explode(sequence(0, {last_strip}))"))


def last_filled_rows() -> Column:
    """Aggregate the last populated row number of each column in a strip into ``last_filled``.

    The ten expressions are unrolled because a higher-order function would disable whole-stage code generation.
    """
    max_na_length = max(map(len, NA_VALUES))
    na_literals = ", ".join(f"'{text}'" for text in NA_VALUES)
    cells = (
        f"get(cells, strip * {COLUMNS_PER_STRIP} + {offset})"
        for offset in range(COLUMNS_PER_STRIP)
    )
    agg_exprs = (
        f"max(if(octet_length({cell}) > {max_na_length} OR {cell} NOT IN ({na_literals}), row_no, NULL))"
        for cell in cells
    )
    return expr(f"array({', '.join(agg_exprs)}) AS last_filled")


def has_value_below(strips_col: str, row_no: Column, position: Column) -> Column:
    """Check a sheet's ``(strip, last_filled)`` array for a value below ``row_no`` in 1-based column ``position``."""
    strip = floor((position - 1) / COLUMNS_PER_STRIP)
    offset = (position - 1) % COLUMNS_PER_STRIP
    has_value = exists(
        strips_col,
        lambda x: (x["strip"] == strip) & (get(x["last_filled"], offset) > row_no),
    )
    return has_value.eqNullSafe(True)


def drop_empty_first_column(grid: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop column A from sheets where it is empty below row 1. Other empty columns are kept.

    Adds a ``lead_dropped`` flag indicating whether the column was dropped from the row's sheet.
    """
    is_header_or_empty = (col("row_no") <= 1) | null_na(get("cells", 0)).isNull()
    sheets = grid.groupBy(*keys).agg(
        bool_and(is_header_or_empty).alias("lead_dropped"), collect_block_ids()
    )
    shifted = when(col("lead_dropped"), F.slice("cells", 2, array_size("cells")))
    return (
        join_sheets(grid, sheets, keys)
        .withColumn("cells", shifted.otherwise(col("cells")))
        .select(*grid.columns, "lead_dropped")
    )
