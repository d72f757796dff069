"""Expressions for spreadsheet rows stored as arrays, so that sheets with different schemas share one DataFrame.

Positions are 1-based (column A is 1). Position 0 means that the column is missing from the sheet.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    get,
    lit,
    nullifzero,
    transform,
)

from bitacora.functions.base import ColumnOrName, as_column
from bitacora.functions.text import normalized, null_na


def cell_at(cells: ColumnOrName, position: ColumnOrName) -> Column:
    """Return the raw cell at the position, or null if the position is 0 or out of bounds."""
    return get(cells, as_column(position) - 1)


def value_at(cells: ColumnOrName, position: ColumnOrName) -> Column:
    """Return the cell at the position, converting missing-value markers to null."""
    return null_na(cell_at(cells, position))


def normalize_cells(cells: ColumnOrName) -> Column:
    """Trim and uppercase every cell."""
    return transform(cells, normalized)


def position_of(cells: ColumnOrName, value: object) -> Column:
    """Return the position of the first cell equal to the value, or 0 if there is none."""
    return coalesce(array_position(cells, value), lit(0)).cast("int")


def resolve_column(
    header: ColumnOrName, keywords: Sequence[str], fallback: Column
) -> Column:
    """Return the position of the first header cell containing any keyword, or else the fallback position."""
    pattern = "|".join(map(re.escape, keywords))
    match_position = position_of(
        transform(header, lambda cell: cell.rlike(pattern)), True
    )
    return coalesce(nullifzero(match_position), fallback)
