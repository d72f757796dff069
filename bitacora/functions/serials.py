"""Tokenization of cells that contain multiple serial numbers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    flatten,
    regexp_replace,
    split,
    transform,
    when,
)

from bitacora.functions.base import ColumnOrName, as_column
from bitacora.functions.text import normalized, strip_whitespace

# Serial delimiters in priority order. A segment is split only on the highest-priority delimiter it
# contains, so that "SN:12/B" keeps the serial "12/B" intact.
DELIMITERS = (":", "//", "/")


def split_on_spaces(cell: ColumnOrName) -> Column:
    """Normalize the cell and split it on ASCII spaces. Tabs, commas and hyphens are not delimiters."""
    return split(normalized(cell), " ")


def piece_parts(piece: ColumnOrName) -> Column:
    """Split a segment on the highest-priority delimiter it contains, if any."""
    piece = as_column(piece)
    splits = (
        when(piece.contains(delimiter), split(piece, delimiter))
        for delimiter in DELIMITERS
    )
    return coalesce(*splits, array(piece))


def part_token(part: ColumnOrName) -> Column:
    """Strip surrounding whitespace and a single trailing period from a token."""
    return strip_whitespace(regexp_replace(part, r"(?U)\.\s*+\z", ""))


def surely_has_token(cell: ColumnOrName) -> Column:
    """Check whether the cell has a character that tokenization never removes. Much cheaper than tokenizing."""
    return as_column(cell).rlike(r"(?U)[^\s:/.]")


def serial_tokens(cell: ColumnOrName) -> Column:
    """Return the cell's non-empty tokens in order, including duplicates, notes and placeholders."""
    parts = flatten(transform(split_on_spaces(cell), piece_parts))
    return array_remove(transform(parts, part_token), "")
