"""Parsing of numbers stored as text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    regexp_extract,
    rtrim,
    when,
)

from bitacora.functions.base import ColumnOrName
from bitacora.functions.text import strip_whitespace

# Capture groups: integer part, fractional part, exponent.
_DECIMAL = r"\A[+-]?(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d+))?\z"


def whole_number(text: ColumnOrName) -> Column:
    """Parse text as a 64-bit integer if it represents a whole number, such as ``2019.0``; otherwise return null.

    The digits are checked directly, because a cast would silently drop a sufficiently small fraction.
    """
    text = strip_whitespace(text)
    integer_part, fractional_part, exponent = (
        regexp_extract(text, _DECIMAL, group) for group in (1, 2, 3)
    )
    significant_digits = length(rtrim(concat(integer_part, fractional_part), lit("0")))
    is_integer = significant_digits - length(integer_part) <= coalesce(
        exponent.try_cast("double"), lit(0)
    )
    value = when(significant_digits == 0, 0).when(
        is_integer, text.try_cast("decimal(38,0)").try_cast("long")
    )
    return when(text.rlike(r"\A\d{1,18}\z"), text.try_cast("long")).when(
        text.rlike(_DECIMAL), value
    )
