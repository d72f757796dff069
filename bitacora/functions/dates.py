"""Parsing of manually entered dates in mixed formats.

Trying each format in turn costs Spark an exception per failed attempt. Instead, the formats are combined
into one regex that rewrites the text as ISO, and a single cast validates the date. The results are the
same, since text that matches a format but is an invalid date (31 February) matches no later format.
No time zone is involved at any point.
"""

import re
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    lit,
    lpad,
    regexp_replace,
    replace,
    substring_index,
    to_date,
    when,
)

from bitacora.functions.base import ColumnOrName, as_column

# Accepted formats in order of precedence: day-first, falling back to month-first only where that is invalid.
# "[ time]" stands for an optional H:mm or H:mm:ss after one space.
DATE_FORMATS = (
    "yyyy-M-d[ time]",
    "d/M/yyyy[ time]",
    "d-M-yyyy[ time]",
    "yyyy/M/d[ time]",
    "M/d/yyyy",
    "M-d-yyyy",
    "yyyyMMdd",
    "ddMMyyyy",
    "d-M-yy",
    "d/M/yy",
    "M/d/yy",
    "M-d-yy",
    "ddMMyy",
    "d M yyyy",
)

# The date field and regex for each format token. Four-digit years range from 1678 to 2261.
_FORMAT_TOKENS = {
    "yyyy": ("year", r"(2[01]\d\d|22[0-5]\d|226[01]|1[7-9]\d\d|16[89]\d|167[89])"),
    "yy": ("year", r"(\d\d)"),
    "MM": ("month", r"(0[1-9]|1[0-2])"),
    "M": ("month", r"(0?[1-9]|1[0-2])"),
    "dd": ("day", r"(\d\d)"),
    "d": ("day", r"(\d\d?)"),
    "[ time]": ("time", r"( (?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d)?)?"),
}
_FORMAT_TOKEN_PATTERN = re.compile("|".join(map(re.escape, _FORMAT_TOKENS)))

# Fast path: 80% of cells match one of these two patterns, which need neither cleaning nor the combined regex.
_PLAIN_DAY_FIRST = r"\A\d\d?([/-])(?:0?[1-9]|1[0-2])\1(?:(?:19|20)\d\d|[0-5]\d)\z"
_PLAIN_ISO = r"\A(?:19|20)\d\d-\d\d-\d\d(?: \d\d:\d\d:\d\d)?\z"


class _CaptureGroup(NamedTuple):
    """A capture group in the combined regex."""

    number: int
    field: str
    opens_format: bool


@cache
def _build_combined_pattern(
    formats: tuple[str, ...],
) -> tuple[str, tuple[_CaptureGroup, ...]]:
    """Return one regex for all formats, with its capture groups. Other text also matches, but captures nothing."""
    tokens = (match for fmt in formats for match in _FORMAT_TOKEN_PATTERN.finditer(fmt))
    groups = tuple(
        _CaptureGroup(number, _FORMAT_TOKENS[match[0]][0], match.start() == 0)
        for number, match in enumerate(tokens, 1)
    )
    alternatives = "|".join(
        _FORMAT_TOKEN_PATTERN.sub(lambda match: _FORMAT_TOKENS[match[0]][1], fmt)
        for fmt in formats
    )
    return rf"(?s)\A(?:(?U:\s*+)(?:{alternatives})(?U:\s*+)\z|.*)", groups


def _clean_date_text(text: ColumnOrName) -> Column:
    """Keep only digits, separators and whitespace. Colons are kept only in a trailing time of day."""
    cleaned = regexp_replace(text, r"(?U)[^0-9/:\s-]+", "")
    return regexp_replace(
        cleaned, r"(?U)\A(\s*+[0-9/-]++ \d\d?:\d\d(?::\d\d)?\s*+)\z|:", "$1"
    )


def parse_with_formats(text: ColumnOrName, formats: tuple[str, ...]) -> Column:
    """Clean the text and parse it as ``timestamp_ntz`` using the first matching format, or return null."""
    pattern, groups = _build_combined_pattern(formats)
    year, month, day, time = (
        "".join(f"${group.number}" for group in groups if group.field == field)
        for field in ("year", "month", "day", "time")
    )
    iso = regexp_replace(_clean_date_text(text), pattern, f"{year}-{month}-{day}{time}")
    iso = regexp_replace(iso, r"\A(69|[7-9]\d)-", "19$1-")
    iso = regexp_replace(iso, r"\A(\d\d)-", "20$1-")
    return iso.try_cast("timestamp_ntz")


def parse_date(text: ColumnOrName) -> Column:
    """Parse text as ``timestamp_ntz`` using the first matching format in ``DATE_FORMATS``, or return null.

    Letters and punctuation are ignored, so ``Recibido 5/3/2024`` and ``05.03.24`` are both 5 March
    2024. Two-digit years range from 1969 to 2068.
    """
    text = as_column(text)
    dashed = replace(text, lit("/"), lit("-"))
    day = substring_index(dashed, "-", 1)
    month = substring_index(substring_index(dashed, "-", 2), "-", -1)
    year = lpad(substring_index(dashed, "-", -1), 4, "20")
    return (
        when(
            text.rlike(_PLAIN_DAY_FIRST),
            concat_ws("-", year, month, day).try_cast("timestamp_ntz"),
        )
        .when(text.rlike(_PLAIN_ISO), text.try_cast("timestamp_ntz"))
        .otherwise(parse_with_formats(text, DATE_FORMATS))
    )


def is_surely_date(text: ColumnOrName) -> Column:
    """Check for a common date format with a day of 1 to 28, valid in any month. Much cheaper than parsing."""
    day = r"(?:0?[1-9]|1\d|2[0-8])"
    month = r"(?:0?[1-9]|1[0-2])"
    year = r"(?:19|20)\d\d"
    return as_column(text).rlike(
        rf"\A(?:{day}([/-]){month}\1(?:{year}|\d\d)|{year}-{month}-{day})\z"
    )


def date_starts_with(text: ColumnOrName, field: str) -> Column:
    """Check whether the format matching the text starts with the given field: ``year``, ``month`` or ``day``."""
    pattern, groups = _build_combined_pattern(DATE_FORMATS)
    leading_group_refs = "".join(
        f"${group.number}"
        for group in groups
        if group.opens_format and group.field == field
    )
    starts_with_field = (
        regexp_replace(_clean_date_text(text), pattern, leading_group_refs) != ""
    )
    return when(as_column(text).rlike(_PLAIN_DAY_FIRST), field == "day").otherwise(
        starts_with_field
    )


def format_iso_date(timestamp: ColumnOrName) -> Column:
    """Format the date as ``yyyy-MM-dd`` without converting through the session time zone."""
    return to_date(timestamp).cast("string")


def month_index(date: ColumnOrName) -> Column:
    """Return the number of months since year 0, so that consecutive months differ by one."""
    return F.year(date) * 12 + F.month(date) - 1
