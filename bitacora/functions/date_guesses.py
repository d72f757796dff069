"""Lenient, day-first parsing of dates that match none of the accepted formats."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    date_add,
    format_string,
    lit,
    regexp_extract,
    struct,
    translate,
    try_element_at,
    when,
)

from bitacora.functions.base import ColumnOrName, as_column, nested_literal, let
from bitacora.functions.dates import parse_with_formats
from bitacora.functions.text import folded

# Spanish and English month names. Their first three letters are accepted as abbreviations.
MONTH_NAMES = (
    ("enero", "january"),
    ("febrero", "february"),
    ("marzo", "march"),
    ("abril", "april"),
    ("mayo", "may"),
    ("junio", "june"),
    ("julio", "july"),
    ("agosto", "august"),
    ("septiembre", "setiembre", "september", "sept"),
    ("octubre", "october"),
    ("noviembre", "november"),
    ("diciembre", "december"),
)
_MONTHS = {
    variant: str(number)
    for number, names in enumerate(MONTH_NAMES, 1)
    for name in names
    for variant in (name, name[:3])
}
_MONTH = rf"(?<![a-z])({'|'.join(_MONTHS)})(?![a-z])"
_SEPARATOR = r"[\s/.,-]++"
_TIME = r"(?:[\st,]++(\d\d?:\d\d(?::\d\d)?))?"

_NUMERIC_DATE = rf"(?U)(?<![\d:])(\d{{4}}|\d\d?){_SEPARATOR}(\d\d?){_SEPARATOR}(\d{{4}}|\d\d?)(?![\d:]){_TIME}"
_NAMED_MONTH = rf"(?U)(?<!\d)(\d\d?)(?!\d)\D{{0,6}}?{_MONTH}\D{{0,6}}(\d{{4}}|\d\d)(?![\d:]){_TIME}"
_NAMED_MONTH_FIRST = (
    rf"(?U){_MONTH}{_SEPARATOR}(\d\d?){_SEPARATOR}(\d{{4}})(?!\d){_TIME}"
)
_MISSING_SEPARATOR = r"\A\D*+(\d\d)[/-]?(\d\d)[/-]?(\d{4})()\D*+\z"
_MONTH_ONLY = rf"\A\D*?{_MONTH}\D{{0,6}}(\d{{4}})\D*+\z"
_YEAR_ONLY = r"\A\D*+((?:19|20)\d\d)\D*+\z"
# A date cell that lost its formatting shows a serial date; this range covers the years 1968 to 2064.
_SPREADSHEET_SERIAL_DATE = r"(?U)\A\s*+(2[5-9][0-9]{3}|[3-5][0-9]{4})(?:\.0+)?\s*+\z"
_SPREADSHEET_EPOCH = "1899-12-30"

_GUESS_FORMATS = (
    "yyyy/M/d[ time]",
    "d/M/yyyy[ time]",
    "d/M/yy[ time]",
    "M/d/yyyy[ time]",
    "M/d/yy[ time]",
)


def normalize_date_text(folded_text: ColumnOrName) -> Column:
    """Return ``struct(rule, spelling)`` for the first rule that matches lowercase, unaccented text, or null.

    ``spelling`` is the normalized date string, and ``rule`` indicates how reliable it is: ``month_only`` and
    ``year_only`` default to the first day of the period. If a cell contains several dates, the first is used.
    """
    text = as_column(folded_text)

    def extract(pattern: str, group: int) -> Column:
        return regexp_extract(text, pattern, group)

    def extract_month(pattern: str, group: int) -> Column:
        raw_month = extract(pattern, group)
        return coalesce(
            try_element_at(nested_literal(_MONTHS, "map<string,string>"), raw_month),
            raw_month,
        )

    def extract_date(
        pattern: str, first_group: int = 1, month_group: int = 2
    ) -> Column:
        date = concat_ws(
            "/",
            extract(pattern, first_group),
            extract_month(pattern, month_group),
            extract(pattern, 3),
        )
        return concat_ws(" ", date, extract(pattern, 4))

    date_from_serial = date_add(
        lit(_SPREADSHEET_EPOCH), extract(_SPREADSHEET_SERIAL_DATE, 1).try_cast("int")
    )
    rules = {
        "loose_separators": (_NUMERIC_DATE, extract_date(_NUMERIC_DATE)),
        "named_month": (_NAMED_MONTH, extract_date(_NAMED_MONTH)),
        "named_month_first": (
            _NAMED_MONTH_FIRST,
            extract_date(_NAMED_MONTH_FIRST, first_group=2, month_group=1),
        ),
        "lost_separator": (_MISSING_SEPARATOR, extract_date(_MISSING_SEPARATOR)),
        "day_number": (
            _SPREADSHEET_SERIAL_DATE,
            translate(date_from_serial.cast("string"), "-", "/"),
        ),
        "month_only": (
            _MONTH_ONLY,
            format_string(
                "1/%s/%s", extract_month(_MONTH_ONLY, 1), extract(_MONTH_ONLY, 2)
            ),
        ),
        "year_only": (_YEAR_ONLY, format_string("1/1/%s", extract(_YEAR_ONLY, 1))),
    }
    return coalesce(
        *(
            when(
                text.rlike(pattern),
                struct(lit(rule).alias("rule"), date_text.alias("spelling")),
            )
            for rule, (pattern, date_text) in rules.items()
        )
    )


def parse_normalized_date(date_text: ColumnOrName) -> Column:
    """Parse a date string from :func:`normalize_date_text` into a timestamp, or null if the date is invalid."""
    return parse_with_formats(date_text, _GUESS_FORMATS)


def guess_date(text: ColumnOrName) -> Column:
    """Infer a timestamp from raw text using the first matching rule, or return null."""
    return let(
        folded(text),
        lambda folded_text: parse_normalized_date(
            normalize_date_text(folded_text)["spelling"]
        ),
    )
