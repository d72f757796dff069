"""Column expressions for parsing and formatting CSV text.

Spark's CSV source and sink apply one schema to all files. Sites change their sheet layouts freely, so their
files are read and written as arrays of fields, each file with its own header.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    split,
    substr,
    transform,
    when,
)

from bitacora.functions.base import ColumnOrName, as_column
from bitacora.functions.text import null_to_empty

# Possessive quantifiers keep matching linear and avoid stack overflows, regardless of field length.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
_CLOSED_FIELD = rf'(?:{_QUOTED}|(?!"))[^,\n]*+'
_CLOSED_RECORD = rf"{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+\n"
_CHARS_REQUIRING_QUOTES = ',"\n\r\ufeff'


def csv_records(text: ColumnOrName) -> Column:
    """Split file contents into unparsed records, skipping a byte-order mark and empty lines."""
    return regexp_extract_all(regexp_replace(text, r"\A\uFEFF", ""), lit(_RECORD), 0)


def first_csv_record(text: ColumnOrName) -> Column:
    """Return the first record, or null if there is none. The text must not have a byte-order mark."""
    return regexp_substr(text, lit(_RECORD))


def has_unclosed_quote(lines: ColumnOrName) -> Column:
    """Check whether complete lines starting at a record boundary end inside a quoted field."""
    return ~as_column(lines).rlike(rf"\A(?:{_CLOSED_RECORD})*+\z")


def closes_quote(lines: ColumnOrName) -> Column:
    """Check whether complete lines starting inside a quoted field contain its closing quote."""
    return as_column(lines).rlike(r'\A(?:[^"]++|"")*+"')


def first_record_length(lines: ColumnOrName) -> Column:
    """Return the first record's length in characters, including its line ending, or 0 if a quote is unclosed."""
    return length(regexp_extract(lines, rf"\A{_CLOSED_RECORD}", 0))


def _unquote(field: Column) -> Column:
    inner = substr(field, lit(2), length(field) - 2)
    return when(field.like('"%"'), replace(inner, lit('""'), lit('"'))).otherwise(field)


def csv_fields(record: ColumnOrName) -> Column:
    """Parse a record into fields. Quotes are escaped by doubling; a backslash is an ordinary character."""
    record = as_column(record)
    fields = regexp_extract_all(
        concat(lit(","), record), lit(f",((?:{_QUOTED})?+[^,]*+)"), 1
    )
    return when(record.contains('"'), transform(fields, _unquote)).otherwise(
        split(record, ",")
    )


def csv_field(text: Column) -> Column:
    """Format text as a CSV field, quoting it only when required. Null becomes an empty field."""
    quoted_text = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(
        reduce(or_, map(text.contains, _CHARS_REQUIRING_QUOTES)), quoted_text
    ).otherwise(null_to_empty(text))


def format_csv_record(fields: ColumnOrName) -> Column:
    """Join fields into a record, with nulls as empty. A single empty field is quoted to avoid an empty line."""
    return regexp_replace(array_join(transform(fields, csv_field), ","), r"\A\z", '""')
