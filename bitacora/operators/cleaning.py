"""Data cleaning transformations. All support streaming DataFrames, and none shuffles or uses Python UDFs."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    isnotnull,
    lit,
    try_element_at,
    when,
)

from bitacora.functions import keys, serials
from bitacora.functions.base import as_column, nested_literal, quoted
from bitacora.functions.date_guesses import guess_date
from bitacora.functions.dates import parse_date
from bitacora.functions.numbers import whole_number
from bitacora.functions.text import (
    is_non_empty,
    normalized,
    null_na,
    null_to_empty,
    standardized,
    strip_whitespace,
)
from bitacora.operators.columns import present_columns


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Like ``withColumn``, but evaluate an expensive expression only once even if it is later filtered on.

    Predicate pushdown copies a projected expression into the filter, but Spark keeps the filter
    above a generator. Exploding a single-element array therefore computes the value once per row.
    """
    return df.withColumn(name, explode(array(value)))


def _map_text(
    df: DataFrame, names: Iterable[str], transform: Callable[[Column], Column]
) -> DataFrame:
    dtypes = dict(df.dtypes)
    string_cols = {
        name: (
            as_column(name)
            if dtypes[name] == "string"
            else as_column(name).cast("string")
        )
        for name in present_columns(df, names)
    }
    return df.withColumns({name: transform(text) for name, text in string_cols.items()})


def nullify_na_text(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Cast the listed columns, if present, to string and replace missing-value markers with null."""
    return _map_text(df, names, null_na)


def normalize_text(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Trim and uppercase the listed columns, if present."""
    return _map_text(df, names, normalized)


def coerce_integers(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Convert the listed columns, if present, to integers. Fractional and non-numeric values become null."""
    return _map_text(df, names, whole_number)


def standardize_keys(df: DataFrame, name: str, out: str) -> DataFrame:
    """Add a standardized lookup key for a code or sheet name."""
    return df.withColumn(out, standardized(as_column(name)))


def flag_valid_ids(
    df: DataFrame,
    name: str,
    out: str,
    sentinels: Sequence[str] = keys.NIC_SENTINELS,
    blocked: Sequence[str] = keys.NIC_BLOCKLIST,
) -> DataFrame:
    """Flag whether each standardized code is a valid inventory code."""
    return df.withColumn(out, keys.is_valid_nic(as_column(name), sentinels, blocked))


def _to_timestamp(df: DataFrame, name: str, guess: bool) -> Column:
    if dict(df.dtypes)[name] in ("date", "timestamp", "timestamp_ntz"):
        return as_column(name).cast("timestamp_ntz")
    text = as_column(name).cast("string")
    return coalesce(parse_date(text), guess_date(text)) if guess else parse_date(text)


def parse_dates(df: DataFrame, names: Iterable[str], guess: bool = False) -> DataFrame:
    """Parse the listed columns, if present. Invalid values become null; date and timestamp columns are only cast.

    With ``guess``, fall back to lenient parsing for text that matches no accepted format.
    """
    return df.withColumns(
        {name: _to_timestamp(df, name, guess) for name in present_columns(df, names)}
    )


def filter_valid_dates(
    df: DataFrame,
    name: str,
    out: str | None = None,
    unless: Column | None = None,
    guess: bool = False,
) -> DataFrame:
    """Parse a date column and drop rows that fail to parse, except those matching ``unless``."""
    parsed_df = with_column_once(df, out or name, _to_timestamp(df, name, guess))
    has_valid_date = isnotnull(as_column(out or name))
    return parsed_df.filter(
        has_valid_date if unless is None else has_valid_date | unless
    )


def drop_null_keys(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop the rows with a null in any of the columns."""
    return df.dropna(subset=[quoted(name) for name in names])


def drop_blank_keys(df: DataFrame, name: str) -> DataFrame:
    """Drop the rows where the column is null or empty."""
    return df.filter(is_non_empty(name))


def split_serials(df: DataFrame, name: str, out: str) -> DataFrame:
    """Add an array of the serial tokens in a free-text column. Null input gives an empty array."""
    return df.withColumn(out, serials.serial_tokens(null_to_empty(as_column(name))))


def explode_serials(df: DataFrame, name: str, out: str) -> DataFrame:
    """Explode to one row per serial token, repeating the other columns. Rows without tokens are dropped.

    Produces the same tokens as :func:`split_serials`, but uses nested generators instead of array functions
    because they support code generation, which makes them twice as fast.
    """
    pieces_df = df.withColumn(out, explode(serials.split_on_spaces(as_column(name))))
    parts_df = pieces_df.withColumn(out, explode(serials.piece_parts(out)))
    return drop_blank_keys(
        with_column_once(parts_df, out, serials.part_token(as_column(out))), out
    )


def explode_distinct_serials(df: DataFrame, name: str, out: str) -> DataFrame:
    """Like :func:`explode_serials`, but deduplicate the tokens within each input row."""
    return df.withColumn(
        out, explode(array_distinct(serials.serial_tokens(as_column(name))))
    )


def append_notes(df: DataFrame, text_col: str, note_col: str, out: str) -> DataFrame:
    """Concatenate the text and note with a space, treating nulls as empty, and trim the result."""
    return df.withColumn(
        out, strip_whitespace(concat_ws(" ", quoted(text_col), quoted(note_col)))
    )


def concat_labelled_columns(
    df: DataFrame,
    columns_by_label: Mapping[str, str],
    out: str,
    separator: str = " // ",
) -> DataFrame:
    """Concatenate columns as ``label: text``, treating nulls as empty."""
    labelled_cols = (
        concat(lit(f"{label}: "), null_to_empty(quoted(name)))
        for label, name in columns_by_label.items()
    )
    return df.withColumn(out, concat_ws(separator, *labelled_cols))


def map_codes(
    df: DataFrame, name: str, mapping: Mapping[str, str], default: str, out: str
) -> DataFrame:
    """Map codes to values by exact match. Null and unknown codes get the default."""
    mapped_value = try_element_at(
        nested_literal(dict(mapping), "map<string,string>"), as_column(name)
    )
    return df.withColumn(out, coalesce(mapped_value, lit(default)))


def classify_flags(
    df: DataFrame,
    labels: Mapping[str, str],
    default: str,
    out: str,
    flag_value: str = "X",
) -> DataFrame:
    """Add the label of the first column equal to ``flag_value`` after trimming and uppercasing, or the default."""
    label_exprs = (
        when(normalized(quoted(name)) == flag_value, label)
        for name, label in labels.items()
    )
    return df.withColumn(out, coalesce(*label_exprs, lit(default)))


def with_event_key(df: DataFrame) -> DataFrame:
    """Add ``id_unico``, a composite key of ``fecha``, ``serie``, ``documento`` and ``tipo``."""
    return df.withColumn(
        "id_unico", keys.event_key("fecha", "serie", "documento", "tipo")
    )


def with_asset_key(df: DataFrame, date_column: str | None = None) -> DataFrame:
    """Add ``id_unico``: the serial number, followed by the date if ``date_column`` is given."""
    key = keys.dated_asset_key("serie", date_column) if date_column else col("serie")
    return df.withColumn("id_unico", key)
