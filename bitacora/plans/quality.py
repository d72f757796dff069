"""Data quality checks for rejected rows, key collisions, column profiles and unparseable dates."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    day,
    isnotnull,
    isnull,
    length,
    lit,
    map_from_arrays,
    md5,
    month,
    size,
    struct,
    to_json,
    unhex,
    when,
)

from bitacora.functions.base import as_column, nested_literal
from bitacora.functions.date_guesses import parse_normalized_date, normalize_date_text
from bitacora.functions.dates import date_starts_with, is_surely_date, parse_date
from bitacora.functions.serials import serial_tokens, surely_has_token
from bitacora.functions.text import (
    folded,
    is_na_text,
    normalized,
    null_na,
    null_to_empty,
    strip_whitespace,
)
from bitacora.operators.cleaning import with_column_once, with_event_key
from bitacora.operators.columns import union_by_name, union_with_source
from bitacora.plans.ledger import SOURCES
from bitacora.plans.terms import LINEAGE_COLUMNS
from bitacora.plans.worksheets import KIND_BY_TEMPLATE, lacks_column
from bitacora.sources.templates import Template


def _cell_names(raw_df: DataFrame) -> list[str]:
    return [name for name in raw_df.columns if name not in LINEAGE_COLUMNS]


def _cell_map(raw_df: DataFrame) -> Column:
    """Build a map from column name to string value for each row, excluding lineage columns."""
    names = _cell_names(raw_df)
    return map_from_arrays(
        nested_literal(names),
        array(*(as_column(name).cast("string") for name in names)),
    )


def _is_missing(col_name: str) -> Column:
    return null_to_empty(strip_whitespace(null_na(col_name))) == ""


def standardize_raw_rows(raw_tables: Mapping[Template, DataFrame]) -> DataFrame:
    """Union the rows of dated sheets into a common schema with the raw serial and date text and a ``cells`` map."""
    return union_with_source(
        {
            template.table: raw_df.select(
                "row_id",
                "site",
                "loaded_at",
                col(template.raw_name("serie")).alias("serial_text"),
                col(template.raw_name("fecha")).alias("date_text"),
                _cell_map(raw_df).alias("cells"),
                lacks_column(raw_df, template.raw_name("fecha"))
                .eqNullSafe(True)
                .alias("needs_no_date"),
            )
            for template, raw_df in raw_tables.items()
        }
    )


def find_rejects(standardized_rows: DataFrame) -> DataFrame:
    """Return the rows from :func:`standardize_raw_rows` that cleaning rejects, with the first matching ``reason``.

    ``no_serial`` and ``no_token`` apply only to sheets with serial lists; ``no_date`` and ``bad_date`` apply
    to all sheets. Most rows pass a cheap validity check and are filtered out before parsing.
    """
    needs_serial = col("source").isin([template.table for template in KIND_BY_TEMPLATE])
    reason = (
        when(needs_serial & isnull(null_na("serial_text")), "no_serial")
        .when(needs_serial & (size(serial_tokens("serial_text")) == 0), "no_token")
        .when(_is_missing("date_text"), "no_date")
        .when(isnull(parse_date("date_text")), "bad_date")
    )
    passes_precheck = surely_has_token(null_na("serial_text")) & is_surely_date(
        "date_text"
    )
    candidates = standardized_rows.filter(
        ~passes_precheck.eqNullSafe(True) & ~col("needs_no_date")
    ).drop("needs_no_date")
    return with_column_once(candidates, "reason", reason).filter("reason IS NOT NULL")


def find_key_collisions(ledger: DataFrame) -> DataFrame:
    """Find duplicate event keys within each site and flag those with conflicting rows.

    Rows are compared by a 128-bit hash to avoid shuffling the report text.
    """
    row_hash = unhex(
        md5(to_json(struct(col("fecha").cast("string"), "reporte", "documento")))
    )
    source_bitmasks = nested_literal(
        {source: 1 << index for index, source in enumerate(SOURCES)}, "map<string,int>"
    )
    key_stats = ledger.groupBy("site", "id_unico").agg(
        count("*").alias("copies"),
        bit_count(bit_or(source_bitmasks[col("source")])).cast("long").alias("sources"),
        count_distinct(row_hash).alias("variants"),
    )
    return key_stats.filter("copies > 1").withColumn("conflicting", col("variants") > 1)


def profile_columns(raw_tables: Mapping[Template, DataFrame]) -> DataFrame:
    """Compute exact counts of nulls, NA markers, padded values and distinct values for each data column.

    Cells are pre-aggregated by value, so the text functions run once per distinct value. Each column
    also gets a zero-weight placeholder row, which keeps the columns of an empty table in the result.
    """
    columns_by_table = {
        template.table: _cell_names(raw_df) for template, raw_df in raw_tables.items()
    }
    cells = union_with_source(
        {
            template.table: raw_df.unpivot(
                [], _cell_names(raw_df), "column_name", "cell"
            )
            for template, raw_df in raw_tables.items()
        }
    )
    placeholders = cells.sparkSession.tvf.explode(
        nested_literal(columns_by_table, "map<string, array<string>>")
    ).selectExpr("key AS source", "explode(value) AS column_name", "0 AS weight")
    value_counts = (
        union_by_name([cells.withColumn("weight", lit(1)), placeholders])
        .groupBy("source", "column_name", "cell")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("value", null_na("cell"))
    )

    def count_cells_if(condition: Column) -> Column:
        return F.sum(when(condition, col("weight")).otherwise(0))

    return value_counts.groupBy("source", "column_name").agg(
        F.sum("weight").alias("total_rows"),
        count_cells_if(isnull("cell")).alias("null_cells"),
        count_cells_if(is_na_text("cell")).alias("na_cells"),
        count_cells_if(strip_whitespace("value") != col("value")).alias("padded_cells"),
        count("value").alias("distinct_typed"),
        count_distinct(normalized("value")).alias("distinct_normalized"),
        F.max(length("value")).alias("max_length"),
    )


def profile_dates(standardized_rows: DataFrame) -> DataFrame:
    """Count dates that are missing, unparseable, ambiguous, month-first or after the load date, per table and site."""
    dates = standardized_rows.withColumns(
        {"is_missing": _is_missing("date_text"), "fecha": parse_date("date_text")}
    )
    is_parsed = isnotnull("fecha")
    can_swap_day_month = (day("fecha") <= 12) & (day("fecha") != month("fecha"))
    return dates.groupBy("source", "site").agg(
        count("*").alias("total_rows"),
        count_if("is_missing").alias("missing"),
        count_if(~is_parsed & ~col("is_missing")).alias("unparsed"),
        count("fecha").alias("parsed"),
        count_if((day("fecha") > 12) & date_starts_with("date_text", "month")).alias(
            "month_first"
        ),
        count_if(can_swap_day_month & date_starts_with("date_text", "day")).alias(
            "ambiguous"
        ),
        count_if(datediff("fecha", "loaded_at") > 0).alias("after_arrival"),
    )


def _with_inferred_dates(df: DataFrame) -> DataFrame:
    """Keep rows whose non-empty ``date_text`` matches no format, adding a ``guess`` and its parsed ``fecha``."""
    candidates = df.filter(~_is_missing("date_text") & ~is_surely_date("date_text"))
    unparsed_rows = with_column_once(
        candidates, "fecha", parse_date("date_text")
    ).filter("fecha IS NULL")
    normalized_rows = unparsed_rows.withColumn(
        "folded", folded("date_text")
    ).withColumn("guess", normalize_date_text("folded"))
    return normalized_rows.withColumn(
        "fecha", parse_normalized_date(col("guess.spelling"))
    )


def infer_unparsed_dates(standardized_rows: DataFrame) -> DataFrame:
    """Return non-empty date cells that match no format, with the inferred date and rule where available."""
    rule = when(isnotnull("fecha"), col("guess.rule")).alias("rule")
    return _with_inferred_dates(standardized_rows).select(
        "source", "row_id", "site", "date_text", "fecha", rule
    )


def recover_rejected_events(events: DataFrame) -> DataFrame:
    """Return events excluded from the ledger only for their ``date_text``, flagging those that inference recovers."""
    inferred_events = with_event_key(_with_inferred_dates(events)).withColumn(
        "rescued", isnotnull("fecha")
    )
    return inferred_events.select(
        "source",
        "site",
        "row_id",
        "index_row",
        "row_no",
        "date_text",
        "fecha",
        "rescued",
        "tipo",
        "reporte",
        "documento",
        "serie",
        "id_unico",
    )
