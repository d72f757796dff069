"""Batch processing of worksheets from many sites, handling each site's schema drift from the template.

Each sheet's header is resolved into column positions by an expression, so thousands of sheets with
different layouts share one query plan per template rather than one per file.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    bool_and,
    coalesce,
    col,
    concat_ws,
    count,
    first,
    get,
    inline,
    isnotnull,
    lit,
    regexp_extract,
    transform,
    try_element_at,
    upper,
    when,
    zeroifnull,
)

from bitacora.functions.base import nested_literal
from bitacora.functions.cells import cell_at, normalize_cells, position_of
from bitacora.functions.csv_text import csv_field
from bitacora.functions.text import normalized
from bitacora.operators.columns import union_by_name
from bitacora.operators.grids import collect_block_ids
from bitacora.operators.salting import spread, spread_by_kind
from bitacora.plans import worksheets
from bitacora.plans.terms import EVENT_COLUMNS
from bitacora.sources.templates import EVENT_SHEETS, TEMPLATES, Template
from bitacora.sources.text_files import explode_records, write_csv_files
from bitacora.sources.uploads import extract_site
from bitacora.storage import materialize

SHEET_KEY = ["site", "source"]


def template_fields(source: Column) -> Column:
    """Look up the template fields of a raw table as an array of structs."""
    fields_by_table = {
        template.table: [
            {
                "name": field.name,
                "header": field.header,
                "required": field.required,
                "any_case": field.any_case,
            }
            for field in template.fields
        ]
        for template in TEMPLATES
    }
    schema = "map<string, array<struct<name: string, header: string, required: boolean, any_case: boolean>>>"
    return try_element_at(nested_literal(fields_by_table, schema), source)


def source_of_sheet(sheet: Column) -> Column:
    """Look up the raw table for a sheet name, returning null if there is no exact match."""
    table_by_sheet = {template.sheet: template.table for template in TEMPLATES}
    return try_element_at(nested_literal(table_by_sheet, "map<string,string>"), sheet)


def expected_sheets(sites: DataFrame) -> DataFrame:
    """Return ``(site, sheet, source)`` for the nine worksheets expected from each site."""
    sheets = [
        {"sheet": template.sheet, "source": template.table} for template in TEMPLATES
    ]
    exploded_sheets = inline(
        nested_literal(sheets, "array<struct<sheet: string, source: string>>")
    )
    return sites.select("site").distinct().select("site", exploded_sheets)


def uploading_sites(uploads: DataFrame) -> DataFrame:
    """Extract the ``site`` of every upload whose path includes a directory."""
    return uploads.filter(col("file_path").contains("/")).select(
        extract_site("file_path").alias("site")
    )


def select_sheet_files(uploads: DataFrame) -> DataFrame:
    """Select uploads matching ``<site>/<raw table>.csv`` and replace the path with ``site`` and ``source``."""
    pattern = rf"\A[^/]*/({'|'.join(template.table for template in TEMPLATES)})\.csv\z"
    key_columns = {
        "site": extract_site("file_path"),
        "source": regexp_extract("file_path", pattern, 1),
    }
    return (
        uploads.filter(col("file_path").rlike(pattern))
        .withColumns(key_columns)
        .drop("file_path")
    )


def check_headers(online_rows: DataFrame) -> DataFrame:
    """Classify each worksheet's expected headers as ``exact``, ``respelled`` or ``absent``.

    A ``respelled`` header differs only in case or padding, but still blocks cleaning when the column
    is required. ``copies`` counts the header cells that match after normalization.
    """
    expected_fields = inline(template_fields(source_of_sheet(col("sheet"))))
    headers = (
        online_rows.filter("row_no = 1")
        .withColumn("loose_cells", normalize_cells("cells"))
        .select("site", "sheet", "cells", "loose_cells", expected_fields)
    )
    exact_pos = position_of("cells", col("header"))
    normalized_pos = position_of("loose_cells", normalized("header"))
    match_count = array_size(
        F.filter("loose_cells", lambda cell: cell == normalized("header"))
    )
    return headers.select(
        "site",
        "sheet",
        "header",
        "required",
        when(exact_pos > 0, "exact")
        .when(normalized_pos > 0, "respelled")
        .otherwise("absent")
        .alias("status"),
        when(exact_pos > 0, exact_pos)
        .when(normalized_pos > 0, normalized_pos)
        .alias("col_no"),
        coalesce(match_count, lit(0)).alias("copies"),
        (col("required") & (exact_pos == 0)).alias("blocking"),
    )


def _locate_columns(csv_files: DataFrame) -> DataFrame:
    def find_position(field: Column) -> Column:
        case_insensitive_pos = position_of(
            transform("header", upper), upper(field["header"])
        )
        return when(field["any_case"], case_insensitive_pos).otherwise(
            position_of("header", field["header"])
        )

    fields = template_fields(col("source"))
    missing_fields = F.filter(fields, lambda _, index: get("positions", index) == 0)
    with_positions = csv_files.withColumn("positions", transform(fields, find_position))
    return with_positions.withColumns(
        {
            "absent": missing_fields["name"],
            "complete": ~array_contains(missing_fields["required"], True),
        }
    )


def read_records(
    csv_files: DataFrame, keys: Sequence[str] = tuple(SHEET_KEY)
) -> DataFrame:
    """Explode opened CSV files, with their keys and ``source``, into records with column metadata.

    ``positions`` follows the template's field order, ``absent`` lists the columns missing from the file, and
    ``complete`` is true if none of those is required. These are computed once per file, before the explode.
    If ``source`` is a key, each task gets few sources, so a write partitioned by it produces few files.
    """
    repartition_by_source = partial(
        spread_by_kind, kind="source", kinds=[template.table for template in TEMPLATES]
    )
    return explode_records(
        _locate_columns(csv_files),
        keys,
        repartition_by_source if "source" in keys else spread,
    )


def raw_table(records: DataFrame, template: Template) -> DataFrame:
    """Map one template's records to its raw table columns. Columns missing from a sheet are null."""
    columns = {
        name: cell_at("cells", get("positions", index))
        for index, name in enumerate(template.names)
    }
    template_records = records.filter(
        (col("source") == template.table) & isnotnull("row_no")
    )
    return template_records.withColumns(columns).drop("cells", "positions")


def clean_events(records: DataFrame, guess_dates: bool = False) -> DataFrame:
    """Return cleaned events from the five event sheets, skipping sheets with missing required columns."""
    complete_records = records.filter("complete")
    return worksheets.clean_events(
        {template: raw_table(complete_records, template) for template in EVENT_SHEETS},
        guess_dates,
    )


def _status_aggregates(record_count: Column) -> list[Column]:
    """Build the per-file aggregates ``status`` (``unreadable``, ``empty``, ``failed`` or ``ok``) and ``rows_in``."""
    status = (
        when(~bool_and("readable"), "unreadable")
        .when(record_count == 0, "empty")
        .when(~bool_and("complete"), "failed")
        .otherwise("ok")
    )
    return [status.alias("status"), record_count.alias("rows_in")]


def assess_files(csv_files: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``status`` and ``rows_in`` per opened file without parsing or shuffling its records."""
    return (
        _locate_columns(csv_files)
        .groupBy(*keys)
        .agg(*_status_aggregates(zeroifnull(F.sum(array_size("lines")))))
    )


def assess_sheets(
    records: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate records into each file's ``status``, ``rows_in`` and layout, keeping ``passthrough_cols``."""
    layout_aggs = [first("absent").alias("absent"), collect_block_ids()]
    return records.groupBy(*SHEET_KEY, *passthrough_cols).agg(
        *_status_aggregates(count("row_no")), *layout_aggs
    )


def _filter_available_values(values: Column | str) -> Column:
    """Filter an array with one value per output column, dropping those whose input column the row's sheet lacks."""
    inputs_by_table = {
        template.table: [
            worksheets.optional_inputs(template).get(name, "") for name in names
        ]
        for template, names in worksheets.OUTPUT_COLUMNS.items()
    }
    input_names = try_element_at(
        nested_literal(inputs_by_table, "map<string, array<string>>"), col("source")
    )
    return F.filter(
        values, lambda _, index: ~array_contains("absent", get(input_names, index))
    )


def output_headers(sheets: DataFrame) -> DataFrame:
    """Return the output ``header`` of each valid sheet, omitting its missing optional columns."""
    headers_by_table = {
        template.table: list(worksheets.output_headers(template).values())
        for template in TEMPLATES
    }
    header = try_element_at(
        nested_literal(headers_by_table, "map<string, array<string>>"), col("source")
    )
    return sheets.filter("status = 'ok'").select(
        *SHEET_KEY, "blocks", _filter_available_values(header).alias("header")
    )


def _to_csv_lines(
    cleaned_rows: DataFrame, templates: Sequence[Template], names: Sequence[str]
) -> DataFrame:
    """Serialize the named columns of each cleaned row to a CSV ``line``, omitting those unavailable in its sheet.

    Fields are concatenated column by column to stay within codegen, which higher-order array functions would not.
    """
    optional_inputs_by_table = {
        template.table: worksheets.optional_inputs(template) for template in templates
    }

    def format_field(name: str) -> Column:
        is_available = lit(True)
        for table, inputs in optional_inputs_by_table.items():
            if name in inputs:
                is_available &= (col("source") != table) | ~array_contains(
                    "absent", inputs[name]
                )
        return when(is_available, csv_field(col(name)))

    string_rows = cleaned_rows.selectExpr(
        *SHEET_KEY, "row_no", "absent", *(f"string({name}) AS {name}" for name in names)
    )
    return string_rows.select(
        *SHEET_KEY, "row_no", concat_ws(",", *map(format_field, names)).alias("line")
    )


def build_output_lines(
    records: DataFrame, events: DataFrame, guess_dates: bool = False
) -> DataFrame:
    """Serialize every cleaned event and non-event row to a CSV ``line`` matching :func:`output_headers`."""
    complete_records = records.filter("complete")
    non_event_lines = (
        _to_csv_lines(
            worksheets.clean_worksheet(
                raw_table(complete_records, template), template, guess_dates
            ),
            [template],
            names,
        )
        for template, names in worksheets.OUTPUT_COLUMNS.items()
        if template not in EVENT_SHEETS
    )
    return union_by_name(
        [_to_csv_lines(events, EVENT_SHEETS, EVENT_COLUMNS), *non_event_lines]
    )


class CleaningResult(NamedTuple):
    """Events from valid sheets, the :func:`assess_sheets` result for all sheets, and one row per record written."""

    events: DataFrame
    sheets: DataFrame
    lines: DataFrame


def write_cleaned(
    records: DataFrame, path: str, guess_dates: bool = False
) -> CleaningResult:
    """Overwrite the CSV output of each valid sheet. Other sheets keep their existing output.

    Records are first materialized, partitioned by source, so each of the nine plans reads only its own partition.
    Sheet assessments are also materialized so that downstream steps do not rescan all records.
    """
    records = materialize(records, partition_by=["source"])
    sheets = materialize(assess_sheets(records))
    events = clean_events(records, guess_dates)
    lines = materialize(build_output_lines(records, events, guess_dates))
    write_csv_files(output_headers(sheets), lines, path, SHEET_KEY)
    return CleaningResult(events, sheets, lines)


def account(sites: DataFrame, sheets: DataFrame, output_rows: DataFrame) -> DataFrame:
    """Report sheet ``status`` (including ``missing``) and input and output row counts per site and raw table."""
    output_counts = output_rows.groupBy(*SHEET_KEY).agg(count("*").alias("rows_out"))
    return (
        expected_sheets(sites)
        .join(sheets, SHEET_KEY, "left")
        .join(output_counts, SHEET_KEY, "left")
        .select(*SHEET_KEY, "status", "rows_in", "rows_out")
        .fillna({"status": "missing", "rows_in": 0, "rows_out": 0})
    )
