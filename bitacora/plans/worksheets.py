"""Cleaning transformations for the nine worksheets.

Every plan runs as a single stage with no shuffle or Python UDFs, on both batch and streaming DataFrames.
Input columns use the raw table's names (see :mod:`bitacora.sources.templates`). A DataFrame that combines
sheets with different schemas lists the columns missing from each row's sheet in the array column ``absent``.
With ``guess_dates``, a date that matches no accepted format is parsed leniently before being treated as missing.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, col, lit, when

from bitacora.operators import cleaning, columns
from bitacora.plans import terms
from bitacora.plans.terms import EVENT_COLUMNS, LINEAGE_COLUMNS
from bitacora.sources import templates
from bitacora.sources.templates import Template

CATEGORY_CODES = {"EC": terms.CRITICAL, "ER": terms.RELEVANT}
WORK_ORDER_NARRATIVE = {"Problema": "obs_clinica", "Trabajo realizado": "obs_eemm"}

# Event kind for each template whose serial cell may list multiple devices.
KIND_BY_TEMPLATE = {
    templates.DELIVERIES: terms.DELIVERY,
    templates.LOANS: terms.LOAN,
    templates.DISPATCHES: terms.DISPATCH,
    templates.WORK_ORDERS: terms.WORK_ORDER,
}

PLAN_COLUMNS = [
    "serie",
    "nic",
    "categoria",
    "servicio",
    "frecuencia",
    "mantenimiento",
    "proveedor",
    "fp",
    "estado",
    "id_unico",
]
INVENTORY_COLUMNS = [
    "serie",
    "equipo",
    "numero_inventario",
    "modelo",
    "marca",
    "anio_adquisicion",
    "gestion_ambiental",
    "fecha",
    "recinto_sector",
    "recinto",
    "responsable",
    "id_unico",
]
RISK_COLUMNS = [
    "criticidad",
    "documento",
    "reporte",
    "fecha",
    "serie",
    "estado",
    "observaciones",
    "id_unico",
]
OUTPUT_COLUMNS = {
    **dict.fromkeys(templates.PLANS, PLAN_COLUMNS),
    **dict.fromkeys(templates.EVENT_SHEETS, EVENT_COLUMNS),
    templates.INVENTORY: INVENTORY_COLUMNS,
    templates.RISKS: RISK_COLUMNS,
}


def lacks_column(raw: DataFrame, column_name: str) -> Column:
    """Return a boolean column that is true for rows whose source sheet lacks ``column_name``."""
    if "absent" in raw.columns:
        return array_contains("absent", column_name)
    return lit(column_name not in raw.columns)


def _select_with_lineage(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Select the lineage columns followed by ``column_names``, skipping any that don't exist."""
    return columns.select_present(df, [*LINEAGE_COLUMNS, *column_names])


def conform_to_template(
    raw: DataFrame, template: Template, wanted: Sequence[str]
) -> DataFrame:
    """Select the lineage columns and the ``wanted`` text columns under their cleaned names, with NA text as null.

    Raises:
        MissingColumnsError: if the table lacks a required column.
    """
    columns.require_columns(
        raw, [field.name for field in template.fields if field.required], template.table
    )
    fields = {
        field.name: field for field in template.fields if field.cleaned_name in wanted
    }
    defaults = {
        name: field.default
        for name, field in fields.items()
        if field.default is not None
    }
    df = columns.add_missing_columns(cleaning.nullify_na_text(raw, fields), defaults)
    if "absent" in raw.columns:
        df = df.withColumns(
            {
                name: when(lacks_column(raw, name), default).otherwise(col(name))
                for name, default in defaults.items()
            }
        )
    renames = {name: field.cleaned_name for name, field in fields.items()}
    return columns.rename_columns(_select_with_lineage(df, list(fields)), renames)


def optional_inputs(template: Template) -> dict[str, str]:
    """Map each optional cleaned column without a default to the raw column it depends on."""
    optional_fields = (
        field
        for field in template.fields
        if not field.required and field.default is None
    )
    return {field.cleaned_name: field.name for field in optional_fields}


def output_headers(template: Template) -> dict[str, str]:
    """Map each cleaned column to its CSV header: the sheet's wording in uppercase, except for the key column."""
    source_headers = {
        field.name: field.header for field in template.fields if not field.becomes
    }
    return {
        name: name if name == "id_unico" else source_headers.get(name, name).upper()
        for name in OUTPUT_COLUMNS[template]
    }


def _finalize_plan(df: DataFrame) -> DataFrame:
    text_columns = [name for name in PLAN_COLUMNS if name != "categoria"]
    return _select_with_lineage(
        cleaning.with_asset_key(cleaning.normalize_text(df, text_columns)), PLAN_COLUMNS
    )


def clean_yearly_plan(raw: DataFrame) -> DataFrame:
    """Normalize every row of the yearly plan, key it by serial and map its category code to a label."""
    df = conform_to_template(raw, templates.YEARLY_PLAN, PLAN_COLUMNS)
    return _finalize_plan(
        cleaning.map_codes(
            df, "categoria", CATEGORY_CODES, terms.UNDEFINED, "categoria"
        )
    )


def clean_high_index_plan(raw: DataFrame) -> DataFrame:
    """Conform every row of the high-index device plan to the yearly plan's schema."""
    df = conform_to_template(raw, templates.HIGH_INDEX_PLAN, PLAN_COLUMNS)
    return _finalize_plan(
        columns.add_constant_columns(df, {"categoria": terms.HIGH_INDEX})
    )


def clean_inventory(raw: DataFrame, guess_dates: bool = False) -> DataFrame:
    """Normalize the inventory's serials and parse its years and survey dates. Rows without a date are kept."""
    df = cleaning.normalize_text(
        conform_to_template(raw, templates.INVENTORY, INVENTORY_COLUMNS), ["serie"]
    )
    df = cleaning.parse_dates(
        cleaning.coerce_integers(df, ["anio_adquisicion"]), ["fecha"], guess_dates
    )
    return _select_with_lineage(cleaning.with_asset_key(df), INVENTORY_COLUMNS)


def _to_event_schema(raw: DataFrame, template: Template) -> DataFrame:
    """Conform a sheet with serial lists to the event schema, leaving the date and serial list as raw text."""
    df = conform_to_template(
        raw, template, [*EVENT_COLUMNS, *WORK_ORDER_NARRATIVE.values()]
    )
    if template == templates.WORK_ORDERS:
        df = cleaning.concat_labelled_columns(df, WORK_ORDER_NARRATIVE, "reporte")
    return columns.add_constant_columns(df, {"tipo": KIND_BY_TEMPLATE[template]})


def clean_listings(
    raw_tables: Mapping[Template, DataFrame],
    distinct_serials: bool = False,
    guess_dates: bool = False,
) -> DataFrame:
    """Return one keyed event per dated row and serial token of deliveries, loans, dispatches or work orders.

    Work orders use their closing date, so open orders produce no event. Dates are parsed once per row, before
    the serial lists are exploded. Duplicate serials within a cell are kept unless ``distinct_serials`` is set.
    """
    df = columns.union_by_name(
        _to_event_schema(raw, template) for template, raw in raw_tables.items()
    )
    dated_rows = cleaning.filter_valid_dates(
        cleaning.drop_null_keys(df, ["serie", "fecha"]), "fecha", guess=guess_dates
    )
    explode_fn = (
        cleaning.explode_distinct_serials
        if distinct_serials
        else cleaning.explode_serials
    )
    return _select_with_lineage(
        cleaning.with_event_key(explode_fn(dated_rows, "serie", "serie")), EVENT_COLUMNS
    )


def clean_service_history(raw: DataFrame, guess_dates: bool = False) -> DataFrame:
    """Return one keyed event per dated row of the tabular service history. Serials are not split."""
    df = cleaning.filter_valid_dates(
        conform_to_template(raw, templates.SERVICE_HISTORY, EVENT_COLUMNS),
        "fecha",
        guess=guess_dates,
    )
    return _select_with_lineage(
        cleaning.with_event_key(cleaning.normalize_text(df, ["serie"])), EVENT_COLUMNS
    )


def clean_risks(raw: DataFrame, guess_dates: bool = False) -> DataFrame:
    """Return dated risk entries keyed by serial and day. Sheets without a date column keep all rows, with no key."""
    df = conform_to_template(raw, templates.RISKS, RISK_COLUMNS)
    df = cleaning.filter_valid_dates(
        df, "fecha", unless=lacks_column(raw, "fecha"), guess=guess_dates
    )
    return _select_with_lineage(
        cleaning.with_asset_key(cleaning.normalize_text(df, ["serie"]), "fecha"),
        RISK_COLUMNS,
    )


_UNDATED_CLEANERS = {
    templates.YEARLY_PLAN: clean_yearly_plan,
    templates.HIGH_INDEX_PLAN: clean_high_index_plan,
}
_DATED_SHEET_CLEANERS = {
    templates.INVENTORY: clean_inventory,
    templates.SERVICE_HISTORY: clean_service_history,
    templates.RISKS: clean_risks,
}


def clean_worksheet(
    raw: DataFrame, template: Template, guess_dates: bool = False
) -> DataFrame:
    """Clean any one of the nine worksheets."""
    if template in KIND_BY_TEMPLATE:
        return clean_listings({template: raw}, guess_dates=guess_dates)
    return (
        _DATED_SHEET_CLEANERS[template](raw, guess_dates)
        if template in _DATED_SHEET_CLEANERS
        else _UNDATED_CLEANERS[template](raw)
    )


def clean_events(
    raw_tables: Mapping[Template, DataFrame], guess_dates: bool = False
) -> DataFrame:
    """Clean and union any of the five event sheets, tagging each event with its table name as ``source``."""
    tagged_tables = {
        template: columns.add_constant_columns(raw, {"source": template.table})
        for template, raw in raw_tables.items()
    }
    listings = {
        template: raw
        for template, raw in tagged_tables.items()
        if template in KIND_BY_TEMPLATE
    }
    other_events = [
        clean_worksheet(raw, template, guess_dates)
        for template, raw in tagged_tables.items()
        if template not in listings
    ]
    return columns.union_by_name(
        [clean_listings(listings, guess_dates=guess_dates), *other_events]
        if listings
        else other_events
    )


def clean_events_with_raw_dates(raw_tables: Mapping[Template, DataFrame]) -> DataFrame:
    """Clean events like :func:`clean_events`, but skip date filtering and keys, and keep raw dates as ``date_text``."""

    def to_events(raw: DataFrame, template: Template) -> DataFrame:
        if template in KIND_BY_TEMPLATE:
            return cleaning.explode_serials(
                _to_event_schema(raw, template), "serie", "serie"
            )
        return cleaning.normalize_text(
            conform_to_template(raw, template, EVENT_COLUMNS), ["serie"]
        )

    events_by_source = {
        template.table: to_events(raw, template) for template, raw in raw_tables.items()
    }
    return _select_with_lineage(
        columns.union_with_source(events_by_source), EVENT_COLUMNS
    ).withColumnRenamed("fecha", "date_text")
