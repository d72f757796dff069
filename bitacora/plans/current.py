"""Current-state tables that deduplicate repeated loads to one event, device, plan entry or order per key.

Each ``build_*_updates`` function maps ingested rows to the target table's schema, and each
``merge_*`` function keeps the latest record per key. Merges are commutative, associative and idempotent, so
the same function handles a full table, a single batch, or an upsert of a batch into the stored rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, datediff, max_by, struct, when

from bitacora.operators import cleaning
from bitacora.operators.columns import union_with_source
from bitacora.operators.ordering import keep_last
from bitacora.plans.terms import DEVICE_KEY
from bitacora.sources.templates import HIGH_INDEX_PLAN, WORK_ORDERS, YEARLY_PLAN

EVENT_KEY = ["site", "id_unico"]
ORDER_KEY = ["site", "ot"]

PLAN_ENTRY_COLUMNS = [
    "source",
    "row_id",
    "nic",
    "categoria",
    "servicio",
    "frecuencia",
    "mantenimiento",
    "proveedor",
    "fp",
    "estado",
]


def _merge(
    updates: DataFrame, keys: list[str], order: list[Column | str], **aggregates: Column
) -> DataFrame:
    """Keep the greatest row by ``order`` for each key, computing ``aggregates`` over all rows of that key."""
    payload = struct(
        *(
            name
            for name in updates.columns
            if name not in keys and name not in aggregates
        )
    )
    merged = updates.groupBy(*keys).agg(
        max_by(payload, struct(*order)).alias("winner"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    return merged.select(*keys, "winner.*", *aggregates)


def build_event_updates(flat_events: DataFrame) -> DataFrame:
    """Map events to the schema of the stored ledger."""
    return flat_events.selectExpr(
        *EVENT_KEY,
        "source",
        "row_id",
        "fecha",
        "tipo",
        "reporte",
        "documento",
        "serie",
        "loaded_at AS first_loaded_at",
        "loaded_at AS last_loaded_at",
    )


def merge_events(updates: DataFrame) -> DataFrame:
    """Keep the most recently loaded version of each event, with its first and last load timestamps."""
    return _merge(
        updates,
        EVENT_KEY,
        ["last_loaded_at", "row_id", "source"],
        first_loaded_at=F.min("first_loaded_at"),
        last_loaded_at=F.max("last_loaded_at"),
    )


def build_inventory_updates(inventory: DataFrame) -> DataFrame:
    """Select the cleaned inventory rows that have a non-blank serial."""
    attribute_cols = [
        name
        for name in inventory.columns
        if name not in (*DEVICE_KEY, "loaded_at", "id_unico")
    ]
    return cleaning.drop_blank_keys(inventory, "serie").select(
        *DEVICE_KEY, *attribute_cols
    )


def merge_inventory(updates: DataFrame) -> DataFrame:
    """Keep each device's latest survey by survey date, ignoring load time. Undated surveys rank lowest."""
    return keep_last(updates, DEVICE_KEY, ["fecha", "row_id"])


def build_plan_updates(yearly: DataFrame, high_index: DataFrame) -> DataFrame:
    """Union both cleaned plans, dropping rows with a blank serial."""
    entries = union_with_source(
        {YEARLY_PLAN.table: yearly, HIGH_INDEX_PLAN.table: high_index}
    )
    is_yearly = col("source") == YEARLY_PLAN.table
    return cleaning.drop_blank_keys(entries, "serie").select(
        *DEVICE_KEY,
        *PLAN_ENTRY_COLUMNS,
        "loaded_at",
        is_yearly.alias("in_yearly"),
        (~is_yearly).alias("in_high_index"),
    )


def merge_plan(updates: DataFrame) -> DataFrame:
    """Keep each device's latest entry, preferring the yearly plan on ties, and flag every plan it has appeared in."""
    return _merge(
        updates,
        DEVICE_KEY,
        ["loaded_at", col("source") == YEARLY_PLAN.table, "row_id"],
        in_yearly=bool_or("in_yearly"),
        in_high_index=bool_or("in_high_index"),
    )


def select_plan_entries(merged: DataFrame) -> DataFrame:
    """Return the merged plan without the bookkeeping columns needed only for later merges."""
    return merged.selectExpr(
        *DEVICE_KEY, *PLAN_ENTRY_COLUMNS, "in_yearly AND in_high_index AS in_both_plans"
    )


def build_order_updates(raw: DataFrame) -> DataFrame:
    """Clean raw work orders, open or closed, dropping rows without an order number and parsing the dates."""
    cleaned = cleaning.normalize_text(
        cleaning.nullify_na_text(raw, WORK_ORDERS.names), ["ot", "servicio"]
    )
    cleaned = cleaning.parse_dates(
        cleaning.drop_blank_keys(cleaned, "ot"), ["fecha_ingreso", "fecha_cierre"]
    )
    return cleaned.selectExpr(
        *ORDER_KEY,
        "row_id",
        "loaded_at",
        "date(fecha_ingreso) AS opened",
        "date(fecha_cierre) AS closed",
        "servicio",
        "identificacion_equipo",
        "obs_clinica AS problema",
        "obs_eemm AS trabajo",
    )


def merge_orders(updates: DataFrame) -> DataFrame:
    """Keep the most recently loaded version of each order, even if it reopens the order."""
    return keep_last(updates, ORDER_KEY, ["loaded_at", "row_id"])


def build_order_states(merged: DataFrame) -> DataFrame:
    """Return the merged orders with ``repair_days``, which is null unless the order closed on or after opening."""
    repair_days = when(col("closed") >= col("opened"), datediff("closed", "opened"))
    return merged.select(
        *ORDER_KEY,
        "row_id",
        "opened",
        "closed",
        repair_days.alias("repair_days"),
        "servicio",
        "identificacion_equipo",
        "problema",
        "trabajo",
    )
