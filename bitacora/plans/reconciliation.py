"""Reconciliation of devices and their maintenance histories across registers."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    least,
    lit,
    nullif,
    regexp_extract,
    to_date,
    when,
)

from bitacora.functions.keys import is_valid_nic
from bitacora.functions.text import normalized, null_to_empty
from bitacora.operators.cleaning import (
    drop_blank_keys,
    explode_distinct_serials,
    standardize_keys,
)
from bitacora.operators.columns import select_present, union_by_name, union_with_source
from bitacora.operators.matching import join_one_edit_apart
from bitacora.operators.salting import salted_lookup_join, hint_sort_merge
from bitacora.plans.current import ORDER_KEY
from bitacora.plans.terms import DEVICE_KEY
from bitacora.storage import materialize


def known_devices(inventory: DataFrame) -> DataFrame:
    """Return the distinct device keys in the cleaned inventory."""
    return drop_blank_keys(inventory, "serie").select(*DEVICE_KEY).distinct()


def find_orphans(flat_events: DataFrame, devices: DataFrame) -> DataFrame:
    """Find serials that have events but no matching device at their site."""
    event_stats = (
        drop_blank_keys(flat_events, "serie")
        .groupBy(*DEVICE_KEY)
        .agg(
            count("*").alias("events"),
            count_distinct("source").alias("sources"),
            F.min("fecha").alias("first_seen"),
            F.max("fecha").alias("last_seen"),
        )
    )
    return event_stats.join(hint_sort_merge(devices), DEVICE_KEY, "left_anti")


def with_other_sites(orphans: DataFrame, devices: DataFrame) -> DataFrame:
    """Add the number of other sites that list each serial, which may indicate a loan from another hospital."""
    site_counts = devices.groupBy("serie").agg(count("*").alias("other_sites"))
    return (
        orphans.join(site_counts, "serie", "left")
        .select(*orphans.columns, "other_sites")
        .fillna(0)
    )


def suggest_serials(orphans: DataFrame, devices: DataFrame) -> DataFrame:
    """Match each orphan serial to known serials at the same site with edit distance 1, and count the candidates."""
    known_serials = devices.withColumnRenamed("serie", "suggestion")
    matches = join_one_edit_apart(
        orphans.select(*DEVICE_KEY, "events"),
        known_serials,
        ["site"],
        "serie",
        "suggestion",
    )
    # The window partition size is bounded by the serial length times the alphabet size.
    candidate_count = count("*").over(Window.partitionBy(*DEVICE_KEY))
    return matches.select(
        *DEVICE_KEY, "suggestion", candidate_count.alias("candidates"), "events"
    )


def reconcile_histories(
    workbook_history: DataFrame, flat_history: DataFrame
) -> DataFrame:
    """Compare visits and their types per device and day, for devices present in both histories."""
    histories = {
        "workbook": workbook_history.withColumnRenamed("workbook", "site"),
        "flat": flat_history,
    }
    visits = union_with_source(
        {
            name: history.select(*DEVICE_KEY, "fecha", "tipo")
            for name, history in histories.items()
        }
    )
    type_counts = (
        drop_blank_keys(visits, "serie")
        .groupBy(
            *DEVICE_KEY,
            to_date("fecha").alias("event_day"),
            null_to_empty(normalized("tipo")),
        )
        .agg(
            *(
                count_if(col("source") == name).alias(f"{name}_rows")
                for name in histories
            )
        )
    )
    daily_counts = type_counts.groupBy(*DEVICE_KEY, "event_day").agg(
        F.sum("workbook_rows").alias("workbook_rows"),
        F.sum("flat_rows").alias("flat_rows"),
        bool_and(least("workbook_rows", "flat_rows") > 0).alias("same_kinds"),
    )
    # Aggregation leaves one row per device and day, so the date range bounds the window partition size.
    device_window = Window.partitionBy(*DEVICE_KEY)
    in_both = (
        least(
            F.max("workbook_rows").over(device_window),
            F.max("flat_rows").over(device_window),
        )
        > 0
    )
    status = (
        when(col("flat_rows") == 0, "workbook_only")
        .when(col("workbook_rows") == 0, "flat_only")
        .when(col("same_kinds"), "agree")
        .otherwise("type_differs")
    )
    return (
        daily_counts.withColumn("in_both", in_both)
        .filter("in_both")
        .select(
            *DEVICE_KEY,
            "event_day",
            "workbook_rows",
            "flat_rows",
            status.alias("status"),
        )
    )


def audit_orders(orders: DataFrame, visits: DataFrame) -> DataFrame:
    """Reconcile work orders against visits for each device that has visits.

    Covers orders that the visits reference as ``OT <number>`` and closed orders that list the device.
    ``status`` is the first match among ``not_cited``, ``no_order``, ``other_device``, ``still_open``,
    ``date_differs`` (no referencing visit falls on the closing date) and ``agree``.
    ``visit_day`` is the date of the earliest referencing visit.
    """
    order_number = nullif(
        regexp_extract(normalized("documento"), r"\AOT ([0-9]+)\z", 1), lit("")
    )
    order_refs = drop_blank_keys(visits, "serie").withColumn("ot", order_number)
    order_refs = materialize(
        order_refs.selectExpr(
            *DEVICE_KEY, "ot", "if(ot IS NULL, NULL, date(fecha)) AS day"
        ).distinct()
    )
    orders = materialize(orders.select(*ORDER_KEY, "closed", "identificacion_equipo"))

    order_lookup = orders.selectExpr(*ORDER_KEY, "closed", "true AS known")
    enriched_refs = salted_lookup_join(
        order_refs.dropna(subset="ot"), order_lookup, ORDER_KEY, ["serie"]
    )
    order_devices = explode_distinct_serials(
        orders, "identificacion_equipo", "serie"
    ).selectExpr(*DEVICE_KEY, "ot", "closed")
    matched_orders = salted_lookup_join(
        order_devices,
        order_refs.selectExpr(*DEVICE_KEY, "true AS named").distinct(),
        DEVICE_KEY,
        ["ot"],
    ).filter("named")
    status = (
        when(count("day") == 0, "not_cited")
        .when(count("known") == 0, "no_order")
        .when(count("named") == 0, "other_device")
        .when(count("closed") == 0, "still_open")
        .when(bool_or(col("day") == col("closed")), "agree")
        .otherwise("date_differs")
    )
    return (
        union_by_name([enriched_refs, matched_orders])
        .groupBy(*DEVICE_KEY, "ot")
        .agg(
            F.min("day").alias("visit_day"),
            F.max("closed").alias("closed"),
            status.alias("status"),
        )
        .dropna(how="all", subset=["visit_day", "closed"])
    )


def compare_registers(registers: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per device with an ``in_<name>`` flag for each register and its count of distinct valid NICs."""
    entries = union_with_source(
        {
            name: select_present(register, [*DEVICE_KEY, "nic"])
            for name, register in registers.items()
        }
    )
    standardized_entries = standardize_keys(
        drop_blank_keys(entries, "serie"), "nic", "nic"
    )
    validated_entries = standardized_entries.withColumn(
        "nic", when(is_valid_nic("nic"), col("nic"))
    )
    return validated_entries.groupBy(*DEVICE_KEY).agg(
        *(bool_or(col("source") == name).alias(f"in_{name}") for name in registers),
        count_distinct("nic").alias("nic_count"),
        when(count_distinct("nic") == 1, F.max("nic")).alias("nic_key"),
    )
