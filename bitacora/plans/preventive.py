"""Reconcile preventive maintenance plans with recorded visit histories."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_position,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    isnull,
    lit,
    make_date,
    nullifzero,
    posexplode_outer,
    sequence,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from bitacora.functions.base import nested_literal
from bitacora.functions.text import normalized
from bitacora.plans.days import build_device_calendar, with_day
from bitacora.plans.terms import DEVICE_KEY, LAST_DAY, PREVENTIVE, REPORT_YEAR

# Months between preventive visits, keyed by the plan's frequency label.
INTERVAL_MONTHS = {
    "MENSUAL": 1,
    "TRIMESTRAL": 3,
    "CUATRIMESTRAL": 4,
    "SEMESTRAL": 6,
    "ANUAL": 12,
}
# Month names as they appear in a plan.
MONTHS = (
    "ENERO",
    "FEBRERO",
    "MARZO",
    "ABRIL",
    "MAYO",
    "JUNIO",
    "JULIO",
    "AGOSTO",
    "SEPTIEMBRE",
    "OCTUBRE",
    "NOVIEMBRE",
    "DICIEMBRE",
)
# Status values for a plan entry reported as done and for a retired device.
DONE = "REALIZADO"
RETIRED = "DE BAJA"


def _interval_months() -> Column:
    return try_element_at(
        nested_literal(INTERVAL_MONTHS, "map<string,int>"), col("frecuencia")
    ).alias("interval_months")


def filter_preventive_visits(histories: DataFrame) -> DataFrame:
    """Return the history rows for preventive work, ignoring case and surrounding whitespace in ``tipo``."""
    return histories.filter(normalized("tipo") == PREVENTIVE)


def measure_compliance(
    plan: DataFrame, visits: DataFrame, year: int = REPORT_YEAR
) -> DataFrame:
    """Count devices planned, reported done, and with a preventive visit in the year, per site, unit and category."""
    visited = (
        visits.filter(F.year("fecha") == year)
        .selectExpr(*DEVICE_KEY, "true AS visited")
        .distinct()
    )
    is_done = col("estado") == DONE
    return (
        plan.fillna({"servicio": ""})
        .join(visited, DEVICE_KEY, "left")
        .groupBy("site", "servicio", "categoria")
        .agg(
            count("*").alias("planned"),
            count_if(is_done).alias("reported_done"),
            count("visited").alias("evidenced"),
            count_if(is_done & isnull("visited")).alias("done_without_evidence"),
            (count("visited") / count("*")).alias("compliance"),
        )
    )


def find_overdue(
    plan: DataFrame, visits: DataFrame, as_of: date = LAST_DAY
) -> DataFrame:
    """Return the last preventive visit, next due date and days overdue for each planned device."""
    last_visits = (
        with_day(visits)
        .filter(col("day") <= as_of)
        .groupBy(*DEVICE_KEY)
        .agg(F.max("day").alias("last_preventive"))
    )
    days_late = datediff(lit(as_of), "due_on")
    status = (
        when(isnull("interval_months"), "unknown_frequency")
        .when(isnull("last_preventive"), "never_done")
        .when(days_late > 0, "overdue")
        .otherwise("on_time")
    )
    return (
        plan.select(*DEVICE_KEY, _interval_months())
        .join(last_visits, DEVICE_KEY, "left")
        .withColumn("due_on", add_months("last_preventive", "interval_months"))
        .withColumns(
            {
                "status": status,
                "days_overdue": when(days_late <= 0, 0).otherwise(days_late),
            }
        )
    )


def rate_providers(
    plan: DataFrame, visits: DataFrame, repairs: DataFrame, within_days: int = 30
) -> DataFrame:
    """Compute the fraction of visits soon followed by a repair, per maintenance arrangement and provider.

    A repair is attributed to the device's latest visit on an earlier day, if they are at most ``within_days`` apart.
    """
    preceding_window = (
        Window.partitionBy(*DEVICE_KEY)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_visit = F.max(when(col("visited"), col("day"))).over(preceding_window)
    attributed_visit = when(
        col("repaired") & (datediff("day", last_visit) <= within_days), last_visit
    )
    device_stats = (
        build_device_calendar({"visited": visits, "repaired": repairs})
        .withColumn("charged_visit", attributed_visit)
        .groupBy(*DEVICE_KEY)
        .agg(
            count_if("visited").alias("visits"),
            count_distinct("charged_visit").alias("failed"),
        )
    )
    return (
        plan.join(device_stats, DEVICE_KEY, "left")
        .fillna({"mantenimiento": "", "proveedor": "", "visits": 0, "failed": 0})
        .groupBy("mantenimiento", "proveedor")
        .agg(
            count("*").alias("devices"),
            F.sum("visits").alias("visits"),
            F.sum("failed").alias("visits_with_failure"),
            try_divide(F.sum("failed"), F.sum("visits")).alias("failure_rate"),
        )
    )


def build_maintenance_schedule(plan: DataFrame, year: int) -> DataFrame:
    """Return a row per active device and month of the year that is a whole number of intervals from its planned month.

    Monthly visits do not require a planned month. A device with status ``unknown_frequency`` or ``unknown_month`` gets
    a single row with ``visit_no`` 0, so that it still appears in the output.
    """
    interval = col("interval_months")
    planned_month = when(interval == 1, 1).otherwise(
        nullifzero(array_position(nested_literal(MONTHS), col("fp")))
    )
    months = sequence(
        ((planned_month - 1) % interval + 1).cast("int"), lit(12), interval
    )
    status = when(isnull(interval), "unknown_frequency").when(
        isnull("month"), "unknown_month"
    )
    active_devices = plan.filter(~col("estado").eqNullSafe(RETIRED)).select(
        "*", _interval_months()
    )
    return active_devices.select(
        "*", posexplode_outer(months).alias("earlier_visits", "month")
    ).select(
        *DEVICE_KEY,
        zeroifnull(col("earlier_visits") + 1).alias("visit_no"),
        make_date(lit(year), "month", lit(1)).alias("visit_month"),
        status.otherwise("scheduled").alias("status"),
        "interval_months",
        "categoria",
        "servicio",
        "mantenimiento",
        "proveedor",
    )
