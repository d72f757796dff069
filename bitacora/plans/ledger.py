"""Build the ledger of all device events and the views derived from it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    grouping_id,
    isnull,
    lag,
    lit,
    month,
    struct,
    timestamp_diff,
    when,
    year,
)

from bitacora.functions.text import (
    has_words,
    is_non_empty,
    may_have_words,
    normalized,
    null_to_empty,
)
from bitacora.operators.cleaning import drop_blank_keys, with_column_once
from bitacora.operators.columns import union_by_name
from bitacora.operators.ordering import with_sequence_columns
from bitacora.plans import terms
from bitacora.plans.terms import DEVICE_KEY
from bitacora.sources.templates import EVENT_SHEETS

LEDGER_COLUMNS = [
    "source",
    "site",
    "fecha",
    "tipo",
    "reporte",
    "documento",
    "nic",
    "serie",
    "id_unico",
]
WORKBOOK_SOURCE = "sheet_rows"
SOURCES = [*(template.table for template in EVENT_SHEETS), WORKBOOK_SOURCE]

ACTIVITY_COUNTS = {
    "deliveries": terms.DELIVERY,
    "loans": terms.LOAN,
    "dispatches": terms.DISPATCH,
    "work_orders": terms.WORK_ORDER,
    "preventive": terms.PREVENTIVE,
    "corrective": terms.CORRECTIVE,
}


def union_with_visits(flat_events: DataFrame, visits: DataFrame) -> DataFrame:
    """Union worksheet events with workbook visits, keeping all columns. A workbook is named after its site."""
    visit_events = visits.withColumnRenamed("workbook", "site").withColumn(
        "source", lit(WORKBOOK_SOURCE)
    )
    return union_by_name([flat_events, visit_events])


def build_ledger(flat_events: DataFrame, history: DataFrame) -> DataFrame:
    """Combine worksheet events and workbook history into one table."""
    return union_with_visits(flat_events, history).select(*LEDGER_COLUMNS)


def build_timeline(ledger: DataFrame) -> DataFrame:
    """Return each device's deduplicated events in order, with the previous event's type and the days since it."""
    events = (
        drop_blank_keys(ledger, "serie")
        .groupBy(*DEVICE_KEY, "fecha", null_to_empty("tipo").alias("tipo"), "id_unico")
        .agg(count("*").alias("copies"))
    )
    return with_sequence_columns(
        events, DEVICE_KEY, ["fecha", "id_unico", "tipo"], previous=["tipo", "fecha"]
    ).select(
        *DEVICE_KEY,
        col("position").alias("event_no"),
        "fecha",
        "tipo",
        "id_unico",
        "copies",
        "previous_tipo",
        datediff("fecha", "previous_fecha").alias("days_since_previous"),
    )


def search_narratives(ledger: DataFrame, search_words: Sequence[str]) -> DataFrame:
    """Return the devices with a narrative that contains all the search words, ignoring case and accents."""
    query = " ".join(search_words)
    candidates = drop_blank_keys(ledger, "serie").filter(
        may_have_words("reporte", query)
    )
    matches = with_column_once(
        candidates, "is_hit", has_words("reporte", query)
    ).filter("is_hit")
    reverse_timestamp = timestamp_diff(
        "MICROSECOND", "fecha", expr("TIMESTAMP_NTZ '9999-12-31'")
    )
    return matches.groupBy(*DEVICE_KEY).agg(
        count_distinct("id_unico").alias("hits"),
        F.max("fecha").alias("last_hit"),
        F.min(struct(reverse_timestamp, "reporte"))["reporte"].alias("reporte"),
    )


def roll_up_activity(ledger: DataFrame) -> DataFrame:
    """Count events by type and distinct devices per site and month, with year, site and grand totals.

    Distinct counts are not additive over time, but counts of first occurrences are. Events are therefore
    pre-aggregated to one row per device and month, so the calendar bounds the rows per device. Only a
    device's first row in a year, or overall, counts toward that level's device total.
    """
    events = ledger.select(
        *DEVICE_KEY,
        year("fecha").alias("event_year"),
        month("fecha").alias("event_month"),
        normalized("tipo").alias("tipo"),
    )
    device_months = events.groupBy(*DEVICE_KEY, "event_year", "event_month").agg(
        count("*").alias("events"),
        *(
            count_if(col("tipo") == event_type).alias(name)
            for name, event_type in ACTIVITY_COUNTS.items()
        ),
    )
    previous_year = lag("event_year").over(
        Window.partitionBy(*DEVICE_KEY).orderBy("event_year", "event_month")
    )
    has_serial = is_non_empty("serie")
    level = grouping_id()
    grain = (
        when(level == 0, "month")
        .when(level == 1, "year")
        .when(level == 3, "site")
        .otherwise("all")
    )
    device_count = (
        when(level == 0, count_if(has_serial))
        .when(
            level == 1,
            count_if(has_serial & expr("year_before IS DISTINCT FROM event_year")),
        )
        .otherwise(count_if(has_serial & isnull("year_before")))
    )
    totals = (
        device_months.withColumn("year_before", previous_year)
        .rollup("site", "event_year", "event_month")
        .agg(
            grain.alias("grain"),
            *(F.sum(name).alias(name) for name in ["events", *ACTIVITY_COUNTS]),
            device_count.alias("devices"),
        )
    )
    other_count = col("events") - sum(map(col, ACTIVITY_COUNTS))
    return totals.select(
        "grain",
        "site",
        "event_year",
        "event_month",
        *ACTIVITY_COUNTS,
        other_count.alias("other_events"),
        "devices",
    )
