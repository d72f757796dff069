"""Equipment fleet reports: device overview, age profile and location history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    max_by,
    median,
    struct,
    when,
)

from bitacora.functions.text import label, normalized
from bitacora.operators.cleaning import drop_blank_keys
from bitacora.operators.ordering import with_sequence_columns, keep_last
from bitacora.plans.terms import DEVICE_KEY, MIN_PURCHASE_YEAR, PREVENTIVE, REPORT_YEAR
from bitacora.sources.templates import WORK_ORDERS


def build_overview(
    inventory: DataFrame, plan: DataFrame, ledger: DataFrame, risks: DataFrame
) -> DataFrame:
    """Return one row per inventory device with its plan entry, activity and latest risk rating.

    Every input is reduced to one row per device before joining, which prevents join fan-out.
    """
    is_preventive = normalized("tipo") == PREVENTIVE
    activity = (
        ledger.groupBy(*DEVICE_KEY, "id_unico")
        .agg(
            bool_or(col("source") == WORK_ORDERS.table).alias("is_order"),
            F.max("fecha").alias("last_event"),
            F.max(when(is_preventive, col("fecha"))).alias("last_preventive"),
        )
        .groupBy(*DEVICE_KEY)
        .agg(
            count("*").alias("events"),
            count_if("is_order").alias("work_orders"),
            F.max("last_event").alias("last_event"),
            F.max("last_preventive").alias("last_preventive"),
        )
    )
    ratings = risks.groupBy(*DEVICE_KEY).agg(
        count("*").alias("risk_entries"),
        normalized(max_by("criticidad", struct("fecha", "row_id"))).alias("criticidad"),
    )
    return (
        inventory.select(*DEVICE_KEY, "equipo", "marca", "modelo", "recinto_sector")
        .join(
            plan.selectExpr(*DEVICE_KEY, "categoria", "estado AS plan_estado"),
            DEVICE_KEY,
            "left",
        )
        .join(activity, DEVICE_KEY, "left")
        .join(ratings, DEVICE_KEY, "left")
        .fillna(0, ["events", "work_orders", "risk_entries"])
    )


def profile_age(
    inventory: DataFrame,
    year: int = REPORT_YEAR,
    earliest_year: int = MIN_PURCHASE_YEAR,
    service_life: int = 10,
) -> DataFrame:
    """Compute age statistics and the number of devices past their service life per site and equipment type."""
    purchase_year = col("anio_adquisicion")
    age = when(purchase_year.between(earliest_year, year), year - purchase_year)
    return (
        inventory.select("site", label("equipo"), age.alias("age"))
        .groupBy("site", "equipo")
        .agg(
            count("*").alias("devices"),
            count("age").alias("known_age"),
            count_if(col("age") > service_life).alias("past_life"),
            avg("age").alias("mean_age"),
            median("age").alias("median_age"),
        )
    )


def build_location_history(surveys: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of device locations from the dated surveys in the cleaned inventory."""
    dated_surveys = keep_last(
        drop_blank_keys(surveys, "serie"), [*DEVICE_KEY, "fecha"], ["row_id"]
    ).dropna(subset="fecha")
    locations = dated_surveys.select(
        *DEVICE_KEY,
        "fecha",
        struct(label("recinto_sector"), label("recinto")).alias("place"),
    )
    location_changes = (
        with_sequence_columns(locations, DEVICE_KEY, ["fecha"], previous=["place"])
        .filter("place IS DISTINCT FROM previous_place")
        .selectExpr(
            *DEVICE_KEY,
            "fecha",
            "place",
            "position AS survey_no",
            "group_size AS all_surveys",
        )
    )
    return with_sequence_columns(
        location_changes, DEVICE_KEY, ["fecha"], following=["fecha", "survey_no"]
    ).selectExpr(
        *DEVICE_KEY,
        "position AS version_no",
        "place.*",
        "fecha AS valid_from",
        "next_fecha AS valid_to",
        "coalesce(next_survey_no, all_surveys + 1) - survey_no AS surveys",
    )
