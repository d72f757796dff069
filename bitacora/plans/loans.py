"""Loans between hospital units."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    get,
    greatest,
    least,
    size,
    split,
    when,
)

from bitacora.functions.text import normalized, strip_whitespace
from bitacora.operators.cleaning import with_column_once
from bitacora.operators.ordering import with_sequence_columns
from bitacora.plans.terms import DEVICE_KEY

ROUTE = ["from_unit", "to_unit"]
# Loan narratives have the format "<lender> A <borrower>".
ROUTE_SEPARATOR = " A "


def extract_loan_routes(loan_events: DataFrame) -> DataFrame:
    """Parse ``from_unit`` and ``to_unit`` from each loan narrative, dropping events without a route."""
    split_df = with_column_once(
        loan_events, "ends", split(normalized("reporte"), ROUTE_SEPARATOR, 2)
    )
    route_cols = {
        name: strip_whitespace(get("ends", index)) for index, name in enumerate(ROUTE)
    }
    return split_df.filter(size("ends") == 2).withColumns(route_cols).drop("ends")


def count_flows(loan_events: DataFrame) -> DataFrame:
    """Count loans and devices per site and route. ``net_loans`` subtracts the loans in the opposite direction."""
    flows = (
        extract_loan_routes(loan_events)
        .groupBy("site", *ROUTE)
        .agg(
            count_distinct("row_id").alias("loans"),
            count_distinct("serie").alias("devices"),
            F.max("fecha").alias("last_loan"),
        )
    )
    bidirectional_total = F.sum("loans").over(
        Window.partitionBy("site", least(*ROUTE), greatest(*ROUTE))
    )
    net_loans = when(col("from_unit") == col("to_unit"), 0).otherwise(
        2 * col("loans") - bidirectional_total
    )
    return flows.withColumn("net_loans", net_loans)


def trace_custody(loan_events: DataFrame) -> DataFrame:
    """Return each device's handovers in order, flagging those whose lender is not the previous borrower."""
    handovers = (
        extract_loan_routes(loan_events)
        .groupBy(*DEVICE_KEY, "fecha", *ROUTE)
        .agg(F.min("row_id").alias("row_id"))
    )
    ordered = with_sequence_columns(
        handovers,
        DEVICE_KEY,
        ["fecha", "row_id"],
        previous=["to_unit"],
        following=["fecha"],
    )
    return ordered.selectExpr(
        *DEVICE_KEY,
        "position AS handover_no",
        *ROUTE,
        "fecha AS held_from",
        "next_fecha AS held_until",
        "coalesce(previous_to_unit != from_unit, false) AS chain_broken",
    )
