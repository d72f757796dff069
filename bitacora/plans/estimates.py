"""Approximate aggregations and sampling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    length,
    lit,
    percentile_approx,
    when,
    xxhash64,
    year,
)

from bitacora.operators.cleaning import drop_blank_keys
from bitacora.operators.ordering import with_sequence_columns
from bitacora.storage import materialize

# 2^16 registers: 64 KB per sketch at most, and a standard error of 0.4%.
SKETCH_BITS = 16
QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}


def sketch_devices(flat_events: DataFrame) -> DataFrame:
    """Compute the event count and a HyperLogLog sketch of distinct devices per source and year."""
    device_hash = xxhash64("site", length("site"), "serie")
    return (
        drop_blank_keys(flat_events, "serie")
        .groupBy("source", year("fecha").alias("event_year"))
        .agg(
            count("*").alias("events"),
            hll_sketch_agg(device_hash, SKETCH_BITS).alias("devices"),
        )
    )


def estimate_devices(sketches: DataFrame) -> DataFrame:
    """Estimate distinct devices per source and year, per year and overall by merging the sketches."""
    level = grouping_id()
    totals = sketches.rollup("event_year", "source").agg(
        when(level == 0, "source_year")
        .when(level == 1, "year")
        .otherwise("all")
        .alias("grain"),
        F.sum("events").alias("events"),
        hll_sketch_estimate(hll_union_agg("devices")).alias("devices_estimate"),
    )
    return totals.select("grain", "source", "event_year", "events", "devices_estimate")


def estimate_repair_times(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate repair time quantiles per unit across all sites, with a relative rank error of ``1 / accuracy``."""
    quantiles = percentile_approx("repair_days", list(QUANTILES.values()), accuracy)
    return (
        orders.filter("repair_days IS NOT NULL")
        .fillna({"servicio": ""})
        .groupBy("servicio")
        .agg(
            count("*").alias("closed_orders"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def find_frequent_serials(events: DataFrame, one_in_n: int = 500) -> DataFrame:
    """Find the heavy hitters: serials that account for at least ``1 / one_in_n`` of events across all sites.

    Map-side partial aggregation keeps the shuffle small for the most frequent serials, and
    the counts are exact.
    """
    counts = materialize(
        events.groupBy("serie").agg(count("*").alias("events_estimate"))
    )
    total = counts.select(F.sum("events_estimate")).scalar()
    return counts.withColumn("total_events", total).filter(
        col("events_estimate") * one_in_n >= col("total_events")
    )


def draw_audit_sample(
    orders: DataFrame, one_in_n: int = 20, seed: int = 0
) -> DataFrame:
    """Sample ``1 / one_in_n`` of closed orders, stratified by site and closing year and rounded up per stratum.

    Orders are ranked by a seeded hash of their key, so the sample is reproducible under any partitioning.
    """
    hashed_orders = orders.filter("closed IS NOT NULL").select(
        "site",
        "ot",
        year("closed").alias("closed_year"),
        xxhash64(lit(seed), "site", "ot").alias("ticket"),
    )
    sample_size = expr(f"(group_size + {one_in_n - 1}) div {one_in_n}")
    return (
        with_sequence_columns(hashed_orders, ["site", "closed_year"], ["ticket", "ot"])
        .filter(col("position") <= sample_size)
        .select(
            "site",
            "ot",
            "closed_year",
            col("group_size").alias("stratum_size"),
            (col("group_size") / sample_size).alias("weight"),
        )
    )
