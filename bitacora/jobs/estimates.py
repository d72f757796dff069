"""Jobs for cardinality sketches, approximate quantiles, frequent items and sampling."""

from pyspark.sql import DataFrame, SparkSession

from bitacora import storage
from bitacora.jobs.tables import Tables
from bitacora.plans import estimates
from bitacora.sources import templates
from bitacora.sources.folders import write_table


def approx_active_assets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``device_sketches`` per source and year, and estimate active device counts from the sketches alone."""
    path = storage.join(
        storage.resolve_output_folder(spark, out_dir), "device_sketches"
    )
    return estimates.estimate_devices(
        write_table(estimates.sketch_devices(Tables(spark, data_dir).events()), path)
    )


def approx_repair_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate typical and worst-case repair times per hospital unit across all sites."""
    return estimates.estimate_repair_times(Tables(spark, data_dir).orders)


def frequent_serials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent serial tokens in the events, usually placeholders that belong on a blocklist."""
    events_df = Tables(spark, data_dir).events(
        *templates.MOVEMENTS, templates.WORK_ORDERS
    )
    return estimates.find_frequent_serials(events_df)


def audit_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Draw a repeatable 5% sample of closed work orders, stratified by site and year, for a paperwork audit."""
    return estimates.draw_audit_sample(Tables(spark, data_dir).orders, seed=seed)
