"""Reliability metrics by equipment model and hospital unit."""

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    greatest,
    isnotnull,
    isnull,
    last,
    lead,
    least,
    lit,
    median,
    to_date,
    trunc,
)

from bitacora.functions.dates import month_index
from bitacora.functions.text import label
from bitacora.operators.columns import union_by_name
from bitacora.operators.salting import spread
from bitacora.plans.days import device_days
from bitacora.plans.terms import DEVICE_KEY, FIRST_DAY, LAST_DAY, MODEL_KEY


def build_device_failures(
    inventory: DataFrame,
    repairs: DataFrame,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Return each inventory device's failure days in the period, with its model and the ``gap`` to the next failure.

    Multiple orders on the same day count as one failure. Every device has exactly one row with a null ``gap``:
    its last failure or, if it never failed, a row with a null ``day``.
    """
    failure_days = device_days(repairs).where(col("day").between(first_day, last_day))
    next_day = lead("day").over(Window.partitionBy(*DEVICE_KEY).orderBy("day"))
    failures = failure_days.withColumn("gap", datediff(next_day, "day"))
    return inventory.select(*DEVICE_KEY, *map(label, MODEL_KEY)).join(
        failures, DEVICE_KEY, "left"
    )


def compare_models(failures: DataFrame) -> DataFrame:
    """Compute per-model device and failure counts, and the mean and median days between a device's failures.

    Spark computes the median from a count per distinct value, and the period length bounds that cardinality.
    """
    is_last_device_row = isnull("gap")
    return failures.groupBy(*MODEL_KEY).agg(
        count_if(is_last_device_row).alias("devices"),
        count_if(is_last_device_row & isnotnull("day")).alias("failed_devices"),
        count("day").alias("failures"),
        avg("gap").alias("mean_gap_days"),
        median("gap").alias("median_gap_days"),
    )


def compare_units(
    location_history: DataFrame,
    repairs: DataFrame,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Compute devices, device-days, failures and the annual failure rate per site and unit over the period.

    A location interval runs from its start date to the day before the next one starts. Failures get their unit by
    forward fill, which avoids join fan-out and leaves at most two rows per device and day in the window.
    """
    start_day = greatest(to_date("valid_from"), lit(first_day))
    duration_days = datediff(
        least(to_date("valid_to"), date_add(lit(last_day), 1)), start_day
    )
    intervals = location_history.select(
        *DEVICE_KEY,
        "recinto_sector",
        start_day.alias("day"),
        duration_days.alias("days")
    ).where("days > 0")
    failures = device_days(repairs).where(col("day").between(first_day, last_day))

    fill_window = Window.partitionBy(*DEVICE_KEY).orderBy("day", isnull("days"))
    timeline = union_by_name([intervals, failures]).withColumn(
        "recinto_sector", last("recinto_sector", True).over(fill_window)
    )
    return (
        timeline.dropna(subset="recinto_sector")
        .groupBy(*DEVICE_KEY, "recinto_sector")
        .agg(F.sum("days").alias("days"), count_if(isnull("days")).alias("failures"))
        .groupBy("site", "recinto_sector")
        .agg(
            count("*").alias("devices"),
            F.sum("days").alias("device_days"),
            F.sum("failures").alias("failures"),
        )
        .withColumn("failures_per_year", 365 * col("failures") / col("device_days"))
    )


def find_spikes(
    failures: DataFrame,
    first_day: date = FIRST_DAY,
    min_failures: int = 5,
    factor: int = 3,
) -> DataFrame:
    """Flag spikes in each model's monthly failure count relative to its average over the previous 12 months.

    Only months with a failure are returned, starting from the second year of the period.
    """
    monthly_counts = (
        failures.where("day IS NOT NULL")
        .groupBy(*MODEL_KEY, trunc("day", "month").alias("month_start"))
        .agg(count("*").alias("failures"), count_distinct("site").alias("sites"))
    )
    trailing_window = (
        Window.partitionBy(*MODEL_KEY)
        .orderBy(month_index("month_start"))
        .rangeBetween(-12, -1)
    )
    trailing_failures = coalesce(F.sum("failures").over(trailing_window), lit(0))
    is_spike = (col("failures") >= min_failures) & (
        col("failures") * 12 > trailing_failures * factor
    )
    flagged_months = monthly_counts.withColumns(
        {"baseline": trailing_failures / 12, "spike": is_spike}
    )
    return flagged_months.where(col("month_start") >= add_months(lit(first_day), 12))


def fit_weibull(
    failures: DataFrame, last_day: date = LAST_DAY, min_observed: int = 20
) -> DataFrame:
    """Estimate the Weibull shape and scale by maximum likelihood for each model with enough distinct failure gaps.

    A shape above 1 indicates wear-out and a shape below 1 indicates early failure. The time since a device's last
    failure is a right-censored lifetime. Spark aggregates the lifetimes into a histogram by length in days, so each
    fit receives at most one row per day of the period, regardless of how many devices the model has.
    """
    lifetime = coalesce("gap", datediff(lit(last_day), "day"))
    histogram = (
        failures.withColumn("days", lifetime)
        .where("days > 0")
        .groupBy(*MODEL_KEY, "days")
        .agg(count("gap").alias("observed"), count("*").alias("lifetimes"))
    )

    def fit_group(model_key: tuple, counts: pd.DataFrame) -> pd.DataFrame:
        observed_counts = counts["observed"].to_numpy()
        total_counts = counts["lifetimes"].to_numpy()
        if (
            observed_counts.sum() < min_observed
            or np.count_nonzero(observed_counts) < 2
        ):
            return pd.DataFrame()
        max_days = counts["days"].max()
        log_ratios = np.log(counts["days"].to_numpy() / max_days)
        observed_mean = np.average(log_ratios, weights=observed_counts)
        # With the scale profiled out, the log-likelihood's derivative decreases with the shape, so bisect for its root.
        low, high = 1e-6, 1e15
        for _ in range(64):
            shape = np.sqrt(low * high)
            weights = total_counts * np.exp(shape * log_ratios)
            is_increasing = (
                1 / shape + observed_mean > weights @ log_ratios / weights.sum()
            )
            low, high = (shape, high) if is_increasing else (low, shape)
        scale = max_days * (weights.sum() / observed_counts.sum()) ** (1 / shape)
        return pd.DataFrame(
            [
                (
                    *model_key,
                    observed_counts.sum(),
                    (total_counts - observed_counts).sum(),
                    shape,
                    scale,
                )
            ]
        )

    output_schema = "marca string, modelo string, observed bigint, censored bigint, shape double, scale_days double"
    return (
        spread(histogram, *MODEL_KEY)
        .groupBy(*MODEL_KEY)
        .applyInPandas(fit_group, output_schema)
    )
