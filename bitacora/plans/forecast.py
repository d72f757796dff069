"""Forecast monthly counts of new work orders one year ahead."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    get,
    map_from_entries,
    posexplode,
    struct,
    when,
)

from bitacora.functions.base import nested_literal
from bitacora.functions.dates import month_index
from bitacora.plans.terms import REPORT_YEAR
from bitacora.storage import materialize

HALF_LIFE_MONTHS = 18
DECAY = 0.5 ** (1 / HALF_LIFE_MONTHS)
# Pseudo-count added to monthly and yearly totals to smooth out noise when history is sparse.
PRIOR_ORDERS = 200
# Fraction of the historical growth rate that is expected to continue.
TREND_DAMPING = 0.6


def _aggregate_monthly_orders(counts: DataFrame) -> np.ndarray:
    """Collect monthly order totals across all sites, one row per year, in reverse order from last December.

    The result is safe to collect because its size is bounded by the number of calendar months.
    """
    totals_by_age = dict(
        counts.filter("age >= 0").groupBy("age").sum("orders").collect()
    )
    num_years = max(totals_by_age, default=0) // 12 + 1
    return np.array(
        [totals_by_age.get(age, 0) for age in range(12 * num_years)]
    ).reshape(num_years, 12)


def _forecast_annual_total(monthly_totals: np.ndarray) -> float:
    """Forecast next year's orders across all sites as last year's total times the damped trend over all years.

    Years are weighted by order volume and recency, so a few orders with a mistyped year barely affect the trend.
    """
    annual_totals = monthly_totals.sum(axis=1)
    years_ago = np.flatnonzero(annual_totals)
    if len(years_ago) < 2:
        return float(annual_totals[0])
    annualized = (
        12
        * annual_totals[years_ago]
        / np.count_nonzero(monthly_totals[years_ago], axis=1)
    )
    weights = annual_totals[years_ago] * DECAY ** (12.0 * years_ago)
    covariance = np.cov(
        -years_ago, np.log(annualized + PRIOR_ORDERS), aweights=weights, ddof=0
    )
    # Regularize the slope: one year plus a few outliers has little variance in time, so its trend shrinks to near zero.
    return annual_totals[0] * np.exp(
        TREND_DAMPING * covariance[0, 1] / (covariance[0, 0] + 0.1)
    )


def _forecast_monthly_totals(monthly_totals: np.ndarray) -> np.ndarray:
    """Forecast orders across all sites for January to December, using the seasonality of all years."""
    seasonality = monthly_totals.sum(axis=0)[::-1] + PRIOR_ORDERS
    return _forecast_annual_total(monthly_totals) * seasonality / seasonality.sum()


def forecast_orders(orders: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Return forecast, actual and prior-year order counts per month of ``year`` for each site with earlier orders.

    A single site's monthly counts are too noisy to fit a pattern, so only its level is estimated: its share of
    all orders since it first appeared, with exponentially decaying monthly weights. The full history is used.
    """
    age = (year * 12 - 1 - month_index("opened")).alias("age")
    counts = materialize(
        orders.filter("opened IS NOT NULL")
        .groupBy("site", age)
        .agg(count("*").alias("orders"))
    )
    monthly_totals = _aggregate_monthly_orders(counts)

    cumulative_weighted_totals = nested_literal(
        np.cumsum(
            monthly_totals.ravel() * DECAY ** np.arange(monthly_totals.size)
        ).tolist(),
        "array<double>",
    )
    weighted_orders = when(col("age") >= 0, col("orders") * F.pow(DECAY, "age"))
    comparison_entry = when(col("age").between(-12, 11), struct("age", "orders"))
    site_levels = (
        counts.groupBy("site")
        .agg(
            (
                F.sum(weighted_orders) / get(cumulative_weighted_totals, F.max("age"))
            ).alias("level"),
            map_from_entries(collect_list(comparison_entry)).alias("by_age"),
        )
        .filter("level IS NOT NULL")
    )
    factors = _forecast_monthly_totals(monthly_totals) / (
        site_levels.select(F.sum("level")).first()[0] or 1.0
    )
    months = posexplode(nested_literal(factors.tolist(), "array<double>")).alias(
        "offset", "factor"
    )
    return site_levels.select("*", months).selectExpr(
        "site",
        f"make_date({year}, offset + 1, 1) AS month_start",
        "coalesce(by_age[-1 - offset], 0) AS actual_orders",
        "coalesce(by_age[11 - offset], 0) AS last_year_orders",
        "level * factor AS forecast_orders",
    )


def forecast_error(forecast: DataFrame) -> dict:
    """Compute the total absolute error of the forecast and of a seasonal naive baseline that repeats last year."""
    errors = forecast.selectExpr(
        "sum(abs(forecast_orders - actual_orders)) AS error",
        "sum(abs(last_year_orders - actual_orders)) AS error_of_last_year",
    )
    return errors.first().asDict()
