"""Estimate each device's probability of needing a repair in a year from its own and its peers' repair history.

Repair days follow a gamma-Poisson model: each device has a constant rate, drawn from a gamma distribution around
its model's rate. Rates with little history are shrunk from model to equipment type, and from equipment type to
the whole fleet. All rates are fitted with aggregations, in one pass over the events.
"""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, least, lit, when

from bitacora.functions.base import nested_literal
from bitacora.functions.text import label
from bitacora.operators.salting import salted_lookup_join
from bitacora.plans.days import device_days
from bitacora.plans.terms import DEVICE_KEY, MIN_PURCHASE_YEAR, MODEL_KEY, REPORT_YEAR
from bitacora.storage import materialize

PEER_GROUP_KEY = ["equipo", *MODEL_KEY]
# Prior strengths as repair pseudo-counts. A type or model uses its parent group's rate as prior, a device its model's.
GROUP_PRIOR = 20
DEVICE_PRIOR = 1.5


def _exposure_years(repair_days: DataFrame, year: int) -> Column:
    """Build a map from each year to the observed exposure, in years, between its midpoint and the start of ``year``.

    Coverage is inferred from the data. A year counts in full if it has at least half the repairs of a typical year,
    and is prorated otherwise, so that an outlier with a mistyped year does not add decades of exposure.
    """
    yearly_counts = dict(
        repair_days.filter(F.year("day") < year)
        .groupBy(F.year("day"))
        .count()
        .collect()
    )
    typical_count = (
        sum(count**2 for count in yearly_counts.values()) / sum(yearly_counts.values())
        if yearly_counts
        else 1
    )
    exposure_by_year = {year: 0.0}
    total_exposure = 0.0
    for past_year in range(year - 1, min([MIN_PURCHASE_YEAR, *yearly_counts]) - 1, -1):
        coverage = min(1.0, 2 * yearly_counts.get(past_year, 0) / typical_count)
        exposure_by_year[past_year], total_exposure = (
            total_exposure + coverage / 2,
            total_exposure + coverage,
        )
    return nested_literal(exposure_by_year, "map<string,double>").cast(
        "map<int,double>"
    )


def _aggregate_device_history(
    inventory: DataFrame, repairs: DataFrame, year: int
) -> DataFrame:
    """Compute each device's repair day count (``repairs``) and observed exposure (``years``) before ``year``."""
    repair_days = materialize(device_days(repairs))
    repair_year = F.year("day")
    counts = repair_days.groupBy(*DEVICE_KEY).agg(
        count_if(repair_year < year).alias("repairs"),
        F.min(when(repair_year < year, repair_year)).alias("first_repair"),
        bool_or(repair_year == year).alias("repaired"),
    )
    raw_year = col("anio_adquisicion")
    purchase_year = when(
        raw_year.between(MIN_PURCHASE_YEAR, year), raw_year.cast("int")
    ).otherwise(MIN_PURCHASE_YEAR)
    return (
        inventory.select(*DEVICE_KEY, *map(label, PEER_GROUP_KEY), "anio_adquisicion")
        .join(counts, DEVICE_KEY, "left")
        .fillna({"repairs": 0, "repaired": False})
        .withColumn(
            "years",
            _exposure_years(repair_days, year)[
                least(purchase_year, "first_repair", lit(year))
            ],
        )
    )


def _sum_repairs_and_exposure(history: DataFrame, *keys: str) -> DataFrame:
    return history.groupBy(*keys).agg(
        F.sum("repairs").alias("repairs"), F.sum("years").alias("years")
    )


def _smoothed_rate(prior_rate: Column) -> Column:
    return (col("repairs") + GROUP_PRIOR) / (col("years") + GROUP_PRIOR / prior_rate)


def _estimate_model_rates(history: DataFrame) -> DataFrame:
    """Estimate the smoothed ``rate`` of repair days per year for each equipment type and model."""
    model_totals = materialize(_sum_repairs_and_exposure(history, *PEER_GROUP_KEY))
    fleet_rate = (
        _sum_repairs_and_exposure(model_totals)
        .selectExpr("(repairs + 1) / (years + 1)")
        .scalar()
    )
    type_rates = _sum_repairs_and_exposure(model_totals, "equipo").select(
        "equipo", _smoothed_rate(fleet_rate).alias("kind_rate")
    )
    return model_totals.join(type_rates, "equipo").select(
        *PEER_GROUP_KEY, _smoothed_rate(col("kind_rate")).alias("rate")
    )


def score_devices(
    inventory: DataFrame, repairs: DataFrame, year: int = REPORT_YEAR
) -> DataFrame:
    """Return each inventory device's predicted repair ``risk`` for the year and the actual outcome, ``repaired``.

    The full earlier repair history is used. Data dated in ``year`` or later does not leak into the score.
    """
    history = materialize(_aggregate_device_history(inventory, repairs, year))
    posterior_exposure = col("years") + DEVICE_PRIOR / col("rate")
    no_repair_prob = F.pow(
        posterior_exposure / (posterior_exposure + 1), col("repairs") + DEVICE_PRIOR
    )
    with_rates = salted_lookup_join(
        history, _estimate_model_rates(history), PEER_GROUP_KEY, DEVICE_KEY
    )
    return with_rates.select(
        *DEVICE_KEY,
        col("repairs").alias("prior_repairs"),
        "repaired",
        (1 - no_repair_prob).alias("risk")
    )


def evaluate_ranking(scored: DataFrame) -> dict:
    """Compute the mean predicted risk, the share of devices repaired and, if both classes are present, the ROC AUC."""
    metrics = (
        scored.selectExpr(
            "avg(risk) AS mean_risk", "avg(int(repaired)) AS share_repaired"
        )
        .first()
        .asDict()
    )
    if 0 < (metrics["share_repaired"] or 0) < 1:
        predictions = scored.selectExpr(
            "risk AS rawPrediction", "double(repaired) AS label"
        )
        metrics["auc"] = BinaryClassificationEvaluator().evaluate(predictions)
    return metrics
