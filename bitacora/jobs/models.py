"""Prediction, clustering and forecasting jobs. Each job also writes its holdout or convergence metrics."""

import logging

from pyspark.sql import DataFrame, SparkSession

from bitacora import storage
from bitacora.jobs.tables import Tables
from bitacora.plans import failure_risk, forecast, learning
from bitacora.plans.terms import REPORT_YEAR
from bitacora.sources.csv_tables import write_csv

log = logging.getLogger(__name__)


def _report_metrics(
    spark: SparkSession, out_dir: str | None, name: str, metrics: dict
) -> None:
    storage.write_metadata(
        spark,
        storage.join(storage.resolve_output_folder(spark, out_dir), f"{name}.json"),
        metrics,
    )
    log.info("%s: %s", name, metrics)


def predict_maintenance_type(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_year: int = REPORT_YEAR,
    features: int = learning.NUM_FEATURES,
) -> DataFrame:
    """Train on the narratives of labeled visits, and classify unlabeled visits as preventive or corrective."""
    classified_df = learning.classify_visits(
        Tables(spark, data_dir).workbooks.history, test_year, features
    )
    _report_metrics(
        spark, out_dir, "visit_accuracy", learning.visit_accuracy(classified_df)
    )
    return classified_df


def predict_failure(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Score each device's probability of needing a repair in the given year, to prioritize preventive maintenance."""
    tables = Tables(spark, data_dir)
    scored_df = storage.materialize(
        failure_risk.score_devices(tables.inventory, tables.repairs, year)
    )
    _report_metrics(
        spark, out_dir, "risk_quality", failure_risk.evaluate_ranking(scored_df)
    )
    return scored_df


def predict_repair_days(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_year: int = REPORT_YEAR,
    features: int = learning.NUM_FEATURES,
) -> DataFrame:
    """Predict the duration of each new work order from its complaint text and hospital unit."""
    tokenized_df = storage.materialize(
        learning.tokenize_orders(Tables(spark, data_dir).orders)
    )
    fit_result = learning.estimate_repair_days(tokenized_df, test_year, features)
    error_metrics = learning.repair_days_error(fit_result.rows, tokenized_df, test_year)
    _report_metrics(
        spark, out_dir, "repair_days_error", error_metrics | fit_result.convergence
    )
    return fit_result.rows


def fault_clusters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clusters: int = 10,
    features: int = learning.NUM_FEATURES,
) -> DataFrame:
    """Cluster complaints into recurring fault types, and write each cluster's top terms to ``telling_words``."""
    out_dir = storage.resolve_output_folder(spark, out_dir)
    fit_result = learning.cluster_complaints(
        Tables(spark, data_dir).orders, clusters, features=features
    )
    _report_metrics(spark, out_dir, "clustering", fit_result.convergence)
    clustered_df = learning.with_cluster_sizes(fit_result.rows)
    write_csv(
        learning.telling_words(clustered_df), storage.join(out_dir, "telling_words")
    )
    return clustered_df.selectExpr(
        "site", "ot", "size(words) AS word_count", "cluster_no", "cluster_size"
    )


def forecast_work_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Forecast each site's monthly volume of new work orders for the given year, to plan staffing."""
    forecast_df = forecast.forecast_orders(Tables(spark, data_dir).orders, year)
    _report_metrics(
        spark, out_dir, "forecast_error", forecast.forecast_error(forecast_df)
    )
    return forecast_df
