"""Evaluate the ML models on held-out data and check for data leakage."""

import json
from collections import Counter
from operator import itemgetter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, upper, when

from bitacora.jobs import models
from bitacora.jobs.tables import Tables
from bitacora.plans import forecast, learning
from bitacora.plans.terms import CORRECTIVE, UNTYPED
from tests.support import plain
from tests.support.frames import assert_rows, read_output
from tests.support.landed import land
from tests.support.stated import SqlReference
from tests.support.workbooks import HEADER, index_sheet, sheet_rows


def report(out_dir, name):
    return json.loads((out_dir / f"{name}.json").read_text())


def assert_same_scores(expected_pdf, actual_df, keys, score_col):
    expected = expected_pdf.sort_values(keys)[score_col].tolist()
    assert actual_df.toPandas().sort_values(keys)[score_col].tolist() == pytest.approx(
        expected
    )


@pytest.fixture(scope="module")
def stated(medium_dir):
    return SqlReference(medium_dir)


@pytest.fixture(scope="module")
def orders(stated):
    return stated.table("work_order_upsert").to_pandas(date_as_object=False)


def test_classifier_predicts_maintenance_type_of_held_out_visits(
    spark, medium_dir, out_dir, stated
):
    result = models.predict_maintenance_type(spark, medium_dir, out_dir).toPandas()
    visit_key = itemgetter("workbook", "index_row", "row_no", "tipo")
    unseen = [
        row
        for row in stated.records("workbook_history")
        if row["tipo"] == UNTYPED or row["fecha"].year >= 2025
    ]
    assert sorted(map(visit_key, result.to_dict("records"))) == sorted(
        map(visit_key, unseen)
    )

    held_out = result[result.tipo != UNTYPED]
    accuracy = (held_out.tipo == held_out.predicted_tipo).mean()
    assert accuracy >= 0.85 and report(out_dir, "visit_accuracy")[
        "accuracy"
    ] == pytest.approx(accuracy)
    assert result.p_corrective.between(0, 1).all()

    masked_label = when(F.year("fecha") >= 2025, CORRECTIVE).otherwise(col("tipo"))
    history_df = Tables(spark, medium_dir).workbooks.history
    masked_df = learning.classify_visits(
        history_df.withColumns({"tipo": masked_label, "reporte": upper("reporte")})
    )
    assert_same_scores(
        result, masked_df, ["workbook", "index_row", "row_no"], "p_corrective"
    )


def test_repair_days_model_beats_median_baseline(spark, medium_dir, out_dir, orders):
    result = models.predict_repair_days(spark, medium_dir, out_dir).toPandas()
    median = orders.repair_days[orders.closed.dt.year < 2025].median()
    error, baseline = (
        abs(np.log1p(x) - np.log1p(result.repair_days)).mean()
        for x in (result.predicted_days, median)
    )
    assert (
        len(result) == (orders.opened.dt.year >= 2025).sum()
        and (result.predicted_days >= 0).all()
    )
    assert error <= 0.7 * baseline and report(out_dir, "repair_days_error")[
        "error"
    ] == pytest.approx(error)
    assert report(out_dir, "repair_days_error")["converged"]

    masked_label = when(F.year("opened") < 2025, col("repair_days"))
    masked_df = learning.tokenize_orders(
        Tables(spark, medium_dir).orders.withColumn("repair_days", masked_label)
    )
    assert_same_scores(
        result,
        learning.estimate_repair_days(masked_df).rows,
        ["site", "ot"],
        "predicted_days",
    )


def test_complaints_form_ten_compact_clusters(spark, medium_dir, out_dir, orders):
    result = (
        models.fault_clusters(spark, medium_dir, out_dir)
        .toPandas()
        .merge(orders, on=["site", "ot"])
    )
    words = result.problema.map(plain.words)
    assert len(result) == orders.problema.map(plain.words).map(bool).sum()
    assert (result.word_count == words.map(len)).all() and len(
        set(zip(words, result.cluster_no))
    ) == len(set(words))
    assert dict(zip(result.cluster_no, result.cluster_size)) == Counter(
        result.cluster_no
    )

    vocabulary = list(frozenset().union(*words))
    vectors = np.array(
        [
            [(word in tokens) / len(tokens) ** 0.5 for word in vocabulary]
            for tokens in words
        ]
    )
    sse = [
        ((points - points.mean(0)) ** 2).sum()
        for points in (vectors[result.cluster_no == n] for n in range(10))
    ]
    assert sum(sse) <= 0.86 * ((vectors - vectors.mean(0)) ** 2).sum()
    assert {row[0] for row in read_output(out_dir / "telling_words")[1]} == set(
        map(str, range(10))
    )
    assert report(out_dir, "clustering")["converged"]


def test_forecast_beats_seasonal_naive_baseline(spark, medium_dir, out_dir, orders):
    result = models.forecast_work_orders(spark, medium_dir, out_dir).toPandas()
    monthly_counts = Counter(
        zip(orders.site, orders.opened.dt.year, orders.opened.dt.month)
    )
    assert len(result) == 12 * len(
        {site for site, year, _ in monthly_counts if year < 2025}
    )
    for row in result.itertuples():
        expected = tuple(
            monthly_counts[row.site, year, row.month_start.month]
            for year in (2025, 2024)
        )
        assert (row.actual_orders, row.last_year_orders) == expected
    error, baseline = (
        abs(x - result.actual_orders).sum()
        for x in (result.forecast_orders, result.last_year_orders)
    )
    assert error <= 0.85 * baseline and report(out_dir, "forecast_error")[
        "error"
    ] == pytest.approx(error)

    train_only_df = forecast.forecast_orders(
        Tables(spark, medium_dir).orders.where("year(opened) < 2025")
    )
    assert_same_scores(
        result, train_only_df, ["site", "month_start"], "forecast_orders"
    )


def test_forecast_captures_trend_at_high_volume_site(spark):
    months_df = spark.range(72).selectExpr(
        "add_months(DATE '2020-01-01', int(id)) AS opened", "id"
    )
    orders_df = months_df.selectExpr(
        "'h1' AS site", "opened", "explode(sequence(1, 1000 + 5 * id))"
    )
    errors = forecast.forecast_error(forecast.forecast_orders(orders_df))
    assert errors["error"] <= 0.6 * errors["error_of_last_year"]


def test_forecast_uses_full_order_history(spark, medium_dir):
    orders_df = Tables(spark, medium_dir).orders
    full_max, truncated_max = (
        forecast.forecast_orders(history_df).agg(F.max("forecast_orders")).first()[0]
        for history_df in (orders_df, orders_df.where("year(opened) != 2019"))
    )
    assert full_max != pytest.approx(truncated_max) and full_max == pytest.approx(
        truncated_max, rel=0.1
    )


def test_forecast_does_not_cap_rapid_growth(spark):
    months_df = spark.range(48).selectExpr(
        "add_months(DATE '2021-01-01', int(id)) AS opened", "id"
    )
    orders_df = months_df.selectExpr(
        "'h1' AS site", "opened", "explode(sequence(1, int(200 * pow(2, id div 12))))"
    )
    growth = (
        forecast.forecast_orders(orders_df)
        .selectExpr("sum(forecast_orders) / sum(last_year_orders)")
        .first()[0]
    )
    assert 1.3 < growth < 2


def test_repair_days_model_does_not_cap_long_durations(spark, data_dir):
    long_repair = {"ot": "1", "fecha_ingreso": "1/1/2000", "fecha_cierre": "1/1/2020"}
    land(data_dir, ot2025_raw=[long_repair, {"ot": "2", "fecha_ingreso": "1/1/2025"}])
    assert models.predict_repair_days(
        spark, data_dir
    ).first().predicted_days == pytest.approx(7305)


def test_old_repairs_increase_failure_risk(spark, data_dir):
    repairs = [
        {"ot": str(n), "identificacion_equipo": "a", "fecha_cierre": f"1/{n}/2005"}
        for n in range(1, 9)
    ]
    land(data_dir, catastro_raw=[{"serie": "a"}, {"serie": "b"}], ot2025_raw=repairs)
    risks = dict(
        models.predict_failure(spark, data_dir).select("serie", "risk").collect()
    )
    assert risks["A"] > risks["B"]


def test_models_return_defaults_without_training_data(spark, data_dir):
    land(
        data_dir,
        sheet_rows=sheet_rows(
            "h1", index_sheet("a"), ("a", {7: HEADER, 8: ["1/1/2020"]})
        ),
        catastro_raw=[{"serie": "a"}],
        ot2025_raw=[
            {"ot": "1", "fecha_ingreso": "1/1/25"},
            {"ot": "2", "fecha_ingreso": "1/1/99", "obs_clinica": "x"},
        ],
    )
    assert_rows(
        models.predict_maintenance_type(spark, data_dir).select("p_corrective"),
        [(0.5,)],
    )
    assert_rows(
        models.predict_failure(spark, data_dir).selectExpr("risk BETWEEN 0 AND 1"),
        [(True,)],
    )
    assert_rows(models.predict_repair_days(spark, data_dir), [("h1", "1", None, 0.0)])
    assert_rows(models.fault_clusters(spark, data_dir), [("h1", "2", 1, 0, 1)])
    assert_rows(
        models.forecast_work_orders(spark, data_dir).select("forecast_orders"),
        [(0.0,)] * 12,
    )
