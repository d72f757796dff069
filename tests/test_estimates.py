"""Tests comparing sketches, quantiles, samples and fitted distributions with exact results."""

import math
import random
from collections import defaultdict
from datetime import date, timedelta
from itertools import accumulate

import numpy as np
import pytest

from bitacora.jobs import estimates, reports
from bitacora.jobs.tables import Tables
from bitacora.plans.estimates import (
    QUANTILES,
    draw_audit_sample,
    estimate_devices,
    sketch_devices,
)
from tests.support.frames import row_multiset, records
from tests.support.landed import land
from tests.support.stated import SqlReference


@pytest.fixture(scope="module")
def stated(medium_dir):
    return SqlReference(medium_dir)


def test_active_devices_are_estimated_at_every_grain(spark, medium_dir, stated):
    groups = defaultdict(list)
    for event in stated.records("flat_events"):
        year = event["fecha"].year
        if event["serie"]:
            for key in [
                ("source_year", event["source"], year),
                ("year", None, year),
                ("all", None, None),
            ]:
                groups[key].append((event["site"], event["serie"]))
    actual = {
        row[:3]: row[3:]
        for row in row_multiset(estimates.approx_active_assets(spark, medium_dir))
    }
    assert actual == {
        key: (len(rows), pytest.approx(len(set(rows)), rel=0.02))
        for key, rows in groups.items()
    }


def test_high_cardinality_sketches_deduplicate_devices_across_sources(spark):
    events_df = spark.range(600_000).selectExpr(
        "string(id % 2) AS source",
        "'h1' AS site",
        "string(id div 2) AS serie",
        "TIMESTAMP_NTZ '2024-01-01' AS fecha",
    )
    for row in records(estimate_devices(sketch_devices(events_df))):
        assert row["devices_estimate"] == pytest.approx(300_000, rel=0.02)


def test_repair_quantiles_are_within_rank_error_bound(spark, medium_dir, stated):
    days_by_unit = defaultdict(list)
    for order in stated.records("work_order_upsert"):
        if order["repair_days"] is not None:
            days_by_unit[order["servicio"] or ""].append(order["repair_days"])
    actual = records(estimates.approx_repair_quantiles(spark, medium_dir))
    assert {row["servicio"]: row["closed_orders"] for row in actual} == {
        unit: len(d) for unit, d in days_by_unit.items()
    }
    for row in actual:
        values = sorted(days_by_unit[row["servicio"]])
        for name, quantile in QUANTILES.items():
            ranks = [rank for rank, value in enumerate(values, 1) if value == row[name]]
            assert (
                min(abs(rank - quantile * len(values)) for rank in ranks)
                <= 0.001 * len(values) + 1
            )


def test_audit_sample_draws_unbiased_five_percent_per_stratum(
    spark, medium_dir, stated
):
    strata = defaultdict(list)
    for order in sorted(
        stated.records("work_order_upsert"), key=lambda order: order["row_id"]
    ):
        if order["closed"]:
            strata[order["site"], order["closed"].year].append(order["ot"])
    sample_df = estimates.audit_sample(spark, medium_dir)
    assert row_multiset(sample_df, "site", "closed_year") == {
        key: math.ceil(len(ots) / 20) for key, ots in strata.items()
    }

    relative_ranks = []
    for row in records(sample_df):
        stratum = strata[row["site"], row["closed_year"]]
        assert (row["stratum_size"], row["weight"]) == (
            len(stratum),
            len(stratum) / math.ceil(len(stratum) / 20),
        )
        relative_ranks.append((stratum.index(row["ot"]) + 0.5) / len(stratum))
    assert np.mean(relative_ranks) == pytest.approx(
        0.5, abs=1 / math.sqrt(len(relative_ranks))
    )

    repartitioned_df = Tables(spark, medium_dir).orders.repartition(5)
    assert (
        row_multiset(draw_audit_sample(repartitioned_df))
        == row_multiset(sample_df)
        != row_multiset(draw_audit_sample(repartitioned_df, seed=1))
    )


def test_weibull_fit_maximizes_likelihood(spark, data_dir):
    rng = random.Random(9)
    wear_out_intervals = [
        [math.ceil(rng.weibullvariate(120, 2)) for _ in range(6)] for _ in range(60)
    ]
    intervals_by_model = {
        "WORN": wear_out_intervals,
        "FEW": wear_out_intervals[:3],
        "STEADY": [[7] * 30],
    }
    inventory, orders = [], []
    for model, devices in intervals_by_model.items():
        for device_no, intervals in enumerate(devices):
            inventory.append({"serie": f"{model}{device_no}", "modelo": model})
            failure_dates = (
                date(2025, 12, 31) - timedelta(days_back)
                for days_back in accumulate(intervals)
            )
            orders += [
                {
                    "identificacion_equipo": f"{model}{device_no}",
                    "fecha_cierre": str(day),
                }
                for day in failure_dates
            ]
    [fit] = records(
        reports.failure_weibull_fit(
            spark, land(data_dir, catastro_raw=inventory, ot2025_raw=orders * 2)
        )
    )

    # Each device's first interval extends to the end of the observation period, so it is right-censored.
    observed = np.array(wear_out_intervals)[:, 1:]

    def log_likelihood(shape, scale):
        hazards = shape / scale * (observed / scale) ** (shape - 1)
        return (
            np.log(hazards).sum()
            - ((np.array(wear_out_intervals) / scale) ** shape).sum()
        )

    assert (fit["marca"], fit["modelo"], fit["observed"], fit["censored"]) == (
        "",
        "WORN",
        300,
        60,
    )
    assert (fit["shape"], fit["scale_days"]) == pytest.approx((2, 120), rel=0.15)
    factors = (0.99999, 1, 1.00001)
    log_likelihoods = {
        (a, b): log_likelihood(fit["shape"] * a, fit["scale_days"] * b)
        for a in factors
        for b in factors
    }
    assert max(log_likelihoods, key=log_likelihoods.get) == (1, 1)
