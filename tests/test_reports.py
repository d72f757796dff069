"""Test report edge cases on small inputs with hand-computed expected results."""

from datetime import date, datetime, timedelta

from bitacora.jobs import ledger, quality, reports, sites, workbooks
from bitacora.plans.terms import CORRECTIVE, CRITICAL, PREVENTIVE
from tests.support.frames import assert_rows, row_multiset
from tests.support.landed import land
from tests.support.workbooks import index_sheet, sheet_rows


def order(ot, opened=None, closed=None, serials="a", complaint=None):
    cells = [str(ot), opened, closed, serials, complaint]
    return dict(
        zip(
            [
                "ot",
                "fecha_ingreso",
                "fecha_cierre",
                "identificacion_equipo",
                "obs_clinica",
            ],
            cells,
        )
    )


def make_dated_rows(*dates, **overrides):
    return [{"serie": "a", "fecha": day} | overrides for day in dates]


def make_repair_orders(*close_dates, serials="a"):
    return [
        order(f"{serials} {day}", closed=str(day), serials=serials)
        for day in close_dates
    ]


def test_thirty_day_gap_continues_failure_episode(spark, data_dir):
    close_dates = ["1/1/2025", "1/1/2025", "31/1/2025 23:00", "3/3/2025"]
    land(data_dir, ot2025_raw=[order(1, closed=day) for day in close_dates])
    assert_rows(
        reports.failure_episodes(spark, data_dir).select(
            "episode_no", "last_day", "repairs", "recurrent"
        ),
        [(1, date(2025, 1, 31), 2, True), (2, date(2025, 3, 3), 1, False)],
    )


def test_downtime_merges_overlapping_and_adjacent_intervals(spark, data_dir):
    intervals = [
        ("20/12/23", "10/1/24"),
        ("2/1/24", "3/1/24"),
        ("11/1/24", "12/1/24"),
        ("31/12/24", "9/9/25"),
    ]
    orders = [
        order(n, *interval, serials="a a")
        for n, interval in enumerate([*intervals, ("9/6/24", "1/6/24")])
    ]
    land(data_dir, ot2025_raw=orders, catastro_raw=[{"serie": "a"}, {"serie": "b"}])
    downtime_df = reports.asset_downtime(spark, data_dir, year=2024)
    assert_rows(
        downtime_df, [("h1", "A", 4, 13, 12, 1 - 13 / 366), ("h1", "B", 0, 0, 0, 1.0)]
    )


def test_dispatch_matches_first_delivery_on_or_after_dispatch_date(spark, data_dir):
    dispatches = make_dated_rows("1/1/2025", "2/1/2025", "5/1/2025 18:00", "9/1/2025")
    land(data_dir, cs_raw=dispatches, ae_raw=make_dated_rows("5/1/2025", "6/1/2025"))
    turnaround_df = reports.repair_turnaround(spark, data_dir).select(
        "days_away", "sent_again"
    )
    assert_rows(turnaround_df, [(4, True), (3, False), (0, False), (None, False)])


def test_backlog_includes_orders_opened_before_period(spark, data_dir):
    land(
        data_dir,
        ot2025_raw=[
            order(1, "31/12/2023", "1/3/2025"),
            order(2, "21/1/2025", "31/1/2025"),
        ],
    )
    backlog_df = reports.work_order_backlog(
        spark, data_dir, date(2025, 1, 1), date(2025, 3, 31)
    )
    assert_rows(
        backlog_df.drop("site", "month_start"),
        [(1, 1, 1, 397.0), (0, 0, 1, 425.0), (0, 1, 0, None)],
    )


def test_due_date_is_clamped_to_month_end(spark, data_dir):
    plan = [
        {"serie": "a", "frecuencia": "mensual"},
        {"serie": "b", "frecuencia": "ANUAL"},
        {"serie": "c"},
    ]
    land(
        data_dir,
        pmp_im_raw=plan,
        hdv_im_raw=make_dated_rows(
            "31/1/2025", "3/3/2025", tipo="mantenimiento_preventivo "
        ),
    )
    assert_rows(
        reports.overdue_preventive(spark, data_dir, as_of=date(2025, 3, 2)).select(
            "due_on", "status", "days_overdue"
        ),
        [
            (date(2025, 2, 28), "overdue", 2),
            (None, "never_done", None),
            (None, "unknown_frequency", None),
        ],
    )


def test_return_to_previous_location_creates_new_inventory_version(spark, data_dir):
    rooms = {2020: "uci", 2021: " UCI", 2022: None, 2023: "uci"}
    land(
        data_dir,
        catastro_raw=[
            {"serie": "a", "fecha": f"1/1/{y}", "recinto": room}
            for y, room in rooms.items()
        ],
    )
    assert_rows(
        reports.inventory_versions(spark, data_dir).select(
            "version_no", "recinto", "valid_to", "surveys"
        ),
        [
            (1, "UCI", datetime(2022, 1, 1), 2),
            (2, "", datetime(2023, 1, 1), 1),
            (3, "UCI", None, 1),
        ],
    )


def test_handover_from_unexpected_unit_breaks_custody_chain(spark, data_dir):
    routes = ["uci a uti", "UCI A UTI", "UTI A UCI", "URGENCIA A SALA A B", "no route"]
    land(
        data_dir,
        ap_raw=[
            {"sn_equipo": "a", "fecha": "1/1/2025", "unidad_que_entrega": route}
            for route in routes
        ],
    )
    custody_df = reports.loan_custody(spark, data_dir).select(
        "handover_no", "to_unit", "chain_broken"
    )
    assert_rows(
        custody_df, [(1, "UTI", False), (2, "UCI", False), (3, "SALA A B", True)]
    )
    flows_df = reports.loan_flows(spark, data_dir).select(
        "from_unit", "loans", "net_loans"
    )
    assert_rows(flows_df, [("UCI", 2, 1), ("UTI", 1, -1), ("URGENCIA", 1, 1)])


def test_search_matches_whole_words_and_returns_latest_match(spark, data_dir):
    visits = [
        *make_dated_rows("1/1/2025", actividad="a: batería sin carga"),
        *make_dated_rows("2/1/2025", actividad="c: CARGA/BATERÍA"),
        *make_dated_rows("2/1/2025", actividad="b: carga bateria"),
        *make_dated_rows("3/1/2025", actividad="cargador de batería"),
    ]
    matches_df = ledger.narrative_search(spark, land(data_dir, hdv_im_raw=visits))
    assert_rows(matches_df, [("h1", "A", 2, datetime(2025, 1, 2), "b: carga bateria")])


def test_rejected_rows_are_quarantined_with_raw_values(spark, data_dir, out_dir):
    cases = {
        "no_serial": ("NA", None),
        "no_token": (" / ", None),
        "no_date": ("a", " "),
        "bad_date": ("a", "ayer"),
    }
    rows = [
        {"numero": reason, "serie": serial, "fecha": day}
        for reason, (serial, day) in cases.items()
    ]
    quality.rejected_rows(
        spark, land(data_dir, ae_raw=[*rows, *make_dated_rows("1/1/2025")]), out_dir
    )
    quarantine_df = spark.read.parquet(str(out_dir / "quarantine")).select(
        "reason", "cells.numero", "cells.serie"
    )
    assert_rows(
        quarantine_df,
        [(reason, reason, serial) for reason, (serial, _) in cases.items()],
    )


def test_repair_is_attributed_to_latest_visit_one_to_thirty_days_earlier(
    spark, data_dir
):
    plan = [{"serie": "a", "proveedor": "p"}, {"serie": "b"}]
    visits = make_dated_rows(
        "1/1/2025", "1/3/2025", "1/5/2025", "1/7/2025", "5/7/2025", tipo=PREVENTIVE
    )
    repairs = make_repair_orders(
        "31/1/2025", "1/4/2025", "1/5/2025", "6/7/2025", "7/7/2025"
    )
    land(data_dir, pmp_im_raw=plan, hdv_im_raw=visits, ot2025_raw=repairs)
    rates_df = reports.failures_after_preventive(spark, data_dir)
    assert_rows(rates_df, [("", "P", 1, 5, 2, 0.4), ("", "", 1, 0, 0, None)])


def test_risk_followup_covers_180_days_before_and_after_excluding_assessment_date(
    spark, data_dir
):
    assessed_on = date(2024, 7, 1)
    repairs = make_repair_orders(
        *(assessed_on + timedelta(offset) for offset in (-181, -180, 0, 1, 1, 180, 181))
    )
    risks = [
        *make_dated_rows("1/7/2024", criticidad=" alta"),
        *make_dated_rows("1/7/2024", serie="b"),
        *make_dated_rows("1/7/2024", serie=" "),
    ]
    land(
        data_dir,
        amfe_raw=risks,
        ot2025_raw=[*repairs, *make_repair_orders("1/1/2030", serials="b")],
    )
    followup_df = reports.risk_followup(spark, data_dir).drop(
        "row_id", "site", "serie", "assessed_on", "estado"
    )
    assert_rows(
        followup_df, [("ALTA", 1, 2, date(2024, 7, 2)), (None, 0, 0, date(2030, 1, 1))]
    )


def test_spike_requires_five_failures_and_over_three_times_trailing_average(
    spark, data_dir
):
    counts = {
        "a": {(2019, 1): 20, (2020, 1): 5},
        "b": {(2019, 1): 19, (2020, 1): 5},
        "c": {(2019, 1): 9, (2020, 2): 4},
    }
    repairs = [
        row
        for serial in counts
        for month, count in counts[serial].items()
        for row in make_repair_orders(
            *(date(*month, day + 1) for day in range(count)), serials=serial
        )
    ]
    land(
        data_dir,
        catastro_raw=[{"serie": serial, "modelo": serial} for serial in counts],
        ot2025_raw=repairs,
    )
    assert_rows(
        reports.failure_spikes(spark, data_dir).select(
            "modelo", "failures", "baseline", "spike"
        ),
        [("A", 5, 20 / 12, False), ("B", 5, 19 / 12, True), ("C", 4, 0.0, False)],
    )


def test_time_between_failures_is_computed_per_device_within_period(spark, data_dir):
    inventory = [
        {"serie": serial, "marca": brand}
        for serial, brand in zip("abcd", ["m ", "M", "m", None])
    ]
    repairs_a = make_repair_orders(
        "31/12/2018", "1/1/2019", "1/1/2019", "2/1/2019", "4/1/2019", "8/1/2019"
    )
    repairs_b = make_repair_orders(
        "18/12/2025", "31/12/2025", "1/1/2026", serials="b unknown"
    )
    models_df = reports.model_reliability(
        spark,
        land(data_dir, catastro_raw=inventory, ot2025_raw=[*repairs_a, *repairs_b]),
    )
    assert_rows(
        models_df, [("M", "", 3, 2, 6, 5.0, 3.0), ("", "", 1, 0, 0, None, None)]
    )


def test_failure_on_transfer_date_is_attributed_to_last_unit_of_day(spark, data_dir):
    locations = {
        "1/12/2025": "uci",
        "11/12/2025 8:00": "passed",
        "11/12/2025 9:00": None,
        "21/12/2025": "UCI",
    }
    surveys = [
        row
        for day, unit in locations.items()
        for row in make_dated_rows(day, recinto_sector=unit)
    ]
    repairs = make_repair_orders(
        "30/11/2025", "10/12/2025", "11/12/2025", "11/12/2025", "31/12/2025", "1/1/2026"
    )
    rates_df = reports.unit_failure_rates(
        spark, land(data_dir, catastro_raw=surveys, ot2025_raw=repairs)
    )
    assert_rows(
        rates_df, [("h1", "UCI", 1, 21, 2, 730 / 21), ("h1", "", 1, 10, 1, 36.5)]
    )


def test_compliance_evidence_requires_preventive_visit_in_plan_year(spark, data_dir):
    plan = [
        {"serie": serial, "estado": state}
        for serial, state in zip("abcd", ["realizado", "REALIZADO", "x", None])
    ]
    visits = [
        *make_dated_rows("1/1/2025", "2/1/2025", tipo=PREVENTIVE),
        *make_dated_rows("31/12/2024", serie="b", tipo=PREVENTIVE),
        *make_dated_rows("1/6/2025", serie="b", tipo=CORRECTIVE),
        *make_dated_rows("31/12/2025", serie="c", tipo=PREVENTIVE),
    ]
    compliance_df = reports.plan_compliance(
        spark, land(data_dir, pmp_im_raw=plan, hdv_im_raw=visits)
    )
    assert_rows(compliance_df.drop("categoria"), [("h1", "", 4, 2, 2, 1, 0.5)])


def land_two_devices(data_dir):
    return land(
        data_dir,
        catastro_raw=[{"serie": "a"}, {"serie": "idle"}],
        pmp2025_raw=[{"serie": "a", "categoria": "EC", "situacion_lpf": "hecho"}],
        hdv_im_raw=make_dated_rows("31/12/2024 23:00", tipo=PREVENTIVE) * 2
        + make_dated_rows("1/1/2025", serie=None),
        ot2025_raw=make_repair_orders("1/1/2025 1:00", serials="a b"),
        ae_raw=make_dated_rows("1/1/2025 1:00", numero="0"),
        amfe_raw=[
            *make_dated_rows("1/1/2025", criticidad="baja"),
            *make_dated_rows("1/1/2025", "1/1/2020", criticidad="alta"),
        ],
    )


def test_overview_counts_distinct_events_and_includes_idle_devices(spark, data_dir):
    overview_df = reports.asset_overview(spark, land_two_devices(data_dir))
    active_row = (
        "A",
        CRITICAL,
        "HECHO",
        3,
        1,
        datetime(2025, 1, 1, 1),
        datetime(2024, 12, 31, 23),
        3,
        "ALTA",
    )
    idle_row = ("IDLE", None, None, 0, 0, None, None, 0, None)
    assert_rows(
        overview_df.drop("site", "equipo", "marca", "modelo", "recinto_sector"),
        [active_row, idle_row],
    )


def test_timeline_counts_calendar_days_and_breaks_ties_by_key(spark, data_dir):
    timeline_df = ledger.asset_timeline(spark, land_two_devices(data_dir)).filter(
        "serie = 'A'"
    )
    assert_rows(
        timeline_df.select(
            "event_no", "tipo", "copies", "previous_tipo", "days_since_previous"
        ),
        [
            (1, PREVENTIVE, 2, None, None),
            (2, "ENTREGA", 1, PREVENTIVE, 1),
            (3, "ORDEN DE TRABAJO", 1, "ENTREGA", 0),
        ],
    )


def test_rollup_sums_events_and_counts_distinct_devices_per_grain(spark, data_dir):
    december = (0, 0, 0, 0, 2, 0, 0, 1)
    january = (1, 0, 0, 2, 0, 0, 1, 2)
    total = (1, 0, 0, 2, 2, 0, 1, 2)
    expected = [
        ("month", "h1", 2024, 12, *december),
        ("month", "h1", 2025, 1, *january),
        ("year", "h1", 2024, None, *december),
        ("year", "h1", 2025, None, *january),
        ("site", "h1", None, None, *total),
        ("all", None, None, None, *total),
    ]
    assert_rows(ledger.activity_rollup(spark, land_two_devices(data_dir)), expected)


def test_reports_from_stored_ledger_match_reports_from_sources(
    spark, data_dir, out_dir, tmp_path
):
    ledger.equipment_ledger(spark, land_two_devices(data_dir), out_dir)
    rollup_df = ledger.activity_rollup(
        spark, tmp_path / "nothing", stored_ledger=out_dir / "ledger"
    )
    assert row_multiset(rollup_df) == row_multiset(
        ledger.activity_rollup(spark, data_dir)
    )
    compliance_df = reports.plan_compliance(
        spark, data_dir, 2024, stored_ledger=out_dir / "ledger"
    )
    assert_rows(compliance_df.select("evidenced"), [(1,)])


def test_duplicate_keys_conflict_when_time_narrative_or_raw_document_differs(
    spark, data_dir
):
    rows = [
        *make_dated_rows(
            "1/1/2025",
            "2025-01-01",
            "2/1/2025",
            "2/1/2025 8:00",
            "3/1/2025",
            "4/1/2025",
            "5/1/2025",
            numero="d",
        ),
        *make_dated_rows("3/1/2025", numero="D"),
        *make_dated_rows("4/1/2025", numero="d", observacion=" "),
        *make_dated_rows("5/1/2025", numero="d", site="h2"),
    ]
    collisions_df = quality.key_collisions(spark, land(data_dir, ae_raw=rows))
    variants = {1: 1, 2: 2, 3: 2, 4: 2}
    assert_rows(
        collisions_df,
        [
            ("h1", f"2025-01-0{day}_A_D_ENTREGA", 2, 1, n, n > 1)
            for day, n in variants.items()
        ],
    )


def test_date_quality_classifies_dates_by_matching_format(spark, data_dir):
    unparseable = [None, "NA", " ", "ayer", "31/2/2025"]
    parseable = [
        "1/13/2024",
        "12/11/2024",
        "11/11/2024",
        "13/11/2024",
        "2024-02-03",
        "2025-06-01 23:59",
        "2025-06-02",
    ]
    quality_df = quality.date_quality(
        spark, land(data_dir, cs_raw=make_dated_rows(*unparseable, *parseable))
    )
    assert_rows(quality_df, [("cs_raw", "h1", 12, 3, 2, 7, 1, 1, 1)])


def test_header_check_prefers_exact_match_over_earlier_normalized_match(
    spark, data_dir
):
    header = ["serie ", None, "SERIE", "Fecha", "OBSERVACION"]
    land(data_dir, online_rows=[{"sheet": "AE", "row_no": 1, "cells": header}])
    expected = [
        ("N°", True, "absent", None, 0, True),
        ("FECHA", True, "respelled", 4, 1, True),
        ("SERIE", True, "exact", 3, 2, False),
        ("OBSERVACIÓN", False, "absent", None, 0, False),
    ]
    assert_rows(sites.header_check(spark, data_dir).drop("site", "sheet"), expected)


def test_top_errors_breaks_ties_by_first_occurrence(spark, data_dir):
    reasons = ["z", "y", "x", "w", "first: v ", "u", "second: v"]
    sheets = [(f"eq{n}", reason) for n, reason in enumerate(reasons)]
    land(data_dir, sheet_rows=sheet_rows("h1", index_sheet(*dict(sheets)), *sheets))
    expected = [
        (1, "v", 2, 11),
        *((n + 2, f"Error inesperado - {reasons[n]}", 1, n + 7) for n in range(4)),
    ]
    assert_rows(workbooks.top_errors(spark, data_dir).drop("workbook"), expected)


def test_work_order_audit_reports_each_outcome(spark, data_dir):
    close_date = date(2025, 1, 5)
    day_before = date(2025, 1, 4)
    orders = [order(ot, closed="5/1/2025", serials="a a unvisited") for ot in (1, 2, 3)]
    orders += [order(4), order(5, closed="5/1/2025", serials="b"), order(6)]
    visit_dates = {
        "ot 1 ": ["4/1/2025", "5/1/2025"],
        "OT 2": ["4/1/2025"],
        "OT3": ["5/1/2025"],
    }
    visit_dates |= dict.fromkeys(["OT 03", "OT 4", "OT 5"], ["5/1/2025"])
    visits = [
        row
        for document, dates in visit_dates.items()
        for row in make_dated_rows(*dates, documento=document)
    ]
    expected = [
        ("1", day_before, close_date, "agree"),
        ("2", day_before, close_date, "date_differs"),
        ("3", None, close_date, "not_cited"),
        ("03", close_date, None, "no_order"),
        ("4", close_date, None, "still_open"),
        ("5", close_date, close_date, "other_device"),
    ]
    audit_df = quality.work_order_audit(
        spark, land(data_dir, ot2025_raw=orders, hdv_im_raw=visits)
    )
    assert_rows(audit_df, [("h1", "A", *row) for row in expected])
