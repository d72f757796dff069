"""Tests for linking events to devices and building the maintenance calendar, with minimal data for each rule."""

from datetime import date

from bitacora.jobs import reports
from tests.support.frames import assert_rows, row_multiset
from tests.support.landed import land
from tests.support.workbooks import index_sheet, sheet_rows


def test_calendar_schedules_visits_around_planned_month_and_preserves_other_years(
    spark, data_dir, out_dir
):
    schedules = [
        ("cuatrimestral", "septiembre"),
        ("mensual", "cuando sea"),
        ("anual", "setiembre"),
        ("a veces", "enero"),
    ]
    plan = [
        {"serie": str(n), "frecuencia": frequency, "fp": month}
        for n, (frequency, month) in enumerate(schedules)
    ]
    land(
        data_dir,
        pmp_im_raw=[*plan, plan[0] | {"serie": "retired", "estado": "de baja"}],
    )

    calendar_df = reports.preventive_calendar(spark, data_dir, out_dir)
    expected = [
        *(
            ("0", visit_no, date(2026, month, 1), "scheduled")
            for visit_no, month in enumerate([1, 5, 9], 1)
        ),
        *(("1", month, date(2026, month, 1), "scheduled") for month in range(1, 13)),
        ("2", 0, None, "unknown_month"),
        ("3", 0, None, "unknown_frequency"),
    ]
    next_year_df = reports.preventive_calendar(spark, data_dir, out_dir, year=2027)
    assert_rows(
        calendar_df.select("serie", "visit_no", "visit_month", "status"), expected
    )
    assert set(row_multiset(next_year_df.selectExpr("year(visit_month)"))) == {
        (2027,),
        (None,),
    }
