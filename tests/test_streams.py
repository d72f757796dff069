"""Tests for streaming jobs under restarts, micro-batch replays and out-of-order input."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from operator import itemgetter

import pytest

from bitacora import storage
from bitacora.jobs import streams, workbooks
from bitacora.jobs.tables import Tables
from bitacora.sources import batch_tables
from bitacora.sources.batch_tables import AppendTable
from bitacora.sources.templates import DELIVERIES, DISPATCHES, PLANS, WORK_ORDERS
from bitacora.sources.uploads import UPLOADS_SCHEMA
from bitacora.streaming import boards, intake
from bitacora.streaming.events import alert_on_critical
from bitacora.streaming.flow import STATE_SETTINGS
from bitacora.streaming.landing import read_landing, read_table_stream
from tests.support.frames import assert_rows, assert_same_tables, row_multiset
from tests.support.landed import COLUMNS, land, read_rows, upload, write_rows
from tests.support.stated import SqlReference
from tests.support.workbooks import device_sheet, index_sheet, xlsx_file

JOBS = [name for name in vars(streams) if name.startswith("stream_")]


def remove_last_commits(out_dir):
    """Delete each query's last commit to force a replay, simulating a crash between batch write and commit."""
    for commits_dir in out_dir.glob("_progress/*/commits"):
        commit_files = sorted(
            commits_dir.glob("[0-9]*"), key=lambda path: int(path.name)
        )
        for path in (
            commit_files[-1],
            *commits_dir.glob(f".{commit_files[-1].name}.crc"),
        ):
            path.unlink()


@pytest.fixture(scope="module")
def resumed(spark, small_dir, tmp_path_factory):
    """Run each job on the newer half of the rows, then restart it with the older half added.

    Return a future of (output directory, first result, final result) per job name.
    Dashboard tables are forced to write batches as change sets, as they would at scale.
    """
    job_dirs = {name: tmp_path_factory.mktemp(name) for name in JOBS}

    def split_rows(table):
        rows = read_rows(small_dir, table)
        if table in [plan.table for plan in PLANS]:
            return rows, []
        rows.sort(
            key=lambda row: row.get("loaded_at") or row["modified_at"], reverse=True
        )
        return rows[: len(rows) // 2], rows[len(rows) // 2 :]

    tables = {
        table: split_rows(table) for table in COLUMNS if not table.endswith("_rows")
    }

    def run_job(name):
        data_dir = job_dirs[name] / "data"
        out_dir = job_dirs[name] / "out"
        results = []
        for half in (0, 1):
            for table, rows in tables.items():
                write_rows(
                    data_dir / f"{table}.parquet" / f"{half}.parquet", table, rows[half]
                )
            remove_last_commits(out_dir)
            results.append(getattr(streams, name)(spark, data_dir, out_dir).toArrow())
        return out_dir, *results

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(batch_tables, "SMALL_TABLE_BYTES", 0)
        return {name: pool.submit(run_job, name) for name in JOBS}


@pytest.fixture(scope="module")
def stated(small_dir):
    return SqlReference(small_dir)


def test_rejected_rows_are_quarantined_exactly_once(spark, resumed, stated):
    quarantine = spark.read.parquet(
        str(resumed["stream_ledger_ingest"].result()[0] / "quarantine")
    )
    rejects = [
        row for row in stated.records("rejected_rows") if row["source"] != "amfe_raw"
    ]
    expected = [(row["source"], row["row_id"], row["reason"]) for row in rejects]
    assert_rows(quarantine.select("source", "row_id", "reason"), expected)


def test_events_are_emitted_exactly_once_and_never_updated(resumed, stated):
    initial, final = (
        table.to_pylist() for table in resumed["stream_unique_events"].result()[1:]
    )
    events = stated.records("high_index_history")
    for event in events:
        event["event_day"] = event.pop("fecha").date()
    assert all(row in final for row in initial) and all(row in events for row in final)
    key = itemgetter("site", "id_unico")
    assert sorted(map(key, final)) == sorted(set(map(key, events)))


def test_workbooks_are_logged_and_stored_exactly_once(
    spark, resumed, small_dir, data_dir, tmp_path
):
    out_dir, _, log = resumed["stream_workbook_intake"].result()
    workbooks.workbook_scan(spark, small_dir, tmp_path)
    reference = SqlReference(
        land(data_dir, sheet_rows=read_rows(tmp_path, "sheet_rows"))
    )
    history, errors = (
        AppendTable(spark, out_dir / name).read().toArrow()
        for name in ("history", "errors")
    )

    status_columns = ["workbook", "status"]
    assert_same_tables(
        log.select(status_columns),
        reference.table("workbook_validation").select(status_columns),
    )
    assert_same_tables(
        log.drop_columns(["status", "modified_at"]), reference.table("run_summary")
    )
    assert_same_tables(history, reference.table("workbook_history"))
    assert_same_tables(errors, reference.table("error_report").drop_columns("entry_no"))


def test_open_order_counts_track_closed_reassigned_and_reopened_orders(
    spark, data_dir, out_dir
):
    flow = boards.count_open_orders(
        {WORK_ORDERS: read_landing(spark, data_dir, WORK_ORDERS.schema)}, out_dir
    )
    [query] = flow.start(processingTime="100 milliseconds")

    def process_order(row_id, ot, unit, opened, closed=None):
        row = {
            "row_id": row_id,
            "ot": ot,
            "servicio": unit,
            "fecha_ingreso": opened,
            "fecha_cierre": closed,
        }
        write_rows(data_dir / "_arriving", WORK_ORDERS.table, [row])
        (data_dir / "_arriving").rename(data_dir / f"{row_id}.parquet")
        query.processAllAvailable()
        return sorted(row_multiset(flow.read().drop("site")))

    try:
        assert process_order(1, "1", "uci", "1/1/2025") == [
            ("UCI", 1, 0, date(2025, 1, 1))
        ]
        assert process_order(2, "2", "uci", "2/1/2025") == [
            ("UCI", 2, 0, date(2025, 1, 1))
        ]
        assert process_order(4, "1", "uci", "1/1/2025", "9/1/2025") == [
            ("UCI", 1, 1, date(2025, 1, 2))
        ]
        assert process_order(3, "1", "overtaken", "1/1/2025") == [
            ("UCI", 1, 1, date(2025, 1, 2))
        ]
        assert process_order(5, "2", None, None) == [
            ("", 1, 0, None),
            ("UCI", 0, 1, None),
        ]
        assert process_order(6, "1", None, "1/1/2025") == [("", 2, 0, date(2025, 1, 1))]
        [state] = [
            progress for progress in query.recentProgress if progress.numInputRows
        ][-1].stateOperators
        assert (state.numRowsTotal, state.numRowsUpdated) == (2, 1)
    finally:
        query.stop()


def test_small_batch_updates_only_affected_order_state_buckets(
    spark, data_dir, out_dir
):
    def run_batch(orders, buckets):
        write_rows(data_dir / f"{buckets}.parquet", WORK_ORDERS.table, orders)
        input_streams = {WORK_ORDERS: read_landing(spark, data_dir, WORK_ORDERS.schema)}
        flow = boards.count_open_orders(input_streams, out_dir, buckets)
        [query] = flow.start(availableNow=True)
        query.awaitTermination()
        [state] = query.recentProgress[0].stateOperators
        return (
            state.numRowsTotal,
            state.numRowsUpdated,
            *row_multiset(flow.read(), "open_orders", "closed_orders"),
        )

    assert run_batch([{"ot": str(number)} for number in range(900)], buckets=8) == (
        8,
        8,
        (900, 0),
    )
    assert run_batch(
        [{"ot": "7", "row_id": 999, "fecha_cierre": "9/1/2025"}], buckets=5
    ) == (8, 1, (899, 1))


def test_workbook_batches_leave_no_temporary_tables(
    spark, data_dir, out_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(storage, "shared_folder", lambda _: str(tmp_path / "shared"))
    content = xlsx_file(index_sheet("eq"), device_sheet("eq", "visit"))
    for number in range(3):
        write_rows(
            data_dir / f"{number}.parquet",
            "source_files",
            [upload(f"h1/{number}.xlsx", content)],
        )
    log = intake.ingest_workbook_stream(
        read_landing(spark, data_dir, UPLOADS_SCHEMA, bytes_per_batch=1), out_dir
    ).catch_up()
    assert_rows(log.select("status", "history_rows"), [("ok", 1)] * 3)
    assert len(list(out_dir.glob("log/*"))) == 3 and not list(
        (tmp_path / "shared").iterdir()
    )


def test_single_file_source_splits_into_micro_batches_and_rejects_changes(
    spark, data_dir, out_dir
):
    delivery = {"fecha": "5/3/2024", "serie": "a"}
    counts = streams.stream_daily_activity(
        spark, land(data_dir, ae_raw=[delivery] * 9), out_dir
    )
    assert_rows(counts.select("events", "late_events"), [(9, 9)])
    assert len(list(out_dir.glob("_progress/board/commits/[0-9]*"))) == 3
    assert any(out_dir.rglob("*.changelog"))
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)

    land(data_dir, ae_raw=[delivery] * 99)
    with pytest.raises(ValueError, match="has changed"):
        read_table_stream(
            spark,
            str(data_dir / "ae_raw.parquet"),
            DELIVERIES.schema,
            str(out_dir / "pieces/ae_raw"),
        )


def test_critical_device_alerts_avoid_broadcast_join(spark, data_dir, out_dir):
    plan_rows = [
        {"serie": "a100", "categoria": "EC"},
        {"serie": "b200", "categoria": "ER"},
    ]
    land(
        data_dir,
        pmp2025_raw=plan_rows,
        cs_raw=[{"serie": "a100 b200", "fecha": "5/3/2024"}] * 40,
    )
    dispatches = {
        DISPATCHES: read_landing(spark, data_dir / "cs_raw*", DISPATCHES.schema)
    }
    flow = alert_on_critical(dispatches, str(out_dir), Tables(spark, data_dir).plan)
    (query,) = flow.start(availableNow=True)
    query.awaitTermination()
    executed_plan = query._jsq.explainInternal(False)
    assert "SortMergeJoin" in executed_plan and "Broadcast" not in executed_plan
    assert_rows(flow.read().select("serie", "sent_on"), [("A100", date(2024, 3, 5))])
