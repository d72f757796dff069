"""Tests for shared storage, append and merge tables, and upsert jobs."""

from datetime import date, datetime
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest

from bitacora import storage
from bitacora.jobs import upserts
from bitacora.operators.ordering import keep_last
from bitacora.sources import batch_tables
from bitacora.sources.batch_tables import AppendTable, MergeTable
from tests.support.frames import assert_rows, assert_same_tables, make_df
from tests.support.landed import land
from tests.support.stated import SqlReference

SCHEMA = "key string, version int"
keep_latest_version = partial(keep_last, keys=["key"], order=["version"])


def fake_cluster_session(conf):
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def stop_before_marking(*_, **__):
    raise OSError("stopped with the files written")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert (
        storage.shared_folder(
            fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_folder(fake_cluster_session({}))


def test_materialize_writes_to_shared_folder(spark):
    shared_dir = storage.shared_folder(spark).removeprefix("file:")
    assert all(
        shared_dir in path for path in storage.materialize(spark.range(3)).inputFiles()
    )


def test_append_is_idempotent_and_atomic(spark, out_dir, monkeypatch):
    table = AppendTable(spark, out_dir)
    table.append(make_df(spark, SCHEMA, [("a", 0)]), 0)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(storage, "mark_finished", stop_before_marking)
        table.append(make_df(spark, SCHEMA, [("half", 1)]), 1)
    assert_rows(table.read(), [("a", 0)])

    table.append(make_df(spark, SCHEMA, [("b", 1)]), 1)
    assert_rows(table.append(make_df(spark, SCHEMA, [("again", 1)]), 1), [("b", 1)])
    assert_rows(table.read(), [("a", 0), ("b", 1)])
    [uncommitted_dir] = out_dir.glob("_superseded/*/*")
    assert_rows(spark.read.parquet(str(uncommitted_dir)), [("half", 1)])


@pytest.mark.parametrize(
    "small_bytes", [0, 1 << 20], ids=["with change sets", "always rewritten"]
)
def test_upsert_handles_failures_replays_and_late_batches(
    spark, out_dir, monkeypatch, small_bytes
):
    table = MergeTable(spark, out_dir, keep_latest_version, small_bytes)
    table.upsert(make_df(spark, SCHEMA, [("a", 1), ("b", 2)]))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(storage, "mark_finished", stop_before_marking)
        table.upsert(make_df(spark, SCHEMA, [("a", 9)]))
    assert_rows(table.read(), [("a", 1), ("b", 2)])

    for batch in [[("a", 3), ("c", 1)], [("a", 3), ("c", 1)], [("b", 1)], []]:
        table.upsert(make_df(spark, SCHEMA, batch))
        assert_rows(table.read(), [("a", 3), ("b", 2), ("c", 1)])
    assert any(out_dir.glob("*-changes")) == (small_bytes == 0)
    active_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    assert table.superseded() and active_dirs.isdisjoint(
        Path(directory).name for directory in table.superseded()
    )


def test_merge_table_refreshes_cached_listing_only_after_external_write(
    spark, out_dir, monkeypatch
):
    writer = MergeTable(spark, out_dir, keep_latest_version)
    reader = MergeTable(spark, out_dir, keep_latest_version)
    writer.upsert(make_df(spark, SCHEMA, [("a", 1)]))
    assert_rows(reader.read(), [("a", 1)])
    with monkeypatch.context() as patch:
        patch.delattr(storage, "finished_children")
        writer.upsert(make_df(spark, SCHEMA, [("a", 2)]))
        assert_rows(writer.read(), [("a", 2)])
    assert_rows(reader.read(), [("a", 2)])


@pytest.mark.parametrize(
    "name", ["ledger_upsert", "inventory_upsert", "work_order_upsert", "plan_upsert"]
)
def test_upsert_jobs_are_idempotent_across_batch_counts(
    spark, small_dir, out_dir, monkeypatch, name
):
    monkeypatch.setattr(batch_tables, "SMALL_TABLE_BYTES", 0)
    job = getattr(upserts, name)
    job(spark, small_dir, out_dir, batches=3)
    assert_same_tables(
        job(spark, small_dir, out_dir, batches=1).toArrow(),
        SqlReference(small_dir).table(name),
    )
    assert any(out_dir.rglob("*-changes"))


def test_upserts_keep_latest_inventory_by_survey_date_and_order_by_load_time(
    spark, tmp_path, out_dir
):
    first_dir = land(
        tmp_path / "first",
        catastro_raw=[{"serie": "a", "fecha": "1/1/2025", "recinto": "new"}],
        ot2025_raw=[
            {"ot": "1", "fecha_ingreso": "1/1/2025", "fecha_cierre": "3/1/2025"}
        ],
    )
    late_load = {"loaded_at": datetime(2026, 1, 1)}
    second_dir = land(
        tmp_path / "second",
        catastro_raw=[
            late_load | {"serie": "A ", "fecha": "1/1/2020", "recinto": "old"},
            late_load | {"serie": "a"},
        ],
        ot2025_raw=[late_load | {"ot": " 1", "fecha_ingreso": "2/1/2025"}],
    )
    for input_dir in (first_dir, second_dir):
        inventory = upserts.inventory_upsert(spark, input_dir, out_dir, batches=1)
        orders = upserts.work_order_upsert(spark, input_dir, out_dir, batches=1)
    assert_rows(inventory.select("serie", "recinto"), [("A", "new")])
    assert_rows(
        orders.select("ot", "opened", "closed"), [("1", date(2025, 1, 2), None)]
    )
