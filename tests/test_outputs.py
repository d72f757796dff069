"""Test that the last good output survives failed writes, corrupt sources and bad uploads. All faults are simulated."""

import shutil
import string
from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql.functions import col, explode, lit, raise_error, when

from bitacora import storage
from bitacora.jobs import sites, worksheets
from bitacora.operators import grids
from bitacora.session import run_concurrently
from bitacora.sources import damage, mounted_files, text_files
from bitacora.sources.csv_tables import read_written_csv, write_csv
from bitacora.sources.folders import read_table, write_table
from bitacora.sources.templates import TEMPLATES
from tests.support.frames import (
    assert_rows,
    row_multiset,
    make_df,
    part_files,
    read_output,
)
from tests.support.landed import land, corrupt_parquet_page, upload
from tests.support.uploads import reference_upload_report, reference_file_status

WRITERS = {
    "csv": write_csv,
    "parquet": write_table,
    "text": lambda df, path: text_files.write_text_files(df, path, ["site"]),
}
READERS = {
    "csv": lambda spark, path: read_written_csv(
        spark, str(path), "site string, row_no long, line string"
    ),
    "parquet": lambda spark, path: read_table(spark, path.parent, path.stem),
    "text": lambda spark, path: text_files.read_text_files(
        spark, str(path), ["site"]
    ).selectExpr("explode(regexp_extract_all(text, '.+', 0)) AS line"),
}


def lines(spark, text, failing_at=-1):
    line = (
        when(col("id") == failing_at, raise_error(lit("the disk is full")))
        .otherwise(text)
        .alias("line")
    )
    return spark.range(400, numPartitions=4).select(
        lit("a").alias("site"), col("id").alias("row_no"), line
    )


def read_part_bytes(directory):
    return {path.name: path.read_bytes() for path in part_files(directory)}


@pytest.mark.parametrize("write", WRITERS.values(), ids=WRITERS)
def test_output_is_replaced_only_after_successful_write(spark, out_dir, write):
    path = out_dir / "result"
    write(lines(spark, "first"), str(path))
    original = read_part_bytes(path)
    with pytest.raises(damage.READ_EXCEPTIONS) as exc_info:
        write(lines(spark, "second", failing_at=399), str(path))
    assert read_part_bytes(path) == original and [
        child.name for child in out_dir.iterdir()
    ] == ["result"]
    assert not damage.is_read_failure(exc_info.value)

    write(lines(spark, "third"), str(path))
    assert (
        read_part_bytes(path).keys().isdisjoint(original)
        and read_part_bytes(out_dir / "_superseded/result") == original
    )


@pytest.mark.parametrize("refused", ["/_staged-", "/_complete-"])
def test_failed_commit_rolls_back_to_previous_output(
    spark, out_dir, monkeypatch, refused
):
    write_csv(lines(spark, "first"), str(out_dir / "result"))
    original = read_part_bytes(out_dir / "result")
    rename = storage._rename

    def failing_rename(session, source, target):
        if refused in source:
            raise OSError("no permission")
        rename(session, source, target)

    monkeypatch.setattr(storage, "_rename", failing_rename)
    with pytest.raises(OSError):
        write_csv(lines(spark, "second"), str(out_dir / "result"))
    assert read_part_bytes(out_dir) == read_part_bytes(out_dir / "result") == original


@pytest.mark.parametrize("kind", WRITERS)
def test_crash_at_any_commit_step_leaves_complete_output(
    spark, out_dir, tmp_path, monkeypatch, kind
):
    write = WRITERS[kind]
    read = READERS[kind]
    rename = storage._rename
    snapshots = []
    write(lines(spark, "first"), str(out_dir / "result.parquet"))

    def rename_and_snapshot(session, source, target):
        rename(session, source, target)
        snapshots.append(
            shutil.copytree(out_dir, tmp_path / f"killed{len(snapshots)}")
            / "result.parquet"
        )

    with monkeypatch.context() as patch:
        patch.setattr(storage, "_rename", rename_and_snapshot)
        write(lines(spark, "second"), str(out_dir / "result.parquet"))

    for path, version in zip(snapshots, ["first", "second", "second"], strict=True):
        assert row_multiset(read(spark, path), "line") == {(version,): 400}
        with pytest.raises(damage.READ_EXCEPTIONS):
            write(lines(spark, "third", failing_at=399), str(path))
        assert read_part_bytes(path) == read_part_bytes(out_dir / "result.parquet")
        assert sorted(child.name for child in path.parent.iterdir()) == [
            "_superseded",
            "result.parquet",
        ]


def test_new_output_is_readable_when_commit_and_rollback_fail(
    spark, out_dir, monkeypatch
):
    path = str(out_dir / "result.parquet")
    rename = storage._rename
    write_table(lines(spark, "first"), path)

    def failing_rename(session, source, target):
        if target == path:
            raise OSError("no permission")
        rename(session, source, target)

    monkeypatch.setattr(storage, "_rename", failing_rename)
    with pytest.raises(OSError):
        write_table(lines(spark, "second"), path)
    assert row_multiset(read_table(spark, out_dir, "result"), "line") == {
        ("second",): 400
    }


def write_sheets(spark, path, site_names, text, failing_at=-1):
    """Write a four-block output for each site, with every record set to `text`."""
    df = (
        lines(spark, text, failing_at)
        .withColumn("site", explode(lit(site_names)))
        .withColumn("source", lit("ae"))
    )
    sheets_df = df.groupBy("site", "source").agg(
        lit(["version"]).alias("header"), grids.collect_block_ids()
    )
    text_files.write_csv_files(sheets_df, df, str(path), ["site", "source"])


def sheet_versions(spark, path):
    files_df = text_files.read_text_files(spark, str(path), ["site", "source"])
    return row_multiset(
        files_df.selectExpr(
            "site", "explode(regexp_extract_all(text, 'first|second|third', 0))"
        )
    )


def test_partition_overwrite_keeps_backup_and_preserves_other_sites(
    spark, out_dir, monkeypatch
):
    monkeypatch.setattr(grids, "ROWS_PER_BLOCK", 100)
    path = out_dir / "sheets"
    write_sheets(spark, path, ["a", "b"], "first")
    original_a = read_part_bytes(path / "site=a")
    original_b = part_files(path / "site=b")
    with pytest.raises(damage.READ_EXCEPTIONS):
        write_sheets(spark, path, ["a"], "second", failing_at=399)
    assert read_part_bytes(path / "site=a") == original_a
    assert sorted(child.name for child in out_dir.iterdir()) == [
        "sheets",
        "sheets_blocks",
    ]

    write_sheets(spark, path, ["a"], "third")
    assert sheet_versions(spark, path) == {("a", "third"): 400, ("b", "first"): 400}
    assert (
        read_part_bytes(out_dir / "_superseded/sheets") == original_a
        and part_files(path / "site=b") == original_b
    )


def test_refresh_applies_to_all_sites_after_crash_at_any_commit_step(
    spark, out_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(grids, "ROWS_PER_BLOCK", 100)
    rename = storage._rename
    snapshots = []
    refreshed_sites = ["a [1]: 100%*", "Ñuñoa"]
    write_sheets(spark, out_dir / "sheets", [refreshed_sites[0], "b"], "first")

    def rename_and_snapshot(session, source, target):
        rename(session, source, target)
        snapshots.append(
            shutil.copytree(out_dir, tmp_path / f"killed{len(snapshots)}") / "sheets"
        )

    with monkeypatch.context() as patch:
        patch.setattr(storage, "RENAMES_AT_ONCE", 1)
        patch.setattr(storage, "_rename", rename_and_snapshot)
        write_sheets(spark, out_dir / "sheets", refreshed_sites, "second")

    assert len(snapshots) == 5
    refreshed_counts = {(name, "second"): 400 for name in refreshed_sites}
    for path in snapshots:
        assert sheet_versions(spark, path) == refreshed_counts | {("b", "first"): 400}
        for sheet_dir in path.glob("*/source=*"):
            assert read_output(sheet_dir)[1] in ([["first"]] * 400, [["second"]] * 400)
        write_sheets(spark, path, ["b"], "third")
        assert sorted(read_output(path)[1]) == [["second"]] * 800 + [["third"]] * 400
        assert read_output(path.parent / "_superseded")[1] == [["first"]] * 800
        assert [child.name for child in path.parent.glob("_*")] == ["_superseded"]


def test_hadoop_calls_and_spark_file_listing_do_not_grow_with_site_count(
    spark, tmp_path, monkeypatch
):
    locate, calls = storage._locate, []
    monkeypatch.setattr(
        storage,
        "_locate",
        lambda session, path: calls.append(path) or locate(session, path),
    )

    def measure_refresh_io(num_sites):
        path = tmp_path / f"sheets{num_sites}"
        site_names = [f"s{i}" for i in range(num_sites)]
        write_sheets(spark, path, site_names, "first")
        calls.clear()
        write_sheets(spark, path, site_names, "second")
        sheets_df = make_df(
            spark, "site string, source string", [(name, "ae") for name in site_names]
        )
        counts_df = text_files.count_records(
            str(path), sheets_df, ["site", "source"], "records"
        )
        assert_rows(counts_df, [(name, "ae", 400) for name in site_names])
        return len(calls), len(counts_df.inputFiles())

    assert measure_refresh_io(30) == measure_refresh_io(2)


def test_outputs_match_on_mounted_and_remote_file_systems(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(grids, "ROWS_PER_BLOCK", 200)
    monkeypatch.setattr(mounted_files, "BYTES_PER_BATCH", 3000)
    site_names = ["a", "", "../b", "Ñuñoa", string.punctuation.replace("~", " ")]
    sheets_df = make_df(
        spark, "site string, source string", [(name, "ae") for name in site_names]
    )

    def refresh_and_read(path):
        write_sheets(spark, path, [*site_names[:-1], "other"], "first")
        write_sheets(spark, path, site_names[1:], '"señal\r\nperdida"')
        files = [
            (file.parent.relative_to(path), file.read_bytes())
            for file in part_files(path)
        ]
        rows = row_multiset(
            text_files.read_outputs_of(str(path), sheets_df, ["site", "source"]),
            "site",
            "source",
            "block",
            "text",
        )
        return files, rows, sorted(child.name for child in path.iterdir())

    mounted = refresh_and_read(tmp_path / "mounted")
    monkeypatch.setattr(storage, "mounted_path", lambda path: None)
    assert mounted == refresh_and_read(tmp_path / "remote") and (
        len(mounted[0]),
        len(mounted[1]),
    ) == (12, 10)


def test_mounted_writer_preserves_line_order_across_arrow_batches(spark, out_dir):
    keys = ["string(id div 12000) AS site", "string(id div 7000) AS block"]
    df = spark.range(25_000, numPartitions=1).selectExpr(
        *keys, "if(id % 5 = 0, NULL, concat('ñ', id)) AS line"
    )
    mounted_files.write_lines(df, str(out_dir), ["site", "block"])

    expected = defaultdict(str)
    for i in range(25_000):
        expected[out_dir / f"site={i // 12000}/block={i // 7000}"] += (
            f"ñ{i}\n" if i % 5 else "\n"
        )
    assert [
        (file.parent, file.read_text("utf-8")) for file in part_files(out_dir)
    ] == list(expected.items())


def test_write_table_can_overwrite_its_own_input(spark, out_dir):
    source_df = write_table(spark.range(3), str(out_dir / "numbers"))
    assert_rows(
        write_table(source_df.selectExpr("id + 1 AS id"), str(out_dir / "numbers")),
        [(1,), (2,), (3,)],
    )


def test_scratch_scope_cleans_up_only_its_own_directories(spark):
    outer_dir = storage.scratch_folder(spark)
    with storage.scratch_scope(spark):
        scoped_dirs = [
            storage.scratch_folder(spark),
            *run_concurrently(spark, [lambda: storage.scratch_folder(spark)]),
        ]
        assert all(storage.exists(spark, path) for path in scoped_dirs)
    assert [storage.exists(spark, path) for path in (outer_dir, *scoped_dirs)] == [
        True,
        False,
        False,
    ]


def test_table_with_corrupt_page_is_reported_missing_and_keeps_last_output(
    spark, data_dir, out_dir, monkeypatch
):
    rows = [
        {"fecha": "5/3/2024", "serie": f"s{i}", "sn_equipo": "s", "marca": "m"}
        for i in range(5)
    ]
    land(data_dir, ae_raw=rows, ap_raw=rows, cs_raw=rows)
    worksheets.run_all(spark, data_dir, out_dir)
    last_good_outputs = [
        read_part_bytes(out_dir / name) for name in ("ae_processed", "ap_processed")
    ]
    corrupt_parquet_page(data_dir / "ae_raw.parquet", "serie")
    # No cleaned output selects the brand column, so only a scan of all columns detects this corruption.
    corrupt_parquet_page(data_dir / "ap_raw.parquet", "marca")

    expected = [
        ("ae_raw", "missing", 0, 0),
        ("ap_raw", "missing", 0, 0),
        ("cs_raw", "ok", 5, 5),
    ]
    assert_rows(
        worksheets.tolerant_load(spark, data_dir).filter("status != 'empty'"),
        [row[:3] for row in expected],
    )
    monkeypatch.setattr(
        damage,
        "count_readable_rows",
        lambda _: pytest.fail("the failure itself tells the cause"),
    )
    assert_rows(
        worksheets.run_all(spark, data_dir, out_dir).filter("status != 'empty'"),
        expected,
    )
    assert [
        read_part_bytes(out_dir / name) for name in ("ae_processed", "ap_processed")
    ] == last_good_outputs


def test_page_checksums_detect_single_byte_corruption(spark, data_dir, tmp_path):
    make_df(spark, "serie string", [("ABC-123",)]).coalesce(1).write.parquet(
        str(tmp_path / "made"), compression="none"
    )
    content = part_files(tmp_path / "made")[0].read_bytes()
    (data_dir / "pmp_im_raw.parquet").write_bytes(
        content.replace(b"ABC-123", b"ABD-123", 1)
    )
    assert set(row_multiset(worksheets.tolerant_load(spark, data_dir), "status")) == {
        ("missing",)
    }


def reference_state(first_uploads, later_uploads, scratch_dir):
    """Compute the expected final state by replaying each sheet's uploads in order."""
    uploads = sorted(
        first_uploads + later_uploads,
        key=lambda u: (u["modified_at"], u.get("upload_id", -(2**63))),
    )
    sheets, valid_files = [], {}
    for site in {
        u["file_path"].split("/")[0] for u in uploads if "/" in u["file_path"]
    }:
        for template in TEMPLATES:
            history = [
                u for u in uploads if u["file_path"] == f"{site}/{template.table}.csv"
            ]
            statuses = [
                reference_file_status(template, u["file_bytes"])[0] for u in history
            ]
            valid = [u for u, status in zip(history, statuses) if status == "ok"]
            valid_files |= {u["file_path"]: u["file_bytes"] for u in valid}
            last_status = ["missing", *statuses][-1]
            good_at = valid[-1]["modified_at"] if valid else None
            sheets.append(
                (
                    (site, template.table),
                    (len(history), len(history) - len(valid), last_status, good_at),
                )
            )
    counts = {
        entry[:2]: entry[3:]
        for entry in reference_upload_report(valid_files, scratch_dir)
    }
    return [
        (*key, *stats, *counts.get(key, (0, 0)), bool(stats[3]) and stats[2] != "ok")
        for key, stats in sheets
    ]


def test_late_or_corrupt_uploads_and_partial_writes_preserve_outputs(
    spark, data_dir, out_dir, monkeypatch
):
    def ingest_uploads(*uploads):
        files = [
            upload(f"{site}/ae_raw.csv", content, datetime(2025, month, 1))
            for site, month, content in uploads
        ]
        state_df = sites.keep_last_good_outputs(
            spark, land(data_dir, source_files=files), out_dir, runs=1
        )
        return row_multiset(
            state_df.filter("uploads > 0").selectExpr(
                "site", "uploads", "month(good_at)", "rows_out", "stale"
            )
        )

    def read_stored_serials():
        return [row[3] for row in read_output(out_dir / "processed")[1]]

    old, new, undated = (
        f"N°,FECHA,SERIE\n1,{cells}\n"
        for cells in ("5/3/24,old", "5/3/24,new", "never,new")
    )
    ingest_uploads(*((site, 5, old) for site in "abcd"))
    second_batch = [("a", 6, new), ("b", 6, b"\xf1"), ("c", 1, new), ("d", 6, undated)]
    with monkeypatch.context() as patch, pytest.raises(damage.READ_EXCEPTIONS):
        failing_col = when(
            col("site") == "d", raise_error(lit("the disk is full"))
        ).otherwise(col("line"))
        in_folders = text_files._in_folders
        patch.setattr(
            text_files,
            "_in_folders",
            lambda df, keys: in_folders(df.withColumn("line", failing_col), keys),
        )
        ingest_uploads(*second_batch)
    assert read_stored_serials() == ["OLD"] * 4

    expected = [
        ("a", 2, 6, 1, False),
        ("b", 2, 5, 1, True),
        ("c", 2, 5, 1, False),
        ("d", 2, 6, 0, False),
    ]
    assert sorted(
        ingest_uploads(*second_batch)
    ) == expected and read_stored_serials() == ["NEW", "OLD", "OLD"]
