"""Utilities for shared cluster storage, accessed through the Hadoop FileSystem API unless it is mounted locally."""

import glob
import json
import os
import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from contextvars import ContextVar
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
FINISHED_RECORD = "_FINISHED"
SUPERSEDED_FOLDER = "_superseded"
NEW_PARTS_FOLDER = "_new"
RENAMES_AT_ONCE = 8

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def join(folder: str, *names: str) -> str:
    """Join path segments onto a folder on any file system."""
    return "/".join([str(folder).rstrip("/"), *names])


def literal(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def mounted_path(path: str) -> str | None:
    """Convert a :func:`qualify_path` result to a local OS path, or return None if it is not on a mounted file system.

    Direct system calls are much faster than going through Hadoop. Python and the JVM may encode non-ASCII names
    differently, so those paths also return None and are left to Hadoop.
    """
    match = re.fullmatch(r"file:(?://)?(/(?!/)[ -~]*)", str(path))
    return match[1] if match and os.name == "posix" else None


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    if local_path := mounted_path(path):
        return os.path.exists(local_path)
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file rather than a folder."""
    fs, hadoop_path = _locate(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def has_data_files(spark: SparkSession, folder: str) -> bool:
    """Check a folder recursively for data files, ignoring marker and hidden files. Stops at the first match."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return False
    files = fs.listFiles(hadoop_path, True)
    while files.hasNext():
        if not files.next().getPath().getName().startswith(("_", ".")):
            return True
    return False


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, as reported by Spark's file sources."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def modified_millis(spark: SparkSession, path: str) -> int:
    """Return the file's modification time in milliseconds since the Unix epoch."""
    fs, hadoop_path = _locate(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of the folder's contents."""
    fs, hadoop_path = _locate(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="bitacora-"))
    return sc.getCheckpointDir()


def _new_folder_path(spark: SparkSession, label: str) -> str:
    return join(shared_folder(spark), f"bitacora-{label}-{uuid.uuid4().hex}")


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a new folder path on shared storage."""
    return str(out_dir) if out_dir else _new_folder_path(spark, "output")


def _rename(spark: SparkSession, source: str, target: str) -> None:
    local_source = mounted_path(source)
    local_target = mounted_path(target)
    # Single files are renamed through Hadoop, which also moves their checksum files.
    if (
        local_source
        and local_target
        and os.path.isdir(local_source)
        and not os.path.exists(local_target)
    ):
        os.makedirs(os.path.dirname(local_target), exist_ok=True)
        os.rename(local_source, local_target)
        return
    fs, target_path = _locate(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(_locate(spark, source)[1], target_path):
        raise OSError(f"{source} could not be renamed to {target}")


def _pending_path(spark: SparkSession, path: str) -> str:
    """Return the path that holds a fully written output while the previous version is archived."""
    parent, _, name = qualify_path(spark, path).rpartition("/")
    return join(parent, f"_complete-{name}")


def _swap_path(spark: SparkSession, path: str) -> str:
    """Return the path that holds an output's pending and replaced partitions during a swap."""
    parent, _, name = qualify_path(spark, path).rpartition("/")
    return join(parent, f"_exchange-{name}")


def _superseded_path(spark: SparkSession, path: str) -> str:
    """Return a timestamped archive path for the output being replaced."""
    parent, _, name = qualify_path(spark, path).rpartition("/")
    return join(
        parent, SUPERSEDED_FOLDER, name, f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
    )


def _staging_path(spark: SparkSession, path: str) -> str:
    return join(
        qualify_path(spark, path).rpartition("/")[0], f"_staged-{uuid.uuid4().hex}"
    )


def archive_existing_output(spark: SparkSession, path: str) -> None:
    """Clear the path for a new write. Anything left by an interrupted job is archived like a replaced output."""
    if exists(spark, path):
        _rename(spark, path, _superseded_path(spark, path))


def _list_subfolders(spark: SparkSession, folder: str, depth: int) -> list[str]:
    """List the relative paths of the subfolders exactly ``depth`` levels deep."""
    if local_path := mounted_path(folder):
        return [
            name.rstrip("/")
            for name in glob.iglob(
                "*/" * depth, root_dir=local_path, include_hidden=True
            )
        ]
    fs, pattern = _locate(spark, join(literal(folder), *["*"] * depth))
    uris = (
        status.getPath().toString()
        for status in fs.globStatus(pattern)
        if status.isDirectory()
    )
    return ["/".join(uri.split("/")[-depth:]) for uri in uris]


def _publish_parts(spark: SparkSession, path: str) -> None:
    swap_dir = _swap_path(spark, path)
    metadata = read_finished_metadata(spark, swap_dir)
    if metadata is None:
        return
    output_dir = qualify_path(spark, path)
    pending_dir = join(swap_dir, NEW_PARTS_FOLDER)
    partitions = _list_subfolders(spark, pending_dir, metadata["depth"])

    def swap_partitions(worker_idx: int) -> None:
        for partition in partitions[worker_idx::RENAMES_AT_ONCE]:
            if exists(spark, join(output_dir, partition)):
                _rename(spark, join(output_dir, partition), join(swap_dir, partition))
            _rename(spark, join(pending_dir, partition), join(output_dir, partition))

    with ThreadPoolExecutor(RENAMES_AT_ONCE) as pool:
        list(pool.map(swap_partitions, range(RENAMES_AT_ONCE)))
    _rename(spark, swap_dir, _superseded_path(spark, path))


def _publish_whole(spark: SparkSession, path: str) -> None:
    pending_dir = _pending_path(spark, path)
    if not exists(spark, pending_dir):
        return
    archive_dir = _superseded_path(spark, path)
    try:
        if exists(spark, path):
            _rename(spark, path, archive_dir)
        _rename(spark, pending_dir, path)
    except BaseException:
        if exists(spark, archive_dir) and not exists(spark, path):
            _rename(spark, archive_dir, path)
        raise


def publish_pending(spark: SparkSession, path: str) -> None:
    """Publish any fully written output or partitions pending for ``path``. Only the path's writer may call this."""
    _publish_whole(spark, path)
    _publish_parts(spark, path)


def pending_parts_path(spark: SparkSession, path: str) -> str:
    """Return the folder of partitions left unpublished by a killed writer. It usually does not exist."""
    return join(_swap_path(spark, path), NEW_PARTS_FOLDER)


def readable_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, or its pending path if it is missing because the writer was killed just before publishing."""
    if not exists(spark, path) and exists(
        spark, pending_dir := _pending_path(spark, path)
    ):
        return pending_dir
    return str(path)


@contextmanager
def staged(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging folder next to ``path`` that replaces ``path`` once the write completes.

    Readers see the previous output until then, and it stays in place on failure. Previous outputs are never deleted:
    they are archived as ``_superseded/<name>/<time>`` next to the new one. Only one job may write to a path at a time.

    The staging folder is renamed to ``_complete-<name>`` before the previous output is moved. If the process is killed
    at any point, :func:`readable_path` still resolves to a complete output and the next write finishes publishing.
    """
    publish_pending(spark, path)
    pending_dir = _pending_path(spark, path)
    staging_dir = _staging_path(spark, path)
    try:
        yield staging_dir
        _rename(spark, staging_dir, pending_dir)
        staging_dir = pending_dir
        _publish_whole(spark, path)
    except BaseException:
        # Keep a fully written output if it is the only readable version.
        if staging_dir != pending_dir or exists(spark, path):
            fs, unpublished_path = _locate(spark, staging_dir)
            fs.delete(unpublished_path, True)
        raise


@contextmanager
def staged_parts(spark: SparkSession, path: str, depth: int) -> Iterator[str]:
    """Like :func:`staged`, but overwrite only the partitions that are written (the folders ``depth`` levels deep).

    Other partitions are neither modified nor listed. A single rename to ``_exchange-<name>`` commits all partitions: a
    write interrupted before it changes nothing, and one interrupted after it is completed by the next write. Meanwhile
    no partition is partially written, and its new version is either published or under :func:`pending_parts_path`.
    Replaced partitions are archived.
    """
    publish_pending(spark, path)
    staging_dir = _staging_path(spark, path)
    try:
        yield join(staging_dir, NEW_PARTS_FOLDER)
        mark_finished(spark, staging_dir, depth=depth)
        _rename(spark, staging_dir, _swap_path(spark, path))
    except BaseException:
        fs, unpublished_path = _locate(spark, staging_dir)
        fs.delete(unpublished_path, True)
        raise
    _publish_parts(spark, path)


def scratch_folder(spark: SparkSession) -> str:
    """Create a temporary folder on shared storage, deleted when its :func:`scratch_scope` or the application ends."""
    scope_dir = _scope_folder.get()
    path = (
        join(scope_dir, uuid.uuid4().hex)
        if scope_dir
        else _new_folder_path(spark, "scratch")
    )
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)
    if not scope_dir:
        fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the block when it exits.

    Work that repeats indefinitely, such as streaming micro-batches, must run in a scope and store results elsewhere.
    """
    folder = scratch_folder(spark)
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        fs, hadoop_path = _locate(spark, folder)
        fs.cancelDeleteOnExit(hadoop_path)
        fs.delete(hadoop_path, True)


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back, so it is computed only once.

    Unlike a cache, the table survives executor loss and truncates the lineage. It also gives Spark accurate size
    statistics, so a later join broadcasts it only if it really is small.
    """
    path = scratch_folder(df.sparkSession)
    df.write.mode("append").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_and_check(df: DataFrame, condition: Column) -> tuple[DataFrame, bool]:
    """Run :func:`materialize` and check in the same job whether any row matches the condition."""
    observation = Observation()
    materialized = materialize(
        df.observe(observation, count_if(condition).alias("rows"))
    )
    return materialized, observation.get["rows"] > 0


def write_metadata(spark: SparkSession, path: str, facts: dict) -> None:
    """Write metadata to a small JSON file."""
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(json.dumps(facts).encode())


def read_metadata(spark: SparkSession, path: str) -> dict | None:
    """Return the metadata written by :func:`write_metadata`, or None if the file is missing or truncated."""
    fs, hadoop_path = _locate(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        content = stream.readAllBytes()
    try:
        return json.loads(content)
    except json.JSONDecodeError:
        return None


def mark_finished(spark: SparkSession, folder: str, **facts: object) -> None:
    """Write a completion marker to a fully written folder.

    The marker is created atomically and stored with the data, so replacing the folder also removes it.
    """
    temp_path = join(folder, f"{FINISHED_RECORD}.draft")
    marker_path = join(folder, FINISHED_RECORD)
    write_metadata(spark, temp_path, facts)
    fs, source = _locate(spark, temp_path)
    if not fs.rename(source, _locate(spark, marker_path)[1]):
        raise OSError(f"{folder} could not be marked as finished")


def read_finished_metadata(spark: SparkSession, folder: str) -> dict | None:
    """Return the metadata passed to :func:`mark_finished`, or None if the folder is not marked as finished."""
    return read_metadata(spark, join(folder, FINISHED_RECORD))


def finished_children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the subfolders that have a completion marker."""
    fs, pattern = _locate(spark, join(folder, "*", FINISHED_RECORD))
    return sorted(
        status.getPath().getParent().getName()
        for status in fs.globStatus(pattern) or ()
    )
