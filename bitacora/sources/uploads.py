"""Read uploaded files from storage, filtering by name and size before opening them."""

from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_count,
    regexp_replace,
    sha2,
    substr,
    substring_index,
    when,
)

from bitacora import storage
from bitacora.operators.columns import union_by_name

UPLOAD_COLUMNS = ["file_path", "modified_at", "file_bytes"]
UPLOADS_SCHEMA = "file_path string, modified_at timestamp_ntz, file_bytes binary"
WHOLE_FILE_BYTES = 32 << 20


def extract_site(path: str) -> Column:
    """Extract the uploading site from the first segment of a file path."""
    return substring_index(path, "/", 1)


def content_digest() -> Column:
    """Identify a file version by its SHA-256 hash, or by its modification time if the content was not read."""
    return coalesce(sha2("file_bytes", 256), F.col("modified_at").cast("string"))


def _strip_scheme(address: Column) -> Column:
    return regexp_replace(address, r"\A[^/]*/+", "")


def _scan_files(spark: SparkSession, path: str, names: str) -> DataFrame:
    """Scan a path recursively. Missing or corrupt files are skipped when ``content`` is read."""
    reader = spark.read.format("binaryFile").options(
        ignoreMissingFiles=True, ignoreCorruptFiles=True
    )
    return reader.load(str(path), recursiveFileLookup=True, pathGlobFilter=names)


def _find_empty_files(files: DataFrame) -> DataFrame:
    """Find zero-byte files, which Spark lists as inputs but returns no rows for."""
    spark, uri = files.sparkSession, F.col("address")
    listed = spark.createDataFrame(
        pa.table({"address": pa.array(files.inputFiles(), pa.string())})
    )
    scanned = files.select(_strip_scheme(F.col("_metadata.file_path")).alias("scanned"))
    unscanned = listed.join(
        scanned, _strip_scheme(uri) == F.col("scanned"), "left_anti"
    )
    paths = [
        storage.qualify_path(spark, unquote(row.address)) for row in unscanned.collect()
    ]
    mtimes = pa.array(
        [storage.modified_millis(spark, path) for path in paths],
        pa.timestamp("ms", "UTC"),
    )
    return spark.createDataFrame(
        pa.table({"path": pa.array(paths, pa.string()), "modificationTime": mtimes})
    )


def _relative_path(spark: SparkSession, folder: str) -> Column:
    prefix = storage.join(storage.qualify_path(spark, folder), "")
    path = F.col("path")
    relative_path = when(path.startswith(prefix), substr(path, lit(len(prefix) + 1)))
    return relative_path.otherwise(substring_index(path, "/", -1)).alias("file_path")


def list_uploads(spark: SparkSession, path: str) -> DataFrame:
    """List the relative ``file_path`` of every file under a folder without opening any files."""
    files = _scan_files(spark, path, "*")
    return union_by_name([files.select("path"), _find_empty_files(files)]).select(
        _relative_path(spark, path)
    )


def read_uploads(
    spark: SparkSession,
    path: str,
    names: str = "*",
    whole_bytes: int | None = None,
    depth: int | None = None,
) -> DataFrame:
    """Return one row per file under a folder whose name matches the glob ``names``. No other file is opened.

    ``file_path`` is relative to the folder. If ``depth`` is set, only paths with that many segments are included. Files
    larger than ``whole_bytes`` are not opened: ``file_bytes`` is null and ``location`` holds the file's URI.

    The remaining files are read once and materialized, so every step of a job sees the same version even if a file is
    re-uploaded during the run. If a read fails, e.g. on a checksum error, ``file_bytes`` and ``location`` are both null.
    """
    files = _scan_files(spark, path, names)
    max_bytes = whole_bytes or WHOLE_FILE_BYTES
    empty_files = _find_empty_files(files).withColumn("content", lit(b""))
    uri = F.col("_metadata.file_path")
    file_size = F.col("_metadata.file_size")

    def matches_depth(file_path: Column) -> Column:
        folder = lit(storage.join(storage.qualify_path(spark, path), ""))
        folder_depth, file_depth = (
            regexp_count(_strip_scheme(col), lit("/")) for col in (folder, file_path)
        )
        return lit(True) if depth is None else file_depth - folder_depth + 1 == depth

    matched = files.filter(matches_depth(uri))
    loaded = storage.materialize(matched.filter(file_size <= max_bytes))
    listed = matched.select(
        "path", "modificationTime", when(file_size > max_bytes, uri).alias("location")
    )
    unread = [
        listed.join(loaded.select("path"), "path", "left_anti"),
        empty_files.filter(matches_depth(F.col("path"))),
    ]
    return union_by_name([loaded, storage.materialize(union_by_name(unread))]).select(
        _relative_path(spark, path),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        F.col("content").alias("file_bytes"),
        "location",
    )
