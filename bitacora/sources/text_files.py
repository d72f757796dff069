"""Read and write many small text outputs, or many CSV files with their own headers, in a single Spark job."""

from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_and,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    format_string,
    get,
    isnotnull,
    left,
    lit,
    md5,
    posexplode_outer,
    regexp_replace,
    try_validate_utf8,
    when,
)

from bitacora import storage
from bitacora.functions.csv_text import csv_fields, format_csv_record, csv_records
from bitacora.functions.text import folded
from bitacora.operators.columns import union_by_name
from bitacora.operators.grids import explode_blocks, row_block
from bitacora.operators.salting import spread
from bitacora.sources import mounted_files
from bitacora.sources.csv_blocks import read_headed_blocks

# On a mounted file system Hadoop writes a checksum file next to every file, which adds 50% to the write time.
_WITHOUT_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}


def decode_utf8(files: DataFrame) -> DataFrame:
    """Replace ``file_bytes`` with ``text``, which is null if the bytes are not valid UTF-8."""
    return files.withColumn(
        "text", try_validate_utf8(col("file_bytes").cast("string"))
    ).drop("file_bytes")


def open_csv(files: DataFrame) -> DataFrame:
    """Replace each file's ``text`` with a ``readable`` flag, ``header`` fields and the ``lines`` from ``first_row``."""
    parsed = files.withColumns(
        {"readable": isnotnull("text"), "lines": csv_records("text")}
    ).drop("text")
    header = csv_fields(get("lines", 0))
    body = F.slice("lines", 2, array_size("lines"))
    return parsed.withColumns(
        {"header": header, "lines": body, "first_row": lit(2).cast("long")}
    )


def open_uploads(uploads: DataFrame) -> DataFrame:
    """Parse ``file_bytes`` with :func:`open_csv`. Files with a ``location`` instead are read in parallel, in blocks."""
    if "location" not in uploads.columns:
        return open_csv(decode_utf8(uploads))
    inline_files = open_csv(
        decode_utf8(uploads.filter("location IS NULL").drop("location"))
    )
    large_files = storage.materialize(
        uploads.filter("location IS NOT NULL").drop("file_bytes")
    )
    paths = [
        unquote(row.location)
        for row in large_files.select("location").distinct().collect()
    ]
    if not paths:
        return inline_files
    blocks = read_headed_blocks(uploads.sparkSession, paths).withColumnRenamed(
        "file", "location"
    )
    parsed = blocks.join(large_files, "location").withColumn("readable", lit(True))
    rejected = large_files.join(
        blocks.select("location").distinct(), "location", "left_anti"
    )
    return union_by_name(
        [inline_files, parsed, rejected.withColumn("readable", lit(False))]
    ).drop("location")


def explode_records(
    df: DataFrame, keys: Sequence[str], repartition: Callable[..., DataFrame] = spread
) -> DataFrame:
    """Explode parsed CSV files into one row per data record, with its ``cells`` and ``row_no``.

    Records are numbered from 2, unless the file has a ``row_numbers`` array. A file without records
    keeps one row, with both columns null, so that it can be reported. The task that holds a file only
    finds the record boundaries; ``repartition`` distributes the records by block before they are split into cells.
    """
    lines = df.select("*", posexplode_outer("lines").alias("offset", "line"))
    row_no = (
        get("row_numbers", "offset")
        if "row_numbers" in df.columns
        else col("first_row") + col("offset")
    )
    numbered = lines.withColumn("row_no", row_no).drop(
        "header", "lines", "first_row", "offset", "row_numbers"
    )
    return (
        repartition(numbered, *keys, row_block())
        .withColumn("cells", csv_fields("line"))
        .drop("line")
    )


def _is_plain(key: Column) -> Column:
    return key.rlike(r"\A(?!__)[ -}]{1,80}\z")


def folder_name(key: str) -> Column:
    """Return the folder name for a key, which is the key itself if that is safe on every file system.

    An empty, long or accented key is truncated, converted to ASCII and given a hash suffix to avoid collisions.
    """
    prefix = regexp_replace(folded(left(key, lit(60))), "[^ -}]", "_")
    return when(_is_plain(col(key)), col(key)).otherwise(
        concat_ws("~", prefix, md5(key))
    )


def _in_folders(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.withColumns(
        {key: folder_name(key) for key in keys}
        | {"block": format_string("%05d", "block")}
    )


def _folders(keys: Sequence[str]) -> Column:
    return array(*map(folder_name, keys)).alias("folders")


def _folder_table(path: str) -> str:
    """Return the path of the lookup table that maps an output's sanitized folder names to the original keys."""
    return f"{path}_folder_names"


def _block_table(path: str) -> str:
    """Return the path of an output's block manifest."""
    return f"{path}_blocks"


def _write_blocks(
    lines: DataFrame, path: str, keys: Sequence[str], replace_all: bool
) -> None:
    """Write one file per key and block, and record the original key for each sanitized folder name.

    All new files are staged first. They then replace the whole output if ``replace_all``, or only these keys' files.
    """
    unsafe_keys = F.filter(array(*keys), lambda key: ~_is_plain(key))
    spark = lines.sparkSession
    partition_by = [*keys, "block"]
    observation = Observation()
    key_metrics = (bool_and(_is_plain(col(key))).alias(key) for key in keys)
    repartitioned = spread(lines, keys[0], "block").observe(observation, *key_metrics)
    ordered = (
        _in_folders(repartitioned, keys)
        .sortWithinPartitions(*partition_by, "row_no")
        .select(*partition_by, "line")
    )
    with (
        storage.staged(spark, path)
        if replace_all
        else storage.staged_parts(spark, path, len(keys))
    ) as staging_dir:
        if mounted_dir := storage.mounted_path(staging_dir):
            mounted_files.write_lines(ordered, mounted_dir, partition_by)
        else:
            ordered.write.options(**_WITHOUT_CHECKSUM_FILES).partitionBy(
                *partition_by
            ).text(staging_dir, lineSep="\n")
        if False in observation.get.values():
            lookup = (
                lines.select(explode(unsafe_keys).alias("key"))
                .distinct()
                .withColumn("folder", folder_name("key"))
            )
            lookup.write.mode("append").parquet(_folder_table(path))


def write_text_files(lines: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Overwrite all of ``path`` with one folder per key, containing its ``line`` values ordered by ``row_no``.

    Each block of row numbers goes to a separate file, ``<key>=.../block=00000/part-*``, so that a very large
    output is written by multiple tasks. A typical output has only the first block.
    """
    _write_blocks(
        lines.select(*keys, row_block().alias("block"), "row_no", "line"),
        path,
        keys,
        replace_all=True,
    )


def _stored_files(
    spark: SparkSession, path: str, keys: Sequence[str], within: Sequence[str]
) -> DataFrame:
    """Return the ``text``, ``block`` and ``folders`` of each file under the output folders listed in ``within``."""
    partition_ddl = ", ".join(f"{name} string" for name in (*keys, "block"))
    schema = f"path string, modificationTime timestamp, length bigint, content binary, {partition_ddl}"
    reader = spark.read.format("binaryFile").schema(schema).option("basePath", path)
    files = (
        reader.load(list(map(storage.literal, within)))
        if within
        else spark.createDataFrame([], schema)
    )
    return files.select(
        array(*keys).alias("folders"),
        col("block").cast("long"),
        expr("string(content) AS text"),
    )


def _earlier_blocks(
    spark: SparkSession, path: str, keys: Sequence[str]
) -> DataFrame | None:
    """Return the block manifest, or None if there is no existing output. A missing manifest is rebuilt from files."""
    has_manifest = storage.exists(spark, _block_table(path))
    if not (
        storage.exists(spark, path)
        if has_manifest
        else storage.has_data_files(spark, path)
    ):
        return None
    if not has_manifest:
        with storage.staged(spark, _block_table(path)) as staging_dir:
            _stored_files(spark, path, keys, [path]).drop(
                "text"
            ).distinct().write.parquet(staging_dir)
    return spark.read.schema("folders array<string>, block bigint").parquet(
        _block_table(path)
    )


def write_csv_files(
    sheets: DataFrame, rows: DataFrame, path: str, keys: Sequence[str]
) -> None:
    """Overwrite the CSV output of each given sheet, in blocks like :func:`write_text_files`. Other keys are untouched.

    ``sheets`` has each output's ``header`` and ``blocks``; ``rows`` has ``row_no`` and each record's
    ``line``. Every file starts with its header, and all of a sheet's files are replaced in one step. A block that no
    longer has records gets a header-only file, so a tool that loads block by block also drops its stale records. Such
    blocks are looked up in the manifest table ``<path>_blocks``, where each block is registered before its first write,
    so no directory listing is needed.
    """
    storage.publish_pending(sheets.sparkSession, path)
    blocks = explode_blocks(sheets).select(*keys, _folders(keys), "block", "header")
    new_blocks = blocks
    manifest = _earlier_blocks(sheets.sparkSession, path, keys)
    if manifest is not None:
        existing_blocks = sheets.select("*", _folders(keys)).join(manifest, "folders")
        blocks = storage.materialize(
            blocks.union(existing_blocks.select(*blocks.columns)).distinct()
        )
        new_blocks = blocks.join(manifest, ["folders", "block"], "left_anti")
    if manifest is None or not new_blocks.isEmpty():
        new_blocks.select("folders", "block").write.mode("append").parquet(
            _block_table(path)
        )
    headers = blocks.select(*keys, "block", format_csv_record("header").alias("line"))
    records = rows.select(*keys, row_block().alias("block"), "row_no", "line")
    # Overwriting by partition costs one rename per folder, which is unnecessary on the first run.
    _write_blocks(
        records.unionByName(headers, allowMissingColumns=True),
        path,
        keys,
        replace_all=manifest is None,
    )


def read_outputs_of(path: str, sheets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys, ``block`` and ``text`` of the files written for the given sheets.

    On a mounted file system each task lists the files of its own sheets. Otherwise the partition folders of the first
    key are listed: the driver already holds the names of all files it reads, and here also collects those folder names.
    """
    partitions = sheets.select(*keys, _folders(keys))
    if mounted_dir := storage.mounted_path(
        storage.qualify_path(sheets.sparkSession, path)
    ):
        return mounted_files.read_blocks(partitions, mounted_dir, keys)
    folder_names = (
        row[0] for row in partitions.select(get("folders", 0)).distinct().collect()
    )
    partition_dirs = [
        storage.join(path, mounted_files.partition_folder(keys[0], name))
        for name in folder_names
    ]
    return (
        _stored_files(sheets.sparkSession, path, keys, partition_dirs)
        .join(partitions, "folders")
        .drop("folders")
    )


def count_records(
    path: str, sheets: DataFrame, keys: Sequence[str], out: str
) -> DataFrame:
    """Count the records in each sheet's stored CSV output, excluding headers."""
    record_count = array_size(csv_records("text")) - 1
    return (
        read_outputs_of(path, sheets, keys)
        .groupBy(*keys)
        .agg(F.sum(record_count).alias(out))
    )


def read_text_files(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Return one row per file from the text or CSV writer, with its original keys, ``block`` and ``text``.

    If the last writer was killed while publishing, its output is read as if the write had completed.
    """
    folder = storage.readable_path(spark, path)
    pending_dir = storage.pending_parts_path(spark, path)
    stored = _stored_files(
        spark, folder, keys, [folder] if storage.has_data_files(spark, folder) else []
    )
    if storage.has_data_files(spark, pending_dir):
        pending = _stored_files(spark, pending_dir, keys, [pending_dir])
        stored = stored.join(
            pending.select("folders"), "folders", "left_anti"
        ).unionByName(pending)
    files = stored.withColumns(
        {key: get("folders", index) for index, key in enumerate(keys)}
    )
    if storage.exists(spark, _folder_table(path)):
        lookup = spark.read.parquet(_folder_table(path)).distinct()
        for key in keys:
            joined = files.join(lookup.withColumnRenamed("folder", key), key, "left")
            files = joined.withColumn(key, coalesce("key", key)).drop("key")
    return files.select(*keys, "block", "text")
