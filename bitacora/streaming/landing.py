"""Read landing-zone Parquet tables as streams."""

import math

from pyspark.sql import DataFrame, SparkSession

from bitacora import storage

# Process a backlog in at least this many micro-batches, so an interruption does not lose all progress.
DEFAULT_NUM_BATCHES = 3
MAX_BYTES_PER_BATCH = 256 << 30
MAX_ROWS_PER_SPLIT = 25_000


def read_landing(
    spark: SparkSession,
    landing_dir: str,
    schema: str,
    bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from a directory."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(str(landing_dir))
    )


def _split_file(
    spark: SparkSession, file: str, schema: str, splits_dir: str, num_batches: int
) -> None:
    """Split a Parquet file into smaller files in ``splits_dir``, unless a previous run already did."""
    file_size = storage.size_in_bytes(spark, file)
    previous_metadata = storage.read_finished_metadata(spark, splits_dir)
    if previous_metadata is None:
        df = spark.read.schema(schema).parquet(file)
        rows_per_split = min(math.ceil(df.count() / num_batches), MAX_ROWS_PER_SPLIT)
        storage.archive_existing_output(spark, splits_dir)
        df.write.option("maxRecordsPerFile", rows_per_split).parquet(splits_dir)
        storage.mark_finished(spark, splits_dir, size=file_size)
    elif previous_metadata["size"] != file_size:
        raise ValueError(
            f"{file} has changed since it was streamed; a table that grows must be a folder of files"
        )


def read_table_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    splits_dir: str,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Stream a table, spreading its existing data over roughly ``num_batches`` micro-batches.

    A directory is read in place, and files added later are picked up. A micro-batch cannot read part
    of a file, so a single-file table is first split into smaller files in ``splits_dir``.
    """
    if storage.is_file(spark, path):
        _split_file(spark, path, schema, splits_dir, num_batches)
        path = splits_dir
    bytes_per_batch = storage.size_in_bytes(spark, path) // num_batches + 1
    return read_landing(spark, path, schema, min(bytes_per_batch, MAX_BYTES_PER_BATCH))
