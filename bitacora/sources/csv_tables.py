"""Read and write tables as CSV files that share one header."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, explode, get, lit, min_by, zeroifnull
from pyspark.sql.types import StructType

from bitacora.functions.csv_text import csv_fields
from bitacora.operators.cleaning import nullify_na_text, with_column_once
from bitacora.sources.csv_blocks import CHUNK_KEYS, read_record_blocks
from bitacora.sources.damage import UnreadableExportError
from bitacora.storage import materialize, readable_path, staged

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Limit the file size, because a file with line breaks inside quotes is not splittable on read.
RECORDS_PER_FILE = 1_000_000

# By default Spark escapes with a backslash, drops NUL characters next to quotes and trims whitespace on write.
_LOSSLESS_CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    timestamp_format: str = TIMESTAMP_FORMAT,
) -> None:
    """Stage UTF-8 CSV files with headers, then overwrite ``path``. Nulls and empty strings both become empty fields."""
    writer = df.write.partitionBy(*partition_by).options(
        header=True,
        lineSep="\n",
        emptyValue="",
        timestampNTZFormat=timestamp_format,
        maxRecordsPerFile=RECORDS_PER_FILE,
        **_LOSSLESS_CSV_OPTIONS,
    )
    with staged(df.sparkSession, path) as staging_dir:
        writer.csv(staging_dir)


def read_written_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    timestamp_format: str = TIMESTAMP_FORMAT,
) -> DataFrame:
    """Read the output of :func:`write_csv`. All values round-trip, except that empty strings become null."""
    options = {
        "header": True,
        "multiLine": True,
        "lineSep": "\n",
        "timestampNTZFormat": timestamp_format,
    }
    return (
        spark.read.schema(schema)
        .options(mode="FAILFAST", **options, **_LOSSLESS_CSV_OPTIONS)
        .csv(readable_path(spark, path))
    )


def read_csv(spark: SparkSession, path: str, keep_na_text: bool = False) -> DataFrame:
    """Read an exported CSV file or folder as string columns with the original headers, including duplicates.

    Spark's built-in reader would replace invalid UTF-8 bytes, assume one line ending per file and normalize
    line endings inside quotes. This reader accepts mixed LF and CRLF and preserves cells verbatim. A large
    file is read by multiple tasks.

    Raises:
        UnreadableExportError: if a file is not UTF-8 or has an overlong record, or the files' headers differ.
    """
    blocks = read_record_blocks(spark, path)
    file_headers = materialize(
        blocks.filter("opening IS NOT NULL")
        .groupBy("file")
        .agg(
            F.min("place").alias("place"),
            csv_fields(min_by("opening", "place")).alias("header"),
        )
    )
    header, max_header = file_headers.agg(F.min("header"), F.max("header")).first()
    if header != max_header:
        raise UnreadableExportError(f"{path} has files with different headers")
    if not header:
        return spark.range(0).select()
    flagged_blocks = blocks.join(
        file_headers.select(*CHUNK_KEYS, lit(1).alias("header_lines")),
        CHUNK_KEYS,
        "left",
    )
    records = F.slice("lines", zeroifnull("header_lines") + 1, array_size("lines"))
    lines = flagged_blocks.select(explode(records).alias("line"))
    cells = (
        get("cells", position).alias(f"c{position}") for position in range(len(header))
    )
    df = with_column_once(lines, "cells", csv_fields("line")).select(*cells)
    return (df if keep_na_text else nullify_na_text(df, df.columns)).toDF(*header)
