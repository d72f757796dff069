"""Detect corrupt or missing sources and distinguish read failures from other errors."""

from collections.abc import Iterator

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr

from bitacora.functions.base import quoted


class UnreadableExportError(ValueError):
    """Raised when an export cannot be read as a single table of strings."""


# Exceptions that reading a source or writing an output may raise.
READ_EXCEPTIONS = (PySparkException, Py4JJavaError, OSError, UnreadableExportError)
# Spark's error conditions for input that is missing or cannot be decoded.
READ_ERROR_CONDITIONS = {
    "CANNOT_MERGE_SCHEMAS",
    "CONFLICTING_DIRECTORY_STRUCTURES",
    "FAILED_READ_FILE",
    "PARQUET_TYPE_ILLEGAL",
    "PATH_NOT_FOUND",
    "UNABLE_TO_INFER_SCHEMA",
}
# Reader options that fail on corrupt files and verify Parquet page checksums where present.
STRICT_READ_OPTIONS = {
    "ignoreCorruptFiles": False,
    "parquet.page.verify-checksum.enabled": True,
}


def _iter_error_conditions(error: Exception) -> Iterator[str | None]:
    """Yield the error conditions of a Spark exception and its JVM cause chain."""
    if isinstance(error, PySparkException):
        yield error.getCondition()
    cause = (
        error.java_exception
        if isinstance(error, Py4JJavaError)
        else getattr(error, "_origin", None)
    )
    while cause is not None:
        if "getCondition" in dir(cause):
            yield cause.getCondition()
        cause = cause.getCause()


def is_read_failure(error: Exception) -> bool:
    """Return whether a job that both reads and writes failed because of its input."""
    if isinstance(error, FileNotFoundError | UnreadableExportError):
        return True
    return any(
        (condition or "").partition(".")[0] in READ_ERROR_CONDITIONS
        for condition in _iter_error_conditions(error)
    )


def full_scan_aggregates(df: DataFrame) -> list[Column]:
    """Return aggregates that count ``rows`` and, unlike a plain count, force the scan to decode every column."""
    all_columns = ", ".join(["1", *map(quoted, df.columns)])
    return [
        count("*").alias("rows"),
        expr(f"count({all_columns})").alias("rows_without_nulls"),
    ]


def count_readable_rows(df: DataFrame) -> int:
    """Count rows using a full scan that fails if any page of any column is corrupt."""
    return df.agg(*full_scan_aggregates(df)).first()["rows"]
