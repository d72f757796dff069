"""Locate, read and write the tables in a folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from bitacora import storage
from bitacora.functions.base import quoted
from bitacora.operators.columns import (
    drop_duplicate_columns,
    select_by_position,
    rename_columns,
)
from bitacora.sources.csv_tables import read_csv
from bitacora.sources.damage import STRICT_READ_OPTIONS
from bitacora.sources.templates import Template


def table_path(folder: str, name: str) -> str:
    """Return the path of the named Parquet table, which may be a single file or a folder of files."""
    return storage.join(folder, f"{name}.parquet")


def find_table(spark: SparkSession, folder: str, name: str) -> str:
    """Return the path to read the table from, even if its writer was killed while publishing it."""
    return storage.readable_path(spark, table_path(folder, name))


def has_table(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether the named Parquet table exists in the folder."""
    return storage.exists(spark, find_table(spark, folder, name))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from the folder."""
    return spark.read.parquet(find_table(spark, folder, name))


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a Parquet table once the new data is fully staged, and return the stored table."""
    with storage.staged(df.sparkSession, path) as staging_dir:
        df.write.partitionBy(*partition_by).parquet(staging_dir)
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(path)
        .select(*map(quoted, df.columns))
    )


def _normalize_column_case(df: DataFrame, template: Template) -> DataFrame:
    """Rename columns that match a case-insensitive template field to their canonical names."""
    fields = [field for field in template.fields if field.any_case]
    unmatched_columns = [name for name in df.columns if name not in template.names]
    renames = {
        name: field.name
        for field in fields
        for name in unmatched_columns
        if field.accepts(name)
    }
    return drop_duplicate_columns(rename_columns(df, renames)) if renames else df


def read_raw(spark: SparkSession, folder: str, template: Template) -> DataFrame:
    """Read a worksheet's raw rows from the landed ``<table>.parquet``, falling back to the export ``<table>.csv``.

    An export's headers are mapped to the raw table's column names; missing columns are not added.
    """
    if has_table(spark, folder, template.table):
        landed_df = spark.read.options(**STRICT_READ_OPTIONS).parquet(
            find_table(spark, folder, template.table)
        )
        return _normalize_column_case(landed_df, template)
    export_path = storage.join(folder, f"{template.table}.csv")
    if not storage.exists(spark, export_path):
        raise FileNotFoundError(
            f"{folder} holds neither {template.table}.parquet nor {template.table}.csv"
        )
    export_df = read_csv(spark, export_path, keep_na_text=True)
    return select_by_position(export_df, template.locate(export_df.columns))
