"""Store decoded sheets so that downstream jobs avoid shuffling cells and skip the sheets they don't need.

The table is bucketed by sheet and row block, the join keys for layouts. Each bucket is sorted by standardized sheet
name, so Parquet statistics prune a filter on that name to a few pages. Spark keeps bucketing metadata only in its
catalog, so the metadata is also saved in the folder, and the table is registered temporarily whenever it is opened.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from bitacora import storage
from bitacora.functions.text import standardized
from bitacora.operators import grids
from bitacora.session import get_partition_count

SHEET_KEY = "sheet_key"
BUCKET_COLUMNS = ["workbook", "sheet_idx", grids.BLOCK_COLUMN]


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, leaving its files intact."""
    name = f"bitacora_sheets_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def write_sheet_table(sheet_rows: DataFrame, path: str) -> DataFrame:
    """Publish the rows as a bucketed table with one file per shuffle partition, and return the stored table."""
    spark = sheet_rows.sparkSession
    buckets = get_partition_count(sheet_rows.sparkSession)
    keyed_df = sheet_rows.withColumns(
        {SHEET_KEY: standardized("sheet"), grids.BLOCK_COLUMN: grids.row_block()}
    )
    writer = keyed_df.repartition(buckets, *BUCKET_COLUMNS).write.bucketBy(
        buckets, *BUCKET_COLUMNS
    )
    with storage.staged(spark, path) as staging_dir, _temp_table_name(spark) as name:
        writer.sortBy(SHEET_KEY, "workbook", "sheet_idx", "row_no").saveAsTable(
            name, "parquet", path=staging_dir
        )
        if files := len(spark.table(name).inputFiles()):
            storage.mark_finished(
                spark,
                staging_dir,
                buckets=buckets,
                files=files,
                rows_per_block=grids.ROWS_PER_BLOCK,
            )
        else:
            # Empty buckets produce no files, so write an empty file to preserve the schema.
            keyed_df.limit(0).write.mode("append").parquet(staging_dir)
    return read_sheet_table(spark, path)


def read_sheet_table(spark: SparkSession, path: str) -> DataFrame:
    """Read any Parquet table of decoded sheets, using its buckets and keys if the saved metadata still matches."""
    df = spark.read.parquet(path)
    metadata = SHEET_KEY in df.columns and storage.read_finished_metadata(spark, path)
    if not metadata or (metadata["rows_per_block"], metadata["files"]) != (
        grids.ROWS_PER_BLOCK,
        len(df.inputFiles()),
    ):
        return df.drop(SHEET_KEY, grids.BLOCK_COLUMN)
    location = (
        storage.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    )
    with _temp_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({df.schema.toDDL()}) USING parquet"
            f" CLUSTERED BY ({', '.join(BUCKET_COLUMNS)}) INTO {int(metadata['buckets'])} BUCKETS LOCATION '{location}'"
        )
        return spark.table(name)
