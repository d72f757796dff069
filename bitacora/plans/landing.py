"""Incrementally load the sites' uploaded CSV files into the nine raw tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lit,
    md5,
    row_number,
    to_json,
    transform,
    zeroifnull,
)

from bitacora import storage
from bitacora.functions.cells import value_at
from bitacora.functions.text import null_to_empty
from bitacora.operators.grids import row_block
from bitacora.operators.ordering import with_sequence_columns, keep_last
from bitacora.plans import site_sheets
from bitacora.plans.site_sheets import SHEET_KEY
from bitacora.session import run_concurrently
from bitacora.sources.batch_tables import AppendTable
from bitacora.sources.folders import table_path
from bitacora.sources.templates import TEMPLATES, Template
from bitacora.sources.text_files import open_uploads
from bitacora.sources.uploads import content_digest

_FILES_SCHEMA = "site string, source string, status string, rows_in bigint, digest string, file_no bigint, run_no int"
_RECORD_KEY = [*SHEET_KEY, "content"]


def _flag_new_copies(records: DataFrame, landed_counts: DataFrame) -> DataFrame:
    """Keep ``is_new`` true only for occurrences of a record in excess of the count already landed.

    Occurrences are numbered per block to avoid skew when a file repeats the same record throughout.
    """
    with_blocks = records.withColumn("block", zeroifnull(row_block()))
    block_key = [*_RECORD_KEY, "block"]
    running_count = F.sum("count").over(
        Window.partitionBy(*_RECORD_KEY).orderBy("block")
    )
    offset = (running_count - col("count") - zeroifnull("landed")).alias("spare")
    block_offsets = (
        with_blocks.groupBy(*block_key)
        .count()
        .join(landed_counts, _RECORD_KEY, "left")
        .select(*block_key, offset)
    )
    exceeds_landed = (
        row_number().over(Window.partitionBy(*block_key).orderBy("row_no"))
        + col("spare")
        > 0
    )
    return (
        with_blocks.join(block_offsets, block_key)
        .withColumn("is_new", col("is_new") & exceeds_landed)
        .select(*records.columns)
    )


class LandedTables:
    """Nine raw tables, append-only so that they can be streaming sources, and their ingestion log.

    A table holds as many copies of a site's record as the maximum in any single upload, regardless of the uploads in
    between: re-sending a truncated file in full loads nothing twice. Changing an empty cell to ``N/A`` does not change
    the record. A record's arrival time is its file's modification time. Its ``row_id`` combines the file number, which
    is never reused, with its row number. ``absent`` lists the columns missing from its file.

    A run stages the records of its files, appends them to the tables, and finally logs the files as landed. An
    interrupted run is completed by the next one.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._records = AppendTable(spark, storage.join(folder, "landed_records"))
        self._files = AppendTable(spark, storage.join(folder, "landed_files"))

    def _last_files(self) -> DataFrame:
        """Return the latest landed file for each site and source."""
        files = (
            self._files.read()
            if self._files.batch_count()
            else self.spark.createDataFrame([], _FILES_SCHEMA)
        )
        return storage.materialize(keep_last(files, SHEET_KEY, ["file_no"]))

    def _changed_files(self, uploads: DataFrame) -> DataFrame:
        """Return the ``digest`` and a new ``file_no`` for each file that differs from the last one landed."""
        last_files = self._last_files()
        incoming = site_sheets.select_sheet_files(uploads).select(
            *SHEET_KEY, "modified_at", content_digest().alias("digest")
        )
        changed = storage.materialize(
            incoming.join(last_files, [*SHEET_KEY, "digest"], "left_anti")
        )
        file_no = col("position") + (last_files.agg(F.max("file_no")).first()[0] or 0)
        ordered = with_sequence_columns(changed, ["source"], ["modified_at", "site"])
        return ordered.select(*SHEET_KEY, "digest", file_no.alias("file_no"))

    def _new_records(self, uploads: DataFrame) -> DataFrame:
        """Read the records of the changed files. ``is_new`` flags those to append to the raw tables."""
        changed = self._changed_files(uploads)
        files = open_uploads(
            site_sheets.select_sheet_files(uploads).join(changed, SHEET_KEY)
        )
        cells = transform(
            "positions", lambda position: null_to_empty(value_at("cells", position))
        )
        records = site_sheets.read_records(files).withColumns(
            {
                "content": md5(to_json(cells)),
                "is_new": col("complete") & isnotnull("row_no"),
            }
        )
        if not self._records.batch_count():
            return records
        existing = (
            self._records.read().filter("is_new").join(changed, SHEET_KEY, "left_semi")
        )
        return _flag_new_copies(
            storage.materialize(records),
            existing.groupBy(*_RECORD_KEY).agg(count("*").alias("landed")),
        )

    def _append(
        self, records: DataFrame, first_file_no: int, template: Template
    ) -> None:
        rows = site_sheets.raw_table(records.filter("is_new"), template).selectExpr(
            "shiftleft(file_no, 32) + row_no AS row_id",
            "site",
            "modified_at AS loaded_at",
            *template.names,
            "absent"
        )
        path = table_path(self.folder, template.table)
        if storage.exists(self.spark, path):
            existing_ids = (
                self.spark.read.schema("row_id bigint")
                .parquet(path)
                .filter(col("row_id") >= first_file_no << 32)
            )
            rows = rows.join(existing_ids, "row_id", "left_anti")
            if rows.isEmpty():
                return
        rows.write.mode("append").parquet(path)

    def _complete_run(self) -> None:
        run_no = self._files.batch_count()
        if self._records.has(run_no):
            records = self._records.read([run_no])
            first_file_no = records.agg(F.min("file_no")).first()[0] or 0
            run_concurrently(
                self.spark,
                (
                    partial(self._append, records, first_file_no, template)
                    for template in TEMPLATES
                ),
            )
            files = site_sheets.assess_sheets(records, ["digest", "file_no"]).drop(
                "absent", "blocks"
            )
            self._files.append(files.withColumn("run_no", lit(run_no)), run_no)

    def land(self, uploads: DataFrame, sites: DataFrame) -> DataFrame:
        """Load new records and report on each site's nine files. ``rows_out`` counts the rows added by this run."""
        self._complete_run()
        records = self._records.append(
            self._new_records(uploads), self._files.batch_count()
        )
        self._complete_run()
        current_files = self._last_files().join(
            site_sheets.select_sheet_files(uploads), SHEET_KEY, "left_semi"
        )
        return site_sheets.account(sites, current_files, records.filter("is_new"))
