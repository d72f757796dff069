"""Every site's cleaned tables, kept current as its CSV files are uploaded again."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from bitacora import storage
from bitacora.operators.ordering import keep_last
from bitacora.plans import site_sheets
from bitacora.plans.site_sheets import SHEET_KEY
from bitacora.sources import text_files
from bitacora.sources.batch_tables import AppendTable
from bitacora.sources.uploads import content_digest

# Uniquely identifies an upload of a sheet. ``sent`` sorts by modification time, then by upload ID with nulls first.
UPLOAD_KEY = [*SHEET_KEY, "sent", "digest"]
UPLOAD_ORDER = ["sent", "run_no", "digest"]


class LastGoodOutputs:
    """One cleaned CSV output per site and source in ``processed``, each built from the latest valid upload.

    A run fully validates its uploads before writing anything, cleans only those that are now the latest valid upload
    of their sheet, overwrites only their outputs, and finally logs the uploads. An interrupted run can therefore be
    retried, and the result does not depend on how uploads are batched, ordered or replayed.
    """

    def __init__(self, spark: SparkSession, folder: str, guess_dates: bool = False):
        self.spark, self.guess_dates = spark, guess_dates
        self.outputs = storage.join(folder, "processed")
        self._log = AppendTable(spark, storage.join(folder, "upload_log"))

    def _judge_unseen(self, files: DataFrame, run_no: int) -> DataFrame:
        """Return the uploads not logged by an earlier run, with their validation ``status`` and ``rows_in``."""
        assessed = site_sheets.assess_files(
            text_files.open_uploads(files), UPLOAD_KEY
        ).withColumn("run_no", lit(run_no))
        return storage.materialize(
            assessed.join(self._log.read(), UPLOAD_KEY, "left_anti")
            if run_no
            else assessed
        )

    def _now_last_good(self, new_uploads: DataFrame, run_no: int) -> DataFrame:
        candidates = (
            new_uploads.unionByName(self._log.read().drop("rows_out"))
            if run_no
            else new_uploads
        )
        latest_valid = keep_last(
            candidates.filter("status = 'ok'"), SHEET_KEY, UPLOAD_ORDER
        )
        return storage.materialize(
            latest_valid.filter(col("run_no") == run_no).select(*UPLOAD_KEY)
        )

    def _replace_outputs(self, files: DataFrame, selected: DataFrame) -> DataFrame:
        """Clean and write the selected uploads, then read each output back to compute ``rows_out``."""
        if selected.isEmpty():
            return selected.withColumn("rows_out", lit(0).cast("long"))
        opened = text_files.open_uploads(
            files.join(selected, UPLOAD_KEY, "left_semi").drop("sent", "digest")
        )
        site_sheets.write_cleaned(
            site_sheets.read_records(opened), self.outputs, self.guess_dates
        )
        return selected.join(
            text_files.count_records(self.outputs, selected, SHEET_KEY, "rows_out"),
            SHEET_KEY,
        )

    def apply(self, uploads: DataFrame) -> None:
        """Process uploads, however late: rows of ``file_path``, ``modified_at``, ``upload_id`` and ``file_bytes``."""
        sent = struct("modified_at", "upload_id")
        files = site_sheets.select_sheet_files(uploads).withColumns(
            {"sent": sent, "digest": content_digest()}
        )
        files = files.drop("modified_at", "upload_id")
        run_no = self._log.batch_count()
        with storage.scratch_scope(self.spark):
            new_uploads = self._judge_unseen(files, run_no)
            if run_no and new_uploads.isEmpty():
                return
            written = self._replace_outputs(
                files, self._now_last_good(new_uploads, run_no)
            )
            self._log.append(new_uploads.join(written, UPLOAD_KEY, "left"), run_no)

    def refused(self) -> DataFrame:
        """Return the uploads that were rejected as ``unreadable``, ``empty`` or ``failed``."""
        return (
            self._log.read()
            .filter("status != 'ok'")
            .select(*SHEET_KEY, "sent.*", "status", "rows_in")
        )

    def state(self, sites: DataFrame) -> DataFrame:
        """Return upload counts and the latest valid upload per source, for the given sites and all logged sites.

        An output is ``stale`` if a later upload of its sheet was rejected.
        """
        log = self._log.read()
        sort_key = struct(*UPLOAD_ORDER)
        is_valid = col("status") == "ok"
        sheet_stats = log.groupBy(*SHEET_KEY).agg(
            count("*").alias("uploads"),
            count_if(~is_valid).alias("refused"),
            max_by("status", sort_key).alias("last_status"),
            max_by(
                struct("sent.modified_at", "rows_in", "rows_out"),
                when(is_valid, sort_key),
            ).alias("good"),
        )
        expected = site_sheets.expected_sheets(
            sites.select("site").union(log.select("site"))
        )
        return expected.join(sheet_stats, SHEET_KEY, "left").select(
            *SHEET_KEY,
            *(zeroifnull(name).alias(name) for name in ("uploads", "refused")),
            coalesce("last_status", lit("missing")).alias("last_status"),
            col("good.modified_at").alias("good_at"),
            *(
                zeroifnull(f"good.{name}").alias(name)
                for name in ("rows_in", "rows_out")
            ),
            (isnotnull("good") & (col("last_status") != "ok")).alias("stale"),
        )
