"""Streaming ingestion of uploaded workbook files."""

from functools import partial

from pyspark.sql import DataFrame

from bitacora import storage
from bitacora.plans.workbook_history import Workbooks, filter_errors, summarize
from bitacora.session import run_concurrently
from bitacora.sources.batch_tables import AppendTable
from bitacora.sources.xlsx import read_workbooks, filter_workbook_files
from bitacora.streaming.flow import Flow


def ingest_workbook_stream(uploads_df: DataFrame, out_dir: str) -> Flow:
    """Append each workbook's visits to ``history``, its error messages to ``errors`` and a summary row to ``log``.

    The log is written last, so a logged workbook is always complete in the other two tables. A corrupt file
    is logged as ``unreadable`` like any other outcome. Scratch tables are cleaned up after each micro-batch.
    """
    spark = uploads_df.sparkSession
    history, errors, log = (
        AppendTable(spark, storage.join(out_dir, name))
        for name in ("history", "errors", "log")
    )

    @storage.scratch_scope(spark)
    def write_batch(files_df: DataFrame, batch_id: int) -> None:
        workbooks = Workbooks(storage.materialize(read_workbooks(files_df)))
        writes = [
            (history, workbooks.history),
            (errors, filter_errors(workbooks.outcomes)),
        ]
        visits_df, _ = run_concurrently(
            files_df.sparkSession,
            (partial(table.append, df, batch_id) for table, df in writes),
        )
        summary_df = summarize(workbooks.validation, visits_df, workbooks.outcomes)
        log.append(
            files_df.selectExpr("file_path AS workbook", "modified_at").join(
                summary_df, "workbook"
            ),
            batch_id,
        )

    return Flow(
        spark,
        out_dir,
        {
            "log": filter_workbook_files(uploads_df).writeStream.foreachBatch(
                write_batch
            )
        },
        log.read,
    )
