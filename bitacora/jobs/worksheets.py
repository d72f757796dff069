"""Jobs that clean the nine worksheets and write them as CSV, individually or in one resumable run.

With ``guess_dates``, dates that match no accepted format are parsed leniently before being treated as missing.
"""

import logging
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, inline

from bitacora import storage
from bitacora.functions.base import nested_literal
from bitacora.operators.columns import (
    MissingColumnsError,
    add_missing_columns,
    rename_columns,
    add_constant_columns,
    union_by_name,
)
from bitacora.plans.worksheets import clean_worksheet, output_headers
from bitacora.session import run_concurrently
from bitacora.sources import damage, templates
from bitacora.sources.csv_tables import read_written_csv, write_csv
from bitacora.sources.folders import read_raw
from bitacora.sources.templates import TEMPLATES, Template

log = logging.getLogger(__name__)

# Row metadata added during landing and excluded from cleaned outputs.
_LANDING_METADATA_COLUMNS = ("loaded_at", "absent")


@dataclass(frozen=True)
class SourceReport:
    """A source's status (``missing``, ``empty``, ``failed`` or ``ok``) and its input and output row counts."""

    source: str
    status: str
    rows_in: int = 0
    rows_out: int = 0


def reports_to_dataframe(
    spark: SparkSession, reports: Sequence[SourceReport]
) -> DataFrame:
    schema = "array<struct<source: string, status: string, rows_in: bigint, rows_out: bigint>>"
    return spark.range(1, numPartitions=1).select(
        inline(nested_literal([asdict(r) for r in reports], schema))
    )


def _load_source(
    spark: SparkSession, raw_dir: str, template: Template
) -> tuple[DataFrame | None, str]:
    """Return the source DataFrame with status ``ok``, or None with status ``missing`` or ``empty``."""
    try:
        raw = read_raw(spark, raw_dir, template)
        if not raw.isEmpty():
            return raw, "ok"
    except damage.READ_EXCEPTIONS as error:
        log.warning("%s cannot be read: %s", template.table, error)
        return None, "missing"
    log.warning("%s is empty", template.table)
    return None, "empty"


def _build_source_report(
    raw: DataFrame, template: Template, status: str
) -> SourceReport:
    """Build a report with the source's row count, or with status ``missing`` if any cell is unreadable."""
    try:
        return SourceReport(template.table, status, damage.count_readable_rows(raw))
    except damage.READ_EXCEPTIONS as error:
        log.warning("%s cannot be read: %s", template.table, error)
        return SourceReport(template.table, "missing")


def write_cleaned(
    raw: DataFrame,
    template: Template,
    out_dir: str,
    guess_dates: bool = False,
    **metadata: object,
) -> SourceReport:
    """Clean one source, overwrite its CSV output and mark it as finished with the given metadata.

    Rows are validated and counted in the same stage that cleans and writes them, which avoids extra scans.
    If the source is corrupt or the write fails, the previous output is preserved.
    """
    input_metrics = Observation()
    output_metrics = Observation()
    cleaned_df = clean_worksheet(
        raw.observe(input_metrics, *damage.full_scan_aggregates(raw)),
        template,
        guess_dates,
    ).drop(*_LANDING_METADATA_COLUMNS)
    output_df = rename_columns(cleaned_df, output_headers(template))
    output_path = storage.join(out_dir, template.output)
    write_csv(output_df.observe(output_metrics, count("*").alias("rows")), output_path)
    report = SourceReport(
        template.table, "ok", input_metrics.get["rows"], output_metrics.get["rows"]
    )
    storage.mark_finished(
        raw.sparkSession,
        output_path,
        report=asdict(report),
        schema=output_df.schema.toDDL(),
        **metadata,
    )
    log.info(
        "%s: %d rows read, %d written to %s",
        template.table,
        report.rows_in,
        report.rows_out,
        output_path,
    )
    return report


class CleaningRun:
    """One attempt at cleaning the sources in a raw directory and writing them to an output directory.

    An output is finished only once its completion metadata has this run's id. Resuming starts a new
    attempt of the same run: it keeps finished outputs and reprocesses the rest, including partial writes.
    ``sources`` holds the raw DataFrames cleaned in this attempt, so callers can reuse them.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw_dir: str,
        out_dir: str,
        resume: bool = False,
        guess_dates: bool = False,
    ):
        self.spark = spark
        self.raw_dir = raw_dir
        self.out_dir = out_dir
        self.guess_dates = guess_dates
        self.sources: dict[Template, DataFrame] = {}
        run_metadata_path = storage.join(out_dir, "_RUN")
        previous_attempt = (
            storage.read_metadata(spark, run_metadata_path) if resume else None
        )
        self.run = previous_attempt["run"] if previous_attempt else uuid.uuid4().hex
        self.attempt = previous_attempt["attempt"] + 1 if previous_attempt else 1
        storage.write_metadata(
            spark, run_metadata_path, {"run": self.run, "attempt": self.attempt}
        )

    def finished(self, template: Template) -> dict | None:
        """Return the completion metadata for the source's output, or None if this run has not finished it."""
        metadata = storage.read_finished_metadata(
            self.spark, storage.join(self.out_dir, template.output)
        )
        return metadata if metadata and metadata.get("run") == self.run else None

    def _process(self, template: Template) -> SourceReport:
        if metadata := self.finished(template):
            return SourceReport(**metadata["report"])
        raw, status = _load_source(self.spark, self.raw_dir, template)
        if raw is None:
            return SourceReport(template.table, status)
        try:
            report = write_cleaned(
                raw,
                template,
                self.out_dir,
                self.guess_dates,
                run=self.run,
                attempt=self.attempt,
            )
        except MissingColumnsError as error:
            log.error("%s", error)
        except damage.READ_EXCEPTIONS as error:
            if damage.is_read_failure(error):
                log.warning(
                    "%s is damaged, so its earlier output stays: %s",
                    template.table,
                    error,
                )
                return SourceReport(template.table, "missing")
            log.exception("%s could not be written", template.table)
        else:
            self.sources[template] = raw
            return report
        return _build_source_report(raw, template, "failed")

    def process(self, sheets: Sequence[Template] = TEMPLATES) -> list[SourceReport]:
        """Process unfinished sources concurrently. A failed source is reported without stopping the others."""
        return run_concurrently(
            self.spark, (partial(self._process, template) for template in sheets)
        )

    def _sites_of_rows(self, template: Template, metadata: dict) -> DataFrame:
        """Return the site of every input and output row of a finished source."""
        raw = read_raw(self.spark, self.raw_dir, template)
        output_df = read_written_csv(
            self.spark, storage.join(self.out_dir, template.output), metadata["schema"]
        )
        tagged_dfs = [
            add_constant_columns(raw, {"raw": True}),
            add_constant_columns(output_df, {"raw": False}),
        ]
        combined_df = union_by_name(
            add_missing_columns(df, {"site": ""}).select("site", "raw")
            for df in tagged_dfs
        )
        return add_constant_columns(
            combined_df.fillna(""),
            {"source": template.table, "attempt": metadata["attempt"]},
        )

    def rows_by_site(self) -> DataFrame:
        """Return input and output row counts per finished source and site, with the attempt that finished it."""
        metadata_by_template = {
            template: self.finished(template) for template in TEMPLATES
        }
        read_tasks = [
            partial(self._sites_of_rows, template, metadata)
            for template, metadata in metadata_by_template.items()
            if metadata
        ]
        empty_df = self.spark.createDataFrame(
            [], "source string, site string, raw boolean, attempt int"
        )
        return (
            union_by_name(run_concurrently(self.spark, read_tasks) or [empty_df])
            .groupBy("source", "site")
            .agg(
                count_if("raw").alias("rows_in"),
                count_if(~col("raw")).alias("rows_out"),
                F.max("attempt").alias("attempt"),
            )
        )


def run_all(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    resume: bool = False,
    guess_dates: bool = False,
) -> DataFrame:
    """Clean all nine worksheets, from landed tables or CSV exports, and report row counts for each."""
    run = CleaningRun(
        spark,
        data_dir,
        storage.resolve_output_folder(spark, out_dir),
        resume,
        guess_dates,
    )
    return reports_to_dataframe(spark, run.process())


def finish_run(
    spark: SparkSession, data_dir: str, out_dir: str, guess_dates: bool = False
) -> DataFrame:
    """Resume an interrupted run, and count each site's rows in the final outputs."""
    run = CleaningRun(spark, data_dir, out_dir, resume=True, guess_dates=guess_dates)
    run.process()
    return run.rows_by_site()


def tolerant_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status (``missing``, ``empty`` or ``ok``) and row count of each of the nine sources."""

    def inspect_source(template: Template) -> SourceReport:
        raw, status = _load_source(spark, data_dir, template)
        return (
            SourceReport(template.table, status)
            if raw is None
            else _build_source_report(raw, template, status)
        )

    reports = run_concurrently(
        spark, (partial(inspect_source, template) for template in TEMPLATES)
    )
    return reports_to_dataframe(spark, reports).drop("rows_out")


def _clean_source(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    template: Template,
    guess_dates: bool = False,
) -> DataFrame:
    """Write one source's output and return its lazy plan, since rereading CSV would conflate empty strings and nulls."""
    raw = read_raw(spark, data_dir, template)
    if raw.isEmpty():
        log.warning("%s is empty, so nothing is written", template.table)
        raw = spark.createDataFrame([], template.schema)
    else:
        write_cleaned(
            raw, template, storage.resolve_output_folder(spark, out_dir), guess_dates
        )
    return clean_worksheet(raw, template, guess_dates).drop(*_LANDING_METADATA_COLUMNS)


def maintenance_plan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the yearly preventive plan, keyed by serial number, and write it to ``pmp2025_processed``."""
    return _clean_source(spark, data_dir, out_dir, templates.YEARLY_PLAN)


def high_index_plan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the plan for devices with a high maintenance index and write it to ``pmp_im_processed``."""
    return _clean_source(spark, data_dir, out_dir, templates.HIGH_INDEX_PLAN)


def delivery_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    guess_dates: bool = False,
) -> DataFrame:
    """Write one dated, keyed event per delivered serial number to ``ae_processed``."""
    return _clean_source(spark, data_dir, out_dir, templates.DELIVERIES, guess_dates)


def loan_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    guess_dates: bool = False,
) -> DataFrame:
    """Write one dated, keyed event per loaned serial number to ``ap_processed``."""
    return _clean_source(spark, data_dir, out_dir, templates.LOANS, guess_dates)


def service_dispatch_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    guess_dates: bool = False,
) -> DataFrame:
    """Write one dated, keyed event per serial number sent out for repair to ``cs_processed``."""
    return _clean_source(spark, data_dir, out_dir, templates.DISPATCHES, guess_dates)


def asset_inventory(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    guess_dates: bool = False,
) -> DataFrame:
    """Clean the inventory, parsing years and survey dates, and write it to ``catastro_processed``."""
    return _clean_source(spark, data_dir, out_dir, templates.INVENTORY, guess_dates)


def work_order_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    guess_dates: bool = False,
) -> DataFrame:
    """Write one event per closed work order and serial number to ``ot2025_processed``."""
    return _clean_source(spark, data_dir, out_dir, templates.WORK_ORDERS, guess_dates)


def high_index_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    guess_dates: bool = False,
) -> DataFrame:
    """Clean the tabular service history and write dated, keyed events to ``hdv_im_processed``."""
    return _clean_source(
        spark, data_dir, out_dir, templates.SERVICE_HISTORY, guess_dates
    )


def risk_register(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    guess_dates: bool = False,
) -> DataFrame:
    """Clean the failure-risk register, keyed by serial number and date, and write it to ``amfe_processed``."""
    return _clean_source(spark, data_dir, out_dir, templates.RISKS, guess_dates)
