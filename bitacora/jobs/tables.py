"""Access to a data directory's input tables and the derived datasets shared across jobs."""

from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from bitacora.operators.columns import union_by_name
from bitacora.plans import current, site_sheets, worksheets
from bitacora.plans.ledger import WORKBOOK_SOURCE, build_ledger
from bitacora.plans.workbook_history import Workbooks
from bitacora.plans.workbook_sheets import DEFAULT_CONVENTIONS, Conventions
from bitacora.session import run_concurrently
from bitacora.sources import templates, xlsx
from bitacora.sources.folders import find_table, has_table, read_raw, read_table
from bitacora.sources.sheet_tables import read_sheet_table
from bitacora.sources.templates import Template
from bitacora.sources.uploads import UPLOAD_COLUMNS, list_uploads, read_uploads
from bitacora.storage import materialize, readable_path


class Tables:
    """Exposes datasets as lazy DataFrames over ``data_dir``, so Spark reads only what a job uses.

    Each input is a landed Parquet table, ``<name>.parquet``. If the table does not exist, its source files
    are read instead. ``stored_ledger`` is the path of a ledger written by an earlier job, which is read
    to avoid cleaning all its sources again. ``index_sheet`` and ``guess_dates`` control how
    workbooks and events are parsed.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        stored_ledger: str | None = None,
        index_sheet: str = DEFAULT_CONVENTIONS.index_sheet,
        guess_dates: bool = False,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.stored_ledger = stored_ledger
        self.conventions = Conventions(index_sheet)
        self.guess_dates = guess_dates

    def raw(self, template: Template) -> DataFrame:
        """Read the raw table for one worksheet."""
        return read_raw(self.spark, self.data_dir, template).drop("absent")

    def raws(self, *sheets: Template) -> dict[Template, DataFrame]:
        """Read several raw tables with all their ingestion metadata, listing their files concurrently."""
        readers = (
            partial(read_raw, self.spark, self.data_dir, template)
            for template in sheets
        )
        return dict(zip(sheets, run_concurrently(self.spark, readers)))

    def cleaned(self, template: Template) -> DataFrame:
        """Read and clean one worksheet."""
        return worksheets.clean_worksheet(
            read_raw(self.spark, self.data_dir, template), template
        ).drop("absent")

    def events(self, *sheets: Template) -> DataFrame:
        """Return the cleaned events from the given sheets (all five event sheets by default)."""
        return worksheets.clean_events(
            self.raws(*(sheets or templates.EVENT_SHEETS)), self.guess_dates
        ).drop("absent")

    def ledger(self, *sheets: Template) -> DataFrame:
        """Return :meth:`events` for the given sheets, combined with the workbook history."""
        if self.stored_ledger:
            sources = [
                WORKBOOK_SOURCE,
                *(template.table for template in sheets or templates.EVENT_SHEETS),
            ]
            ledger_df = self.spark.read.parquet(
                readable_path(self.spark, self.stored_ledger)
            )
            return ledger_df.filter(col("source").isin(sources))
        return build_ledger(
            *run_concurrently(
                self.spark,
                [partial(self.events, *sheets), lambda: self.workbooks.history],
            )
        )

    def _landed(self, table_name: str) -> DataFrame | None:
        return (
            read_table(self.spark, self.data_dir, table_name)
            if has_table(self.spark, self.data_dir, table_name)
            else None
        )

    def uploads(
        self,
        name_glob: str,
        max_content_bytes: int | None = None,
        depth: int | None = None,
    ) -> DataFrame:
        """Read the ``source_files`` table, falling back to :func:`read_uploads` with the given arguments."""
        landed_df = self._landed("source_files")
        if landed_df is None:
            return read_uploads(
                self.spark, self.data_dir, name_glob, max_content_bytes, depth
            )
        return landed_df.select(*UPLOAD_COLUMNS)

    @cached_property
    def sheet_uploads(self) -> DataFrame:
        """All uploads matching ``<site>/<raw table>.csv``. Other files may also be included."""
        return self.uploads(
            "{"
            + ",".join(template.table for template in templates.TEMPLATES)
            + "}.csv",
            depth=2,
        )

    def workbook_uploads(self, max_bytes: int = xlsx.MAX_WORKBOOK_BYTES) -> DataFrame:
        """Return the ``.xlsx`` uploads. When scanning a directory, files larger than ``max_bytes`` are not read."""
        return xlsx.filter_workbook_files(self.uploads("*.xlsx", max_bytes)).select(
            *UPLOAD_COLUMNS
        )

    @cached_property
    def uploading_sites(self) -> DataFrame:
        """The ``site`` of every upload regardless of file type, derived from file paths only."""
        landed_df = self._landed("source_files")
        return site_sheets.uploading_sites(
            list_uploads(self.spark, self.data_dir) if landed_df is None else landed_df
        )

    @cached_property
    def upload_history(self) -> DataFrame:
        """The union of :attr:`sheet_uploads` (with a null ``upload_id``) and ``later_uploads``, if that table exists."""
        initial_uploads = self.sheet_uploads.withColumn(
            "upload_id", lit(None).cast("long")
        )
        later_uploads = self._landed("later_uploads")
        return (
            initial_uploads
            if later_uploads is None
            else union_by_name(
                [initial_uploads, later_uploads.select(*UPLOAD_COLUMNS, "upload_id")]
            )
        )

    def _decoded_files(self, missing_table: str, sheets: Sequence[str]) -> DataFrame:
        files = read_uploads(
            self.spark, self.data_dir, "*.xlsx", xlsx.MAX_WORKBOOK_BYTES
        )
        if files.isEmpty():
            raise FileNotFoundError(
                f"{self.data_dir} holds neither {missing_table}.parquet nor .xlsx files"
            )
        return materialize(xlsx.read_workbooks(files, sheets))

    def workbook_sheets(self, *sheets: str) -> DataFrame:
        """Read :attr:`sheet_rows`, decoding only the named sheets when falling back to ``.xlsx`` files."""
        if has_table(self.spark, self.data_dir, "sheet_rows"):
            return read_sheet_table(
                self.spark, find_table(self.spark, self.data_dir, "sheet_rows")
            )
        return self._decoded_files("sheet_rows", sheets)

    @cached_property
    def sheet_rows(self) -> DataFrame:
        """The decoded maintenance workbooks, one per site."""
        return self.workbook_sheets()

    def online_sheets(self, *sheets: str) -> DataFrame:
        """Read each site's spreadsheet export. The ``.xlsx`` fallback decodes only ``sheets`` (all by default)."""
        landed_df = self._landed("online_rows")
        return (
            xlsx.to_online_rows(self._decoded_files("online_rows", sheets))
            if landed_df is None
            else landed_df
        )

    @cached_property
    def online_rows(self) -> DataFrame:
        """The result of :meth:`online_sheets` for the nine template worksheets."""
        return self.online_sheets(*(template.sheet for template in templates.TEMPLATES))

    @cached_property
    def workbooks(self) -> Workbooks:
        """The workbook processing pipeline over ``sheet_rows``."""
        return Workbooks(self.sheet_rows, self.conventions, self.guess_dates)

    @cached_property
    def inventory(self) -> DataFrame:
        """The current inventory record of each device."""
        return current.merge_inventory(
            current.build_inventory_updates(self.cleaned(templates.INVENTORY))
        )

    @cached_property
    def plan(self) -> DataFrame:
        """The current plan entry of each device."""
        return current.select_plan_entries(
            current.merge_plan(
                current.build_plan_updates(*map(self.cleaned, templates.PLANS))
            )
        )

    @cached_property
    def orders(self) -> DataFrame:
        """The current state of each work order."""
        return current.build_order_states(
            current.merge_orders(
                current.build_order_updates(self.raw(templates.WORK_ORDERS))
            )
        )

    @cached_property
    def repairs(self) -> DataFrame:
        """The repair events from closed work orders."""
        return self.cleaned(templates.WORK_ORDERS)
