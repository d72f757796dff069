"""Command-line interface: ``bitacora JOB DATA_DIR [options]``.

Every public function in :mod:`bitacora.jobs` whose first parameters are ``(spark, data_dir)`` becomes a
subcommand, and its remaining parameters become that subcommand's options.
"""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame
from pyspark.sql.types import AtomicType

from bitacora import jobs, storage
from bitacora.session import start_session
from bitacora.sources.csv_tables import write_csv
from bitacora.sources.folders import write_table
from bitacora.sources.templates import TEMPLATES, Template

Job = Callable[..., DataFrame]
MAX_DISPLAY_ROWS = 20


def _template(table: str) -> Template:
    for template in TEMPLATES:
        if template.table == table:
            return template
    raise argparse.ArgumentTypeError(
        f"choose one of {', '.join(template.table for template in TEMPLATES)}"
    )


# add_argument() kwargs by parameter annotation. Any other type is used as its own converter.
_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": "store_true"},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    str | None: {},
    int | None: {"type": int},
    float | None: {"type": float},
    Sequence[str]: {"nargs": "+"},
    Template: {"type": _template, "metavar": "RAW_TABLE"},
}


def collect_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the job functions in the given modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def find_jobs() -> dict[str, Job]:
    """Discover all jobs in :mod:`bitacora.jobs`, keyed by name and ordered by module."""
    module_names = (
        f"{jobs.__name__}.{info.name}" for info in pkgutil.iter_modules(jobs.__path__)
    )
    return collect_jobs(*map(importlib.import_module, module_names))


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def build_parser(offered: Mapping[str, Job]) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="bitacora", description="Clean and analyse medical-equipment spreadsheets."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in offered.items():
        summary = inspect.getdoc(job).splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(
            name, help=summary.replace("%", "%%"), description=summary
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="the folder of landed tables or of raw files"
        )
        for option in _get_job_options(job):
            required = option.default is option.empty
            subparser.add_argument(
                "--" + option.name.replace("_", "-"),
                required=required,
                default=option.default,
                help=None if required or not option.default else "default: %(default)s",
                **_ARGPARSE_KWARGS_BY_TYPE.get(
                    option.annotation, {"type": option.annotation}
                ),
            )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="a new folder for the result, which is otherwise shown",
        )
        subparser.add_argument(
            "--save-as",
            choices=["csv", "parquet"],
            help="default: CSV, unless a column is nested",
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
    return parser


def _has_flat_schema(df: DataFrame) -> bool:
    return all(isinstance(field.dataType, AtomicType) for field in df.schema)


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Job] | None = None
) -> None:
    """Run a job from ``offered`` (default: :func:`find_jobs`), then save its result or show the first rows."""
    parser = build_parser(offered or find_jobs())
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("bitacora").setLevel(logging.INFO)

    spark = start_session(args.master)
    if args.save is not None and storage.exists(spark, args.save):
        parser.error(f"{args.save} already exists")
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(args.job)
    }
    result_df = args.job(spark, args.data_dir, **options)
    if args.save is None:
        result_df.show(MAX_DISPLAY_ROWS, truncate=40)
    elif args.save_as == "csv" or (
        args.save_as is None and _has_flat_schema(result_df)
    ):
        write_csv(result_df, args.save)
    else:
        write_table(result_df, args.save)
