"""Equipment management reports: fleet, loans, preventive maintenance, repairs and reliability.

If ``stored_ledger`` is set, a report reads the ``equipment_ledger`` output at that path instead of rebuilding it.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bitacora import storage
from bitacora.jobs.tables import Tables
from bitacora.plans import fleet, loans, preventive, reliability, repairs
from bitacora.plans.terms import FIRST_DAY, LAST_DAY, REPORT_YEAR
from bitacora.sources import templates
from bitacora.sources.folders import write_table


def _load_preventive_visits(tables: Tables) -> DataFrame:
    return preventive.filter_preventive_visits(tables.ledger(templates.SERVICE_HISTORY))


def _load_failures(tables: Tables, first_day: date, last_day: date) -> DataFrame:
    return reliability.build_device_failures(
        tables.inventory, tables.repairs, first_day, last_day
    )


def asset_overview(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stored_ledger: str | None = None,
) -> DataFrame:
    """Overwrite the ``overview`` table with one row per device, for use by an equipment viewer."""
    tables = Tables(spark, data_dir, stored_ledger)
    overview = fleet.build_overview(
        tables.inventory, tables.plan, tables.ledger(), tables.cleaned(templates.RISKS)
    )
    return write_table(
        overview,
        storage.join(storage.resolve_output_folder(spark, out_dir), "overview"),
    )


def fleet_age(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR, service_life: int = 10
) -> DataFrame:
    """Summarize equipment age by site and equipment type for replacement planning."""
    return fleet.profile_age(
        Tables(spark, data_dir).inventory, year, service_life=service_life
    )


def inventory_versions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite ``location_history`` with each device's locations and their validity intervals."""
    location_history = fleet.build_location_history(
        Tables(spark, data_dir).cleaned(templates.INVENTORY)
    )
    return write_table(
        location_history,
        storage.join(storage.resolve_output_folder(spark, out_dir), "location_history"),
    )


def loan_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loans between each pair of units to show which units depend on borrowed equipment."""
    return loans.count_flows(Tables(spark, data_dir).cleaned(templates.LOANS))


def loan_custody(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the custody history of each loaned device and flag breaks in the chain of custody."""
    return loans.trace_custody(Tables(spark, data_dir).cleaned(templates.LOANS))


def plan_compliance(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    stored_ledger: str | None = None,
) -> DataFrame:
    """Reconcile preventive maintenance marked as completed in the plans against the service histories."""
    tables = Tables(spark, data_dir, stored_ledger)
    return preventive.measure_compliance(
        tables.plan, _load_preventive_visits(tables), year
    )


def overdue_preventive(
    spark: SparkSession,
    data_dir: str,
    as_of: date = LAST_DAY,
    stored_ledger: str | None = None,
) -> DataFrame:
    """Compute the next preventive visit due date for each device in the plan and flag overdue devices."""
    tables = Tables(spark, data_dir, stored_ledger)
    return preventive.find_overdue(tables.plan, _load_preventive_visits(tables), as_of)


def preventive_calendar(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = REPORT_YEAR + 1,
) -> DataFrame:
    """Write a draft preventive visit schedule with assignees, built from both plans, to ``calendar_<year>``."""
    path = storage.join(
        storage.resolve_output_folder(spark, out_dir), f"calendar_{year}"
    )
    return write_table(
        preventive.build_maintenance_schedule(Tables(spark, data_dir).plan, year), path
    )


def failures_after_preventive(
    spark: SparkSession,
    data_dir: str,
    within_days: int = 30,
    stored_ledger: str | None = None,
) -> DataFrame:
    """Rate maintenance providers by how often a device needs repair soon after a preventive visit."""
    tables = Tables(spark, data_dir, stored_ledger)
    return preventive.rate_providers(
        tables.plan, _load_preventive_visits(tables), tables.repairs, within_days
    )


def repair_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each dispatch for external repair to the device's return delivery."""
    tables = Tables(spark, data_dir)
    return repairs.match_returns(
        tables.cleaned(templates.DISPATCHES), tables.cleaned(templates.DELIVERIES)
    )


def failure_episodes(
    spark: SparkSession, data_dir: str, max_gap_days: int = 30
) -> DataFrame:
    """Group each device's closely spaced repairs into episodes to identify recurring faults."""
    return repairs.group_repair_episodes(Tables(spark, data_dir).repairs, max_gap_days)


def risk_followup(
    spark: SparkSession, data_dir: str, span_days: int = 180
) -> DataFrame:
    """Report whether a device's repairs continued after each risk register entry."""
    tables = Tables(spark, data_dir)
    return repairs.measure_risk_outcomes(
        tables.cleaned(templates.RISKS), tables.repairs, span_days
    )


def top_failing_assets(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Rank each site's most repaired devices as candidates for replacement."""
    tables = Tables(spark, data_dir)
    return repairs.rank_by_repairs(tables.inventory, tables.repairs, top_n)


def asset_downtime(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Compute each device's downtime in days and its availability for the given year."""
    tables = Tables(spark, data_dir)
    return repairs.measure_downtime(tables.inventory, tables.orders, year)


def work_order_backlog(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Compute the size and age of each site's open work order backlog at each month end."""
    return repairs.track_backlog(Tables(spark, data_dir).orders, first_day, last_day)


def model_reliability(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Compare equipment models across all sites by failure count and time between failures."""
    return reliability.compare_models(
        _load_failures(Tables(spark, data_dir), first_day, last_day)
    )


def unit_failure_rates(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Compare units by failures per device-year, attributing each failure to the device's unit at the time."""
    tables = Tables(spark, data_dir)
    location_history = fleet.build_location_history(tables.cleaned(templates.INVENTORY))
    return reliability.compare_units(
        location_history, tables.repairs, first_day, last_day
    )


def failure_spikes(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Flag months in which a model fails far more often than in the preceding year."""
    return reliability.find_spikes(
        _load_failures(Tables(spark, data_dir), first_day, last_day), first_day
    )


def failure_weibull_fit(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Fit a Weibull distribution to each model's time between failures to distinguish wear-out from early failure."""
    return reliability.fit_weibull(
        _load_failures(Tables(spark, data_dir), first_day, last_day), last_day
    )
