"""Upsert jobs that maintain one current row per event, device, plan entry and work order.

Each job merges the landed rows into its target table in ``out_dir``, batch by batch in arrival order.
Rerunning a job on newer rows, or on the same rows, merges them into the existing table.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from bitacora import storage
from bitacora.jobs.tables import Tables
from bitacora.plans import current, worksheets
from bitacora.sources import templates
from bitacora.sources.arrivals import DEFAULT_NUM_BATCHES, compute_arrival_periods
from bitacora.sources.batch_tables import MergeTable


def _open_merge_table(
    spark: SparkSession, out_dir: str | None, name: str, merge: Callable
) -> MergeTable:
    return MergeTable(
        spark, storage.join(storage.resolve_output_folder(spark, out_dir), name), merge
    )


def ledger_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Upsert into ``events`` by event key, so corrections replace earlier versions."""
    raw_dfs = Tables(spark, data_dir).raws(*templates.EVENT_SHEETS)
    events = worksheets.clean_events(raw_dfs)
    target_table = _open_merge_table(spark, out_dir, "events", current.merge_events)
    for period in compute_arrival_periods(raw_dfs.values(), batches):
        target_table.upsert(current.build_event_updates(period.rows_of(events)))
    return target_table.read()


def inventory_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Upsert each device's latest survey into ``inventory``; late-arriving older surveys do not overwrite it."""
    surveys = Tables(spark, data_dir).cleaned(templates.INVENTORY)
    target_table = _open_merge_table(
        spark, out_dir, "inventory", current.merge_inventory
    )
    for period in compute_arrival_periods([surveys], batches):
        target_table.upsert(current.build_inventory_updates(period.rows_of(surveys)))
    return target_table.read()


def work_order_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Upsert each work order's current state into ``orders`` as it is opened, closed or corrected."""
    raw_df = Tables(spark, data_dir).raw(templates.WORK_ORDERS)
    updates = current.build_order_updates(raw_df)
    target_table = _open_merge_table(spark, out_dir, "orders", current.merge_orders)
    for period in compute_arrival_periods([raw_df], batches):
        target_table.upsert(period.rows_of(updates))
    return current.build_order_states(target_table.read())


def plan_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Upsert both maintenance plans into ``plan``, keeping one current entry per device."""
    plans = [Tables(spark, data_dir).cleaned(template) for template in templates.PLANS]
    updates = current.build_plan_updates(*plans)
    target_table = _open_merge_table(spark, out_dir, "plan", current.merge_plan)
    for period in compute_arrival_periods(plans, batches):
        target_table.upsert(period.rows_of(updates))
    return current.select_plan_entries(target_table.read())
