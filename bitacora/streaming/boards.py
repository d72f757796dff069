"""Streaming flows that maintain aggregate tables (boards), upserting rows as late and corrected data arrives."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    element_at,
    expr,
    from_json,
    inline,
    lit,
    max_by,
    struct,
    to_date,
)

from bitacora import storage
from bitacora.functions.base import nested_literal
from bitacora.operators.ordering import category_rank, keep_last
from bitacora.plans import current, terms, worksheets
from bitacora.plans.terms import DEVICE_KEY
from bitacora.session import get_partition_count
from bitacora.sources.batch_tables import MergeTable
from bitacora.sources.templates import WORK_ORDERS
from bitacora.streaming.flow import Flow, Streams
from bitacora.streaming.latest import build_latest_changelog

# Device status after each movement type. When timestamps tie, later entries take precedence.
STATUS_BY_MOVEMENT = {
    terms.DISPATCH: "at_service",
    terms.LOAN: "on_loan",
    terms.DELIVERY: "delivered",
}
UNIT_KEYS = ["site", "servicio"]
BUCKETS_PER_PARTITION = 16


def _build_upsert_flow(
    totals: DataFrame, keys: Sequence[str], version_col: str, out_dir: str
) -> Flow:
    """Build a flow that upserts the updated rows of a streaming aggregation into ``board``.

    ``version_col`` increases monotonically, so it identifies the latest row per key and makes batch replays idempotent.
    """
    spark = totals.sparkSession
    board = MergeTable(
        spark,
        storage.join(out_dir, "board"),
        partial(keep_last, keys=keys, order=[version_col]),
    )
    writer = totals.writeStream.outputMode("update").foreachBatch(
        lambda batch, _: board.upsert(batch)
    )
    return Flow(spark, out_dir, {"board": writer}, board.read)


def count_daily_activity(
    streams: Streams, out_dir: str, late_after_days: int = 7
) -> Flow:
    """Count total and late events per site, day and type. Late events are counted under their event date."""
    keys = ["site", "event_day", "tipo"]
    totals = (
        worksheets.clean_events(streams)
        .withColumn("event_day", to_date("fecha"))
        .groupBy(*keys)
        .agg(
            count("*").alias("events"),
            count_if(datediff("loaded_at", "event_day") > late_after_days).alias(
                "late_events"
            ),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )
    return _build_upsert_flow(totals, keys, "events", out_dir)


def track_asset_status(streams: Streams, out_dir: str) -> Flow:
    """Track each device's status from its latest movement, ordered by event time rather than arrival time."""
    status = element_at(
        nested_literal(STATUS_BY_MOVEMENT, "map<string,string>"), col("tipo")
    )
    state = struct(
        status.alias("status"), col("fecha").alias("status_since"), "documento"
    )
    sort_key = struct(
        "fecha", category_rank("tipo", list(STATUS_BY_MOVEMENT)), "row_id"
    )
    latest_status = (
        worksheets.clean_events(streams)
        .groupBy(*DEVICE_KEY)
        .agg(max_by(state, sort_key).alias("state"), count("*").alias("movements"))
        .select(*DEVICE_KEY, "state.*", "movements")
    )
    return _build_upsert_flow(latest_status, DEVICE_KEY, "movements", out_dir)


def _resolve_state_buckets(
    spark: SparkSession, out_dir: str, wanted: int | None
) -> int:
    """Return the state bucket count, persisting it on the flow's first run and reusing it afterwards."""
    path = storage.join(out_dir, "_STATE_BUCKETS")
    if storage.read_metadata(spark, path) is None:
        storage.write_metadata(
            spark,
            path,
            {"buckets": wanted or BUCKETS_PER_PARTITION * get_partition_count(spark)},
        )
    return storage.read_metadata(spark, path)["buckets"]


def _compute_order_deltas(updates: DataFrame, num_buckets: int) -> DataFrame:
    """Convert updates to count deltas that add each order's latest version and retract the version it replaces."""
    value_expr = (
        "struct(site, coalesce(servicio, '') AS servicio, closed IS NULL AS is_open,"
        " if(closed IS NULL, opened, NULL) AS open_since)"
    )
    versions = updates.selectExpr(
        "to_json(array(site, ot)) AS key",
        "string(loaded_at) AS arrival",
        "row_id",
        f"to_json({value_expr}) AS value",
    )
    parsed = from_json(
        "value", "site string, servicio string, is_open boolean, open_since date"
    )
    return (
        build_latest_changelog(versions, num_buckets)
        .withColumn("tally", parsed)
        .selectExpr("tally.*", "step AS orders")
    )


def _aggregate_by_unit(deltas: DataFrame) -> DataFrame:
    """Aggregate deltas into one row per unit. ``tallies`` holds counts per open date, so the date range bounds its size."""
    daily_counts = deltas.groupBy(*UNIT_KEYS, "is_open", "open_since").agg(
        F.sum("orders").alias("orders")
    )
    return daily_counts.groupBy(*UNIT_KEYS).agg(
        expr("sum(if(is_open, orders, 0)) AS open_orders"),
        expr("sum(if(is_open, 0, orders)) AS closed_orders"),
        expr("min(open_since) FILTER (WHERE orders > 0) AS oldest_open"),
        expr(
            "collect_list(struct(is_open, open_since, orders)) FILTER (WHERE orders > 0) AS tallies"
        ),
    )


def count_open_orders(
    streams: Streams, out_dir: str, state_buckets: int | None = None
) -> Flow:
    """Count open and closed work orders per site and unit, using only the latest version of each order.

    The latest versions are kept in the query's state, and each micro-batch updates only the affected units.
    A minimum cannot be retracted incrementally, so the oldest open order is derived from counts per open date.
    Units with no remaining orders stay in the table with zero counts and are filtered out on read.
    ``state_buckets`` applies only on the first run; use about one bucket per thousand expected orders.
    """
    spark = streams[WORK_ORDERS].sparkSession
    board = MergeTable(
        spark,
        storage.join(out_dir, "board"),
        partial(keep_last, keys=UNIT_KEYS, order=["batch_no"]),
    )

    @storage.scratch_scope(spark)
    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        # Evaluate the batch even if it was already written to the board, so that the state store is updated.
        deltas = storage.materialize(batch)
        if board.batch_count() > batch_id:
            return
        if batch_id > 0:
            affected_units = board.read().join(
                deltas.select(*UNIT_KEYS).distinct(), UNIT_KEYS, "left_semi"
            )
            deltas = deltas.unionByName(
                affected_units.select(*UNIT_KEYS, inline("tallies"))
            )
        board.upsert(
            _aggregate_by_unit(deltas).withColumn(
                "batch_no", lit(batch_id).cast("long")
            )
        )

    def read_board() -> DataFrame:
        return (
            board.read()
            .filter("open_orders + closed_orders > 0")
            .drop("tallies", "batch_no")
        )

    deltas = _compute_order_deltas(
        current.build_order_updates(streams[WORK_ORDERS]),
        _resolve_state_buckets(spark, out_dir, state_buckets),
    )
    return Flow(
        spark,
        out_dir,
        {"board": deltas.writeStream.foreachBatch(upsert_batch)},
        read_board,
    )
