"""Append-only streaming flows for the ledger, deduplicated events, alerts and repair returns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    datediff,
    explode,
    floor,
    sequence,
    to_date,
    unix_date,
)

from bitacora import storage
from bitacora.functions.text import normalized, null_to_empty
from bitacora.operators.salting import (
    SALT,
    hint_sort_merge,
    replicate_per_salt,
    with_salt,
)
from bitacora.plans import quality, worksheets
from bitacora.plans.terms import CRITICAL, DEVICE_KEY
from bitacora.sources.templates import DELIVERIES, DISPATCHES, Template
from bitacora.streaming.flow import Flow, Streams

# Spark does not handle join skew automatically in stateful queries, so these joins are salted.
DEFAULT_NUM_SALTS = 16
SALTS_PER_PERIOD = 4
# Salting for deduplication does not replicate rows, so the salt count can be high.
DEDUPLICATION_SALTS = 1024


def _build_append_flow(out_dir: str, **tables: DataFrame) -> Flow:
    """Build a flow on Spark's file sink, whose log ensures exactly-once output. Reading it returns the first table."""
    paths = {name: storage.join(out_dir, name) for name in tables}
    writers = {
        name: df.writeStream.format("parquet").option("path", paths[name])
        for name, df in tables.items()
    }
    name, df = next(iter(tables.items()))
    spark = df.sparkSession
    return Flow(
        spark,
        out_dir,
        writers,
        lambda: spark.read.schema(df.schema).parquet(paths[name]),
    )


def _deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit one row per key, in the first micro-batch that contains the key. Only keys are kept in state.

    Duplicates are first dropped within each salt, so a hot key sends only a few rows to its final task.
    """
    salted = with_salt(df, ["row_id"], DEDUPLICATION_SALTS)
    return salted.dropDuplicates([*keys, SALT]).dropDuplicates(list(keys)).drop(SALT)


def ingest_ledger(streams: Streams, out_dir: str) -> Flow:
    """Append cleaned events to ``ledger``, and rows that produce no event to ``quarantine``."""
    rejects = quality.find_rejects(quality.standardize_raw_rows(streams))
    return _build_append_flow(
        out_dir,
        ledger=worksheets.clean_events(streams).drop("absent"),
        quarantine=rejects,
    )


def deduplicate_events(streams: Streams, out_dir: str) -> Flow:
    """Deduplicate events by site and event key, appending the first occurrence to ``unique_events``."""
    events = worksheets.clean_events(streams).selectExpr(
        "site",
        "id_unico",
        "date(fecha) AS event_day",
        "row_id",
        "serie",
        "tipo",
        "reporte",
        "documento",
    )
    return _build_append_flow(
        out_dir, unique_events=_deduplicate_by_key(events, ["site", "id_unico"])
    )


def alert_on_critical(streams: Streams, out_dir: str, plan: DataFrame) -> Flow:
    """Append one row to ``alerts`` per distinct dispatch of a device that the plan marks as critical."""
    critical_devices = plan.filter(col("categoria") == CRITICAL).select(
        *DEVICE_KEY, "servicio", "proveedor"
    )
    lookup = hint_sort_merge(
        replicate_per_salt(storage.materialize(critical_devices), DEFAULT_NUM_SALTS)
    )
    dispatches = with_salt(
        worksheets.clean_worksheet(streams[DISPATCHES], DISPATCHES),
        ["row_id"],
        DEFAULT_NUM_SALTS,
    )
    alerts = _deduplicate_by_key(
        dispatches.join(lookup, [*DEVICE_KEY, SALT]).drop("reporte"),
        [*DEVICE_KEY, "id_unico"],
    ).select(
        *DEVICE_KEY,
        "id_unico",
        to_date("fecha").alias("sent_on"),
        null_to_empty(normalized("documento")).alias("documento"),
        "servicio",
        "proveedor",
    )
    return _build_append_flow(out_dir, alerts=alerts)


def pair_returns(
    streams: Streams, out_dir: str, within_days: int = 90, salts: int = SALTS_PER_PERIOD
) -> Flow:
    """Join each dispatch to its device's deliveries up to ``within_days`` days later and append to ``returns``.

    Both sides stay in the join state, so arrival order does not matter. The join key combines the device, a date
    bucket and a salt: a dispatch is compared only against the two buckets that can contain a match, and events
    with a placeholder serial number are spread across many tasks. Each dispatch is replicated once per salt.
    If one serial number accounts for most events, increase ``salts`` before the flow's first run.
    """

    def select_device_events(
        template: Template, row_id_col: str, date_col: str
    ) -> DataFrame:
        events = worksheets.clean_listings(
            {template: streams[template]}, distinct_serials=True
        )
        return events.selectExpr(
            *DEVICE_KEY, f"row_id AS {row_id_col}", f"date(fecha) AS {date_col}"
        )

    def to_date_bucket(date_col: str, offset_days: int = 0) -> Column:
        return floor((unix_date(date_col) + offset_days) / (within_days + 1))

    dispatches = select_device_events(
        DISPATCHES, "dispatch_row_id", "sent_on"
    ).withColumn(
        "period",
        explode(
            sequence(to_date_bucket("sent_on"), to_date_bucket("sent_on", within_days))
        ),
    )
    deliveries = select_device_events(
        DELIVERIES, "delivery_row_id", "returned_on"
    ).withColumn("period", to_date_bucket("returned_on"))
    pairs = (
        replicate_per_salt(dispatches, salts)
        .join(
            with_salt(deliveries, ["delivery_row_id"], salts),
            [*DEVICE_KEY, "period", SALT],
        )
        .withColumn("days_away", datediff("returned_on", "sent_on"))
        .filter(col("days_away").between(0, within_days))
        .select(
            "dispatch_row_id",
            "delivery_row_id",
            "serie",
            "site",
            "sent_on",
            "returned_on",
            "days_away",
        )
    )
    return _build_append_flow(out_dir, returns=pairs)
