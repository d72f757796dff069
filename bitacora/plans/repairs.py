"""Device repair metrics: turnaround time, frequency, risk outcomes, downtime and backlog."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    trunc,
    try_divide,
    try_element_at,
    unix_date,
    when,
)

from bitacora.functions.text import normalized
from bitacora.operators.cleaning import drop_blank_keys, explode_distinct_serials
from bitacora.operators.ordering import top_per_group
from bitacora.operators.salting import salted_lookup_join
from bitacora.plans.days import build_device_calendar, with_day
from bitacora.plans.terms import DEVICE_KEY, FIRST_DAY, LAST_DAY, REPORT_YEAR
from bitacora.storage import materialize


def _next_day_with(flag_col: str, same_day: bool = False) -> Column:
    """Return the device's next day with ``flag_col`` set, computed as a running minimum in descending date order."""
    descending_window = Window.partitionBy(*DEVICE_KEY).orderBy(desc("day"))
    lookahead_window = descending_window.rowsBetween(
        Window.unboundedPreceding, 0 if same_day else -1
    )
    return F.min(when(col(flag_col), col("day"))).over(lookahead_window)


def match_returns(dispatches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Match each dispatch day to the device's first delivery on or after it, flagging any repeat dispatch in between."""
    calendar = build_device_calendar(
        {"sent": dispatches, "delivered": deliveries}
    ).withColumns(
        {
            "returned_on": _next_day_with("delivered", same_day=True),
            "next_sent": _next_day_with("sent"),
        }
    )
    return calendar.filter("sent").selectExpr(
        *DEVICE_KEY,
        "day AS sent_on",
        "returned_on",
        "datediff(returned_on, day) AS days_away",
        "coalesce(next_sent < returned_on, next_sent IS NOT NULL) AS sent_again",
    )


def group_repair_episodes(repairs: DataFrame, max_gap_days: int = 30) -> DataFrame:
    """Sessionize each device's repairs into episodes, starting a new one when the gap exceeds ``max_gap_days``."""
    daily_repairs = (
        with_day(repairs)
        .groupBy(*DEVICE_KEY, "day")
        .agg(count_distinct("id_unico").alias("repairs"))
    )
    device_window = Window.partitionBy(*DEVICE_KEY).orderBy("day")
    return (
        daily_repairs.withColumn(
            "after_gap", datediff("day", lag("day").over(device_window)) > max_gap_days
        )
        .withColumn("episode_no", count_if("after_gap").over(device_window) + 1)
        .groupBy(*DEVICE_KEY, "episode_no")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.sum("repairs").alias("repairs"),
            (count("*") > 1).alias("recurrent"),
        )
    )


def measure_risk_outcomes(
    risks: DataFrame, repairs: DataFrame, window_days: int = 180
) -> DataFrame:
    """Count repair days within ``window_days`` before and after each risk entry, and find the device's next repair."""
    assessments = drop_blank_keys(risks, "serie")
    device_window = Window.partitionBy(*DEVICE_KEY).orderBy(unix_date("day"))
    repair_stats = build_device_calendar(
        {"assessed": assessments, "repaired": repairs}
    ).select(
        *DEVICE_KEY,
        "day",
        "assessed",
        count_if("repaired")
        .over(device_window.rangeBetween(-window_days, -1))
        .alias("repairs_before"),
        count_if("repaired")
        .over(device_window.rangeBetween(1, window_days))
        .alias("repairs_after"),
        _next_day_with("repaired").alias("next_repair"),
    )
    return salted_lookup_join(
        with_day(assessments),
        repair_stats.filter("assessed"),
        [*DEVICE_KEY, "day"],
        ["row_id"],
    ).select(
        "row_id",
        *DEVICE_KEY,
        col("day").alias("assessed_on"),
        normalized("criticidad").alias("criticidad"),
        normalized("estado").alias("estado"),
        "repairs_before",
        "repairs_after",
        "next_repair",
    )


def rank_by_repairs(inventory: DataFrame, repairs: DataFrame, k: int = 10) -> DataFrame:
    """Return each site's top ``k`` inventory devices by repair count, with their share of its inventory's repairs."""
    repair_counts = repairs.groupBy(*DEVICE_KEY).agg(
        count_distinct("id_unico").alias("repairs"), F.max("fecha").alias("last_repair")
    )
    repaired_devices = materialize(
        inventory.select(*DEVICE_KEY, "equipo").join(repair_counts, DEVICE_KEY)
    )
    site_totals = repaired_devices.groupBy("site").agg(
        F.sum("repairs").alias("site_repairs")
    )
    top_devices = top_per_group(
        repaired_devices, ["site"], [desc("repairs"), "serie"], k, "repair_rank"
    )
    return top_devices.join(site_totals, "site").selectExpr(
        "site",
        "repair_rank",
        "serie",
        "equipo",
        "repairs",
        "last_repair",
        "repairs / site_repairs AS site_share",
    )


def measure_downtime(
    inventory: DataFrame, orders: DataFrame, year: int = REPORT_YEAR
) -> DataFrame:
    """Compute each inventory device's days of downtime in the year, counting overlapping repairs once.

    Orders with the same start date are pre-aggregated, so the window that merges them into outages has
    at most one row per device and day of the year.
    """
    first_day = date(year, 1, 1)
    last_day = date(year, 12, 31)
    orders_in_year = orders.filter(
        isnotnull("repair_days")
        & (col("closed") >= first_day)
        & (col("opened") <= last_day)
    )
    intervals = (
        explode_distinct_serials(orders_in_year, "identificacion_equipo", "serie")
        .groupBy(*DEVICE_KEY, greatest("opened", lit(first_day)).alias("start"))
        .agg(
            F.max(least("closed", lit(last_day))).alias("end"),
            count("*").alias("orders"),
        )
    )
    device_window = Window.partitionBy(*DEVICE_KEY).orderBy("start")
    previous_max_end = F.max("end").over(
        device_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    downtime = (
        intervals.withColumn("after_uptime", datediff("start", previous_max_end) > 1)
        .withColumn("outage_no", count_if("after_uptime").over(device_window))
        .groupBy(*DEVICE_KEY, "outage_no")
        .agg(
            F.sum("orders").alias("orders"),
            (datediff(F.max("end"), F.min("start")) + 1).alias("days"),
        )
        .groupBy(*DEVICE_KEY)
        .agg(
            F.sum("orders").alias("repair_orders"),
            F.sum("days").cast("int").alias("down_days"),
            F.max("days").alias("longest_outage"),
        )
    )
    availability = 1 - col("down_days") / ((last_day - first_day).days + 1)
    return (
        inventory.select(*DEVICE_KEY)
        .join(downtime, DEVICE_KEY, "left")
        .fillna(0)
        .withColumn("availability", availability)
    )


def track_backlog(
    orders: DataFrame, first_day: date = FIRST_DAY, last_day: date = LAST_DAY
) -> DataFrame:
    """Compute orders opened and closed, and the month-end backlog and its mean age, per site and month of the period.

    Each order contributes a +1 delta when opened and a -1 delta when closed. Running sums of the deltas and of
    their signed opening dates give the backlog size and mean age without exploding orders by month.
    Deltas outside the period are clamped to the month just before or just after it.
    """
    month_before = add_months(lit(first_day.replace(day=1)), -1)
    month_after = add_months(lit(last_day.replace(day=1)), 1)
    clamped_month = least(greatest(trunc("day", "month"), month_before), month_after)
    monthly_deltas = (
        orders.filter("opened IS NOT NULL AND (closed IS NULL OR closed >= opened)")
        .selectExpr(
            "site",
            "unix_date(opened) AS opening_day",
            "stack(2, opened, 1, closed, -1) AS (day, step)",
        )
        .filter("day IS NOT NULL")
        .groupBy("site", clamped_month.alias("month_start"))
        .agg(
            struct(
                count_if(col("step") > 0).alias("opened_orders"),
                count_if(col("step") < 0).alias("closed_orders"),
                F.sum(col("step") * col("opening_day")).alias("opening_days"),
            ).alias("moves")
        )
    )
    gap_filled_deltas = (
        monthly_deltas.groupBy("site")
        .agg(
            map_from_entries(collect_list(struct("month_start", "moves"))).alias(
                "by_month"
            )
        )
        .withColumn(
            "month_start",
            explode(sequence(month_before, month_after, expr("INTERVAL 1 MONTH"))),
        )
        .withColumn("moves", try_element_at("by_month", "month_start"))
        .select("site", "month_start", "moves.*")
        .fillna(0)
    )
    cumulative_window = Window.partitionBy("site").orderBy("month_start")
    backlog = F.sum(col("opened_orders") - col("closed_orders")).over(cumulative_window)
    total_age = unix_date(F.last_day("month_start")) * backlog - F.sum(
        "opening_days"
    ).over(cumulative_window)
    return (
        gap_filled_deltas.withColumns(
            {"backlog": backlog, "mean_age_days": try_divide(total_age, backlog)}
        )
        .filter(
            (col("month_start") > month_before) & (col("month_start") < month_after)
        )
        .drop("opening_days")
    )
