"""Events aggregated to one row per device and day.

Most device metrics only need a daily grain. At this grain even a placeholder serial with a third of
all events has at most one row per calendar day, so windows partitioned by device are safe from skew.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, to_date

from bitacora.operators.columns import union_with_source
from bitacora.plans.terms import DEVICE_KEY


def with_day(events: DataFrame) -> DataFrame:
    """Add ``day``, the calendar day of ``fecha``."""
    return events.withColumn("day", to_date("fecha"))


def device_days(events: DataFrame) -> DataFrame:
    """Return the distinct ``(site, serie, day)`` combinations in the events."""
    return with_day(events).select(*DEVICE_KEY, "day").distinct()


def build_device_calendar(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per device and event day, with a flag per source indicating whether it has an event that day."""
    days = union_with_source(
        {name: with_day(df).select(*DEVICE_KEY, "day") for name, df in sources.items()}
    )
    return days.groupBy(*DEVICE_KEY, "day").agg(
        *(bool_or(col("source") == name).alias(name) for name in sources)
    )
