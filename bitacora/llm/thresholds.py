"""Find the key at which a cumulative weight reaches a budget, using histograms instead of a sort."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, shiftright, try_subtract, when

from bitacora.storage import materialize, materialize_and_check

BUCKET_BITS = 11
_LEAST_KEY, _GREATEST_KEY = -(2**63), 2**63 - 1


def find_thresholds(df: DataFrame, budgets: DataFrame) -> DataFrame:
    """Return ``(group, budget, threshold)``, where the total weight of ``key <= threshold`` is closest to the budget.

    ``df`` has ``group``, a 64-bit ``key`` and an integer ``weight``; ``budgets`` has ``group`` and an integer
    ``budget`` of at most the group's total weight. A group may have several budgets, which give nested thresholds.
    Rows with equal keys are included or excluded together. A budget of zero produces no output row.

    Each pass sums the weights by the next bits of the key, but only within the bucket where the budget is reached.
    The search stops when that bucket holds a single key: after about log(rows) / log(2048) passes for hashed keys, and
    six in the worst case. ``df`` is scanned once per pass, so it should be narrow and materialized.
    """
    ranges_df = materialize(
        budgets.select("group", "budget")
        .distinct()
        .withColumns(
            {"left": col("budget"), "low": lit(_LEAST_KEY), "high": lit(_GREATEST_KEY)}
        )
    )
    preceding_window = (
        Window.partitionBy("group", "budget")
        .orderBy("low")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    shift, has_multiple_keys = 64, True
    while has_multiple_keys:
        shift = max(shift - BUCKET_BITS, 0)
        histogram_df = (
            df.join(ranges_df, "group")
            .filter(col("key").between(col("low"), col("high")))
            .groupBy(
                "group", "budget", "left", shiftright("key", shift).alias("bucket")
            )
            .agg(
                F.sum("weight").alias("held"),
                F.min("key").alias("low"),
                F.max("key").alias("high"),
            )
        )
        boundary_df = histogram_df.withColumn(
            "left", col("left") - coalesce(F.sum("held").over(preceding_window), lit(0))
        )
        boundary_df = boundary_df.filter(col("left").between(1, col("held"))).drop(
            "bucket"
        )
        ranges_df, has_multiple_keys = materialize_and_check(
            boundary_df, col("low") < col("high")
        )

    threshold = when(2 * col("left") >= col("held"), col("low")).otherwise(
        try_subtract("low", lit(1))
    )
    return ranges_df.select("group", "budget", threshold.alias("threshold"))
