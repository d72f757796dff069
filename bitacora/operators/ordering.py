"""Skew-resistant ranking, deduplication and lag/lead within groups.

A plain window sends a whole group to one task, and one site or one placeholder serial can account for a
large share of all rows. These operators either reduce a group before the shuffle or split it across partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
    try_element_at,
)

from bitacora.functions.base import ColumnOrName, as_column, nested_literal
from bitacora.storage import materialize


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows per group, with their 1-based rank in ``rank_col``.

    Spark also applies the limit map-side, so each task shuffles at most ``k`` rows per group. This
    optimization only applies for ``k`` up to 1000; for larger values, use :func:`with_sequence_columns`.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, rank).filter(col(rank_col) <= k)


def keep_first(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in ``order``. ``dropDuplicates`` would keep an arbitrary one."""
    return top_per_group(df, keys, order, 1, "_rank").drop("_rank")


def keep_last(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order`` values. Nulls rank lowest."""
    return keep_first(df, keys, [desc(column) for column in order])


def with_sequence_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
) -> DataFrame:
    """Add row numbers and lag/lead values per group without shuffling a whole group to one task.

    Adds ``position`` (1-based), ``group_size``, ``previous_<name>`` for the columns in ``previous`` and
    ``next_<name>`` for those in ``following``. Keys must not be null, and ``order`` must be unique within
    each group.

    The table is range-partitioned evenly, so a large group spans many partitions. Windows run within each
    partition, and one summary row per group and partition supplies the row offsets and boundary values.
    The partitions are materialized first, because re-evaluation would sample different range boundaries.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order).withColumn("_slice", spark_partition_id())
    )
    partition_keys = [*keys, "_slice"]

    row_struct = struct(*dict.fromkeys([*order, *previous, *following]))
    group_window = Window.partitionBy(*keys).orderBy("_slice")
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    boundaries = (
        partitioned.groupBy(*partition_keys)
        .agg(
            count("*").alias("_rows"),
            F.min(row_struct).alias("_first"),
            F.max(row_struct).alias("_last"),
        )
        .select(
            *partition_keys,
            (F.sum("_rows").over(group_window) - col("_rows")).alias("_rows_before"),
            F.sum("_rows").over(unbounded_window).alias("group_size"),
            lag("_last").over(group_window).alias("_before"),
            lead("_first").over(group_window).alias("_after"),
        )
    )

    partition_window = Window.partitionBy(*partition_keys).orderBy(*order)
    numbered = partitioned.withColumns(
        {
            "_number": row_number().over(partition_window),
            "_previous": lag(row_struct).over(partition_window),
            "_next": lead(row_struct).over(partition_window),
        }
    )
    return numbered.join(boundaries, partition_keys).select(
        *map(as_column, df.columns),
        (col("_rows_before") + col("_number")).alias("position"),
        "group_size",
        *(
            coalesce("_previous", "_before")[name].alias(f"previous_{name}")
            for name in previous
        ),
        *(
            coalesce("_next", "_after")[name].alias(f"next_{name}")
            for name in following
        ),
    )


def category_rank(value: ColumnOrName, categories: Sequence[str]) -> Column:
    """Return the value's 1-based rank in ``categories``. Null and unlisted values rank last."""
    ranks = nested_literal(
        {name: rank for rank, name in enumerate(categories, 1)}, "map<string,int>"
    )
    return coalesce(try_element_at(ranks, as_column(value)), lit(len(categories) + 1))


def sort_by_category(
    df: DataFrame,
    category_col: str,
    categories: Sequence[str],
    tiebreakers: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Sort by ``within``, then by the order given in ``categories``, then by ``tiebreakers``."""
    return df.orderBy(*within, category_rank(category_col, categories), *tiebreakers)
