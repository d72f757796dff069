"""Repartitioning and salting helpers that distribute work across tasks, even with skewed keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    explode,
    lit,
    pmod,
    sequence,
    zeroifnull,
)

from bitacora.functions.base import nested_literal
from bitacora.session import get_partition_count

SALT = "_salt"


def spread(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by key for work with a high cost per byte, such as decoding or creating files.

    The partition count is explicit, because AQE would otherwise coalesce the small partitions.
    """
    return df.repartition(get_partition_count(df.sparkSession), *keys)


def spread_by_kind(
    df: DataFrame, *keys: Column | str, kind: str, kinds: Sequence[str]
) -> DataFrame:
    """Repartition like :func:`spread` for a write partitioned by ``kind``, where each task writes a file per kind.

    Each kind is assigned its own range of partitions. Ranges overlap only as needed for each kind to use every core.
    """
    num_partitions = get_partition_count(df.sparkSession)
    range_size = max(
        num_partitions // len(kinds), df.sparkSession.sparkContext.defaultParallelism
    )
    range_start = (
        zeroifnull(array_position(nested_literal(list(kinds)), col(kind))) * range_size
    )
    return df.repartitionById(
        num_partitions,
        ((range_start + pmod(F.hash(*keys), lit(range_size))) % num_partitions).cast(
            "int"
        ),
    )


def hint_sort_merge(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, which can spill to disk, so that neither side is broadcast.

    Spark estimates size from compressed input files or shuffle statistics and ignores the rows added by an explode.
    Broadcasting a side estimated at a few megabytes can therefore exhaust driver memory.
    """
    return df.hint("merge")


def with_salt(df: DataFrame, salt_cols: Sequence[str], num_salts: int) -> DataFrame:
    """Add a salt in ``[0, num_salts)``. It is hashed rather than random, so task retries are deterministic."""
    return df.withColumn(SALT, pmod(F.hash(*salt_cols), lit(num_salts)))


def replicate_per_salt(df: DataFrame, num_salts: int) -> DataFrame:
    """Replicate each row once per salt value, for joining to a DataFrame salted by :func:`with_salt`."""
    return df.withColumn(SALT, explode(sequence(lit(0), lit(num_salts - 1))))


def salted_lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], salt_cols: Sequence[str]
) -> DataFrame:
    """Left-join a lookup table with one row per key, salting the join to handle skew in ``df``.

    Each key is salted across all partitions, and lookup rows are replicated only for the salts in use.
    The key columns of ``df`` are scanned twice.
    """
    salted = with_salt(df, salt_cols, get_partition_count(df.sparkSession))
    salted_lookup = salted.select(*keys, SALT).distinct().join(lookup, list(keys))
    return salted.join(salted_lookup, [*keys, SALT], "left").drop(SALT)


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    totals: Mapping[str, Column],
    salt_cols: Sequence[str],
    num_salts: int = 1024,
) -> DataFrame:
    """Add group totals to every row. The aggregates must be additive, such as counts and sums.

    Totals are joined back on the key and a salt, and are replicated only for the salts that
    their group uses. Keys must not be null. The input is scanned twice.
    """
    salted = with_salt(df, salt_cols, num_salts)
    subtotals = salted.groupBy(*keys, SALT).agg(
        *(total.alias(name) for name, total in totals.items())
    )
    group_totals = subtotals.withColumns(
        {name: F.sum(name).over(Window.partitionBy(*keys)) for name in totals}
    )
    return salted.join(group_totals, [*keys, SALT]).select(*df.columns, *totals)
