"""Fuzzy joins that use blocking keys to avoid a cross join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    expr,
    least,
    levenshtein,
    lit,
    sequence,
    xxhash64,
)

from bitacora.operators.salting import hint_sort_merge

MAX_MASKED_SEGMENTS = 32


def _with_blocking_keys(
    df: DataFrame, text_col: str, target_length: Column
) -> DataFrame:
    """Emit one row per masked segment of a ``target_length`` string, hashing the text's prefix and suffix around it.

    Strings of up to ``MAX_MASKED_SEGMENTS`` characters have one segment per character. Longer strings are split
    into that many segments, which keeps the cost linear in the string length.
    """
    with_length = df.withColumn("_length", target_length).filter("_length > 0")
    segments = with_length.withColumn(
        "_gaps", least("_length", lit(MAX_MASKED_SEGMENTS))
    ).withColumn("_gap", explode(sequence(lit(1), "_gaps")))
    prefix = F.left(text_col, expr("(_gap - 1L) * _length div _gaps"))
    suffix = F.right(text_col, expr("_length - bigint(_gap) * _length div _gaps"))
    return segments.select(
        *df.columns, xxhash64("_length", "_gap", prefix, suffix).alias("_gap_key")
    )


def join_one_edit_apart(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_col: str,
    right_col: str,
) -> DataFrame:
    """Join on ``keys`` where the Levenshtein distance between ``left_col`` and ``right_col`` is exactly 1.

    An edit inserts, deletes or replaces one character, so the two strings share the prefix and suffix around one
    segment of the right string. Both sides get a blocking key for each possible masked segment, and only strings
    that share a key are compared. There are no false negatives at any string length.
    """
    length = F.length(left_col)
    left_keyed = _with_blocking_keys(
        left, left_col, explode(sequence(length - 1, length + 1))
    )
    right_keyed = _with_blocking_keys(right, right_col, F.length(right_col))
    pairs = left_keyed.join(hint_sort_merge(right_keyed), ["_gap_key", *keys]).filter(
        levenshtein(left_col, right_col, 1) == 1
    )
    return pairs.drop("_gap_key").distinct()
