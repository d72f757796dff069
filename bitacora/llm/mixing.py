"""Weighted source mixing with hash-based sampling, using only DataFrame functions.

Each document gets a sampling key (``lot``), a hash of its ID and text. If a source's target is 1.4 times its size, all
its documents are included once, and those with keys up to a threshold are included again to make up the remaining 0.4.
The threshold is computed from histograms of the keys, so documents are never sorted, and neither documents nor sources
are collected to the driver. Keys are deterministic, so a smaller mix is a subset of any larger one with the same
weights and seed.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    coalesce,
    col,
    explode,
    get,
    greatest,
    isnull,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from bitacora.functions.base import as_column, nested_literal
from bitacora.llm.frames import unique_column_name, with_struct_fields, word_count
from bitacora.llm.thresholds import find_thresholds
from bitacora.operators.ordering import with_sequence_columns
from bitacora.storage import materialize

WeightFunction = Callable[[DataFrame], DataFrame]


def weights_from_table(weights: DataFrame) -> WeightFunction:
    """Weight sources using a ``(source, weight)`` table. Unlisted sources count as zero; duplicates are summed."""
    totals = weights.groupBy(col("source").alias("listed")).agg(
        F.sum("weight").alias("weight")
    )
    return lambda sources: sources.join(
        totals, col("source").eqNullSafe(col("listed")), "left"
    ).drop("listed")


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to the sources, ordered by code point with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        keyed = sources.withColumns({"everyone": lit(0), "unnamed": isnull("source")})
        weight_idx = ((col("position") - 1) % len(weights)).cast("int")
        weight = get(nested_literal(list(weights), "array<double>"), weight_idx).alias(
            "weight"
        )
        return with_sequence_columns(keyed, ["everyone"], ["unnamed", "source"]).select(
            *sources.columns, weight
        )

    return assign_weights


def with_sampling_keys(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``size``, the word count (0 for null), and ``lot``, a sampling key hashed from the seed, ID and text."""
    return docs.withColumns(
        {"size": word_count("text"), "lot": xxhash64(lit(seed), "doc_id", "text")}
    )


def _allocate_budget(sources: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """Allocate the word budget by weight, redistributing the excess from capped sources until none exceeds its limit."""
    limit = col("source_size") * float(max_repeats)
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (limit <= weight * words_per_weight)
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, limit).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_words_per_weight = (
            (share * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumns(
                {
                    "share": lit(float(share)),
                    "target": least(limit, weight * words_per_weight),
                }
            )
        words_per_weight = next_words_per_weight


def plan_mixes(
    keyed_docs: DataFrame,
    weight_fn: WeightFunction,
    shares: Sequence[float],
    max_repeats: int,
) -> DataFrame:
    """Plan nested mixes, each ``share`` times the total word count. Return one row per source and share.

    ``keyed_docs`` must have ``source``, ``size`` and ``lot``. It is read several times, so materialize it first. The
    result has ``source``, ``share``, ``source_size``, ``target`` (at most ``max_repeats`` times the size), ``epochs``
    (full passes over the source) and ``threshold`` (documents with keys up to it get one extra copy; null if none do).
    A null source is treated like any other. Null and negative weights count as zero.
    """
    if max_repeats < 1 or not shares or min(shares) < 0:
        raise ValueError(
            "max_repeats must be at least 1, and there must be shares, none of them negative"
        )
    sizes = materialize(
        keyed_docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    sources = materialize(
        weight_fn(sizes).withColumn(
            "weight", greatest(col("weight").cast("double"), lit(0.0))
        )
    )

    target_words = F.round("target").cast("long")
    source_size = greatest("source_size", lit(1))
    budgets = reduce(
        DataFrame.union,
        (_allocate_budget(sources, share, max_repeats) for share in set(shares)),
    ).withColumns(
        {
            "group": struct("source"),
            "epochs": call_function("div", target_words, source_size),
            "budget": target_words % source_size,
        }
    )
    weighted_keys = keyed_docs.select(
        struct("source").alias("group"),
        col("lot").alias("key"),
        col("size").alias("weight"),
    )
    plan = budgets.join(
        find_thresholds(weighted_keys, budgets), ["group", "budget"], "left"
    )
    return materialize(
        plan.select("source", "share", "source_size", "target", "epochs", "threshold")
    )


def with_copies(keyed_docs: DataFrame, plan: DataFrame, share: float) -> DataFrame:
    """Add ``source_size``, the source's ``target``, and ``copies``, the number of times the document appears in the mix.

    A source deviates from its target by at most half the word count of the document at its threshold, plus half a
    word. The plan is materialized, so Spark broadcasts it if its measured size allows, and otherwise splits the skewed
    partitions of large sources.
    """
    temp_col = unique_column_name(keyed_docs, "plan")
    share_plan = plan.filter(col("share") == share).select(struct("*").alias(temp_col))
    plan_struct = col(temp_col)
    extra_copy = coalesce(col("lot") <= plan_struct["threshold"], lit(False)).cast(
        "int"
    )
    result = struct(
        plan_struct["source_size"].alias("source_size"),
        plan_struct["target"].alias("target"),
        (plan_struct["epochs"] + extra_copy).cast("int").alias("copies"),
    )
    return with_struct_fields(
        keyed_docs.join(
            share_plan, col("source").eqNullSafe(plan_struct["source"]), "left"
        ),
        result,
    ).drop(temp_col)


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightFunction,
    share: float = 1.0,
    max_repeats: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Resample ``docs`` to the target source weights, returning each row unchanged, once per sampled copy.

    Null and empty texts have size zero and are sampled by key like any other, unless their source has no words at all.
    Duplicate rows all count towards the size and get the same number of copies. Empty input gives empty output.
    """
    row_struct = struct(*map(as_column, docs.columns)).alias("row")
    keyed_docs = with_sampling_keys(
        docs.select("doc_id", "text", "source", row_struct), seed
    )
    plan = plan_mixes(
        materialize(keyed_docs.select("source", "size", "lot")),
        weight_fn,
        [share],
        max_repeats,
    )
    sampled = with_copies(keyed_docs, plan, share).select(
        "row", explode(array_repeat(lit(0), col("copies")))
    )
    return sampled.select("row.*")
