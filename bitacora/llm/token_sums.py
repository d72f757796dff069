"""Count corpus tokens and sum per-token values over each text, for vocabularies of any size.

Values for a bounded number of the most frequent tokens are broadcast and summed map-side. Only the remaining tokens
are shuffled and joined with their values. They are rarer than every broadcast token, so none can be a hot key.
"""

import hashlib
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    struct,
    when,
)

from bitacora.llm.batches import (
    iter_labelled_slices,
    map_texts,
    segment_sums,
    to_struct_array,
    text_bytes,
)
from bitacora.storage import materialize

MAX_COMMON_TOKENS = 250_000
# Longer tokens are replaced by their digest, so capping the number of broadcast tokens also caps the broadcast size.
MAX_TOKEN_LENGTH = 128


class Tokenization(NamedTuple):
    """Tokenizer spec. ``cut`` returns all tokens (of SQL type ``token_type``) in a batch and each text's offsets."""

    cut: Callable[[pa.Array], tuple[pa.Array, np.ndarray]]
    token_type: str

    def tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Tokenize, replacing long tokens with digests padded one byte past the limit to avoid matching real tokens."""
        tokens, offsets = self.cut(texts)
        if not pa.types.is_binary(tokens.type):
            return tokens, offsets
        is_long = pc.greater(pc.binary_length(tokens), MAX_TOKEN_LENGTH)
        digests = [
            hashlib.sha256(token).digest().ljust(MAX_TOKEN_LENGTH + 1)
            for token in tokens.filter(is_long).tolist()
        ]
        return (
            pc.replace_with_mask(tokens, is_long, pa.array(digests))
            if digests
            else tokens
        ), offsets


class TokenValues(NamedTuple):
    """A tokenizer and its materialized lookup table of ``token``, ``count``, ``occurrences`` and ``value``."""

    tokenization: Tokenization
    table: DataFrame


def count_tokens(
    docs: DataFrame, tokenization: Tokenization, training_filter: Column
) -> DataFrame:
    """Materialize a table of each ``token``, its ``count`` in the training rows and its ``occurrences`` in all rows."""
    tokenize = tokenization.tokens

    def count_slice_tokens(is_training: int, texts: pa.Array) -> pa.Table:
        tokens, counts = pc.value_counts(tokenize(texts)[0]).flatten()
        return pa.table(
            {
                "token": tokens,
                "count": pc.multiply(counts, is_training),
                "occurrences": counts,
            }
        )

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slice_counts = pa.concat_tables(
                count_slice_tokens(*labelled_slice)
                for labelled_slice in iter_labelled_slices(batch)
            )
            sums = slice_counts.group_by("token", use_threads=False).aggregate(
                [("count", "sum"), ("occurrences", "sum")]
            )
            yield from sums.rename_columns(
                {"count_sum": "count", "occurrences_sum": "occurrences"}
            ).to_batches()

    labelled_df = docs.select(
        text_bytes("text").alias("text"),
        when(training_filter, 1).otherwise(0).alias("label"),
    )
    partial_counts_df = labelled_df.mapInArrow(
        count_batch_tokens,
        f"token {tokenization.token_type}, count long, occurrences long",
    )
    return materialize(
        partial_counts_df.groupBy("token").agg(
            *(F.sum(name).alias(name) for name in ("count", "occurrences"))
        )
    )


def _collect_top_tokens(vocab_df: DataFrame, limit: int) -> pa.Table:
    """Collect at most ``limit`` of the most frequent tokens, choosing the cutoff from a log-frequency histogram."""
    bucket = floor(8 * log2("occurrences"))
    histogram = sorted(vocab_df.groupBy(bucket).count().collect(), reverse=True)
    top_buckets = [
        row[0]
        for row, total in zip(histogram, np.cumsum([row[1] for row in histogram]))
        if total <= limit
    ]
    return (
        vocab_df.filter(bucket.isin(top_buckets))
        .select("token", "value", (col("count") > 0).alias("known"))
        .toArrow()
    )


def _sum_common_tokens(model: TokenValues, limit: int) -> Column:
    """Return a struct per ``text`` with its token count, the sums over its common tokens, and its ``rare`` tokens."""
    tokenize = model.tokenization.tokens
    token_type = model.tokenization.token_type
    broadcast_lookup = model.table.sparkSession.sparkContext.broadcast(
        _collect_top_tokens(model.table, limit).combine_chunks()
    )

    def compute_partial_sums(texts: pa.Array) -> pa.Array:
        (tokens, offsets), lookup = tokenize(texts), broadcast_lookup.value
        lookup_idx = (
            pc.index_in(tokens, value_set=lookup["token"])
            .fill_null(len(lookup))
            .to_numpy()
        )
        is_known, values = (
            np.append(lookup[name].to_numpy(), 0) for name in ("known", "value")
        )
        rare_idx = np.flatnonzero(lookup_idx == len(lookup))
        return to_struct_array(
            tokens=np.diff(offsets),
            known=segment_sums(is_known[lookup_idx], offsets),
            total=segment_sums(values[lookup_idx], offsets),
            rare=pa.ListArray.from_arrays(
                np.searchsorted(rare_idx, offsets).astype(np.int32),
                tokens.take(rare_idx),
            ),
        )

    return map_texts(
        compute_partial_sums,
        f"tokens long, known long, total double, rare array<{token_type}>",
        "text",
    )


def sum_token_values(
    docs: DataFrame,
    passthrough_cols: Sequence[Column | str],
    common_tokens: int = MAX_COMMON_TOKENS,
    **models: TokenValues,
) -> DataFrame:
    """Return each row's passthrough columns plus a struct per model: ``tokens`` and ``known`` counts, value ``total``.

    A token is known if it occurs in the training rows. Each model's table must contain every token in ``docs``.
    """
    common_sums = (
        _sum_common_tokens(model, common_tokens).alias(name)
        for name, model in models.items()
    )
    row_id = monotonically_increasing_id().alias("row")
    partial_sums_df = materialize(
        docs.select(struct(*passthrough_cols).alias("carried"), row_id, *common_sums)
    )

    result_df = partial_sums_df.withColumns(
        {name: col(name).dropFields("rare") for name in models}
    )
    for name, model in models.items():
        rare_sums_df = (
            partial_sums_df.select("row", explode(col(name)["rare"]).alias("token"))
            .join(model.table, "token")
            .groupBy("row")
            .agg(
                count_if(col("count") > 0).alias("known"), F.sum("value").alias("total")
            )
        )
        merged_fields = (
            (col(name)[field] + coalesce(field, lit(0))).alias(field)
            for field in ("known", "total")
        )
        merged_struct = struct(col(name)["tokens"].alias("tokens"), *merged_fields)
        result_df = (
            result_df.join(rare_sums_df, "row", "left")
            .withColumn(name, merged_struct)
            .drop("known", "total")
        )
    return result_df.select("carried.*", *models)
