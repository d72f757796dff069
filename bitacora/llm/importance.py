"""Select documents similar to a target corpus using importance resampling (Xie et al., 2023).

The target and raw corpora are each modelled as a distribution over hashed unigrams and bigrams. A document's
importance weight is the ratio of its probabilities under the two models. Adding Gumbel noise to the log weights and
taking the top k samples without replacement, with probabilities proportional to the weights.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    least,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)

from bitacora.llm.batches import (
    GOLDEN,
    TokenizedTexts,
    count_features,
    map_texts,
    mix64,
    segment_sums,
)
from bitacora.llm.thresholds import find_thresholds
from bitacora.storage import materialize

BUCKETS = 1 << 14
# Noisy log weights are compared as fixed-point integers with this many units per nat.
_KEY_SCALE = 2.0**32


def _hash_features(texts: pa.Array, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's unigram and bigram buckets, and per-text offsets. First words pair with a start marker."""
    words = TokenizedTexts(texts)
    hashes = words.hashes()
    previous_hashes = np.concatenate([np.zeros(1, np.uint64), hashes])
    previous_hashes[words.bounds] = 0
    feature_hashes = np.column_stack(
        [hashes, mix64(previous_hashes[:-1] * GOLDEN + hashes)]
    ).ravel()
    return ((feature_hashes >> 32) * num_buckets >> 32).astype(
        np.int64
    ), 2 * words.bounds


def learn_log_ratios(
    target: DataFrame, raw: DataFrame, num_buckets: int = BUCKETS
) -> np.ndarray:
    """Return the log ratio of each bucket's probability in the target ``text`` to its probability in the raw ``text``.

    Both corpora are counted in full. The target model is smoothed towards the raw model, so sparse evidence gives
    ratios near one, and an empty target gives every document the same weight. The log of a small count is biased low,
    which would penalize long documents, so it is corrected by half the count's relative variance.
    """

    def count_buckets(texts: pa.Array) -> np.ndarray:
        return np.bincount(_hash_features(texts, num_buckets)[0], minlength=num_buckets)

    combined = target.select("text", lit(0).alias("side")).union(
        raw.select("text", lit(1))
    )
    target_counts, raw_counts = count_features(
        combined, col("side"), count_buckets, (2, num_buckets)
    )
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + num_buckets)
    smoothed = target_counts + num_buckets * raw_probs
    return np.log(smoothed / smoothed.sum() / raw_probs) + target_counts / (
        2 * smoothed**2
    )


def log_importance(text: Column | str, log_ratios: np.ndarray) -> Column:
    """Return the log importance weight of the full text, or zero if it is null or has no words."""

    def compute_log_weights(texts: pa.Array) -> pa.Array:
        features, offsets = _hash_features(texts, len(log_ratios))
        return pa.array(segment_sums(log_ratios[features], offsets))

    return map_texts(compute_log_weights, "double", text)


def _gumbel_noise(seed: int) -> Column:
    """Derive a standard Gumbel variate from a hash of the document, so it is deterministic across task retries."""
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 12) + 0.5
    ) / 2.0**52
    return -log(-log(uniform))


def resample(
    docs: DataFrame, log_ratios: np.ndarray, k: int, seed: int = 0
) -> DataFrame:
    """Return ``(doc_id, log_weight, noisy_log_weight, kept)`` for every row, where ``kept`` flags the k sampled rows.

    The top-k threshold is found from histograms, so k can be any size and no sort is needed. If there are at most k
    rows, all are kept. Rows with the same id and text, including nulls, get the same noise and are kept or dropped
    together; if they tie at the threshold, the sample size closer to k is chosen. Other columns are ignored, and empty
    input returns no rows.
    """
    if k < 0:
        raise ValueError("k must not be negative")
    weighted = docs.withColumns(
        {"log_weight": log_importance("text", log_ratios), "noise": _gumbel_noise(seed)}
    )
    scored = materialize(
        weighted.selectExpr(
            "doc_id", "log_weight", "log_weight + noise AS noisy_log_weight"
        )
    )

    key = (-col("noisy_log_weight") * _KEY_SCALE).cast("long")
    keyed = scored.select(
        lit(0).alias("group"), key.alias("key"), lit(1).alias("weight")
    )
    budget = keyed.groupBy("group").agg(least(count("*"), lit(k)).alias("budget"))
    threshold = (
        find_thresholds(materialize(keyed), budget).agg(F.max("threshold")).first()[0]
    )
    return scored.withColumn(
        "kept", lit(False) if threshold is None else key <= threshold
    )
