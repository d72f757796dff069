"""A byte-level language model using context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is modelled as eight binary decisions. Each decision, given the preceding bits, has a tree of contexts: no
previous byte, one, two, and so on. A node mixes the Krichevsky-Trofimov estimate from its own counts with its child's
prediction, weighted by their likelihoods on the training text. This averages over all prunings of the tree. The
weights depend only on counts, so they can be learned in any order and in parallel.

An *n-gram* is a byte and its context packed into an integer, with the byte in the lowest position. A node's *key* is
its context followed by a low byte holding a leading 1 and the bits decided so far, so dropping a key's highest byte
gives its parent. Subtrees rooted at two-byte contexts are weighted on executors, and the alphabet bounds their size.
The 65,536 nodes above them are shared by all tasks.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pmod, shiftright, xxhash64

from bitacora.llm.batches import lengths_to_offsets, expand_ranges
from bitacora.llm.token_sums import Tokenization, TokenValues, count_tokens
from bitacora.session import get_partition_count
from bitacora.storage import materialize

SPLIT_DEPTH, MAX_DEPTH = 2, 4
GRAMS_PER_SHARD = 200_000
# Start-of-text padding and the end-of-text marker. Neither byte occurs in valid UTF-8.
START, END = b"\xfe", b"\xff"
_TOP_NODES = 256**SPLIT_DEPTH


class _TreeLevel(NamedTuple):
    """The nodes at one depth. ``node_of`` maps each item of the level below to its node at this level."""

    keys: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray
    own_share: np.ndarray
    node_of: np.ndarray


def byte_ngrams(depth: int) -> Tokenization:
    """Tokenize ASCII-lowercased text into n-grams: each byte, and the end marker, with ``depth`` bytes of context."""

    def tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        padded = [START * depth + text.lower() + END for text in texts.to_pylist()]
        lengths = np.array([len(text) for text in padded])
        data = b"".join([*padded, bytes(7)])
        windows = np.ndarray(lengths.sum(), ">u8", data, strides=(1,))
        cross_boundary_indices, _ = expand_ranges(
            np.cumsum(lengths) - depth, np.full(len(padded), depth)
        )
        ngrams = np.delete(windows >> 8 * (7 - depth), cross_boundary_indices)
        return pa.array(ngrams.view(np.int64)), lengths_to_offsets(lengths - depth)

    return Tokenization(tokenize, "long")


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct, inverse = np.unique(values, return_inverse=True)
    return np.array([math.lgamma(value) for value in distinct])[inverse]


def _compute_weighted_levels(
    keys: np.ndarray,
    zeros: np.ndarray,
    ones: np.ndarray,
    log_children: np.ndarray | None,
    depths: range,
) -> list[_TreeLevel]:
    """Aggregate counts and compute weights bottom-up. If ``log_children`` is None, the first level holds the leaves."""
    levels = []
    for depth in depths:
        keys, node_of = np.unique(keys & (256 ** (depth + 1) - 1), return_inverse=True)
        zeros = np.bincount(node_of, zeros)
        ones = np.bincount(node_of, ones)
        log_kt = (
            _log_gamma(zeros + 0.5)
            + _log_gamma(ones + 0.5)
            - _log_gamma(zeros + ones + 1)
            - 2 * math.lgamma(0.5)
        )
        if log_children is None:
            log_children = log_kt
            kt_weight = np.ones(len(keys))
        else:
            log_total = np.logaddexp(log_kt, np.bincount(node_of, log_children))
            log_children = log_total - math.log(2)
            kt_weight = np.exp(log_kt - log_total)
        levels.append(_TreeLevel(keys, zeros, ones, log_children, kt_weight, node_of))
    return levels


def _mix_probabilities(
    levels: list[_TreeLevel],
    nodes: np.ndarray,
    bits: np.ndarray,
    probs: np.ndarray | float,
) -> np.ndarray:
    """Return each bit's probability, mixing the estimates along its path with ``probs`` from the deeper contexts."""
    for level in levels:
        nodes = level.node_of[nodes]
        zeros = level.zeros[nodes]
        ones = level.ones[nodes]
        kt_weight = level.own_share[nodes]
        probs = (
            kt_weight * (np.where(bits, ones, zeros) + 0.5) / (zeros + ones + 1)
            + (1 - kt_weight) * probs
        )
    return probs


def _compute_decision_weights(
    shard: pa.Table, bit_index: int, depth: int
) -> tuple[np.ndarray, np.ndarray, list[_TreeLevel]]:
    """Return each n-gram's leaf key and bit, and the weighted subtrees, for one of the eight bit positions."""
    ngrams = shard["token"].to_numpy()
    counts = shard["count"].to_numpy()
    byte = ngrams & 255
    leaves = ngrams - byte + ((256 + byte) >> (8 - bit_index))
    bits = byte >> (7 - bit_index) & 1
    return (
        leaves,
        bits,
        _compute_weighted_levels(
            leaves,
            counts * (1 - bits),
            counts * bits,
            None,
            range(depth, SPLIT_DEPTH - 1, -1),
        ),
    )


def _compute_subtree_roots(shard: pa.Table, depth: int) -> pa.Table:
    roots = (
        _compute_decision_weights(shard, bit_index, depth)[2][-1]
        for bit_index in range(8)
    )
    columns = ["parent", "zeros", "ones", "log_weighted"]
    return pa.concat_tables(
        pa.table([r.keys % _TOP_NODES, r.zeros, r.ones, r.log_weighted], columns)
        for r in roots
    )


def _compute_code_lengths(
    shard: pa.Table, depth: int, top_levels: list[_TreeLevel]
) -> pa.Table:
    lengths = np.zeros(len(shard))
    for bit_index in range(8):
        leaves, bits, levels = _compute_decision_weights(shard, bit_index, depth)
        lengths -= np.log2(
            _mix_probabilities(
                top_levels,
                leaves % _TOP_NODES,
                bits,
                _mix_probabilities(levels, np.arange(len(shard)), bits, 0.0),
            )
        )
    return shard.drop_columns("shard").append_column("value", pa.array(lengths))


def learn_code_lengths(
    docs: DataFrame, training: Column, depth: int = MAX_DEPTH
) -> TokenValues:
    """Fit the context tree on all ``training`` rows and return the code length in bits of every n-gram in ``docs``."""
    if not SPLIT_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be between {SPLIT_DEPTH} and {MAX_DEPTH}")
    spark = docs.sparkSession
    ngrams = count_tokens(docs, byte_ngrams(depth), training)
    subtree = shiftright("token", 8) % _TOP_NODES
    shard_count = max(get_partition_count(spark), ngrams.count() // GRAMS_PER_SHARD)
    shards = ngrams.withColumn("shard", pmod(xxhash64(subtree), shard_count)).groupBy(
        "shard"
    )

    roots = shards.applyInArrow(
        lambda shard: _compute_subtree_roots(shard, depth),
        "parent long, zeros double, ones double, log_weighted double",
    )
    parents, *sums = (
        roots.groupBy("parent").sum("zeros", "ones", "log_weighted").toArrow().columns
    )
    dense_sums = (
        np.bincount(parents.to_numpy(), column.to_numpy(), _TOP_NODES)
        for column in sums
    )
    top_levels = _compute_weighted_levels(
        np.arange(_TOP_NODES), *dense_sums, range(SPLIT_DEPTH - 1, -1, -1)
    )

    schema = f"{ngrams.schema.toDDL()}, value double"
    lengths = shards.applyInArrow(
        lambda shard: _compute_code_lengths(shard, depth, top_levels), schema
    )
    return TokenValues(byte_ngrams(depth), materialize(lengths))
