"""Compact document fingerprints using one-permutation MinHash.

Each shingle is hashed once and assigned to a bin, which keeps its minimum hash (Li, Owen and Zhang, 2012). An empty bin
copies the first non-empty bin in its own random probe sequence, the optimal densification of Shrivastava (2017).
Only the lowest bits of each bin are stored, and the estimate corrects for chance collisions (Li and König, 2010).
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    bit_count,
    lit,
    lower,
    lpad,
    shiftrightunsigned,
    transform,
    when,
    zip_with,
)

from bitacora.functions.base import ColumnOrName, as_column
from bitacora.llm.batches import GOLDEN, TokenizedTexts, map_texts, mix64

_EMPTY_BIN = np.iinfo(np.uint64).max
MAX_BINS = 2048


def _compute_bin_minima(texts: pa.Array, shingle_words: int, bins: int) -> np.ndarray:
    """Return the minimum shingle hash in each bin, one row per text. A hash's high bits determine its bin."""
    words = TokenizedTexts(texts)
    word_hashes, (starts, stops, text_indices) = words.hashes(), words.shingles(
        shingle_words
    )
    hashes = (stops - starts).astype(np.uint64)
    for offset in range(shingle_words):
        hashes = hashes * GOLDEN + word_hashes[np.minimum(starts + offset, stops - 1)]
    hashes = mix64(hashes)
    minima = np.full(len(texts) * bins, _EMPTY_BIN, np.uint64)
    np.minimum.at(
        minima,
        text_indices * bins + ((hashes >> 32) * bins >> 32).astype(np.int64),
        hashes,
    )
    return minima.reshape(-1, bins)


def build_probe_order(bins: int) -> np.ndarray:
    """Build the densification probe table, where entry ``[source, target]`` is ``rank * bins + source``.

    ``rank`` is the source bin's position in the target bin's probe sequence, and each bin probes itself first. The
    minimum entry over the non-empty sources identifies the first hit, however many probes it would take.
    """
    hashes = mix64(np.arange(1, bins**2 + 1, dtype=np.uint64) * GOLDEN).reshape(
        bins, bins
    )
    np.fill_diagonal(hashes, 0)
    return (
        hashes.argsort(axis=0).argsort(axis=0) * bins + np.arange(bins)[:, None]
    ).astype(np.uint32)


def _densify(minima: np.ndarray, probe_order: np.ndarray) -> np.ndarray:
    filled = minima != _EMPTY_BIN
    dense = minima.copy()
    for row in np.flatnonzero(filled.any(axis=1) & ~filled.all(axis=1)):
        dense[row] = minima[
            row, probe_order[filled[row]].min(axis=0) % len(probe_order)
        ]
    return dense


def _pack_bits(minima: np.ndarray, bits: int) -> pa.Array:
    """Pack ``bits`` bits per bin into 64-bit words.

    Rehashing with the bin index keeps bins that were densified from the same source independent.
    """
    num_texts, bins = minima.shape
    low_bits = mix64(minima + np.arange(bins, dtype=np.uint64) * GOLDEN) & (2**bits - 1)
    shifts = np.arange(0, 64, bits, dtype=np.uint64)
    packed = np.bitwise_or.reduce(low_bits.reshape(-1, len(shifts)) << shifts, axis=1)
    return pa.ListArray.from_arrays(
        np.arange(num_texts + 1, dtype=np.int32) * (bins // len(shifts)),
        packed.view(np.int64),
    )


@dataclass(frozen=True)
class MinHasher:
    """Computes fingerprints of ``bins * bits`` bits from ASCII-lowercased shingles of ``shingle_words`` words.

    With the defaults, a fingerprint is 128 bytes and estimates Jaccard similarity with a standard error up to 0.034.
    """

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4

    def __post_init__(self):
        if (
            self.bits not in (1, 2, 4, 8, 16, 32)
            or not 0 < self.bins <= MAX_BINS
            or self.bins * self.bits % 64
        ):
            raise ValueError(
                f"bits must divide 32, and up to {MAX_BINS} bins must fill whole 64-bit words"
            )
        if self.shingle_words < 1:
            raise ValueError("a shingle needs at least one word")

    def fingerprint(self, text: ColumnOrName) -> Column:
        """Return the fingerprint of the full text as an array of 64-bit words.

        A text shorter than the shingle size is treated as one shingle. Nulls and texts with no words share a single
        fingerprint, distinct from all others.
        """
        shingle_words = self.shingle_words
        bins = self.bins
        bits = self.bits
        probe_order = build_probe_order(self.bins)

        def compute(texts: pa.Array) -> pa.Array:
            return _pack_bits(
                _densify(_compute_bin_minima(texts, shingle_words, bins), probe_order),
                bits,
            )

        return map_texts(compute, "array<long>", text)

    def likeness(self, left: ColumnOrName, right: ColumnOrName) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two texts' shingle sets from their fingerprints."""
        low_bit_mask = int(np.sum(1 << np.arange(0, 64, self.bits, dtype=np.int64)))

        def count_mismatched_bins(left_word: Column, right_word: Column) -> Column:
            shifted = [
                shiftrightunsigned(left_word.bitwiseXOR(right_word), shift)
                for shift in range(self.bits)
            ]
            return bit_count(
                reduce(lambda a, b: a.bitwiseOR(b), shifted).bitwiseAND(low_bit_mask)
            )

        mismatches_per_word = zip_with(
            as_column(left), as_column(right), count_mismatched_bins
        )
        mismatches = aggregate(
            mismatches_per_word, lit(0), lambda total, count: total + count
        )
        estimate = 1 - mismatches / (self.bins * (1 - 2.0**-self.bits))
        return when(estimate < 0, 0.0).otherwise(estimate)


def to_hex(fingerprint: ColumnOrName) -> Column:
    """Format an array of 64-bit words as a lowercase hex string, 16 digits per word."""
    return lower(
        array_join(
            transform(as_column(fingerprint), lambda word: lpad(F.hex(word), 16, "0")),
            "",
        )
    )


def with_fingerprints(
    docs: DataFrame,
    hasher: MinHasher = MinHasher(),
    text_col: str = "text",
    output_col: str = "fingerprint",
) -> DataFrame:
    """Add the :meth:`MinHasher.fingerprint` of each text, without a shuffle.

    The fingerprint depends only on the text, so duplicate rows match and ids may be null. Empty input returns no rows.
    """
    return docs.withColumn(output_col, hasher.fingerprint(text_col))
