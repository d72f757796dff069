"""NumPy and Arrow utilities for processing batches of text inside Spark tasks.

Texts are passed to Python as UTF-8 bytes, with nulls as empty strings. Spark's batches are split into slices of about
1 MB, so a task's memory usage depends on the slice size and the longest text, not on the partition size.
"""

import string
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from bitacora.functions.base import ColumnOrName
from bitacora.llm.frames import WHITESPACE, null_to_empty

SLICE_BYTES = 1 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20
SPACE = ord(" ")
# 2**64 divided by the golden ratio, and the two multipliers of the SplitMix64 finalizer.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_2 = np.uint64(0x94D049BB133111EB)
_NORMALIZATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + WHITESPACE).encode(),
    (string.ascii_lowercase + " " * len(WHITESPACE)).encode(),
)


def use_small_batches(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless the session already configures one. Text jobs call this first.

    Spark's default 64 MB batches are held in several off-heap copies. Batch size does not affect results.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def text_bytes(text: ColumnOrName) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return null_to_empty(text).cast("binary")


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive, non-empty slices of about ``slice_bytes`` bytes without splitting any text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    _, slice_starts = np.unique(
        (np.cumsum(sizes) - sizes) // slice_bytes, return_index=True
    )
    return (
        texts[start:stop]
        for start, stop in pairwise([*slice_starts.tolist(), len(texts)])
    )


def _release_memory() -> None:
    """Release unused memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: ColumnOrName,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, one slice at a time."""

    def apply(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [func(text_slice) for text_slice in iter_slices(texts, slice_bytes)]
        )
        _release_memory()
        return results

    # The UDF is deterministic. Marking it nondeterministic only stops Spark from re-evaluating it for a later filter.
    return arrow_udf(apply, return_type).asNondeterministic()(text_bytes(text))


def iter_labelled_slices(
    batch: pa.RecordBatch, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, pa.Array]]:
    """Group a batch's ``text`` column by ``label`` and yield ``(label, slice)`` pairs."""
    for label in batch["label"].unique():
        for text_slice in iter_slices(
            batch["text"].filter(pc.equal(batch["label"], label)), slice_bytes
        ):
            yield label.as_py(), text_slice
    _release_memory()


def count_features(
    docs: DataFrame,
    label: Column,
    count_func: Callable[[pa.Array], np.ndarray],
    shape: tuple[int, int],
    slice_bytes: int = SLICE_BYTES,
) -> np.ndarray:
    """Sum the counts from ``count_func`` over all texts into a matrix with a row per label and a column per feature.

    Each task pre-aggregates its partition, so ``shape`` bounds both the shuffle output per task and the collected data.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            for label_index, texts in iter_labelled_slices(batch, slice_bytes):
                counts[label_index] += count_func(texts)
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "n": counts.flat[nonzero_indices]}
        )

    labelled_docs = docs.select(
        text_bytes("text").alias("text"), label.cast("int").alias("label")
    )
    totals = (
        labelled_docs.mapInArrow(aggregate_partition, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    result = np.zeros(shape, np.int64)
    result.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return result


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to 64-bit values, so that every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * MIX_1
    values = (values ^ (values >> 27)) * MIX_2
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert the lengths of consecutive segments to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated ranges ``start, start + 1, ...`` and the range index of each element."""
    range_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        np.arange(len(range_indices))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_indices],
        range_indices,
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. Unlike ``np.add.reduceat``, this returns zero for empty segments."""
    is_nonempty = np.diff(offsets) > 0
    sums = np.zeros((len(is_nonempty), *values.shape[1:]), values.dtype)
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty])
    return sums


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.record_batch(fields).to_struct_array()


class TokenizedTexts:
    """A slice of texts split into words on ASCII whitespace, with A to Z lowercased.

    ``spaced`` holds all words, each followed by one space, and word ``i`` is ``spaced[offsets[i]:offsets[i + 1]]``.
    Text ``t`` spans the word indices ``bounds[t]:bounds[t + 1]``.
    """

    def __init__(self, texts: pa.Array):
        self.texts = texts.to_pylist()
        normalized = np.frombuffer(
            b" ".join([*self.texts, b""]).translate(_NORMALIZATION_TABLE), np.uint8
        )
        is_word_byte = normalized != SPACE
        follows_word_byte = np.roll(is_word_byte, 1)
        word_buffer = normalized[is_word_byte | follows_word_byte]
        self.spaced = word_buffer.tobytes()
        self.offsets = np.concatenate([[0], np.flatnonzero(word_buffer == SPACE) + 1])
        self._word_starts = np.flatnonzero(is_word_byte & ~follows_word_byte)
        self._text_starts = lengths_to_offsets([len(text) + 1 for text in self.texts])
        self.bounds = np.searchsorted(self._word_starts, self._text_starts)

    def byte_offset(self, text_index: int, word_index: int) -> int:
        """Return the byte offset of a word within its text."""
        return int(self._word_starts[word_index] - self._text_starts[text_index])

    def to_arrow(self) -> pa.Array:
        """Return all words in order as an Arrow array, each with its trailing space."""
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.spaced),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)

    def distinct(self) -> tuple[list[bytes], np.ndarray]:
        """Return the distinct words, with trailing spaces, and each word's index into that list."""
        encoded = self.to_arrow().dictionary_encode()
        return (
            encoded.dictionary.to_numpy(zero_copy_only=False).tolist(),
            encoded.indices.to_numpy(),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word."""
        vocabulary, word_ids = self.distinct()
        return np.fromiter(
            map(xxhash.xxh64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )[word_ids]

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start word index, exclusive end index and text index of every shingle of ``width`` words.

        A text with fewer words produces a single shingle, and a text with no words produces none.
        """
        word_counts = np.diff(self.bounds)
        starts, text_indices = expand_ranges(
            self.bounds[:-1],
            np.maximum(word_counts - width + 1, np.minimum(word_counts, 1)),
        )
        return (
            starts,
            np.minimum(starts + width, self.bounds[1:][text_indices]),
            text_indices,
        )
