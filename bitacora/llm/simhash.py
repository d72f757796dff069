"""Near-duplicate document detection using SimHash and an exact anchor-point similarity join.

The anchors are the codewords of a covering code of radius 1 (Afrati et al., "Fuzzy joins using MapReduce", 2012). A
fingerprint's nearest anchor is its home anchor. Each fingerprint is replicated to every anchor within the covering
radius plus the threshold. That includes the home anchor of each neighbour, so anchors can be processed independently.

Over all 64 bits, a threshold of 4 would need about 130,000 anchors per fingerprint. The bits are therefore split into
parts that share the threshold: at Hamming distance 4, either one of the first two thirds differs by at most 1 bit, or
the last third is identical. Each part has its own code, which cuts replication to about 32 with no false negatives.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, pmod, struct, xxhash64

from bitacora.functions.base import ColumnOrName, as_column
from bitacora.llm.batches import (
    TokenizedTexts,
    lengths_to_offsets,
    map_texts,
    expand_ranges,
)
from bitacora.llm.components import UnionFind, find_connected_components
from bitacora.llm.frames import document_key, with_group_aggregate
from bitacora.llm.tiles import group_by_tile
from bitacora.operators.ordering import keep_first
from bitacora.operators.salting import salted_lookup_join
from bitacora.session import get_partition_count
from bitacora.storage import materialize

BITS = 64
HASH_SEED = 42
COVERING_RADIUS = 1
BLOCK_ROWS = 8192
_PROBE_BATCH_SIZE = 256
_ANCHOR_BATCH_SIZE = 1 << 20


def simhash(text: ColumnOrName, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of the text. A bit is set if over half of the shingles' XXH64 hashes set it.

    A shingle is ``shingle_words`` words, ASCII-lowercased and joined by spaces; repeated shingles count each time.
    A shorter text forms a single shingle. Null texts and texts without words have fingerprint zero.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        tokenized = TokenizedTexts(texts)
        starts, stops, text_indices = tokenized.shingles(shingle_words)
        spans = zip(tokenized.offsets[starts].data, (tokenized.offsets[stops] - 1).data)
        digest = xxhash.xxh64_intdigest
        buffer = tokenized.spaced
        hashes = np.fromiter(
            (digest(buffer[start:stop], HASH_SEED) for start, stop in spans),
            "<u8",
            len(starts),
        )

        # Build a histogram of values for each byte first, then expand it into per-bit counts.
        value_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
        bit_counts = [
            np.bincount(text_indices * 256 + byte, minlength=len(texts) * 256).reshape(
                -1, 256
            )
            @ value_bits
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
        majority = (
            2 * np.hstack(bit_counts)
            > np.bincount(text_indices, minlength=len(texts))[:, None]
        )
        return pa.array(np.packbits(majority, bitorder="little").view("<i8"))

    return map_texts(compute_fingerprints, "long", text)


class AnchorCode:
    """Covering code for ``width`` bits starting at bit ``shift``, where neighbours differ by at most ``threshold``.

    Uses the longest Hamming code that fits and leaves the remaining bits free, giving a covering radius of 1. XORing
    a value with a bit pattern yields a codeword if and only if both have the same syndrome.
    """

    def __init__(self, shift: int, width: int, threshold: int):
        self.shift, self.mask = shift, (1 << width) - 1
        self.checked_bits = 2 ** int(math.log2(width + 1)) - 1
        weights = range(COVERING_RADIUS + threshold + 1)
        flips = [
            sum(1 << bit for bit in bits)
            for weight in weights
            for bits in combinations(range(width), weight)
        ]
        flips = np.array(flips, np.uint64)
        syndromes = self._syndromes(flips)
        self.flips = flips[np.argsort(syndromes, kind="stable")]
        self.bounds = lengths_to_offsets(np.bincount(syndromes))
        self.mean_anchors = len(flips) / (self.checked_bits + 1)

    def _syndromes(self, values: np.ndarray) -> np.ndarray:
        columns = [(values >> bit & 1) * (bit + 1) for bit in range(self.checked_bits)]
        return np.bitwise_xor.reduce(columns).astype(np.int64)

    def anchors(
        self, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ``(fingerprint, anchor, is_home)`` arrays with one entry per anchor in range of each fingerprint."""
        values = fingerprints >> self.shift & self.mask
        syndromes = self._syndromes(values)
        coset_starts = self.bounds[syndromes]
        flip_idx, row_idx = expand_ranges(coset_starts, np.diff(self.bounds)[syndromes])
        return (
            fingerprints[row_idx],
            values[row_idx] ^ self.flips[flip_idx],
            flip_idx == coset_starts[row_idx],
        )


def build_anchor_codes(max_distance: int, parts: int) -> list[AnchorCode]:
    """Build one code per part, such that any pair within ``max_distance`` meets at least one part's threshold."""
    if not 1 <= parts <= min(max_distance + 1, BITS):
        raise ValueError("parts must be between 1 and max_distance + 1")
    bit_ranges = np.array_split(range(BITS), parts)
    budgets = np.array_split(range(max_distance + 1), parts)
    return [
        AnchorCode(int(bits[0]), len(bits), len(budget) - 1)
        for bits, budget in zip(bit_ranges, budgets)
    ]


def _replicate_to_anchors(
    codes: list[AnchorCode], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        for part, code in enumerate(codes):
            chunk_size = math.ceil(_ANCHOR_BATCH_SIZE / code.mean_anchors)
            for start in range(0, len(fingerprints), chunk_size):
                nodes, anchors, is_home = code.anchors(
                    fingerprints[start : start + chunk_size]
                )
                columns = {
                    "node": nodes.view(np.int64),
                    "anchor": anchors.view(np.int64),
                    "home": is_home,
                }
                yield pa.record_batch(
                    {**columns, "part": np.full(len(nodes), part, np.int32)}
                )


def _find_spanning_edges(tile: pa.Table, max_distance: int) -> pa.Table:
    """Compare each probe row with its anchor's build-side rows and return a spanning forest of the matches."""
    nodes = tile["node"].to_numpy()
    anchors = tile["anchor"].to_numpy()
    build_idx, probe_idx = np.flatnonzero(tile["resident"].to_numpy()), np.flatnonzero(
        tile["probe"].to_numpy()
    )
    build_idx = build_idx[np.argsort(anchors[build_idx])]
    starts, stops = (
        np.searchsorted(anchors[build_idx], anchors, side) for side in ("left", "right")
    )
    probe_idx = probe_idx[stops[probe_idx] > starts[probe_idx]]

    forest = UnionFind(len(nodes))
    for start in range(0, len(probe_idx), _PROBE_BATCH_SIZE):
        probe_batch = probe_idx[start : start + _PROBE_BATCH_SIZE]
        candidate_idx, batch_idx = expand_ranges(
            starts[probe_batch], stops[probe_batch] - starts[probe_batch]
        )
        left = probe_batch[batch_idx]
        right = build_idx[candidate_idx]
        is_match = (
            np.bitwise_count((nodes[left] ^ nodes[right]).view(np.uint64))
            <= max_distance
        )
        forest.link(left[is_match], right[is_match])
    is_non_root = nodes != nodes[forest.roots]
    return pa.table({"a": nodes[is_non_root], "b": nodes[forest.roots][is_non_root]})


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = 4,
    parts: int | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connectivity as all ``fingerprint`` pairs within ``max_distance`` bits.

    By default, ``parts`` is chosen to give each part a threshold of at most 1. Fewer parts mean more shuffle and fewer
    comparisons: at distance 4, two parts need 188 replicas and 1% of the comparisons, suiting billions of documents.
    """
    codes = build_anchor_codes(
        max_distance, max_distance // 2 + 1 if parts is None else parts
    )
    num_partitions = get_partition_count(fingerprints.sparkSession)
    distinct_df = materialize(fingerprints.select("fingerprint").dropna().distinct())
    # Bucket anchors into cells of half a block to amortize the overhead of each Python call.
    num_cells = max(
        num_partitions,
        math.ceil(2 * distinct_df.count() * codes[0].mean_anchors / block_rows),
    )
    replicated_df = (
        distinct_df.repartition(num_partitions, "fingerprint")
        .mapInArrow(
            partial(_replicate_to_anchors, codes),
            "node long, anchor long, home boolean, part int",
        )
        .select(
            "node",
            "anchor",
            "home",
            (pmod(xxhash64("anchor"), num_cells) * BITS + col("part")).alias("cell"),
        )
    )
    return group_by_tile(replicated_df, block_rows).applyInArrow(
        lambda tile: _find_spanning_edges(tile, max_distance), "a long, b long"
    )


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int, parts: int | None
) -> DataFrame:
    """Return ``(doc, fingerprint, leader)`` per row, where ``leader`` is the smallest document key in the group."""
    hashed_df = materialize(
        docs.select(
            document_key().alias("doc"),
            simhash("text", shingle_words).alias("fingerprint"),
        )
    )
    roots_df = find_connected_components(
        link_fingerprints(hashed_df, max_distance, parts)
    ).withColumnRenamed("node", "fingerprint")
    labelled_df = salted_lookup_join(
        hashed_df, roots_df, ["fingerprint"], ["doc"]
    ).withColumn("root", coalesce("root", "fingerprint"))
    return with_group_aggregate(
        materialize(labelled_df), "root", "leader", F.min, col("doc"), ["doc"]
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    parts: int | None = None,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` per row, labelling each connected component by its smallest id.

    Documents are linked if their fingerprints differ by at most ``max_distance`` bits. Null and empty texts have
    fingerprint zero and are linked like any other. Rows with the same id are each grouped by their own text, and
    ``component_id`` is null only if every id in the group is. Other columns are ignored; empty input returns no rows.
    """
    labelled_df = _with_representatives(docs, shingle_words, max_distance, parts)
    return labelled_df.select(
        "doc.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    parts: int | None = None,
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each of the :func:`near_duplicate_groups`.

    Ties on id are broken by the hash of the text, then by the hash of the other columns.
    """
    labelled_df = _with_representatives(docs, shingle_words, max_distance, parts)
    representatives_df = materialize(
        labelled_df.filter("doc = leader").select("doc").distinct()
    )
    tiebreak_cols = [
        as_column(name).cast("string") for name in docs.columns if name != "text"
    ]
    row_struct = struct(*map(as_column, docs.columns))
    keyed_df = docs.select(
        document_key().alias("doc"),
        xxhash64(*tiebreak_cols).alias("tie"),
        row_struct.alias("row"),
    )
    return (
        keep_first(keyed_df, ["doc"], ["tie"])
        .join(representatives_df, "doc", "left_semi")
        .select("row.*")
    )
