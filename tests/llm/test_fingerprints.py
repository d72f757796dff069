"""Tests for MinHash fingerprints against exact Jaccard similarities."""

import numpy as np
import pytest
import xxhash

from bitacora.llm.fingerprints import (
    MinHasher,
    to_hex,
    build_probe_order,
    with_fingerprints,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    prose,
    shingles,
    with_clashing_columns,
)
from tests.support.frames import evaluate_on_texts, make_df, records


def estimate_similarities(spark, hasher, pairs):
    pairs_df = make_df(spark, "a string, b string", pairs)
    fingerprints_df = pairs_df.select(
        *(hasher.fingerprint(name).alias(name) for name in "ab")
    )
    return (
        fingerprints_df.select(hasher.likeness("a", "b")).toArrow().column(0).to_numpy()
    )


def jaccard(a, b):
    a, b = set(shingles(a, 5)), set(shingles(b, 5))
    return len(a & b) / len(a | b)


@pytest.mark.parametrize(
    ("length", "bits"), [(8, 4), (60, 4), (2000, 4), (60, 1), (60, 32)]
)
def test_estimates_are_unbiased_for_short_and_long_texts(spark, length, bits):
    pairs = [
        tuple(f"{prose(n, length)} {prose(f'{n}{side}', length // 3)}" for side in "ab")
        for n in range(150)
    ]
    errors = estimate_similarities(spark, MinHasher(bits=bits), pairs) - [
        jaccard(*pair) for pair in pairs
    ]
    assert abs(errors.mean()) < 0.015 and errors.std() < (0.065 if bits == 1 else 0.05)


def test_similarity_is_one_for_same_words_and_near_zero_for_different_texts(spark):
    long_text = prose(0, 400_000)
    matching_pairs = [
        (None, ""),
        ("", " \n"),
        ("A b\tC", " a B c "),
        (long_text, long_text),
    ]
    assert (
        estimate_similarities(spark, MinHasher(), matching_pairs).tolist() == [1.0] * 4
    )
    different_pairs = [
        ("", "a"),
        ("a", "a a"),
        ("a b", "b a"),
        ("É", "é"),
        *((f"x{n}", f"y{n}") for n in range(100)),
    ]
    assert (
        0 <= min(scores := estimate_similarities(spark, MinHasher(), different_pairs))
        and max(scores) < 0.08
    )


def test_long_texts_are_not_truncated(spark):
    prefix = prose(0, 200_000)
    scores = estimate_similarities(
        spark, MinHasher(), [(prefix, f"{prefix} {prose(1, 200_000)}")]
    )
    assert scores[0] == pytest.approx(0.5, abs=0.1)


def test_probe_order_is_a_per_bin_permutation_starting_with_own_bin():
    probe_ranks = build_probe_order(64) // 64
    assert (
        not probe_ranks.diagonal().any()
        and (np.sort(probe_ranks, axis=0).T == np.arange(64)).all()
    )
    assert len(set(np.argwhere(probe_ranks == 1)[:, 0])) > 30


def test_preserves_edge_case_rows_and_extra_columns(spark):
    rows = [(None, text) for text in EDGE_CASE_TEXTS] * 2
    actual = records(with_fingerprints(with_clashing_columns(documents(spark, rows))))
    assert len(actual) == len(rows) and len(
        {(row["text"], *row["fingerprint"]) for row in actual}
    ) == len(EDGE_CASE_TEXTS)
    assert_extra_columns_preserved(actual[0], replaced=["fingerprint"])
    assert records(with_fingerprints(documents(spark, []))) == []


def test_fingerprint_is_bit_packed(spark):
    (digest,) = evaluate_on_texts(
        spark,
        lambda text: to_hex(MinHasher(bins=128, bits=2).fingerprint(text)),
        ["some text"],
    )
    assert len(bytes.fromhex(digest)) == 32 and digest == digest.lower()
    with pytest.raises(ValueError):
        MinHasher(bins=100, bits=3)


def reference_fingerprint(text, width, bins, bits):
    """Compute the expected fingerprint without vectorization, using Python integers."""
    golden_gamma, min_hashes = 0x9E3779B97F4A7C15, {}

    def mix64(value):
        for shift, factor in (
            (30, 0xBF58476D1CE4E5B9),
            (27, 0x94D049BB133111EB),
            (31, 1),
        ):
            value %= 2**64
            value = (value ^ value >> shift) * factor
        return value

    for shingle in shingles(text, width):
        words = shingle.split(" ")
        value = len(words)
        for word in (words + words[-1:] * width)[:width]:
            value = value * golden_gamma + xxhash.xxh64_intdigest(f"{word} ".encode())
        bin_index = (mix64(value) >> 32) * bins >> 32
        min_hashes[bin_index] = min(mix64(value), min_hashes.get(bin_index, 2**64))

    def compute_bin_bits(target_bin):
        source_bin = min(
            min_hashes,
            key=lambda n: (
                n != target_bin,
                mix64((n * bins + target_bin + 1) * golden_gamma),
            ),
            default=None,
        )
        return (
            mix64(min_hashes.get(source_bin, 2**64 - 1) + target_bin * golden_gamma)
            % 2**bits
        )

    packed = sum(compute_bin_bits(i) << i * bits for i in range(bins))
    return np.frombuffer(packed.to_bytes(bins * bits // 8, "little"), "<i8").tolist()


@pytest.mark.parametrize("settings", [(5, 256, 4), (2, 64, 1), (1, 6, 32)])
def test_fingerprints_match_reference_exactly(spark, settings):
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(length, length) for length in (3, 5, 40, 300, 3000)),
    ]
    expected = [reference_fingerprint(text, *settings) for text in texts]
    assert evaluate_on_texts(spark, MinHasher(*settings).fingerprint, texts) == expected
