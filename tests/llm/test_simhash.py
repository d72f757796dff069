"""Tests for SimHash fingerprints and the anchor-point join against reference implementations."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from bitacora.llm import jobs
from bitacora.llm.simhash import (
    AnchorCode,
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
    simhash,
)
from tests.llm import samples
from tests.llm.samples import EDGE_CASE_TEXTS, documents, min_reachable_nodes, prose
from tests.support.frames import (
    evaluate_on_texts,
    assert_rows,
    row_multiset,
    make_df,
    records,
)


def plain_simhash(text):
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in samples.shingles(text, 4)],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def within_hamming_distance(a, b, max_distance):
    return ((a ^ b) % 2**64).bit_count() <= max_distance


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "a b c d e",
        "x x x x x x x y",
        prose(1, 50),
        prose(2, 500_000),
    ]
    assert [
        value % 2**64 for value in evaluate_on_texts(spark, simhash, texts)
    ] == list(map(plain_simhash, texts))


@pytest.mark.parametrize(("width", "threshold"), [(7, 1), (9, 2), (8, 0)])
def test_value_maps_to_all_anchors_within_covering_radius_plus_threshold(
    width, threshold
):
    values, anchors, is_home_anchor = AnchorCode(0, width, threshold).anchors(
        np.arange(2**width, dtype=np.uint64)
    )
    assert (
        values[is_home_anchor].tolist() == list(range(2**width))
        and np.bitwise_count(values ^ anchors)[is_home_anchor].max() == 1
    )
    codewords = set(anchors[is_home_anchor].tolist())
    expected = [
        (value, anchor)
        for value in range(2**width)
        for anchor in codewords
        if within_hamming_distance(value, anchor, threshold + 1)
    ]
    assert len(codewords) == 2**width // 8 and sorted(
        zip(values.tolist(), anchors.tolist())
    ) == sorted(expected)


@pytest.mark.parametrize(
    ("distance", "parts", "block_rows"),
    [(4, None, 8192), (4, None, 64), (4, 2, 8192), (0, 1, 64)],
)
def test_connected_components_match_brute_force(spark, distance, parts, block_rows):
    rng = random.Random(3)

    def flip_random_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    centres = [rng.getrandbits(64) for _ in range(250)]
    dense_cluster = [
        flip_random_bits(centres[0], rng.randint(0, 4)) for _ in range(300)
    ]
    unsigned = [
        *centres,
        *(flip_random_bits(centre, rng.choice([3, 4, 4, 5])) for centre in centres),
        *dense_cluster,
        0,
        2**64 - 1,
    ]
    fingerprints = [value - 2**63 for value in unsigned]
    edges_df = link_fingerprints(
        make_df(spark, "fingerprint long", zip(fingerprints)),
        distance,
        parts,
        block_rows,
    )
    expected = min_reachable_nodes(
        fingerprints,
        [
            pair
            for pair in combinations(fingerprints, 2)
            if within_hamming_distance(*pair, distance)
        ],
    )
    assert min_reachable_nodes(fingerprints, list(row_multiset(edges_df))) == expected


def test_job_groups_match_all_pairs_comparison(spark, medium_dir):
    fingerprints = {
        row["doc_id"]: plain_simhash(row["text"])
        for row in samples.stored_rows(medium_dir)
    }
    component_ids = min_reachable_nodes(
        fingerprints,
        [
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if within_hamming_distance(fingerprints[a], fingerprints[b], 4)
        ],
    )
    assert_rows(
        jobs.simhash_duplicates(spark, medium_dir),
        [(n, f"{fingerprints[n]:016x}", component_ids[n]) for n in fingerprints],
    )
    assert len(set(component_ids.values())) < len(set(fingerprints.values()))


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    a, b, c = (prose(seed, 40) for seed in "abc")
    rows = [
        (3, a),
        (3, a),
        (3, a, "xx"),
        (4, a.upper()),
        (None, a),
        (None, b),
        (None, b),
        (3, c),
        (7, None),
        (8, " "),
    ]
    input_df = samples.with_clashing_columns(documents(spark, rows))
    expected_groups = [(3, 3)] * 4 + [
        (4, 3),
        (None, 3),
        (None, None),
        (None, None),
        (7, 7),
        (8, 7),
    ]
    assert_rows(
        near_duplicate_groups(input_df).select("doc_id", "component_id"),
        expected_groups,
    )

    deduped_df = drop_near_duplicates(input_df)
    assert_rows(
        deduped_df.select("doc_id", "text"), [(3, a), (None, b), (3, c), (7, None)]
    )
    assert deduped_df.columns == input_df.columns
    samples.assert_extra_columns_preserved(records(deduped_df)[0])


def test_empty_input_returns_no_rows(spark):
    assert_rows(drop_near_duplicates(documents(spark, [])), [])
