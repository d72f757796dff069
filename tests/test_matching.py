"""Tests comparing fuzzy matching, kit detection and complaint similarity with brute-force all-pairs results."""

import random
from collections import Counter, defaultdict
from itertools import permutations, product

import pytest
from bitacora.jobs.tables import Tables
from bitacora.operators.matching import MAX_MASKED_SEGMENTS, join_one_edit_apart
from bitacora.plans.kits import find_kits
from bitacora.sources.templates import DELIVERIES
from tests.support import plain
from tests.support.frames import assert_rows, make_df, records
from tests.support.landed import land

LETTERS = "aé\U0001f50b"


def edits(text):
    splits = [
        (text[:pos], text[pos + removed :])
        for pos in range(len(text) + 1)
        for removed in (0, 1)
    ]
    return {
        prefix + inserted + suffix
        for prefix, suffix in splits
        for inserted in ["", *LETTERS]
    } - {text}


def test_join_returns_each_pair_at_edit_distance_one_exactly_once(spark):
    rng = random.Random(5)
    short_texts = {
        "".join(letters)
        for size in (1, 2, 3)
        for letters in product(LETTERS, repeat=size)
    }
    long_texts = {
        "".join(rng.choices(LETTERS, k=size))
        for size in (
            MAX_MASKED_SEGMENTS,
            MAX_MASKED_SEGMENTS + 1,
            3 * MAX_MASKED_SEGMENTS + 5,
        )
    }
    texts = (
        short_texts
        | long_texts
        | {edited for text in long_texts for edited in edits(text)}
    )
    input_df = make_df(
        spark,
        "site string, typed string",
        [(site, text) for site in ("h1", "h2") for text in texts],
    )
    lookup_df = make_df(
        spark, "site string, known string", [("h1", text) for text in texts]
    )
    pairs_df = join_one_edit_apart(input_df, lookup_df, ["site"], "typed", "known")
    assert_rows(
        pairs_df,
        [("h1", text, other) for text in texts for other in edits(text) & texts],
    )


@pytest.mark.parametrize("short_list", [0, 3, 100])
def test_kits_are_independent_of_list_length_threshold(spark, data_dir, short_list):
    rng = random.Random(7)
    deliveries = [
        (rng.randint(1, 4), rng.sample(range(100, 160), rng.choice([1, 2, 2, 3, 9])))
        for _ in range(45)
    ]
    deliveries += [
        (1, range(200, 230)),
        (2, range(210, 240)),
        (2, [200, 201]),
        (1, [202, 203]),
        (3, [211, 212]),
    ]
    days_by_pair = defaultdict(set)
    for day, serials in deliveries:
        for pair in permutations(map(str, serials), 2):
            days_by_pair[pair].add(day)
    recurring_pairs = [pair for pair, days in days_by_pair.items() if len(days) > 1]
    partner_counts = Counter(serial for serial, _ in recurring_pairs)
    kits = plain.connected_components(recurring_pairs)

    rows = [
        (f"{day}/1/2024", " / ".join(map(str, [*serials, *serials, "S/N"])))
        for day, serials in deliveries
    ]
    land(data_dir, ae_raw=[{"fecha": day, "serie": serials} for day, serials in rows])
    kits_df = find_kits(Tables(spark, data_dir).events(DELIVERIES), short_list)
    assert_rows(
        kits_df,
        [
            ("h1", serial, partner_counts[serial], min(kit), len(kit))
            for serial, kit in kits.items()
        ],
    )
