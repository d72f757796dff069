"""Tests for the helpers shared across operators."""

import random
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, collect_list, count, when

from bitacora.llm.batches import TokenizedTexts, iter_slices
from bitacora.llm.components import find_connected_components
from bitacora.llm.thresholds import find_thresholds
from bitacora.llm.tiles import group_by_tile
from tests.llm import samples
from tests.support.frames import row_multiset, make_df, records

TEXTS = st.lists(st.text(" \t\n\x0b\x1caBÉ\xa0", max_size=12), min_size=1, max_size=6)


@pytest.fixture(scope="module", autouse=True)
def started_arrow():
    """Trigger Arrow's lazy imports up front so they do not count against a Hypothesis deadline."""
    pa.array([b""])


@given(TEXTS, st.integers(1, 4))
def test_words_and_shingles_do_not_cross_text_boundaries(texts, width):
    tokenized = TokenizedTexts(pa.array([text.encode() for text in texts]))
    actual = [
        (
            text_index,
            tokenized.spaced[
                tokenized.offsets[start] : tokenized.offsets[stop] - 1
            ].decode(),
        )
        for start, stop, text_index in zip(*tokenized.shingles(width))
    ]
    assert actual == [
        (text_index, shingle)
        for text_index, text in enumerate(texts)
        for shingle in samples.shingles(text, width)
    ]


@given(TEXTS, st.integers(1, 20))
def test_slices_preserve_texts_and_order(texts, size):
    chunks = [chunk.to_pylist() for chunk in iter_slices(pa.array(texts), size)]
    assert all(chunks) and sum(chunks, []) == texts


@pytest.mark.parametrize("task_edges", [12, 10_000])
def test_connected_components_do_not_depend_on_task_edge_limit(spark, task_edges):
    nodes = random.Random(1).sample(range(-500, 500), 200)
    chain = list(zip(nodes[:80], nodes[1:80]))
    star = [(nodes[80], leaf) for leaf in nodes[81:190]]
    edges = [*chain, *star, *star, (nodes[190], nodes[191]), (nodes[192], nodes[192])]
    roots = dict(
        row_multiset(
            find_connected_components(
                make_df(spark, "a long, b long", edges), task_edges
            ),
            "node",
            "root",
        ).elements()
    )
    assert roots.keys() == set(nodes[:192])
    assert [
        len({roots[node] for node in subset})
        for subset in (nodes[:80], nodes[80:190], nodes[:192])
    ] == [1, 1, 3]


def test_skewed_cell_is_split_into_small_tiles_covering_each_pair_once(spark):
    rows = [(0, node, node % 3 == 0) for node in range(200)] + [
        (1, 5, True),
        (1, 6, False),
    ]
    rows += [(2, node, False) for node in range(50)]
    tiles = group_by_tile(
        make_df(spark, "cell long, node long, home boolean", rows), 20
    )
    member_aggs = (
        collect_list(when(col(role), col("node"))).alias(role)
        for role in ("resident", "probe")
    )
    tile_rows = records(tiles.agg(*member_aggs, count("*").alias("size")))
    pair_counts = Counter(
        (tile["cell"], a, b)
        for tile in tile_rows
        for a in tile["resident"]
        for b in tile["probe"]
    )
    assert pair_counts == Counter(
        (cell, a, b)
        for cell, a, is_home in rows
        for other_cell, b, _ in rows
        if is_home and other_cell == cell
    )
    assert max(tile["size"] for tile in tile_rows) < 60


def test_thresholds_are_as_close_to_budget_as_a_full_sort(spark):
    rng = random.Random(2)
    keys = {
        "hashed": [rng.getrandbits(64) - 2**63 for _ in range(3000)],
        "dense": [-(2**63), *range(-40, 40)],
    }
    rows = [(group, key, rng.randint(0, 9)) for group in keys for key in keys[group]]
    budgets = [(group, budget) for group in keys for budget in (0, 1, 100, 101, 250)]
    thresholds_df = find_thresholds(
        make_df(spark, "group string, key long, weight long", rows),
        make_df(spark, "group string, budget long", budgets),
    )
    thresholds = {
        (group, budget): threshold
        for group, budget, threshold in row_multiset(thresholds_df)
    }
    for group, budget in budgets:
        group_rows, threshold = sorted(
            row[1:] for row in rows if row[0] == group
        ), thresholds.get((group, budget))
        selected_weight = sum(
            weight
            for key, weight in group_rows
            if threshold is not None and key <= threshold
        )
        assert abs(selected_weight - budget) == min(
            abs(total - budget)
            for total in accumulate((w for _, w in group_rows), initial=0)
        )
