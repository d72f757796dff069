"""Tests comparing ordering, aggregation and graph operators with brute-force results for groups of any size."""

import random
from collections import Counter
from itertools import groupby, pairwise

import pytest
from pyspark.sql.functions import count

from bitacora.operators import graphs, ordering, salting
from tests.support import plain
from tests.support.frames import assert_rows, make_df, records


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing so that a hot key spans multiple partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def skewed_rows():
    rng = random.Random(3)
    keys = [
        "hot" if rng.random() < 0.6 else f"k{rng.randrange(40)}" for _ in range(600)
    ]
    return [
        (key, n, rng.choice(["a", "b", None]))
        for n, key in zip(rng.sample(range(600), 600), keys)
    ]


@pytest.mark.usefixtures("many_slices")
def test_sequence_columns_continue_across_partitions(spark, skewed_rows):
    expected = []
    for _, group in groupby(sorted(skewed_rows), lambda row: row[0]):
        rows = list(group)
        values = [None, *(row[2] for row in rows), None]
        expected += [
            (*row, pos, len(rows), values[pos - 1], values[pos + 1])
            for pos, row in enumerate(rows, 1)
        ]
    df = make_df(spark, "key string, n int, value string", skewed_rows)
    assert_rows(
        ordering.with_sequence_columns(
            df, ["key"], ["n"], previous=["value"], following=["value"]
        ),
        expected,
    )


def test_adds_group_total_to_every_row(spark, skewed_rows):
    group_sizes = Counter(row[0] for row in skewed_rows)
    df = make_df(spark, "key string, n int, value string", skewed_rows)
    result_df = salting.with_group_totals(df, ["key"], {"size": count("*")}, ["n"])
    assert_rows(result_df, [(*row, group_sizes[row[0]]) for row in skewed_rows])


def test_keep_first_and_keep_last_respect_sort_order(spark):
    df = make_df(
        spark,
        "key string, n int",
        [("a", 2), ("a", 1), ("a", None), (None, 4), (None, 3)],
    ).repartition(4)
    assert_rows(
        ordering.keep_first(df.dropna(subset="n"), ["key"], ["n"]),
        [("a", 1), (None, 3)],
    )
    assert_rows(ordering.keep_last(df, ["key"], ["n"]), [("a", 2), (None, 4)])


def test_unlisted_categories_sort_last(spark):
    df = make_df(
        spark,
        "kind string, n int",
        [("other", 1), ("b", 2), (None, 3), ("z", 5), ("z", 4)],
    )
    assert [
        row["n"]
        for row in records(ordering.sort_by_category(df, "kind", ["z", "b"], ["n"]))
    ] == [4, 5, 2, 1, 3]


def test_find_forest_roots_resolves_long_chains(spark):
    edges_df = make_df(
        spark,
        "node int, parent int",
        [(n, n - 1) for n in range(1, 70)] + [(101, 100), (102, 100)],
    )
    assert_rows(
        graphs.find_forest_roots(edges_df),
        [(n, 0, n) for n in range(1, 70)] + [(101, 100, 1), (102, 100, 1)],
    )


def test_connected_components_match_python_reference(spark):
    rng = random.Random(4)
    shuffled_path = list(pairwise(rng.sample(range(100), 100)))
    star_with_max_id_hub = [(199, leaf) for leaf in range(100, 199)]
    sparse_edges = [
        (rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(100)
    ]
    edges = [*shuffled_path, *star_with_max_id_hub, *sparse_edges, (400, 400)]
    components = plain.connected_components(edges)
    nodes_df = make_df(spark, "node int", [(node,) for node in range(402)])
    labelled_df = graphs.with_connected_components(
        nodes_df, "node", make_df(spark, "a int, b int", edges)
    )
    assert_rows(
        labelled_df.select("node", "component"),
        [(node, min(components.get(node, {node}))) for node in range(402)],
    )
