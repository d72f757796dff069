"""Tests that clustering with simplex bounds matches brute-force k-means."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from bitacora.llm import clustering, jobs, statements
from tests.llm.samples import run_duckdb_query, stored_rows, with_clashing_columns
from tests.support.frames import assert_same_tables, row_multiset, make_df, records

COLUMNS = ["vec_id", "cluster", "distance", "cluster_inertia", "inertia"]


def reference_clustering(
    rows, dimensions, num_clusters, num_iterations, scale=256, seed=2
):
    """Compute the expected rows and centroids with Lloyd's algorithm, using Python integers."""

    def is_valid(vector):
        return (
            vector
            and len(vector) == dimensions
            and all(x is not None and math.isfinite(x) for x in vector)
        )

    def sampling_key(item):
        return (
            item[0] is None,
            hashlib.sha256(f"{seed}:{item[0]}".encode()).hexdigest(),
            item[1],
        )

    def find_nearest_centroid(point):
        return min(
            (sum((a - b) ** 2 for a, b in zip(point, centroid)), k)
            for k, centroid in enumerate(centroids)
        )

    def null_on_overflow(value):
        return value if value < 2**63 else None

    points = [
        (vec_id, [math.floor(scale * x) for x in vector])
        for vec_id, vector in rows
        if is_valid(vector)
    ]
    centroids = [point for _, point in sorted(points, key=sampling_key)[:num_clusters]]
    for _ in range(num_iterations):
        labels = [find_nearest_centroid(point)[1] for _, point in points]
        for k in set(labels):
            members = [point for (_, point), label in zip(points, labels) if label == k]
            centroids[k] = [sum(column) // len(members) for column in zip(*members)]
    assignments = [(vec_id, *find_nearest_centroid(point)) for vec_id, point in points]
    inertias = Counter()
    for _, distance, k in assignments:
        inertias[k] += distance
    result = [
        (vec_id, k, *map(null_on_overflow, (distance, inertias[k], inertias.total())))
        for vec_id, distance, k in assignments
    ]
    return Counter(result), centroids


def run_clustering(spark, rows, dimensions, num_clusters, num_iterations=3, **options):
    vectors_df = with_clashing_columns(
        make_df(spark, "vec_id long, embedding array<double>", rows)
    ).repartition(3)
    return clustering.cluster_points(
        clustering.quantize_embeddings(vectors_df, dimensions, 256),
        num_clusters,
        num_iterations,
        2,
        **options,
    )


def test_job_matches_brute_force(spark, small_dir):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in stored_rows(small_dir, "embeddings")
    ]
    expected, centroids = reference_clustering(rows, 64, 40, 5)
    result_df = jobs.embedding_clusters(spark, small_dir)
    assert row_multiset(result_df, *COLUMNS) == expected
    digests = [
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    assert set(row_multiset(result_df, "cluster", "centroid_sha256")) <= set(
        enumerate(digests)
    )
    assert [field.dataType.simpleString() for field in result_df.schema][1:5] == [
        "int",
        "bigint",
        "bigint",
        "bigint",
    ]


def test_job_matches_reference_sql(spark, medium_dir):
    result_df = jobs.embedding_clusters(spark, medium_dir).drop("compared")
    assert_same_tables(
        result_df.toArrow(),
        run_duckdb_query(medium_dir, "embeddings", statements.EMBEDDING_CLUSTERS_SQL),
    )


INVALID_VECTORS = [
    (90, None),
    (91, []),
    (92, [1.0]),
    (93, [None, 1.0]),
    (94, [math.nan, 0.0]),
    (95, [0.0, -math.inf]),
]
GRID = [(x * 5 + y, [x - 2.0, y - 2.0]) for x in range(5) for y in range(5)]
CASES = {
    "ties on a grid": [*GRID, *INVALID_VECTORS],
    "repeated rows and null ids": [
        *GRID[:6],
        *GRID[:6],
        (None, [0.5, -0.001]),
        (None, [-7.0, 3.0]),
    ],
    "one vector throughout": [(i, [0.25, 0.25]) for i in range(9)],
    "fewer vectors than clusters": [*GRID[:2], (None, [3.0, 3.0])],
    "on a line": [(i, [i / 8, i / 4]) for i in range(-15, 15)],
    "beyond 64 bits": [
        *GRID,
        (30, [1e5, 1e5]),
        (31, [3e38, -1e20]),
        (32, [3e38, 1e20]),
        (33, [-4e16, 0.5]),
    ],
    "nothing usable": INVALID_VECTORS,
    "no rows": [],
}


@pytest.mark.parametrize("rows", CASES.values(), ids=CASES)
def test_edge_cases_match_brute_force(spark, rows):
    result = run_clustering(spark, rows, 2, 5)
    assert (
        row_multiset(result.with_inertia(), *COLUMNS),
        result.centroids,
    ) == reference_clustering(rows, 2, 5, 3)


def test_more_pivots_reduce_comparisons_without_changing_results(spark):
    rng = np.random.default_rng(5)
    centroids = rng.normal(size=(20, 32))
    rows = [
        (i, (centroids[i % 20] + rng.normal(scale=0.2, size=32)).tolist())
        for i in range(600)
    ]
    few_pivots_df, many_pivots_df = (
        run_clustering(spark, rows, 32, 20, pivots=pivots).members for pivots in (1, 16)
    )
    assert row_multiset(few_pivots_df, *COLUMNS[:3]) == row_multiset(
        many_pivots_df, *COLUMNS[:3]
    )
    few_pivots_avg, many_pivots_avg = (
        sum(row["compared"] for row in records(df)) / 600
        for df in (few_pivots_df, many_pivots_df)
    )
    assert many_pivots_avg < 3 < few_pivots_avg


@settings(max_examples=200, deadline=None)
@given(
    arrays(
        np.int64,
        (12, 5),
        elements=st.one_of(st.integers(-2, 2), st.integers(-(10**6), 10**6)),
    )
)
def test_all_distances_are_within_bounds(points):
    apexes = clustering.Simplex.spanning(points[:8], 6).apexes(points)
    lower, upper = clustering.distance_bounds(apexes, apexes)
    distances = np.linalg.norm(points[:, None] - points, axis=2)
    assert (lower <= distances).all() and (distances <= upper).all()
