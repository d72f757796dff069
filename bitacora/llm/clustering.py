"""Exact k-means on integer vectors, using n-simplex bounds to skip most distance computations.

A few pivots span a base simplex, and each vector is projected to an apex using its distances to them (Connor, Vadicamo
and Rabitti, "High-dimensional simplexes for supermetric search", 2017). The distance between two apexes is a lower
bound on the distance between their vectors, and reflecting one across the base gives an upper bound. Apexes are
materialized once and used in each iteration to prune centroids that cannot be nearest. The remaining distances use
integer arithmetic, so results do not depend on rounding or partitioning.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    asc_nulls_last,
    col,
    concat,
    floor,
    forall,
    get,
    lit,
    sha2,
    transform,
    when,
)

from bitacora.functions.base import nested_literal
from bitacora.storage import materialize

# Enough pivots for pruning uniformly distributed 64-dimensional vectors. Clustered data needs far fewer.
NUM_PIVOTS = 48
# Within this condition number, the rounding error of an apex is far less than SLACK times its norm.
MAX_CONDITION, SLACK = 1e3, 1e-3
# Below this magnitude the arithmetic fits in 64 bits. Larger values fall back to Python integers.
MAX_NATIVE_INT_MAGNITUDE = 1 << 20
# Slices are sized so that the differences between their vectors and all centroids have about this many components.
COMPONENTS_PER_SLICE = 1 << 22
DIGIT_BITS = 32


def _to_exact_integers(values: np.ndarray) -> np.ndarray:
    """Convert integral values to an integer type that can represent their squared distances exactly."""
    if np.abs(values).max(initial=0) < MAX_NATIVE_INT_MAGNITUDE:
        return values.astype(np.int64)
    return np.frompyfunc(int, 1, 1)(values)


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    differences = left - right
    return (differences * differences).sum(axis=-1)


@dataclass(frozen=True)
class Simplex:
    """A simplex spanned by ``pivots``. The first is the origin, and ``base`` holds the coordinates of the rest."""

    pivots: np.ndarray
    base: np.ndarray

    @classmethod
    def spanning(cls, candidates: np.ndarray, max_pivots: int) -> "Simplex":
        """Greedily select up to ``max_pivots`` pivots by height, stopping before the base becomes ill-conditioned."""
        simplex = cls(candidates[:1], np.zeros((0, 0)))
        while len(simplex.pivots) < max_pivots:
            apexes = simplex.apexes(candidates)
            pivot_index = apexes[:, -1].argmax()
            base = np.vstack(
                [np.pad(simplex.base, ((0, 0), (0, 1))), apexes[pivot_index]]
            )
            if not base[-1, -1] or np.linalg.cond(base) > MAX_CONDITION:
                break
            simplex = cls(np.vstack([simplex.pivots, candidates[pivot_index]]), base)
        return simplex

    def apexes(self, points: np.ndarray) -> np.ndarray:
        """Compute each point's apex from its distances to the pivots. The last coordinate is the height."""
        squared_distances = np.column_stack(
            [_squared_distances(points, pivot) for pivot in self.pivots]
        )
        squared_edge_lengths = _squared_distances(self.pivots[1:], self.pivots[0])
        dot_products = (
            squared_distances[:, :1] + squared_edge_lengths - squared_distances[:, 1:]
        ).astype(float) / 2
        projections = np.linalg.solve(self.base, dot_products.T).T
        heights = np.sqrt(
            np.maximum(
                squared_distances[:, 0].astype(float)
                - (projections * projections).sum(axis=1),
                0,
            )
        )
        return np.column_stack([projections, heights])


def distance_bounds(
    apexes: np.ndarray, other_apexes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on the distance between the original vectors for every pair of apexes."""
    norms = np.linalg.norm(apexes, axis=1, keepdims=True)
    other_norms = np.linalg.norm(other_apexes, axis=1)
    lower_squared = np.maximum(
        norms**2 + other_norms**2 - 2 * apexes @ other_apexes.T, 0
    )
    upper_squared = lower_squared + 4 * np.outer(apexes[:, -1], other_apexes[:, -1])
    tolerance = SLACK * (norms + other_norms)
    return np.sqrt(lower_squared) - tolerance, np.sqrt(upper_squared) + tolerance


class _ClusterAssignment(NamedTuple):
    """Each point's nearest centroid, the squared distance to it, and the number of centroids compared."""

    clusters: np.ndarray
    distances: np.ndarray
    compared: np.ndarray


def _find_nearest_centroids(
    points: np.ndarray,
    apexes: np.ndarray,
    centroids: np.ndarray,
    centroid_apexes: np.ndarray,
) -> _ClusterAssignment:
    """Evaluate the centroid with the smallest upper bound, then those whose lower bound is within that distance."""
    lower_bounds, upper_bounds = distance_bounds(apexes, centroid_apexes)
    initial_clusters = upper_bounds.argmin(axis=1)
    row_indices = np.arange(len(points))
    initial_distances = _squared_distances(points, centroids[initial_clusters])
    is_candidate = lower_bounds <= np.sqrt(initial_distances.astype(float))[:, None]
    is_candidate[row_indices, initial_clusters] = False
    candidate_rows, candidate_clusters = np.nonzero(is_candidate)

    distances = np.repeat(initial_distances[:, None] + 1, len(centroids), axis=1)
    distances[row_indices, initial_clusters] = initial_distances
    distances[candidate_rows, candidate_clusters] = _squared_distances(
        points[candidate_rows], centroids[candidate_clusters]
    )
    clusters = distances.argmin(axis=1)
    return _ClusterAssignment(
        clusters, distances[row_indices, clusters], is_candidate.sum(axis=1) + 1
    )


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _iter_assigned_slices(
    batches: Iterator[pa.RecordBatch], simplex: Simplex, centroids: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, _ClusterAssignment]]:
    centroid_apexes = simplex.apexes(centroids)
    rows_per_slice = COMPONENTS_PER_SLICE // centroids.size + 1
    for batch in batches:
        for start in range(0, len(batch), rows_per_slice):
            batch_slice = batch.slice(start, rows_per_slice)
            points = _to_exact_integers(_to_matrix(batch_slice["point"]))
            yield batch_slice, points, _find_nearest_centroids(
                points, _to_matrix(batch_slice["apex"]), centroids, centroid_apexes
            )


def _sum_clusters(
    simplex: Simplex, centroids: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's component sums and count per cluster, split into digits to avoid overflow in Spark."""
    totals = np.zeros((len(centroids), centroids.shape[1] + 1), object)
    for _, points, assignment in _iter_assigned_slices(batches, simplex, centroids):
        for cluster in np.unique(assignment.clusters):
            members = points[assignment.clusters == cluster]
            totals[cluster] += np.append(members.sum(axis=0), len(members)).astype(
                object
            )
    signs = np.sign(totals.ravel())
    remaining = np.abs(totals.ravel())
    shift = 0
    while (nonzero_indices := np.flatnonzero(remaining)).size:
        digits = (
            signs[nonzero_indices] * (remaining[nonzero_indices] % (1 << DIGIT_BITS))
        ).astype(np.int64)
        yield pa.record_batch(
            {
                "cell": nonzero_indices,
                "shift": np.full(len(nonzero_indices), shift),
                "digit": digits,
            }
        )
        remaining = remaining >> DIGIT_BITS
        shift = shift + DIGIT_BITS


def _update_centroids(
    projected_points: DataFrame, simplex: Simplex, centroids: np.ndarray
) -> np.ndarray:
    """Compute the floor of each cluster's mean. Per-task shuffle output and collected data scale with model size."""
    aggregate_partition = partial(_sum_clusters, simplex, centroids)
    partial_sums = projected_points.select("point", "apex").mapInArrow(
        aggregate_partition, "cell long, shift long, digit long"
    )
    totals = np.zeros((len(centroids), centroids.shape[1] + 1), object)
    for flat_index, shift, digit_sum in (
        partial_sums.groupBy("cell", "shift").sum("digit").collect()
    ):
        totals.flat[flat_index] += digit_sum << shift
    sums, counts = totals[:, :-1], totals[:, -1:]
    return _to_exact_integers(
        np.where(counts > 0, sums // np.maximum(counts, 1), centroids)
    )


def _long_or_none(value: int | None) -> int | None:
    return value if value is not None and value < 1 << 63 else None


def _assign_clusters(
    simplex: Simplex, centroids: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch_slice, _, assignment in _iter_assigned_slices(
        batches, simplex, centroids
    ):
        yield pa.record_batch(
            {
                "vec_id": batch_slice["vec_id"],
                "cluster": assignment.clusters.astype(np.int32),
                "distance": pa.array(
                    map(_long_or_none, assignment.distances.tolist()), pa.int64()
                ),
                "compared": assignment.compared.astype(np.int32),
            }
        )


def quantize_embeddings(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """Return ``vec_id`` and ``point``, the ``embedding`` multiplied by ``scale`` and floored to integral doubles.

    Drops vectors that are null, have the wrong length, or contain a null or non-finite component. Doubles outside
    the float range count as non-finite.
    """
    is_finite = forall("embedding", lambda x: F.abs(x.cast("float")) < float("inf"))
    valid_vectors = vectors.filter((array_size("embedding") == dimensions) & is_finite)
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    # Doubles of magnitude 2**52 or more are already integral, and Spark's floor would clamp them to the long range.
    point = transform(
        scaled, lambda x: when(F.abs(x) < 2.0**52, floor(x).cast("double")).otherwise(x)
    )
    return valid_vectors.select("vec_id", point.alias("point"))


def select_initial_centroids(points: DataFrame, count: int, seed: int) -> np.ndarray:
    """Return the first ``count`` points ordered by SHA-256 of ``<seed>:<vec_id>``, then by point, with null ids last."""
    sample_key = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    sampled_rows = (
        points.select(sample_key.alias("lot"), "point")
        .orderBy(asc_nulls_last("lot"), "point")
        .take(count)
    )
    return _to_exact_integers(np.array([row.point for row in sampled_rows]))


class ClusteringResult(NamedTuple):
    """The final centroids and the materialized ``(vec_id, cluster, distance, compared)`` assignment of every point."""

    centroids: list[list[int]]
    members: DataFrame

    def with_inertia(self) -> DataFrame:
        """Return ``members`` with squared distances summed per cluster (``cluster_inertia``) and overall (``inertia``)."""
        inertia_expr = when(
            F.count("distance") == F.count("*"),
            F.sum(col("distance").cast("decimal(28,0)")),
        )
        inertia_by_cluster = dict(
            self.members.groupBy("cluster").agg(inertia_expr).collect()
        )
        inertias = [
            inertia_by_cluster.get(cluster, 0) for cluster in range(len(self.centroids))
        ]
        long_inertias = [
            None if value is None else _long_or_none(int(value)) for value in inertias
        ]
        return self.members.withColumns(
            {
                "cluster_inertia": get(
                    nested_literal(long_inertias, "array<long>"), "cluster"
                ),
                "inertia": lit(
                    None if None in long_inertias else _long_or_none(sum(long_inertias))
                ).cast("long"),
            }
        )


def cluster_points(
    points: DataFrame,
    num_clusters: int,
    max_iterations: int,
    seed: int = 0,
    pivots: int = NUM_PIVOTS,
) -> ClusteringResult:
    """Run k-means on the output of :func:`quantize_embeddings`, then assign each point to a final centroid.

    Centroids are initialized by :func:`select_initial_centroids` and updated up to ``max_iterations`` times.
    ``distance`` is the squared distance to the nearest centroid, with ties broken by the lowest cluster index.
    ``compared`` counts the centroids left after pruning and is the only output that depends on ``pivots``. An empty
    cluster keeps its centroid. Duplicate rows each count, and null ids are kept. With fewer than ``num_clusters``
    points there is one centroid per point, so empty input has none. Components of any magnitude are clustered
    exactly, but a distance or inertia that overflows a long is null.
    """
    id_type = points.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {id_type}, cluster int, distance long, compared int"
    sampled_points = select_initial_centroids(points, max(num_clusters, pivots), seed)
    if not sampled_points.size:
        return ClusteringResult([], points.sparkSession.createDataFrame([], schema))
    centroids = sampled_points[:num_clusters]
    simplex = Simplex.spanning(sampled_points, pivots)

    @arrow_udf("array<double>")
    def compute_apexes(vectors: pa.Array) -> pa.Array:
        apexes = simplex.apexes(_to_exact_integers(_to_matrix(vectors)))
        return pa.FixedSizeListArray.from_arrays(apexes.ravel(), apexes.shape[1]).cast(
            pa.list_(pa.float64())
        )

    projected_points = materialize(
        points.select("vec_id", "point", compute_apexes("point").alias("apex"))
    )
    for _ in range(max_iterations):
        previous_centroids = centroids
        centroids = _update_centroids(projected_points, simplex, centroids)
        if np.array_equal(previous_centroids, centroids):
            break
    members = materialize(
        projected_points.mapInArrow(
            partial(_assign_clusters, simplex, centroids), schema
        )
    )
    return ClusteringResult(centroids.tolist(), members)
