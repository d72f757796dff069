"""Connected components of the near-duplicate graph. Node ids are 64-bit integers."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, explode, lit, min_by, xxhash64

from bitacora.operators.salting import salted_lookup_join
from bitacora.storage import materialize

MAX_EDGES_PER_TASK = 1_000_000


class UnionFind:
    """Vectorized union-find over the integers in ``range(size)``.

    A task that finds many edges only needs to emit those of its forest, which preserve connectivity.
    """

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union the sets of each pair: attach each root to its smallest neighbour, then fully compress the paths."""
        while True:
            left, right = self.roots[left], self.roots[right]
            disjoint = left != right
            if not disjoint.any():
                return
            left, right = left[disjoint], right[disjoint]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(ancestors := self.roots[self.roots], self.roots):
                self.roots = ancestors


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _replace_with_roots(
    df: DataFrame, node_col: str, root_map: DataFrame, salt_by: str
) -> DataFrame:
    """Replace each node in ``node_col`` with its ``root`` in ``root_map``, leaving unmatched nodes unchanged."""
    joined = salted_lookup_join(
        df,
        root_map.selectExpr(f"node AS {node_col}", "root AS moved"),
        [node_col],
        [salt_by],
    )
    return joined.withColumn(node_col, coalesce("moved", node_col)).drop("moved")


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    endpoints = np.hstack(
        [
            np.empty((2, 0), np.int64),
            *(np.array([batch["a"], batch["b"]]) for batch in batches),
        ]
    )
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    forest = UnionFind(len(nodes))
    forest.link(*node_indices.reshape(endpoints.shape))
    yield pa.record_batch({"node": nodes, "root": nodes[forest.roots]})


def find_connected_components(
    edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return ``(node, root)`` for each node with an ``(a, b)`` edge to another node. Connected nodes share a root.

    Each iteration contracts every node into its neighbour with the smallest hash, itself included. The hash is
    reseeded per iteration, so any graph shrinks by a constant factor in expectation. Once at most
    ``max_edges_per_task`` edges remain, a single task finishes with union-find. Every iteration is materialized, so
    losing an executor only recomputes part of one iteration.
    """
    root_maps, edges = [], _canonicalize_edges(edges)
    while edges.count() > max_edges_per_task:
        endpoints = array("a", "b")
        neighbours = edges.withColumn("node", explode(endpoints)).select(
            "node", explode(endpoints).alias("other")
        )
        min_hash_neighbour = min_by("other", xxhash64(lit(len(root_maps)), "other"))
        root_map = materialize(
            neighbours.groupBy("node").agg(min_hash_neighbour.alias("root"))
        )
        edges = _canonicalize_edges(
            _replace_with_roots(
                materialize(_replace_with_roots(edges, "a", root_map, "b")),
                "b",
                root_map,
                "a",
            )
        )
        root_maps.append(root_map)

    roots = materialize(
        edges.repartition(1).mapInArrow(_find_local_components, "node long, root long")
    )
    for root_map in reversed(root_maps):
        roots = materialize(_replace_with_roots(root_map, "root", roots, "node"))
    return roots
