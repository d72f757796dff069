"""Find near-duplicate embeddings with an exact metric range join.

On the unit sphere, a minimum cosine similarity is equivalent to a maximum distance. Pivots partition the sphere into
Voronoi cells, and a vector's home cell is that of its nearest pivot. The path from a vector to a neighbour in another
cell crosses the boundary between the two pivots, so by the triangle inequality the vector lies within that distance of
the boundary. Only those vectors are replicated, and only in one direction across each boundary. The cells are then
joined independently, and each pair is compared in exactly one cell.

Pruning efficiency depends on the data. Clustered vectors need little replication; uniformly distributed,
high-dimensional vectors lie near most boundaries, so the cost approaches a cross join, though tile sizes stay bounded.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exists,
    explode,
    first,
    forall,
    lit,
    monotonically_increasing_id,
    reverse,
    shiftleft,
    size,
    when,
    xxhash64,
)

from bitacora.llm.components import UnionFind, find_connected_components
from bitacora.llm.frames import with_group_aggregate
from bitacora.llm.tiles import group_by_tile
from bitacora.operators.salting import salted_lookup_join
from bitacora.storage import materialize

CELL_ROWS = 2048
MAX_PIVOTS = 4096
_ROW_BATCH_SIZE = 256
# Added to the replication threshold, so rounding errors can add an extra replica but never omit a required one.
_TOLERANCE = 1e-6


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """Stack vectors of equal dimension into a matrix and L2-normalize each row, avoiding overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _choose_pivots(points: DataFrame, num_pivots: int) -> dict[int, np.ndarray]:
    """Sample ``num_pivots`` vectors by hash and return normalized pivot matrices keyed by dimension."""
    sample = (
        points.orderBy("digest")
        .limit(num_pivots)
        .select("vector")
        .toArrow()["vector"]
        .combine_chunks()
    )
    dims = pc.list_value_length(sample)
    return {
        dim.as_py(): _normalize_vectors(sample.filter(pc.equal(dims, dim)))
        for dim in dims.unique()
    }


def assign_cells(
    unit_vectors: np.ndarray, pivots: np.ndarray, max_distance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's home cell and a boolean matrix of its assigned cells, including the home cell."""
    similarities = unit_vectors @ pivots.T
    home_cells = similarities.argmax(axis=1)[:, None]
    cells = np.arange(len(pivots))
    pivot_distances = np.sqrt(
        np.maximum(2 - 2 * pivots[home_cells[:, 0]] @ pivots.T, 0)
    )
    near_boundary = (
        similarities.max(axis=1, keepdims=True) - similarities
        <= max_distance * pivot_distances + _TOLERANCE
    )
    # Alternate the replication direction between cell pairs, so each cell receives replicas from half of the others.
    is_target_cell = (cells > home_cells) == ((cells + home_cells) % 2 == 0)
    return home_cells[:, 0], (cells == home_cells) | (near_boundary & is_target_cell)


def _replicate_to_cells(
    points: DataFrame, pivots: dict[int, np.ndarray], min_cosine: float
) -> DataFrame:
    """Return one row per vector and assigned cell. If a dimension has no pivots, its vectors share a single cell."""
    broadcast_pivots = points.sparkSession.sparkContext.broadcast(pivots)
    max_distance = math.sqrt(2 - 2 * min_cosine)

    def add_cell_assignments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = pc.list_value_length(batch["vector"])
            for dim in dims.unique().to_pylist():
                dim_batch = batch.filter(pc.equal(dims, dim))
                dim_pivots = broadcast_pivots.value.get(dim, np.eye(1, dim))
                for start in range(0, len(dim_batch), _ROW_BATCH_SIZE):
                    chunk = dim_batch.slice(start, _ROW_BATCH_SIZE)
                    home_cells, cell_mask = assign_cells(
                        _normalize_vectors(chunk["vector"]), dim_pivots, max_distance
                    )
                    cells = pa.array(
                        [np.flatnonzero(row) for row in cell_mask], pa.list_(pa.int64())
                    )
                    yield chunk.append_column(
                        "nearest", pa.array(home_cells)
                    ).append_column("pivots", cells)

    projected = points.select("node", "copies", "vector")
    # Materialize so a task retried on another machine cannot pick a different home cell due to floating-point rounding.
    assignments = materialize(
        projected.mapInArrow(
            add_cell_assignments,
            f"{projected.schema.toDDL()}, nearest long, pivots array<long>",
        )
    )
    cell = shiftleft(size("vector").cast("long"), 32) + col("pivot")
    is_home = col("pivot") == col("nearest")
    return assignments.withColumn("pivot", explode("pivots")).select(
        *projected.columns, cell.alias("cell"), is_home.alias("home")
    )


def _join_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return the number of matching rows and the component root, both local to the tile, for each matched vector."""
    unit_vectors = _normalize_vectors(tile["vector"].combine_chunks())
    nodes, row_counts, is_home = (
        tile[name].to_numpy() for name in ("node", "copies", "home")
    )
    build_indices = np.flatnonzero(tile["resident"].to_numpy())
    probe_indices = np.flatnonzero(tile["probe"].to_numpy())
    build_vectors = unit_vectors[build_indices].T

    union_find = UnionFind(len(nodes))
    match_counts = np.zeros(len(nodes), np.int64)
    for start in range(
        0, len(probe_indices) if len(build_indices) else 0, _ROW_BATCH_SIZE
    ):
        probe_batch = probe_indices[start : start + _ROW_BATCH_SIZE]
        left, right = np.divmod(
            np.flatnonzero(unit_vectors[probe_batch] @ build_vectors >= min_cosine),
            len(build_indices),
        )
        left = probe_batch[left]
        right = build_indices[right]
        # Pairs with the same home cell appear twice, once with each vector on the probe side. Count them only once.
        is_canonical_pair = ~is_home[left] | (nodes[left] < nodes[right])
        left = left[is_canonical_pair]
        right = right[is_canonical_pair]
        np.add.at(match_counts, left, row_counts[right])
        np.add.at(match_counts, right, row_counts[left])
        union_find.link(left, right)
    return pa.table(
        {"node": nodes, "links": match_counts, "root": nodes[union_find.roots]}
    ).filter(match_counts > 0)


def near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.95,
    cell_rows: int = CELL_ROWS,
    max_pivots: int = MAX_PIVOTS,
) -> DataFrame:
    """Find near-duplicates, returning ``(vec_id, n_links, component_id, kept)`` per ``(vec_id, embedding)`` row.

    Rows match if their double-precision cosine similarity is at least ``min_cosine``. ``n_links`` counts the other rows
    matched directly, ``component_id`` is the minimum id in the connected component, and ``kept`` is true if that is
    the row's own id.

    Vectors that are null, empty or zero, or contain a null or non-finite value, never match. Neither do vectors of
    different dimensions. Identical vectors match, including duplicate rows; they are deduplicated for comparison, but
    every row is counted. ``component_id`` is null only if all ids in the component are null. Other columns are
    ignored, and empty input returns an empty DataFrame.

    One pivot is sampled per ``cell_rows`` vectors, up to ``max_pivots``, and only the pivots are broadcast. Neither
    parameter affects the result.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must be between -1 and 1")
    embedding = col("embedding")
    is_valid = forall(embedding, lambda x: F.abs(x) < math.inf) & exists(
        embedding, lambda x: x != 0
    )
    digest = when(
        is_valid,
        array(xxhash64(embedding), xxhash64(size(embedding), reverse(embedding))),
    )
    hashed_vectors = vectors.select(
        "vec_id", digest.alias("digest"), embedding.alias("vector")
    )
    points = materialize(
        hashed_vectors.dropna(subset="digest")
        .groupBy("digest")
        .agg(
            first("vector").alias("vector"),
            count("*").alias("copies"),
            F.min("vec_id").alias("first_id"),
        )
        .withColumn("node", monotonically_increasing_id())
    )

    pivots = _choose_pivots(points, min(max_pivots, points.count() // cell_rows + 1))
    tiles = group_by_tile(
        _replicate_to_cells(points, pivots, min_cosine), 2 * cell_rows
    )
    matches = materialize(
        tiles.applyInArrow(
            lambda tile: _join_tile(tile, min_cosine),
            "node long, links long, root long",
        )
    )

    points_with_roots = materialize(
        points.join(
            matches.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(
            find_connected_components(matches.selectExpr("node AS a", "root AS b")),
            "node",
            "left",
        )
        .selectExpr(
            "digest",
            "first_id",
            "coalesce(links, 0) + copies - 1 AS n_links",
            "coalesce(root, node) AS root",
        )
    )
    component_lookup = with_group_aggregate(
        points_with_roots, "root", "component_id", F.min, col("first_id"), ["digest"]
    )
    component_id = coalesce("component_id", "vec_id")
    return salted_lookup_join(
        materialize(hashed_vectors.drop("vector")),
        component_lookup,
        ["digest"],
        ["vec_id"],
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )
