"""Iterative graph algorithms for paths of any length, using only joins and aggregations.

Nodes may be of any orderable type; use a struct of site and serial to keep sites separate. Each iteration is
materialized to shared storage, which truncates lineage and limits recomputation after executor loss to part of one
iteration. Joins are salted to handle skew, since most nodes may share a single root.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from bitacora.operators.salting import salted_lookup_join
from bitacora.storage import materialize, materialize_and_check


def find_forest_roots(edges: DataFrame) -> DataFrame:
    """Return ``(node, root, depth)`` for every ``(node, parent)`` edge of a forest.

    The input must be acyclic, with at most one parent per node. Uses pointer jumping, so a chain of
    n edges takes about log2(n) iterations. The first iteration scans ``edges`` several times.
    """
    paths_df = edges.selectExpr(
        "node", "parent AS root", "1 AS depth", "false AS arrived"
    )
    has_unresolved = True
    while has_unresolved:
        ancestors_df = paths_df.selectExpr(
            "node AS root", "struct(root, depth, arrived) AS onward"
        )
        extended_df = salted_lookup_join(
            paths_df.filter("NOT arrived"), ancestors_df, ["root"], ["node"]
        ).selectExpr(
            "node",
            "coalesce(onward.root, root) AS root",
            "depth + coalesce(onward.depth, 0) AS depth",
            "coalesce(onward.arrived, true) AS arrived",
        )
        paths_df, has_unresolved = materialize_and_check(
            paths_df.filter("arrived").unionByName(extended_df), ~col("arrived")
        )
    return paths_df.drop("arrived")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge so that ``a > b``, and deduplicate."""
    return (
        edges.filter("a != b")
        .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
        .distinct()
    )


def _relabel(df: DataFrame, node_col: str, roots_df: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its root, leaving unmatched nodes unchanged."""
    joined_df = salted_lookup_join(
        df,
        roots_df.selectExpr(f"node AS {node_col}", "root AS _root"),
        [node_col],
        df.columns,
    )
    return joined_df.withColumn(node_col, coalesce("_root", node_col)).drop("_root")


def with_connected_components(
    nodes: DataFrame, node_col: str, edges: DataFrame
) -> DataFrame:
    """Add ``component``: the smallest node connected to the node in ``node_col`` by the ``(a, b)`` edges.

    Uses graph contraction: each node is merged into its smallest neighbour, and the remaining edges form
    the next, smaller graph. The graph shrinks geometrically, so the number of levels is logarithmic, and
    no task ever holds a whole component.
    """
    levels = []
    edges, has_edges = materialize_and_check(_canonicalize_edges(edges), lit(True))
    while has_edges:
        roots_df = find_forest_roots(
            edges.groupBy(col("a").alias("node")).agg(F.min("b").alias("parent"))
        )
        levels.append(roots_df.drop("depth"))
        contracted_df = _relabel(_relabel(edges, "a", roots_df), "b", roots_df)
        edges, has_edges = materialize_and_check(
            _canonicalize_edges(contracted_df), lit(True)
        )

    labelled_df = nodes.withColumn("component", col(node_col))
    if not levels:
        return labelled_df
    roots_df = levels.pop()
    for level_df in reversed(levels):
        roots_df = materialize(
            _relabel(level_df, "root", roots_df).unionByName(roots_df)
        )
    return _relabel(labelled_df, "component", roots_df)
