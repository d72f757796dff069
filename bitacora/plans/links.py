"""Transitive record linkage: device identity resolution and work order chains."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, regexp_extract, struct, upper

from bitacora.functions.keys import is_valid_nic
from bitacora.functions.text import has_digits, normalized, standardized
from bitacora.operators.columns import union_by_name
from bitacora.operators.graphs import find_forest_roots, with_connected_components
from bitacora.operators.salting import with_group_totals
from bitacora.storage import materialize

# Identifiers with fewer digits are placeholders, which would link unrelated devices.
MIN_DIGITS = 3
# Matches a reference to an earlier order in a complaint.
CITATION_PATTERN = r"OT (\d+)"


def site_node(col_name: str) -> Column:
    """Build a graph node from an identifier column, scoped by site so that edges never cross sites."""
    return struct("site", col(col_name).alias("id"))


def resolve_identities(raw_tables: Iterable[DataFrame]) -> DataFrame:
    """Return every serial and NIC that co-occur in a raw row, each with its connected component.

    Each NIC is first mapped to its minimum serial. The only remaining edges are between serials that
    share a NIC, which is a small fraction of all links.
    """
    raw_pairs = union_by_name(
        raw.select("site", "serie", "nic") for raw in raw_tables
    ).distinct()
    links = materialize(
        raw_pairs.filter(
            has_digits("serie", MIN_DIGITS) & has_digits("nic", MIN_DIGITS)
        )
        .select(
            "site", normalized("serie").alias("serie"), standardized("nic").alias("nic")
        )
        .filter(is_valid_nic("nic"))
        .distinct()
    )
    nics = materialize(links.groupBy("site", "nic").agg(F.min("serie").alias("anchor")))
    edges = links.join(nics, ["site", "nic"]).select(
        site_node("serie").alias("a"), site_node("anchor").alias("b")
    )
    identifiers = union_by_name(
        [
            links.selectExpr(
                "site", "'serie' AS kind", "serie AS identifier", "serie AS anchor"
            ).distinct(),
            nics.selectExpr("site", "'nic' AS kind", "nic AS identifier", "anchor"),
        ]
    )
    components = with_connected_components(
        identifiers.withColumn("node", site_node("anchor")), "node", edges
    )
    members = materialize(
        components.selectExpr(
            "site", "kind", "identifier", "component.id AS group_serie"
        )
    )
    size_aggs = {
        "group_serials": count_if(col("kind") == "serie"),
        "group_nics": count_if(col("kind") == "nic"),
    }
    return with_group_totals(
        members, ["site", "group_serie"], size_aggs, ["identifier"]
    )


def chain_orders(orders: DataFrame) -> DataFrame:
    """Return every order with its parent (the earlier order it cites) and the root order of its chain.

    A link requires the cited order to have been opened on an earlier day, which rules out cycles.
    """
    cited = regexp_extract(upper("problema"), CITATION_PATTERN, 1)
    citations = materialize(orders.select("site", "ot", "opened", cited.alias("cited")))
    candidate_parents = citations.selectExpr(
        "site", "ot AS cited", "opened AS cited_opened"
    )
    links = materialize(
        citations.filter("cited != ''")
        .join(candidate_parents, ["site", "cited"])
        .filter("cited_opened < opened")
        .select(site_node("ot").alias("node"), site_node("cited").alias("parent"))
    )
    descendants = links.join(find_forest_roots(links), "node").selectExpr(
        "node.site",
        "node.id AS ot",
        "parent.id AS parent_ot",
        "root.id AS root_ot",
        "depth",
    )
    chains = citations.join(descendants, ["site", "ot"], "left").selectExpr(
        "site",
        "ot",
        "parent_ot",
        "coalesce(root_ot, ot) AS root_ot",
        "coalesce(depth, 0) AS chain_depth",
    )
    return with_group_totals(
        materialize(chains), ["site", "root_ot"], {"chain_size": count("*")}, ["ot"]
    )
