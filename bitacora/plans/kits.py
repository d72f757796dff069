"""Detect kits: groups of devices that are delivered or loaned together.

Two serials are partners if they co-occur in a delivery or loan on at least two different days. Generating
all pairs in a list is quadratic in its length, so long lists are processed by cohort: serials that appear
in exactly the same long lists are grouped, and pairs are generated between those groups. Serials seen on
only one day are excluded. When long lists overlap unevenly, cohorts are small and there are still many
pairs, so these are aggregated without being materialized. Only short lists are expanded into pairs of
individual serials. Both paths give exact results.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    lit,
    md5,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from bitacora.functions.text import has_digits
from bitacora.operators.columns import union_by_name
from bitacora.operators.graphs import with_connected_components
from bitacora.operators.salting import spread, with_group_totals
from bitacora.plans.days import with_day
from bitacora.plans.links import MIN_DIGITS, site_node
from bitacora.plans.terms import DEVICE_KEY
from bitacora.storage import materialize

MAX_SHORT_LIST_SIZE = 16
# Number of cohorts that each task pairs with the subsequent cohorts in a list.
COHORTS_PER_TASK = 64


def _aggregate_date_range(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day")
    )


def _distinct_serial_lists(events: DataFrame) -> DataFrame:
    """Return each distinct set of two or more serials listed in a source row, with its first and last day.

    Each set comes from a single cell, so its size is bounded by that of a row. Repeated lists are deduplicated.
    """
    lists = (
        with_day(events.filter(has_digits("serie", MIN_DIGITS)))
        .groupBy("site", "source", "row_id", "day")
        .agg(sort_array(collect_set("serie")).alias("members"))
        .filter("size(members) > 1")
    )
    return _aggregate_date_range(
        lists.selectExpr("*", "day AS first_day", "day AS last_day"), "site", "members"
    )


def _explode_long_lists(lists: DataFrame) -> DataFrame:
    """Explode long lists into one row per list and serial, keeping serials listed on more than one day."""
    exploded = lists.withColumn("serie", explode("members")).drop("members")
    recurring = _aggregate_date_range(exploded, *DEVICE_KEY).filter(
        "first_day < last_day"
    )
    return exploded.filter("list IS NOT NULL").join(recurring, DEVICE_KEY, "left_semi")


def _assign_cohorts(memberships: DataFrame) -> DataFrame:
    """Return each serial's number of long ``lists``, and the ``leader`` and ``size`` of its cohort.

    A cohort is identified by a 128-bit fingerprint of its lists, aggregated with XOR to avoid collecting them.
    A cohort is never larger than a single list.
    """
    hashes = (
        bit_xor(xxhash64(lit(half), "list")).alias(half) for half in ("low", "high")
    )
    window = Window.partitionBy("site", "low", "high")
    return (
        memberships.groupBy(*DEVICE_KEY)
        .agg(*hashes, count("*").alias("lists"))
        .select(
            *DEVICE_KEY,
            "lists",
            F.min("serie").over(window).alias("leader"),
            count("*").over(window).alias("size"),
        )
    )


def _find_cohort_cooccurrences(memberships: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` long list shared by each unordered pair of cohorts, including self-pairs."""
    cohorts_by_list = (
        memberships.join(cohorts.filter("serie = leader"), DEVICE_KEY)
        .groupBy("site", "list", "first_day", "last_day")
        .agg(sort_array(collect_list(struct("leader", "size"))).alias("roster"))
        .withColumn(
            "start", explode(sequence(lit(1), size("roster"), lit(COHORTS_PER_TASK)))
        )
    )
    return (
        spread(cohorts_by_list, "site", "list", "start")
        .selectExpr(
            "*",
            f"posexplode(slice(roster, start, {COHORTS_PER_TASK})) AS (offset, one)",
        )
        .selectExpr(
            "*", "explode(slice(roster, start + offset, size(roster))) AS other"
        )
        .groupBy("site", "one", "other")
        .agg(
            F.min(struct("first_day", "list")).alias("first"),
            F.max(struct("last_day", "list")).alias("last"),
        )
    )


def _find_long_list_partners(cohorts: DataFrame, cooccurrences: DataFrame) -> DataFrame:
    """Return the edges and partner counts derived from long lists alone.

    The two lists that qualify a pair as partners (its ``witness``) also qualify all serials that appear in both. It is
    therefore enough to count partners per cohort and witness, and link each cohort to that witness's minimum leader.
    """
    symmetric_pairs = "inline(array_distinct(array(struct(one AS own, other AS met), struct(other AS own, one AS met))))"
    witness_counts = materialize(
        cooccurrences.filter("first.first_day < last.last_day")
        .selectExpr(
            "site", "md5(concat(first.list, last.list)) AS witness", symmetric_pairs
        )
        .groupBy("site", "witness", "own.leader")
        .agg(F.sum("met.size").alias("partners"))
    )
    min_leader = F.min("leader").over(Window.partitionBy("site", "witness"))
    leader_edges = witness_counts.withColumn("other", min_leader).selectExpr(
        "site", "leader AS serie", "other", "0L AS partners"
    )
    # These cohorts always pair with themselves, so subtract one to exclude each member from its own count.
    totals = witness_counts.groupBy("site", "leader").agg(
        (F.sum("partners") - 1).alias("partners")
    )
    member_edges = cohorts.join(totals, ["site", "leader"]).selectExpr(
        *DEVICE_KEY, "leader AS other", "partners"
    )
    return member_edges.unionByName(leader_edges.distinct())


def _find_short_list_partners(
    short_lists: DataFrame, memberships: DataFrame, cohorts: DataFrame
) -> DataFrame:
    """Return the partner pairs that rely on a short list for one or both of their two days.

    Pairs whose long lists alone span two days are excluded, as :func:`_find_long_list_partners` already counts them.
    Shared long lists are looked up through whichever serial appears in fewer of them.
    """
    pair_key = [*DEVICE_KEY, "other"]
    exploded = short_lists.withColumn("serie", explode("members")).withColumn(
        "other", explode("members")
    )
    pairs = _aggregate_date_range(exploded.filter("serie < other"), *pair_key)
    shared_lists = (
        pairs.join(cohorts.select(*DEVICE_KEY, "lists"), DEVICE_KEY)
        .join(
            cohorts.selectExpr("site", "serie AS other", "lists AS other_lists"),
            ["site", "other"],
        )
        .withColumn("rarer", expr("if(lists < other_lists, serie, other)"))
        .selectExpr(*pair_key, "rarer", "if(rarer = serie, other, serie) AS busier")
        .join(memberships.withColumnRenamed("serie", "rarer"), ["site", "rarer"])
        .join(
            memberships.selectExpr("site", "list", "serie AS busier"),
            ["site", "list", "busier"],
            "left_semi",
        )
    )
    long_list_ranges = _aggregate_date_range(
        shared_lists, *pair_key
    ).withColumnsRenamed({"first_day": "first_long", "last_day": "last_long"})
    return (
        pairs.join(long_list_ranges, pair_key, "left")
        .filter(
            "first_long <=> last_long AND least(first_day, first_long) < greatest(last_day, last_long)"
        )
        .selectExpr(
            "site",
            "stack(2, serie, other, other, serie) AS (serie, other)",
            "1L AS partners",
        )
    )


def find_kits(
    events: DataFrame, max_short_list_size: int = MAX_SHORT_LIST_SIZE
) -> DataFrame:
    """Return every device that has a partner, with its partner count and its kit (connected component)."""
    is_short = size("members") <= max_short_list_size
    long_list_id = when(~is_short, unhex(md5(to_json("members"))))
    lists = materialize(_distinct_serial_lists(events).withColumn("list", long_list_id))
    memberships = materialize(_explode_long_lists(lists))
    cohorts = materialize(_assign_cohorts(memberships))
    long_list_links = _find_long_list_partners(
        cohorts, _find_cohort_cooccurrences(memberships, cohorts)
    )
    links = materialize(
        union_by_name(
            [
                long_list_links,
                _find_short_list_partners(lists.filter(is_short), memberships, cohorts),
            ]
        )
    )

    partner_counts = links.groupBy(*DEVICE_KEY).agg(F.sum("partners").alias("partners"))
    devices = partner_counts.filter("partners > 0").withColumn(
        "node", site_node("serie")
    )
    edges = links.select(site_node("serie").alias("a"), site_node("other").alias("b"))
    kits = with_connected_components(devices, "node", edges).selectExpr(
        *DEVICE_KEY, "partners", "component.id AS kit_serie"
    )
    return with_group_totals(
        materialize(kits), ["site", "kit_serie"], {"kit_size": count("*")}, ["serie"]
    )
