"""Record linkage between events and inventory devices, including events with a mistyped or missing serial.

Match rules run on the distinct serials and inventory codes, and the results are joined back to the events in one
salted join. A very frequent placeholder is therefore looked up only once, and the join never duplicates an event.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    regexp_replace,
    struct,
    when,
)

from bitacora.functions.keys import is_valid_nic
from bitacora.functions.text import has_digits, standardized
from bitacora.operators.columns import union_with_source
from bitacora.operators.matching import join_one_edit_apart
from bitacora.operators.ordering import category_rank, keep_first
from bitacora.operators.salting import salted_lookup_join, hint_sort_merge
from bitacora.plans.terms import DEVICE_KEY
from bitacora.storage import materialize

# Match rules in priority order, each mapped to the event column it matches on.
MATCH_RULES = {"serial": "serie", "nic": "nic", "typo": "serie"}
MATCH_KEY = ["site", "basis", "clue"]
# Serials with fewer digits are treated as placeholders.
SERIAL_DIGITS = 3


def _match_by_nic(plan: DataFrame, known_serials: DataFrame) -> DataFrame:
    valid_nics = plan.select(*DEVICE_KEY, standardized("nic").alias("clue")).filter(
        is_valid_nic("clue")
    )
    return valid_nics.withColumnRenamed("serie", "candidate").join(
        hint_sort_merge(known_serials), ["site", "candidate"], "left_semi"
    )


def _match_by_typo(serials: DataFrame, known_serials: DataFrame) -> DataFrame:
    """Match unknown serials to known serials at edit distance 1.

    Pairs that differ only in the final digit are excluded, because devices bought together have consecutive serials.
    """

    def mask_last_digit(col_name: str) -> Column:
        return regexp_replace(col_name, r"[0-9]\z", "0")

    unmatched = serials.join(
        hint_sort_merge(known_serials.withColumnRenamed("candidate", "clue")),
        ["site", "clue"],
        "left_anti",
    )
    fuzzy_matches = join_one_edit_apart(
        unmatched, known_serials, ["site"], "clue", "candidate"
    )
    return fuzzy_matches.filter(mask_last_digit("clue") != mask_last_digit("candidate"))


def find_candidates(
    signatures: DataFrame, inventory: DataFrame, plan: DataFrame
) -> DataFrame:
    """Return the candidate inventory serials per rule and lookup value, as ``(site, basis, clue, candidate)``."""
    known_serials = materialize(
        inventory.filter(has_digits("serie", SERIAL_DIGITS)).selectExpr(
            "site", "serie AS candidate"
        )
    )
    matches_by_rule = {
        "serial": known_serials.withColumn("clue", col("candidate")),
        "nic": _match_by_nic(plan, known_serials),
        "typo": _match_by_typo(
            signatures.selectExpr("site", "serie AS clue").distinct(), known_serials
        ),
    }
    return (
        union_with_source(matches_by_rule)
        .withColumnRenamed("source", "basis")
        .select(*MATCH_KEY, "candidate")
    )


class LinkResult(NamedTuple):
    """Events with ``basis``, ``clue``, ``candidates`` and ``device_serie``, plus the :func:`find_candidates` output."""

    events: DataFrame
    candidates: DataFrame


def link_events(events: DataFrame, inventory: DataFrame, plan: DataFrame) -> LinkResult:
    """Add the first matching rule's candidate count to each stored event, and the device if the match is unique.

    ``basis`` names the rule: an exact ``serial``, the device's ``nic`` in a plan, or a single-character ``typo``.
    It is ``none`` if no rule matches. Nulls never match, and events only link to devices at the same site.
    """
    signature = struct(*DEVICE_KEY, "nic").alias("signature")
    signatures = materialize(events.select(*DEVICE_KEY, "nic").distinct())
    candidates = materialize(find_candidates(signatures, inventory, plan))
    match_counts = candidates.groupBy(*MATCH_KEY).agg(
        count("*").alias("candidates"),
        when(count("*") == 1, F.min("candidate")).alias("device_serie"),
    )
    lookup_keys = (
        struct(lit(rule).alias("basis"), col(name).alias("clue"))
        for rule, name in MATCH_RULES.items()
    )
    matches = (
        signatures.select(signature, "site", inline(array(*lookup_keys)))
        .join(hint_sort_merge(match_counts), MATCH_KEY)
        .drop("site")
    )
    best_matches = keep_first(
        matches, ["signature"], [category_rank("basis", list(MATCH_RULES))]
    )
    linked = salted_lookup_join(
        hint_sort_merge(events.select("*", signature)),
        best_matches,
        ["signature"],
        ["fecha", "id_unico"],
    )
    return LinkResult(
        linked.drop("signature").fillna({"basis": "none", "candidates": 0}), candidates
    )
