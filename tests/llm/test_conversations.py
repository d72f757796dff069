"""Tests for conversation repair. All chat turns here are synthetic."""

import random
from itertools import product

import pytest

from bitacora.llm import conversations, turn_edits
from tests.llm.plain_repair import (
    REPORT_COLUMNS,
    find_min_cost_repair,
    reference_report,
)
from tests.llm.samples import EDGE_CASE_TEXTS, stored_rows, with_clashing_columns
from tests.support.frames import assert_rows, make_df, records
from tests.support.plans import written_plans

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = [
    "user",
    "user",
    "assistant",
    "assistant",
    "system",
    "tool",
    "agent",
    "User",
    "",
    None,
]
TEXTS = ["Hello.", "Why? \n", "Yes!", "cut sho", "No.\xa0", *EDGE_CASE_TEXTS]


def repaired(spark, rows, **options):
    turns_df = with_clashing_columns(make_df(spark, TURNS_SCHEMA, rows)).selectExpr(
        "*", "1 AS position", "2 AS piece", "3 AS cost"
    )
    return conversations.repair_conversations(turns_df.repartition(3), **options)


def random_rows(seed, lengths):
    rng = random.Random(seed)

    def generate_text():
        return rng.choice(TEXTS) if rng.random() < 0.4 else f"Point {rng.random()}."

    return [
        (
            conv_id,
            rng.choice([None, *range(-2, 2 * length)]),
            rng.choice(ROLES),
            generate_text(),
        )
        for conv_id, length in zip([None, *range(len(lengths))], lengths)
        for _ in range(length)
    ]


def test_short_conversations_get_min_cost_repair_with_ties_broken_by_audit():
    templates = {
        turn_edits.SOUND: "{}.",
        turn_edits.TRUNCATED: "{}",
        turn_edits.BLANK: "",
    }
    for length in range(4):
        for turn_codes in product(product("sua?", templates), repeat=length):
            turns = [
                (initial, templates[fault].format(index))
                for index, (initial, fault) in enumerate(turn_codes)
            ]
            cost, edits = turn_edits.EditCosts().cheapest_edits(
                "".join(map("".join, turn_codes)) + turn_edits.CLOSING
            )
            assert (
                cost,
                "".join(edit.letter for edit in edits),
            ) == find_min_cost_repair(turns)[:2]


def test_repaired_turns_include_lineage(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "assistant", "Hi."),
        (1, 3, "user", "Why?"),
        (1, 4, "user", "So."),
    ]
    expected = [
        (1, 0, 0, 0, "K", "system", "Be brief."),
        (1, 0, 1, None, "I", "user", ""),
        (1, 0, 2, 1, "K", "assistant", "Hi."),
        (1, 0, 3, 3, "K", "user", "Why?"),
        (1, 0, 4, 4, "R", "assistant", "So."),
    ]
    assert_rows(
        conversations.explode_repaired_turns(repaired(spark, [*rows, rows[2]])),
        expected,
    )


def test_custom_costs_change_selected_edits(spark):
    rows = [(1, 0, "user", "One."), (1, 1, "user", "Two.")]
    assert_rows(
        repaired(spark, rows, costs=turn_edits.EditCosts(rerole=9)).select(
            "cost", "audit"
        ),
        [(6, "KIKI")],
    )


@pytest.mark.parametrize("piece_turns", [conversations.MAX_CHUNK_TURNS, 3])
def test_edge_cases_match_brute_force_regardless_of_chunk_size(spark, piece_turns):
    extreme_turn_rows = [
        (-1, turn, "user", "Far.")
        for turn in (-(2**63), 2**63 - 1, 2**63 - 1, 2**63 - 1)
    ]
    rows = [*random_rows(1, [7, 40, *range(1, 12), *[5] * 40]), *extreme_turn_rows]
    report_df = conversations.build_repair_report(
        repaired(spark, rows, piece_turns=piece_turns)
    )
    assert report_df.columns == REPORT_COLUMNS
    assert_rows(report_df, reference_report(rows))


def test_large_conversations_and_texts_are_repaired_in_bounded_chunks(spark):
    rows = [*random_rows(2, [600]), *[(7, 1, "user", "Again.")] * 700]
    rows += [(8, turn, "user", f"{turn} word" * 200_000 + ".") for turn in range(3)]
    chunks_df = repaired(spark, rows)
    assert_rows(chunks_df.groupBy("conv_id").count(), [(None, 3), (7, 3), (8, 3)])
    assert_rows(conversations.build_repair_report(chunks_df), reference_report(rows))


def test_range_partitioning_avoids_nondeterministic_ids(spark):
    with written_plans() as plans:
        repaired(spark, [(7, 1, "user", "Again.")] * 5, piece_turns=3)
    [range_partition_plan] = [plan for plan in plans if "rangepartitioning" in plan]
    assert "monotonically_increasing_id" not in range_partition_plan


def test_sample_table_matches_brute_force(spark, small_dir):
    rows = [tuple(row.values()) for row in stored_rows(small_dir, "conversations")]
    assert_rows(
        conversations.build_repair_report(repaired(spark, rows)), reference_report(rows)
    )


def test_empty_input_returns_empty_report(spark):
    assert records(conversations.build_repair_report(repaired(spark, []))) == []
