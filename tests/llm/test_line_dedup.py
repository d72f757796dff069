"""Tests for winnowing-based line deduplication against a brute-force search of all line runs."""

import random

import pytest

from bitacora.llm import jobs, statements
from bitacora.llm.line_dedup import RunThreshold, drop_repeated_runs, with_removed_lines
from tests.llm.samples import (
    assert_extra_columns_preserved,
    documents,
    prose,
    run_duckdb_query,
    with_clashing_columns,
)
from tests.support.frames import assert_rows, assert_same_tables, records


def brute_force_dedup(texts, rule):
    """Enumerate every run of lines that meets the threshold and remove all but its first occurrence."""
    seen = set()
    for doc_id, text in enumerate(texts):
        lines, removed = text.split("\n"), set()
        nonblank_indices = [index for index, line in enumerate(lines) if line.strip()]
        for start in range(len(nonblank_indices)):
            for stop in range(start + 1, len(nonblank_indices) + 1):
                run = tuple(
                    lines[index].strip() for index in nonblank_indices[start:stop]
                )
                if (
                    len(run) >= rule.min_lines
                    or len(" ".join(run).split()) >= rule.min_words
                ):
                    if run in seen:
                        removed.update(
                            range(
                                nonblank_indices[start], nonblank_indices[stop - 1] + 1
                            )
                        )
                    seen.add(run)
        yield doc_id, "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        ), sorted(removed)


@pytest.mark.parametrize(
    "rule",
    [
        RunThreshold(3, 8),
        RunThreshold(5, 12),
        RunThreshold(4, 1000),
        RunThreshold(1, 50),
    ],
)
def test_removed_lines_match_brute_force(spark, rule):
    rng = random.Random(rule.min_lines)
    line_pool = [
        "",
        " ",
        *(prose(n, length) for n, length in enumerate([1, 1, 2, 3, 5, 9])),
    ]
    texts = [
        "\n".join(
            rng.choice([*line_pool, f"own{n}.{line}", f" {line_pool[2]}\r"])
            for line in range(rng.randint(1, 25))
        )
        for n in range(80)
    ]
    actual = records(
        with_removed_lines(documents(spark, enumerate(texts)), rule).orderBy("doc_id")
    )
    assert [
        (row["doc_id"], row["text"], row["removed_lines"]) for row in actual
    ] == list(brute_force_dedup(texts, rule))


def test_deduplicates_frequent_passage_and_keeps_short_repeated_lines(spark):
    passage = prose("passage", 50)
    rows = [
        (n, f"Menu\nabove {n}\n{passage if n % 3 == 0 else n}\nbelow {n}")
        for n in range(300)
    ]
    expected = [
        (n, text.replace(f"{passage}\n", "") if n else text) for n, text in rows
    ]
    assert_rows(
        drop_repeated_runs(documents(spark, rows)).select("doc_id", "text"), expected
    )


def test_handles_edge_case_rows_and_preserves_extra_columns(spark):
    run = "a\nb\nc"
    rows = [
        (1, None),
        (2, ""),
        (3, "\n\n\n\n"),
        (4, "\n\n\n\n"),
        (5, run),
        (5, run),
        (None, f"{run}\nd"),
        (6, run),
    ]
    input_df = with_clashing_columns(documents(spark, rows))
    deduped_df = drop_repeated_runs(input_df)
    assert_rows(deduped_df.select("doc_id", "text"), [*rows[:6], (None, "d"), (6, "")])
    assert deduped_df.columns == input_df.columns
    assert_extra_columns_preserved(records(deduped_df)[0])
    assert_rows(with_removed_lines(documents(spark, [])), [])


def test_deduplicates_long_text_without_truncation(spark):
    passage = "\n".join(map(str, range(60_000)))
    assert_rows(
        drop_repeated_runs(
            documents(spark, [(1, f"{passage}\n{passage}\nend")])
        ).select("text"),
        [(f"{passage}\nend",)],
    )


def test_job_matches_reference_sql(spark, medium_dir):
    def stringify_removed_lines(table):
        return table.set_column(
            2, "removed_lines", [list(map(str, table["removed_lines"].to_pylist()))]
        )

    actual = jobs.repeated_lines(spark, medium_dir).toArrow()
    assert_same_tables(
        stringify_removed_lines(actual),
        stringify_removed_lines(
            run_duckdb_query(medium_dir, "documents", statements.REPEATED_LINES_SQL)
        ),
    )
    assert any(actual["n_removed"].to_pylist())
