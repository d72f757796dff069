"""Tests for schema operations and derived columns."""

from datetime import datetime

import pytest

from bitacora.operators import cleaning, columns
from tests.support.frames import assert_rows, make_df


@pytest.fixture
def typed(spark):
    """Return a single-row DataFrame with the messy column names typical of manual entry."""
    return make_df(spark, "a string, b string, c string", [(" x ", None, "z")]).toDF(
        "N° AP ", "a.b`", "Serie"
    )


def test_select_present_matches_exact_names_in_requested_order(typed):
    assert columns.select_present(
        typed, ["a.b`", "SERIE", "N° AP", "N° AP "]
    ).columns == ["a.b`", "N° AP "]


def test_rename_columns_supports_swaps_and_ignores_missing_columns(typed):
    renamed_df = columns.rename_columns(
        typed, {"Serie": "a.b`", "a.b`": "Serie", "SERIE": "other"}
    )
    assert renamed_df.columns == ["N° AP ", "Serie", "a.b`"]


def test_add_missing_columns_preserves_existing_nulls(typed):
    assert_rows(
        columns.add_missing_columns(typed, {"a.b`": "", "tipo": ""}),
        [(" x ", None, "z", "")],
    )


def test_cleaning_handles_special_characters_in_column_names(typed):
    assert_rows(
        cleaning.normalize_text(typed, ["N° AP ", "a.b`", "absent"]), [("X", None, "z")]
    )
    assert_rows(cleaning.normalize_text(typed, ["absent"]), [(" x ", None, "z")])
    assert_rows(cleaning.drop_null_keys(typed, ["a.b`"]), [])


def test_require_columns_reports_all_missing_columns(typed):
    with pytest.raises(columns.MissingColumnsError) as exc_info:
        columns.require_columns(typed, ["FECHA", "Serie", "N° AP"])
    assert exc_info.value.columns == ["FECHA", "N° AP"]


def test_deduplicating_normalized_headers_keeps_first_column(typed):
    df = typed.toDF("obs ", "OBS", " nic")
    deduplicated_df = columns.drop_duplicate_columns(columns.normalize_headers(df))
    assert deduplicated_df.columns == ["OBS", "NIC"]
    assert_rows(deduplicated_df, [(" x ", "z")])
    assert columns.normalize_headers(df, trim=False).columns == ["OBS ", "OBS", " NIC"]


def test_union_aligns_columns_by_name_and_keeps_duplicates(spark):
    first_df = make_df(spark, "a int, b int", [(1, 2)])
    second_df = make_df(spark, "b int", [(3,)])
    assert_rows(
        columns.union_by_name([first_df, second_df, first_df]),
        [(1, 2), (None, 3), (1, 2)],
    )


def test_concatenation_treats_nulls_as_empty_strings(spark):
    df = make_df(
        spark, "main string, note string", [("a ", "b"), (None, "b"), (None, None)]
    )
    assert_rows(
        cleaning.append_notes(df, "main", "note", "out").select("out"),
        [("a  b",), ("b",), ("",)],
    )
    labelled_df = cleaning.concat_labelled_columns(
        df, {"P": "main", "T": "note"}, "out"
    )
    assert_rows(
        labelled_df.select("out"),
        [("P: a  // T: b",), ("P:  // T: b",), ("P:  // T: ",)],
    )


def test_classify_flags_uses_first_flagged_column(spark):
    cases = [
        (" x", "X", "corrective"),
        ("XX", "x\n", "preventive"),
        (None, "si", "none"),
    ]
    flags_df = make_df(spark, "mc string, mp string", cases)
    assert_rows(
        cleaning.classify_flags(
            flags_df, {"mc": "corrective", "mp": "preventive"}, "none", "out"
        ),
        cases,
    )


def test_composite_key_allows_null_components_but_requires_date(spark):
    timestamp = datetime(2024, 3, 5, 23, 59)
    rows = [
        (timestamp, "S1", " ap-1 ", "kind"),
        (timestamp, None, None, None),
        (None, "S1", "d", "kind"),
    ]
    events_df = make_df(
        spark, "fecha timestamp_ntz, serie string, documento string, tipo string", rows
    )
    assert_rows(
        cleaning.with_event_key(events_df).select("id_unico"),
        [("2024-03-05_S1_AP-1_kind",), ("2024-03-05___",), (None,)],
    )
    assert_rows(
        cleaning.with_asset_key(events_df, "fecha").select("id_unico"),
        [("S1_2024-03-05",), ("_2024-03-05",), (None,)],
    )
