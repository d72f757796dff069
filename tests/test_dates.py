"""Tests for strict and lenient parsing of manually entered dates."""

import random
from datetime import date, datetime
from itertools import compress

from bitacora.functions.dates import format_iso_date, is_surely_date, parse_date
from bitacora.jobs.quality import guess_dates
from bitacora.operators import cleaning
from tests.support.frames import evaluate_on_texts, assert_rows, make_df
from tests.support.landed import land
from tests.support.stated import SqlReference

MARCH_5 = datetime(2024, 3, 5)


def test_supported_formats_parse_day_first(spark):
    texts = [
        "2024-03-05",
        "2024-3-5",
        "5/3/2024",
        "05-03-2024",
        "2024/03/05",
        "20240305",
        "05032024",
        "05.03.2024",
        "05.03.24",
        "5-3-24",
        "5/3/24",
        "5 3 2024",
        "Recibido 5/3/2024",
        "Fecha: 5/3/2024",
        "\xa05/3/2024\n",
    ]
    assert set(evaluate_on_texts(spark, parse_date, texts)) == {MARCH_5}


def test_falls_back_to_month_first_when_day_first_is_invalid(spark):
    assert set(
        evaluate_on_texts(spark, parse_date, ["03/25/2024", "3-25-2024", "3/25/24"])
    ) == {datetime(2024, 3, 25)}


def test_two_digit_years_range_from_1969_to_2068(spark):
    parsed = evaluate_on_texts(
        spark, parse_date, ["1-1-00", "1-1-59", "1-1-60", "1-1-68", "1-1-69", "1-1-99"]
    )
    assert [timestamp.year for timestamp in parsed] == [
        2000,
        2059,
        2060,
        2068,
        1969,
        1999,
    ]


def test_preserves_timestamps_in_session_timezone_dst_gap(spark):
    expected = [
        datetime(2024, 9, 8),
        datetime(2024, 9, 8, 0, 30),
        datetime(2024, 9, 8, 0, 30, 15),
    ]
    texts = ["8/9/2024", "8/9/2024 0:30", "2024-09-08 00:30:15"]
    assert evaluate_on_texts(spark, parse_date, texts) == expected
    assert set(
        evaluate_on_texts(spark, lambda text: format_iso_date(parse_date(text)), texts)
    ) == {"2024-09-08"}


def test_malformed_and_out_of_range_dates_parse_to_null(spark):
    invalid_texts = [
        None,
        "",
        "pendiente",
        "0703-2024",
        "31/02/2024",
        "29/2/2023",
        "5/3/0224",
        "31/12/1677",
        "1/1/2262",
        "2024-03-05 24:00:00",
        "2024-03-05 10:00:60",
        "5/3-2024",
        "5/3/24 9:30",
        "2024",
        "٥/٣/٢٠٢٤",
    ]
    assert set(evaluate_on_texts(spark, parse_date, invalid_texts)) == {None}


def test_parse_date_matches_sql_reference(spark, data_dir):
    rng = random.Random(2)
    numbers = [
        "0",
        "1",
        "02",
        "3",
        "12",
        "13",
        "20",
        "29",
        "31",
        "68",
        "69",
        "1677",
        "1900",
        "2000",
        "2024",
        "2262",
    ]
    separators = ["-", "-", "/", "/", " ", ".", "", ":"]
    suffixes = [
        "",
        "",
        "",
        " 9:30",
        " 23:59:59",
        " 25:00",
        " 9:5",
        "  9:30",
        " hs",
        ":",
        "\xa0",
    ]
    texts = [
        rng.choice(["", "", "el ", "F: "])
        + rng.choice(separators).join(rng.choices(numbers, k=3))
        + rng.choice(suffixes)
        for _ in range(30_000)
    ]
    reference = SqlReference(
        land(data_dir, ot2025_raw=[{"fecha_cierre": text} for text in texts])
    ).table("parse_dates")
    expected = reference.sort_by("row_id")["fecha"].to_pylist()
    mismatches = [
        case
        for case in zip(texts, evaluate_on_texts(spark, parse_date, texts), expected)
        if case[1] != case[2]
    ]
    assert mismatches[:5] == []
    assert sum(timestamp is not None for timestamp in expected) > 1000
    assert all(compress(expected, evaluate_on_texts(spark, is_surely_date, texts)))


def test_date_and_timestamp_columns_pass_through(spark):
    df = make_df(
        spark,
        "day date, moment timestamp_ntz",
        [(date(1500, 1, 2), datetime(2024, 3, 5, 1, 2, 3, 4))],
    )
    parsed_df = cleaning.parse_dates(df, ["day", "moment", "absent"])
    assert_rows(parsed_df, [(datetime(1500, 1, 2), datetime(2024, 3, 5, 1, 2, 3, 4))])


def test_guess_dates_applies_only_when_strict_parsing_fails(spark, data_dir):
    expected = [
        ("5/3-2024", MARCH_5, "loose_separators"),
        ("5.3.2024", MARCH_5, "loose_separators"),
        ("2024-03-05T10:30:00", datetime(2024, 3, 5, 10, 30), "loose_separators"),
        ("5 de Marzo de 2024", MARCH_5, "named_month"),
        ("05-mar-24", MARCH_5, "named_month"),
        ("March 5, 2024", MARCH_5, "named_month_first"),
        ("0503-2024", MARCH_5, "lost_separator"),
        ("45356", MARCH_5, "day_number"),
        ("marzo 2024", datetime(2024, 3, 1), "month_only"),
        ("año 2024", datetime(2024, 1, 1), "year_only"),
        ("31/02/2024", None, None),
        ("pendiente", None, None),
    ]
    cells = [text for text, _, _ in expected] + ["5/3/2024", " ", "N/A", None]
    land(data_dir, ae_raw=[{"fecha": cell} for cell in cells])
    assert_rows(
        guess_dates(spark, data_dir).select("date_text", "fecha", "rule"), expected
    )
