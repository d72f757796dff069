"""Tests for cell parsing: missing values, whitespace, word tokenization, keys, numbers and serial lists."""

import random
import sys
from decimal import Decimal
from functools import partial
from itertools import compress

import pytest

from bitacora.functions import keys, text
from bitacora.functions.numbers import whole_number
from bitacora.functions.serials import serial_tokens, surely_has_token
from bitacora.operators import cleaning
from tests.support import plain
from tests.support.frames import evaluate_on_texts, assert_rows, make_df


def random_texts(alphabet, count=3000, max_length=8):
    rng = random.Random(1)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))
        for _ in range(count)
    ]


def assert_maps(spark, function, expected):
    assert dict(zip(expected, evaluate_on_texts(spark, function, expected))) == expected


def test_only_exact_na_values_become_null(spark):
    assert set(evaluate_on_texts(spark, text.null_na, [*text.NA_VALUES, None])) == {
        None
    }
    near_matches = ["na", "NA ", " ", "NONE", "s/i", "-", "0"]
    assert evaluate_on_texts(spark, text.null_na, near_matches) == near_matches


def test_normalized_strips_unicode_whitespace_and_uppercases(spark):
    expected = {
        "\t ab c\r\n\xa0": "AB C",
        "straße": "STRASSE",
        "é": "É",
        "\u3000": "",
        "\u200bx": "\u200bX",
    }
    assert_maps(spark, text.normalized, expected | {None: None})


def test_standardized_removes_only_ascii_spaces_and_is_idempotent(spark):
    assert_maps(
        spark,
        text.standardized,
        {" neo 027-12 ": "NEO027-12", "a\xa0b": "A\xa0B", None: ""},
    )
    first_pass = evaluate_on_texts(
        spark, text.standardized, random_texts(" \t\xa0aß-1é")
    )
    assert evaluate_on_texts(spark, text.standardized, first_pass) == first_pass


def test_is_valid_nic_rejects_placeholders_and_loan_numbers(spark):
    invalid = [None, "0", ",", " ", "none", "APA-1", "CPAP-01", "asset 7", "CODIGO"]
    expected = {"NEO-027-12": True, "00": True} | dict.fromkeys(invalid, False)
    assert_maps(
        spark, lambda cell: keys.is_valid_nic(text.standardized(cell)), expected
    )


def test_is_valid_nic_accepts_custom_sentinels_and_blocklist(spark):
    assert_maps(
        spark,
        partial(keys.is_valid_nic, sentinels=["?"], blocked=[]),
        {"CPAP-01": True, "?": False},
    )


def test_words_match_unicode_decomposition_reference(spark):
    non_ascii = [
        f"a{chr(code)}b" for code in [*range(0x80, 0x500), *range(0x1E00, 0x2200)]
    ]
    texts = [None, "", "Batería: NO carga, no", *non_ascii]
    assert evaluate_on_texts(spark, text.words, texts) == [
        sorted(plain.words(cell)) for cell in texts
    ]


@pytest.mark.parametrize("wanted", ["ak", "Ák  a", ""])
def test_word_search_matches_reference_and_prefilter_has_no_false_negatives(
    spark, wanted
):
    texts = [None, *random_texts("aAákK\u212a\u0301 -ß")]
    expected = [plain.words(wanted) <= plain.words(cell) for cell in texts]
    assert (
        evaluate_on_texts(spark, partial(text.has_words, wanted=wanted), texts)
        == expected
    )
    assert all(
        compress(
            evaluate_on_texts(
                spark, partial(text.may_have_words, wanted=wanted), texts
            ),
            expected,
        )
    )


def test_whole_number_parses_integers_and_returns_null_otherwise(spark):
    numbers = {
        "2019": 2019,
        " +2019\xa0": 2019,
        "2019.0": 2019,
        "19": 19,
        "2.019e3": 2019,
        "-.0": 0,
        "0e999": 0,
    }
    edge_cases = {
        str(sys.maxsize): sys.maxsize,
        str(-sys.maxsize - 1): -sys.maxsize - 1,
        "0" * 50 + "7": 7,
    }
    invalid = [
        "2019.5",
        "2019,0",
        "s/i",
        "",
        ".",
        "1e",
        "٢",
        "1e999",
        str(sys.maxsize + 1),
        "1." + "0" * 50 + "1",
        None,
    ]
    assert_maps(spark, whole_number, numbers | edge_cases | dict.fromkeys(invalid))


def test_whole_number_matches_decimal_arithmetic(spark):
    mantissas = ["1", "10", "1.5", "120.", ".250", "-3.00"]
    texts = [
        f"{mantissa}e{exponent}" for mantissa in mantissas for exponent in range(-3, 22)
    ]
    values = [Decimal(cell) for cell in texts]
    expected = [
        int(value) if value == int(value) and abs(value) <= sys.maxsize else None
        for value in values
    ]
    assert evaluate_on_texts(spark, whole_number, texts) == expected


def test_serial_tokens_splits_on_highest_priority_delimiter(spark):
    expected = {
        "004471 / 99120": ["004471", "99120"],
        "11-22-33 / 44": ["11-22-33", "44"],
        "77 (21) / 88 (1)": ["77", "(21)", "88", "(1)"],
        "a:b/c": ["A", "B/C"],
        "A//B/C": ["A", "B/C"],
        "A///B": ["A", "/B"],
        "S/N: 123.": ["S/N", "123"],
        "A..": ["A."],
        "A, A A": ["A,", "A", "A"],
        "A\tB\n./C": ["A\tB", "C"],
        "/": [],
    }
    assert_maps(spark, serial_tokens, expected)


def test_explode_serials_matches_serial_tokens(spark):
    cells = random_texts("a1 ./:\t\xa0")
    tokens = evaluate_on_texts(spark, serial_tokens, cells)
    exploded = cleaning.explode_serials(
        make_df(spark, "n int, cell string", enumerate(cells)), "cell", "cell"
    )
    assert_rows(
        exploded,
        [(n, token) for n, cell_tokens in enumerate(tokens) for token in cell_tokens],
    )
    assert all(
        token and token == token.strip()
        for cell_tokens in tokens
        for token in cell_tokens
    )
    assert all(compress(tokens, evaluate_on_texts(spark, surely_has_token, cells)))
