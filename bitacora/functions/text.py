"""Text cleaning and matching: missing-value markers, whitespace, case and tokenization."""

import re
import string
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    array_size,
    btrim,
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    translate,
    upper,
    when,
)

from bitacora.functions.base import ColumnOrName, as_column, nested_literal

# Missing-value markers, matched against the whole cell. Case and padding matter: "na" and "NA " are values.
NA_VALUES = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# The characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def is_na_text(cell: ColumnOrName) -> Column:
    """Check whether the whole cell is a missing-value marker. Null input returns null."""
    return array_contains(nested_literal(NA_VALUES), as_column(cell))


def null_na(cell: ColumnOrName) -> Column:
    """Replace missing-value markers with null."""
    cell = as_column(cell)
    return when(~is_na_text(cell), cell)


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def is_non_empty(text: ColumnOrName) -> Column:
    """Return a predicate that matches text that is neither null nor empty."""
    return as_column(text) != ""


def strip_whitespace(text: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace; ``F.trim`` removes only ASCII spaces."""
    return btrim(text, lit(WHITESPACE))


def normalized(text: ColumnOrName) -> Column:
    """Trim and uppercase the text, preserving accents and nulls."""
    return upper(strip_whitespace(text))


def standardized(text: ColumnOrName) -> Column:
    """Build a lookup key by normalizing the text and removing ASCII spaces. Null becomes the empty string."""
    return null_to_empty(replace(normalized(text), lit(" "), lit("")))


def label(name: str) -> Column:
    """Normalize a free-text column into a grouping key of the same name. Null becomes the empty string."""
    return null_to_empty(normalized(name)).alias(name)


def has_digits(text: ColumnOrName, min_digits: int) -> Column:
    """Check for at least ``min_digits`` ASCII digits, which rules out placeholders such as ``S/N``."""
    return as_column(text).rlike(rf"\A(?:\D*+\d){{{min_digits}}}")


@cache
def _build_accent_translation() -> tuple[str, str]:
    """Return the characters that decompose into an ASCII letter plus combining marks, and their base letters."""
    characters = (chr(code) for code in range(0x80, 0x10000))
    bases = ((char, unicodedata.normalize("NFD", char)[0]) for char in characters)
    translation = {char: base for char, base in bases if base in string.ascii_letters}
    return "".join(translation), "".join(translation.values())


def folded(text: ColumnOrName) -> Column:
    """Lowercase the text and strip accents, whether composed or decomposed."""
    text = as_column(text)
    is_ascii = octet_length(text) == length(text)
    unaccented = translate(
        regexp_replace(text, r"\p{M}", ""), *_build_accent_translation()
    )
    return lower(when(is_ascii, text).otherwise(unaccented))


def words(text: ColumnOrName) -> Column:
    """Return the sorted, distinct ``[a-z]+`` tokens of the :func:`folded` text, or an empty array for null."""
    tokens = regexp_extract_all(folded(null_to_empty(text)), lit("[a-z]+"), 0)
    return sort_array(array_distinct(tokens))


def _tokenize(text: str) -> list[str]:
    unaccented = (
        char
        for char in unicodedata.normalize("NFD", text)
        if unicodedata.category(char)[0] != "M"
    )
    return re.findall("[a-z]+", "".join(unaccented).lower())


def has_words(text: ColumnOrName, wanted: str) -> Column:
    """Check whether the text contains every word in ``wanted``, as tokenized by :func:`words`."""
    return array_size(array_except(nested_literal(_tokenize(wanted)), words(text))) == 0


def may_have_words(text: ColumnOrName, wanted: str) -> Column:
    """Return a cheap prefilter for :func:`has_words`, with no false negatives and few false positives.

    Each word is matched as a substring, with any non-ASCII character accepted in place of any letter.
    """
    predicate = lit(True)
    for word in _tokenize(wanted):
        char_classes = (rf"[{letter}{letter.upper()}\P{{ASCII}}]" for letter in word)
        predicate &= as_column(text).rlike(r"\p{M}*+".join(char_classes))
    return predicate
