"""Naive pure-Python reference implementations for verifying Spark results."""

import re
import unicodedata


def words(text):
    """Return the distinct ``[a-z]+`` tokens in the text after stripping accents and lowercasing."""
    decomposed = unicodedata.normalize("NFD", text or "")
    unaccented = "".join(
        char for char in decomposed if not unicodedata.category(char).startswith("M")
    )
    return frozenset(re.findall("[a-z]+", unaccented.lower()))


def jaccard(left, right):
    """Return the Jaccard similarity of two sets."""
    return len(set(left) & set(right)) / len(set(left) | set(right))


def connected_components(edges):
    """Map each node to the set of nodes in its connected component."""
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return components
