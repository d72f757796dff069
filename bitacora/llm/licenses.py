"""License notice detection with a positional inverted index, using only DataFrame functions.

Notice words are weighted by their inverse document frequency (IDF) in the corpus. The index stores the rarest words of
each notice's first mandatory phrase (the anchor), with their offsets in it. Each occurrence of those words in a
document gives one candidate start position per posting. Mandatory phrases are verified only where all postings of a
notice give the same start. The indexed words are themselves mandatory, so this causes no false negatives.

The index is a literal whose size depends only on the notices, so the scan itself needs no shuffle.
"""

import math
import re
import string
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_intersect,
    array_join,
    concat,
    explode,
    flatten,
    forall,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from bitacora.functions.base import nested_literal, let
from bitacora.llm.frames import ascii_lower, with_struct_fields
from bitacora.llm.license_notices import NOTICES, NoticeTemplate

# Applied after lowercasing. Matches a run of ASCII letters, digits and non-ASCII characters.
TOKEN_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
INDEXED_WORDS = 2
SLACK_WORDS = 12

_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_POSTINGS_SCHEMA = "map<string, array<struct<notice: int, rank: int, offset: int>>>"
_TEMPLATES_SCHEMA = (
    "array<struct<label: string, lead: array<string>, others: array<string>, before: int, length: int,"
    " weights: array<struct<word: string, share: double>>>>"
)


def _tokenize(text: str) -> list[str]:
    return re.findall(TOKEN_PATTERN, text.translate(_LOWERCASE_TABLE))


def _tokenize_text_column() -> Column:
    return regexp_extract_all(ascii_lower("text"), lit(TOKEN_PATTERN), 0)


def compute_idf(
    docs: DataFrame, notices: Sequence[NoticeTemplate] = NOTICES
) -> dict[str, float]:
    """Compute the inverse document frequency of each notice word across all documents."""
    vocabulary = sorted(
        {word for notice in notices for word in _tokenize(notice.wording)}
    )
    # Append an empty-string sentinel to every document to get the document count in the same pass.
    doc_terms = array_append(
        array_intersect(_tokenize_text_column(), nested_literal(vocabulary)), ""
    )
    doc_freqs = dict(
        docs.select(explode(doc_terms).alias("word")).groupBy("word").count().collect()
    )
    return {
        word: math.log((doc_freqs.get("", 0) + 2) / (doc_freqs.get(word, 0) + 1))
        for word in vocabulary
    }


def _build_index(
    notices: Sequence[NoticeTemplate], idf: Mapping[str, float]
) -> tuple[dict, list[dict]]:
    """Build the posting list for each indexed word, and the per-notice templates used to verify and score matches."""
    postings, templates = defaultdict(list), []
    for notice_id, (label, wording) in enumerate(notices):
        phrases = [_tokenize(phrase) for phrase in re.findall(r"\[(.*?)]", wording)]
        if not phrases or not all(phrases):
            raise ValueError(
                f"a notice needs mandatory words in square brackets: {wording!r}"
            )
        (anchor, *other_phrases), words = phrases, _tokenize(wording)
        offsets_by_idf = sorted(
            range(len(anchor)), key=lambda offset: -idf[anchor[offset]]
        )
        for rank in range(INDEXED_WORDS):
            offset = offsets_by_idf[rank % len(anchor)]
            postings[anchor[offset]].append(
                {"notice": notice_id, "rank": rank, "offset": offset}
            )
        weights = {word: idf[word] for word in words}
        templates.append(
            {
                "label": label,
                "lead": anchor,
                "others": [f" {' '.join(phrase)} " for phrase in other_phrases],
                "before": len(_tokenize(wording.partition("[")[0])),
                "length": len(words),
                "weights": [
                    {"word": word, "share": weight / sum(weights.values())}
                    for word, weight in weights.items()
                ],
            }
        )
    return postings, templates


def _find_alignments(words: Column, postings: dict) -> Column:
    """Return the sorted start positions at which all postings of a notice align.

    Each is packed with its notice as ``start << 32 | notice``, since ``array_intersect`` is linear only for atomic types.
    """
    index = nested_literal(postings, _POSTINGS_SCHEMA)

    def get_candidates(position: Column) -> Column:
        return transform(
            index[words[position]],
            lambda entry: entry.withField("start", position - entry["offset"]),
        )

    def pack_candidates(candidates: Column, rank: int) -> Column:
        rank_candidates = F.filter(
            candidates, lambda entry: (entry["rank"] == rank) & (entry["start"] >= 0)
        )
        return transform(
            rank_candidates,
            lambda entry: shiftleft(entry["start"].cast("long"), 32) + entry["notice"],
        )

    def intersect_candidates(candidates: Column) -> Column:
        return sort_array(
            reduce(
                array_intersect,
                (pack_candidates(candidates, rank) for rank in range(INDEXED_WORDS)),
            )
        )

    def find_positions(indexed_words: Column) -> Column:
        search_range = when(
            size(indexed_words) > 0, sequence(lit(0), size(words) - 1)
        ).otherwise(array())
        return F.filter(
            search_range,
            lambda position: array_contains(indexed_words, words[position]),
        )

    hit_positions = let(
        array_intersect(words, nested_literal(list(postings))), find_positions
    )
    return let(flatten(transform(hit_positions, get_candidates)), intersect_candidates)


def _verify_alignment(words: Column, alignment: Column, templates: Column) -> Column:
    """Return the match for an alignment, or null if a mandatory phrase is missing."""
    start = shiftright(alignment, 32).cast("int")
    template = templates[(alignment % 2**32).cast("int")]
    notice_start = start - template["before"]
    context_start = greatest(notice_start - SLACK_WORDS, lit(0))

    def verify_and_score(context: Column) -> Column:
        padded_text = concat(lit(" "), array_join(context, " "), lit(" "))
        missing_weights = F.filter(
            template["weights"], lambda weight: ~array_contains(context, weight["word"])
        )
        match = struct(
            template["label"].alias("label"),
            array_join(template["lead"], " ").alias("phrase"),
            start.cast("long").alias("word"),
            aggregate(
                missing_weights, lit(1.0), lambda acc, weight: acc - weight["share"]
            ).alias("score"),
        )
        return when(
            forall(template["others"], lambda phrase: padded_text.contains(phrase)),
            match,
        )

    context = F.slice(
        words,
        context_start + 1,
        notice_start + template["length"] + SLACK_WORDS - context_start,
    )
    return when(
        F.slice(words, start + 1, size(template["lead"])) == template["lead"],
        let(context, verify_and_score),
    )


def with_licenses(
    docs: DataFrame,
    notices: Sequence[NoticeTemplate] = NOTICES,
    idf: Mapping[str, float] | None = None,
) -> DataFrame:
    """Add ``n_words`` and ``matches``, with one ``(label, phrase, word, score)`` per notice in the full text, in order.

    A notice matches when its first mandatory ``phrase`` appears contiguously at the 0-based position ``word``, and its
    other phrases appear within the notice's span, padded by twelve words on each side. ASCII case and punctuation are
    ignored. ``score`` is the IDF-weighted fraction of the notice's words found in that range. If ``idf`` (from
    :func:`compute_idf`) is not provided, it is computed in an extra pass over the documents.

    Null and empty texts have no words and no matches. Overlapping matches are all reported. IDs are not used, so
    duplicate rows get the same result. Empty input gives empty output.
    """
    postings, templates = _build_index(
        notices, compute_idf(docs, notices) if idf is None else idf
    )
    templates_col = nested_literal(templates, _TEMPLATES_SCHEMA)

    def scan(words: Column) -> Column:
        matches = transform(
            _find_alignments(words, postings),
            lambda alignment: _verify_alignment(words, alignment, templates_col),
        )
        return struct(
            size(words).cast("long").alias("n_words"),
            array_compact(matches).alias("matches"),
        )

    return with_struct_fields(docs, let(_tokenize_text_column(), scan))
