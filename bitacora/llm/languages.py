"""Language identification for whole texts and for spans within mixed-language texts.

A word's candidate languages are those that use its script. Each candidate is scored with naive Bayes over hashed
character n-grams. Viterbi decoding then finds the highest-scoring language sequence, with a penalty for each switch
so that a foreign sentence starts a new span but a single outlier word does not.
"""

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, size, struct, substr, transform, when

from bitacora.functions.base import as_column
from bitacora.llm.batches import (
    SPACE,
    TokenizedTexts,
    lengths_to_offsets,
    iter_labelled_slices,
    map_texts,
    expand_ranges,
    segment_sums,
    text_bytes,
)
from bitacora.llm.frames import with_struct_fields
from bitacora.storage import materialize

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 16
# Maximum number of n-gram probabilities in a model across all languages, at eight bytes each.
MAX_MODEL_ENTRIES = 1 << 23
MIN_SCRIPT_SHARE = 0.01
SWITCH_PENALTY = 12.0

# Unicode blocks of each script, as inclusive code point ranges. All other letters are grouped into one extra script.
SCRIPT_RANGES = {
    "Latin": [
        (0x0041, 0x02FF),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [
        (0x0600, 0x06FF),
        (0x0750, 0x077F),
        (0x08A0, 0x08FF),
        (0xFB50, 0xFDFF),
        (0xFE70, 0xFEFF),
    ],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
# Character class IDs. The scripts in SCRIPT_RANGES are numbered after these.
_NO_LETTER, _MARK, _OTHER_SCRIPT = range(3)
_NUM_CHAR_CLASSES = _OTHER_SCRIPT + 1 + len(SCRIPT_RANGES)
_NUM_BUCKETS = 1 << BUCKET_BITS
# 2**32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Scoring batch size, measured as bytes of text times number of languages.
_SCORE_BATCH_SIZE = 8 << 20
# A task flushes its partial counts once it has buffered this many languages.
_COUNT_BATCH_SIZE = 64
# Smoothing mass. Unseen n-grams get the same probability in every language, to avoid favouring low-resource ones.
_UNSEEN_SHARE = 0.01

_SPAN_TYPE = pa.struct({"start": pa.int64(), "stop": pa.int64(), "lang": pa.string()})
_RESULT_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "spans": pa.list_(_SPAN_TYPE)}
)
_RESULT_DDL = "lang_pred string, score double, spans array<struct<start: long, stop: long, lang: string>>"


@cache
def _build_character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class."""
    classes = np.full(sys.maxunicode + 1, _OTHER_SCRIPT, np.uint8)
    for script, blocks in enumerate(SCRIPT_RANGES.values(), _OTHER_SCRIPT + 1):
        for first, last in blocks:
            classes[first : last + 1] = script
    categories = np.array(
        [unicodedata.category(chr(code_point))[0] for code_point in range(len(classes))]
    )
    return np.where(
        categories == "L", classes, np.where(categories == "M", _MARK, _NO_LETTER)
    ).astype(np.uint8)


class _NormalizedChars:
    """Lowercased characters of a word list. Only runs of letters and marks are kept, each terminated by a space."""

    def __init__(self, words: list[bytes], character_classes: np.ndarray):
        code_points = np.frombuffer(
            b"".join(words).decode(errors="replace").lower().encode("utf-32-le"), "<u4"
        )
        classes = character_classes[code_points]
        is_word_char = classes != _NO_LETTER
        kept_indices = np.flatnonzero(is_word_char | np.roll(is_word_char, 1))
        self.classes = classes[kept_indices]
        self.symbols = np.where(is_word_char, code_points, SPACE)[kept_indices]
        self.bounds = np.searchsorted(
            kept_indices,
            np.concatenate([[0], np.flatnonzero(code_points == SPACE) + 1]),
        )

    def gram_buckets(self) -> Iterator[np.ndarray]:
        """For each n, yield the hash bucket of the n-gram ending at each character. N-grams never span words."""
        hashes = np.zeros_like(self.symbols)
        is_word_start = np.roll(self.symbols == SPACE, 1)
        for length in range(MAX_NGRAM_LENGTH):
            hashes = (
                np.where(is_word_start, length, np.roll(hashes, 1)) * _HASH_MULTIPLIER
                + self.symbols
            ) * _HASH_MULTIPLIER
            yield hashes >> (32 - BUCKET_BITS)


@dataclass(frozen=True)
class LanguageProfiles:
    """Trained model: a mask of foreign scripts with one column per language, and sparse n-gram log probabilities.

    Entries ``starts[b]:starts[b + 1]`` list the languages in which bucket ``b`` was seen and its log probability in each.
    """

    languages: list[str]
    foreign_scripts: np.ndarray
    starts: np.ndarray
    shown_by: np.ndarray
    log_probabilities: np.ndarray

    def look_up(self, buckets: np.ndarray) -> np.ndarray:
        """Return a log probability matrix with one row per bucket and one column per language."""
        is_used = np.bincount(buckets, minlength=_NUM_BUCKETS) > 0
        entries, rows = expand_ranges(
            self.starts[:-1][is_used], np.diff(self.starts)[is_used]
        )
        table = np.full(
            (is_used.sum(), len(self.languages)),
            np.log(_UNSEEN_SHARE / _NUM_BUCKETS),
            np.float32,
        )
        table[rows, self.shown_by[entries]] = self.log_probabilities[entries]
        return table.take((np.cumsum(is_used) - 1).take(buckets), axis=0)


def _count_features(docs: DataFrame) -> DataFrame:
    """Count features per language as ``(lang, feature, n)``. Feature IDs are n-gram buckets, then character classes."""
    character_classes = _build_character_classes()

    def count_batch(texts: pa.Array) -> np.ndarray:
        vocabulary, word_ids = TokenizedTexts(texts).distinct()
        chars = _NormalizedChars(vocabulary, character_classes)
        weights = np.repeat(np.bincount(word_ids).astype(float), np.diff(chars.bounds))
        ngram_counts = sum(
            np.bincount(buckets, weights, _NUM_BUCKETS)
            for buckets in chars.gram_buckets()
        )
        return np.concatenate(
            [ngram_counts, np.bincount(chars.classes, weights, _NUM_CHAR_CLASSES)]
        ).astype(np.int64)

    def flush_counts(counts: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        while counts:
            lang, totals = counts.popitem()
            features = np.concatenate(
                [
                    np.flatnonzero(totals[:_NUM_BUCKETS]),
                    _NUM_BUCKETS + np.arange(_NUM_CHAR_CLASSES),
                ]
            )
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(features)),
                    "feature": features,
                    "n": totals[features],
                }
            )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = defaultdict(int)
        for lang, texts in (
            labelled_slice
            for batch in batches
            for labelled_slice in iter_labelled_slices(batch)
        ):
            counts[lang] += count_batch(texts)
            if len(counts) >= _COUNT_BATCH_SIZE:
                yield from flush_counts(counts)
        yield from flush_counts(counts)

    labelled_docs = docs.select(
        text_bytes("text").alias("text"), col("lang").cast("string").alias("label")
    )
    partial_counts = labelled_docs.dropna(subset="label").mapInArrow(
        count_partition, "lang string, feature long, n long"
    )
    return materialize(
        partial_counts.groupBy("lang", "feature").agg(F.sum("n").alias("n"))
    )


def learn_language_profiles(
    docs: DataFrame, model_entries: int = MAX_MODEL_ENTRIES
) -> LanguageProfiles:
    """Train a profile per ``lang`` from the n-gram and script counts of ``text``, ignoring rows with a null ``lang``.

    The number of labels is unlimited. If the model would exceed ``model_entries`` n-grams (which by default requires
    over 128 languages), each language's rare n-grams are pruned to fit an equal share of that limit.
    """
    counts = _count_features(docs)
    script_counts = (
        counts.filter(col("feature") >= _NUM_BUCKETS)
        .toArrow()
        .sort_by("lang")
        .sort_by("feature")
    )
    char_counts = (
        script_counts["n"]
        .to_numpy()
        .reshape(_NUM_CHAR_CLASSES, len(script_counts) // _NUM_CHAR_CLASSES)
    )
    languages = script_counts["lang"][: char_counts.shape[1]].combine_chunks()
    is_foreign = char_counts <= MIN_SCRIPT_SHARE * char_counts[_OTHER_SCRIPT:].sum(
        axis=0
    )
    is_foreign[:_OTHER_SCRIPT] = False

    frequency = col("n") / F.sum("n").over(Window.partitionBy("lang"))
    ngrams = counts.filter(col("feature") < _NUM_BUCKETS).select(
        "lang", col("feature").cast("int"), frequency.alias("share")
    )
    if len(languages) * _NUM_BUCKETS > model_entries and ngrams.count() > model_entries:
        ngrams = ngrams.filter(col("share") >= len(languages) / model_entries)
    entries = ngrams.toArrow().sort_by("feature")
    probabilities = (1 - _UNSEEN_SHARE) * entries[
        "share"
    ].to_numpy() + _UNSEEN_SHARE / _NUM_BUCKETS
    return LanguageProfiles(
        languages.to_pylist(),
        is_foreign.astype(np.int32, "C"),
        lengths_to_offsets(
            np.bincount(entries["feature"].to_numpy(), minlength=_NUM_BUCKETS)
        ),
        pc.index_in(entries["lang"], value_set=languages).to_numpy(),
        np.log(probabilities).astype(np.float32),
    )


def _score_words(
    words: list[bytes], profiles: LanguageProfiles, character_classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's language scores, letter count, and count of letters in its candidate languages' scripts.

    Non-candidate languages score negative infinity. A word with no known letters scores the same in every language.
    """
    chars = _NormalizedChars(words, character_classes)
    char_scores = sum(map(profiles.look_up, chars.gram_buckets()))
    scores = segment_sums(char_scores, chars.bounds) / MAX_NGRAM_LENGTH
    foreign_counts = segment_sums(
        profiles.foreign_scripts.take(chars.classes, axis=0), chars.bounds
    )
    unknown_counts = foreign_counts.min(axis=1)
    scores[foreign_counts > unknown_counts[:, None]] = -np.inf
    letter_counts = segment_sums((chars.classes > _MARK).astype(np.int64), chars.bounds)
    scores[letter_counts == unknown_counts] = 0
    return (
        scores - scores.max(axis=1, keepdims=True),
        letter_counts,
        letter_counts - unknown_counts,
    )


def find_best_spans(
    scores: np.ndarray,
    bounds: np.ndarray,
    penalty: float,
    word_ids: np.ndarray | None = None,
) -> Iterator[list[tuple[int, int, int]]]:
    """Yield each text's half-open word spans ``(start, stop, language)`` that maximize score minus switch penalties.

    Text ``t`` consists of words ``bounds[t]:bounds[t + 1]``. ``word_ids`` maps words to rows of ``scores`` and defaults
    to one row per word. Viterbi decoding is vectorized across texts, ordered longest first. Only the current step is
    stored in full; backtracking needs just the best language at each earlier step and the start of its span.
    """
    word_ids = np.arange(len(scores)) if word_ids is None else word_ids
    lengths = np.diff(bounds)
    starts = bounds[np.argsort(-lengths)]
    text_indices = np.arange(len(lengths))
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    path_scores = np.zeros((scores.shape[1], len(starts)), scores.dtype)
    last_switch = np.tile(starts, (scores.shape[1], 1))
    best_langs, span_starts = np.empty((2, len(word_ids)), np.int64)
    for step, num_active in enumerate(active_counts.tolist()):
        positions = starts[:num_active] + step
        path_scores = path_scores[:, :num_active]
        last_switch = np.where(
            path_scores < -penalty, positions, last_switch[:, :num_active]
        )
        path_scores = np.maximum(path_scores, -penalty)
        path_scores += scores.take(word_ids[positions], axis=0).T
        best_langs[positions] = best_lang = path_scores.argmax(axis=0)
        span_starts[positions] = last_switch[best_lang, text_indices[:num_active]]
        path_scores -= path_scores.max(axis=0)

    for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        spans = []
        while stop > start:
            spans.append((int(span_starts[stop - 1]), stop, int(best_langs[stop - 1])))
            stop = spans[-1][0]
        yield spans[::-1]


def _to_code_point_spans(
    words: TokenizedTexts,
    text_idx: int,
    spans: list[tuple[int, int, int]],
    languages: list[str],
) -> list[tuple]:
    """Convert word spans to code point spans that cover the whole text."""
    byte_offsets = [
        0,
        *(words.byte_offset(text_idx, start) for start, _, _ in spans[1:]),
        None,
    ]
    code_point_spans, position = [], 0
    for begin, end, (_, _, language) in zip(byte_offsets, byte_offsets[1:], spans):
        length = len(words.texts[text_idx][begin:end].decode(errors="replace"))
        code_point_spans.append((position, position + length, languages[language]))
        position += length
    return code_point_spans


def _slice_bytes(profiles: LanguageProfiles) -> int:
    return _SCORE_BATCH_SIZE // max(len(profiles.languages), 4) + 1


def _identify_languages(
    texts: pa.Array,
    profiles: LanguageProfiles,
    character_classes: np.ndarray,
    penalty: float,
) -> pa.Array:
    results = [(UNDETERMINED, 0.0, [])] * len(texts)
    if not profiles.languages:
        return pa.array(results, _RESULT_TYPE)
    words = TokenizedTexts(texts)
    vocabulary, word_ids = words.distinct()
    batch_size = _slice_bytes(profiles) // 8 + 1
    batches = (
        vocabulary[offset : offset + batch_size]
        for offset in range(0, len(vocabulary) + 1, batch_size)
    )
    scores, letter_counts, known_counts = map(
        np.concatenate,
        zip(*(_score_words(batch, profiles, character_classes) for batch in batches)),
    )
    letters_per_text = segment_sums(letter_counts.take(word_ids), words.bounds)
    known_counts = known_counts.take(word_ids)

    for text_idx, spans in enumerate(
        find_best_spans(scores, words.bounds, penalty, word_ids)
    ):
        if letters_per_text[text_idx]:
            letters_by_lang = dict.fromkeys(
                sorted(language for _, _, language in spans), 0
            )
            for start, stop, language in spans:
                letters_by_lang[language] += known_counts[start:stop].sum()
            main_lang = max(letters_by_lang, key=letters_by_lang.get)
            main_word_ids = np.concatenate(
                [
                    word_ids[start:stop]
                    for start, stop, language in spans
                    if language == main_lang
                ]
            )
            log_likelihoods = sum(
                scores.take(main_word_ids[i : i + batch_size], axis=0).sum(axis=0)
                for i in range(0, len(main_word_ids), batch_size)
            )
            likelihoods = np.exp(
                (log_likelihoods - log_likelihoods.max()).astype(float)
            )
            score = (
                letters_by_lang[main_lang]
                / letters_per_text[text_idx]
                * likelihoods[main_lang]
                / likelihoods.sum()
            )
            results[text_idx] = (
                profiles.languages[main_lang],
                score,
                _to_code_point_spans(words, text_idx, spans, profiles.languages),
            )
    return pa.array(results, _RESULT_TYPE)


def with_languages(
    docs: DataFrame, profiles: LanguageProfiles, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans``, computed from the full ``text`` alone and without a shuffle.

    ``spans`` covers the text with ``(start, stop, lang)`` in code points. ``lang_pred`` is the language whose spans
    contain the most letters, with ties broken by name. ``score`` is that fraction of the letters times the probability
    of the language given those spans; letters in scripts that no language uses lower the score.

    Null texts and texts without letters get ``und``, score 0 and no spans, as do all texts if the model has no
    languages. Duplicate rows get the same result, and empty input gives empty output. ``switch_penalty`` is in nats.
    A task needs four bytes per language for each distinct word in its longest text.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (vars(profiles), _build_character_classes())
    )

    def identify(texts: pa.Array) -> pa.Array:
        fields, character_classes = broadcast_model.value
        return _identify_languages(
            texts, LanguageProfiles(**fields), character_classes, switch_penalty
        )

    return with_struct_fields(
        docs, map_texts(identify, _RESULT_DDL, "text", _slice_bytes(profiles))
    )


def filter_by_language_score(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = 0.65
) -> DataFrame:
    """Keep rows whose language is identified with at least ``min_score``, and set ``lang`` to the prediction.

    The default rejects texts that are over a third in other languages, or too short to classify. Other columns are
    unchanged. If the model has no languages, only texts without letters are dropped and ``lang`` is left as is.
    """
    if not profiles.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    packed = docs.select("text", struct(*map(as_column, docs.columns)).alias("row"))
    identified = with_languages(packed, profiles).filter(
        (size("spans") > 0) & (col("score") >= min_score)
    )
    return identified.select(
        col("row").withField("lang", col("lang_pred")).alias("row")
    ).select("row.*")


def remove_foreign_spans(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Remove spans of ``text`` that are not in its main language, so mixed-language rows need not be dropped.

    Monolingual, undetermined and null texts are unchanged. All rows and all other columns are preserved.
    """
    packed = docs.select("text", struct(*map(as_column, docs.columns)).alias("row"))
    main_spans = F.filter("spans", lambda span: span["lang"] == col("lang_pred"))
    parts = transform(
        main_spans,
        lambda span: substr("text", span["start"] + 1, span["stop"] - span["start"]),
    )
    text = when(size("spans") > 1, array_join(parts, "")).otherwise(col("text"))
    return (
        with_languages(packed, profiles)
        .select(col("row").withField("text", text).alias("row"))
        .select("row.*")
    )
