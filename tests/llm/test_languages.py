"""Tests for language identification: held-out accuracy, mixed-language spans, and Viterbi versus brute force."""

import math
import re
import unicodedata
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from bitacora.llm import jobs
from bitacora.llm.languages import (
    find_best_spans,
    remove_foreign_spans,
    filter_by_language_score,
    learn_language_profiles,
    with_languages,
)
from bitacora.sources.folders import read_table
from tests.llm import samples
from tests.llm.samples import documents, prose
from tests.support.frames import assert_rows, row_multiset, records

# Alphabets of four synthetic languages: two overlapping Latin ones, one Cyrillic and one Han.
LETTERS = {"aa": "abcdeio", "bb": "eiorstuñ", "cc": "абвгдеж", "dd": "日本語文字"}


def generate_text(lang, length, seed="test"):
    return prose(seed, length, LETTERS[lang])


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (n, generate_text(lang, 300, n), lang) for n in range(5) for lang in LETTERS
    ]
    return learn_language_profiles(
        documents(spark, [*rows, (None, None, "aa"), (9, "unlabelled", None)])
    )


def predict_languages(spark, profiles, texts):
    return sorted(
        records(with_languages(documents(spark, enumerate(texts)), profiles)),
        key=lambda row: row["doc_id"],
    )


def test_viterbi_matches_brute_force():
    rng, penalty = np.random.default_rng(4), 1.5
    bounds = np.cumsum([0, *rng.integers(0, 7, 60)])
    scores = rng.normal(size=(bounds[-1], 3)) * 2
    scores[::5, 0] = -np.inf

    def score_path(offset, path):
        return scores[offset + np.arange(len(path)), list(path)].sum() - penalty * sum(
            a != b for a, b in pairwise(path)
        )

    for (offset, stop), spans in zip(
        pairwise(bounds), find_best_spans(scores, bounds, penalty), strict=True
    ):
        path = [language for start, end, language in spans for _ in range(start, end)]
        best_score = max(
            score_path(offset, candidate)
            for candidate in product(range(3), repeat=stop - offset)
        )
        assert len(path) == stop - offset and score_path(offset, path) == pytest.approx(
            best_score
        )


def test_splits_mixed_text_at_language_boundaries(spark, profiles):
    parts = [("cc", 10), ("aa", 25), ("bb", 60), ("dd", 1), ("aa", 12)]
    text = "\n".join(generate_text(*part) for part in parts)
    (row,) = predict_languages(spark, profiles, [text])
    actual = [
        (span["lang"], text[span["start"] : span["stop"]].strip())
        for span in row["spans"]
    ]
    assert actual == [(lang, generate_text(lang, length)) for lang, length in parts]
    assert row["lang_pred"] == "bb" and row["score"] == pytest.approx(
        60 / 108, abs=0.05
    )


def test_short_word_from_related_language_does_not_start_span(spark, profiles):
    (row,) = predict_languages(
        spark,
        profiles,
        [f"{generate_text('aa', 20)} or {generate_text('aa', 20).upper()}"],
    )
    assert (row["lang_pred"], len(row["spans"]), row["score"]) == (
        "aa",
        1,
        pytest.approx(1),
    )


def test_classifies_long_text_without_truncation(spark, profiles):
    (row,) = predict_languages(
        spark,
        profiles,
        [f"{generate_text('aa', 40_000)} {generate_text('bb', 60_000)}"],
    )
    assert [row["lang_pred"], *(span["lang"] for span in row["spans"])] == [
        "bb",
        "aa",
        "bb",
    ]


def test_texts_without_letters_are_undetermined_and_unknown_scripts_score_zero(
    spark, profiles
):
    predictions = predict_languages(
        spark, profiles, [None, "", " \n", "12 + 3 🦜 \u0301", "αβγ δεζ"]
    )
    assert [(row["lang_pred"], row["score"]) for row in predictions] == [
        ("und", 0)
    ] * 4 + [("aa", 0)]


def test_filter_drops_low_scoring_rows_and_sets_predicted_language(spark, profiles):
    rows = [(None, generate_text("bb", 9), "xx")] * 2 + [
        (1, None),
        (2, "123"),
        (3, "αβγ δεζ"),
        (4, "ж"),
    ]
    rows.append((5, f"{generate_text('aa', 50)} {generate_text('bb', 50)}"))
    input_df = samples.with_clashing_columns(documents(spark, rows))
    filtered_df = filter_by_language_score(input_df, profiles)
    assert_rows(
        filtered_df.select("doc_id", "lang"), [(None, "bb"), (None, "bb"), (4, "cc")]
    )
    assert filtered_df.columns == input_df.columns
    samples.assert_extra_columns_preserved(records(filtered_df)[0])
    samples.assert_extra_columns_preserved(
        records(with_languages(input_df, profiles))[0], replaced=["Score"]
    )


def test_handles_unlabelled_training_data_and_empty_input(spark, profiles):
    docs = documents(spark, [(1, "some text"), (2, "123")])
    assert_rows(
        with_languages(docs, learn_language_profiles(docs)).select("lang_pred"),
        [("und",)] * 2,
    )
    assert_rows(
        filter_by_language_score(docs, learn_language_profiles(docs)).select(
            "doc_id", "lang"
        ),
        [(1, None)],
    )
    assert_rows(with_languages(documents(spark, []), profiles), [])


def test_full_and_pruned_models_learn_a_thousand_labels(spark):
    docs = documents(
        spark,
        [
            (n, f"{prose(n, 3)} " * 99 + prose(f"rare {n}", 9), f"x-{n}")
            for n in range(1, 1001)
        ],
    )
    full_model = learn_language_profiles(docs)
    pruned_model = learn_language_profiles(docs, model_entries=100_000)
    assert len(pruned_model.shown_by) <= 100_000 < len(full_model.shown_by)
    eval_df = documents(spark, [(n, prose(n, 3), f"x-{n}") for n in range(1, 1001)])
    assert [
        with_languages(eval_df, model).filter("lang_pred = lang").count()
        for model in (full_model, pruned_model)
    ] == [1000] * 2


def test_removing_foreign_spans_lets_mixed_text_pass_filter(spark, profiles):
    before = generate_text("aa", 30, "before")
    after = generate_text("aa", 30, "after")
    docs = documents(
        spark,
        enumerate([f"{before} {generate_text('cc', 50)} {after}", before, None, "12"]),
    )
    cleaned_df = remove_foreign_spans(samples.with_clashing_columns(docs), profiles)
    assert_rows(
        cleaned_df.select("doc_id", "text"),
        enumerate([f"{before} {after}", before, None, "12"]),
    )
    assert [
        len(row_multiset(filter_by_language_score(df, profiles)))
        for df in (docs, cleaned_df)
    ] == [1, 2]
    samples.assert_extra_columns_preserved(records(cleaned_df)[0])


def reference_buckets(word):
    """Yield the hash bucket of each character 1- to 4-gram ending in a letter or in the space after a letter run."""
    for letters in re.findall(r"[^\W\d_]+", word.lower()):
        for stop, length in product(range(1, len(letters) + 2), range(1, 5)):
            ngram_hash = max(length - stop, 0)
            for character in f"{letters} "[max(stop - length, 0) : stop]:
                ngram_hash = (
                    (ngram_hash * 0x9E3779B1 + ord(character)) * 0x9E3779B1 % 2**32
                )
            yield ngram_hash >> 16


def reference_prediction(text, ngram_counts):
    """Return the expected language and score by scoring each word and enumerating all language sequences."""
    scripts = {
        lang: unicodedata.name(letters[0]).split()[0]
        for lang, letters in LETTERS.items()
    }

    def score_word(word):
        letter_scripts = [
            unicodedata.name(character).split()[0]
            for character in word
            if character.isalpha()
        ]
        n_known = max(map(letter_scripts.count, scripts.values()))
        frequencies = {
            lang: [
                counts[b] / counts.total() for b in reference_buckets(word) if n_known
            ]
            for lang, counts in ngram_counts.items()
        }
        scores = {
            lang: sum(math.log(0.99 * x + 0.01 / 2**16) for x in frequencies[lang]) / 4
            for lang in ngram_counts
        }
        return {
            lang: (
                scores[lang]
                if letter_scripts.count(scripts[lang]) == n_known
                else -math.inf
            )
            for lang in ngram_counts
        }, n_known

    def score_path(path):
        return sum(
            scores[lang] for (scores, _), lang in zip(scored_words, path)
        ) - 12 * sum(a != b for a, b in pairwise(path))

    scored_words = list(map(score_word, text.split()))
    path = max(product(ngram_counts, repeat=len(scored_words)), key=score_path)
    letter_counts = {
        lang: sum(
            n_known
            for (_, n_known), word_lang in zip(scored_words, path)
            if word_lang == lang
        )
        for lang in sorted(set(path))
    }
    main_lang = max(letter_counts, key=letter_counts.get)
    likelihoods = {
        lang: math.exp(
            sum(
                scores[lang]
                for (scores, _), word_lang in zip(scored_words, path)
                if word_lang == main_lang
            )
        )
        for lang in ngram_counts
    }
    return main_lang, letter_counts[main_lang] / sum(
        map(str.isalpha, text)
    ) * likelihoods[main_lang] / sum(likelihoods.values())


def test_languages_and_scores_match_reference_implementation(spark, profiles):
    ngram_counts = {
        lang: Counter(
            reference_buckets(" ".join(generate_text(lang, 300, n) for n in range(5)))
        )
        for lang in LETTERS
    }
    texts = [
        f"{generate_text(a, 2, a + b)} {generate_text(b, 3, b + a)}"
        for a, b in product(LETTERS, repeat=2)
    ]
    texts += ["eio", "Oe, ie!", "cab-rust", "abc αβγ 12 dec", "baбвг"]
    for text, row in zip(texts, predict_languages(spark, profiles, texts)):
        lang, score = reference_prediction(text, ngram_counts)
        assert (row["lang_pred"], row["score"]) == (
            lang,
            pytest.approx(score, abs=1e-4),
        )


def test_classifies_held_out_documents_without_label_leakage(
    spark, medium_dir, data_dir
):
    true_labels = {
        row["doc_id"]: row["lang"] for row in samples.stored_rows(medium_dir)
    }
    report = jobs.language_report(spark, medium_dir)
    held_out = [row for row in records(report) if row["held_out"]]
    assert {row["doc_id"] for row in held_out} == {
        n for n in true_labels if zlib.crc32(str(n).encode()) % 3 == 1
    }
    assert (
        np.mean([row["lang_pred"] == true_labels[row["doc_id"]] for row in held_out])
        >= 0.97
    )

    masked_lang_expr = "if(crc32(string(doc_id)) % 3 = 1, 'xx', lang) AS lang"
    docs = read_table(spark, medium_dir, "documents").selectExpr(
        "doc_id", "text", masked_lang_expr
    )
    docs.repartition(5).write.parquet(str(data_dir / "documents.parquet"))
    assert row_multiset(jobs.language_report(spark, data_dir)) == row_multiset(report)
