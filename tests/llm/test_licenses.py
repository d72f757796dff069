"""Tests for license detection against a brute-force search at every word position."""

import math
import random
import re
from collections import Counter
from itertools import product

import pytest

from bitacora.llm import jobs
from bitacora.llm.license_notices import NOTICES, NoticeTemplate
from bitacora.llm.licenses import with_licenses, compute_idf
from tests.llm import samples
from tests.llm.samples import EDGE_CASE_TEXTS, documents, prose
from tests.support.frames import assert_rows, records

BASE_LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def matches(spark, texts, *notices):
    scanned_df = with_licenses(documents(spark, enumerate(texts)), notices or NOTICES)
    return [
        row["matches"]
        for row in sorted(records(scanned_df), key=lambda row: row["doc_id"])
    ]


def base_report(doc_id, text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", samples.lower(text))
    occurrences = [
        (start, label)
        for phrase, label in (
            (phrase.split(), label) for phrase, label in BASE_LICENSE_PHRASES.items()
        )
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in occurrences]
    labels = ",".join(sorted({label for _, label in occurrences}))
    return (
        doc_id,
        len(words),
        len(occurrences),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_report_finds_all_base_phrase_occurrences(spark, medium_dir, data_dir):
    rng = random.Random(5)
    fragments = [
        "Under the",
        "MIT",
        "license",
        "CC",
        "by",
        "nc",
        "cc_BY",
        "Apache License,",
        "version",
        "2",
        "2.0",
        "é",
    ]
    random_texts = [
        rng.choice([" ", "-", "\n"]).join(rng.choices(fragments, k=300))
        for _ in range(60)
    ]
    edge_cases = [
        "cc by nc",
        "by nc",
        "mit license",
        "cc by",
        "cc by nc\xa0",
        f"{prose(0, 200_000)} {'cc by nc ' * 20_000}",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *edge_cases,
        *(row["text"] for row in samples.stored_rows(medium_dir)),
    ]
    documents(spark, enumerate(texts)).write.parquet(
        str(data_dir / "documents.parquet")
    )

    report = records(jobs.license_report(spark, data_dir))
    assert sorted(tuple(row.values())[:6] for row in report) == [
        base_report(*row) for row in enumerate(texts)
    ]
    for row in report:
        assert set(row["base_labels"].split(",")) - {""} <= set(
            row["labels"].split(",")
        )
        assert 0 <= row["score"] <= 1 and (row["score"] > 0) == bool(row["labels"])
    assert {"gpl-3", "all-rights-reserved"} <= {row["labels"] for row in report}


def test_each_notice_matches_only_its_own_license_with_full_score(spark):
    actual = matches(
        spark,
        [
            f"{prose(n, 30)}\n# {notice.wording.upper()}"
            for n, notice in enumerate(NOTICES)
        ],
    )
    assert [{match["label"] for match in doc_matches} for doc_matches in actual] == [
        {notice.label} for notice in NOTICES
    ]
    assert {max(match["score"] for match in doc_matches) for doc_matches in actual} == {
        1.0
    }


def test_match_requires_all_mandatory_phrases_within_window(spark):
    notice = NoticeTemplate(
        "x", "given under the [quaint public licence], in its [second edition]"
    )
    near_text, far_text = (
        f"quaint public licence {prose(1, gap)} second edition" for gap in (8, 40)
    )
    actual = matches(
        spark,
        [
            near_text,
            far_text,
            "quaint public licence",
            "quaint old licence second edition",
        ],
        notice,
    )
    assert [len(doc_matches) for doc_matches in actual] == [1, 0, 0, 0]
    assert actual[0][0]["word"] == 0 and 0 < actual[0][0]["score"] < 1
    with pytest.raises(ValueError):
        matches(spark, [], NoticeTemplate("x", "nothing is mandatory"))


def test_idf_decreases_with_document_frequency(spark):
    idf = compute_idf(documents(spark, enumerate(["the mit mit mit", "The", None])))
    assert 0 < idf["the"] < idf["mit"] < idf["apache"]


def test_handles_duplicate_rows_extra_columns_and_empty_input(spark):
    first, second = records(
        with_licenses(
            samples.with_clashing_columns(documents(spark, [(None, "CC BY-NC")] * 2))
        )
    )
    assert first == second and [match["label"] for match in first["matches"]] == [
        "cc-by-nc"
    ]
    samples.assert_extra_columns_preserved(first)
    assert_rows(with_licenses(documents(spark, [])), [])


def test_detects_spdx_tags_and_short_names(spark):
    tags = {
        "AGPL-3.0-only": "agpl-3",
        "LGPL-2.1": "lgpl",
        "MPL-2.0": "mpl-2",
        "ISC": "isc",
    }
    labels = {f"SPDX-License-Identifier: {tag}": label for tag, label in tags.items()}
    labels |= {
        "CC BY-ND 4.0": "cc-by-nd",
        "CC BY 3.0": "cc-by",
        "It is GPLv3.": "gpl-3",
    }
    assert [match["label"] for [match] in matches(spark, labels)] == list(
        labels.values()
    )


def test_labels_and_scores_match_brute_force(spark):
    def tokenize(text):
        return re.findall("[a-z0-9]+", text.lower())

    rng = random.Random(8)
    wordings = [
        [word for word in tokenize(notice.wording) if rng.random() < 0.93]
        for notice in NOTICES * 3
    ]
    texts = [
        " ".join([*wording, prose(n, n % 30), *rng.choice(wordings)])
        for n, wording in enumerate(wordings)
    ]
    doc_freq = Counter(word for text in texts for word in set(tokenize(text)))
    idf = {
        word: math.log((len(texts) + 2) / (doc_freq[word] + 1))
        for word in tokenize(str(NOTICES))
    }

    def find_reference_matches(words):
        for start, (label, wording) in product(range(len(words)), NOTICES):
            first_phrase, *other_phrases = map(
                tokenize, re.findall(r"\[(.*?)]", wording)
            )
            if words[start : start + len(first_phrase)] == first_phrase:
                notice_words = tokenize(wording)
                notice_start = start - len(tokenize(wording.partition("[")[0]))
                window = words[
                    max(notice_start - 12, 0) : notice_start + len(notice_words) + 12
                ]
                if all(
                    f" {' '.join(phrase)} " in f" {' '.join(window)} "
                    for phrase in other_phrases
                ):
                    yield label, start, sum(
                        map(idf.get, {*notice_words} & {*window})
                    ) / sum(map(idf.get, {*notice_words}))

    for text, actual in zip(texts, matches(spark, texts)):
        expected = [
            (label, start, pytest.approx(score))
            for label, start, score in find_reference_matches(tokenize(text))
        ]
        assert [
            (match["label"], match["word"], match["score"]) for match in actual
        ] == expected
