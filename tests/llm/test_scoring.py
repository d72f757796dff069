"""Tests for language-model scores against reference context-tree weighting and unigram baseline implementations."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from bitacora.llm import jobs, token_sums
from bitacora.llm.scoring import fit_unigram_model, score_texts
from tests.llm import samples
from tests.llm.samples import EDGE_CASE_TEXTS, documents, prose
from tests.support.frames import assert_rows, records


def bits_with_context(text, depth):
    """Yield ``(earlier bits in the byte, preceding bytes nearest first, bit)`` for the text and its end marker."""
    data = b"\xfe" * depth + samples.lower(text).encode() + b"\xff"
    for position in range(depth, len(data)):
        bits = f"{data[position]:08b}"
        yield from (
            (bits[:n], data[position - depth : position][::-1], int(bits[n]))
            for n in range(8)
        )


def log_weighted(events):
    """Recursively compute the context-tree weighted log probability of a list of ``(context, bit)`` events."""
    bit_counts = [0, 0]
    kt_log_prob = 0.0
    children = defaultdict(list)
    for context, bit in events:
        kt_log_prob += math.log((bit_counts[bit] + 0.5) / (sum(bit_counts) + 1))
        bit_counts[bit] += 1
        if context:
            children[context[0]].append((context[1:], bit))
    return (
        np.logaddexp(kt_log_prob, sum(map(log_weighted, children.values())))
        - math.log(2)
        if children
        else kt_log_prob
    )


def reference_tree_scores(train_texts, texts, depth):
    trees = defaultdict(list)
    for text in train_texts:
        for prefix, *event in bits_with_context(text, depth):
            trees[prefix].append(event)
    train_log_probs = defaultdict(
        float, {prefix: log_weighted(events) for prefix, events in trees.items()}
    )
    return [
        sum(
            log_weighted([*trees[prefix], event]) - train_log_probs[prefix]
            for prefix, *event in bits_with_context(text, depth)
        )
        / math.log(10)
        for text in texts
    ]


def assert_unigram_columns(actual, train_texts, texts):
    counts = Counter(
        token for text in train_texts for token in [*samples.words(text), None]
    )
    for row, text in zip(actual, texts, strict=True):
        tokens = [*samples.words(text), None]
        assert (row["n_tokens"], row["n_known"]) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        assert row["train_tokens"] == (total := counts.total())
        expected = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        assert row["base_score"] == pytest.approx(expected, rel=1e-10)


@pytest.mark.parametrize(("depth", "common_tokens"), [(2, 0), (3, 20), (4, 1000)])
def test_scores_match_reference_regardless_of_broadcast_size(
    spark, depth, common_tokens
):
    train_texts = ["abcab abcd Abcab " * 4, "xbcd abca", "xbcd abca", None, "ñu"]
    texts = [*train_texts, "abcab xbcd zz", *EDGE_CASE_TEXTS]
    input_df = samples.with_clashing_columns(documents(spark, enumerate(texts)))
    actual = records(
        score_texts(
            input_df, col("doc_id") < len(train_texts), depth, common_tokens
        ).orderBy("doc_id")
    )
    assert [row["score"] for row in actual] == pytest.approx(
        reference_tree_scores(train_texts, texts, depth)
    )
    assert [row["n_bytes"] for row in actual] == [
        len((text or "").encode()) for text in texts
    ]
    assert_unigram_columns(actual, train_texts, texts)


def test_untrained_model_scores_eight_bits_per_byte_at_any_length(spark):
    rows = [(None, None), (None, "ab"), (1, "ab"), (1, "ab"), (1, prose(0, 500_000))]
    scores_df = score_texts(
        documents(spark, rows), lit(None).cast("boolean"), common_tokens=5
    )
    expected = [(doc_id, True, len(text or ""), 8.0, 0, 0.0) for doc_id, text in rows]
    bits_per_byte = F.round("bits_per_byte", 9)
    assert_rows(
        scores_df.select(
            "doc_id", "held_out", "n_bytes", bits_per_byte, "n_known", "base_score"
        ),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(score_texts(documents(spark, []), lit(True)), [])


def test_job_holds_out_one_seventh_with_small_generalization_gap(spark, medium_dir):
    rows = sorted(samples.stored_rows(medium_dir), key=lambda row: row["doc_id"])
    held_out = [zlib.crc32(str(row["doc_id"]).encode()) % 7 == 2 for row in rows]
    actual = records(jobs.language_model_scores(spark, medium_dir).orderBy("doc_id"))
    texts = [row["text"] for row in rows]
    assert [row["held_out"] for row in actual] == held_out
    assert_unigram_columns(
        actual,
        [text for text, is_held_out in zip(texts, held_out) if not is_held_out],
        texts,
    )
    bits_per_byte = np.array([row["bits_per_byte"] for row in actual])
    train_median = np.median(bits_per_byte[~np.array(held_out)])
    held_out_median = np.median(bits_per_byte[held_out])
    assert train_median < held_out_median < 1.1 * train_median < 2.7


def test_long_common_token_is_not_shuffled(spark):
    long_token = "x" * 200
    docs = documents(
        spark, [(doc_id, f"{long_token} {long_token}{doc_id}") for doc_id in range(50)]
    )
    sums = [
        row
        for (row,) in docs.select(
            token_sums._sum_common_tokens(fit_unigram_model(docs, lit(True)), 10)
        ).collect()
    ]
    assert (
        len({bytes(token) for row in sums for token in row.rare})
        == 50
        == sum(len(row.rare) for row in sums)
    )
    assert [row.total for row in sums] == pytest.approx(
        [2 * math.log10(51 / (150 + 52 + 1))] * 50
    )
