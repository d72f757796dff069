"""Tests for parity between the rebuilt tokenizers and SentencePiece, and for encode/decode round trips."""

import os
import random
import struct
from pathlib import Path
from types import SimpleNamespace

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from bitacora.llm import jobs
from bitacora.llm.piece_models import (
    BPE,
    BYTE,
    CONTROL,
    NORMAL,
    UNIGRAM,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
)
from bitacora.llm.pieces import PieceCodec, make_batch_encoder, with_pieces
from tests.llm import samples
from tests.llm.samples import EDGE_CASE_TEXTS, documents, prose
from tests.support.frames import assert_rows, row_multiset, make_df, records

TEXT_FRAGMENTS = [
    "a",
    "b",
    "ab",
    " ",
    "  ",
    "▁",
    "\n",
    "é",
    "🦜",
    "\U000e0041",
    "<s>",
    "<unk>",
    "<0x41>",
    "ﬁ",
    "Ａ",
    "\t",
]


def encode_varint(value):
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + encode_varint(value >> 7)
    )


def field(field_number, value):
    if isinstance(value, int):
        return encode_varint(field_number << 3) + encode_varint(value)
    if isinstance(value, float):
        return encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value


def build_small_model(
    kind, byte_fallback=True, adds_prefix=True, trims_spaces=True, rule=None, more=()
):
    """Build a small serialized SentencePiece model protobuf with synthetic scores."""
    rng = random.Random(1)
    texts = [*"▁absfiA<>0x41", "ab", "ba", "▁a", "▁ab", "abab", "bb", "▁▁", "fi"]
    pieces = [
        ("<unk>", 0.0, UNKNOWN),
        ("<s>", 0.0, CONTROL),
        ("</s>", 0.0, CONTROL),
        *more,
    ]
    pieces += [(f"<0x{byte:02X}>", 0.0, BYTE) for byte in range(256 * byte_fallback)]
    pieces += [
        (text, -rng.uniform(1, 9), NORMAL)
        for text in texts
        if text != "▁▁" or kind == BPE
    ]
    vocabulary = b"".join(
        field(1, field(1, t.encode()) + field(2, score) + field(3, k))
        for t, score, k in pieces
    )
    normalizer_proto = (
        sentencepiece.SentencePieceNormalizer(rule_name=rule).serialized_model_proto()
        if rule
        else b""
    )
    whitespace_options = field(3, adds_prefix) + field(4, trims_spaces) + field(5, True)
    return (
        vocabulary
        + field(2, field(3, kind) + field(35, byte_fallback))
        + normalizer_proto
        + field(3, whitespace_options)
    )


@pytest.fixture(scope="module")
def content():
    return (Path(os.environ["TOKENIZER_DIR"]) / jobs.PIECE_MODEL).read_bytes()


@pytest.fixture(scope="module")
def original(content):
    return sentencepiece.SentencePieceProcessor(model_proto=content)


@pytest.fixture(scope="module")
def rebuilt(content):
    return PieceModel.parse(content).tokenizer()


@pytest.fixture(scope="module")
def encode_batch(content):
    return make_batch_encoder(PieceModel.parse(content))


@pytest.fixture(scope="module")
def codec(spark):
    return jobs.load_piece_codec(spark)


def decoded(spark, codec, id_sequences):
    return (
        make_df(spark, "ids array<long>", zip(id_sequences))
        .select(codec.decode("ids"))
        .toArrow()
        .column(0)
        .to_pylist()
    )


@settings(max_examples=500, deadline=None, derandomize=True)
@given(
    st.text()
    | st.lists(st.sampled_from([*TEXT_FRAGMENTS, " " * 7, "the", "ing", "2024"])).map(
        "".join
    )
)
def test_rebuilt_production_tokenizer_matches_sentencepiece(original, rebuilt, text):
    assert rebuilt.encode(text).ids == original.encode(text)


@settings(max_examples=1000, deadline=None, derandomize=True)
@given(
    st.lists(
        st.text()
        | st.lists(st.sampled_from([*TEXT_FRAGMENTS, " ", "the"])).map("".join),
        min_size=1,
    )
)
def test_batch_encoding_with_shared_words_matches_per_text_encoding(
    original, encode_batch, texts
):
    assert encode_batch(texts).to_pylist() == [original.encode(text) for text in texts]


def test_encoding_of_consecutive_spaces_matches_sentencepiece(original, rebuilt):
    texts = [
        f"a{' ' * length}{suffix}"
        for length in range(100)
        for suffix in ("", "b", "\n")
    ]
    assert [
        encoding.ids for encoding in rebuilt.encode_batch(texts)
    ] == original.encode(texts)


@pytest.mark.parametrize("kind", [UNIGRAM, BPE])
@pytest.mark.parametrize(
    "options",
    [
        {},
        {"byte_fallback": False},
        {"trims_spaces": False},
        {"trims_spaces": False, "byte_fallback": False},
        {"trims_spaces": False, "adds_prefix": False},
        {"rule": "nmt_nfkc"},
    ],
)
def test_model_and_normalizer_variants_match_sentencepiece(
    spark, tmp_path, kind, options
):
    (tmp_path / "model").write_bytes(build_small_model(kind, **options))
    codec = PieceCodec(spark, tmp_path / "model")
    original = sentencepiece.SentencePieceProcessor(str(tmp_path / "model"))
    texts = [
        "".join(random.Random(seed).choices(TEXT_FRAGMENTS, k=seed % 14))
        for seed in range(500)
    ]
    texts.append(" ".join(texts) if kind == BPE else "ab  a " * 1000)
    actual = records(with_pieces(documents(spark, enumerate(texts)), codec))
    assert {row["text"]: row["token_ids"] for row in actual} == dict(
        zip(texts, original.encode(texts))
    )
    ids = original.encode([text for text in texts if "▁" not in text])
    assert decoded(spark, codec, ids) == [original.decode(row) for row in ids]


@pytest.mark.parametrize(
    "content",
    [
        b"",
        b"\x0a\x7fshort",
        build_small_model(3),
        build_small_model(BPE, more=[("x y", 0.0, USER_DEFINED)]),
    ],
)
def test_rejects_corrupt_and_unsupported_models(content):
    with pytest.raises(ValueError):
        PieceModel.parse(content)


def test_round_trip_of_edge_case_and_long_texts(spark, codec, original):
    rows = [
        (None, text)
        for text in [*EDGE_CASE_TEXTS, "  lead", "<s>", prose(0, 150_000), "a▁b"]
    ] * 2
    encoded_df = with_pieces(
        samples.with_clashing_columns(documents(spark, rows)), codec
    )
    actual = records(encoded_df.withColumn("decoded", codec.decode("token_ids")))
    assert len(actual) == len(rows)
    for row in actual:
        text = row["text"] or ""
        assert row["token_ids"] == original.encode(text) and row["n_tokens"] == len(
            row["token_ids"]
        )
        assert (row["decoded"], row["round_trip"], row["parity"]) == (
            text.replace("▁", " "),
            "▁" not in text,
            True,
        )
    samples.assert_extra_columns_preserved(actual[0])
    assert_rows(with_pieces(documents(spark, []), codec), [])


def test_decoding_skips_control_ids_and_replaces_invalid_utf8(spark, codec, original):
    rows = [
        [1, *original.encode("Hello  you"), 2],
        [],
        [0],
        [original.piece_to_id("<0xE2>")],
        [1, 2],
    ]
    assert decoded(spark, codec, [None, [5, None], *rows]) == [
        None,
        None,
        *(original.decode(row) for row in rows),
    ]


def test_job_token_ids_match_sentencepiece(spark, medium_dir, original):
    result_df = jobs.token_ids(spark, medium_dir)
    expected = {
        row["doc_id"]: original.encode(row["text"])
        for row in samples.stored_rows(medium_dir)
    }
    assert {row["doc_id"]: row["token_ids"] for row in records(result_df)} == expected
    assert set(row_multiset(result_df, "round_trip", "parity")) == {(True, True)}


def test_falls_back_on_parity_failure_and_encodes_duplicates_once(spark):
    codec = jobs.load_piece_codec(spark)
    texts = ["one text", "another", "one text"]
    rebuilt, original = codec._encoders.value

    def encode_with_mismatch(batch):
        if len(set(batch)) < len(batch):
            raise ValueError("a text came twice")
        return rebuilt([text.replace("another", "wrong") for text in batch])

    codec._encoders = SimpleNamespace(value=(encode_with_mismatch, original))
    actual = (
        spark.createDataFrame(zip(texts), "text string")
        .coalesce(1)
        .select(codec.encode("text"))
        .collect()
    )
    expected = [(original.encode(text), True, text != "another") for text in texts]
    assert [
        (row.token_ids, row.round_trip, row.parity) for (row,) in actual
    ] == expected
