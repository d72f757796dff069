"""Encode text as SentencePiece token ids using ``tokenizers``, and decode ids back to text. No shuffle is needed."""

import os
import re
from collections.abc import Callable
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from bitacora.functions.base import ColumnOrName, as_column
from bitacora.llm.batches import SPACE, lengths_to_offsets, map_texts, to_struct_array
from bitacora.llm.frames import with_struct_fields
from bitacora.llm.piece_models import SPACE_MARKER, PieceModel

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
# The tokenizer uses over 100 bytes of memory per character, so long texts are encoded in small batches of passages.
_PASSAGE_CHARACTERS = 2000
_PASSAGE_WORDS = 200
_PASSAGES_AT_ONCE = 64
# Larger slices have a higher share of repeated words, so they benefit more from deduplication.
_SLICE_BYTES = 4 << 20
_WORD_SEPARATOR = re.compile("(?<=[!-~]) (?=[!-~])")
# Edge cases that converted tokenizers often get wrong: repeated spaces, literal special tokens, and rare characters.
_VALIDATION_TEXTS = [
    "",
    " ",
    "Two  spaces ",
    f"a{' ' * 37}b",
    "\tline\r\nbreak\n",
    "<s>x</s> <unk>",
    "naïve 日本語 🦜\U000e0041",
]


def _split_passages(text: str) -> list[str]:
    """Split text into passages, dropping the separators.

    Splits occur only at single spaces between ASCII characters, which are unaffected by normalization.
    """
    passages, start = [], 0
    while separator := _WORD_SEPARATOR.search(text, start + _PASSAGE_CHARACTERS):
        passages.append(text[start : separator.start()])
        start = separator.end()
    return [*passages, text[start:]]


def _encode_full_texts(tokenizer: Tokenizer, texts: list[str]) -> pa.ListArray:
    """Return the token ids of each text, encoding in batches on the tokenizer's thread pool."""
    batches = (
        texts[start : start + _PASSAGES_AT_ONCE]
        for start in range(0, len(texts), _PASSAGES_AT_ONCE)
    )
    encoded = (
        tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        for batch in batches
    )
    ids = [
        pa.array([encoding.ids for encoding in batch], _TOKEN_IDS_TYPE)
        for batch in encoded
    ]
    return pa.chunked_array(ids, _TOKEN_IDS_TYPE).combine_chunks()


def _concat_lists(ids: pa.ListArray, group_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive ``group_offsets``."""
    return pa.ListArray.from_arrays(ids.offsets.take(group_offsets), ids.values)


def _encode_passages(tokenizer: Tokenizer, texts: list[str]) -> pa.ListArray:
    """Encode each text passage by passage. Requires a model that encodes words independently."""
    passages_by_text = [_split_passages(text) for text in texts]
    return _concat_lists(
        _encode_full_texts(tokenizer, list(chain.from_iterable(passages_by_text))),
        lengths_to_offsets([len(passages) for passages in passages_by_text]),
    )


def _split_words_with_spaces(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """Return all words with their leading spaces, and each text's offset into the word array.

    Non-empty texts are prefixed with a space to match the model. A single trailing space stays with the last word.
    """
    prefixed_texts = [
        f" {text.replace(SPACE_MARKER, ' ')}".encode() if text else b""
        for text in texts
    ]
    content = b"".join(prefixed_texts)
    text_offsets = lengths_to_offsets([len(text) for text in prefixed_texts])
    is_space = np.frombuffer(content + b" ", np.uint8) == SPACE
    is_word_start = is_space & ~np.roll(is_space, 1)
    is_word_start[text_offsets - 1] = False
    is_word_start[text_offsets] = True
    word_offsets = np.flatnonzero(is_word_start)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(content)
    )
    return words, np.searchsorted(word_offsets, text_offsets)


def _encode_words(
    tokenizer: Tokenizer, markers_by_id: np.ndarray, texts: list[str]
) -> pa.ListArray:
    """Return the token ids of each text, encoding each distinct word only once.

    Requires a model that encodes words independently and preserves every space. Distinct words are concatenated into
    passages, and word boundaries are recovered from the ids by counting space markers. A word with a trailing space
    ends its passage, since that space would otherwise merge with the next word's leading space.
    """
    words, text_offsets = _split_words_with_spaces(texts)
    dict_encoded = words.dictionary_encode()
    distinct_words = dict_encoded.dictionary
    passage_starts = np.union1d(
        np.arange(0, len(distinct_words), _PASSAGE_WORDS),
        np.flatnonzero(pc.ends_with(distinct_words, " ")) + 1,
    )
    passages = pa.ListArray.from_arrays(
        np.union1d(passage_starts, [len(distinct_words)]),
        distinct_words.cast(pa.string()),
    )
    ids = _encode_full_texts(
        tokenizer, [passage[1:] for passage in pc.binary_join(passages, "").to_pylist()]
    ).flatten()
    marker_offsets = lengths_to_offsets(
        pc.count_substring(distinct_words, " ").to_numpy()
    )
    word_offsets = np.searchsorted(
        np.cumsum(markers_by_id[ids.to_numpy()]), marker_offsets, side="right"
    )
    return _concat_lists(
        pa.ListArray.from_arrays(word_offsets, ids).take(dict_encoded.indices),
        text_offsets,
    )


def make_batch_encoder(model: PieceModel) -> Callable[[list[str]], pa.ListArray]:
    """Return a function that encodes texts at the finest granularity the model supports: word, passage or full text."""
    if not model.encodes_words_apart:
        return partial(_encode_full_texts, model.tokenizer())
    if not model.keeps_every_space:
        return partial(_encode_passages, model.tokenizer())
    return partial(
        _encode_words,
        model.tokenizer(),
        np.array([piece.text.count(SPACE_MARKER) for piece in model.pieces]),
    )


def _decode(
    ids: pa.ListArray, surfaces: pa.Array, initial_surfaces: pa.Array
) -> list[str | None]:
    """Decode token ids by concatenating their surface forms.

    The first non-empty piece of each text is looked up in ``initial_surfaces``, which omits the added space prefix.
    """
    flat_ids = ids.flatten()
    offsets = ids.offsets.to_numpy() - ids.offsets[0].as_py()
    nonempty_indices = np.append(
        np.flatnonzero(pc.binary_length(surfaces).take(flat_ids).fill_null(0)),
        len(flat_ids),
    )
    is_text_start = np.zeros(len(flat_ids) + 1, bool)
    is_text_start[nonempty_indices[np.searchsorted(nonempty_indices, offsets)]] = True
    token_bytes = pa.concat_arrays([surfaces, initial_surfaces]).take(
        pc.add(flat_ids, is_text_start[:-1] * len(surfaces))
    )
    joined = pc.binary_join(
        pa.ListArray.from_arrays(offsets, token_bytes, mask=ids.is_null()), b""
    )
    return [
        None if text is None else text.decode(errors="replace")
        for text in joined.to_pylist()
    ]


class PieceCodec:
    """Encoder and decoder for a SentencePiece model, converted once and broadcast to the executors.

    The model file only needs to exist on the driver. Raises ``ValueError`` if the model cannot be converted, or if the
    converted tokenizer disagrees with SentencePiece on a set of edge cases.
    """

    def __init__(self, spark: SparkSession, model_file: str | os.PathLike):
        model_proto = Path(model_file).read_bytes()
        model = PieceModel.parse(model_proto)
        batch_encoder = make_batch_encoder(model)
        reference_encoder = sentencepiece.SentencePieceProcessor(
            model_proto=model_proto
        )
        for text, ids in zip(
            _VALIDATION_TEXTS, batch_encoder(_VALIDATION_TEXTS).to_pylist()
        ):
            if ids != reference_encoder.encode(text):
                raise ValueError(
                    f"the tokenizer rebuilt from {model_file} disagrees with SentencePiece on {text!r}"
                )

        surfaces = model.surfaces()
        strips_prefix = model.adds_prefix or model.trims_spaces
        initial_surfaces = [
            (
                surface[1:]
                if strips_prefix and piece.text.startswith(SPACE_MARKER)
                else surface
            )
            for piece, surface in zip(model.pieces, surfaces)
        ]
        self._encoders = spark.sparkContext.broadcast(
            (batch_encoder, reference_encoder)
        )
        self._surfaces = spark.sparkContext.broadcast(
            (pa.array(surfaces), pa.array(initial_surfaces))
        )

    def encode(self, text: ColumnOrName, threads: int = 2) -> Column:
        """Encode the full text into a struct of ``token_ids``, their count ``n_tokens``, and two validation flags.

        ``round_trip`` is true if the ids decode back to the input; it is false if normalization changes the text or
        the text contains the marker ``▁``. ``parity`` is true if SentencePiece produces the same ids for the
        unsplit text. On a mismatch, the SentencePiece ids are returned, so incorrect ids never reach the training data.

        Null is treated as an empty string and produces no ids. No BOS or EOS token is added, and special token names
        are encoded as plain text. ``threads`` is the thread count per Python worker, fixed when it first encodes.
        """
        if threads < 1:
            raise ValueError("threads must be at least 1")
        encoders = self._encoders
        surfaces = self._surfaces

        def encode_slice(raw_texts: pa.Array) -> pa.Array:
            os.environ.update(
                RAYON_NUM_THREADS=str(threads), TOKENIZERS_PARALLELISM="true"
            )
            batch_encoder, reference_encoder = encoders.value
            dict_encoded = raw_texts.dictionary_encode()
            texts = [
                content.decode(errors="replace")
                for content in dict_encoded.dictionary.to_pylist()
            ]
            ids = batch_encoder(texts)
            ids_by_text = np.split(ids.values.to_numpy(), ids.offsets.to_numpy()[1:-1])
            reference_ids = [reference_encoder.encode_as_numpy(text) for text in texts]
            parity = list(map(np.array_equal, reference_ids, ids_by_text))
            if not all(parity):
                ids = pa.array([row.tolist() for row in reference_ids], ids.type)
            return to_struct_array(
                token_ids=ids,
                n_tokens=pc.list_value_length(ids).cast(pa.int64()),
                round_trip=pa.array(
                    [
                        decoded == text
                        for decoded, text in zip(_decode(ids, *surfaces.value), texts)
                    ]
                ),
                parity=pa.array(parity, pa.bool_()),
            ).take(dict_encoded.indices)

        output_schema = (
            "token_ids array<int>, n_tokens long, round_trip boolean, parity boolean"
        )
        return map_texts(encode_slice, output_schema, text, _SLICE_BYTES)

    def decode(self, token_ids: ColumnOrName) -> Column:
        """Decode an array of token ids to text.

        Control tokens decode to an empty string, and invalid UTF-8 to U+FFFD. A null array or a null id returns null.
        An id outside the vocabulary raises an error.
        """
        surfaces = self._surfaces

        def decode_batch(ids: pa.Array) -> pa.Array:
            return pa.array(_decode(ids, *surfaces.value), pa.string())

        return arrow_udf(decode_batch, "string")(
            as_column(token_ids).cast("array<int>")
        )


def with_pieces(docs: DataFrame, codec: PieceCodec, threads: int = 2) -> DataFrame:
    """Tokenize the ``text`` column and add the fields of :meth:`PieceCodec.encode` as columns.

    Results depend only on the text, so duplicate rows get identical values and document ids may be null. Empty input
    returns an empty DataFrame.
    """
    return with_struct_fields(docs, codec.encode("text", threads))
