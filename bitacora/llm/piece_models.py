"""Parse a SentencePiece model file and convert it to a Hugging Face ``tokenizers`` tokenizer."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

SPACE_MARKER = "▁"
# Model type and piece type enum values from the SentencePiece protobuf schema.
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)


def _read_varint(data: bytes, position: int) -> tuple[int, int]:
    value = 0
    for index, byte in enumerate(data[position : position + 10]):
        value |= (byte & 0x7F) << 7 * index
        if byte < 0x80:
            return value, position + index + 1
    raise ValueError("not a SentencePiece model: a number is cut short")


def _iter_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field of a protobuf message."""
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, position = _read_varint(message, position)
        else:
            size, position = (
                _read_varint(message, position)
                if wire_type == 2
                else ({1: 8, 5: 4}.get(wire_type), position)
            )
            if size is None or position + size > len(message):
                raise ValueError("not a SentencePiece model: a field is malformed")
            value = message[position : position + size]
            position = position + size
        yield field_number, value


class Piece(NamedTuple):
    """A vocabulary entry. Its token id is its index in the vocabulary."""

    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """The SentencePiece vocabulary and settings required for encoding and decoding."""

    pieces: list[Piece]
    kind: int
    byte_fallback: bool
    unknown_surface: bytes
    character_map: bytes
    adds_prefix: bool
    trims_spaces: bool

    @classmethod
    def parse(cls, model_proto: bytes) -> "PieceModel":
        """Parse a unigram or BPE model. Raise ``ValueError`` for features that cannot be converted exactly."""
        fields = list(_iter_fields(model_proto))
        entries = [
            dict(_iter_fields(value))
            for field_number, value in fields
            if field_number == 1
        ]
        trainer_spec, normalizer_spec = (
            dict(_iter_fields(b"".join(v for n, v in fields if n == spec_field)))
            for spec_field in (2, 3)
        )
        model = cls(
            pieces=[
                Piece(
                    e[1].decode(),
                    *struct.unpack("<f", e.get(2, bytes(4))),
                    e.get(3, NORMAL),
                )
                for e in entries
            ],
            kind=trainer_spec.get(3, UNIGRAM),
            byte_fallback=bool(trainer_spec.get(35)),
            unknown_surface=trainer_spec.get(44, " ⁇ ".encode()),
            character_map=normalizer_spec.get(2, b""),
            adds_prefix=bool(normalizer_spec.get(3, True)),
            trims_spaces=bool(normalizer_spec.get(4, True)),
        )
        whitespace_as_suffix = trainer_spec.get(24)
        escapes_whitespace = normalizer_spec.get(5, True)
        piece_types = {piece.kind for piece in model.pieces}
        if model.kind not in (UNIGRAM, BPE) or UNKNOWN not in piece_types:
            raise ValueError(
                "only unigram and BPE models with an unknown piece are supported"
            )
        if (
            whitespace_as_suffix
            or not escapes_whitespace
            or piece_types & {USER_DEFINED, UNUSED}
        ):
            raise ValueError(
                "user-defined or unused pieces, and spaces not marked as a prefix, are not supported"
            )
        return model

    @property
    def encodes_words_apart(self) -> bool:
        """Whether splitting a text on a space between two words, and dropping that space, preserves its token ids."""
        return self.adds_prefix and not any(
            SPACE_MARKER in piece.text.lstrip(SPACE_MARKER) for piece in self.pieces
        )

    @property
    def keeps_every_space(self) -> bool:
        """Whether spaces in the input map one-to-one to space markers in the encoded pieces."""
        has_marker_piece = any(piece.text == SPACE_MARKER for piece in self.pieces)
        return has_marker_piece and not self.character_map and not self.trims_spaces

    def _normalizer(self) -> normalizers.Normalizer:
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.trims_spaces:
            steps += [
                normalizers.Replace(Regex(" +"), " "),
                normalizers.Replace(Regex(rf"\A |[ {SPACE_MARKER}]+\z"), ""),
            ]
        return normalizers.Sequence(
            [*steps, normalizers.Prepend(SPACE_MARKER)] if self.adds_prefix else steps
        )

    def _unigram(self, unk_id: int) -> models.Model:
        """Build a unigram model whose special pieces never match literal input text.

        Byte pieces get a score too low to be selected, and other special pieces are prefixed with a plain space.
        """
        penalty_score = len("<0x00>") * min(piece.score for piece in self.pieces) - 1
        vocab = [
            (
                (text, score)
                if kind == NORMAL
                else (text if kind == BYTE else f" {text}", penalty_score)
            )
            for text, score, kind in self.pieces
        ]
        return models.Unigram(vocab, unk_id, self.byte_fallback)

    def _bpe(self, unk_id: int) -> models.Model:
        """Build a BPE model, deriving the merge rules because the model file does not store them.

        Any two pieces that concatenate to a third form a merge, ranked by the merged piece's score.
        """
        scores = {text: score for text, score, kind in self.pieces if kind == NORMAL}
        merges = [
            (text[:split_index], text[split_index:])
            for text in sorted(scores, key=lambda text: (-scores[text], -len(text)))
            for split_index in range(len(text) - 1, 0, -1)
            if text[:split_index] in scores and text[split_index:] in scores
        ]
        vocab = {piece.text: token_id for token_id, piece in enumerate(self.pieces)}
        return models.BPE(
            vocab,
            merges,
            unk_token=self.pieces[unk_id].text,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer that produces the same token ids as SentencePiece."""
        unk_id = [piece.kind for piece in self.pieces].index(UNKNOWN)
        tokenizer = Tokenizer(
            self._unigram(unk_id) if self.kind == UNIGRAM else self._bpe(unk_id)
        )
        tokenizer.normalizer = self._normalizer()
        tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(
            SPACE_MARKER, prepend_scheme="never", split=False
        )
        return tokenizer

    def surfaces(self) -> list[bytes]:
        """Return the surface form (decoded bytes) of each token id."""
        special_surfaces = {UNKNOWN: self.unknown_surface, CONTROL: b""}
        return [
            (
                bytes.fromhex(text[3:5])
                if kind == BYTE
                else special_surfaces.get(
                    kind, text.replace(SPACE_MARKER, " ").encode()
                )
            )
            for text, _, kind in self.pieces
        ]
