"""Reading a SentencePiece model file and rebuilding it as a `tokenizers` pipeline."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

SPACE_MARKER = "▁"


class ModelType(IntEnum):
    """Model types defined by the SentencePiece protobuf schema."""

    UNIGRAM = 1
    BPE = 2
    WORD = 3
    CHAR = 4


class PieceType(IntEnum):
    """Piece types defined by the SentencePiece protobuf schema."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    """A vocabulary entry whose token ID is its index in the model file."""

    text: str
    score: float
    kind: PieceType


@dataclass(frozen=True)
class SentencePieceModel:
    """The vocabulary and model settings that control encoding and decoding."""

    pieces: list[Piece]
    algorithm: ModelType
    byte_fallback: bool
    marker_ends_words: bool
    unknown_surface: str
    character_map: bytes
    add_dummy_prefix: bool
    remove_extra_spaces: bool

    @classmethod
    def parse(cls, content: bytes) -> "SentencePieceModel":
        """Parse a serialized model. Field numbers and defaults follow the protobuf schema."""
        pieces, trainer_spec, normalizer_spec = [], {}, {}
        for field_number, message in _iter_protobuf_fields(content):
            if field_number == 1:
                piece = dict(_iter_protobuf_fields(message))
                (score,) = struct.unpack("<f", piece.get(2, bytes(4)))
                pieces.append(
                    Piece(
                        piece[1].decode(),
                        score,
                        PieceType(piece.get(3, PieceType.NORMAL)),
                    )
                )
            elif field_number == 2:
                trainer_spec.update(_iter_protobuf_fields(message))
            elif field_number == 3:
                normalizer_spec.update(_iter_protobuf_fields(message))
        if not any(piece.kind is PieceType.UNKNOWN for piece in pieces):
            raise ValueError(
                "Not a SentencePiece model: it has no piece for unknown text"
            )
        return cls(
            pieces,
            algorithm=ModelType(trainer_spec.get(3, ModelType.UNIGRAM)),
            byte_fallback=bool(trainer_spec.get(35, False)),
            marker_ends_words=bool(trainer_spec.get(24, False)),
            unknown_surface=trainer_spec.get(44, " ⁇ ".encode()).decode(),
            character_map=normalizer_spec.get(2, b""),
            add_dummy_prefix=bool(normalizer_spec.get(3, True)),
            remove_extra_spaces=bool(normalizer_spec.get(4, True)),
        )

    def texts(self, piece_type: PieceType) -> list[str]:
        """Return the text of every piece of the given type."""
        return [piece.text for piece in self.pieces if piece.kind is piece_type]

    def normalizer(self) -> normalizers.Normalizer:
        """Build a normalizer from the character map, whitespace and dummy prefix settings."""
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.remove_extra_spaces:
            steps.append(
                normalizers.Replace(Regex(rf"\A +|(?<= ) +|[ {SPACE_MARKER}]+\z"), "")
            )
        if self.add_dummy_prefix:
            steps.append(normalizers.Prepend(" "))
        return normalizers.Sequence(steps)

    def tokenizer(self) -> Tokenizer:
        """Build the full pipeline: normalizer, Metaspace pre-tokenizer, model and decoder."""
        if (
            self.algorithm not in (ModelType.UNIGRAM, ModelType.BPE)
            or self.marker_ends_words
        ):
            raise ValueError(
                "Only unigram and BPE models that mark word starts are supported"
            )
        unk_token = self.texts(PieceType.UNKNOWN)[0]
        tokenizer = Tokenizer(
            self._bpe() if self.algorithm is ModelType.BPE else self._unigram()
        )
        tokenizer.normalizer = self.normalizer()
        tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(
            SPACE_MARKER, "never", split=False
        )
        tokenizer.add_tokens(self.texts(PieceType.USER_DEFINED))
        tokenizer.decoder = decoders.Sequence(
            [
                decoders.Replace(_make_unmatchable(unk_token), self.unknown_surface),
                decoders.Metaspace(SPACE_MARKER, "never"),
                decoders.ByteFallback(),
                decoders.Fuse(),
                decoders.Strip(" ", int(self.add_dummy_prefix), 0),
            ]
        )
        return tokenizer

    def _names(self) -> list[str]:
        """Return vocabulary tokens, escaped so a literal `<s>` cannot match the control piece."""
        escaped_types = (PieceType.UNKNOWN, PieceType.CONTROL, PieceType.UNUSED)
        return [
            _make_unmatchable(p.text) if p.kind in escaped_types else p.text
            for p in self.pieces
        ]

    def _unigram(self) -> models.Unigram:
        min_score = min(
            piece.score for piece in self.pieces if piece.kind is PieceType.NORMAL
        )
        # A literal "<0x41>" must score higher as normal pieces than as the byte piece of that name.
        byte_score = len("<0x00>") * min(min_score, 0) - 1
        scores = [
            byte_score if p.kind is PieceType.BYTE else p.score for p in self.pieces
        ]
        unk_id = [piece.kind for piece in self.pieces].index(PieceType.UNKNOWN)
        return models.Unigram(
            list(zip(self._names(), scores)), unk_id, self.byte_fallback
        )

    def _bpe(self) -> models.BPE:
        """Build a BPE model with a merge for each pair of pieces that concatenates to a third.

        Merges rank by merged score, then longest left part to reproduce leftmost tie-breaking.
        """
        normal_pieces = set(self.texts(PieceType.NORMAL))
        merges = sorted(
            (-score, -split, text[:split], text[split:])
            for text, score, kind in self.pieces
            for split in range(1, len(text))
            if kind is PieceType.NORMAL
            and text[:split] in normal_pieces
            and text[split:] in normal_pieces
        )
        return models.BPE(
            {token: token_id for token_id, token in enumerate(self._names())},
            [merge[2:] for merge in merges],
            unk_token=_make_unmatchable(self.texts(PieceType.UNKNOWN)[0]),
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def _make_unmatchable(piece: str) -> str:
    """Prefix a space so the piece never matches input, whose spaces are replaced by markers."""
    return f" {piece}"


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs, with varints as integers and other values as bytes."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}.get(wire_type), offset)
            )
            if size is None or offset + size > len(message):
                raise ValueError("Not a SentencePiece model: a field is malformed")
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[offset : offset + 10]):
        value |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            return value, offset + i + 1
    raise ValueError("Not a SentencePiece model: a number is cut off")
