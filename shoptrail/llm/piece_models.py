"""Parse SentencePiece model files."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from itertools import count
from typing import NamedTuple

SPACE_MARK = "▁"


class PieceType(IntEnum):
    """Piece types, numbered as in the SentencePiece protobuf schema."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    text: str
    score: float
    kind: PieceType


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary, ordered by piece id, and the settings that affect encoding."""

    pieces: tuple[Piece, ...]
    is_bpe: bool
    adds_space: bool = True
    squeezes_spaces: bool = True
    character_map: bytes = b""


def parse_model(model_bytes: bytes) -> PieceModel:
    """Parse a serialized unigram or BPE model. Raises ``ValueError`` if it uses unsupported features."""
    fields = list(_iter_protobuf_fields(model_bytes))
    trainer_spec, normalizer_spec, denormalizer_spec = (
        dict(
            _iter_protobuf_fields(
                b"".join(
                    value
                    for field_number, value in fields
                    if field_number == spec_field
                )
            )
        )
        for spec_field in (2, 3, 5)
    )
    pieces = tuple(
        Piece(
            piece[1].decode(),
            struct.unpack("<f", piece.get(2, bytes(4)))[0],
            PieceType(piece.get(3, PieceType.NORMAL)),
        )
        for piece in (
            dict(_iter_protobuf_fields(value))
            for field_number, value in fields
            if field_number == 1
        )
    )
    normal_pieces = {piece.text for piece in pieces if piece.kind == PieceType.NORMAL}
    feature_checks = {
        "a type other than unigram or BPE": trainer_spec.get(3, 1) > 2,
        "spaces at the end of pieces": trainer_spec.get(24),
        "a character map for decoding": denormalizer_spec.get(2),
        "unescaped spaces": not normalizer_spec.get(5, True),
        "user-defined or unused pieces": any(
            piece.kind in (PieceType.USER_DEFINED, PieceType.UNUSED) for piece in pieces
        ),
        "pieces of unknown characters": not normal_pieces.issuperset(
            "".join(normal_pieces)
        ),
    }
    if unsupported_features := [
        name for name, is_present in feature_checks.items() if is_present
    ]:
        raise ValueError(
            f"can't compile a model with {', '.join(unsupported_features)}"
        )
    add_dummy_prefix, remove_extra_whitespaces = (
        bool(normalizer_spec.get(field_number, True)) for field_number in (3, 4)
    )
    return PieceModel(
        pieces,
        trainer_spec.get(3) == 2,
        add_dummy_prefix,
        remove_extra_whitespaces,
        normalizer_spec.get(2, b""),
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` pairs from a serialized protobuf message."""
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        if tag & 7 == 0:
            value, position = _read_varint(message, position)
        else:
            size, start = (
                _read_varint(message, position)
                if tag & 7 == 2
                else ({1: 8, 5: 4}[tag & 7], position)
            )
            value = message[start : start + size]
            position = start + size
        yield tag >> 3, value


def _read_varint(message: bytes, start: int) -> tuple[int, int]:
    value = 0
    for position in count(start):
        value |= (message[position] & 0x7F) << 7 * (position - start)
        if message[position] < 0x80:
            return value, position + 1
