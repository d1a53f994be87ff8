"""Parser for SentencePiece model files: pieces, merge scores and whitespace settings."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

# Field numbers and enum values from the SentencePiece protobuf schema.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _TYPE = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_ESCAPE_SPACES = 5
_BPE_MODEL_TYPE = 2
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6

# The symbol SentencePiece uses to represent a space.
SPACE_MARK = "▁"


@dataclass(frozen=True)
class PieceModel:
    """A BPE model's pieces, scores and types, indexed by piece id. Higher-scoring pieces are merged first."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    types: tuple[int, ...]
    adds_space: bool
    unknown_surface: str


def _read_varint(data: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        value |= (data[position] & 0x7F) << shift
        position, shift = position + 1, shift + 7
        if data[position - 1] < 0x80:
            return value, position


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field in a protobuf message."""
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        if tag & 7 == 0:
            value, position = _read_varint(message, position)
        else:
            size, position = (
                _read_varint(message, position)
                if tag & 7 == 2
                else ({1: 8, 5: 4}[tag & 7], position)
            )
            value = message[position : position + size]
            position = position + size
        yield tag >> 3, value


def read_piece_model(path: str | Path) -> PieceModel:
    """Read a SentencePiece model from a local file. The parsed model is shipped to the executors with the job.

    Raises ``ValueError`` if the model uses features the encoder does not support, to avoid mismatched tokenization.
    """
    fields = list(_fields(Path(path).read_bytes()))
    entries = [dict(_fields(value)) for number, value in fields if number == _PIECE]
    trainer, normalizer = (
        dict(_fields(dict(fields).get(number, b"")))
        for number in (_TRAINER, _NORMALIZER)
    )
    model = PieceModel(
        pieces=tuple(entry[_TEXT].decode() for entry in entries),
        scores=tuple(
            struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
        ),
        types=tuple(entry.get(_TYPE, NORMAL) for entry in entries),
        adds_space=bool(normalizer.get(_DUMMY_PREFIX, 1)),
        unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
    )
    normal_pieces = {
        piece
        for piece, piece_type in zip(model.pieces, model.types)
        if piece_type == NORMAL
    }
    unsupported = {
        "is not of the merge type": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
        "has no byte fallback": not trainer.get(_BYTE_FALLBACK),
        "normalises characters": normalizer.get(_CHARACTER_MAP),
        "removes extra spaces": normalizer.get(_REMOVE_EXTRA_SPACES, 1),
        "does not mark spaces before words": trainer.get(_SPACE_AS_SUFFIX)
        or not normalizer.get(_ESCAPE_SPACES, 1),
        "has user-defined or unused pieces": set(model.types)
        - {NORMAL, UNKNOWN, CONTROL, BYTE},
        "has pieces with characters that are no pieces": set("".join(normal_pieces))
        - normal_pieces,
    }
    if reasons := [reason for reason, applies in unsupported.items() if applies]:
        raise ValueError(f"the model {path} {' and '.join(reasons)}")
    return model
