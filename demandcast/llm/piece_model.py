"""Parse the vocabulary and settings from a SentencePiece model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO
from pathlib import Path

SPACE_MARK = "▁"

# Piece types, the model type and field numbers from the public sentencepiece_model.proto.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_BPE_MODEL_TYPE = 2
_MODEL_PIECES = 1
_MODEL_TRAINER = 2
_MODEL_NORMALIZER = 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_KIND = 1, 2, 3
_TRAINER_TYPE = 3
_TRAINER_SPACE_AS_SUFFIX = 24
_TRAINER_BYTE_FALLBACK = 35
_TRAINER_END_ID, _TRAINER_UNKNOWN_SURFACE = 42, 44
_NORMALIZER_RULES = 2
_NORMALIZER_DUMMY_PREFIX = 3
_NORMALIZER_SQUEEZES_SPACES = 4
_NORMALIZER_MARKS_SPACES = 5


@dataclass(frozen=True)
class PieceModel:
    """A BPE vocabulary: each piece's surface bytes, merge score and type, indexed by token id."""

    surfaces: tuple[bytes, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    end_id: int

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a local model file. Raise ``ValueError`` for unsupported settings that would change the token ids."""
        fields = list(_fields(Path(path).read_bytes()))
        trainer = dict(_fields(dict(fields).get(_MODEL_TRAINER, b"")))
        normalizer = dict(_fields(dict(fields).get(_MODEL_NORMALIZER, b"")))
        pieces = [
            dict(_fields(value))
            for field_number, value in fields
            if field_number == _MODEL_PIECES
        ]
        kinds = tuple(piece.get(_PIECE_KIND, NORMAL) for piece in pieces)
        requirements = {
            "merge-type (BPE) pieces": trainer.get(_TRAINER_TYPE) == _BPE_MODEL_TYPE,
            "byte fallback": trainer.get(_TRAINER_BYTE_FALLBACK),
            "no user-defined or unused pieces": set(kinds)
            <= {NORMAL, UNKNOWN, CONTROL, BYTE},
            "identity normalization": not normalizer.get(_NORMALIZER_RULES),
            "runs of spaces kept": not normalizer.get(
                _NORMALIZER_SQUEEZES_SPACES, True
            ),
            "marked spaces": normalizer.get(_NORMALIZER_MARKS_SPACES, True),
            "a dummy prefix": normalizer.get(_NORMALIZER_DUMMY_PREFIX, True),
            "spaces that lead their words": not trainer.get(_TRAINER_SPACE_AS_SUFFIX),
        }
        if unmet := [
            requirement for requirement, is_met in requirements.items() if not is_met
        ]:
            raise ValueError(f"{path} must be a model with {', '.join(unmet)}")
        unknown_surface = trainer.get(_TRAINER_UNKNOWN_SURFACE, " ⁇ ".encode())
        surfaces = tuple(
            _piece_to_bytes(piece[_PIECE_TEXT], kind, unknown_surface)
            for piece, kind in zip(pieces, kinds)
        )
        scores = tuple(
            struct.unpack("<f", piece.get(_PIECE_SCORE, bytes(4)))[0]
            for piece in pieces
        )
        return cls(surfaces, scores, kinds, trainer.get(_TRAINER_END_ID, 2))


def _piece_to_bytes(text: bytes, kind: int, unknown_surface: bytes) -> bytes:
    if kind == BYTE:
        return bytes([int(text.strip(b"<>"), 16)])
    return {UNKNOWN: unknown_surface, CONTROL: b""}.get(
        kind, text.replace(SPACE_MARK.encode(), b" ")
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    stream = BytesIO(message)

    def read_varint() -> int:
        (byte,) = stream.read(1)
        return byte if byte < 128 else byte & 127 | read_varint() << 7

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        yield field_number, (
            read_varint()
            if wire_type == 0
            else stream.read({1: 8, 5: 4}.get(wire_type) or read_varint())
        )
