"""Parse the vocabulary and options from a SentencePiece model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO

# Piece type and model type enum values from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model's pieces, scores and piece types, indexed by piece ID."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    is_bpe: bool
    adds_space: bool
    unknown_text: str

    @classmethod
    def parse(cls, content: bytes) -> PieceModel:
        """A unigram or BPE model. One with user-defined or unused pieces is refused."""
        fields = list(_fields(content))
        entries = [dict(_fields(value)) for number, value in fields if number == 1]
        trainer, normalizer = (
            dict(_fields(dict(fields).get(number, b""))) for number in (2, 3)
        )
        kinds = [entry.get(3, NORMAL) for entry in entries]
        if trainer.get(3, _UNIGRAM) not in (_UNIGRAM, _BPE) or trainer.get(24):
            raise ValueError(
                "only unigram and BPE models with leading spaces are supported"
            )
        if not set(kinds) <= {NORMAL, UNKNOWN, CONTROL, BYTE}:
            raise ValueError(
                "models with user-defined or unused pieces are not supported"
            )
        return cls(
            pieces=[entry[1].decode() for entry in entries],
            scores=[
                struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries
            ],
            kinds=kinds,
            is_bpe=trainer.get(3) == _BPE,
            adds_space=bool(normalizer.get(3, True)),
            unknown_text=trainer.get(44, " ⁇ ".encode()).decode(),
        )

    def ids_of(self, kind: int) -> dict[str, int]:
        """Return a piece-to-ID mapping for all pieces of the given type."""
        return {
            self.pieces[i]: i
            for i, piece_kind in enumerate(self.kinds)
            if piece_kind == kind
        }


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a serialized protobuf message."""
    stream = BytesIO(message)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == 0:
            yield field_number, _read_varint(stream)
        else:
            yield field_number, stream.read(
                {1: 8, 5: 4}.get(wire_type) or _read_varint(stream)
            )


def _read_varint(stream: BytesIO) -> int:
    byte = stream.read(1)[0]
    return byte if byte < 128 else byte - 128 + (_read_varint(stream) << 7)
