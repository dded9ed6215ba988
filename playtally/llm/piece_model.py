"""Parse the vocabulary and settings from a SentencePiece model file (a Protocol Buffers message)."""

import struct
from collections.abc import Iterator
from typing import NamedTuple

# The symbol that represents a space within a piece.
SPACE_MARK = "▁"

# Piece types, the BPE model type and field numbers, as defined by the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_BPE_MODEL_TYPE = 2
_PIECE, _TRAINER, _NORMALIZER, _DENORMALIZER = 1, 2, 3, 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX, _BYTE_FALLBACK, _BEGIN_ID, _END_ID, _UNKNOWN_TEXT = (
    3,
    24,
    35,
    41,
    42,
    44,
)
_CHARACTER_MAP, _LEADING_SPACE, _SQUEEZE_SPACES, _MARK_SPACES = 2, 3, 4, 5
_FIXED_WIDTHS = {1: 8, 5: 4}


class PieceModel(NamedTuple):
    """Piece texts, scores and types, indexed by id. If `leading_space` is set, a space is prepended before encoding."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    begin_id: int
    end_id: int
    leading_space: bool
    unknown_text: str

    def byte_ids(self) -> dict[int, int]:
        """Map each byte value to the id of its byte-fallback piece, such as <0x0A>."""
        return {
            int(self.pieces[piece_id][1:-1], 16): piece_id
            for piece_id, kind in enumerate(self.kinds)
            if kind == BYTE
        }


def parse_model(content: bytes) -> PieceModel:
    """Parse a BPE model with byte fallback and no text normalization. Raise ValueError for any other model."""
    fields = list(_fields(content))
    entries = [
        dict(_fields(value)) for field_number, value in fields if field_number == _PIECE
    ]
    trainer, normalizer, denormalizer = (
        dict(
            _fields(
                b"".join(
                    value
                    for field_number, value in fields
                    if field_number == spec_field
                )
            )
        )
        for spec_field in (_TRAINER, _NORMALIZER, _DENORMALIZER)
    )
    model = PieceModel(
        pieces=tuple(entry[_TEXT].decode() for entry in entries),
        scores=tuple(
            struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
        ),
        kinds=tuple(entry.get(_KIND, NORMAL) for entry in entries),
        begin_id=trainer.get(_BEGIN_ID, 1),
        end_id=trainer.get(_END_ID, 2),
        leading_space=bool(normalizer.get(_LEADING_SPACE, True)),
        unknown_text=trainer.get(_UNKNOWN_TEXT, " ⁇ ".encode()).decode(),
    )
    checks = {
        "is not of the merge type": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
        "does not fall back on bytes": not trainer.get(_BYTE_FALLBACK),
        "rewrites characters": normalizer.get(_CHARACTER_MAP)
        or denormalizer.get(_CHARACTER_MAP),
        "drops spaces": normalizer.get(_SQUEEZE_SPACES, True),
        "puts no space mark before words": trainer.get(_SPACE_AS_SUFFIX)
        or not normalizer.get(_MARK_SPACES, True),
        "has user-defined or unused pieces": set(model.kinds)
        - {NORMAL, UNKNOWN, CONTROL, BYTE},
        "lacks a begin or end piece": max(model.begin_id, model.end_id) >= len(entries),
    }
    if errors := [reason for reason, failed in checks.items() if failed]:
        raise ValueError(f"cannot use a model that {' and '.join(errors)}")
    return model


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    position = 0

    def read_varint() -> int:
        nonlocal position
        start = position
        while message[position] & 0x80:
            position += 1
        position += 1
        return sum(
            (byte & 0x7F) << 7 * i for i, byte in enumerate(message[start:position])
        )

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            width = _FIXED_WIDTHS.get(wire_type) or read_varint()
            position += width
            yield field_number, message[position - width : position]
