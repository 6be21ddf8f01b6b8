"""Parse the vocabulary from a SentencePiece model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass

# Field numbers and enum values of SentencePiece's ModelProto message.
_PIECES, _TRAINER, _NORMALISER, _DENORMALISER = 1, 2, 3, 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX, _BYTE_FALLBACK = 3, 24, 35
_BEGIN_ID, _END_ID, _UNKNOWN_TEXT = 41, 42, 44
_CHARACTER_MAP, _LEADING_SPACE, _SQUEEZE_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_BPE_MODEL_TYPE = 2

SPACE_MARK = "▁"


@dataclass(frozen=True)
class PieceModel:
    """A BPE model with byte fallback. Pieces store plain spaces instead of ``SPACE_MARK``.

    ``surfaces`` maps each token id to its decoded bytes, ``scores`` maps each normal piece's id to
    its merge priority, and ``byte_ids`` maps each byte value to its fallback token id.
    """

    surfaces: list[bytes]
    scores: dict[int, float]
    byte_ids: list[int]
    begin_id: int | None
    end_id: int | None
    adds_leading_space: bool

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a ``.model`` file. Raise ValueError if its encoding cannot be reproduced exactly."""
        fields = list(_iter_protobuf_fields(content))
        sections = dict(fields)
        trainer, normaliser, denormaliser = (
            dict(_iter_protobuf_fields(sections.get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALISER, _DENORMALISER)
        )
        _require_supported(trainer, normaliser, denormaliser)

        surfaces, scores, byte_ids = [], {}, [0] * 256
        pieces = (
            dict(_iter_protobuf_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        )
        for piece_id, piece in enumerate(pieces):
            piece_type = piece.get(_KIND, _NORMAL)
            if piece_type == _NORMAL:
                surfaces.append(piece[_TEXT].replace(SPACE_MARK.encode(), b" "))
                (scores[piece_id],) = struct.unpack("<f", piece.get(_SCORE, bytes(4)))
            elif piece_type == _BYTE:
                value = int(piece[_TEXT][1:-1], 16)
                surfaces.append(bytes([value]))
                byte_ids[value] = piece_id
            elif piece_type == _UNKNOWN:
                surfaces.append(trainer.get(_UNKNOWN_TEXT, " ⁇ ".encode()))
            elif piece_type == _CONTROL:
                surfaces.append(b"")
            else:
                raise ValueError(
                    "Models with user-defined or unused pieces are not supported"
                )

        special_ids = (trainer.get(_BEGIN_ID, 1), trainer.get(_END_ID, 2))
        begin_id, end_id = (
            token_id if token_id < len(surfaces) else None for token_id in special_ids
        )
        adds_leading_space = bool(normaliser.get(_LEADING_SPACE, True))
        return cls(surfaces, scores, byte_ids, begin_id, end_id, adds_leading_space)


def _require_supported(trainer: dict, normaliser: dict, denormaliser: dict) -> None:
    if trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE or not trainer.get(_BYTE_FALLBACK):
        raise ValueError("Only BPE models with byte fallback are supported")
    rewrites_text = (
        normaliser.get(_CHARACTER_MAP)
        or denormaliser.get(_CHARACTER_MAP)
        or normaliser.get(_SQUEEZE_SPACES, True)
        or not normaliser.get(_ESCAPE_SPACES, True)
        or trainer.get(_SPACE_AS_SUFFIX)
    )
    if rewrites_text:
        raise ValueError("Only models with the identity normaliser are supported")


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, raw value) pairs from a Protocol Buffers message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        for byte in message[position : position + 10]:
            position += 1
            value |= (byte & 0x7F) << shift
            shift += 7
            if byte < 0x80:
                return value
        raise ValueError("This is not a SentencePiece model")

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            position += size
            yield field_number, message[position - size : position]
