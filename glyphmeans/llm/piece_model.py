"""Parse a SentencePiece model file into lookup tables for encoding and decoding."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Field numbers and enum values from the model file's Protocol Buffers schema.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_TYPE = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP, _DUMMY_PREFIX, _SQUEEZE_SPACES = 2, 3, 4
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6

SPACE_MARK = "▁"
NO_MERGE_RANK = np.iinfo(np.int32).max


@dataclass(frozen=True)
class Merges:
    """BPE merge tables recording how each piece is built from its characters in isolation.

    Indexed by piece id and merge step, ``rank`` is the priority of the next merge, and ``first``
    and ``last`` are the ids of the leftmost and rightmost sub-pieces. ``pairs`` holds the sorted
    keys of piece pairs that concatenate to another piece, and ``pair_rank`` their merge priorities.
    """

    rank: np.ndarray
    first: np.ndarray
    last: np.ndarray
    pairs: np.ndarray
    pair_rank: np.ndarray


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary with space markers replaced by spaces. ``merges`` is None for unigram models."""

    surfaces: list[bytes]
    pieces: dict[str, int]
    scores: np.ndarray
    byte_ids: np.ndarray
    dummy_prefix: bool
    merges: Merges | None


def parse_model(content: bytes) -> PieceModel:
    """Parse a lossless BPE or unigram model: one with byte fallback and no normalisation."""
    fields = list(_iter_protobuf_fields(content))
    trainer, normaliser = (
        dict(_iter_protobuf_fields(dict(fields).get(field, b"")))
        for field in (_TRAINER, _NORMALISER)
    )
    surfaces = []
    pieces = {}
    scores = []
    byte_ids = {}
    for piece_id, entry in enumerate(
        dict(_iter_protobuf_fields(raw)) for field, raw in fields if field == _PIECES
    ):
        text = entry[_PIECE_TEXT].decode().replace(SPACE_MARK, " ")
        piece_type = entry.get(_PIECE_TYPE, _NORMAL)
        scores.append(struct.unpack("<f", entry.get(_PIECE_SCORE, bytes(4)))[0])
        if piece_type == _NORMAL:
            pieces[text] = piece_id
            surfaces.append(text.encode())
        elif piece_type == _BYTE:
            surfaces.append(bytes.fromhex(text[3:5]))
            byte_ids[surfaces[-1][0]] = piece_id
        elif piece_type in (_UNKNOWN, _CONTROL):
            surfaces.append(" ⁇ ".encode() if piece_type == _UNKNOWN else b"")
        else:
            raise ValueError(
                f"User-defined and unused pieces are not supported: {text!r}"
            )
    model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
    has_normalisation = normaliser.get(_CHARACTER_MAP) or normaliser.get(
        _SQUEEZE_SPACES, 1
    )
    if (
        has_normalisation
        or len(byte_ids) < 256
        or trainer.get(_SPACE_AS_SUFFIX)
        or model_type > _BPE
    ):
        raise ValueError(
            "Only BPE and unigram models with byte fallback and no normalising are supported"
        )
    scores = np.array(scores)
    merges = None
    if model_type == _BPE:
        merges, pieces = _replay_merges(pieces, scores)
    byte_to_id = np.array([byte_ids[value] for value in range(256)], np.int32)
    return PieceModel(
        surfaces,
        pieces,
        scores,
        byte_to_id,
        bool(normaliser.get(_DUMMY_PREFIX, 1)),
        merges,
    )


def _replay_merges(
    pieces: dict[str, int], scores: np.ndarray
) -> tuple[Merges, dict[str, int]]:
    """Return the BPE merge tables and the subset of pieces reachable through those merges."""
    priority = np.unique(-scores, return_inverse=True)[1]
    piece_ranks = {text: int(priority[piece_id]) for text, piece_id in pieces.items()}
    shape = len(scores), max(map(len, pieces))
    rank, (first, last) = np.full(shape, NO_MERGE_RANK, np.int32), np.zeros(
        (2, *shape), np.int32
    )
    pairs, reachable = {}, {}
    for text, piece_id in pieces.items():
        for split in range(1, len(text)):
            if text[:split] in pieces and text[split:] in pieces:
                pairs[pieces[text[:split]] * len(scores) + pieces[text[split:]]] = (
                    piece_ranks[text]
                )
        symbols = list(text)
        for step in range(len(text)):
            first[piece_id, step], last[piece_id, step] = (
                pieces[symbols[0]],
                pieces[symbols[-1]],
            )
            merge_ranks = [
                piece_ranks.get(left + right, NO_MERGE_RANK)
                for left, right in zip(symbols, symbols[1:])
            ]
            rank[piece_id, step] = best_rank = min(merge_ranks, default=NO_MERGE_RANK)
            if best_rank == NO_MERGE_RANK:
                break
            i = merge_ranks.index(best_rank)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        if len(symbols) == 1:
            reachable[text] = piece_id
    keys, ranks = np.array(
        [*sorted(pairs.items()), (len(scores) ** 2, NO_MERGE_RANK)]
    ).T
    return Merges(rank, first, last, keys.copy(), ranks.copy()), reachable


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) for each field in a protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 127) << shift, shift + 7
            if byte < 128:
                return value

    while offset < len(message):
        field, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field, read_varint()
        elif wire_type in (1, 2, 5):
            size = read_varint() if wire_type == 2 else 8 if wire_type == 1 else 4
            yield field, message[offset : offset + size]
            offset += size
        else:
            raise ValueError("This is not a SentencePiece model file")
