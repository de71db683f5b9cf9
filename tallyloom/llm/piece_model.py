"""Vocabulary loading and BPE adjacency checks for SentencePiece models (Kudo and Richardson, 2018)."""

from __future__ import annotations

import math
import os
import struct
from collections import defaultdict
from dataclasses import dataclass, field
from itertools import pairwise
from pathlib import Path

DEFAULT_MODEL = "piece_bpe_32k.model"

# Field numbers and enum values from the model file's protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _TYPE = 1, 2, 3
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_MODEL_TYPE, _WHITESPACE_AS_SUFFIX = 3, 24
_UNIGRAM, _BPE = 1, 2
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_REMOVE_WHITESPACE = 4
# SentencePiece's whitespace marker and unknown-token placeholder.
_SPACE_MARK, _UNKNOWN_TEXT = "▁", " ⁇ "


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary. ``surfaces`` maps ids to decoded bytes; ``ids`` maps matchable pieces to ids."""

    surfaces: list[bytes]
    scores: list[float]
    ids: dict[str, int]
    byte_ids: list[int]
    unknown_id: int
    merges_pairs: bool
    prefix: str
    _steps: dict[int, list[tuple[str, str, float]]] = field(
        default_factory=dict, repr=False, compare=False
    )

    def may_follow(self, left: int, right: int) -> bool:
        """Return whether BPE encodes the concatenated text of two pieces as exactly those pieces.

        ``left`` is -1 if there is no preceding piece. A sequence of pieces is the byte-pair encoding of its text
        if and only if this holds for all adjacent pairs. The merges of both pieces are replayed in score order,
        leftmost first on ties, to check whether a merge across the boundary would take priority.
        """
        right_steps = self._merge_steps(right)
        if left < 0 or not right_steps:
            return bool(right_steps)
        left_steps = self._merge_steps(left)
        i = j = 0
        while True:
            (_, inner_left, left_score), (inner_right, _, right_score) = (
                left_steps[i],
                right_steps[j],
            )
            boundary_score = self._score(inner_left + inner_right)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            i, j = (i + 1, j) if left_score >= right_score else (i, j + 1)

    def _merge_steps(self, piece: int) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, next merge score) per merge step; empty if BPE never forms the piece."""
        if piece not in self._steps:
            symbols = list(self.surfaces[piece].decode())
            steps = []
            while any(a + b in self.ids for a, b in pairwise(symbols)):
                scores = [self._score(a + b) for a, b in pairwise(symbols)]
                best_index = scores.index(max(scores))
                steps.append((symbols[0], symbols[-1], scores[best_index]))
                symbols[best_index : best_index + 2] = [
                    symbols[best_index] + symbols[best_index + 1]
                ]
            self._steps[piece] = (
                [*steps, (symbols[0], symbols[0], -math.inf)]
                if len(symbols) == 1
                else []
            )
        return self._steps[piece]

    def _score(self, text: str) -> float:
        return self.scores[self.ids[text]] if text in self.ids else -math.inf


def load_piece_model(path: str | None = None) -> PieceModel:
    """Load a local model file, defaulting to ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory.

    Only lossless BPE and unigram models are supported: they must use byte fallback and no normalisation.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("pass the path of a SentencePiece model, or set TOKENIZER_DIR")
    model = _parse_protobuf_fields(
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
    )
    trainer, normalizer = (
        _parse_singular_fields(b"".join(model[section]))
        for section in (_TRAINER, _NORMALIZER)
    )
    pieces = [_parse_singular_fields(piece) for piece in model[_PIECES]]
    texts = [piece[_TEXT].decode().replace(_SPACE_MARK, " ") for piece in pieces]
    ids_by_type = defaultdict(list)
    for piece_id, piece in enumerate(pieces):
        ids_by_type[piece.get(_TYPE, _NORMAL)].append(piece_id)
    ids = {texts[piece_id]: piece_id for piece_id in ids_by_type[_NORMAL]}

    model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
    if model_type not in (_UNIGRAM, _BPE) or trainer.get(_WHITESPACE_AS_SUFFIX):
        raise ValueError(
            "only BPE and unigram models that put spaces before words are supported"
        )
    if (
        normalizer.get(_CHARACTER_MAP)
        or normalizer.get(_REMOVE_WHITESPACE, True)
        or len(ids_by_type[_BYTE]) != 256
    ):
        raise ValueError(
            "the model is lossy: it normalises text or has no byte fallback"
        )
    if (
        ids_by_type.keys() - {_NORMAL, _UNKNOWN, _CONTROL, _BYTE}
        or not set("".join(ids)) <= ids.keys()
    ):
        raise ValueError(
            "the model has user-defined or unused pieces, or pieces with characters that it lacks"
        )

    byte_ids = sorted(ids_by_type[_BYTE], key=texts.__getitem__)
    special_surfaces = {
        piece_id: bytes([value]) for value, piece_id in enumerate(byte_ids)
    }
    special_surfaces |= dict.fromkeys(ids_by_type[_CONTROL], b"") | dict.fromkeys(
        ids_by_type[_UNKNOWN], _UNKNOWN_TEXT.encode()
    )
    return PieceModel(
        surfaces=[
            special_surfaces.get(piece_id, text.encode())
            for piece_id, text in enumerate(texts)
        ],
        scores=[
            struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces
        ],
        ids=ids,
        byte_ids=byte_ids,
        unknown_id=ids_by_type[_UNKNOWN][0],
        merges_pairs=model_type == _BPE,
        prefix=" " if normalizer.get(_DUMMY_PREFIX, True) else "",
    )


def _parse_singular_fields(message: bytes) -> dict[int, int | bytes]:
    return {
        field_number: values[-1]
        for field_number, values in _parse_protobuf_fields(message).items()
    }


def _parse_protobuf_fields(message: bytes) -> defaultdict[int, list]:
    """Parse a protobuf message into lists of values by field number: integers for varints, otherwise bytes."""
    fields, offset = defaultdict(list), 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        fields[field_number].append(value)
    return fields


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] >= 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
