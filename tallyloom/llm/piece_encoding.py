"""SentencePiece encoding (by suffix-array matching) and decoding.

Each batch is split at boundaries that no piece can span, and its distinct segments are concatenated. The suffixes
of that text are sorted, and two binary searches per piece locate its occurrences. Sorted by position, these form
the edges of a lattice, which are relaxed in a single pass. For a unigram model this finds the best-scoring path.
For a BPE model an edge is valid only if merging could produce it after the preceding piece, so the only remaining
path is the BPE tokenization.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tallyloom.llm import batches
from tallyloom.llm.columns import named
from tallyloom.llm.piece_model import PieceModel

INDEX_BYTES = 1 << 18
MAX_REMEMBERED_BYTES = 8 << 20
_MAX_CACHED_PAIRS = 1 << 17
# Sentinel bytes that never occur in UTF-8: one separates segments, the other sorts after any continuation of a piece.
_SEPARATOR, _HIGHEST = b"\xfe", b"\xff"


def encode_pieces(docs: DataFrame, model: PieceModel, text: str = "text") -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip``, which is true if the ids decode to the original text.

    The ids match the SentencePiece library's, without BOS and EOS tokens. The only difference is a literal U+2581,
    which the library treats as a space but is encoded with byte fallback here. Rows are encoded independently and
    without truncation. Null and empty texts produce no ids. Empty input returns an empty result.
    """
    codec = PieceCodec(model)

    def encode(texts: pa.Array) -> tuple:
        ids = codec.encode(texts)
        return (
            ids,
            ids.value_lengths().cast(pa.int64()),
            pc.equal(codec.decode(ids), texts),
        )

    return batches.map_text_batches(
        docs, text, "token_ids array<int>, n_tokens long, round_trip boolean", encode
    )


def decode_pieces(
    docs: DataFrame, model: PieceModel, token_ids: str = "token_ids", text: str = "text"
) -> DataFrame:
    """Decode arrays of token ids into the ``text`` column. A null array is treated as empty.

    Control pieces decode to an empty string, null and unknown ids to the model's unknown-token placeholder, and
    invalid UTF-8 bytes to the replacement character.
    """
    codec = PieceCodec(model)

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return codec.decode(ids)

    return docs.withColumn(text, decode(named(token_ids)))


class PieceCodec:
    """Per-task encoder and decoder, with a bounded cache of segments from earlier batches."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._surfaces = pa.array(model.surfaces, pa.binary())
        self._lengths = pc.binary_length(self._surfaces).to_numpy()
        self._pieces = np.array(
            sorted(model.ids.values(), key=model.surfaces.__getitem__), np.int32
        )
        patterns = [model.surfaces[piece] for piece in self._pieces]
        self._upper_bounds = np.array([pattern + _HIGHEST for pattern in patterns])
        self._lower_bounds = np.array(patterns, self._upper_bounds.dtype)

        # A pair of adjacent bytes can be split if the second starts a character and no piece contains the pair.
        self._cuttable = np.arange(1 << 16) & 0xC0 != 0x80
        self._cuttable[
            _byte_pairs(np.frombuffer(_SEPARATOR.join(patterns), np.uint8))
        ] = False
        self._known = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        prefixed_texts = pc.if_else(
            pc.equal(texts, ""), texts, batches.padded(texts, self._model.prefix, "")
        )
        data, text_starts = batches.utf8_bytes(prefixed_texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuttable[_byte_pairs(data)]
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = pc.dictionary_encode(
            batches.array_from_bytes(data, boundaries, pa.binary())
        )
        ids = self._segment_ids(segments.dictionary).take(segments.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(boundaries, text_starts)), ids.values
        )

    def decode(self, lists: pa.ListArray) -> pa.Array:
        ids = lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._model.unknown_id
        )
        data, piece_starts = batches.utf8_bytes(self._surfaces.take(ids))
        text_starts = piece_starts[
            batches.lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
        ]
        texts = batches.array_from_bytes(data, text_starts, pa.binary()).to_pylist()
        return pa.array(
            [
                text.decode(errors="replace").removeprefix(self._model.prefix)
                for text in texts
            ],
            pa.string(),
        )

    def _segment_ids(self, segments: pa.Array) -> pa.ListArray:
        cache_indices = batches.lookup_indices(segments, self._known)
        uncached = segments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(uncached))
        path = np.array(
            self._best_path(_SEPARATOR.join([*uncached.to_pylist(), b""])), np.int32
        )
        separators = np.flatnonzero(path == self._model.byte_ids[_SEPARATOR[0]])
        offsets = np.concatenate([[0], separators - np.arange(len(uncached))]).astype(
            np.int32
        )
        ids = pa.concat_arrays(
            [
                self._known_ids,
                pa.ListArray.from_arrays(offsets, np.delete(path, separators)),
            ]
        )
        if self._known.nbytes + uncached.nbytes <= MAX_REMEMBERED_BYTES:
            self._known, self._known_ids = (
                pa.concat_arrays([self._known, uncached]),
                ids,
            )
        return ids.take(cache_indices)

    def _edges(self, text: bytes) -> Iterator[tuple[int, int, int]]:
        """Yield every piece occurrence as ``(start, end, id)``, ordered by start offset.

        The text is indexed one block at a time, and suffixes are compared only up to the longest piece's length.
        """
        key_dtype = self._upper_bounds.dtype
        suffixes = np.ndarray(
            len(text), key_dtype, text + _SEPARATOR * key_dtype.itemsize, strides=1
        )
        for block_start in range(0, len(text), INDEX_BYTES):
            block = suffixes[block_start : block_start + INDEX_BYTES].copy()
            suffix_array = np.argsort(block)
            sorted_suffixes = block[suffix_array]
            range_starts = np.searchsorted(sorted_suffixes, self._lower_bounds)
            match_counts = (
                np.searchsorted(sorted_suffixes, self._upper_bounds) - range_starts
            )
            positions = (
                block_start
                + suffix_array[batches.expand_ranges(range_starts, match_counts)]
            )
            occurrences = np.sort(
                positions << 32 | np.repeat(self._pieces, match_counts)
            )
            starts = occurrences >> 32
            pieces = occurrences & 0xFFFFFFFF
            yield from zip(
                *map(memoryview, (starts, starts + self._lengths[pieces], pieces)),
                strict=True,
            )

    def _best_path(self, text: bytes) -> list[int]:
        """Find the Viterbi path: relax the edges in order, then backtrack. Unmatched bytes use byte fallback."""
        model, may_follow = self._model, self._may_follow
        scores = [0.0] * len(model.scores) if model.merges_pairs else model.scores
        best_score = memoryview(np.zeros(len(text) + 1))
        last_piece = memoryview(np.full(len(text) + 1, -1, np.int32))
        for start, end, piece in self._edges(text):
            score = best_score[start] + scores[piece]
            if (last_piece[end] < 0 or score > best_score[end]) and may_follow(
                last_piece[start], piece
            ):
                best_score[end], last_piece[end] = score, piece

        path, end = [], len(text)
        while end:
            piece = (
                last_piece[end]
                if last_piece[end] >= 0
                else model.byte_ids[text[end - 1]]
            )
            path.append(piece)
            end -= len(model.surfaces[piece])
        return path[::-1]

    @cached_property
    def _may_follow(self) -> Callable[[int, int], bool]:
        if self._model.merges_pairs:
            return lru_cache(_MAX_CACHED_PAIRS)(self._model.may_follow)
        return lambda left, right: True


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]
