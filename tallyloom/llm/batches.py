"""Utilities for processing texts in size-bounded chunks within a task.

Texts are never split across chunks, so task memory scales with the larger of ``CHUNK_BYTES`` and the longest text.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from tallyloom.llm.columns import sanitize_text

CHUNK_BYTES = 2 << 20
MAX_PARTIAL_BYTES = 12 << 20


def map_text_batches(
    docs: DataFrame, text: str, schema: str, compute: Callable[[pa.Array], Sequence]
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to each chunk of texts. Null text is treated as empty."""
    result_schema = StructType.fromDDL(schema)
    names = result_schema.names

    @arrow_udf(result_schema)
    def map_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunk_slices(texts):
                yield pa.StructArray.from_arrays(compute(texts[chunk]), names)
            _release_memory()

    tmp_col = f"found_{uuid.uuid4().hex}"
    return (
        docs.withColumn(tmp_col, map_chunks(sanitize_text(text)))
        .drop(*names)
        .select("*", f"{tmp_col}.*")
        .drop(tmp_col)
    )


def chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of at most ``max_bytes``. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words in text order: ``ids`` index ``vocabulary``, and text ``i`` has ``counts[i]`` words."""

    vocabulary: pa.Array
    ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def from_lists(cls, lists: pa.ListArray) -> TokenizedTexts:
        words = lists.flatten()
        non_empty = pc.binary_length(words).to_numpy() > 0
        encoded = pc.dictionary_encode(
            words if non_empty.all() else words.filter(non_empty)
        )
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            segment_sums(non_empty, lists.value_lengths().to_numpy()),
        )

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters and tokenise on ASCII whitespace."""
    return TokenizedTexts.from_lists(pc.ascii_split_whitespace(pc.ascii_lower(texts)))


def split_words_by_pattern(texts: pa.Array, separator: str) -> TokenizedTexts:
    """Lowercase the texts and tokenise on whitespace and the ``separator`` regex.

    Regex splitting is slower than whitespace splitting, so it runs only once per distinct whitespace-delimited token.
    """
    tokens = split_words(texts)
    subtokens = TokenizedTexts.from_lists(
        pc.split_pattern_regex(pc.utf8_lower(tokens.vocabulary), separator)
    )
    lengths = subtokens.counts[tokens.ids]
    ids = subtokens.ids[
        expand_ranges(lengths_to_offsets(subtokens.counts)[tokens.ids], lengths)
    ]
    return TokenizedTexts(
        subtokens.vocabulary, ids, segment_sums(lengths, tokens.counts)
    )


def padded(strings: pa.Array, prefix: str, suffix: str) -> pa.Array:
    """Add ``prefix`` and ``suffix`` to each string."""
    left, right, separator = (
        pa.scalar(value, strings.type) for value in (prefix, suffix, "")
    )
    return pc.binary_join_element_wise(left, strings, right, separator)


def utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets into that buffer."""
    binary = strings.cast(pa.large_binary())
    if not len(binary):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def array_from_bytes(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType = pa.string()
) -> pa.Array:
    """Build an Arrow array from bytes and offsets without copying the bytes. Inverse of :func:`utf8_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def lookup_indices(
    values: pa.Array | np.ndarray, known: pa.Array | np.ndarray
) -> np.ndarray:
    """Return the index of each value in ``known``, or -1 if not found."""
    return (
        pc.index_in(values, value_set=pa.array(known))
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``start .. start + length - 1`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each consecutive segment of ``values``. Empty segments sum to 0."""
    sums = np.zeros(len(lengths), np.result_type(values, np.int64))
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][non_empty], dtype=sums.dtype
    )
    return sums


def partial_counts(tables: Iterable[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate ``count`` by all other columns within a memory limit to reduce shuffle volume."""
    buffer: list[pa.Table] = []
    for table in tables:
        buffer.append(table)
        if sum(part.nbytes for part in buffer) > MAX_PARTIAL_BYTES:
            buffer = [_merge_counts(buffer)]
            if buffer[0].nbytes > MAX_PARTIAL_BYTES * 3 // 4:
                yield from buffer.pop().to_batches()
    if buffer:
        yield from _merge_counts(buffer).to_batches()


def _merge_counts(tables: list[pa.Table]) -> pa.Table:
    keys = [name for name in tables[0].column_names if name != "count"]
    sums = (
        pa.concat_tables(tables)
        .group_by(keys, use_threads=False)
        .aggregate([("count", "sum")])
    )
    _release_memory()
    return sums.select([*keys, "count_sum"]).rename_columns([*keys, "count"])


def _release_memory() -> None:
    """Release freed memory retained by Arrow's pool so that NumPy or a reused worker's next task can use it."""
    pa.default_memory_pool().release_unused()
