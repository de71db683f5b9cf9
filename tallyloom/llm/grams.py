"""Distributed n-gram counting and lookup over symbol sequences of any total size.

Sequences are arrays of 64-bit symbols terminated by ``END_SYMBOL``. When concatenated, the preceding ``END_SYMBOL``
marks the start of a sequence, and no n-gram extends past it. DataFrames store sequences and n-grams as raw bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, desc, lit, pmod, xxhash64

from tallyloom.llm import batches
from tallyloom.operators.partitioning import shuffle_partition_count, union_all
from tallyloom.sources.workspace import materialize

SYMBOL_DTYPE = np.dtype("<i8")
END_SYMBOL = 0
MAX_HOT_NGRAMS = 1 << 17
MAX_SIEVE_WORDS = 1 << 21
MIN_POSITIONS_PER_PASS = 1 << 25
_MAX_PASSES = 4
_POSITIONS_PER_BUCKET = 1 << 19
_WEIGHTS_PER_BUCKET = 1 << 16
_REBATCH_BYTES = 8 << 20
# Smaller than any valid symbol, so it can safely pad shorter n-grams to a fixed width.
_PAD = -2


class NgramBloomFilter:
    """Blocked Bloom filter over a materialised ``gram`` column. No false negatives, so overfilling only costs time."""

    def __init__(self, ngrams: DataFrame):
        n_words = min(MAX_SIEVE_WORDS, ngrams.count() // 2 + 1)

        def compute_masks(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in record_batches:
                symbols, lengths = flatten_symbols(batch["gram"])
                for length in np.unique(lengths):
                    same_length_ngrams = symbols[
                        np.repeat(lengths == length, lengths)
                    ].reshape(-1, length)
                    yield pa.record_batch(
                        list(_bloom_indices_and_masks(same_length_ngrams, n_words)),
                        ["word", "bits"],
                    )

        masks_df = ngrams.select("gram").mapInArrow(
            compute_masks, "word long, bits long"
        )
        words = masks_df.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
        self._words = np.zeros(n_words, np.int64)
        self._words[words["word"].to_numpy()] = words["bits"].to_numpy()

    def passes(self, ngrams: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the rows of ``ngrams`` that the filter might contain."""
        word_indices, masks = _bloom_indices_and_masks(ngrams, len(self._words))
        return self._words[word_indices] & masks == masks


def flatten_symbols(sequences: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated symbols of all sequences and the length of each sequence."""
    data, offsets = batches.utf8_bytes(sequences)
    return data.view(SYMBOL_DTYPE), np.diff(offsets) // SYMBOL_DTYPE.itemsize


def find_frequent_ngrams(
    sequences: DataFrame,
    n_positions: int,
    length: int,
    min_count: int,
    lower_order_df: DataFrame,
) -> DataFrame:
    """Return ``(gram, count)`` for n-grams of ``length`` that occur at least ``min_count`` times in ``symbols``.

    A frequent n-gram starts and ends with frequent (n-1)-grams, which the materialised ``lower_order_df`` must contain.
    Most n-grams occur only once, so counts are shuffled as one block per hash bucket instead of one row per n-gram.
    """
    bloom_filter = NgramBloomFilter(lower_order_df)
    n_buckets = max(
        shuffle_partition_count(sequences.sparkSession),
        n_positions // _POSITIONS_PER_BUCKET,
    )

    def generate_candidates(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[np.ndarray]:
        for batch in record_batches:
            for chunk in batches.chunk_slices(batch["symbols"]):
                ngrams, in_bounds = _sliding_ngrams(
                    flatten_symbols(batch["symbols"][chunk])[0], length
                )
                suffix_matches = bloom_filter.passes(ngrams[:, 1:])
                yield ngrams[
                    in_bounds & suffix_matches & np.append(True, suffix_matches[:-1])
                ]

    def encode_partial_counts(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for ngrams in _rebatch_matrices(generate_candidates(record_batches)):
            yield _encode_blocks(
                np.column_stack(_merge_counts(ngrams, np.ones(len(ngrams), np.int64))),
                n_buckets,
            )

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        partial_counts = np.vstack(
            [_decode_block(block, length + 1) for block in bucket["block"]]
        )
        ngrams, counts = _merge_counts(partial_counts[:, :-1], partial_counts[:, -1])
        return pa.table(
            {
                "gram": _to_binary_array(ngrams[counts >= min_count]),
                "count": counts[counts >= min_count],
            }
        )

    blocks_df = sequences.select("symbols").mapInArrow(
        encode_partial_counts, "bucket long, block binary"
    )
    return blocks_df.groupBy("bucket").applyInArrow(
        aggregate_bucket, "gram binary, count long"
    )


def sum_sequence_weights(
    sequences: DataFrame, n_positions: int, weights: DataFrame, max_length: int
) -> DataFrame:
    """Sum n-gram weights per sequence ``number`` from a ``(gram, weight, count)`` table. Materialise both inputs first.

    The most frequent n-grams ship in the task closure. Others that pass the Bloom filter are shuffled in blocks to their
    hash buckets. The blocks are larger than the sequences, so large inputs are split by row across several passes.
    """
    bloom_filter = NgramBloomFilter(weights)
    top_ngrams = weights.orderBy(desc("count"), "gram").limit(MAX_HOT_NGRAMS).toArrow()
    hot_entries = _encode_weight_entries(
        top_ngrams["gram"].combine_chunks(), top_ngrams["weight"].to_numpy(), max_length
    )
    n_buckets = max(
        shuffle_partition_count(sequences.sparkSession),
        weights.count() // _WEIGHTS_PER_BUCKET,
    )
    n_passes = min(_MAX_PASSES, n_positions // MIN_POSITIONS_PER_PASS + 1)
    n_sum_buckets = n_positions // n_passes // _POSITIONS_PER_BUCKET + 1

    def encode_weights(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for entries in _rebatch_matrices(
            _encode_weight_entries(
                batch["gram"], batch["weight"].to_numpy(), max_length
            )
            for batch in record_batches
        ):
            yield _encode_blocks(entries, n_buckets)

    def sum_hot_and_yield_cold(
        batch: pa.RecordBatch, hot_table: _WeightTable, hot_sums: np.ndarray
    ) -> Iterator[np.ndarray]:
        for chunk in batches.chunk_slices(batch["symbols"]):
            symbols, lengths = flatten_symbols(batch["symbols"][chunk])
            sequence_ids = batch["number"][chunk].to_numpy()
            row_indices = np.repeat(np.arange(len(lengths)), lengths)
            for length in range(1, max_length + 1):
                ngrams, in_bounds = _sliding_ngrams(symbols, length)
                end_positions = np.flatnonzero(in_bounds & bloom_filter.passes(ngrams))
                lookups = np.full(
                    (len(end_positions), max_length + 1), _PAD, SYMBOL_DTYPE, order="F"
                )
                lookups[:, :length], lookups[:, -1] = (
                    ngrams[end_positions],
                    sequence_ids[row_indices[end_positions]],
                )
                hot_indices = hot_table.places(lookups[:, :-1])
                hot_sums[chunk] += np.bincount(
                    row_indices[end_positions],
                    hot_table.weights[hot_indices],
                    len(lengths),
                )
                yield lookups[hot_indices < 0]

    def encode_lookups(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        hot_table = _WeightTable(hot_entries)
        for batch in filter(len, record_batches):
            hot_sums = np.zeros(len(batch))
            for cold_lookups in _rebatch_matrices(
                sum_hot_and_yield_cold(batch, hot_table, hot_sums)
            ):
                yield _encode_blocks(cold_lookups, n_buckets)
            # Negative bucket ids mark partial sums already computed from the hot table.
            hot_sum_blocks = _encode_blocks(
                np.column_stack(
                    [batch["number"].to_numpy(), hot_sums.view(SYMBOL_DTYPE)]
                ),
                1,
            )
            yield hot_sum_blocks.set_column(
                0, "bucket", pa.array([-1 - abs(batch["number"][0].as_py())])
            )

    def resolve_lookups(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[np.ndarray]:
        blocks = (
            row for batch in record_batches for row in zip(*batch.columns, strict=True)
        )
        table_bucket = None
        table = None
        for (bucket, is_lookup), group in groupby(
            blocks, lambda row: (row[0].as_py(), row[2].as_py())
        ):
            matrices = (
                _decode_block(block, 2 if bucket < 0 else max_length + 1)
                for _, block, _ in group
            )
            if bucket < 0:
                yield from matrices
            elif not is_lookup:
                table_bucket = bucket
                table = _WeightTable(np.vstack(list(matrices)))
            elif bucket == table_bucket:
                for lookups in _rebatch_matrices(matrices):
                    sequence_ids, sums = _sum_by_key(
                        lookups[:, -1], table.weights[table.places(lookups[:, :-1])]
                    )
                    yield np.column_stack([sequence_ids, sums.view(SYMBOL_DTYPE)])

    def compute_partial_sums(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for partial_sums in _rebatch_matrices(resolve_lookups(record_batches)):
            sequence_ids, sums = _sum_by_key(
                partial_sums[:, 0], partial_sums[:, 1].view(float)
            )
            yield _encode_blocks(
                np.column_stack([sequence_ids, sums.view(SYMBOL_DTYPE)]), n_sum_buckets
            )

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        partial_sums = np.vstack([_decode_block(block, 2) for block in bucket["block"]])
        return pa.table(
            list(_sum_by_key(partial_sums[:, 0], partial_sums[:, 1].view(float))),
            ["number", "weight"],
        )

    def run_pass(pass_index: int) -> DataFrame:
        shard_df = sequences.where(
            pmod(xxhash64("number"), n_passes) == pass_index
        ).select("number", "symbols")
        blocks_df = union_all(
            df.mapInArrow(encoder, "bucket long, block binary").withColumn(
                "asks", lit(encoder is encode_lookups)
            )
            for df, encoder in (
                (weights.select("gram", "weight"), encode_weights),
                (shard_df, encode_lookups),
            )
        )
        partitioned_df = blocks_df.repartition("bucket").sortWithinPartitions(
            "bucket", "asks"
        )
        partial_sums_df = partitioned_df.mapInArrow(
            compute_partial_sums, "bucket long, block binary"
        )
        return materialize(
            partial_sums_df.groupBy("bucket").applyInArrow(
                aggregate_bucket, "number long, weight double"
            )
        )

    return union_all(map(run_pass, range(n_passes)))


class _WeightTable:
    """Weight lookup table for distinct padded n-grams. ``weights`` has an extra trailing 0 for unknown n-grams."""

    def __init__(self, entries: np.ndarray):
        self._grams = np.asfortranarray(entries[:, :-1])
        self._seed = 1
        self.weights = np.append(entries[:, -1].view(float), 0.0)
        while not (index := pd.Index(_hash_ngrams(self._grams, self._seed))).is_unique:
            self._seed += 1
        self._index = index

    def places(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the index of each n-gram, or -1 if not found. Symbols are compared to rule out hash collisions."""
        indices = self._index.get_indexer(_hash_ngrams(ngrams, self._seed))
        return (
            np.where(_equal_rows(self._grams, indices, ngrams), indices, -1)
            if len(self._grams)
            else indices
        )


def _merge_counts(
    ngrams: np.ndarray, counts: np.ndarray, seed: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams and their total counts, retrying with a new seed on a hash collision."""
    group_ids, hashes = pd.factorize(_hash_ngrams(ngrams, seed))
    representative_indices = np.empty(len(hashes), np.int64)
    sums = np.zeros(len(hashes), np.int64)
    representative_indices[group_ids] = np.arange(len(ngrams))
    unique_ngrams = ngrams.take(representative_indices, axis=0)
    if not _equal_rows(unique_ngrams, group_ids, ngrams).all():
        return _merge_counts(ngrams, counts, seed + 1)
    np.add.at(sums, group_ids, counts)
    return unique_ngrams, sums


def _sum_by_key(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    group_ids, unique_keys = pd.factorize(keys)
    return unique_keys, np.bincount(group_ids, weights)


def _equal_rows(
    reference: np.ndarray, indices: np.ndarray, ngrams: np.ndarray
) -> np.ndarray:
    return np.logical_and.reduce(
        [
            left[indices] == right
            for left, right in zip(reference.T, ngrams.T, strict=True)
        ]
    )


def _encode_weight_entries(
    ngrams: pa.Array, weights: np.ndarray, max_length: int
) -> np.ndarray:
    """Encode each n-gram as a row of symbols padded to ``max_length``, followed by its weight bit-cast to int64."""
    symbols, lengths = flatten_symbols(ngrams)
    entries = np.full((len(lengths), max_length + 1), _PAD, SYMBOL_DTYPE)
    entries[np.arange(max_length + 1) < lengths[:, None]], entries[:, -1] = (
        symbols,
        weights.view(SYMBOL_DTYPE),
    )
    return entries


def _encode_blocks(rows: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    """Hash-partition rows on all but the last column and serialise each ``bucket`` as one ``block``.

    Values are split into byte planes, which compress much better. Each block starts with one presence flag per plane
    and omits planes that are all zero after subtracting ``_PAD``.
    """
    bucket_ids = (_hash_ngrams(rows[:, :-1], seed=0) % n_buckets).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    sizes = np.bincount(bucket_ids)
    plane_masks, planes = [], []
    for column in rows.T:
        values = column[order] - _PAD
        plane_masks.append(
            np.bitwise_or.reduce(values, keepdims=True).view(np.uint8) > 0
        )
        planes += [
            values.view(np.uint8)[offset :: SYMBOL_DTYPE.itemsize]
            for offset in np.flatnonzero(plane_masks[-1])
        ]
    flags, planes, buckets = (
        np.hstack(plane_masks).tobytes(),
        np.stack(planes),
        np.flatnonzero(sizes),
    )
    blocks = [
        flags + planes[:, start:stop].tobytes()
        for start, stop in pairwise(batches.lengths_to_offsets(sizes[buckets]))
    ]
    return pa.record_batch(
        [buckets, pa.array(blocks, pa.binary())], ["bucket", "block"]
    )


def _decode_block(block: pa.BinaryScalar, width: int) -> np.ndarray:
    data = np.frombuffer(block.as_py(), np.uint8)
    n_planes = width * SYMBOL_DTYPE.itemsize
    (plane_indices,) = data[:n_planes].nonzero()
    planes = data[n_planes:].reshape(len(plane_indices), -1)
    rows = np.zeros((planes.shape[1], n_planes), np.uint8)
    rows.T[plane_indices] = planes
    return rows.view(SYMBOL_DTYPE) + _PAD


def _sliding_ngrams(symbols: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each position and a mask of those that do not cross a sequence boundary."""
    ngrams = np.lib.stride_tricks.sliding_window_view(
        np.append(np.full(length - 1, END_SYMBOL, SYMBOL_DTYPE), symbols), length
    )
    in_bounds = np.ones(len(ngrams), bool)
    for inner_symbols in ngrams.T[1:-1]:
        in_bounds &= inner_symbols != END_SYMBOL
    return ngrams, in_bounds


def _rebatch_matrices(matrices: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate small matrices into larger, non-empty batches of bounded size."""
    buffer, buffered_bytes = [], 0
    for matrix in filter(len, matrices):
        buffer.append(matrix)
        buffered_bytes += matrix.nbytes
        if buffered_bytes > _REBATCH_BYTES:
            batch = np.vstack(buffer)
            buffer = []
            buffered_bytes = 0
            yield batch
    if buffer:
        yield np.vstack(buffer)


def _to_binary_array(ngrams: np.ndarray) -> pa.Array:
    offsets = np.arange(len(ngrams) + 1) * ngrams.shape[1] * SYMBOL_DTYPE.itemsize
    return batches.array_from_bytes(ngrams.ravel().view(np.uint8), offsets, pa.binary())


def _hash_ngrams(ngrams: np.ndarray, seed: int = 1) -> np.ndarray:
    hashes = np.full(len(ngrams), (seed + 1) * 0x9E3779B97F4A7C15 % 2**64, np.uint64)
    for symbols in ngrams.T:
        hashes += symbols.view(np.uint64)
        hashes *= 0xFF51AFD7ED558CCD
        hashes ^= hashes >> 33
    hashes *= 0xC4CEB9FE1A85EC53
    return hashes ^ (hashes >> 33)


def _bloom_indices_and_masks(
    ngrams: np.ndarray, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes, one = _hash_ngrams(ngrams), np.uint64(1)
    masks = (
        one << (hashes & 63) | one << (hashes >> 6 & 63) | one << (hashes >> 12 & 63)
    )
    return ((hashes >> 32) * n_words >> 32).view(np.int64), masks.view(np.int64)
