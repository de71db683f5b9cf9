"""Near-duplicates by SimHash (Charikar, 2002), searched with covering LSH (Pagh, 2016).

A covering family is a set of bit masks such that, whichever few bits two fingerprints differ in, some mask hides
them all. Bucketing by every mask therefore misses no pair. Equal fingerprints are merged first, and a crowded
bucket is split by a further family over the bits that its mask hides, so no task compares more than a fixed
number of fingerprints with each other.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    map_from_arrays,
    size,
    zeroifnull,
)

from tallyloom.llm.batches import (
    map_text_batches,
    expand_ranges,
    lengths_to_offsets,
    padded,
    split_words,
    utf8_bytes,
)
from tallyloom.llm.columns import named, pack_row, sanitize_text, unpack_row
from tallyloom.llm.components import connected_components
from tallyloom.llm.groups import BloomFilter, elect_keepers, join_salted
from tallyloom.operators.partitioning import union_all
from tallyloom.sources.workspace import materialize

HASH_SEED = 42
_BITS = 64


@dataclass(frozen=True)
class SimHashParams:
    """``max_bucket`` is the size above which a bucket is split. It affects the work, never the result."""

    shingle_words: int = 3
    max_distance: int = 2
    max_bucket: int = 256

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.max_distance < 0
            or self.max_bucket < 2**self.max_distance
        ):
            raise ValueError(
                "need shingle_words >= 1, max_distance >= 0 and max_bucket >= 2 ** max_distance"
            )


def find_near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    params: SimHashParams = SimHashParams(),
) -> DataFrame:
    """Every row without its text, with ``fingerprint``, ``component_id``, ``group_size`` and ``kept``.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits. ``component_id`` is the
    smallest id reachable over links, null ids last, and exactly one row of each component is kept, also among
    repeated rows. Null and wordless texts have the fingerprint 0 and link like any other. Long texts count in
    full, and an empty table gives an empty result.
    """
    prints = materialize(_with_fingerprints(docs, doc_id, text, params, without=text))
    judged = _select_representatives(
        prints, _cluster_fingerprints(prints, params)
    ).withColumnRenamed("keep_id", "component_id")
    return unpack_row(judged, "fingerprint", "component_id", "group_size", "kept")


def drop_near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    params: SimHashParams = SimHashParams(),
) -> DataFrame:
    """One row of each component of :func:`find_near_duplicates`, unchanged. Texts without a link do not move."""
    prints = materialize(
        _with_fingerprints(
            docs.select(named(doc_id), named(text)), doc_id, text, params, without=text
        )
    )
    classes = _cluster_fingerprints(prints, params)
    linked_ids = (
        _select_representatives(prints, classes)
        .filter(col("group_size") > 1)
        .select("id")
    )
    suspects, unique = BloomFilter(linked_ids).split(docs, doc_id)
    judged = _select_representatives(
        _with_fingerprints(suspects, doc_id, text, params, without=None), classes
    )
    return unique.union(unpack_row(judged.filter("kept")))


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Each text's 64 bits: those set in more than half of the XXH64 hashes of its word shingles.

    A text with fewer words than a shingle has one shingle of all its words.
    """
    words = split_words(texts)
    data, word_starts = utf8_bytes(padded(words.vocabulary, "", " ").take(words.ids))
    width = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(words.counts > 0, words.counts - width + 1, 0)
    first = expand_ranges(lengths_to_offsets(words.counts)[:-1], n_shingles)
    starts = word_starts[first]
    ends = word_starts[first + np.repeat(width, n_shingles)] - 1
    shingles = map(
        data.tobytes().__getitem__, map(slice, memoryview(starts), memoryview(ends))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED)),
        "<u8",
        len(first),
    )

    # Votes are counted a byte at a time: first how often each byte value occurs, then which bits it has.
    bits_of_byte = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(np.float64)
    tally_row = np.repeat(np.arange(len(texts)) * 256, n_shingles)
    votes = [
        np.bincount(tally_row + values, minlength=len(texts) * 256).reshape(-1, 256)
        @ bits_of_byte
        for values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(2 * np.hstack(votes) > n_shingles[:, None], axis=1)
        .view("<i8")
        .ravel()
    )


def covering_masks(max_distance: int, agreed: int = 0) -> list[int]:
    """Signed masks that keep the ``agreed`` bits, one of which hides any ``max_distance`` of the other bits.

    Each other bit gets a non-zero vector of ``max_distance + 1`` binary digits, and the mask of a vector ``v``
    keeps the bits whose vector has an odd dot product with ``v``. The vectors of so few differing bits cannot
    span the space, so some ``v`` is orthogonal to them all.
    """
    vectors = sorted(range(1, 2 ** (max_distance + 1)), key=int.bit_count)
    free = list(
        zip(
            [bit for bit in range(_BITS) if not agreed >> bit & 1],
            itertools.cycle(vectors),
        )
    )
    masks = [
        agreed | sum(1 << bit for bit, vector in free if (vector & v).bit_count() % 2)
        for v in vectors
    ]
    return [(mask + 2 ** (_BITS - 1)) % 2**_BITS - 2 ** (_BITS - 1) for mask in masks]


def link_fingerprints(distinct: DataFrame, params: SimHashParams) -> DataFrame:
    """Links ``(node, parent)`` between distinct fingerprints that connect every pair within ``max_distance``."""
    pending, masks, settled = (
        distinct.select("fingerprint", lit(0).cast("long").alias("mask")),
        [0],
        [],
    )
    while True:
        families = [
            lit(covering_masks(params.max_distance, mask)).cast("array<long>")
            for mask in masks
        ]
        family = map_from_arrays(lit(masks).cast("array<long>"), array(*families))[
            col("mask")
        ]
        entries = pending.select("fingerprint", explode(family).alias("mask"))
        entries = entries.withColumn(
            "bucket", col("fingerprint").bitwiseAND(col("mask"))
        )
        sizes = entries.groupBy("mask", "bucket").count()
        crowded = BloomFilter(
            sizes.filter(col("count") > params.max_bucket).drop("count")
        )
        if not crowded.n_keys:
            break
        pending, roomy = crowded.split(entries, "mask", "bucket")
        settled.append(roomy)
        pending = materialize(pending.select("fingerprint", "mask").distinct())
        masks = [row.mask for row in pending.select("mask").distinct().collect()]

    buckets = (
        union_all([*settled, entries])
        .groupBy("mask", "bucket")
        .agg(collect_list("fingerprint").alias("all"))
    )
    shared = buckets.filter(size("all") > 1).select("all")
    return shared.mapInArrow(
        lambda batches: _spanning_links(batches, params.max_distance),
        "node long, parent long",
    )


def _with_fingerprints(
    docs: DataFrame, doc_id: str, text: str, params: SimHashParams, without: str | None
) -> DataFrame:
    rows = pack_row(docs, without, id=named(doc_id), text=sanitize_text(text))
    printed = map_text_batches(
        rows,
        "text",
        "fingerprint long",
        lambda texts: [compute_fingerprints(texts, params.shingle_words)],
    )
    # A join on a column that might be null adds a test for it, which would fingerprint every text once more.
    return printed.select("row", "id", zeroifnull("fingerprint").alias("fingerprint"))


def _cluster_fingerprints(prints: DataFrame, params: SimHashParams) -> DataFrame:
    """Each distinct fingerprint with its number of rows, and the least fingerprint of its component as ``group``."""
    distinct = materialize(prints.groupBy("fingerprint").agg(count("*").alias("size")))
    roots = connected_components(link_fingerprints(distinct, params))
    rooted = distinct.join(roots, col("fingerprint") == col("node"), "left")
    return materialize(
        rooted.select(
            "fingerprint", "size", coalesce("parent", "fingerprint").alias("group")
        )
    )


def _select_representatives(prints: DataFrame, classes: DataFrame) -> DataFrame:
    return elect_keepers(
        join_salted(prints, classes, "fingerprint", col("id")).drop("size")
    )


def _spanning_links(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare fingerprints within their buckets, and return at most one link for each in place of the pairs."""
    for batch in batches:
        members = batch["all"].flatten().to_numpy()
        sizes = batch["all"].value_lengths().to_numpy()
        nodes, node_of = np.unique(members, return_inverse=True)
        root = np.arange(len(nodes))
        left = np.arange(len(members))
        bucket_end = np.repeat(np.cumsum(sizes), sizes)
        for gap in range(1, sizes.max(initial=0)):
            left = left[left + gap < bucket_end[left]]
            close = left[
                np.bitwise_count((members[left] ^ members[left + gap]).view(np.uint64))
                <= max_distance
            ]
            root = _union_components(root, node_of[close], node_of[close + gap])
        linked = nodes[root] != nodes
        yield pa.record_batch({"node": nodes[linked], "parent": nodes[root[linked]]})


def _union_components(
    root: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Each node's least relative, after the given pairs have become related too."""
    while (apart := root[left] != root[right]).any():
        left = root[left[apart]]
        right = root[right[apart]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(higher := root[root], root):
            root = higher
    return root
