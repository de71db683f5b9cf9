"""Exact deduplication by progressive refinement: length, then prefix hash, then full hash.

Texts are duplicates if they match after collapsing each run of ASCII whitespace to a single space. Each step
keeps only groups with more than one row. The first two steps use a table of ids, lengths and prefix hashes;
only documents that pass both are reread, fully hashed and shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    substring,
    unhex,
    xxhash64,
)

from tallyloom.llm.columns import named, pack_row, sanitize_text, unpack_row
from tallyloom.llm.groups import BloomFilter, elect_keepers
from tallyloom.sources.workspace import temporary

PREFIX_CHARS = 256


def normalize_text(text: str) -> Column:
    """Collapse whitespace for comparison. The regex skips single spaces, by far the most common case."""
    return regexp_replace(sanitize_text(text), r"\s(?:\s+|(?<! ))", " ")


def find_exact_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    prefix_chars: int = PREFIX_CHARS,
) -> DataFrame:
    """Annotate each row with ``keep_id``, ``group_size`` and ``kept`` for its duplicate group, omitting the text.

    The row with the smallest id is kept, with null ids sorted last. Repeated rows each count towards ``group_size``,
    and only one of them is kept. Null text is treated as empty, long texts are compared in full, and empty input
    produces an empty result.
    """
    return unpack_row(
        _mark_exact_duplicates(docs, doc_id, text, prefix_chars, without=text),
        "keep_id",
        "group_size",
        "kept",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    prefix_chars: int = PREFIX_CHARS,
) -> DataFrame:
    """Return the input rows that :func:`find_exact_duplicates` marks as ``kept``, unchanged."""
    return unpack_row(
        _mark_exact_duplicates(docs, doc_id, text, prefix_chars, without=None).filter(
            "kept"
        )
    )


def _mark_exact_duplicates(
    docs: DataFrame, doc_id: str, text: str, prefix_chars: int, without: str | None
) -> DataFrame:
    candidates_df, unique_df = _build_candidate_filter(
        docs, doc_id, text, prefix_chars
    ).split(docs, doc_id)
    digest = unhex(sha2(normalize_text(text), 256))
    marked_df = elect_keepers(
        pack_row(candidates_df, without, id=named(doc_id), group=digest)
    )
    singletons_df = pack_row(
        unique_df,
        without,
        keep_id=named(doc_id),
        group_size=lit(1).cast("long"),
        kept=lit(True),
    )
    return singletons_df.unionByName(marked_df.select(*singletons_df.columns))


def _build_candidate_filter(
    docs: DataFrame, doc_id: str, text: str, prefix_chars: int
) -> BloomFilter:
    """Build a Bloom filter of candidate ids: rows that match another row on length and then on prefix hash."""
    fingerprints_df = docs.select(
        named(doc_id).alias("id"), normalize_text(text).alias("text")
    ).select(
        "id",
        octet_length("text").alias("length"),
        xxhash64(substring("text", 1, prefix_chars)).alias("prefix"),
    )
    with temporary(fingerprints_df) as candidates_df:
        for key_cols in (["length"], ["length", "prefix"]):
            duplicate_keys_df = (
                candidates_df.groupBy(*key_cols)
                .count()
                .filter(col("count") > 1)
                .select(*key_cols)
            )
            candidates_df, _ = BloomFilter(duplicate_keys_df).split(
                candidates_df, *key_cols
            )
        return BloomFilter(candidates_df.select("id"))
