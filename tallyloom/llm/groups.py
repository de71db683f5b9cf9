"""Join, deduplication and filtering helpers for skewed data, where one key may account for a large share of rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from tallyloom.llm.columns import named, pack_row, unpack_row
from tallyloom.operators.partitioning import (
    MAX_BROADCAST_ROWS,
    MAX_HOT_KEYS,
    shuffle_partition_count,
)
from tallyloom.sources.workspace import materialize, temporary

ROWS_PER_SALT = 100
MAX_SIEVE_WORDS = 1 << 21
_KEYS_PER_BLOOM_WORD = 4
_BITS_PER_BLOOM_KEY = 4


def join_salted(
    rows: DataFrame, groups: DataFrame, key: str, salt_by: Column
) -> DataFrame:
    """Join ``rows`` to ``groups``, which has one row per ``key`` with the group's row count in ``size``.

    Hot keys are salted: their group rows are replicated per salt, and ``rows`` get a salt from a hash of ``salt_by``.
    Any large group left unsalted holds less than ``1 / MAX_HOT_KEYS`` of the rows.
    """
    required_salts = least(
        ceil(col("size") / ROWS_PER_SALT),
        lit(4 * shuffle_partition_count(rows.sparkSession)),
    )
    largest_groups = (
        groups.filter(col("size") > ROWS_PER_SALT)
        .orderBy(desc("size"), key)
        .limit(MAX_HOT_KEYS)
    )
    hot_keys = broadcast(largest_groups.select(key, required_salts.alias("salts")))
    n_salts = coalesce("salts", lit(1))
    salted_rows = rows.join(hot_keys, key, "left").withColumn(
        "salt", pmod(xxhash64(salt_by), n_salts)
    )
    replicated_groups = groups.join(hot_keys, key, "left").withColumn(
        "salt", explode(sequence(lit(0), n_salts - 1))
    )
    return (
        salted_rows.drop("salts")
        .join(replicated_groups.drop("salts"), [key, "salt"])
        .drop("salt")
    )


def join_groups(
    rows: DataFrame, groups: DataFrame, key: str, salt_by: Column
) -> DataFrame:
    """Use a broadcast join if the materialized ``groups`` table is small, otherwise :func:`join_salted`."""
    if groups.count() <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(groups), key)
    return join_salted(rows, groups, key, salt_by)


def elect_keepers(members: DataFrame) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to packed rows that have an ``id`` and a ``group``.

    Exactly one row per group is kept: the one with the smallest id, nulls last. Ties are broken by a hash of
    the row, and arbitrarily between identical rows.
    """
    sort_key = struct(
        col("id").isNull().alias("nameless"),
        col("id"),
        xxhash64(to_json("row")).alias("content"),
        monotonically_increasing_id().alias("number"),
    )
    # Materialize so that the generated row ids stay stable if later stages are recomputed.
    candidates = materialize(members.withColumn("ballot", sort_key))
    groups = materialize(
        candidates.groupBy("group").agg(
            F.min("ballot").alias("winner"), count("*").alias("size")
        )
    )
    return join_salted(candidates, groups, "group", col("ballot.number")).select(
        *members.columns,
        col("winner.id").alias("keep_id"),
        col("size").alias("group_size"),
        (col("ballot.number") == col("winner.number")).alias("kept"),
    )


class BloomFilter:
    """A blocked Bloom filter over the rows of ``keys``, used to prefilter rows without a shuffle.

    It has at most ``MAX_SIEVE_WORDS`` 64-bit words, so it can always be broadcast. There are no false negatives. The
    false positive rate is under 1% up to eight million keys and rises beyond that, which only affects performance.
    """

    def __init__(self, keys: DataFrame):
        with temporary(
            keys.select(xxhash64(*map(named, keys.columns)).alias("hash"))
        ) as hashes:
            self.n_keys = hashes.count()
            n_words = min(MAX_SIEVE_WORDS, self.n_keys // _KEYS_PER_BLOOM_WORD + 1)
            self._word = shiftrightunsigned("hash", 6 * _BITS_PER_BLOOM_KEY) % n_words
            bit_positions = [
                shiftright("hash", 6 * k).bitwiseAND(63).cast("int")
                for k in range(_BITS_PER_BLOOM_KEY)
            ]
            bit_masks = [
                call_function("shiftleft", lit(1).cast("long"), position)
                for position in bit_positions
            ]
            self._bits = reduce(lambda left, right: left.bitwiseOR(right), bit_masks)
            self._words = materialize(
                hashes.groupBy(self._word.alias("word")).agg(
                    bit_or(self._bits).alias("bits")
                )
            )

    def split(self, rows: DataFrame, *key: str) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` by ``key`` into possible matches and definite non-matches. Equal keys stay together."""
        hashed = pack_row(rows, hash=xxhash64(*map(named, key)))
        probed = hashed.join(broadcast(self._words), self._word == col("word"), "left")
        might_contain = col("bits").bitwiseAND(self._bits).eqNullSafe(self._bits)
        return unpack_row(probed.filter(might_contain)), unpack_row(
            probed.filter(~might_contain)
        )
