"""Sharding by jump consistent hashing (Lamping and Veach, 2014), using only built-in Spark functions.

A row's shard depends only on its key and the shard count, with no hash ring or lookup table. Going from ``n`` to
``n + 1`` shards moves one row in ``n + 1``, always into the new shard.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    call_function,
    col,
    count,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tallyloom.llm.columns import named, pack_row, unpack_row
from tallyloom.llm.groups import join_groups
from tallyloom.sources.workspace import materialize

# The multiplier of the 64-bit linear congruential generator that the published algorithm uses.
_MULTIPLIER = Decimal(2862933555777941757)
_MODULUS = Decimal(2**64)
# A key takes about ln(n_shards) jumps. Even with 2 ** 31 shards, the probability of exceeding this is below 1e-50.
_MAX_JUMPS = 128


def jump_hash(key: Column, n_shards: int) -> Column:
    """Return the zero-based shard of a 64-bit key. The generator state is a decimal to avoid long overflow errors."""
    if not 0 < n_shards < 2**31:
        raise ValueError(
            f"the number of shards must be a positive 32-bit integer, got {n_shards}"
        )

    def build_accumulator(state: Column, shard: Column, target: Column) -> Column:
        unsigned = pmod(state, lit(_MODULUS)).cast("decimal(20, 0)")
        return struct(
            unsigned.alias("state"),
            shard.cast("int").alias("shard"),
            target.cast("long").alias("target"),
        )

    def jump(acc: Column, _: Column) -> Column:
        state = pmod(acc["state"] * lit(_MULTIPLIER) + 1, lit(_MODULUS))
        top_bits = call_function("div", state, lit(2**33))
        target = floor((acc["target"] + 1) * (lit(2.0**31) / (top_bits + 1)))
        return when(
            acc["target"] < n_shards, build_accumulator(state, acc["target"], target)
        ).otherwise(acc)

    initial_acc = build_accumulator(key.cast("decimal(20, 0)"), lit(0), lit(0))
    return aggregate(
        array_repeat(lit(0), min(n_shards, _MAX_JUMPS)), initial_acc, jump
    )["shard"]


def assign_shards(
    docs: DataFrame, n_shards: int, key: str = "doc_id", shard: str = "shard"
) -> DataFrame:
    """Add the ``shard`` column, from 0 to ``n_shards - 1``, without a shuffle.

    The key is hashed as a string (XXH64, seed 42), so its type does not matter. Rows with equal keys share a shard,
    as do all rows with a null key. Document text does not affect the shard. Empty input returns an empty result.
    """
    return docs.withColumn(
        shard, jump_hash(xxhash64(named(key).cast("string")), n_shards)
    )


def rows_to_move(
    docs: DataFrame, n_shards: int, new_n_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that are reassigned when the shard count changes, with ``shard`` and ``new_shard``."""
    assignments_df = assign_shards(
        assign_shards(docs, n_shards, key), new_n_shards, key, "new_shard"
    )
    return assignments_df.filter(col("shard") != col("new_shard"))


def assign_slots(
    sharded_df: DataFrame, order_by: Sequence[str], shard: str = "shard"
) -> DataFrame:
    """Add ``slot``, a contiguous zero-based row number within each shard, sorted by ``order_by`` with nulls first.

    Ties get consecutive slots. Shards are range-partitioned so that no task has to sort a whole shard; ties are
    also spread out, by source partition. A slot is the row's index in its range plus the row count of earlier ranges.
    """
    sort_key = struct(*map(named, order_by))
    packed_df = pack_row(
        sharded_df, shard=named(shard), place=sort_key, origin=spark_partition_id()
    )
    sorted_df = packed_df.repartitionByRange(
        "shard", "place", "origin"
    ).sortWithinPartitions("shard", "place")
    range_key = struct("shard", spark_partition_id().alias("number"))
    indexed_df = materialize(
        sorted_df.select(
            "row", range_key.alias("range"), monotonically_increasing_id().alias("at")
        )
    )

    range_stats_df = indexed_df.groupBy("range").agg(
        count("*").alias("size"), F.min("at").alias("first")
    )
    n_preceding_rows = F.sum("size").over(
        Window.partitionBy("range.shard").orderBy("range.number")
    ) - col("size")
    offsets_df = materialize(
        range_stats_df.select(
            "range", "size", (n_preceding_rows - col("first")).alias("shift")
        )
    )
    numbered_df = join_groups(indexed_df, offsets_df, "range", col("at")).withColumn(
        "slot", col("at") + col("shift")
    )
    return unpack_row(numbered_df, "slot")


def write_shards(
    docs: DataFrame, path: str, n_shards: int, key: str = "doc_id"
) -> None:
    """Write the documents as Parquet partitioned by ``shard``, without a shuffle. ``path`` must not already exist."""
    assign_shards(docs, n_shards, key).write.partitionBy("shard").parquet(path)
