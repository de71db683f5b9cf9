"""Partitioning utilities: skew-tolerant joins, size-checked broadcasts and task sizing."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tallyloom.sources.local import collect_if_small, create_local_dataframe

MAX_BROADCAST_ROWS = 100_000
MAX_HOT_KEYS = 10_000
_UNLIMITED_PARTITIONS = 1 << 24
_DEFAULT_FIT_TASKS = 8


def lookup_join(
    facts: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed fact table to a dimension table with few rows per join key.

    Adaptive query execution (AQE) broadcasts the dimension if it is small, and otherwise splits skewed
    fact partitions across tasks. Splitting requires both join inputs to come directly from a shuffle,
    which is not the case for a dimension just aggregated by the join key. The no-op ``coalesce``
    hides that partitioning from the planner.
    """
    keys = [on] if isinstance(on, str) else list(on)
    return facts.join(dimension.coalesce(_UNLIMITED_PARTITIONS), keys, how)


def salted_lookup_join(
    facts: DataFrame,
    lists: DataFrame,
    on: str,
    how: str = "inner",
    rows_per_salt: int = 2_000,
) -> DataFrame:
    """Perform a salted :func:`lookup_join` for list-valued lookups, which greatly expand each fact row.

    AQE detects skew from partition sizes before the join, so it would split too late. Instead, the hottest
    keys are salted: their lists are replicated and their fact rows distributed across the replicas. Any key
    outside the top ``MAX_HOT_KEYS`` accounts for less than ``1 / MAX_HOT_KEYS`` of the fact rows.
    """
    key_counts = facts.groupBy(on).count().filter(col("count") > rows_per_salt)
    salt_factor = least(
        ceil(col("count") / rows_per_salt),
        lit(8 * shuffle_partition_count(facts.sparkSession)),
    )
    hot_keys = broadcast(
        key_counts.orderBy(desc("count"), on)
        .limit(MAX_HOT_KEYS)
        .select(on, salt_factor.alias("_copies"))
    )
    num_salts = coalesce("_copies", lit(1))
    salted = facts.join(hot_keys, on, "left").withColumn(
        "_salt", pmod(xxhash64(*facts.columns), num_salts)
    )
    replicated = lists.join(hot_keys, on, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        spread(salted.drop("_copies"), on, "_salt")
        .join(replicated.drop("_copies"), [on, "_salt"], how)
        .drop("_salt")
    )


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Eagerly collect and broadcast ``df`` if it has at most ``max_rows`` rows. Assumes the rows are narrow."""
    rows = collect_if_small(df, max_rows)
    if rows is None:
        return df.coalesce(_UNLIMITED_PARTITIONS)
    return broadcast(create_local_dataframe(df.sparkSession, rows, df.schema))


def join_summary(df: DataFrame, summary: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add each group's ``summary`` columns to its rows using a null-safe join on ``by``."""
    aliases = {key: f"_summary_{position}" for position, key in enumerate(by)}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return df.join(
        broadcast_if_small(summary.withColumnsRenamed(aliases)), join_conditions
    ).drop(*aliases.values())


def spread(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys`` across all cores before a transformation that multiplies the row count.

    AQE coalesces partitions based on input size, so it would otherwise run that transformation in very few tasks.
    """
    return df.repartition(shuffle_partition_count(df.sparkSession), *keys)


def ensure_parallelism(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Apply :func:`spread` if ``df`` has fewer partitions than cores. Use before an expensive narrow transformation."""
    return (
        df
        if df.rdd.getNumPartitions() >= df.sparkSession.sparkContext.defaultParallelism
        else spread(df, *keys)
    )


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, with a minimum of one per core."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def task_count(spark: SparkSession, num_rows: int, min_rows: int, max_rows: int) -> int:
    """Return a task count of one per core, adjusted so each task gets between ``min_rows`` and ``max_rows`` rows."""
    parallelism = min(spark.sparkContext.defaultParallelism, num_rows // min_rows)
    return max(1, parallelism, math.ceil(num_rows / max_rows))


def fit_task_count(num_rows: int, min_rows: int, max_rows: int) -> int:
    """Like :func:`task_count`, but independent of the core count, since MLlib's random draws depend on partitioning."""
    return max(
        1, min(_DEFAULT_FIT_TASKS, num_rows // min_rows), math.ceil(num_rows / max_rows)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)
