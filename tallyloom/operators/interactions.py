"""Build training pairs, popularity rankings and item features from ``(user_id, item_id)`` events."""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    floor,
    lit,
    unix_micros,
    when,
    zeroifnull,
)

from tallyloom.functions.parsing import MICROS_PER_DAY, timestamp_literal
from tallyloom.operators.ordering import global_rank, top_k
from tallyloom.operators.partitioning import broadcast_if_small, lookup_join
from tallyloom.sources.local import create_local_dataframe
from tallyloom.sources.workspace import RollingScratchTable, materialize

PAIR_KEYS = ["user_id", "item_id"]


def interaction_strength(
    events: DataFrame, weights: Mapping[str, int] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each user-item pair's ``strength`` as its event count, or the sum of its event ``weights``.

    Event types missing from ``weights`` get weight 0, and zero-strength pairs are kept. ``by`` adds grouping columns.
    """
    weight = lit(1 if weights is None else 0)
    for event_type, value in (weights or {}).items():
        weight = when(col("event") == event_type, value).otherwise(weight)
    return events.groupBy(*by, *PAIR_KEYS).agg(F.sum(weight).alias("strength"))


def filter_min_support(
    pairs: DataFrame, min_items: int = 2, min_users: int = 3
) -> DataFrame:
    """Filter distinct pairs to those whose user and item both meet their minimum support in the input.

    The input is read three times, so it should be materialized.
    """
    return _drop_low_support(
        _drop_low_support(pairs, pairs, "user_id", min_items),
        pairs,
        "item_id",
        min_users,
    )


def filter_k_core(
    pairs: DataFrame, min_items: int = 2, min_users: int = 3
) -> DataFrame:
    """Return the k-core: the largest subset that :func:`filter_min_support` leaves unchanged.

    The pairs are materialized and counted once. Pruning then alternates between users and items until convergence:
    each pass removes ids that have fallen below the minimum and subtracts only their pairs from the other key's counts.
    """
    pairs, min_support = materialize(pairs), {
        "user_id": min_items,
        "item_id": min_users,
    }
    scratch = {key: RollingScratchTable() for key in PAIR_KEYS}
    counts = {
        key: scratch[key].replace_with(pairs.groupBy(key).count()) for key in PAIR_KEYS
    }
    for iteration, (key, other) in enumerate(
        itertools.cycle(itertools.permutations(PAIR_KEYS))
    ):
        is_low_support = col("count") < min_support[key]
        pruned_ids = counts[key].filter(is_low_support).select(key)
        if not pruned_ids.isEmpty():
            removed = (
                pairs.join(broadcast_if_small(pruned_ids), key, "left_semi")
                .groupBy(other)
                .agg(count("*").alias("lost"))
            )
            remaining = (col("count") - zeroifnull("lost")).alias("count")
            counts[other] = scratch[other].replace_with(
                counts[other].join(removed, other, "left").select(other, remaining)
            )
            counts[key] = counts[key].filter(~is_low_support)
        elif iteration > 0:
            break
    core = lookup_join(pairs, counts["user_id"], "user_id", "left_semi")
    return lookup_join(core, counts["item_id"], "item_id", "left_semi").select(
        *pairs.columns
    )


def item_audience(pairs: DataFrame) -> DataFrame:
    """Count distinct ``users`` and total ``events`` per item from unweighted :func:`interaction_strength` pairs."""
    return pairs.groupBy("item_id").agg(
        count("*").alias("users"), F.sum("strength").alias("events")
    )


def popularity_by_users(pairs: DataFrame, k: int | None = None) -> DataFrame:
    """Rank items by distinct user count (``score``), keeping only the top ``k`` if given."""
    audience = item_audience(pairs)
    order_by = [desc("users"), "item_id"]
    ranked = (
        global_rank(audience, order_by) if k is None else top_k(audience, order_by, k)
    )
    return ranked.select(
        "item_id", col("users").alias("score"), "rank", "users", "events"
    )


def popularity_by_strength(pairs: DataFrame, k: int = 100) -> DataFrame:
    """Return the top ``k`` items by total strength. ``pop_score`` is the reverse rank, from the row count down to 1."""
    totals = pairs.groupBy("item_id").agg(F.sum("strength").alias("strength"))
    top_items = top_k(totals, [desc("strength"), "item_id"], k)
    rows = top_items.collect()
    return create_local_dataframe(
        pairs.sparkSession, rows, top_items.schema
    ).withColumn("pop_score", len(rows) + 1 - col("rank"))


def pair_activity(events: DataFrame) -> DataFrame:
    """Compute unweighted :func:`interaction_strength` and the latest timestamp (``last_ts``) for each pair."""
    return events.groupBy(*PAIR_KEYS).agg(
        count("*").alias("strength"), F.max("ts").alias("last_ts")
    )


def item_features(pairs: DataFrame, as_of: datetime) -> DataFrame:
    """Aggregate :func:`pair_activity` per item into ``pop_users``, ``pop_events``, ``last_ts`` and ``recency_days``.

    Recency is the number of whole days from ``last_ts`` to ``as_of``.
    """
    items = pairs.groupBy("item_id").agg(
        count("*").alias("pop_users"),
        F.sum("strength").alias("pop_events"),
        F.max("last_ts").alias("last_ts"),
    )
    age_micros = unix_micros(timestamp_literal(as_of)) - unix_micros("last_ts")
    return items.withColumn(
        "recency_days",
        floor(age_micros.cast("decimal(20, 0)") / MICROS_PER_DAY).cast("int"),
    )


def mark_similarity_seeds(
    features: DataFrame, since: datetime, min_events: int = 50
) -> DataFrame:
    """Add ``is_seed`` to :func:`item_features`, flagging items popular or recent enough for a similarity search."""
    is_seed = (col("pop_events") >= min_events) | (
        col("last_ts") >= timestamp_literal(since)
    )
    return features.withColumn("is_seed", is_seed)


def tag_popularity(items: DataFrame, events: DataFrame, tags_col: str) -> DataFrame:
    """Count ``events`` and distinct ``items`` for each ``tag`` id in the ``tags_col`` array column.

    An item's events count in full for every occurrence of a tag. Items without events still count towards ``items``.
    """
    item_counts = items.join(events.groupBy("item_id").count(), "item_id", "left")
    item_tags = item_counts.select(
        "item_id", "count", explode(tags_col).alias("tag")
    ).dropna(subset=["tag"])
    return item_tags.groupBy("tag").agg(
        zeroifnull(F.sum("count")).alias("events"),
        count_distinct("item_id").alias("items"),
    )


def _drop_low_support(
    pairs: DataFrame, reference_pairs: DataFrame, key: str, min_support: int
) -> DataFrame:
    low_support_ids = (
        reference_pairs.groupBy(key)
        .count()
        .filter(col("count") < min_support)
        .select(key)
    )
    return lookup_join(pairs, low_support_ids, key, "left_anti").select(*pairs.columns)
