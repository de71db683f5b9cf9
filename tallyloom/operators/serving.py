"""Batch serving of recommendations from precomputed tables and users' latest events.

Lists are represented as one ``(user_id, items)`` row per user. Array sizes are bounded by the list length, so
merging, filtering and blending never shuffle individual entries. Use :func:`explode_lists` to flatten the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    flatten,
    greatest,
    least,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tallyloom.functions.arrays import (
    skip_first,
    head,
    interleave,
    literal_array,
    empty_if_null,
)
from tallyloom.operators.ordering import validate_k, top_k_per_group
from tallyloom.operators.partitioning import lookup_join, salted_lookup_join, spread

HISTORY_LENGTH = 11


def recent_events(
    events: DataFrame,
    newest_by: Sequence[str] = ("ts", "item_id"),
    keep: int = HISTORY_LENGTH,
) -> DataFrame:
    """Return each user's latest ``keep`` events, including duplicates, with ``rank`` 1 for the most recent."""
    return top_k_per_group(
        events, ["user_id"], [desc(name) for name in newest_by], keep
    )


def build_neighbour_lists(similar_items: DataFrame, k: int) -> DataFrame:
    """Group a similar-items table into one row per ``item_id`` with its top ``k`` ``neighbours`` and ``scores``.

    Input that is already in list form is only truncated.
    """
    validate_k(k)
    if "neighbours" in similar_items.columns:
        truncated = similar_items.withColumns(
            {name: head(name, k) for name in ("neighbours", "scores")}
        )
        return truncated if k else truncated.limit(0)
    lists = _collect_top_k(similar_items, "item_id_1", k, "item_id_2", "score")
    return lists.selectExpr(
        "item_id_1 AS item_id",
        "entries.item_id_2 AS neighbours",
        "entries.score AS scores",
    )


def build_personal_lists(recommendations: DataFrame, k: int) -> DataFrame:
    """Group ranked ``(user_id, rank, item_id)`` rows into one list of up to ``k`` items per user.

    Input that is already in list form is only truncated.
    """
    validate_k(k)
    if "items" in recommendations.columns:
        truncated = recommendations.select("user_id", head("items", k).alias("items"))
        return truncated if k else truncated.limit(0)
    return _collect_top_k(recommendations, "user_id", k, "item_id").selectExpr(
        "user_id", "entries.item_id AS items"
    )


def explode_lists(lists: DataFrame, *columns: Column | str) -> DataFrame:
    """Explode lists into ``(user_id, rank, item_id)`` rows, plus ``score`` if available and the given columns."""
    # A non-outer explode makes Spark filter out empty arrays first, which evaluates every list several times.
    entries = lists.select(
        "*", posexplode_outer("items").alias("position", "item_id")
    ).dropna(subset=["position"])
    score = (
        [col("scores")[col("position")].alias("score")]
        if "scores" in lists.columns
        else []
    )
    return entries.select(
        "user_id", (col("position") + 1).alias("rank"), "item_id", *score, *columns
    )


def lookup_similar(
    requests: DataFrame, neighbours: DataFrame, item_column: str = "item_id"
) -> DataFrame:
    """Join batch or streaming requests to :func:`build_neighbour_lists` output, one row per request and neighbour."""
    joined = lookup_join(
        requests, neighbours.withColumnRenamed("item_id", item_column), item_column
    )
    entries = joined.select(
        "*", posexplode("neighbours").alias("position", "similar_item_id")
    )
    return entries.selectExpr(
        *requests.columns,
        "position + 1 AS rank",
        "similar_item_id",
        "scores[position] AS score",
    )


def offline_recommend(
    users: DataFrame,
    personal_lists: DataFrame,
    popular_items: Sequence[int],
    k: int = 100,
) -> DataFrame:
    """Return the list from :func:`build_personal_lists`, without padding, for each of the distinct ``users``.

    Users without a list fall back to the popular items and are flagged with ``is_fallback``.
    """
    validate_k(k)
    joined = spread(users.select("user_id"), "user_id").join(
        personal_lists, "user_id", "left"
    )
    items = coalesce(head("items", k), literal_array(popular_items[:k], "long"))
    return joined.select(
        "user_id", items.alias("items"), col("items").isNull().alias("is_fallback")
    )


def online_recommend(
    history: DataFrame, neighbours: DataFrame, k: int = 100, last_n: int = 3
) -> DataFrame:
    """Recommend the top ``k`` neighbours of the items in each user's ``last_n`` events.

    The inputs come from :func:`recent_events` and :func:`build_neighbour_lists`. An item retrieved by several
    events gets its highest score, not the sum. Ties are broken by event recency, then by neighbour rank.
    ``scores`` and ``items`` are parallel arrays.
    """
    validate_k(k)
    seed_items = history.filter(col("rank") <= last_n).select(
        "user_id", "item_id", col("rank").alias("age")
    )
    lists_by_recency = sort_array(collect_list(struct("age", "neighbours", "scores")))
    candidates = (
        salted_lookup_join(seed_items, neighbours, "item_id")
        .groupBy("user_id")
        .agg(lists_by_recency.alias("lists"))
        .select(
            "user_id",
            flatten("lists.scores").alias("scores"),
            flatten("lists.neighbours").alias("ids"),
        )
        .withColumn("precedence", sequence(size("ids"), lit(1)))
        .select(
            "user_id",
            sort_array(arrays_zip("scores", "precedence", "ids"), asc=False).alias(
                "offers"
            ),
        )
        # Slicing keeps ids as a separate column; a bare field reference would be re-evaluated for each item.
        .withColumn("ids", head("offers.ids", size("offers")))
        .withColumn("items", head(array_distinct("ids"), k))
    )
    scores = transform(
        "items", lambda item: col("offers")[array_position("ids", item) - 1].scores
    )
    return candidates.select("user_id", "items", scores.alias("scores"))


def exclude_seen(lists: DataFrame, history: DataFrame) -> DataFrame:
    """Remove items that appear in each user's :func:`recent_events`, without backfilling."""
    seen_items = history.groupBy("user_id").agg(collect_list("item_id").alias("_seen"))

    def is_unseen(item: Column) -> Column:
        return ~array_contains(empty_if_null("_seen"), item)

    joined = lists.join(seen_items, "user_id", "left")
    if "scores" in lists.columns:
        joined = joined.withColumn(
            "scores",
            F.filter("scores", lambda _, index: is_unseen(col("items")[index])),
        )
    return joined.withColumn("items", F.filter("items", is_unseen)).drop("_seen")


def blend_interleave(online: DataFrame, offline: DataFrame, k: int = 100) -> DataFrame:
    """Interleave both lists for each user in ``offline``, online first, then deduplicate and truncate to ``k``."""
    return (
        _join_online_offline(online, offline)
        .withColumn("items", _interleave_distinct(k))
        .drop("online")
    )


def blend_and_explode(online: DataFrame, offline: DataFrame, k: int = 100) -> DataFrame:
    """Blend as in :func:`blend_interleave`, then apply :func:`explode_lists` with ``source`` and ``is_fallback``."""
    blended = (
        _join_online_offline(online, offline)
        .withColumn("offline", col("items"))
        .withColumn("items", _interleave_distinct(k))
    )
    online_rank, offline_rank = (
        array_position(name, col("item_id")) for name in ("online", "offline")
    )
    is_online = (online_rank > 0) & (
        (offline_rank == 0) | (online_rank <= offline_rank)
    )
    source = when(is_online, "online").otherwise("offline").alias("source")
    return explode_lists(blended, source, "is_fallback")


def blend_with_backfill(
    online: DataFrame, offline: DataFrame, popular_items: Sequence[int], k: int = 100
) -> DataFrame:
    """Interleave both lists for ``k`` positions, then append the rest of each, for each user in ``offline``.

    Popular items are appended only if the combined length, including duplicates, is less than ``k``. Deduplication
    runs after the backfill, so a result can still have fewer than ``k`` items.
    """
    online_size = size("online")
    offline_size = size("items")
    online_quota = least(online_size, greatest(lit((k + 1) // 2), k - offline_size))
    offline_quota = least(offline_size, k - online_quota)
    blended = concat(
        interleave(head("online", online_quota), head("items", offline_quota)),
        skip_first("online", online_quota),
        skip_first("items", offline_quota),
        empty_if_null(
            when(
                online_size + offline_size < k, literal_array(popular_items[:k], "long")
            )
        ),
    )
    return (
        _join_online_offline(online, offline)
        .withColumn("items", head(array_distinct(blended), k))
        .drop("online")
    )


def _collect_top_k(
    ranked: DataFrame, group_key: str, k: int, *columns: str
) -> DataFrame:
    validate_k(k)
    sorted_entries = sort_array(collect_list(struct("rank", *columns)))
    return (
        ranked.filter(col("rank") <= k)
        .groupBy(group_key)
        .agg(sorted_entries.alias("entries"))
    )


def _interleave_distinct(k: int) -> Column:
    return head(array_distinct(interleave("online", "items")), k)


def _join_online_offline(online: DataFrame, offline: DataFrame) -> DataFrame:
    joined = offline.join(
        online.select("user_id", col("items").alias("online")), "user_id", "left"
    )
    return joined.withColumn("online", empty_if_null("online"))
