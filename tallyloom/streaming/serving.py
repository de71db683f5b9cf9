"""Incremental updates to each user's recommendation list from an event stream."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from tallyloom.operators.monitoring import add_up
from tallyloom.operators.serving import explode_lists
from tallyloom.plans.serving_tables import ServingLists
from tallyloom.session import run_concurrently
from tallyloom.sources.keyed_table import BatchId, KeyedTable
from tallyloom.sources.workspace import new_scratch_path, temporary
from tallyloom.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    IncrementalAggregate,
    Transform,
    for_each_batch,
    merge_and_read,
)

_STORED_BYTES_PER_ITEM = 3


def list_counts(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the single-row table counting ``lists`` written so far and ``fallbacks`` to popular items."""
    return KeyedTable(
        spark,
        f"{folder}/list_counts",
        "lists long, fallbacks long",
        [],
        lambda df: add_up(df, []),
    )


def maintain_lists(
    events: DataFrame,
    select_users: Transform,
    history: IncrementalAggregate,
    serving_lists: ServingLists,
    recommend: Callable[[DataFrame, DataFrame, ServingLists], DataFrame],
    folder: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """For each batch, update its users' bounded ``history`` and upsert ``recommend(users, history, serving_lists)``.

    Each list is stored as one row, so an upsert replaces the entire list. Returns all lists as ranked rows.
    """
    spark = events.sparkSession
    lists = KeyedTable(
        spark,
        f"{folder}/lists",
        "user_id long, items array<long>, is_fallback boolean",
        ["user_id"],
    )
    history_table = history.table(events, f"{lists.path}/state")
    counts_table = list_counts(spark, folder)
    neighbours, personalized = run_concurrently(
        spark,
        lambda: _copy_to_keyed_table(serving_lists.neighbours, "item_id"),
        lambda: _copy_to_keyed_table(serving_lists.personal, "user_id"),
    )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with temporary(select_users(batch_df)) as users:
            recent_history = merge_and_read(
                history_table, history.reduce(batch_df), users, batch_id
            )
            candidates = ServingLists(
                neighbours.read_at_least(recent_history),
                personalized.read(users),
                serving_lists.popular,
            )
            lists.expect(
                users.count() * len(serving_lists.popular) * _STORED_BYTES_PER_ITEM
            )
            updated_lists = merge_and_read(
                lists, recommend(users, recent_history, candidates), users, batch_id
            )
            counts_table.merge(
                updated_lists.agg(
                    count("*").alias("lists"),
                    count_if("is_fallback").alias("fallbacks"),
                ),
                batch_id,
            )

    return explode_lists(for_each_batch(events, process_batch, lists, pace))


def _copy_to_keyed_table(lists: DataFrame, key: str) -> KeyedTable:
    """Snapshot ``lists`` into a keyed table that survives retraining and lets each batch read only the keys it needs."""
    spark = lists.sparkSession
    table = KeyedTable(
        spark, new_scratch_path(spark, "serving-lists"), lists.schema, [key]
    )
    table.merge(lists)
    return table
