"""Music recommendations served from a stream of play events."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyloom.plans.music.plays import to_operator_columns
from tallyloom.plans.music.serving import LISTS, ListParams, blended_lists, recent_plays
from tallyloom.plans.serving_tables import ServingTables
from tallyloom.sources.workspace import resolve_output_folder
from tallyloom.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    IncrementalAggregate,
)
from tallyloom.streaming.serving import maintain_lists

RECENT_PLAYS = IncrementalAggregate(
    "recent_plays", ["user_id"], recent_plays, recent_plays
)


def music_live_lists(
    spark: SparkSession,
    data_dir: str,
    tables_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    lists: ListParams = LISTS,
) -> DataFrame:
    """Maintain each listener's blended recommendations using the serving tables in ``tables_dir``."""
    serving_lists = ServingTables.load(spark, tables_dir).packed(lists.stored_length)
    return maintain_lists(
        to_operator_columns(pace.read(spark, data_dir, "interactions")),
        lambda plays: plays.select("user_id").distinct(),
        RECENT_PLAYS,
        serving_lists,
        partial(blended_lists, lists=lists),
        resolve_output_folder(spark, out_dir),
        pace,
    )
