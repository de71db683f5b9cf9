"""Streaming upserts into the listings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyloom.plans.listings.etl import loaded_listings, winning_updates
from tallyloom.plans.listings.layout import KEYS, UPDATE_VERSION, join_listings
from tallyloom.sources.tables import read_table
from tallyloom.sources.workspace import resolve_output_folder
from tallyloom.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    IncrementalAggregate,
    View,
    maintain_view,
)


def listings_upsert_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert incoming flat updates into the listings table, running the initial load if it does not exist.

    The latest update per listing is kept in state, so a late-arriving older version never overwrites a newer one.
    """
    buildings = read_table(spark, data_dir, "buildings")
    latest_updates = IncrementalAggregate(
        "winning_updates",
        KEYS,
        reduce=lambda updates: winning_updates(
            join_listings(updates, buildings, UPDATE_VERSION)
        ),
        combine=winning_updates,
    )
    view = View(latest_updates, KEYS, lambda updates: updates.drop(*UPDATE_VERSION))
    table = loaded_listings(spark, resolve_output_folder(spark, out_dir), data_dir)
    return maintain_view(pace.read(spark, data_dir, "flat_updates"), view, table, pace)
