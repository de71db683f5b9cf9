"""Ingest the shop's CSV exports into typed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyloom.functions.parsing import parse_long
from tallyloom.operators.joins import latest_property
from tallyloom.plans.ingest import read_export
from tallyloom.plans.shop.events import timed
from tallyloom.sources.files import write_parquet


def get_latest_item_categories(properties: DataFrame) -> DataFrame:
    """Return each item's latest ``categoryid``. Non-integer values become null, with no fallback to older values."""
    latest = latest_property(properties, "categoryid", "itemid", "timestamp_ms")
    return latest.select(
        "itemid", parse_long("value", max_digits=18).alias("categoryid")
    )


def ingest_events(
    spark: SparkSession, files: str | Sequence[str], output_path: str
) -> DataFrame:
    """Write CSV event exports to a typed Parquet table, dropping rows with invalid timestamps.

    The table retains the raw timestamp, so an ``output_path`` named ``shop_events.parquet`` can feed all shop jobs.
    """
    events = write_parquet(timed(read_export(spark, files, "shop_events")), output_path)
    return events.select(
        "ts", "event_date", "visitorid", "event", "itemid", "transactionid"
    )


def ingest_item_categories(
    spark: SparkSession, files: str | Sequence[str], output_path: str
) -> DataFrame:
    """Write each item's latest category to Parquet from CSV exports of the property log."""
    return write_parquet(
        get_latest_item_categories(read_export(spark, files, "item_properties")),
        output_path,
    )
