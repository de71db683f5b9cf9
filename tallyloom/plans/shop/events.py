"""Event log helpers and shared configuration for the shop jobs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyloom.operators.cleaning import parse_event_time
from tallyloom.operators.factors import ALSParams
from tallyloom.operators.trees import BoostingParams
from tallyloom.sources.tables import read_table

# Implicit feedback weight per event type. Higher weights indicate stronger interest in an item.
EVENT_WEIGHTS = {"view": 1, "addtocart": 3, "transaction": 5}
CART_ADD = "addtocart"

_OPERATOR_COLUMN_MAPPING = {"visitorid": "user_id", "itemid": "item_id"}


@dataclass(frozen=True)
class ShopParams:
    """Shop job parameters with production defaults. Naive datetimes are treated as UTC.

    ``popular_pool`` is the number of popular items included in each visitor's candidate set.
    """

    split_date: datetime = datetime(2015, 9, 1)
    min_items: int = 2
    min_visitors: int = 3
    neighbours: int = 50
    neighbour_recall: float = 1.0
    list_length: int = 100
    popular_pool: int = 100
    label_quantile: float = 0.8
    fallback_quantile: float = 0.6
    negatives: int = 4
    als: ALSParams = ALSParams(iterations=25)
    ranker: BoostingParams = BoostingParams(
        trees=800, learning_rate=0.1, depth=6, seed=0
    )


DEFAULTS = ShopParams()


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_events")


def timed(raw: DataFrame) -> DataFrame:
    """Parse ``timestamp_ms`` into ``ts`` and ``event_date``, dropping events with invalid timestamps."""
    return parse_event_time(raw, "timestamp_ms")


def usable(raw: DataFrame, *extra_columns: str) -> DataFrame:
    """Return ``(user_id, item_id, event, ts, *extra_columns)`` for events with both IDs and a valid timestamp."""
    events_with_ids = raw.filter(
        col("visitorid").isNotNull() & col("itemid").isNotNull()
    )
    return to_operator_columns(timed(events_with_ids)).select(
        "user_id", "item_id", "event", "ts", *extra_columns
    )


def filter_cart_adds(events: DataFrame) -> DataFrame:
    return events.filter(col("event") == CART_ADD)


def visitors(raw: DataFrame) -> DataFrame:
    """Return the distinct non-null visitor IDs in the raw events as ``user_id``."""
    return (
        to_operator_columns(raw)
        .select("user_id")
        .filter(col("user_id").isNotNull())
        .distinct()
    )


def to_operator_columns(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed(_OPERATOR_COLUMN_MAPPING)


def to_shop_columns(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed(
        {
            operator_col: shop_col
            for shop_col, operator_col in _OPERATOR_COLUMN_MAPPING.items()
        }
    )
