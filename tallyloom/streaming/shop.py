"""Tables updated incrementally from the shop's event stream."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators.funnels import add_rate, funnel_counts
from tallyloom.operators.interactions import interaction_strength
from tallyloom.operators.monitoring import add_up
from tallyloom.operators.serving import (
    lookup_similar,
    build_neighbour_lists,
    recent_events,
)
from tallyloom.plans.shop.events import (
    DEFAULTS,
    EVENT_WEIGHTS,
    ShopParams,
    read_events,
    timed,
    usable,
    visitors,
    to_shop_columns,
)
from tallyloom.plans.shop.preparation import get_daily_strengths_table
from tallyloom.plans.shop.serving import blended_lists, recent_items, serving_tables
from tallyloom.sources.files import read_parquet
from tallyloom.sources.keyed_table import BatchId, KeyedTable
from tallyloom.sources.workspace import materialize, resolve_output_folder, temporary
from tallyloom.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    IncrementalAggregate,
    for_each_batch,
    maintain_aggregate,
)
from tallyloom.streaming.serving import maintain_lists

DAILY_FUNNEL = IncrementalAggregate(
    "daily_funnel",
    ["event_date"],
    reduce=lambda events: funnel_counts(timed(events), ["event_date"]).select(
        "*", add_rate()
    ),
    combine=lambda daily_counts: add_up(
        daily_counts.drop("add_rate"), ["event_date"]
    ).select("*", add_rate()),
)
RECENT_ITEMS = IncrementalAggregate(
    "recent_items", ["user_id"], reduce=recent_items, combine=recent_events
)


def shop_daily_funnel_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain daily funnel metrics. Late events are attributed to their event date."""
    events = pace.read(spark, data_dir, "shop_events")
    return maintain_aggregate(
        events, DAILY_FUNNEL, resolve_output_folder(spark, out_dir), pace
    )


def shop_strength_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain interaction strength per visitor-item pair, so retraining does not have to rescan the event log.

    Daily strengths are also stored. To retrain from them, pass this job's output folder as ``strengths_dir``.
    """
    folder = resolve_output_folder(spark, out_dir)
    keys = ["visitorid", "itemid"]
    sum_by_pair = partial(add_up, keys=keys)
    totals_table = KeyedTable(
        spark,
        f"{folder}/strengths",
        "visitorid long, itemid long, strength long",
        keys,
        sum_by_pair,
    )
    daily_table = get_daily_strengths_table(spark, folder)

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with temporary(
            interaction_strength(
                usable(batch_df, "event_date"), EVENT_WEIGHTS, ["event_date"]
            )
        ) as increments:
            daily_table.merge(increments, batch_id)
            totals_table.merge(
                sum_by_pair(to_shop_columns(increments.drop("event_date"))), batch_id
            )

    return for_each_batch(
        pace.read(spark, data_dir, "shop_events"), process_batch, totals_table, pace
    )


def shop_recent_items_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each visitor's most recent items, ranked by descending event time."""
    events = pace.read(spark, data_dir, "shop_events")
    histories = maintain_aggregate(
        events, RECENT_ITEMS, resolve_output_folder(spark, out_dir), pace
    )
    return histories.select("user_id", "rank", "item_id", "ts")


def shop_similar_lookup_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    tables_dir: str | None = None,
    k: int = 10,
    params: ShopParams = DEFAULTS,
) -> DataFrame:
    """Look up the top ``k`` similar items for each incoming event's item and append them to a table."""
    folder = resolve_output_folder(spark, out_dir)
    similar_items = serving_tables(
        read_events(spark, data_dir), tables_dir, params
    ).similar
    events = pace.read(spark, data_dir, "shop_events").select(
        "timestamp_ms", "visitorid", "itemid"
    )
    lookup_results = lookup_similar(
        events, materialize(build_neighbour_lists(similar_items, k)), "itemid"
    )
    sink = lookup_results.writeStream.format("parquet").option(
        "path", f"{folder}/similar_lookups"
    )
    pace.run(sink, f"{folder}/similar_lookups_checkpoint")
    return read_parquet(spark, f"{folder}/similar_lookups", lookup_results.schema)


def shop_serving_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    tables_dir: str | None = None,
    params: ShopParams = DEFAULTS,
) -> DataFrame:
    """Maintain each visitor's blended recommendations, and count the lists that fell back to popular items."""
    k = params.list_length
    serving_lists = serving_tables(
        read_events(spark, data_dir), tables_dir, params
    ).packed(k)
    return maintain_lists(
        pace.read(spark, data_dir, "shop_events"),
        visitors,
        RECENT_ITEMS,
        serving_lists,
        partial(blended_lists, k=k),
        resolve_output_folder(spark, out_dir),
        pace,
    )
