"""Traffic and funnel reports over the raw event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    zeroifnull,
)

from tallyloom.operators import funnels, profiling
from tallyloom.operators.funnels import STEPS, add_rate, funnel_counts
from tallyloom.operators.ordering import top_k
from tallyloom.operators.partitioning import union_all
from tallyloom.plans.shop.events import read_events, timed
from tallyloom.plans.shop.ingest import get_latest_item_categories
from tallyloom.session import map_concurrently
from tallyloom.sources.tables import read_table
from tallyloom.sources.workspace import materialize

# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
_SKETCH_BITS = 14
_REACH_COLUMNS = {"visitors": "visitorid", "item_count": "itemid"}
_ENTITY_KEYS = {"visitor": "visitorid", "item": "itemid"}


def shop_event_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null count, distinct count, minimum and maximum of each event log column."""
    events = read_events(spark, data_dir)
    return profiling.profile_columns(events, events.columns)


def shop_event_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by type, including misspelt and null types."""
    return profiling.value_counts(read_events(spark, data_dir), "event", "row_count")


def shop_funnel_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the total row, visitor and item counts and the overall funnel metrics."""
    count_aggs = [
        count("*").alias("row_count"),
        *[count_distinct(key).alias(name) for name, key in _REACH_COLUMNS.items()],
    ]
    purchase_rate = (col("purchases") / greatest("adds", lit(1))).alias("purchase_rate")
    totals = funnel_counts(read_events(spark, data_dir), extra=count_aggs)
    return totals.select(
        "row_count", *_REACH_COLUMNS, *STEPS, add_rate(), purchase_rate
    )


def shop_daily_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily event counts, distinct visitors and funnel metrics."""
    visitor_aggs = [count_distinct("visitorid").alias("visitors")]
    daily_counts = funnel_counts(
        timed(read_events(spark, data_dir)), ["event_date"], visitor_aggs
    )
    return daily_counts.select("event_date", "events", "visitors", *STEPS, add_rate())


def shop_daily_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors and items per day and overall (period ``all``). Only sketches are shuffled."""
    sketch_aggs = [
        hll_sketch_agg(key, _SKETCH_BITS).alias(name)
        for name, key in _REACH_COLUMNS.items()
    ]
    daily_sketches = (
        timed(read_events(spark, data_dir))
        .groupBy("event_date")
        .agg(count("*").alias("row_count"), *sketch_aggs)
    )
    overall = daily_sketches.agg(
        zeroifnull(F.sum("row_count")).alias("row_count"),
        *[hll_union_agg(name).alias(name) for name in _REACH_COLUMNS],
    )
    periods = daily_sketches.withColumn(
        "period", col("event_date").cast("string")
    ).drop("event_date")
    return periods.unionByName(overall.withColumn("period", lit("all"))).select(
        "period",
        "row_count",
        *[hll_sketch_estimate(name).alias(name) for name in _REACH_COLUMNS],
    )


def shop_category_pivot(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` categories by event count, pivoted by event type."""
    return funnels.top_categories(
        _count_events_by_category(spark, data_dir), "categoryid", k
    )


def shop_category_funnel(
    spark: SparkSession,
    data_dir: str,
    min_views: int = 5000,
    min_adds: int = 500,
    k: int = 10,
) -> DataFrame:
    """Compute add-to-cart and purchase rates per category, ranking the top ``k`` that meet each traffic threshold."""
    counts = materialize(_count_events_by_category(spark, data_dir))
    return funnels.category_funnel(counts, "categoryid", min_views, min_adds, k)


def shop_top_viewed(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the ``k`` most viewed items."""
    views = profiling.activity_counts(
        read_events(spark, data_dir).filter(col("event") == STEPS["views"]), "itemid"
    )
    return top_k(
        views.withColumnRenamed("count", "views"), [desc("views"), "itemid"], k
    )


def shop_activity_histogram(
    spark: SparkSession, data_dir: str, bins: int = 50, clip_quantile: float = 0.99
) -> DataFrame:
    """Build histograms of events per visitor and per item. Counts above ``clip_quantile`` fall in the last bin."""

    def build_histogram(entity: str) -> DataFrame:
        counts = materialize(
            profiling.activity_counts(
                read_events(spark, data_dir), _ENTITY_KEYS[entity]
            )
        )
        histogram = profiling.histogram(
            counts, "count", bins, clip_quantile=clip_quantile
        )
        return histogram.select(lit(entity).alias("entity"), "*").withColumnRenamed(
            "count", "key_count"
        )

    return union_all(map_concurrently(spark, build_histogram, _ENTITY_KEYS)).drop(
        "density"
    )


def activity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise event counts per shop visitor and shop item, and per music listener for comparison."""
    events = read_events(spark, data_dir)
    listener_counts = {
        "listener": profiling.activity_counts(
            read_table(spark, data_dir, "interactions"), "user_id"
        )
    }
    shop_counts = {
        entity: profiling.activity_counts(events, key)
        for entity, key in _ENTITY_KEYS.items()
    }
    return profiling.activity_summary(listener_counts | shop_counts)


def _count_events_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    categories = get_latest_item_categories(
        read_table(spark, data_dir, "item_properties")
    )
    return funnels.category_counts(
        read_events(spark, data_dir), categories, "itemid", "categoryid"
    )
