"""View, cart and purchase funnels over a batch or streaming DataFrame with an ``event`` column.

Steps are counted independently of the order of a visitor's events, so a rate may exceed 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc

from tallyloom.functions.numeric import ratio
from tallyloom.operators.ordering import top_k

# Maps each funnel step to the event type it counts.
STEPS = {"views": "view", "adds": "addtocart", "purchases": "transaction"}
COUNT_COLUMNS = ("events", *STEPS)


def funnel_counts(
    events: DataFrame, by: Sequence[str] = (), extra: Sequence[Column] = ()
) -> DataFrame:
    """Compute total ``events``, the count for each funnel step and any ``extra`` aggregates per group."""
    step_counts = [
        count_if(col("event") == event_type).alias(step)
        for step, event_type in STEPS.items()
    ]
    return events.groupBy(*by).agg(count("event").alias("events"), *step_counts, *extra)


def add_rate() -> Column:
    """Return cart adds per view, or null if there are no views."""
    return ratio("adds", "views").alias("add_rate")


def purchase_rate() -> Column:
    """Return purchases per cart add, or null if there are no adds."""
    return ratio("purchases", "adds").alias("purchase_rate")


def category_counts(
    events: DataFrame, categories: DataFrame, item_col: str, category_col: str
) -> DataFrame:
    """Compute :func:`funnel_counts` per category, pre-aggregating by item to avoid join skew from hot items."""
    item_counts = funnel_counts(events.dropna(subset=["event", item_col]), [item_col])
    categorised = item_counts.join(categories.dropna(subset=[category_col]), item_col)
    return categorised.groupBy(category_col).agg(
        *[F.sum(name).alias(name) for name in COUNT_COLUMNS]
    )


def top_categories(counts: DataFrame, category_col: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` rows of :func:`category_counts` by event count, with ``others`` and ``total`` columns."""
    other_events = col("events") - sum(col(step) for step in STEPS)
    breakdown = counts.select(
        category_col, *STEPS, other_events.alias("others"), col("events").alias("total")
    )
    return top_k(breakdown, [desc("total"), category_col], k)


def category_funnel(
    counts: DataFrame,
    category_col: str,
    min_views: int = 5000,
    min_adds: int = 500,
    k: int = 10,
) -> DataFrame:
    """Compute add-to-cart and purchase rates from materialized :func:`category_counts`.

    For each rate, rank the top ``k`` categories that meet its threshold (``min_views`` or ``min_adds``).
    """
    rates = counts.select(category_col, *STEPS, add_rate(), purchase_rate())

    def rank_by_rate(rate_col: str, eligible: Column, rank: str) -> DataFrame:
        return top_k(
            rates.filter(eligible), [desc(rate_col), category_col], k, rank
        ).select(category_col, rank)

    add_ranks = rank_by_rate("add_rate", col("views") >= min_views, "add_rank")
    purchase_ranks = rank_by_rate(
        "purchase_rate", col("adds") >= min_adds, "purchase_rank"
    )
    return rates.join(add_ranks, category_col, "left").join(
        purchase_ranks, category_col, "left"
    )
