"""Dimension lookups, change log deduplication and set operations between tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, max_by, struct, when, zeroifnull
from pyspark.sql.types import ArrayType

from tallyloom.operators.partitioning import lookup_join


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``version_cols`` values.

    Nulls sort lowest. Rows are partially aggregated before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), struct(*version_cols)).alias("_row")
    )
    return latest.select(*keys, "_row.*").select(*df.columns)


def latest_property(
    log: DataFrame, property_name: str, key: str, time_col: str
) -> DataFrame:
    """Return a property's latest ``value`` per key from a ``(key, time_col, property, value)`` change log.

    Rows with a null key or time are ignored. Ties on time are broken by the highest value.
    """
    changes = (
        log.filter(col("property") == property_name)
        .select(key, time_col, "value")
        .dropna(subset=[key, time_col])
    )
    return latest_per_key(changes, [key], [time_col, "value"]).drop(time_col)


def catalog_entries(catalog: DataFrame, entry_type: str) -> DataFrame:
    """Return one ``(id, name)`` row per id of ``entry_type`` in an ``(id, type, name)`` catalogue.

    Duplicate ids resolve to the minimum name.
    """
    entries = catalog.filter((col("type") == entry_type) & col("id").isNotNull())
    return entries.groupBy("id").agg(F.min("name").alias("name"))


def join_dimension(
    df: DataFrame, catalog: DataFrame, on: str, entry_type: str, name_col: str = "name"
) -> DataFrame:
    """Add the catalogue name for join key ``on``, or null if unmatched. Duplicate entries do not multiply rows."""
    return lookup_join(
        df, catalog_entries(catalog, entry_type).toDF(on, name_col), on, "left"
    )


def filter_known_values(
    df: DataFrame, reference: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Keep rows whose value in each of ``columns`` appears in the same column of ``reference``."""
    filtered = df
    for name in columns:
        filtered = lookup_join(
            filtered, reference.select(name).distinct(), name, "left_semi"
        )
    return filtered.select(*df.columns)


def orphan_report(
    child: DataFrame, column: str, parent: DataFrame, distinct: bool = False
) -> DataFrame:
    """Return one row counting the foreign keys missing from ``parent`` (``found``) and all those checked (``total``).

    ``column`` holds ids or arrays of ids, and ``parent`` must have a single column. Null ids are ignored. Every
    occurrence is counted unless ``distinct`` is set, in which case each id is counted once.
    """
    is_array = isinstance(child.schema[column].dataType, ArrayType)
    child_ids = child.select(
        (explode(column) if is_array else col(column)).alias("id")
    ).dropna()
    parent_ids = parent.toDF("id").dropna().distinct().withColumn("known", lit(True))
    weight = lit(1) if distinct else col("count")
    joined = child_ids.groupBy("id").count().join(parent_ids, "id", "left")
    return joined.agg(
        zeroifnull(F.sum(when(col("known").isNull(), weight))).alias("found"),
        zeroifnull(F.sum(weight)).alias("total"),
    )


def unused_items(items: DataFrame, events: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``items`` whose key does not appear in ``events``."""
    return items.join(events.select(key).distinct(), key, "left_anti")


def common_users(*dfs: DataFrame, key: str = "user_id") -> DataFrame:
    """Return the distinct non-null keys present in every DataFrame."""
    users = [df.select(key).dropna().distinct() for df in dfs]
    return reduce(lambda left, right: left.join(right, key, "left_semi"), users)
