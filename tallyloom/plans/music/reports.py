"""Reports on track popularity, genre popularity and listener activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from tallyloom.operators.interactions import (
    interaction_strength,
    item_audience,
    tag_popularity,
)
from tallyloom.operators.joins import join_dimension, catalog_entries, unused_items
from tallyloom.operators.ordering import global_rank, top_k
from tallyloom.operators.profiling import activity_counts, histogram
from tallyloom.plans.music.plays import read_plays, read_tracks
from tallyloom.sources.tables import read_table
from tallyloom.sources.workspace import materialize


def music_top_tracks(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the top ``k`` tracks by listener count, with their names."""
    audience = item_audience(interaction_strength(read_plays(spark, data_dir)))
    top_tracks = top_k(audience, [desc("users"), desc("events"), "item_id"], k)
    named_tracks = join_dimension(
        top_tracks,
        read_table(spark, data_dir, "catalog_names"),
        "item_id",
        "track",
        "track_name",
    )
    return named_tracks.selectExpr(
        "rank", "item_id AS track_id", "track_name", "users", "events AS plays"
    )


def music_genre_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank catalogue genres by the total play count of their tracks."""
    tracks = read_tracks(spark, data_dir)
    totals = tag_popularity(tracks, read_plays(spark, data_dir), "genres").toDF(
        "genre_id", "plays", "track_count"
    )
    names = catalog_entries(read_table(spark, data_dir, "catalog_names"), "genre").toDF(
        "genre_id", "genre_name"
    )
    ranked = global_rank(names.join(totals, "genre_id"), [desc("plays"), "genre_id"])
    return ranked.withColumn("rank", col("rank").cast("int"))


def music_unplayed_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs and names of catalogue tracks with no plays."""
    tracks = read_table(spark, data_dir, "tracks").select("track_id")
    unplayed = unused_items(
        tracks, read_table(spark, data_dir, "interactions"), "track_id"
    )
    return join_dimension(
        unplayed,
        read_table(spark, data_dir, "catalog_names"),
        "track_id",
        "track",
        "track_name",
    )


def music_listener_histogram(
    spark: SparkSession, data_dir: str, bins: int = 100, clip_quantile: float = 0.99
) -> DataFrame:
    """Build a histogram of plays per listener, clipping counts above ``clip_quantile`` into the last bin."""
    counts = materialize(activity_counts(read_plays(spark, data_dir), "user_id"))
    histogram_df = histogram(counts, "count", bins, clip_quantile=clip_quantile)
    return histogram_df.withColumnRenamed("count", "users").drop("density")
