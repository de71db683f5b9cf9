"""Audit the raw music data and prepare the recommender's input tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from tallyloom.functions.numeric import ratio
from tallyloom.operators.cleaning import normalize_id_arrays, prune_unknown_ids
from tallyloom.operators.joins import catalog_entries, orphan_report
from tallyloom.operators.partitioning import union_all
from tallyloom.operators.profiling import duplicate_report, empty_array_report
from tallyloom.plans.music.plays import PREPARED_TABLES
from tallyloom.session import run_concurrently
from tallyloom.sources.files import write_json, write_parquet
from tallyloom.sources.tables import read_table
from tallyloom.sources.workspace import materialize, resolve_output_folder

logger = logging.getLogger(__name__)

# Maps each ID array column in the tracks table to the catalogue type it references.
ID_LISTS = {"albums": "album", "artists": "artist", "genres": "genre"}
_RAW_TABLES = ("tracks", "catalog_names", "interactions")


def music_prepare(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the item and event tables and return the items, keeping only genre IDs found in the catalogue."""
    output_dir = resolve_output_folder(spark, out_dir)
    paths = {table: f"{output_dir}/{name}" for table, name in PREPARED_TABLES.items()}
    tracks, catalog, plays = (read_table(spark, data_dir, name) for name in _RAW_TABLES)

    def write_items() -> DataFrame:
        items = normalize_id_arrays(tracks, list(ID_LISTS)).withColumnRenamed(
            "track_id", "item_id"
        )
        genres = catalog_entries(catalog, "genre").select("id")
        return write_parquet(
            prune_unknown_ids(items, "item_id", "genres", genres, "removed_genres"),
            paths["tracks"],
        )

    items, _, (missing_count, played_count) = run_concurrently(
        spark,
        write_items,
        lambda: write_parquet(
            plays.withColumnRenamed("track_id", "item_id"), paths["interactions"]
        ),
        orphan_report(
            plays, "track_id", tracks.select("track_id"), distinct=True
        ).first,
    )
    logger.info(
        "%d of %d played tracks are missing from the track table",
        missing_count,
        played_count,
    )
    write_json(
        spark,
        f"{output_dir}/report.json",
        {"played_tracks": played_count, "missing_played_tracks": missing_count},
    )
    return items


def music_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count empty arrays, unmatched IDs, missing timestamps and duplicate keys in the raw tables."""
    tracks, catalog, plays = (read_table(spark, data_dir, name) for name in _RAW_TABLES)

    def get_catalog_ids(entity_type: str) -> DataFrame:
        return catalog.filter(col("type") == entity_type).select("id")

    play_counts = materialize(_aggregate_play_audit_counts(plays))
    checks = {
        f"unknown_{name}": orphan_report(tracks, name, get_catalog_ids(entity_type))
        for name, entity_type in ID_LISTS.items()
    } | {
        "unnamed_tracks": orphan_report(tracks, "track_id", get_catalog_ids("track")),
        "unknown_played_tracks": orphan_report(
            play_counts, "track_id", tracks.select("track_id"), distinct=True
        ),
        "repeated_tracks": duplicate_report(tracks, ["track_id"]),
    }
    for name in ("repeated_plays", "repeated_pairs", "missing_times"):
        checks[name] = play_counts.agg(
            zeroifnull(F.sum(name)).alias("found"),
            zeroifnull(F.sum("plays")).alias("total"),
        )
    reports = [
        report.withColumn("check_name", lit(name)) for name, report in checks.items()
    ]
    audit = union_all([empty_array_report(tracks, list(ID_LISTS)), *reports])
    return audit.withColumn("share", ratio("found", "total"))


def _aggregate_play_audit_counts(plays: DataFrame) -> DataFrame:
    """Compute per-track audit counts in a single scan of the play log. Null keys compare equal."""
    sequence_counts = plays.groupBy("user_id", "track_id", "track_seq").agg(
        count("*").alias("plays"), count("started_at").alias("timed")
    )
    pair_counts = sequence_counts.groupBy("user_id", "track_id").agg(
        F.sum("plays").alias("plays"),
        F.sum("timed").alias("timed"),
        count("*").alias("numbers"),
    )
    return pair_counts.groupBy("track_id").agg(
        F.sum("plays").alias("plays"),
        (F.sum("plays") - F.sum("numbers")).alias("repeated_plays"),
        (F.sum("plays") - count("*")).alias("repeated_pairs"),
        (F.sum("plays") - F.sum("timed")).alias("missing_times"),
    )
