"""Play log readers, time-based splits and shared configuration for the music jobs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from tallyloom.functions.parsing import timestamp_literal
from tallyloom.operators.factors import ALSParams
from tallyloom.operators.splits import time_split
from tallyloom.operators.trees import BoostingParams
from tallyloom.sources.files import read_parquet
from tallyloom.sources.filesystem import Location
from tallyloom.sources.tables import read_table

PREPARED_TABLES = {"tracks": "music_items", "interactions": "music_events"}


@dataclass(frozen=True)
class MusicParams:
    """Music job parameters with production defaults. Naive datetimes are treated as UTC."""

    label_start: datetime = datetime(2022, 12, 16)
    holdout_start: datetime = datetime(2022, 12, 24)
    seeds_since: datetime = datetime(2022, 11, 1)
    seed_min_plays: int = 50
    similar_tracks: int = 10
    neighbour_recall: float = 1.0
    candidates: int = 15
    negatives: int = 4
    list_length: int = 100
    als: ALSParams = ALSParams(iterations=15)
    ranker: BoostingParams = BoostingParams(
        trees=300, learning_rate=0.1, depth=6, seed=0
    )


DEFAULTS = MusicParams()


class PlaySplits(NamedTuple):
    """Plays split by time: ``train`` fits ALS, ``label`` provides ranker labels and ``holdout`` evaluates both."""

    train: DataFrame
    label: DataFrame
    holdout: DataFrame

    @classmethod
    def of(cls, plays: DataFrame, params: MusicParams) -> PlaySplits:
        return cls(*time_split(plays, [params.label_start, params.holdout_start]))


def to_operator_columns(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed({"track_id": "item_id", "started_at": "ts"})


def read_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read plays from the ``music_prepare`` output if present, otherwise from the raw table."""
    return _read_prepared_or_raw(spark, data_dir, "interactions")


def read_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read tracks keyed by ``item_id`` from the ``music_prepare`` output if present, otherwise from the raw table."""
    return _read_prepared_or_raw(spark, data_dir, "tracks")


def count_plays_per_period(plays: DataFrame, params: MusicParams) -> DataFrame:
    """Count ``train_plays``, ``label_plays`` and ``holdout_plays`` per listener in a single scan."""
    before_label, before_holdout = (
        col("ts") < timestamp_literal(cutoff)
        for cutoff in (params.label_start, params.holdout_start)
    )
    return (
        plays.filter(col("ts").isNotNull())
        .groupBy("user_id")
        .agg(
            count_if(before_label).alias("train_plays"),
            count_if(~before_label & before_holdout).alias("label_plays"),
            count_if(~before_holdout).alias("holdout_plays"),
        )
        .withColumn(
            "is_common",
            (col("train_plays") > 0) & (col("label_plays") + col("holdout_plays") > 0),
        )
    )


def get_holdout_listeners(plays: DataFrame, params: MusicParams) -> DataFrame:
    """Return listeners eligible for evaluation: those with plays in both the training and holdout periods."""
    return (
        count_plays_per_period(plays, params)
        .filter("train_plays > 0 AND holdout_plays > 0")
        .select("user_id")
    )


def _read_prepared_or_raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    prepared = Location(spark, data_dir) / PREPARED_TABLES[table]
    df = (
        read_parquet(spark, prepared.path)
        if prepared.exists()
        else read_table(spark, data_dir, table)
    )
    return to_operator_columns(df)
