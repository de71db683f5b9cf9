"""Customer data preparation and shared configuration for the promotion jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, log1p, when

from tallyloom.functions.numeric import number
from tallyloom.operators.experiments import STRATA, filter_valid_observations
from tallyloom.operators.splits import stratified_split
from tallyloom.operators.trees import ForestParams
from tallyloom.sources.tables import read_table

FEATURES = [
    "recency",
    "history_segment",
    "history",
    "mens",
    "womens",
    "zip_code",
    "newbie",
    "channel",
]
SEGMENTS = ["history_segment", "zip_code", "newbie", "mens", "womens", "channel"]


@dataclass(frozen=True)
class PromoParams:
    """Promotion job parameters with production defaults."""

    test_size: float = 0.2
    seed: int = 42
    folds: int = 3
    target_share: float = 0.3
    forest: ForestParams = ForestParams(trees=200, depth=8, seed=42)
    trials: int = 50
    concurrent_trials: int = 2


DEFAULTS = PromoParams()


def read_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "campaign")


def drop_incomplete_customers(customers: DataFrame) -> DataFrame:
    """Drop customers with a null or NaN in any feature column."""
    return customers.dropna(subset=FEATURES)


def with_split(customers: DataFrame, params: PromoParams, folds: int = 0) -> DataFrame:
    """Keep customers with a valid treatment and outcome, and add a ``split`` column stratified by both."""
    return stratified_split(
        filter_valid_observations(customers),
        ["user_id"],
        STRATA,
        params.test_size,
        params.seed,
        folds,
    )


def part(df: DataFrame, split: str) -> DataFrame:
    """Filter the output of :func:`with_split` to the ``train`` or ``test`` split."""
    return df.filter(col("split") == split)


def add_customer_features(customers: DataFrame) -> DataFrame:
    """Add ``log_history`` to reduce spend skew, and ``both_mw`` to flag both ``mens`` and ``womens`` affinity."""
    has_both_affinities = when((col("mens") == 1) & (col("womens") == 1), 1).otherwise(
        0
    )
    return customers.withColumns(
        {"log_history": log1p(number("history")), "both_mw": has_both_affinities}
    )
