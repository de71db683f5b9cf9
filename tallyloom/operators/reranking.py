"""The second stage of a recommender: merge candidates, label them, train a ranker and rerank them.

Candidates come from top-k lists, so each user has at most a few hundred and per-user windows are safe from skew.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    desc,
    lit,
    posexplode,
    row_number,
    when,
    zeroifnull,
)

from tallyloom.functions.arrays import literal_array
from tallyloom.functions.numeric import random_sort_key
from tallyloom.operators.interactions import PAIR_KEYS
from tallyloom.operators.ordering import top_k_per_group
from tallyloom.operators.partitioning import spread, union_all
from tallyloom.operators.trees import BoostingParams, Predictor, TrainingSet


def collect_top_items(ranking: DataFrame, k: int) -> list[int]:
    """Collect the top ``k`` item IDs of a single ranking, such as the popular items, in rank order."""
    return [
        item_id
        for _, item_id in sorted(
            ranking.filter(col("rank") <= k).select("rank", "item_id").take(k)
        )
    ]


def popular_candidates(users: DataFrame, popular_items: Sequence[int]) -> DataFrame:
    """Return the same ranked list for each of the distinct ``users``, scored from the list length down to 1."""
    exploded_items = posexplode(literal_array(popular_items, "long")).alias(
        "position", "item_id"
    )
    return (
        spread(users.select("user_id"), "user_id")
        .select("user_id", exploded_items)
        .select(
            "user_id",
            (col("position") + 1).alias("rank"),
            "item_id",
            (len(popular_items) - col("position")).alias("score"),
        )
    )


def merge_candidates(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Merge top-k lists into one row per user-item pair, with a score column named after each source (0 if absent).

    The data is shuffled once by user, and downstream steps reuse that partitioning.
    """

    def align_schema(source: str, df: DataFrame) -> DataFrame:
        scores = [
            (col("score") if name == source else lit(None)).cast("double").alias(name)
            for name in sources
        ]
        return df.select(*PAIR_KEYS, *scores)

    unioned = spread(
        union_all(align_schema(name, df) for name, df in sources.items()), "user_id"
    )
    return unioned.groupBy(*PAIR_KEYS).agg(
        *[zeroifnull(F.max(name)).alias(name) for name in sources]
    )


def label_candidates(candidates: DataFrame, positives: DataFrame) -> DataFrame:
    """Add ``target`` (1 for pairs in ``positives``, else 0) and keep only users with a positive candidate.

    The join key is ``user_id`` alone, so candidates already partitioned by user are not shuffled again.
    """
    user_positives = positives.groupBy("user_id").agg(
        collect_set("item_id").alias("_hits")
    )
    target = (
        when(array_contains("_hits", col("item_id")), 1).otherwise(0).alias("target")
    )
    labelled = candidates.join(user_positives, "user_id").select(
        *PAIR_KEYS, *candidates.drop(*PAIR_KEYS).columns, target
    )
    has_positive = F.max("target").over(Window.partitionBy("user_id")) == 1
    return (
        labelled.withColumn("_has_hit", has_positive)
        .filter("_has_hit")
        .drop("_has_hit")
    )


def sample_negatives(labelled: DataFrame, n: int = 4, seed: int = 0) -> DataFrame:
    """Keep all positive candidates and randomly sample up to ``n`` negatives per user."""
    random_window = Window.partitionBy("user_id", "target").orderBy(
        random_sort_key(seed, *PAIR_KEYS), "item_id"
    )
    ranked = labelled.withColumn("_draw", row_number().over(random_window))
    return ranked.filter((col("target") == 1) | (col("_draw") <= n)).drop("_draw")


def fit_ranker(
    train: DataFrame, features: Sequence[str], params: BoostingParams
) -> Predictor:
    """Fit a boosted-tree classifier that predicts the probability that a candidate's ``target`` is 1."""
    return TrainingSet.prepare(
        train, PAIR_KEYS, features, "target", params
    ).fit_classifier(params)


def rerank(candidates: DataFrame, ranker: Predictor, n: int = 100) -> DataFrame:
    """Return each user's top ``n`` candidates by predicted probability, stored in ``score``."""
    scored = ranker.predict(candidates.select(*PAIR_KEYS, *ranker.features), "score")
    ranked = top_k_per_group(
        scored.select(*PAIR_KEYS, "score"), ["user_id"], [desc("score"), "item_id"], n
    )
    return ranked.select("user_id", "rank", "item_id", "score")
