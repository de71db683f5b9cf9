import itertools
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, when
from tallyloom.operators import interactions, reranking
from tallyloom.operators.factors import (
    ALSParams,
    als_recommend,
    assign_balanced_indices,
    fit_als,
    similar_items,
)
from tallyloom.operators.trees import BoostingParams
from tests.support import rows

PAIRS_SCHEMA = "user_id long, item_id long"
RECOMMENDATIONS_SCHEMA = "user_id long, rank int, item_id long"


def brute_force_cooccurrences(baskets, k):
    counts = Counter(
        pair for basket in baskets for pair in itertools.permutations(basket, 2)
    )
    sorted_pairs = sorted((a, -score, b) for (a, b), score in counts.items())
    return [
        (a, rank, b, -neg_score)
        for a, neighbours in itertools.groupby(sorted_pairs, lambda entry: entry[0])
        for rank, (_, neg_score, b) in enumerate(
            itertools.islice(neighbours, k), start=1
        )
    ]


def test_interaction_strength_sums_event_weights_and_keeps_zero_weight_pairs(frame):
    event_types = ["view", "view", "addtocart", "transaction", "View", None]
    events_df = frame(
        f"{PAIRS_SCHEMA}, event string",
        [(1, 1, event) for event in event_types] + [(1, 2, "wishlist")],
    )
    strengths_df = interactions.interaction_strength(
        events_df, {"view": 1, "addtocart": 3, "transaction": 5}
    )
    assert rows(strengths_df) == [(1, 1, 10), (1, 2, 0)]


def test_k_core_prunes_chain_left_by_single_min_support_pass(frame):
    core = [(user, item) for user in (1, 2) for item in (1, 2)]
    chain = [(10 + i, 2 + i + offset) for i in range(4) for offset in (0, 1)]
    pairs_df = frame(PAIRS_SCHEMA, core + chain)
    assert rows(interactions.filter_min_support(pairs_df, 2, 2)) == core + chain[:-1]
    assert rows(interactions.filter_k_core(pairs_df, 2, 2)) == core


def test_als_recovers_preference_clusters(frame):
    rng = np.random.default_rng(3)
    base_id = 3 * 2**40
    positives = [
        (base_id + user, base_id + item, 1)
        for user in range(60)
        for item in range(user % 3, 30, 3)
        if rng.random() < 0.6
    ]
    pairs_df = frame(f"{PAIRS_SCHEMA}, strength long", [*positives, (-1, base_id, 0)])
    factors = fit_als(pairs_df, ALSParams(factors=3, iterations=6))
    assert rows(factors.users.filter("id = -1"), "vector") == [([0.0] * 3,)]
    recommendations = rows(
        als_recommend(
            factors,
            pairs_df.filter("user_id > 0").select("user_id").distinct(),
            pairs_df,
            1,
        )
    )
    assert len(recommendations) == 60 and not {
        (user, item, 1) for user, _, item, _ in recommendations
    } & set(positives)
    assert (
        np.mean([user % 3 == item % 3 for user, _, item, _ in recommendations]) > 0.95
    )
    assert all(
        a != b and a % 3 == b % 3
        for a, _, b, _ in rows(similar_items(factors.items, 5))
    )


def test_balanced_indices_isolate_hot_user_in_own_factor_block(spark):
    pairs_df = spark.range(6_000).select(
        when(col("id") % 3 == 0, 50).otherwise(col("id") % 100).alias("user_id")
    )
    indices = dict(
        rows(assign_balanced_indices(pairs_df, "user_id", blocks=8, cost_per_id=0))
    )
    assert len(set(indices.values())) == 100 and [
        u for u in indices if indices[u] % 8 == indices[50] % 8
    ] == [50]
    assert (
        max(
            Counter(
                indices[user] % 8 for (user,) in rows(pairs_df) if user != 50
            ).values()
        )
        < 800
    )


def test_candidates_are_merged_labelled_and_downsampled(frame):
    personalised_df = frame(
        f"{PAIRS_SCHEMA}, score double", [(1, 0, -0.5), (1, 99, 0.25)]
    )
    popular_df = reranking.popular_candidates(
        frame("user_id long", [1, 2]), list(range(12))
    )
    merged_df = reranking.merge_candidates({"own": personalised_df, "pop": popular_df})
    subset_df = merged_df.filter("user_id = 1 AND item_id IN (0, 11, 99)")
    assert rows(subset_df) == [(1, 0, -0.5, 12), (1, 11, 0, 1), (1, 99, 0.25, 0)]

    labelled_df = reranking.label_candidates(
        merged_df, frame(PAIRS_SCHEMA, [(1, 0), (1, 0), (1, 5), (1, 99), (2, 500)])
    )
    assert Counter(rows(labelled_df, "user_id", "target")) == {(1, 1): 3, (1, 0): 10}
    sampled_rows = rows(reranking.sample_negatives(labelled_df))
    assert Counter(row[-1] for row in sampled_rows) == {1: 3, 0: 4}
    assert sampled_rows == rows(reranking.sample_negatives(labelled_df.repartition(3)))


def test_rerank_orders_candidates_by_predicted_relevance(frame):
    train_df = frame(
        f"{PAIRS_SCHEMA}, x double, target int",
        [(n, n % 5, n % 5 * 1.0, int(n % 5 == 3)) for n in range(50)],
    )
    ranker = reranking.fit_ranker(train_df, ["x"], BoostingParams(trees=2, depth=2))
    candidates_df = frame(
        f"{PAIRS_SCHEMA}, x double", [(1, 10, 0.0), (1, 11, 3.0), (1, 9, 1.0)]
    )
    assert rows(reranking.rerank(candidates_df, ranker, 2), "rank", "item_id") == [
        (1, 11),
        (2, 9),
    ]
