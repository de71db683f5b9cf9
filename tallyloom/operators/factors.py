"""Implicit-feedback matrix factorisation (Hu, Koren and Volinsky 2008) for recommendations and item similarity."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    floor,
    lit,
    row_number,
)

from tallyloom.operators.alternation import VECTORS, alternate
from tallyloom.operators.approximate_search import (
    approximate_neighbours,
    exact_neighbours,
)
from tallyloom.operators.interactions import PAIR_KEYS
from tallyloom.operators.ordering import running_totals
from tallyloom.operators.partitioning import fit_task_count, lookup_join, task_count
from tallyloom.operators.vector_search import exact_matches, round_score
from tallyloom.session import map_concurrently
from tallyloom.sources.local import create_local_dataframe
from tallyloom.sources.workspace import enable_checkpoints, materialize

COSINE_DECIMALS = 9
_MIN_PAIRS_PER_BLOCK = 1_000
_MAX_PAIRS_PER_BLOCK = 5_000_000
# Each iteration shuffles all vectors several times, and MLlib only cleans up shuffle files at a checkpoint.
_ROUNDS_PER_CHECKPOINT = 3
# Up to this many pairs, iterating in MLlib is cheaper than transferring the vectors to Python.
_MAX_MLLIB_PAIRS = 400_000
_MIN_PAIRS_PER_TASK = 100_000
_MAX_PAIRS_PER_TASK = 3_000_000


@dataclass(frozen=True)
class ALSParams:
    """Hyperparameters for alternating least squares. A pair's confidence is ``1 + alpha * strength``."""

    factors: int = 64
    regularisation: float = 0.05
    iterations: int = 25
    alpha: float = 1.0
    seed: int = 0


class Factors(NamedTuple):
    """Materialized ``(id, vector)`` tables keyed by the original ids."""

    users: DataFrame
    items: DataFrame


def fit_als(pairs: DataFrame, params: ALSParams) -> Factors:
    """Fit a factor vector for every user and item in materialized ``(user_id, item_id, strength)`` pairs.

    MLlib needs 32-bit ids, so users and items are re-indexed for the fit. An id without any positive
    strength gets the zero vector, which is its exact solution. For large inputs, MLlib only initialises the
    vectors and :func:`alternate` runs all iterations, giving the same result up to rounding error.
    """
    spark = pairs.sparkSession
    positive_pairs = pairs.filter(col("strength") > 0)
    num_pairs = positive_pairs.count()
    blocks = fit_task_count(num_pairs, _MIN_PAIRS_PER_BLOCK, _MAX_PAIRS_PER_BLOCK)
    users, items = map_concurrently(
        spark,
        lambda key: assign_balanced_indices(pairs, key, blocks, params.factors),
        PAIR_KEYS,
    )
    factor_dfs = [create_local_dataframe(spark, [], VECTORS)] * 2
    if num_pairs:
        enable_checkpoints(spark)
        indexed = lookup_join(
            lookup_join(positive_pairs, users, "user_id"), items, "item_id"
        )
        use_custom_solver = (
            num_pairs > _MAX_MLLIB_PAIRS
            and params.iterations > 0
            and params.regularisation > 0
        )
        if use_custom_solver:
            indexed = materialize(
                indexed.select(
                    "user_id_index", "item_id_index", col("strength").cast("float")
                )
            )
        model = ALS(
            implicitPrefs=True,
            rank=params.factors,
            regParam=params.regularisation,
            maxIter=0 if use_custom_solver else params.iterations,
            alpha=params.alpha,
            seed=params.seed,
            checkpointInterval=_ROUNDS_PER_CHECKPOINT,
            numUserBlocks=blocks,
            numItemBlocks=blocks,
            userCol="user_id_index",
            itemCol="item_id_index",
            ratingCol="strength",
        ).fit(_one_pair_per_user(indexed) if use_custom_solver else indexed)
        factor_dfs = [model.userFactors, model.itemFactors]
        if use_custom_solver:
            factor_dfs = _run_als_iterations(
                indexed, num_pairs, model.userFactors, params
            )

    def restore_ids(mapping_and_vectors: tuple[DataFrame, DataFrame]) -> DataFrame:
        id_mapping, vectors = mapping_and_vectors
        zero_vector = array_repeat(lit(0).cast("float"), params.factors)
        joined = id_mapping.toDF("id", "index").join(
            vectors.toDF("index", "vector"), "index", "left"
        )
        return materialize(
            joined.select("id", coalesce("vector", zero_vector).alias("vector"))
        )

    return Factors(
        *map_concurrently(
            spark, restore_ids, zip([users, items], factor_dfs, strict=True)
        )
    )


def _one_pair_per_user(pairs: DataFrame) -> DataFrame:
    """Build the minimal input for MLlib to initialise user vectors, which depend only on the user indices."""
    return (
        pairs.select("user_id_index")
        .distinct()
        .selectExpr("*", "user_id_index AS item_id_index", "1F AS strength")
    )


def _run_als_iterations(
    pairs: DataFrame, size: int, start: DataFrame, params: ALSParams
) -> list[DataFrame]:
    """Run ALS with the fewest blocks that fill whole task waves, since extra blocks increase vector replication."""
    blocks = task_count(
        pairs.sparkSession, size, _MIN_PAIRS_PER_TASK, _MAX_PAIRS_PER_TASK
    )
    tasks_per_wave = min(blocks, pairs.sparkSession.sparkContext.defaultParallelism)
    blocks = tasks_per_wave * math.ceil(blocks / tasks_per_wave)
    return alternate(
        pairs, start, blocks, params.iterations, params.regularisation, params.alpha
    )


def assign_balanced_indices(
    pairs: DataFrame, key: str, blocks: int, cost_per_id: int
) -> DataFrame:
    """Assign each id a ``KEY_index`` that balances the load across MLlib's blocks (index modulo ``blocks``).

    An id's cost is its pair count plus ``cost_per_id`` for the solve. MLlib cannot split an id across blocks,
    so an id that costs more than two average blocks gets a dedicated block.
    """
    costs = running_totals(
        pairs.groupBy(key).agg((count("*") + cost_per_id).alias("cost")),
        [key],
        ["cost"],
    )
    midpoint = col("running_cost") - col("cost") / 2
    assigned = costs.withColumn("block", floor(midpoint * blocks / col("total_cost")))
    offset = row_number().over(Window.partitionBy("block").orderBy(key)) - 1
    return materialize(
        assigned.select(
            key, (col("block") + blocks * offset).cast("int").alias(f"{key}_index")
        )
    )


def als_recommend(
    factors: Factors, users: DataFrame, seen: DataFrame, n: int = 100
) -> DataFrame:
    """Return the top ``n`` items by dot product for each of ``users`` that has a vector, excluding ``seen`` pairs."""
    queries = factors.users.join(
        users.select(col("user_id").alias("id")), "id", "left_semi"
    )
    history = lookup_join(seen, users.select("user_id"), "user_id", "left_semi").select(
        *PAIR_KEYS
    )
    return exact_matches(queries, factors.items, n, excluded=history).withColumnRenamed(
        "query_id", "user_id"
    )


def similar_items(
    vectors: DataFrame,
    k: int = 50,
    query_ids: DataFrame | None = None,
    recall: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Return each item's ``k`` nearest neighbours by cosine similarity as ``(item_id_1, rank, item_id_2, score)``.

    If ``query_ids`` is given, only those items are queried. A ``recall`` below 1 allows approximate search, which
    very large catalogues need. Scores are compared at nine decimals so that items with equal vectors tie, and
    ties are broken by id.
    """
    queries = (
        vectors
        if query_ids is None
        else vectors.join(query_ids.toDF("id"), "id", "left_semi")
    )
    if recall < 1:
        matches = approximate_neighbours(
            queries, vectors, k, recall, seed, COSINE_DECIMALS
        )
    else:
        matches = exact_neighbours(queries, vectors, k, COSINE_DECIMALS)
    return matches.withColumnsRenamed({"query_id": "item_id_1", "item_id": "item_id_2"})


def round_cosine_scores(neighbours: DataFrame) -> DataFrame:
    """Round cosine scores to the precision used for ranking, so sorting by score reproduces the stored order."""
    return neighbours.withColumn("score", round_score("score", COSINE_DECIMALS))
