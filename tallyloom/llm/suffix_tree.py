"""A probabilistic suffix tree (Ron, Singer and Tishby, 1996) over symbol sequences, stored in Spark tables.

Each node is a context (the preceding symbols), and its parent is that context without the oldest symbol. Each pass
grows the candidates by one level from the previous pass's frequent n-grams. A candidate is retained if its
next-symbol distribution diverges from its parent's by more than a penalty for sampling noise and model complexity.
"""

from __future__ import annotations

import math
from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    length,
    lit,
    log,
    log10,
    sequence,
    substr,
    substring,
    transform,
    when,
)

from tallyloom.llm.grams import SYMBOL_DTYPE, find_frequent_ngrams, sum_sequence_weights
from tallyloom.operators.partitioning import lookup_join
from tallyloom.sources.local import create_local_dataframe
from tallyloom.sources.workspace import materialize, temporary

_CONTEXTS_SCHEMA = "context binary, size long, backoff double, diverges boolean"
_TRANSITIONS_SCHEMA = (
    "context binary, gram binary, count long, share double, lift double"
)


@dataclass(frozen=True)
class TreeParams:
    """Suffix tree settings. Contexts and transitions need ``min_count`` occurrences, regardless of corpus size.

    The counts of rarer successors are redistributed according to the parent's distribution. ``discount`` is
    subtracted from every other count and redistributed over all symbols in the same way. With a ``penalty`` of 0.5,
    the divergence test is the Bayesian information criterion.
    """

    max_depth: int = 3
    min_count: int = 5
    discount: float = 0.75
    penalty: float = 0.5

    def __post_init__(self) -> None:
        if not 0 < self.discount < self.min_count:
            raise ValueError("discount must lie between 0 and min_count")


@dataclass(frozen=True)
class SuffixTree:
    """A tree materialized as ``contexts (context, size, backoff)`` and ``transitions (gram, count, share, lift)``.

    P(symbol | context) is the n-gram's ``share`` if it is in ``transitions``, and otherwise the context's back-off
    weight times P(symbol | parent). ``lift`` is the ratio of ``share`` to that back-off probability.
    """

    contexts: DataFrame
    transitions: DataFrame
    max_depth: int

    def with_gains(self, sequences: DataFrame, n_symbols: int) -> DataFrame:
        """Replace ``symbols`` with ``gain``, the log10 likelihood ratio of the full tree to the root distribution.

        ``sequences`` must be materialized, with ``n_symbols`` symbols in total and a unique ``number`` per row. The
        tree contains every suffix of its contexts and transitions, so the gain is simply the sum of the log back-off
        weights of matching contexts and the log lifts of matching transitions.
        """
        backoffs = self.contexts.select(
            col("context").alias("gram"), "size", col("backoff").alias("factor")
        )
        factors = backoffs.union(
            self.transitions.select("gram", "count", "lift")
        ).groupBy("gram")
        with temporary(
            factors.agg(
                F.sum(log10("factor")).alias("weight"), F.max("size").alias("count")
            )
        ) as weights:
            gains = sum_sequence_weights(
                sequences, n_symbols, weights, self.max_depth + 1
            ).toDF("number", "gain")
        return materialize(sequences.drop("symbols")).join(gains, "number", "left")


def fit_suffix_tree(
    sequences: DataFrame, root: DataFrame, n_symbols: int, params: TreeParams
) -> SuffixTree:
    """Fit a tree to all rows of the materialized ``symbols`` column, which holds ``n_symbols`` symbols in total.

    ``root`` is a materialized unigram table with each symbol's ``gram``, ``count`` and probability (``share``).
    """
    contexts = [create_local_dataframe(sequences.sparkSession, [], _CONTEXTS_SCHEMA)]
    transitions = [
        create_local_dataframe(sequences.sparkSession, [], _TRANSITIONS_SCHEMA)
    ]
    with ExitStack() as stack:

        def materialize_temp(df: DataFrame) -> DataFrame:
            return stack.enter_context(temporary(df))

        level = root.withColumn("in_parent", lit(n_symbols))
        for depth in range(1, params.max_depth + 1):
            ngram_counts = materialize_temp(
                find_frequent_ngrams(
                    sequences, n_symbols, depth + 1, params.min_count, level
                )
            )
            ngram_stats = materialize_temp(_with_parents(ngram_counts, level, depth))
            context_stats = materialize_temp(
                _evaluate_contexts(ngram_stats, level, n_symbols, params)
            )
            level = materialize_temp(
                _smooth_transitions(ngram_stats, context_stats, params)
            )
            contexts.append(context_stats.select(contexts[0].columns))
            transitions.append(level.select(transitions[0].columns))

        candidates = reduce(DataFrame.union, contexts)
        all_transitions = reduce(DataFrame.union, transitions)
        starts = sequence(lit(1), length("context"), lit(SYMBOL_DTYPE.itemsize))
        suffixes = explode(
            transform(starts, lambda start: substr("context", start))
        ).alias("context")
        retained_contexts = candidates.join(
            candidates.filter("diverges").select(suffixes).distinct(), "context"
        )
        nodes = materialize(retained_contexts.drop("diverges"))
        edges = materialize(
            lookup_join(all_transitions, nodes.select("context"), "context").drop(
                "context"
            )
        )
    return SuffixTree(nodes, edges, params.max_depth)


def _with_parents(
    ngram_counts: DataFrame, previous_level: DataFrame, depth: int
) -> DataFrame:
    """Add each transition's ``context``, and the count and probability of its symbol in the parent context."""
    width = depth * SYMBOL_DTYPE.itemsize
    parts = {
        "context": substring("gram", 1, width),
        "suffix": substring("gram", -width, width),
    }
    parents = previous_level.select("gram", "count", "share").toDF(
        "suffix", "in_parent", "parent_share"
    )
    return lookup_join(ngram_counts.withColumns(parts), parents, "suffix").drop(
        "suffix"
    )


def _evaluate_contexts(
    ngram_stats: DataFrame,
    previous_level: DataFrame,
    n_symbols: int,
    params: TreeParams,
) -> DataFrame:
    """Compute smoothing weights and run the divergence test for each context that has a transition."""
    sums = ngram_stats.groupBy("context").agg(
        count("*").alias("n_listed"),
        F.sum("count").alias("listed"),
        F.sum("in_parent").alias("listed_in_parent"),
        F.sum("parent_share").alias("share_in_parent"),
        F.sum(col("count") * log(col("count") / col("in_parent"))).alias("surprise"),
    )
    sizes = previous_level.select("gram", "count", "in_parent").toDF(
        "context", "size", "parent_size"
    )
    size = col("size")
    parent_size = col("parent_size")
    n_rare = col("size") - col("listed")

    # Kullback-Leibler divergence scaled by the context's count, treating all rare successors as one outcome.
    rare_term = when(
        n_rare > 0, n_rare * log(n_rare / (parent_size - col("listed_in_parent")))
    ).otherwise(0.0)
    divergence = col("surprise") + rare_term - size * log(size / parent_size)
    discount_mass = params.discount * col("n_listed") / size
    rare_weight = when(
        n_rare > 0, n_rare / size / (1 - col("share_in_parent"))
    ).otherwise(0.0)
    return sums.join(sizes, "context").select(
        "context",
        "size",
        discount_mass.alias("discounted"),
        (discount_mass + rare_weight).alias("backoff"),
        (
            divergence > params.penalty * col("n_listed") * math.log(max(n_symbols, 1))
        ).alias("diverges"),
    )


def _smooth_transitions(
    ngram_stats: DataFrame, contexts: DataFrame, params: TreeParams
) -> DataFrame:
    probability = (col("count") - params.discount) / col("size") + col(
        "discounted"
    ) * col("parent_share")
    lift = probability / (col("backoff") * col("parent_share"))
    return lookup_join(ngram_stats, contexts, "context").select(
        "context",
        "gram",
        "count",
        "in_parent",
        probability.alias("share"),
        lift.alias("lift"),
    )
