"""Samples, train/test splits and folds of exact sizes.

Random sampling orders rows by a seeded hash of their unique ``keys``. Results are therefore deterministic for
the same rows and seed, regardless of input order, partitioning or task retries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime, timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    count,
    floor,
    greatest,
    lit,
    unix_micros,
    when,
)

from tallyloom.functions.numeric import random_sort_key, decimal_fraction_of
from tallyloom.functions.parsing import EPOCH, timestamp_literal
from tallyloom.operators.ordering import global_rank, validate_k, top_k_per_group
from tallyloom.operators.partitioning import join_summary
from tallyloom.operators.quantiles import cumulative_counts, value_at
from tallyloom.session import run_concurrently
from tallyloom.sources.local import collect_bounded, create_local_dataframe

MAX_STRATA = 100_000


def sample_n(
    df: DataFrame,
    n: int,
    keys: Sequence[str],
    seed: int = 0,
    by: Sequence[str] = (),
    rank_column: str = "draw",
) -> DataFrame:
    """Sample exactly ``n`` rows (all if fewer), overall or per group, numbered from 1 in ``rank_column``."""
    validate_k(n)
    if by:
        return top_k_per_group(
            df, by, _random_sort_keys([*by, *keys], seed), n, rank_column
        )
    return global_rank(df, _random_sort_keys(keys, seed), rank=rank_column).filter(
        col(rank_column) <= n
    )


def random_split(
    df: DataFrame, keys: Sequence[str], test_size: float = 0.2, seed: int = 42
) -> DataFrame:
    """Add a ``split`` column: ``test`` for exactly ``ceil(n * test_size)`` random rows, ``train`` for the rest."""
    is_test = col("_rank") <= ceil(decimal_fraction_of("_size", test_size))
    ranked = global_rank(df, _random_sort_keys(keys, seed), rank="_rank", total="_size")
    return ranked.select(*df.columns, _split_name(is_test))


def stratified_split(
    df: DataFrame,
    keys: Sequence[str],
    strata: Sequence[str],
    test_size: float = 0.2,
    seed: int = 42,
    folds: int = 0,
) -> DataFrame:
    """Split as in :func:`random_split`, allocating test rows to strata in proportion to their size.

    Leftover rows are allocated by largest remainder, with ties going to the lower stratum value. With ``folds``,
    training rows also get the ``fold`` that :func:`assign_folds` would assign, reusing the same sort.
    """
    sizes = df.groupBy(*strata).agg(count("*").alias("_places")).orderBy(*strata)
    stratum_rows, ranked = run_concurrently(
        df.sparkSession,
        lambda: collect_bounded(sizes, MAX_STRATA, "strata"),
        lambda: global_rank(
            df, _random_sort_keys(keys, seed), strata, rank="_rank", total="_size"
        ),
    )
    test_counts = _allocate_largest_remainder(
        [row[-1] for row in stratum_rows], Fraction(str(test_size))
    )
    quotas = [
        (*row[:-1], quota) for row, quota in zip(stratum_rows, test_counts, strict=True)
    ]
    with_quotas = join_summary(
        ranked, create_local_dataframe(df.sparkSession, quotas, sizes.schema), strata
    )
    training_rank = col("_rank") - col("_places")
    columns = [*df.columns, _split_name(training_rank <= 0)]
    if folds:
        fold = tile(training_rank, col("_size") - col("_places"), folds)
        columns.append(when(training_rank > 0, fold).alias("fold"))
    return with_quotas.select(*columns)


def assign_folds(
    df: DataFrame,
    keys: Sequence[str],
    k: int,
    shuffle: bool = True,
    strata: Sequence[str] = (),
    seed: int = 42,
    fold_column: str = "fold",
) -> DataFrame:
    """Assign folds from 0 to ``k - 1``, randomly or in key order. Fold sizes in a stratum differ by at most one."""
    if k < 1:
        raise ValueError(f"at least one fold is needed, got {k}")
    ranked = global_rank(
        df,
        _random_sort_keys(keys, seed) if shuffle else keys,
        strata,
        rank="_rank",
        total="_size",
    )
    return ranked.select(
        *df.columns, tile(col("_rank"), col("_size"), k).alias(fold_column)
    )


def tile(rank: Column, total: Column, n_buckets: int) -> Column:
    """Return the zero-based bucket for a rank. As with SQL ``NTILE``, the first buckets get the leftover rows."""
    size = _safe_int_divide(total, lit(n_buckets))
    remainder = total % n_buckets
    in_larger_bucket = rank <= remainder * (size + 1)
    bucket = when(in_larger_bucket, _safe_int_divide(rank - 1, size + 1)).otherwise(
        _safe_int_divide(rank - 1 - remainder, size)
    )
    return bucket.cast("int")


def time_split(
    events: DataFrame, cutoffs: Sequence[datetime], time_column: str = "ts"
) -> list[DataFrame]:
    """Split events into the periods before, between and after the ascending ``cutoffs``.

    An event exactly at a cutoff belongs to the later period. Events with a null timestamp are dropped.
    """
    end_conditions = [
        col(time_column) < timestamp_literal(cutoff) for cutoff in cutoffs
    ]
    start_conditions = [
        col(time_column).isNotNull(),
        *[~condition for condition in end_conditions],
    ]
    return [
        events.filter(start & end)
        for start, end in zip(
            start_conditions, [*end_conditions, lit(True)], strict=True
        )
    ]


def quantile_time_split(
    events: DataFrame,
    q: float = 0.8,
    fallback_q: float = 0.6,
    required: Column | None = None,
    time_column: str = "ts",
) -> list[DataFrame]:
    """Split events into those before and those at or after the exact ``q`` quantile of their timestamps.

    If a ``required`` condition is given and no event in the later period meets it, ``fallback_q`` is used instead.
    """
    cutoff, fallback_cutoff = _time_quantiles(events, time_column, [q, fallback_q])
    before, after = time_split(events, [cutoff], time_column)
    if required is not None and after.filter(required).isEmpty():
        return time_split(events, [fallback_cutoff], time_column)
    return [before, after]


def _time_quantiles(
    events: DataFrame, time_column: str, quantiles: Sequence[float]
) -> list[datetime]:
    """Return interpolated timestamp quantiles. Rounding them up to a whole microsecond does not affect comparisons."""

    def compute_cutoff(q: float) -> Column:
        position = decimal_fraction_of(col("total_count") - 1, q)
        low = value_at(floor(position))
        high = value_at(ceil(position))
        return (low + ceil((high - low) * F.max(position % 1))).cast("long")

    cumulative = cumulative_counts(
        events.groupBy(unix_micros(time_column).alias("value")).count()
    )
    return [
        EPOCH + timedelta(microseconds=micros or 0)
        for micros in cumulative.agg(*map(compute_cutoff, quantiles)).first()
    ]


def _allocate_largest_remainder(sizes: Sequence[int], fraction: Fraction) -> list[int]:
    """Allocate ``ceil(fraction * sum(sizes))`` rows by the largest-remainder method, breaking ties by lowest index."""
    total = sum(sizes)
    sample_size = math.ceil(fraction * total)
    quotas = [sample_size * size // total for size in sizes]
    by_remainder = sorted(
        range(len(sizes)), key=lambda index: -(sample_size * sizes[index] % total)
    )
    for index in by_remainder[: sample_size - sum(quotas)]:
        quotas[index] += 1
    return quotas


def _random_sort_keys(keys: Sequence[str], seed: int) -> list[Column | str]:
    return [random_sort_key(seed, *keys), *keys]


def _split_name(is_test: Column) -> Column:
    return when(is_test, "test").otherwise("train").alias("split")


def _safe_int_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, greatest(divisor, lit(1)))
