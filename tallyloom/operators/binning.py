"""Feature binning for tree models.

Rows with identical bins follow the same path through every tree. Spark can therefore pre-aggregate them, so that
training cost scales with the number of distinct bin combinations instead of the row count.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, expr, lit, pmod

from tallyloom.functions.arrays import literal_array
from tallyloom.functions.numeric import random_sort_key

MAX_ABS_VALUE = 1e150
# Matches the bin count of MLlib's random forests, which also derive their bins from a sample of the rows.
QUANTIZATION_LEVELS = 32
_SAMPLE_ROWS = 20_000
_MIN_POOLS = 20_000
_MIN_POOLS_PER_CELL = 4


def finite(name: str) -> str:
    """Return SQL that clamps a feature to a finite double. Missing values sort last so a split can isolate them."""
    return (
        f"greatest(least(CAST(`{name}` AS DOUBLE), {MAX_ABS_VALUE}), -{MAX_ABS_VALUE})"
    )


def with_bins(
    df: DataFrame, thresholds: Mapping[str, Sequence[float]]
) -> tuple[DataFrame, list[str]]:
    """Add a bin index column per feature, and return the DataFrame and the new column names.

    The bin index is the number of thresholds below the value. Thresholds must be in ascending order.
    """
    value_cols, bin_cols = (
        [f"_{prefix}_{index}" for index in range(len(thresholds))]
        for prefix in ("value", "bin")
    )
    # Bucketizer includes the lower edge, whereas a tree sends a value equal to a threshold to the lower side.
    edges = [
        [
            -math.inf,
            *np.nextafter([*splits, MAX_ABS_VALUE], math.inf).tolist(),
            math.inf,
        ]
        for splits in thresholds.values()
    ]
    clamped = df.withColumns(
        {
            column: expr(finite(name))
            for column, name in zip(value_cols, thresholds, strict=True)
        }
    )
    binned = Bucketizer(
        splitsArray=edges, inputCols=value_cols, outputCols=bin_cols
    ).transform(clamped)
    return (
        binned.withColumns({name: col(name).cast("int") for name in bin_cols}).drop(
            *value_cols
        ),
        bin_cols,
    )


def aggregate_into_pools(
    df: DataFrame, keys: Sequence[str], features: Sequence[str], seed: int
) -> DataFrame:
    """Aggregate rows into pools, each with its features, ``_pool`` index, row count ``_weight`` and mean ``_label``.

    Each feature is quantized to its nearest level, so a split midway between two levels separates the pools exactly
    as it would their rows, with the same variance reduction. Rows with identical levels are randomly assigned to
    several pools, which a random forest then bootstraps instead of individual rows.
    """
    sample_df = df.orderBy(random_sort_key(seed + 1, *keys, *features)).limit(
        _SAMPLE_ROWS
    )
    sample = np.array(
        [
            column.to_numpy()
            for column in sample_df.selectExpr(*map(finite, features)).toArrow().columns
        ]
    )
    levels = {
        name: _quantization_levels(values)
        for name, values in zip(features, sample, strict=True)
    }
    midpoints = {
        name: (values[:-1] + values[1:]) / 2 for name, values in levels.items()
    }
    n_cells = np.unique(
        [*map(np.searchsorted, midpoints.values(), sample)], axis=1
    ).shape[1]
    pools_per_cell = max(_MIN_POOLS_PER_CELL, _MIN_POOLS // n_cells)

    binned, bin_cols = with_bins(df, midpoints)
    pools = binned.groupBy(
        *bin_cols,
        pmod(random_sort_key(seed + 2, *keys), lit(pools_per_cell)).alias("_pool"),
    )
    # Round to single precision to hide differences caused by the merge order of partial sums.
    mean = avg("_label").cast("float").cast("double")
    quantized = [
        literal_array(levels[name].tolist(), "double")[col(bin_col)].alias(name)
        for name, bin_col in zip(features, bin_cols, strict=True)
    ]
    totals = pools.agg(count("*").cast("double").alias("_weight"), mean.alias("_label"))
    return totals.select(*quantized, "_pool", "_weight", "_label")


def _quantization_levels(sample: np.ndarray) -> np.ndarray:
    """Return the distinct values, or evenly spaced quantiles if there are too many.

    Counts are capped so that a frequent value cannot dominate the quantiles.
    """
    values, counts = np.unique(sample, return_counts=True)
    if len(values) <= QUANTIZATION_LEVELS:
        return values
    cum_counts = np.minimum(counts, len(sample) / QUANTIZATION_LEVELS).cumsum()
    quantiles = values[
        np.searchsorted(
            cum_counts,
            (np.arange(QUANTIZATION_LEVELS) + 0.5)
            / QUANTIZATION_LEVELS
            * cum_counts[-1],
        )
    ]
    return np.union1d(quantiles, values[values == MAX_ABS_VALUE])
