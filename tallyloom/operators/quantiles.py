"""Exact quantiles for columns of any size.

Spark's built-in ``percentile`` collects all distinct values of a group in one task. This module counts the
values, sorts them across the cluster and selects by position. For whole columns, a sketch first brackets each
quantile so that only nearby values are shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    floor,
    greatest,
    least,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
)

from tallyloom.functions.arrays import literal_array
from tallyloom.functions.numeric import number
from tallyloom.operators.ordering import running_totals

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# The relative rank error is at most 1 / SKETCH_ACCURACY. Brackets extend ten times that error on each side.
SKETCH_ACCURACY = 10_000
_BRACKET_HALF_WIDTH = 10 / SKETCH_ACCURACY


def unpivot_by_position(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot to ``(position, value)`` rows, where ``position`` is the index in ``columns``. NaN becomes null."""
    return df.select(
        posexplode(array(*map(number, columns))).alias("position", "value")
    )


def column_name_at(columns: Sequence[str], position_column: str = "position") -> Column:
    """Look up a column name by position. Resolving names after grouping keeps strings out of the scan."""
    return literal_array(columns, "string")[col(position_column)]


def value_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(attribute, value, count)`` rows for several numeric columns in one scan, including nulls."""
    counts = unpivot_by_position(df, columns).groupBy("position", "value").count()
    return counts.select(column_name_at(columns).alias("attribute"), "value", "count")


def cumulative_counts(frequencies: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``running_count`` and ``total_count`` to the non-null ``(value, count)`` rows of each group."""
    return running_totals(
        frequencies.filter(col("value").isNotNull()), ["value"], ["count"], by
    )


def value_at(position: Column) -> Column:
    """Aggregate :func:`cumulative_counts` rows to the value at zero-based ``position`` in sorted order."""
    return F.min(when(col("running_count") > position, col("value")))


def quantile(q: float) -> Column:
    """Aggregate :func:`cumulative_counts` rows to a quantile, interpolating linearly at position ``q * (n - 1)``."""
    position = (col("total_count") - 1) * float(q)
    low = value_at(floor(position)).cast("double")
    high = value_at(ceil(position)).cast("double")
    return when(low == high, low).otherwise(
        low + (high - low) * F.max(position - floor(position))
    )


def quantile_columns(quantiles: Mapping[str, float]) -> list[Column]:
    return [quantile(q).alias(name) for name, q in quantiles.items()]


def group_quantiles(
    df: DataFrame, column: str, quantiles: Mapping[str, float], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group with non-null values, with one column per named quantile of ``column``."""
    frequencies = df.groupBy(*by, number(column).alias("value")).count()
    return (
        cumulative_counts(frequencies, by)
        .groupBy(*by)
        .agg(*quantile_columns(quantiles))
    )


def column_quantiles(
    df: DataFrame, columns: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one row of named quantiles for each column with non-null values, keyed by ``attribute``."""
    clamped = clamp_to_brackets(df, columns, list(quantiles.values()))
    cumulative = cumulative_counts(value_frequencies(clamped, columns), ["attribute"])
    return cumulative.groupBy("attribute").agg(*quantile_columns(quantiles))


def clamp_to_brackets(
    df: DataFrame, columns: Sequence[str], quantiles: Sequence[float]
) -> DataFrame:
    """Cast the columns to numbers and clamp values outside the brackets around ``quantiles`` to a bracket bound.

    Clamping preserves order, so it reduces cardinality without changing these quantiles. Columns with fewer than
    ``SKETCH_ACCURACY`` values are not clamped, because their brackets might not span two ranks.
    """
    edges = [
        min(max(q + sign * _BRACKET_HALF_WIDTH, 0.0), 1.0)
        for q in sorted(quantiles)
        for sign in (-1, 1)
    ]
    values = [number(name) for name in columns]
    sketches = [
        struct(F.count(value), percentile_approx(value, edges, SKETCH_ACCURACY))
        for value in values
    ]
    clamped = [
        _clamp_value(value, bounds) if count >= SKETCH_ACCURACY else value
        for value, (count, bounds) in zip(
            values, df.agg(*sketches).first(), strict=True
        )
    ]
    return df.select(*clamped).toDF(*columns)


def _clamp_value(value: Column, bounds: Sequence[float]) -> Column:
    """Clamp a value outside all brackets to the nearest bound below it, or to the first bound if there is none.

    ``bounds`` alternates lower and upper bounds.
    """
    candidates = [
        when(value >= low, least(value, lit(high)))
        for low, high in zip(bounds[::2], bounds[1::2])
    ]
    return when(value.isNotNull(), greatest(lit(bounds[0]), *candidates))
