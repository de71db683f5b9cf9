"""Column expressions for tail probabilities, intervals and correlation."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    covar_pop,
    exp,
    lit,
    sequence,
    signum,
    sqrt,
    stddev_pop,
    when,
)

from tallyloom.functions.numeric import ratio, is_non_constant

MIN_P_VALUE = 1e-300
_ERFC_TERMS = 120


def two_sided_p_value(z: Column) -> Column:
    """Compute ``P(|Z| >= |z|)`` for a standard normal Z, accurate far into the tail.

    Evaluates ``erfc(|z| / sqrt(2))`` with a power series near zero and a continued fraction elsewhere
    (Abramowitz and Stegun 7.1.6 and 7.1.14), both by backward recurrence.
    """
    x = F.abs(z) / math.sqrt(2)
    terms = sequence(lit(_ERFC_TERMS), lit(1))
    scale = exp(-x * x) / math.sqrt(math.pi)
    series = aggregate(
        terms, lit(1.0), lambda acc, n: 1 + acc * 2 * x * x / (2 * n + 1)
    )
    continued_fraction = aggregate(terms, x, lambda acc, n: x + n / 2 / acc)
    p_value = when(x < 2, 1 - 2 * x * scale * series).otherwise(
        scale / continued_fraction
    )
    return when(p_value < MIN_P_VALUE, 0.0).otherwise(p_value)


def wilson_interval(
    successes: Column, trials: Column, z: float
) -> tuple[Column, Column]:
    """Return the bounds of the Wilson (1927) score interval for a proportion, or nulls for zero trials."""
    centre = successes + z * z / 2
    margin = z * sqrt(successes * (1 - ratio(successes, trials)) + z * z / 4)
    return (centre - margin) / (trials + z * z), (centre + margin) / (trials + z * z)


def pearson(x: Column | str, y: Column | str) -> Column:
    """Compute the Pearson correlation over a group of rows without nulls. Returns null if either column is constant."""
    coefficient = ratio(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    clamped = when(F.abs(coefficient) > 1, signum(coefficient)).otherwise(coefficient)
    return when(is_non_constant(x) & is_non_constant(y), clamped)


def tukey_fences(q1: Column, q3: Column, k: float = 1.5) -> tuple[Column, Column]:
    """Return the outlier bounds ``k`` interquartile ranges below ``q1`` and above ``q3``."""
    return q1 - k * (q3 - q1), q3 + k * (q3 - q1)
