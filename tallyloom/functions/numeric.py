"""Numeric expressions with consistent handling of missing values and division by zero."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nanvl, try_divide, xxhash64


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def is_finite(column: Column | str) -> Column:
    """Return whether the value is finite, or null for null. NaN fails because Spark orders it above infinity."""
    value = as_column(column).cast("double")
    return (value > -math.inf) & (value < math.inf)


def number(column: Column | str) -> Column:
    """Cast to double, mapping booleans to 1/0 and NaN to null."""
    return nanvl(as_column(column).cast("double"), lit(None))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null when the denominator is zero."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def decimal_fraction_of(total: Column | str, fraction: float) -> Column:
    """Compute ``total * fraction`` in decimal arithmetic so that ``floor`` and ``ceil`` of the result are exact."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"a fraction must lie between 0 and 1, got {fraction}")
    return as_column(total) * lit(Decimal(str(fraction)))


def is_non_constant(column: Column | str) -> Column:
    """Return whether a group's values differ. Avoids variance, which rounding can make positive for constants."""
    return F.min(column) < F.max(column)


def random_sort_key(seed: int, *keys: Column | str) -> Column:
    """Hash the seed and keys into a pseudorandom sort key that is deterministic across retries and repartitioning."""
    return xxhash64(lit(seed), *keys)
