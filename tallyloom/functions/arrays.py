"""Column expressions for small ordered arrays."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    flatten,
    from_json,
    lit,
    size,
    zip_with,
)

from tallyloom.functions.numeric import as_column


def literal_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal, typed even when empty. Values are sent to the JVM in one call instead of one each."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def empty_if_null(items: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return coalesce(items, array())


def head(items: Column | str, count: Column | int) -> Column:
    """Return the first ``count`` elements."""
    return F.slice(items, 1, count)


def skip_first(items: Column | str, count: Column | int) -> Column:
    """Return the array without its first ``count`` elements."""
    return F.slice(items, count + 1, size(items))


def interleave(first: Column | str, second: Column | str) -> Column:
    """Interleave two arrays and append the remainder of the longer one. Null elements are dropped."""
    pairs = zip_with(
        as_column(first), as_column(second), lambda left, right: array(left, right)
    )
    return array_compact(flatten(pairs))
