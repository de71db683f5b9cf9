"""Text column expressions and helpers for isolating input columns from an operator's working columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    struct,
)


def named(name: str) -> Column:
    """Reference a column by its literal name, quoting it to handle dots and backticks."""
    return col("`" + name.replace("`", "``") + "`")


def sanitize_text(name: str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with the Unicode replacement character."""
    return coalesce(make_valid_utf8(named(name)), lit(""))


def split_on_whitespace(text: Column) -> Column:
    """Split text into non-empty tokens on ASCII whitespace."""
    return regexp_extract_all(text, lit(r"\S+"), 0)


def group_key(names: Iterable[str]) -> Column:
    """Combine columns into a null-safe composite join key."""
    return array(*[named(name).cast("string") for name in names]).cast("array<string>")


def pack_row(
    docs: DataFrame, without: str | None = None, **working_cols: Column
) -> DataFrame:
    """Pack the input columns into a ``row`` struct and add ``working_cols`` alongside it, avoiding name collisions.

    ``without`` names a large column to exclude, unless it is the only column.
    """
    passthrough_cols = [
        name for name in docs.columns if name != without
    ] or docs.columns
    row = struct(*map(named, passthrough_cols)).alias("row")
    return docs.select(
        row, *[column.alias(name) for name, column in working_cols.items()]
    )


def unpack_row(packed_df: DataFrame, *result_cols: str) -> DataFrame:
    """Unpack the ``row`` struct and append ``result_cols``, which replace input columns of the same name."""
    passthrough_cols = [
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return packed_df.select(
        *[col("row")[name].alias(name) for name in passthrough_cols], *result_cols
    )
