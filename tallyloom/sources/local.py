"""Helpers for moving small, bounded datasets between the Python driver and Spark."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, with exact size statistics. Reading it starts no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        dict(zip(struct.names, map(_to_arrow_value, row), strict=True)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_if_small(df: DataFrame, max_rows: int) -> list[Row] | None:
    """Collect ``df`` if it has at most ``max_rows`` rows, otherwise return None."""
    rows = df.take(max_rows + 1)
    return rows if len(rows) <= max_rows else None


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect ``df``, raising ValueError if it has more than ``max_rows`` rows."""
    rows = collect_if_small(df, max_rows)
    if rows is None:
        raise ValueError(f"more than {max_rows} {description}")
    return rows


def _to_arrow_value(value: object) -> object:
    """Convert datetimes to UTC. Collected timestamps are naive local times, which Arrow would misread as UTC."""
    return value.astimezone(UTC) if isinstance(value, datetime) else value
