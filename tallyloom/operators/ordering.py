"""Rankings and running totals that avoid shuffling an entire table or group into a single partition."""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from tallyloom.operators.partitioning import (
    MAX_BROADCAST_ROWS,
    join_summary,
    shuffle_partition_count,
)
from tallyloom.sources.local import collect_if_small, create_local_dataframe
from tallyloom.sources.workspace import materialize

Order = Sequence[Column | str]

_SLICE_COLUMN = "_slice"


def validate_k(k: int) -> None:
    """Raise ``ValueError`` if ``k`` is negative."""
    if k < 0:
        raise ValueError(f"a list length cannot be negative, got {k}")


def top_k(df: DataFrame, order_by: Order, k: int, rank: str = "rank") -> DataFrame:
    """Return the top ``k`` rows, ranked from 1. Intended for small ``k``; use :func:`global_rank` for large results."""
    validate_k(k)
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn(rank, F.row_number().over(Window.orderBy(*order_by)))
    )


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order_by: Order, k: int, rank: str = "rank"
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    Each input partition is limited to ``k`` rows per group before the final shuffle, to reduce skew from hot keys.
    Spark does this itself for ``k`` up to ``windowGroupLimitThreshold``; above that, the limit is applied explicitly.
    """
    validate_k(k)

    def limit_per_group(input_df: DataFrame, *group_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols).orderBy(*order_by)
        )
        return input_df.withColumn(rank, row_number).filter(col(rank) <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = limit_per_group(
            df.withColumn(_SLICE_COLUMN, spark_partition_id()), *by, _SLICE_COLUMN
        ).drop(_SLICE_COLUMN, rank)
    return limit_per_group(df, *by)


def global_rank(
    df: DataFrame,
    order_by: Order,
    by: Sequence[str] = (),
    rank: str = "rank",
    total: str | None = None,
) -> DataFrame:
    """Rank all rows from 1 within each ``by`` group; ``total`` names an optional column for the group size.

    Rows are range-partitioned to split large groups, then sorted and materialized to keep the partitions stable.
    A row's rank is its position within its partition plus its group's row count in preceding partitions.
    ``order_by`` must not produce ties.
    """
    partitioned = df.repartitionByRange(*by, *order_by).sortWithinPartitions(
        *by, *order_by
    )
    partitioned = materialize(
        partitioned.withColumns(
            {
                _SLICE_COLUMN: spark_partition_id(),
                "_place": monotonically_increasing_id(),
            }
        )
    )
    subtotals = partitioned.groupBy(*by, _SLICE_COLUMN).agg(
        count("*").alias("_sum_rows"), F.min("_place").alias("_first")
    )
    return join_summary(
        partitioned, _with_offsets(subtotals, by, ["rows"]), [*by, _SLICE_COLUMN]
    ).select(
        *df.columns,
        (col("_before_rows") + col("_place") - col("_first") + 1).alias(rank),
        *([col("_total_rows").alias(total)] if total else []),
    )


def running_totals(
    df: DataFrame, order_by: Order, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add the inclusive cumulative sum ``running_NAME`` and the group total ``total_NAME`` for each column.

    Sums restart for each ``by`` group. Rows are range-partitioned as in :func:`global_rank`, and ``order_by``
    must not produce ties.
    """
    partitioned = materialize(
        df.repartitionByRange(*by, *order_by).withColumn(
            _SLICE_COLUMN, spark_partition_id()
        )
    )
    subtotals = partitioned.groupBy(*by, _SLICE_COLUMN).agg(
        *[F.sum(name).alias(f"_sum_{name}") for name in columns]
    )
    window = (
        Window.partitionBy(*by, _SLICE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    repartitioned = partitioned.repartitionById(
        shuffle_partition_count(df.sparkSession), _SLICE_COLUMN
    )
    return join_summary(
        repartitioned, _with_offsets(subtotals, by, columns), [*by, _SLICE_COLUMN]
    ).select(
        *df.columns,
        *[
            (col(f"_before_{name}") + F.sum(name).over(window)).alias(f"running_{name}")
            for name in columns
        ],
        *[col(f"_total_{name}").alias(f"total_{name}") for name in columns],
    )


def encode_ids(df: DataFrame, column: str, index_col: str = "index") -> DataFrame:
    """Map the distinct non-null values of ``column`` to consecutive zero-based indices in ascending order."""
    ranked = global_rank(
        df.select(column).dropna().distinct(), [column], rank=index_col
    )
    return ranked.withColumn(index_col, col(index_col) - 1)


def _with_offsets(
    subtotals: DataFrame, by: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """For each ``_sum_NAME``, add its sum over the group's preceding partitions and its group total.

    The input has at most one row per partition plus one per group. Unless there are too many groups, the offsets
    are computed on the driver and broadcast.
    """
    rows = collect_if_small(subtotals, MAX_BROADCAST_ROWS)
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy(_SLICE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = subtotals.select(
        "*",
        *[
            zeroifnull(F.sum(f"_sum_{name}").over(preceding_window)).alias(
                f"_before_{name}"
            )
            for name in names
        ],
        *[
            F.sum(f"_sum_{name}").over(group_window).alias(f"_total_{name}")
            for name in names
        ],
    )
    if rows is None:
        return offsets

    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[_SLICE_COLUMN]):
        groups[repr(row[: len(by)])].append(row)
    output_rows = []
    for group in groups.values():
        prefix_sums = [
            itertools.accumulate([row[f"_sum_{name}"] or 0 for row in group], initial=0)
            for name in names
        ]
        *row_offsets, totals = zip(*prefix_sums, strict=True)
        output_rows += [
            (*row, *offset, *totals)
            for row, offset in zip(group, row_offsets, strict=True)
        ]
    return create_local_dataframe(subtotals.sparkSession, output_rows, offsets.schema)
