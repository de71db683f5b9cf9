"""Data cleaning: type coercion, duplicate removal, missing value imputation and outlier filtering."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    first,
    isnan,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    try_to_timestamp,
    when,
)
from pyspark.sql.types import ArrayType, DataType, DoubleType, FloatType, NumericType

from tallyloom.functions.arrays import empty_if_null
from tallyloom.functions.numeric import number, is_non_constant
from tallyloom.functions.parsing import (
    epoch_to_timestamp,
    flag,
    is_valid_epoch,
    utc_date,
    parse_long,
)
from tallyloom.functions.statistics import tukey_fences
from tallyloom.operators.partitioning import lookup_join
from tallyloom.operators.quantiles import column_quantiles
from tallyloom.session import run_concurrently, map_concurrently
from tallyloom.sources.local import collect_if_small


def conform_columns(
    df: DataFrame,
    rename: Mapping[str, str] | None = None,
    cast: Mapping[str, DataType | str] | None = None,
    drop: Sequence[str] = (),
    lowercase: bool = False,
) -> DataFrame:
    """Drop, lower-case, rename and cast columns, in that order."""
    df = df.drop(*drop)
    if lowercase:
        df = df.toDF(*[name.lower() for name in df.columns])
    casts = {
        name: col(name).cast(data_type) for name, data_type in (cast or {}).items()
    }
    return df.withColumnsRenamed(dict(rename or {})).withColumns(casts)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (DoubleType, FloatType))
    ]
    return df.withColumns({name: when(~isnan(name), col(name)) for name in float_cols})


def normalize_booleans(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert boolean or string flags to 1/0. Strings other than ``true`` or ``false`` become null."""
    types = dict(df.dtypes)
    return df.withColumns(
        {
            name: col(name).cast("int") if types[name] == "boolean" else flag(name)
            for name in columns
        }
    )


def coerce_numeric(
    df: DataFrame, columns: Sequence[str], data_type: str = "long"
) -> DataFrame:
    """Cast string columns to a numeric type. Malformed or out-of-range values become null."""

    def parse_number(name: str) -> Column:
        # Integer casts reject strings like "12.0". Fall back to the slower regex only when the cast fails.
        return coalesce(
            col(name).try_cast(data_type), parse_long(name).try_cast(data_type)
        )

    return df.withColumns({name: parse_number(name) for name in columns})


def parse_event_time(
    df: DataFrame, column: str, unit: str = "ms", drop_invalid: bool = True
) -> DataFrame:
    """Add ``ts`` and its UTC ``event_date``, parsed from epoch values (``s``, ``ms``, ``us``) or ``text``.

    Strings without a time zone are interpreted in the session time zone.
    """
    ts = (
        try_to_timestamp(column) if unit == "text" else epoch_to_timestamp(column, unit)
    )
    if drop_invalid:
        df = df.filter(
            ts.isNotNull() if unit == "text" else is_valid_epoch(column, unit)
        )
    return df.withColumns({"ts": ts, "event_date": utc_date(ts)})


def drop_duplicate_groups(df: DataFrame, ignore: Sequence[str]) -> DataFrame:
    """Drop all occurrences of duplicated rows, comparing every column except those in ``ignore``.

    Partial aggregation reduces any number of duplicates to a count before the shuffle. Nulls compare equal.
    """
    key_cols = [name for name in df.columns if name not in ignore]
    groups = df.groupBy(*key_cols).agg(
        count("*").alias("_copies"), *[first(name).alias(name) for name in ignore]
    )
    return groups.filter(col("_copies") == 1).select(*df.columns)


def impute_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute numeric columns, widened to double, with their mean and other columns with their mode.

    Ties resolve to the smallest value. All-null columns stay null.
    """
    spark = df.sparkSession
    numeric_cols = [
        name for name in columns if isinstance(df.schema[name].dataType, NumericType)
    ]
    categorical_cols = [name for name in columns if name not in numeric_cols]
    df = df.withColumns({name: number(name) for name in numeric_cols})

    def compute_means() -> Sequence:
        # Use min for constant columns: rounding error in the mean would make imputed values differ from the rest.
        mean_exprs = [
            when(is_non_constant(name), avg(name)).otherwise(F.min(name))
            for name in numeric_cols
        ]
        return df.agg(*mean_exprs).first() if numeric_cols else []

    def compute_mode(name: str) -> object:
        counts = df.select(col(name).alias("value")).dropna().groupBy("value").count()
        mode_row = counts.orderBy(desc("count"), "value").first()
        return mode_row.value if mode_row else None

    means, modes = run_concurrently(
        spark,
        compute_means,
        lambda: map_concurrently(spark, compute_mode, categorical_cols),
    )
    fill_values = zip([*numeric_cols, *categorical_cols], [*means, *modes], strict=True)
    return df.withColumns(
        {name: coalesce(name, lit(value)) for name, value in fill_values}
    )


def filter_iqr_outliers(
    df: DataFrame, columns: Sequence[str], k: float = 1.5
) -> DataFrame:
    """Keep rows within ``k`` interquartile ranges of the exact quartiles in all ``columns``.

    Bounds are inclusive and computed from the unfiltered input. Rows with a null in any of ``columns`` are dropped.
    """
    quartiles = column_quantiles(df, columns, {"q1": 0.25, "q3": 0.75})
    rows = quartiles.select(
        "attribute", *tukey_fences(col("q1"), col("q3"), k)
    ).collect()
    bounds = {name: (low, high) for name, low, high in rows}
    in_bounds = [
        number(name).between(*bounds[name]) if name in bounds else lit(False)
        for name in columns
    ]
    return df.filter(reduce(operator.and_, in_bounds))


def normalize_id_arrays(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert each column to an array of non-null longs. Null becomes ``[]`` and a scalar id becomes ``[id]``."""

    def to_id_array(name: str) -> Column:
        array_col = (
            col(name)
            if isinstance(df.schema[name].dataType, ArrayType)
            else array(name)
        )
        return empty_if_null(array_compact(array_col.try_cast("array<long>")))

    return df.withColumns({name: to_id_array(name) for name in columns})


def prune_unknown_ids(
    df: DataFrame,
    key: str,
    column: str,
    known_ids: DataFrame,
    removed_col: str = "removed",
    max_inline: int = 1_000,
) -> DataFrame:
    """Remove ids from the array ``column`` that are not in the single-column DataFrame ``known_ids``.

    Element order, duplicates and rows left with an empty array are preserved. ``removed_col`` holds the number of
    removed elements. Up to ``max_inline`` known ids are inlined as literals to avoid a shuffle. Larger sets are
    joined and the arrays are rebuilt by ``key``, which must be unique.
    """
    known_ids = known_ids.toDF("_id").dropna().distinct()
    inline_rows = collect_if_small(known_ids, max_inline)
    if inline_rows is not None:
        ids = [row[0] for row in inline_rows]
        pruned = df.withColumn(
            "_kept", F.filter(column, lambda element: element.isin(ids))
        )
    else:
        elements = df.select(key, posexplode(column).alias("_position", "_id"))
        ordered_ids = sort_array(collect_list(struct("_position", "_id")))["_id"]
        matched = (
            lookup_join(elements, known_ids, "_id", "left_semi")
            .groupBy(key)
            .agg(ordered_ids.alias("_kept"))
        )
        pruned = df.join(matched, key, "left")
    valid_ids = empty_if_null("_kept")
    updates = {
        column: valid_ids,
        removed_col: size(empty_if_null(column)) - size(valid_ids),
    }
    return pruned.withColumns(updates).select(*df.columns, removed_col)
