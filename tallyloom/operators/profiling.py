"""Column profiles, distributions and correlations for exploratory plots."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    explode,
    first,
    floor,
    inline,
    least,
    lit,
    map_from_entries,
    percentile_approx,
    posexplode,
    row_number,
    sequence,
    size,
    sqrt,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from tallyloom.functions.arrays import skip_first, empty_if_null
from tallyloom.functions.numeric import is_finite, number, ratio, is_non_constant
from tallyloom.functions.statistics import pearson, tukey_fences
from tallyloom.operators.ordering import running_totals, top_k
from tallyloom.operators.partitioning import join_summary, union_all
from tallyloom.operators.quantiles import (
    QUARTILES,
    column_name_at,
    cumulative_counts,
    group_quantiles,
    unpivot_by_position,
    quantile_columns,
    value_frequencies,
)
from tallyloom.sources.local import create_local_dataframe

ACTIVITY_QUANTILES = {"median": 0.5, "p90": 0.9, "p95": 0.95, "p99": 0.99}


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return row, null and exact distinct counts, plus min and max as strings, for columns of any sortable type."""
    row_count = zeroifnull(F.sum("count"))
    null_count = zeroifnull(F.sum(when(col("value").isNull(), col("count"))))

    def profile_column(name: str) -> DataFrame:
        return value_counts(df.select(col(name).alias("value")), "value").agg(
            lit(name).alias("attribute"),
            row_count.alias("row_count"),
            null_count.alias("null_count"),
            ratio(null_count, row_count).alias("null_share"),
            F.count("value").alias("distinct_count"),
            F.min("value").cast("string").alias("min_value"),
            F.max("value").cast("string").alias("max_value"),
        )

    return union_all(map(profile_column, columns))


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return null and distinct counts, mean, sample stddev, min, max and exact quartiles per numeric column.

    All statistics are derived from value counts, so the table is scanned only once.
    """
    value, count = col("value"), col("count")
    frequencies = value_frequencies(df, columns).select(
        "attribute",
        "value",
        count.alias("rows"),
        when(value.isNotNull(), count).otherwise(0).alias("count"),
        (value * count).alias("mass"),
    )
    cumulative = running_totals(
        frequencies, ["value"], ["count", "mass"], ["attribute"]
    )
    mean = ratio("total_mass", "total_count")
    sum_of_squares = when(
        is_non_constant(value), F.sum(count * F.pow(value - mean, 2))
    ).otherwise(0.0)
    null_count = F.sum("rows") - F.sum(count)
    summary = cumulative.groupBy("attribute").agg(
        F.sum("rows").alias("row_count"),
        null_count.alias("null_count"),
        ratio(null_count, F.sum("rows")).alias("null_share"),
        F.count(value).alias("distinct_count"),
        first(mean).alias("mean"),
        when(F.sum(count) > 1, sqrt(ratio(sum_of_squares, F.sum(count) - 1))).alias(
            "stddev"
        ),
        F.min(value).alias("min_value"),
        *quantile_columns(QUARTILES),
        F.max(value).alias("max_value"),
    )
    return _add_missing_report_rows(summary, columns).fillna(
        0, ["row_count", "null_count", "distinct_count"]
    )


def approximate_fences(
    df: DataFrame, columns: Sequence[str], k: float = 1.5, accuracy: int = 10_000
) -> DataFrame:
    """Compute each column's Tukey fences from approximate quartiles, with the exact count of values outside them.

    A quartile's relative rank error is at most ``1 / accuracy``. Takes two scans and shuffles only sketches.
    """
    values = unpivot_by_position(df, columns).filter(col("value").isNotNull())
    approx_quartiles = values.groupBy("position").agg(
        percentile_approx("value", [0.25, 0.75], accuracy)
    )
    quartiles_by_position = dict(approx_quartiles.collect())
    q1, q3 = (
        lit(
            [
                quartiles_by_position.get(position, [None, None])[index]
                for position in range(len(columns))
            ]
        ).cast("array<double>")[col("position")]
        for index in (0, 1)
    )
    low, high = tukey_fences(q1, q3, k)
    report = values.groupBy("position").agg(
        column_name_at(columns).alias("attribute"),
        F.count("*").alias("value_count"),
        q1.alias("q1"),
        q3.alias("q3"),
        low.alias("fence_low"),
        high.alias("fence_high"),
        count_if(~col("value").between(low, high)).alias("outlier_count"),
    )
    return _add_missing_report_rows(report.drop("position"), columns).fillna(
        0, ["value_count", "outlier_count"]
    )


def value_counts(df: DataFrame, column: str, count_column: str = "count") -> DataFrame:
    """Count the occurrences of each value, including null."""
    return df.groupBy(column).agg(F.count("*").alias(count_column))


def crosstab(
    df: DataFrame, by: Sequence[str], column: str, values: Mapping[str, object]
) -> DataFrame:
    """Count each named value of ``column`` per group (0 if absent), along with the group's ``total`` row count."""
    count_exprs = [
        count_if(col(column) == value).alias(name) for name, value in values.items()
    ]
    return df.groupBy(*by).agg(*count_exprs, F.count("*").alias("total"))


def duplicate_report(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row with the duplicate count (``found``) and the ``total`` row count.

    Every row after the first for a key is a duplicate. Nulls compare equal.
    """
    total = zeroifnull(F.sum("count"))
    return (
        df.groupBy(*keys)
        .count()
        .agg((total - F.count("*")).alias("found"), total.alias("total"))
    )


def condition_report(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Return one ``(check_name, found, total)`` row per named condition, using a single scan."""
    checks = [
        struct(
            lit(name).alias("check_name"),
            count_if(condition).alias("found"),
            F.count("*").alias("total"),
        )
        for name, condition in conditions.items()
    ]
    return df.agg(array(*checks).alias("checks")).select(inline("checks"))


def empty_array_report(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a :func:`condition_report` of null or empty arrays, with one ``empty_NAME`` check per column."""
    return condition_report(
        df, {f"empty_{name}": size(empty_if_null(name)) == 0 for name in columns}
    )


def histogram(
    df: DataFrame,
    column: str,
    bins: int = 50,
    by: Sequence[str] = (),
    clip_quantile: float | None = None,
) -> DataFrame:
    """Compute the ``count`` and ``density`` of finite values in equal-width bins shared by all groups.

    Empty bins are included, and the last bin includes its upper edge. With ``clip_quantile``, the range ends at
    that exact quantile and larger values are clipped to it. A zero-width range is extended by 0.5 on each side.
    """
    values = df.filter(is_finite(column)).select(*by, number(column).alias("value"))
    low, high = values.agg(
        zeroifnull(F.min("value")), zeroifnull(F.max("value"))
    ).first()
    if clip_quantile is not None:
        high = (
            group_quantiles(values, "value", {"cap": clip_quantile})
            .fillna(high)
            .first()
            .cap
        )
    clipped = least("value", lit(high))
    if low == high:
        low, high = low - 0.5, high + 0.5

    bin_index = least(
        floor(ratio(bins * (clipped - low), lit(high - low))), lit(bins - 1)
    ).cast("int")
    counts = values.groupBy(*by, bin_index.alias("bin")).count()
    groups = counts.groupBy(*by).agg(
        map_from_entries(collect_list(struct("bin", "count"))).alias("counts"),
        F.sum("count").alias("total"),
    )
    all_bins = explode(sequence(lit(0), lit(bins - 1)))
    count = zeroifnull(try_element_at("counts", "bin"))
    return (
        groups.filter(col("total") > 0)
        .withColumn("bin", all_bins)
        .select(
            *by,
            "bin",
            (low + col("bin") * (high - low) / bins).alias("bin_low"),
            (low + (col("bin") + 1) * (high - low) / bins).alias("bin_high"),
            count.alias("count"),
            ratio(count / col("total"), lit((high - low) / bins)).alias("density"),
        )
    )


def box_stats(
    df: DataFrame, column: str, by: Sequence[str], k: float = 1.5
) -> DataFrame:
    """Compute exact quartiles, whiskers within ``k`` IQRs and the outlier count of each group's finite values."""
    frequencies = (
        df.filter(is_finite(column)).groupBy(*by, number(column).alias("value")).count()
    )
    cumulative = cumulative_counts(frequencies, by)
    quartiles = cumulative.groupBy(*by).agg(*quantile_columns(QUARTILES))
    within_fences = col("value").between(*tukey_fences(col("q1"), col("q3"), k))
    return (
        join_summary(cumulative, quartiles, by)
        .groupBy(*by)
        .agg(
            F.sum("count").alias("count"),
            *[first(name).alias(name) for name in QUARTILES],
            F.min(when(within_fences, col("value"))).alias("whisker_low"),
            F.max(when(within_fences, col("value"))).alias("whisker_high"),
            F.sum(when(within_fences, 0).otherwise(col("count"))).alias(
                "outlier_count"
            ),
        )
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of every ordered pair of columns, using pairwise-complete rows."""
    vectors = df.select(array(*map(number, columns)).alias("values"))
    upper_triangle = (
        vectors.select("values", posexplode("values").alias("a", "x"))
        .select(
            "a", "x", posexplode(skip_first("values", col("a"))).alias("offset", "y")
        )
        .select((col("a") * len(columns) + col("offset")).alias("pair"), "x", "y")
    )
    pairs = [
        (name_a, name_b, min(a, b) * len(columns) + abs(a - b))
        for a, name_a in enumerate(columns)
        for b, name_b in enumerate(columns)
    ]
    pair_names = create_local_dataframe(
        df.sparkSession, pairs, "attribute_a string, attribute_b string, pair int"
    )
    return _correlate(upper_triangle, pair_names)


def target_correlations(
    df: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    """Compute each feature's correlation with ``target``, ranked by signed and by absolute value."""
    values = df.select(
        posexplode(array(*map(number, features))).alias("pair", "x"),
        number(target).alias("y"),
    )
    pair_names = create_local_dataframe(
        df.sparkSession, enumerate(features), "pair int, feature string"
    )
    rounded_corr = F.round("correlation", 9)
    ranked = top_k(
        _correlate(values, pair_names),
        [rounded_corr.desc(), "feature"],
        len(features),
        "signed_rank",
    )
    absolute_window = Window.orderBy(F.abs(rounded_corr).desc(), "feature")
    return ranked.withColumn("absolute_rank", row_number().over(absolute_window))


def activity_counts(events: DataFrame, key: str) -> DataFrame:
    """Return the row ``count`` for each non-null key."""
    return value_counts(events.filter(col(key).isNotNull()), key)


def activity_summary(
    counts_by_entity: Mapping[str, DataFrame],
    quantiles: Mapping[str, float] = ACTIVITY_QUANTILES,
) -> DataFrame:
    """Return the number of keys, mean count and exact quantiles for each named :func:`activity_counts` table."""
    counts = union_all(
        df.select(lit(name).alias("entity"), col("count").alias("value"))
        for name, df in counts_by_entity.items()
    )
    summary = (
        cumulative_counts(counts.groupBy("entity", "value").count(), ["entity"])
        .groupBy("entity")
        .agg(
            F.sum("count").alias("key_count"),
            ratio(F.sum(col("value") * col("count")), F.sum("count")).alias("mean"),
            *quantile_columns(quantiles),
        )
    )
    return _add_missing_report_rows(summary, list(counts_by_entity), "entity").fillna(
        0, ["key_count"]
    )


def _correlate(values: DataFrame, pair_names: DataFrame) -> DataFrame:
    complete_pairs = values.filter(col("x").isNotNull() & col("y").isNotNull())
    correlations = complete_pairs.groupBy("pair").agg(
        F.count("*").alias("pair_count"), pearson("x", "y").alias("correlation")
    )
    return (
        pair_names.join(correlations, "pair", "left")
        .drop("pair")
        .fillna(0, ["pair_count"])
    )


def _add_missing_report_rows(
    report: DataFrame, names: Sequence[str], join_key: str = "attribute"
) -> DataFrame:
    """Add a row of nulls for each name missing from the report."""
    expected = create_local_dataframe(
        report.sparkSession, [(name,) for name in names], f"{join_key} string"
    )
    return expected.join(report, join_key, "left")
