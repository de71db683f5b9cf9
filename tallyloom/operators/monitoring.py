"""Service metrics from a request log and from sampled counters and gauges.

The log has ``ts``, ``route``, ``status``, ``latency_s`` and ``is_fallback``; samples have ``ts``,
``instance``, ``metric`` and ``value``. Windows are epoch-aligned and end-exclusive. Null labels are
treated as empty strings. The counting functions accept batch or streaming DataFrames; for streams, set a
watermark on ``ts`` to bound the state size.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    lag,
    lit,
    max_by,
    pmod,
    struct,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from tallyloom.functions.numeric import is_finite, ratio

MINUTE = timedelta(minutes=1)
# Upper bounds of the latency buckets, in seconds.
LATENCY_BOUNDS = (0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1, 2.5, 5, 10)
LATENCY_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def request_counters(log: DataFrame, by: Sequence[str] = ("route",)) -> DataFrame:
    """Count ``requests``, ``successes``, ``errors`` and ``fallbacks`` per label set."""
    return log.groupBy(*_label_columns(by)).agg(
        F.count("*").alias("requests"),
        count_if(col("status") == "ok").alias("successes"),
        count_if(col("status") == "error").alias("errors"),
        count_if("is_fallback").alias("fallbacks"),
    )


def request_rate(
    log: DataFrame, by: Sequence[str] = ("route", "status"), window: timedelta = MINUTE
) -> DataFrame:
    """Compute ``requests`` and ``per_second`` for each ``window_start`` and label set with at least one request."""
    return with_request_rate(
        _aggregate_by_window(
            log, window, _label_columns(by), F.count("*").alias("requests")
        ),
        window,
    )


def with_request_rate(counts: DataFrame, window: timedelta = MINUTE) -> DataFrame:
    """Set ``per_second`` to ``requests`` divided by the window duration in seconds."""
    return counts.withColumn("per_second", col("requests") / window.total_seconds())


def latency_buckets(
    log: DataFrame,
    by: Sequence[str] = ("route",),
    window: timedelta = MINUTE,
    bounds: Sequence[float] = LATENCY_BOUNDS,
) -> DataFrame:
    """Compute cumulative latency bucket counts per window and label set.

    ``requests`` counts rows that have a latency, and ``within_N`` counts those at or below ``bounds[N]``.
    """
    buckets = [
        count_if(col("latency_s") <= bound).alias(f"within_{n}")
        for n, bound in enumerate(bounds)
    ]
    return _aggregate_by_window(
        log.dropna(subset=["latency_s"]),
        window,
        _label_columns(by),
        F.count("*").alias("requests"),
        *buckets,
    )


def add_up(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum all non-key columns per key to merge counts from separate batches or windows."""
    return counts.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in counts.columns if name not in keys]
    )


def rolling_counts(
    counts: DataFrame,
    by: Sequence[str],
    num_windows: int = 5,
    window: timedelta = MINUTE,
) -> DataFrame:
    """Sum counts over the ``num_windows`` windows preceding each ``window_end``.

    Only the aggregated counts are exploded; a sliding window on the raw log would replicate every log row.
    """
    window_ends = array(
        *[col("window_start") + window * offset for offset in range(1, num_windows + 1)]
    )
    return add_up(
        counts.withColumn("window_end", explode(window_ends)).drop("window_start"),
        ["window_end", *by],
    )


def latency_histogram(
    buckets: DataFrame,
    keys: Sequence[str],
    window: timedelta = MINUTE,
    bounds: Sequence[float] = LATENCY_BOUNDS,
) -> DataFrame:
    """Unpivot :func:`latency_buckets` into one cumulative row per upper bound ``le``, ending with ``+Inf``."""
    columns = {f"{bound:g}": f"within_{n}" for n, bound in enumerate(bounds)} | {
        "+Inf": "requests"
    }
    rows = [
        struct(lit(le).alias("le"), col(name).alias("requests"))
        for le, name in columns.items()
    ]
    return with_request_rate(buckets.select(*keys, inline(array(*rows))), window)


def latency_quantiles(
    buckets: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float] = LATENCY_QUANTILES,
    bounds: Sequence[float] = LATENCY_BOUNDS,
) -> DataFrame:
    """Estimate quantiles from :func:`latency_buckets` by linear interpolation, capped at the last bound."""

    def estimate_quantile(q: float) -> Column:
        rank = q * col("requests")
        low, prev_count, candidates = 0.0, lit(0), []
        for n, high in enumerate(bounds):
            count = col(f"within_{n}")
            candidates.append(
                when(
                    count >= rank,
                    low + ratio((high - low) * (rank - prev_count), count - prev_count),
                )
            )
            low, prev_count = high, count
        return coalesce(*candidates, lit(float(low)))

    return buckets.select(
        *keys,
        "requests",
        *[estimate_quantile(q).alias(name) for name, q in quantiles.items()],
    )


def select_metric_samples(
    samples: DataFrame, metrics: Sequence[str], window: timedelta = MINUTE
) -> DataFrame:
    """Keep finite samples of the given ``metrics`` and add ``window_start``."""
    seconds = math.floor(window.total_seconds())
    start = timestamp_seconds(
        unix_seconds("ts") - pmod(unix_seconds("ts"), lit(seconds))
    )
    return samples.filter(col("metric").isin(*metrics) & is_finite("value")).withColumn(
        "window_start", start
    )


def counter_rate(samples: DataFrame) -> DataFrame:
    """Compute a counter's ``increase`` and rate per window and series with at least two samples.

    Expects distinct samples from :func:`select_metric_samples`. A decrease is treated as a counter reset to zero.
    The rate covers the sampled time span, without extrapolation.
    """
    series_keys = ["window_start", "metric", "instance"]
    prev_value = lag("value").over(Window.partitionBy(*series_keys).orderBy("ts"))
    delta = when(col("value") < prev_value, col("value")).otherwise(
        col("value") - prev_value
    )
    elapsed_seconds = (unix_micros(F.max("ts")) - unix_micros(F.min("ts"))) / 1e6
    rates = (
        samples.withColumn("step", delta)
        .groupBy(*series_keys)
        .agg(
            F.count("*").alias("samples"),
            F.sum("step").alias("increase"),
            ratio(F.sum("step"), elapsed_seconds).alias("per_second"),
        )
    )
    return rates.filter(col("samples") > 1)


def latest_readings(samples: DataFrame) -> DataFrame:
    """Return the latest sample per window and series from :func:`select_metric_samples`."""
    series = samples.groupBy("window_start", "metric", "instance")
    return series.agg(F.max("ts").alias("ts"), max_by("value", "ts").alias("value"))


def gauge_summary(latest: DataFrame) -> DataFrame:
    """Return each :func:`latest_readings` value as ``latest_value``, with the cross-instance maximum ``fleet_max``."""
    fleet_max = latest.groupBy("window_start", "metric").agg(
        F.max("value").alias("fleet_max")
    )
    instance_values = latest.select(
        "window_start", "metric", "instance", col("value").alias("latest_value")
    )
    return instance_values.join(fleet_max, ["window_start", "metric"])


def _label_columns(names: Sequence[str]) -> list[Column]:
    return [coalesce(name, lit("")).alias(name) for name in names]


def _aggregate_by_window(
    log: DataFrame, window: timedelta, labels: Sequence[Column], *aggregates: Column
) -> DataFrame:
    counts = log.groupBy(
        F.window("ts", f"{window.total_seconds():f} seconds"), *labels
    ).agg(*aggregates)
    return counts.select(col("window.start").alias("window_start"), *counts.columns[1:])
