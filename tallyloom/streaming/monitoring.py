"""Service metrics and the dashboard table, updated incrementally from the request log and metric samples."""

from __future__ import annotations

from contextlib import ExitStack
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyloom.functions.numeric import as_column
from tallyloom.operators import monitoring
from tallyloom.operators.monitoring import (
    LATENCY_QUANTILES,
    MINUTE,
    add_up,
    with_request_rate,
)
from tallyloom.operators.partitioning import union_all
from tallyloom.session import map_concurrently
from tallyloom.sources.keyed_table import BatchId, KeyedTable
from tallyloom.sources.workspace import resolve_output_folder
from tallyloom.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    IncrementalAggregate,
    Transform,
    View,
    for_each_batch,
    maintain_aggregate,
    maintain_view,
    create_empty_batch,
)

# The sampled metrics and the route that the dashboard monitors in detail.
CPU_METRIC = "process_cpu_seconds_total"
MEMORY_METRIC = "process_resident_memory_bytes"
MODEL_LOADED_METRIC = "ml_model_loaded"
PRICE_ROUTE = "/api/price/"

_ROUTE_MINUTE_KEYS = ["window_start", "route"]
_STATUS_MINUTE_KEYS = [*_ROUTE_MINUTE_KEYS, "status"]
_ROUTE_TRAILING_KEYS = ["window_end", "route"]
_SERIES_MINUTE_KEYS = ["window_start", "metric", "instance"]

COUNTERS = IncrementalAggregate(
    "request_counters",
    ["route"],
    monitoring.request_counters,
    lambda df: add_up(df, ["route"]),
)
RATES = IncrementalAggregate(
    "request_rates",
    _STATUS_MINUTE_KEYS,
    monitoring.request_rate,
    lambda df: with_request_rate(add_up(df, _STATUS_MINUTE_KEYS)),
)
HISTOGRAM = View(
    IncrementalAggregate(
        "minute_buckets",
        _ROUTE_MINUTE_KEYS,
        monitoring.latency_buckets,
        lambda df: add_up(df, _ROUTE_MINUTE_KEYS),
    ),
    scope=["window_start"],
    finish=lambda buckets: monitoring.latency_histogram(buckets, _ROUTE_MINUTE_KEYS),
)
QUANTILES = View(
    IncrementalAggregate(
        "trailing_buckets",
        _ROUTE_TRAILING_KEYS,
        reduce=lambda request_log: monitoring.rolling_counts(
            monitoring.latency_buckets(request_log), ["route"]
        ),
        combine=lambda df: add_up(df, _ROUTE_TRAILING_KEYS),
    ),
    scope=["window_end"],
    finish=lambda buckets: monitoring.latency_quantiles(buckets, _ROUTE_TRAILING_KEYS),
)
# Keep raw samples in state: a late sample can fall between any two others and reveal a counter reset.
CPU_RATE = View(
    IncrementalAggregate(
        "cpu_samples",
        [*_SERIES_MINUTE_KEYS, "ts"],
        reduce=lambda samples: monitoring.select_metric_samples(
            samples, [CPU_METRIC]
        ).distinct(),
        combine=lambda samples: samples.distinct(),
    ),
    scope=["window_start", "instance"],
    finish=lambda samples: monitoring.counter_rate(samples).drop("metric"),
)
GAUGES = View(
    IncrementalAggregate(
        "latest_gauges",
        _SERIES_MINUTE_KEYS,
        reduce=lambda samples: monitoring.latest_readings(
            monitoring.select_metric_samples(
                samples, [MEMORY_METRIC, MODEL_LOADED_METRIC]
            )
        ),
        combine=monitoring.latest_readings,
    ),
    scope=["window_start", "metric"],
    finish=monitoring.gauge_summary,
)


def request_counters_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain running totals of requests, successes, errors and fallbacks per route."""
    return maintain_aggregate(
        pace.read(spark, data_dir, "request_log"),
        COUNTERS,
        resolve_output_folder(spark, out_dir),
        pace,
    )


def request_rate_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain requests per second by minute, route and status."""
    return maintain_aggregate(
        pace.read(spark, data_dir, "request_log"),
        RATES,
        resolve_output_folder(spark, out_dir),
        pace,
    )


def latency_histogram_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a cumulative latency histogram per minute and route."""
    path = f"{resolve_output_folder(spark, out_dir)}/latency_histogram"
    return _materialize_view(
        pace.read(spark, data_dir, "request_log"),
        HISTOGRAM,
        path,
        [*_ROUTE_MINUTE_KEYS, "le"],
        pace,
    )


def latency_quantiles_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain p50, p95 and p99 latency per route over a five-minute trailing window that slides every minute."""
    path = f"{resolve_output_folder(spark, out_dir)}/latency_quantiles"
    return _materialize_view(
        pace.read(spark, data_dir, "request_log"),
        QUANTILES,
        path,
        _ROUTE_TRAILING_KEYS,
        pace,
    )


def cpu_rate_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain CPU usage per instance and minute from the cumulative counter, accounting for counter resets."""
    path = f"{resolve_output_folder(spark, out_dir)}/cpu_rate"
    return _materialize_view(
        pace.read(spark, data_dir, "metric_samples"),
        CPU_RATE,
        path,
        ["window_start", "instance"],
        pace,
    )


def gauge_summary_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the latest memory and model-loaded gauge values per instance and minute, and the fleet-wide maximum."""
    path = f"{resolve_output_folder(spark, out_dir)}/gauges"
    return _materialize_view(
        pace.read(spark, data_dir, "metric_samples"),
        GAUGES,
        path,
        _SERIES_MINUTE_KEYS,
        pace,
    )


def service_dashboard_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    route: str = PRICE_ROUTE,
) -> DataFrame:
    """Maintain all dashboard panels in one table. Both inputs are unioned into one stream with a single checkpoint."""
    request_log = pace.read(spark, data_dir, "request_log").withColumn(
        "is_request", lit(True)
    )
    samples = pace.read(spark, data_dir, "metric_samples").withColumn(
        "is_request", lit(False)
    )
    stream = request_log.unionByName(samples, allowMissingColumns=True)
    schema = "panel string, series string, window_end timestamp, value double"
    table = KeyedTable(
        spark,
        f"{resolve_output_folder(spark, out_dir)}/dashboard",
        schema,
        ["panel", "series", "window_end"],
    )
    views = _build_dashboard_views(route)
    states = [view.summary.table(stream, f"{table.path}/state") for view in views]

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with ExitStack() as stack:
            stack.callback(batch_df.persist().unpersist)
            refresh_contexts = [
                view.refresh(state, batch_df, batch_id)
                for view, state in zip(views, states, strict=True)
            ]
            table.merge(
                union_all(
                    map_concurrently(spark, stack.enter_context, refresh_contexts)
                ),
                batch_id,
            )

    return for_each_batch(stream, process_batch, table, pace)


def _materialize_view(
    stream: DataFrame, view: View, path: str, keys: list[str], pace: TriggerConfig
) -> DataFrame:
    schema = view.finish(view.summary.reduce(create_empty_batch(stream))).schema
    return maintain_view(
        stream, view, KeyedTable(stream.sparkSession, path, schema, keys), pace
    )


def _build_dashboard_views(route: str) -> list[View]:
    is_request = col("is_request")
    matches_route = col("route") == route

    def build_rate_panels(rates: DataFrame) -> DataFrame:
        per_route = with_request_rate(
            add_up(rates.select(*_ROUTE_MINUTE_KEYS, "requests"), _ROUTE_MINUTE_KEYS)
        )
        per_status = _to_panel_rows(
            rates.filter(matches_route), "status_rate", "status", "per_second"
        )
        return _to_panel_rows(
            per_route, "route_rate", "route", "per_second"
        ).unionByName(per_status)

    def build_quantile_panel(quantiles: DataFrame) -> DataFrame:
        unpivoted = quantiles.unpivot(
            "window_end", list(LATENCY_QUANTILES), "quantile", "seconds"
        )
        return _to_panel_rows(unpivoted, "latency_quantile", "quantile", "seconds")

    def build_gauge_panels(gauges: DataFrame) -> DataFrame:
        memory = _to_panel_rows(
            gauges.filter(col("metric") == MEMORY_METRIC),
            "memory",
            "instance",
            "latest_value",
        )
        model_loaded = _to_panel_rows(
            gauges.filter(col("metric") == MODEL_LOADED_METRIC),
            "model_loaded",
            lit(""),
            "fleet_max",
        )
        return memory.unionByName(model_loaded.distinct())

    return [
        _to_panel_view(
            View(RATES, ["window_start"], lambda rates: rates),
            is_request,
            build_rate_panels,
        ),
        _to_panel_view(
            HISTOGRAM,
            matches_route,
            lambda df: _to_panel_rows(df, "latency_bucket", "le", "per_second"),
        ),
        _to_panel_view(QUANTILES, matches_route, build_quantile_panel),
        _to_panel_view(
            CPU_RATE,
            ~is_request,
            lambda df: _to_panel_rows(df, "cpu", "instance", "per_second"),
        ),
        _to_panel_view(GAUGES, ~is_request, build_gauge_panels),
    ]


def _to_panel_view(view: View, source_filter: Column, to_panels: Transform) -> View:
    """Wrap ``view`` to filter the unioned stream by ``source_filter`` and output dashboard rows."""
    aggregate = replace(
        view.summary, reduce=lambda df: view.summary.reduce(df.filter(source_filter))
    )
    return View(aggregate, view.scope, lambda state: to_panels(view.finish(state)))


def _to_panel_rows(
    df: DataFrame, panel: str, series_col: Column | str, value_col: str
) -> DataFrame:
    window_end = (
        col("window_end")
        if "window_end" in df.columns
        else col("window_start") + MINUTE
    )
    return df.select(lit(panel), as_column(series_col), window_end, value_col).toDF(
        "panel", "series", "window_end", "value"
    )
