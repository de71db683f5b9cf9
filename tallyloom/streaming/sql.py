"""DuckDB reference queries over the raw tables that define the expected final output of the streaming jobs."""

from tallyloom.plans.shop.sql import (
    COVISITED_ITEMS,
    DAILY_FUNNEL,
    STRENGTH,
    VALID_EVENTS,
)

DAILY_FUNNEL_STEPS = f"SELECT * EXCLUDE (visitors) FROM ({DAILY_FUNNEL})"

PAIR_STRENGTHS = f"SELECT visitorid, itemid, {STRENGTH} AS strength FROM ({VALID_EVENTS}) GROUP BY ALL"

SIMILAR_LOOKUPS = f"""
SELECT timestamp_ms, visitorid, itemid, rank, item_id_2 AS similar_item_id, score
FROM shop_events JOIN ({COVISITED_ITEMS}) ON item_id_1 = itemid WHERE rank <= 10
"""

_LOG = """
SELECT * REPLACE (coalesce(route, '') AS route, coalesce(status, '') AS status),
    date_trunc('minute', ts) AS window_start
FROM request_log
"""
_LATENCIES = f"SELECT * FROM ({_LOG}) WHERE ts IS NOT NULL AND NOT isnan(latency_s)"
_FINITE_BOUNDS = (
    "'0.005', '0.01', '0.025', '0.05', '0.1', '0.25', '0.5', '1', '2.5', '5', '10'"
)
_SAMPLES = "SELECT DISTINCT *, date_trunc('minute', ts) AS window_start FROM metric_samples WHERE isfinite(value)"

REQUEST_TOTALS = f"""
SELECT route, count(*) AS requests, count(*) FILTER (status = 'ok') AS successes,
    count(*) FILTER (status = 'error') AS errors, count(*) FILTER (is_fallback) AS fallbacks
FROM ({_LOG}) GROUP BY route
"""

REQUEST_RATES = f"""
SELECT window_start, route, status, count(*) AS requests, count(*) / 60 AS per_second
FROM ({_LOG}) WHERE ts IS NOT NULL GROUP BY ALL
"""

LATENCY_BUCKETS = f"""
SELECT window_start, route, le, count(*) FILTER (latency_s <= CAST(le AS DOUBLE)) AS requests,
    requests / 60 AS per_second
FROM ({_LATENCIES}), (SELECT unnest([{_FINITE_BOUNDS}, '+Inf']) AS le) GROUP BY window_start, route, le
"""

_QUANTILES = ", ".join(
    f"coalesce(arg_min(a + (b - a) * ({q} * n - d) / (c - d), b) FILTER (c >= {q} * n), 10) AS {name}"
    for name, q in {
        "p50": "0.5::DOUBLE",
        "p95": "0.95::DOUBLE",
        "p99": "0.99::DOUBLE",
    }.items()
)

TRAILING_LATENCY_QUANTILES = f"""
WITH counts AS (
    SELECT window_start + to_minutes(step) AS window_end, route, b, count(*) AS n,
        count(*) FILTER (latency_s <= b) AS c
    FROM ({_LATENCIES}), range(1, 6) steps(step), (SELECT CAST(unnest([{_FINITE_BOUNDS}]) AS DOUBLE) AS b)
    GROUP BY window_end, route, b
),
buckets AS (
    SELECT *, lag(b, 1, 0) OVER rising AS a, lag(c, 1, 0) OVER rising AS d FROM counts
    WINDOW rising AS (PARTITION BY window_end, route ORDER BY b)
)
SELECT window_end, route, max(n) AS requests, {_QUANTILES} FROM buckets GROUP BY window_end, route
"""

CPU_RATES = f"""
SELECT window_start, instance, count(*) AS samples, sum(IF(value < previous, value, value - previous)) AS increase,
    increase / epoch(max(ts) - min(ts)) AS per_second
FROM (
    SELECT *, lag(value) OVER (PARTITION BY window_start, instance ORDER BY ts) AS previous
    FROM ({_SAMPLES}) WHERE metric = 'process_cpu_seconds_total'
)
GROUP BY window_start, instance HAVING samples > 1
"""

LATEST_GAUGES = f"""
SELECT window_start, metric, instance, arg_max(value, ts) AS latest_value,
    max(latest_value) OVER (PARTITION BY window_start, metric) AS fleet_max
FROM ({_SAMPLES}) WHERE metric IN ('process_resident_memory_bytes', 'ml_model_loaded')
GROUP BY window_start, metric, instance
"""

DASHBOARD_PANELS = f"""
WITH rates AS ({REQUEST_RATES}), gauges AS ({LATEST_GAUGES}),
minutes(panel, series, window_start, value) AS (
    SELECT 'route_rate', route, window_start, sum(requests) / 60 FROM rates GROUP BY route, window_start
    UNION ALL SELECT 'status_rate', status, window_start, per_second FROM rates WHERE route = '/api/price/'
    UNION ALL SELECT 'latency_bucket', le, window_start, per_second FROM ({LATENCY_BUCKETS}) WHERE route = '/api/price/'
    UNION ALL SELECT 'cpu', instance, window_start, per_second FROM ({CPU_RATES})
    UNION ALL SELECT 'memory', instance, window_start, latest_value FROM gauges WHERE metric <> 'ml_model_loaded'
    UNION ALL SELECT DISTINCT 'model_loaded', '', window_start, fleet_max FROM gauges WHERE metric = 'ml_model_loaded'
)
SELECT panel, series, window_start + INTERVAL 1 MINUTE AS window_end, value FROM minutes
UNION ALL SELECT 'latency_quantile', series, window_end, value
FROM ({TRAILING_LATENCY_QUANTILES}) UNPIVOT (value FOR series IN (p50, p95, p99)) WHERE route = '/api/price/'
"""
