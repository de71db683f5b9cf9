import math
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql.functions import unix_seconds

from tallyloom.operators import monitoring
from tallyloom.sources.tables import SCHEMAS, stream_table
from tallyloom.streaming.runner import AVAILABLE_NOW
from tests.support import rows


def at(offset_seconds):
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(seconds=offset_seconds)


@pytest.mark.parametrize(
    ("latencies", "median"),
    [
        ([0.07] * 10 + [math.nan, None], 0.075),
        ([0.005], 0.0025),
        ([0.1, 11.0, math.inf], 10),
    ],
)
def test_latency_quantiles_are_interpolated_within_buckets(frame, latencies, median):
    buckets_df = monitoring.latency_buckets(
        frame("ts timestamp, latency_s double", [(at(0), x) for x in latencies]), []
    )
    assert monitoring.latency_quantiles(buckets_df, []).first().p50 == pytest.approx(
        median
    )


def test_counter_rate_treats_decrease_as_reset(frame):
    values = {0: 10.0, 5: 20.0, 7: math.nan, 10: 5.0, 60: 99.0}
    samples_df = frame(
        SCHEMAS["metric_samples"],
        [(at(second), "a", "cpu", value) for second, value in values.items()],
    )
    rates_df = monitoring.counter_rate(
        monitoring.select_metric_samples(samples_df, ["cpu"])
    )
    assert rows(rates_df, "samples", "increase", "per_second") == [(3, 15, 1.5)]


def test_streaming_request_rate_drops_events_older_than_watermark(
    spark, frame, tmp_path
):
    for batch_seconds in ([0, 30], [600], [700], [10, 2000]):
        log_df = frame(
            SCHEMAS["request_log"],
            [(at(second), "a", "/", "ok", 0.1, None) for second in batch_seconds],
        )
        log_df.coalesce(1).write.mode("append").parquet(
            str(tmp_path / "request_log.parquet")
        )
        stream_df = stream_table(spark, str(tmp_path), "request_log").withWatermark(
            "ts", "1 minute"
        )
        rates_df = monitoring.request_rate(stream_df)
        AVAILABLE_NOW.run(
            rates_df.writeStream.option("path", str(tmp_path / "rates")),
            str(tmp_path / "checkpoint"),
        )
    output_df = spark.read.parquet(str(tmp_path / "rates"))
    assert rows(output_df.select(unix_seconds("window_start") % 3600, "requests")) == [
        (0, 2),
        (600, 1),
        (660, 1),
    ]
