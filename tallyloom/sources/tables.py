"""Schemas and batch and streaming readers for the raw tables.

Each table is stored in the data directory as ``NAME.parquet``, either a single file or a directory of files.
Timestamps are stored in UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyloom.sources.files import read_parquet
from tallyloom.sources.filesystem import Location

SCHEMAS = {
    "buildings": (
        "id long, build_year int, building_type_int int, latitude double, longitude double, "
        "ceiling_height double, flats_count int, floors_total int, has_elevator boolean"
    ),
    "flats": (
        "id long, building_id long, floor int, kitchen_area double, living_area double, rooms int, "
        "is_apartment boolean, studio boolean, total_area double, price double"
    ),
    "flat_updates": (
        "update_id long, extracted_at timestamp, "
        "id long, building_id long, floor int, kitchen_area double, living_area double, rooms int, "
        "is_apartment string, studio string, total_area double, price double"
    ),
    "price_requests": "request_id long, received_at timestamp, body string",
    "request_log": (
        "ts timestamp, instance string, route string, status string, latency_s double, is_fallback boolean"
    ),
    "metric_samples": "ts timestamp, instance string, metric string, value double",
    "tracks": "track_id long, albums array<long>, artists array<long>, genres array<long>",
    "catalog_names": "id long, type string, name string",
    "interactions": "user_id long, track_id long, track_seq int, started_at timestamp",
    "campaign": (
        "user_id long, recency int, history_segment int, history double, mens int, womens int, "
        "zip_code int, newbie int, channel int, treatment int, target int"
    ),
    "shop_events": "timestamp_ms long, visitorid long, event string, itemid long, transactionid long",
    "item_properties": "timestamp_ms long, itemid long, property string, value string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return read_parquet(spark, table_path(data_dir, name), SCHEMAS[name])


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a raw table as a file stream, including both existing and newly arriving files."""
    path = table_path(data_dir, name)
    if Location(spark, path).is_file():
        # The streaming file source accepts a directory or a glob pattern, but not a plain file path.
        path = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)
