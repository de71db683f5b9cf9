"""Schema and readers for listings. A listing is a flat record joined with its building's attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyloom.operators.cleaning import nan_to_null, normalize_booleans
from tallyloom.operators.partitioning import lookup_join
from tallyloom.sources.tables import read_table

KEYS = ["building_id", "flat_id"]
ATTRIBUTE_TYPES = {
    "build_year": "int",
    "building_type_int": "int",
    "latitude": "double",
    "longitude": "double",
    "ceiling_height": "double",
    "flats_count": "int",
    "floors_total": "int",
    "has_elevator": "int",
    "floor": "int",
    "kitchen_area": "double",
    "living_area": "double",
    "rooms": "int",
    "is_apartment": "int",
    "studio": "int",
    "total_area": "double",
    "price": "double",
}
ATTRIBUTES = list(ATTRIBUTE_TYPES)
LABEL = "price"
FEATURES = [name for name in ATTRIBUTES if name != LABEL]
FLAGS = ["has_elevator", "is_apartment", "studio"]
CATEGORICAL = ["building_type_int", "has_elevator", "rooms", "is_apartment", "studio"]
NUMERIC = [name for name in FEATURES if name not in CATEGORICAL]
UPDATE_VERSION = ["extracted_at", "update_id"]

_KEY_SCHEMA = ["building_id string", "flat_id long"]
SCHEMA = ", ".join(
    [*_KEY_SCHEMA, *[f"{name} {dtype}" for name, dtype in ATTRIBUTE_TYPES.items()]]
)
CLEAN_SCHEMA = ", ".join([*_KEY_SCHEMA, *[f"{name} double" for name in ATTRIBUTES]])


def join_listings(
    flats: DataFrame, buildings: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Inner join flats to buildings, converting flags to 1/0 and NaN to null, and retaining ``extra_cols``."""
    joined = lookup_join(
        flats, buildings.withColumnRenamed("id", "building_id"), "building_id"
    )
    listings = joined.select(
        col("building_id").cast("string"),
        col("id").alias("flat_id"),
        *ATTRIBUTES,
        *extra_cols,
    )
    return normalize_booleans(nan_to_null(listings), FLAGS)


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw flats and buildings tables and join them into listings."""
    return join_listings(
        read_table(spark, data_dir, "flats"), read_table(spark, data_dir, "buildings")
    )


def derived_features(year: int = 2025) -> dict[str, str]:
    """Return SQL expressions for building age in ``year``, relative floor, first/last floor flag and area per room."""
    return {
        "age": f"{year}L - build_year",
        "floor_rel": "try_divide(floor, floors_total)",
        "first_last": "IF(floor = 1 OR floor = floors_total, 1, 0)",
        "area_per_rm": "try_divide(total_area, rooms)",
    }
