"""Exploratory data analysis reports on the listings before cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators import profiling
from tallyloom.plans.listings.layout import ATTRIBUTES, FEATURES, LABEL, read_listings
from tallyloom.sources.tables import read_table


def listings_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each attribute: missing and distinct counts, mean, standard deviation and exact quartiles."""
    return profiling.describe_numeric(read_listings(spark, data_dir), ATTRIBUTES)


def listings_price_histogram(
    spark: SparkSession, data_dir: str, bins: int = 50
) -> DataFrame:
    """Count flats in equal-width price bins."""
    histogram = profiling.histogram(read_table(spark, data_dir, "flats"), LABEL, bins)
    return histogram.withColumnRenamed("count", "flat_count").drop("density")


def listings_price_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for price by room count and by building type."""
    group_cols = ["dimension", "group_value"]
    prices = read_listings(spark, data_dir).unpivot(
        LABEL, ["rooms", "building_type_int"], *group_cols
    )
    stats = profiling.box_stats(
        prices.dropna(subset=["group_value"]), LABEL, group_cols
    )
    return stats.withColumnRenamed("count", "flat_count")


def listings_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between all attributes."""
    return profiling.correlation_matrix(read_listings(spark, data_dir), ATTRIBUTES)


def listings_price_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their correlation with price."""
    return profiling.target_correlations(
        read_listings(spark, data_dir), FEATURES, LABEL
    )


def listings_fences_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each attribute's approximate outlier fences and what they would remove, as a cheap preview of cleaning."""
    return profiling.approximate_fences(read_listings(spark, data_dir), ATTRIBUTES)
