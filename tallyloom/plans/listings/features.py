"""Feature engineering steps for the price model, each exposed as a separate table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tallyloom.operators.cleaning import impute_missing
from tallyloom.operators.preprocessing import OneHot, Scaler
from tallyloom.plans.listings.layout import (
    CATEGORICAL,
    FEATURES,
    NUMERIC,
    derived_features,
    join_listings,
    read_listings,
)
from tallyloom.sources.tables import read_table


def listings_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the flats table, using the mean for numeric columns and the mode for flags."""
    flats = read_table(spark, data_dir, "flats").drop("building_id")
    return impute_missing(flats, flats.drop("id").columns).withColumnRenamed(
        "id", "flat_id"
    )


def listings_features(
    spark: SparkSession, data_dir: str, year: int = 2025
) -> DataFrame:
    """Compute each listing's building age, relative floor, first/last floor flag and area per room."""
    columns = [
        expr(sql_expr).alias(name) for name, sql_expr in derived_features(year).items()
    ]
    return read_listings(spark, data_dir).select("flat_id", *columns)


def listings_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and standardize the numeric features of listings and updates, fitting the scaler on listings only."""
    scaler = Scaler.fit(read_listings(spark, data_dir), NUMERIC)
    return scaler.transform(_read_listings_and_updates(spark, data_dir)).select(
        "source", "row_id", *NUMERIC
    )


def listings_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the categorical features of listings and updates, fitting the encoder on listings only."""
    encoder = OneHot.fit(read_listings(spark, data_dir), CATEGORICAL)
    return encoder.transform(_read_listings_and_updates(spark, data_dir)).select(
        "source", "row_id", "encoded"
    )


def _read_listings_and_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    def tag_with_source(df: DataFrame, source: str, id_col: str) -> DataFrame:
        return df.select(
            lit(source).alias("source"), col(id_col).alias("row_id"), *FEATURES
        )

    raw_updates = read_table(spark, data_dir, "flat_updates")
    buildings = read_table(spark, data_dir, "buildings")
    updates = join_listings(raw_updates, buildings, ["update_id"]).dropDuplicates(
        ["update_id"]
    )
    listings = tag_with_source(read_listings(spark, data_dir), "flats", "flat_id")
    return listings.unionByName(tag_with_source(updates, "flat_updates", "update_id"))
