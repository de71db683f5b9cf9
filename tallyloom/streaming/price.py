"""Streaming inference for the price service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyloom.operators.monitoring import add_up
from tallyloom.operators.profiling import value_counts
from tallyloom.operators.regression import Regressor
from tallyloom.operators.requests import FEATURE_ERROR_COLUMNS, score_requests
from tallyloom.plans.listings.layout import FEATURES
from tallyloom.plans.price.params import DEFAULTS, PriceParams
from tallyloom.plans.price.scoring import try_load_model, resolve_or_train_model
from tallyloom.sources.keyed_table import BatchId, KeyedTable
from tallyloom.sources.workspace import resolve_output_folder, temporary
from tallyloom.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    for_each_batch,
    create_empty_batch,
)


def status_counts(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table holding the running count of distinct requests per status."""
    keys = ["status"]
    return KeyedTable(
        spark,
        f"{folder}/status_counts",
        "status string, requests long",
        keys,
        lambda df: add_up(df, keys),
    )


def score_request_stream(
    requests: DataFrame,
    model: Regressor | None,
    folder: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Score a request stream, store one response per request and update :func:`status_counts`.

    Requests that already have a response are dropped before scoring, no matter how late the retry arrives.
    """
    spark = requests.sparkSession

    def score_batch(df: DataFrame, batch_label: str) -> DataFrame:
        return score_requests(df, model, FEATURES).withColumn("batch", lit(batch_label))

    # Each request is stored only once, so no deduplication is needed across the table's folders.
    schema = score_batch(create_empty_batch(requests), "").schema
    responses_table = KeyedTable(
        spark, f"{folder}/answers", schema, ["request_id"], combine=lambda df: df
    )
    counts_table = status_counts(spark, folder)

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        batch_label = f"{batch_id.stream}/{batch_id.number}"
        with temporary(batch_df.select("request_id").distinct()) as request_ids:
            new_requests = batch_df.join(
                responses_table.read(matching=request_ids), "request_id", "left_anti"
            )
            responses_table.merge(
                score_batch(new_requests, batch_label).distinct(), batch_id
            )
            batch_responses = responses_table.read(matching=request_ids).filter(
                col("batch") == batch_label
            )
            counts_table.merge(
                value_counts(batch_responses, "status", "requests"), batch_id
            )

    return for_each_batch(requests, process_batch, responses_table, pace).drop("batch")


def price_request_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    model_path: str | None = None,
    params: PriceParams = DEFAULTS,
) -> DataFrame:
    """Validate and score price requests as they arrive, and store the responses."""
    model = try_load_model(
        spark, resolve_or_train_model(spark, model_path, data_dir, params)
    )
    requests = pace.read(spark, data_dir, "price_requests")
    return score_request_stream(
        requests, model, resolve_output_folder(spark, out_dir), pace
    ).drop(*FEATURE_ERROR_COLUMNS)
