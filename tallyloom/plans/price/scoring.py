"""Score listings and raw service requests with a saved price model."""

from __future__ import annotations

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators.regression import Regressor, batch_score
from tallyloom.operators.requests import score_requests, validate_requests
from tallyloom.plans.listings.layout import FEATURES, LABEL, read_listings
from tallyloom.plans.price.dataset import Split
from tallyloom.plans.price.params import DEFAULTS, PriceParams
from tallyloom.plans.price.training import BASELINE, fit_and_save
from tallyloom.sources.tables import read_table
from tallyloom.sources.workspace import new_scratch_path

logger = logging.getLogger(__name__)


def resolve_or_train_model(
    spark: SparkSession, model_path: str | None, data_dir: str, params: PriceParams
) -> str:
    """Return ``model_path`` if given; otherwise train and save the baseline model and return its path."""
    if model_path:
        return model_path
    scratch_dir = new_scratch_path(spark, "price-model")
    fit_and_save(
        Split.from_raw(spark, data_dir, params).train,
        BASELINE,
        params.boosting,
        scratch_dir,
    )
    return f"{scratch_dir}/model"


def try_load_model(spark: SparkSession, model_path: str) -> Regressor | None:
    """Load the saved model, returning None on failure so the service can still respond to requests."""
    try:
        return Regressor.load(spark, model_path)
    except (Py4JJavaError, PySparkException, ValueError, KeyError, TypeError):
        logger.exception(
            "No price model at %s; valid requests will be answered with request_failed",
            model_path,
        )
        return None


def price_batch_scoring(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    params: PriceParams = DEFAULTS,
) -> DataFrame:
    """Score all listings with a saved model, including those that cleaning would drop."""
    scored = batch_score(
        read_listings(spark, data_dir),
        resolve_or_train_model(spark, model_path, data_dir, params),
    )
    return scored.select("flat_id", LABEL, "prediction")


def price_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request against the required features and report any that are missing or extra."""
    return validate_requests(_read_requests(spark, data_dir), FEATURES).distinct()


def price_request_scoring(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    params: PriceParams = DEFAULTS,
) -> DataFrame:
    """Return one prediction or error per request, deduplicating retries."""
    model = try_load_model(
        spark, resolve_or_train_model(spark, model_path, data_dir, params)
    )
    return score_requests(_read_requests(spark, data_dir), model, FEATURES).distinct()


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all requests, including retries. Callers deduplicate the responses to avoid shuffling request bodies."""
    return read_table(spark, data_dir, "price_requests").select("request_id", "body")
