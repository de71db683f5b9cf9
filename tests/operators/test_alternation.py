import numpy as np
import pytest

from tallyloom.operators import factors
from tallyloom.operators.factors import ALSParams, fit_als
from tests.support import rows

ALS_PARAMS = ALSParams(factors=6, iterations=3, alpha=2.5)


def assert_same_as_mllib(interactions_df, monkeypatch, pairs_per_task):
    mllib_factors = fit_als(interactions_df, ALS_PARAMS)
    monkeypatch.setattr(factors, "_MAX_MLLIB_PAIRS", 0)
    monkeypatch.setattr(factors, "_MAX_PAIRS_PER_TASK", pairs_per_task)
    for actual_df, expected_df in zip(
        fit_als(interactions_df, ALS_PARAMS), mllib_factors, strict=True
    ):
        (ids, vectors), (expected_ids, expected_vectors) = (
            zip(*rows(df), strict=True) for df in (actual_df, expected_df)
        )
        assert ids == expected_ids and actual_df.dtypes == expected_df.dtypes
        np.testing.assert_allclose(vectors, expected_vectors, atol=1e-5)


def test_als_handles_empty_blocks(frame, monkeypatch):
    interactions_df = frame(
        "user_id long, item_id long, strength long", [(1, 5, 1), (1, 6, 2), (1, 7, 1)]
    )
    assert_same_as_mllib(interactions_df, monkeypatch, 1)


def test_factors_are_initialized_from_one_interaction_per_user(spark, monkeypatch):
    interactions_df = spark.range(200).selectExpr(
        "id % 20 AS user_id", "id % 13 AS item_id", "1 AS strength"
    )
    fit_inputs = []
    monkeypatch.setattr(factors, "_MAX_MLLIB_PAIRS", 0)
    monkeypatch.setattr(
        factors.ALS,
        "fit",
        lambda als, df, fit=factors.ALS.fit: fit_inputs.append(df) or fit(als, df),
    )
    fitted_factors = fit_als(interactions_df, ALSParams(factors=2, iterations=1))
    assert [df.count() for df in (*fit_inputs, *fitted_factors)] == [20, 20, 13]
