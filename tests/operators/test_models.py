import math

import numpy as np
import pytest
from pyspark import SparkContext
from tallyloom.operators.factors import ALSParams, fit_als
from tallyloom.operators.requests import validate_requests
from tallyloom.operators.splits import assign_folds
from tallyloom.operators.trees import BoostingParams, ForestParams, TrainingSet
from tests.support import rows

SMALL_BOOSTING_PARAMS = BoostingParams(trees=2, depth=3)
SUBSAMPLED_BOOSTING_PARAMS = BoostingParams(trees=3, depth=4, subsample=0.8)


@pytest.fixture(scope="module")
def train(frame):
    """Build training data whose label depends on ``a`` and ``code``; ``noise`` and ``constant`` are uninformative."""
    rng = np.random.default_rng(0)
    features = zip(
        rng.random(400).tolist(),
        rng.integers(0, 3, 400).tolist(),
        rng.random(400).tolist(),
        strict=True,
    )
    records = [
        (key, a, code, noise, 1, 10 * a + 5 * (code == 1))
        for key, (a, code, noise) in enumerate(features)
    ]
    return frame(
        "key int, a double, code int, noise double, constant int, y double", records
    )


def test_random_forest_and_als_are_independent_of_parallelism(spark, monkeypatch):
    columns = [
        "id % 300 AS user_id",
        "id % 31 AS item_id",
        "1 AS strength",
        "pmod(hash(id), 2) AS y",
    ]
    df = spark.range(9_000).selectExpr("id", *columns)
    forest_params = ForestParams(trees=3, depth=2)

    def fit_with_parallelism(n_cores):
        monkeypatch.setattr(SparkContext, "defaultParallelism", n_cores)
        model = TrainingSet.prepare(
            df, ["id"], ["item_id"], "y", forest_params
        ).fit_classifier(forest_params)
        return rows(model.predict(df)), rows(
            fit_als(df, ALSParams(factors=2, iterations=1)).items
        )

    assert fit_with_parallelism(1) == fit_with_parallelism(4)


def test_random_forest_distinguishes_positive_rates_below_one_half(frame):
    df = frame(
        "key int, x int, y int",
        [(n, n % 3, int(n // 3 % 10 <= n % 3)) for n in range(3000)],
    )
    model = TrainingSet.prepare(df, ["key"], ["x"], "y", ForestParams()).fit_classifier(
        ForestParams(trees=10, depth=2)
    )
    rates = [rate for _, rate in rows(model.predict(frame("x int", [0, 1, 2])))]
    assert rates == pytest.approx([0.1, 0.2, 0.3], abs=0.02)


def test_balanced_option_weights_classes_equally(frame):
    df = frame("key int, x int, y int", [(n, n % 2, int(n < 100)) for n in range(1000)])
    training_set = TrainingSet.prepare(df, ["key"], ["x"], "y", ForestParams())
    models = [
        training_set.fit_classifier(ForestParams(trees=20, depth=1, balanced=flag))
        for flag in (False, True)
    ]
    assert [model.predict(df).first().prediction for model in models] == pytest.approx(
        [0.1, 0.5], abs=0.04
    )


@pytest.fixture
def validate(frame):
    """Return a function mapping each request body to ``(user_id, is_valid, missing, extra)``. All bodies are synthetic."""

    def validate_bodies(*bodies):
        validated_df = validate_requests(
            frame("n int, body string", list(enumerate(bodies))), ["b", "a"]
        )
        return [row[1:] for row in rows(validated_df)]

    return validate_bodies


def test_user_id_must_be_a_string_or_an_integer_of_any_size(validate):
    user_ids = {
        '"u-1"': "u-1",
        '""': "",
        "9" * 30: "9" * 30,
        "1.0": None,
        "1e2": None,
        "true": None,
        "[1]": None,
    }
    bodies = [
        f'{{"user_id": {user_id}, "model_params": {{"b": null, "a": "x"}}, "more": 1}}'
        for user_id in user_ids
    ]
    assert validate(*bodies) == [
        (user_id, user_id is not None, [], []) for user_id in user_ids.values()
    ]


def test_keys_match_exactly_after_unescaping_and_last_duplicate_wins(validate):
    duplicate_keys = '{"user_id": 1, "user_id": 2, "model_params": 5, "model_params": {"\\u0061": 1, "a": 1, "b": 1}}'
    mismatched_keys = (
        '{"user_id": 1, "model_params": {"a ": 1, "B": 2, "é": 3, "\\ud800": 4}}'
    )
    assert validate(duplicate_keys, mismatched_keys) == [
        ("2", True, [], []),
        ("1", False, ["a", "b"], ["B", "a ", "é", "\ufffd"]),
    ]


def test_malformed_or_non_object_json_is_treated_as_empty_object(validate):
    bodies = [
        None,
        "",
        "null",
        "[]",
        '{"user_id": 1} x',
        "{'user_id': 1}",
        '{"user_id": 1, "x": NaN}',
        "[" * 100_000,
    ]
    assert validate(*bodies) == [(None, False, ["a", "b"], [])] * len(bodies)


def test_deeply_nested_json_is_validated_without_depth_limit(validate):
    def build_nested_body(leaf):
        nested_json = '[{"]\\"": ' * 30_000 + leaf + "}]" * 30_000
        return f'{{"more": {nested_json}, "user_id": 7, "model_params": {{"a": {nested_json}, "b": 1}}}}'

    assert validate(build_nested_body("1")) == [("7", True, [], [])]
    assert (
        validate(build_nested_body("1,"), build_nested_body("[}"))
        == [(None, False, ["a", "b"], [])] * 2
    )


def test_json_with_subtle_syntax_errors_is_treated_as_empty_object(validate):
    suffixes = [
        "01}}",
        "1.}}",
        "+1}}",
        "1,}}",
        '"\t"}}',
        "1}}}",
        "1}}\x0b",
        "1}",
        "True}}",
    ]
    bodies = [
        '{"user_id": 1, "model_params": {"b": 1, "a": ' + suffix for suffix in suffixes
    ]
    assert validate(*bodies) == [(None, False, ["a", "b"], [])] * len(bodies)
