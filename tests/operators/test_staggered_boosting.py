import math
import uuid

import pytest

from tallyloom.operators import staggered_boosting, trees
from tallyloom.operators.trees import BoostingParams, Predictor, TrainingSet
from tests.support import rows

FEATURES = ["a", "b", "flag", "code", "same"]


@pytest.fixture(scope="module")
def table(spark):
    uniform_exprs = [
        f"pmod(hash(id, {seed}), 50) / 50 AS {name}"
        for seed, name in enumerate(["a", "b", "chance"])
    ]
    features_df = spark.range(3000).selectExpr(
        "id", *uniform_exprs, "id % 2 AS flag", "id % 3 AS code", "1 AS same"
    )
    label_exprs = [
        "sin(6 * a) + 3 * a * b + flag * code + chance / 10 AS y",
        "int(chance < a * b + code / 9) AS hit",
    ]
    return features_df.selectExpr("*", *label_exprs)


def fit_model(df, boosting, label="y"):
    training_set = TrainingSet.prepare(df, ["id"], FEATURES, label, boosting)
    return (
        training_set.fit_classifier(boosting)
        if label == "hit"
        else training_set.fit_regressor(boosting)
    )


def predictions(model, df):
    return [value for _, value in rows(model.predict(df), "id", "prediction")]


def compute_holdout_rmse(model, df):
    return (
        model.predict(df.filter("id >= 2400"))
        .selectExpr("sqrt(avg(pow(prediction - y, 2)))")
        .first()[0]
    )


def run_and_count_jobs(spark, func):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        return func(), len(sc.statusTracker().getJobIdsForGroup(job_group))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


@pytest.mark.parametrize("label", ["y", "hit"])
@pytest.mark.parametrize(
    "boosting",
    [BoostingParams(trees=1, depth=4, min_leaf=99), BoostingParams(trees=6, depth=1)],
)
def test_sequentially_grown_trees_match_mllib(table, monkeypatch, boosting, label):
    expected = fit_model(table, boosting, label)
    monkeypatch.setattr(trees, "_MAX_LEVEL_JOBS", 0)
    actual = fit_model(table, boosting, label)
    assert predictions(actual, table) == pytest.approx(predictions(expected, table))
    assert actual.importances() == pytest.approx(expected.importances())


def test_staggered_trees_have_rmse_comparable_to_mllib(table, monkeypatch):
    train_df = table.filter("id < 2400")
    boosting = BoostingParams(trees=20, depth=4)
    mllib_rmse = compute_holdout_rmse(fit_model(train_df, boosting), table)
    monkeypatch.setattr(trees, "_MAX_LEVEL_JOBS", 0)
    assert (
        compute_holdout_rmse(fit_model(train_df, boosting), table) < 1.05 * mllib_rmse
    )


def test_distributed_training_runs_one_job_per_round_and_matches_single_task(
    spark, table, monkeypatch
):
    boosting = BoostingParams(trees=18, depth=3, min_leaf=20)
    monkeypatch.setattr(trees, "_MAX_LEVEL_JOBS", 0)
    single_task_model = fit_model(table, boosting)
    monkeypatch.setattr(BoostingParams, "max_rows_per_task", 1000)
    monkeypatch.setattr(staggered_boosting, "_SUMS_AT_ONCE", 2)
    monkeypatch.setattr(staggered_boosting, "_ROUNDS_PER_CHECKPOINT", 16)
    distributed_model, n_jobs = run_and_count_jobs(
        spark, lambda: fit_model(table, boosting)
    )
    assert boosting.trees <= n_jobs < 2 * boosting.trees + 5
    assert predictions(distributed_model, table) == pytest.approx(
        predictions(single_task_model, table)
    )


def test_large_ensemble_trains_all_trees_in_few_jobs_and_round_trips(
    spark, table, frame, tmp_path
):
    model, n_jobs = run_and_count_jobs(
        spark,
        lambda: fit_model(
            table.filter("id < 2400"), BoostingParams(trees=400, subsample=0.8)
        ),
    )
    assert n_jobs < 30 and model.model.getNumTrees == 400
    assert (
        compute_holdout_rmse(model, table) < 0.12 and model.importances()["same"] == 0
    )

    model.save(str(tmp_path))
    edge_cases = [
        (i, value, value, None, 9, 0)
        for i, value in enumerate([None, math.nan, math.inf, -math.inf, 0.5])
    ]
    edge_cases_df = frame(
        "id int, a double, b double, flag int, code int, same int", edge_cases
    )
    reloaded_predictions = predictions(
        Predictor.load(spark, str(tmp_path)), edge_cases_df
    )
    assert reloaded_predictions == predictions(model, edge_cases_df) and all(
        map(math.isfinite, reloaded_predictions)
    )


def test_model_trained_on_single_row_always_predicts_its_label(table, monkeypatch):
    monkeypatch.setattr(trees, "_MAX_LEVEL_JOBS", 0)
    train_df = table.filter("id = 7")
    assert predictions(
        fit_model(train_df, BoostingParams(trees=3)), table.limit(2)
    ) == pytest.approx([train_df.first().y] * 2)


def test_trees_grouped_by_pass_match_single_task_training(table, monkeypatch):
    boosting = BoostingParams(trees=12, depth=7, min_leaf=20, bins=8)
    plans = []
    original_boost = staggered_boosting._boost_together
    monkeypatch.setattr(trees, "_MAX_LEVEL_JOBS", 0)
    single_task_model = fit_model(table, boosting)
    monkeypatch.setattr(staggered_boosting, "_MAX_JOINT_CELLS", 2048)
    monkeypatch.setattr(BoostingParams, "max_rows_per_task", 2000)
    monkeypatch.setattr(
        staggered_boosting,
        "_boost_together",
        lambda *args: plans.append(args[1]) or original_boost(*args),
    )
    assert predictions(fit_model(table, boosting), table) == pytest.approx(
        predictions(single_task_model, table)
    )
    assert (
        len(
            staggered_boosting._group_trees_by_pass(
                [{"depth": depth} for depth in range(6, -1, -1)], *plans
            )
        )
        == 3
    )
