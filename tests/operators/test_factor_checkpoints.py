from pyspark.ml.recommendation import ALS

from tallyloom.operators import factors
from tallyloom.operators.factors import ALSParams, fit_als
from tests.support import rows


def test_short_als_fit_checkpoints_without_changing_factors(frame, monkeypatch):
    params = ALSParams(factors=2, iterations=4)
    fit_results = []

    class CheckpointComparisonALS(ALS):
        def fit(self, dataset):
            baseline, model = super().fit(
                dataset, {self.checkpointInterval: -1}
            ), super().fit(dataset)
            fit_results.append(
                (
                    self.getCheckpointInterval(),
                    rows(baseline.itemFactors),
                    rows(model.itemFactors),
                )
            )
            return model

    monkeypatch.setattr(factors, "ALS", CheckpointComparisonALS)
    fit_als(
        frame(
            "user_id long, item_id long, strength long",
            [(n % 7, n % 5, 1) for n in range(20)],
        ),
        params,
    )
    ((interval, expected, actual),) = fit_results
    assert 0 < interval < params.iterations and actual == expected
