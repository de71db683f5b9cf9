"""Test that jobs use the production settings when given only a session and a data directory."""

import dataclasses
import inspect

import pytest

from tallyloom import cli
from tallyloom.operators.trees import TrainingSet
from tests.support import get_sample_data_dir


def test_job_defaults_match_dataclass_defaults():
    for name, job in cli.discover_jobs().items():
        for parameter in inspect.signature(job).parameters.values():
            if dataclasses.is_dataclass(parameter.default):
                assert parameter.default == type(parameter.default)(), name


@pytest.mark.parametrize("name", ["price_batch_scoring"])
def test_default_boosting_params_are_passed_to_estimator(spark, monkeypatch, name):
    def fake_fit(_, estimator, *__):
        raise LookupError(
            f"{estimator.getMaxIter()} rounds of depth {estimator.getMaxDepth()}"
        )

    monkeypatch.setattr(TrainingSet, "_fit", fake_fit)
    with pytest.raises(LookupError, match="1000 rounds of depth 6"):
        cli.discover_jobs()[name](spark, get_sample_data_dir("sf0.001"))
