import pytest

from tallyloom.plans.stages import run_stages


@pytest.fixture
def run(spark, tmp_path):
    """Provide a three-stage pipeline runner that returns the started stage names, or raises in ``failing_stage``."""
    (tmp_path / "input").write_text("first day")

    def run_pipeline(params=1, failing_stage=None, only=None):
        started_stages = []

        def run_stage(name):
            started_stages.append(name)
            if name == failing_stage:
                raise InterruptedError

        stages = {name: lambda name=name: run_stage(name) for name in "abc"}
        run_stages(
            spark,
            str(tmp_path / "out"),
            stages,
            [str(tmp_path / "input")],
            params,
            only,
        )
        return "".join(started_stages)

    return run_pipeline


def test_interrupted_job_resumes_from_failed_stage(run):
    with pytest.raises(InterruptedError):
        run(failing_stage="b")
    assert (run(), run()) == ("bc", "")


def test_changed_params_or_input_rerun_all_stages(run, tmp_path):
    assert (run(), run(params=2)) == ("abc", "abc")
    (tmp_path / "input").write_text("first and second day")
    assert run(params=2) == "abc"


def test_truncated_progress_file_reruns_all_stages(run, tmp_path):
    (tmp_path / "out").mkdir()
    (tmp_path / "out" / "_progress.json").write_text('{"run": {"par')
    assert run() == "abc"


def test_running_single_stage_invalidates_downstream_stages(run):
    assert (run(only="c"), run(), run(only="b"), run()) == ("c", "abc", "b", "c")
    with pytest.raises(ValueError):
        run(only="z")
