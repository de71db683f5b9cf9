from datetime import datetime

import pytest

from tallyloom import cli
from tallyloom.plans.shop import sql
from tests.support import assert_matches_sql, get_sample_data_dir


def test_nested_overrides_are_parsed_to_declared_types():
    overrides = [
        "params.split_date=2015-08-01",
        "params.ranker.trees=7",
        "pace.interval=30 seconds",
    ]
    arguments = cli.parse_args(
        ["shop_serving_stream", "--data-dir", "raw", *[f"--set={o}" for o in overrides]]
    ).arguments
    assert arguments["params"].split_date == datetime(2015, 8, 1)
    assert (
        arguments["params"].ranker.trees,
        arguments["params"].ranker.learning_rate,
    ) == (7, 0.1)
    assert arguments["pace"].interval == "30 seconds"


@pytest.mark.parametrize(
    "command",
    [
        ["export_database_table", "--table", "listings", "--path", "out"],
    ],
)
def test_invalid_commands_are_rejected_before_spark_starts(command):
    with pytest.raises(SystemExit):
        cli.parse_args(command)


def test_job_runs_and_writes_result(spark, tmp_path):
    data_dir = get_sample_data_dir("sf0.001")
    result_path = str(tmp_path / "result")
    cli.run(
        spark,
        cli.parse_args(
            [
                "shop_top_viewed",
                "--data-dir",
                data_dir,
                "--k",
                "10",
                "--result",
                result_path,
            ]
        ),
    )
    assert_matches_sql(spark.read.parquet(result_path), sql.MOST_VIEWED, data_dir)
