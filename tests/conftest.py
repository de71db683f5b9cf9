"""Shared fixtures: a local SparkSession, and messy and empty variants of the sample tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

import pytest
from pyspark.sql import DataFrame, SparkSession

from tallyloom.session import build_session
from tallyloom.sources.local import create_local_dataframe
from tests import sample_tables
from tests.support import get_sample_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Keep small inputs in multiple partitions so they behave like large ones.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
        # Use a non-UTC zone to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("tests", "local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def frame(spark: SparkSession) -> Callable[[str, Sequence], DataFrame]:
    """Return a factory that builds a DataFrame from a schema and rows. Single-column rows may be scalars."""
    return lambda schema, rows: create_local_dataframe(
        spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
    )


@pytest.fixture(scope="session")
def messy_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return sample_tables.write_all_tables(
        get_sample_data_dir("sf0.01"),
        tmp_path_factory.mktemp("messy"),
        sample_tables.messed_up,
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return sample_tables.write_all_tables(
        get_sample_data_dir("sf0.001"),
        tmp_path_factory.mktemp("empty"),
        lambda _, table: table[:0],
    )


@pytest.fixture(params=["messy_data", "empty_data"])
def any_data(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)
