"""Helpers shared by the tests."""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from tallyloom.sources.keyed_table import BatchId, KeyedTable
from tallyloom.streaming.runner import TriggerConfig


def get_sample_data_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def read_arrow(data_dir: str | Path, table_name: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{table_name}.parquet")


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the raw Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    assert_same_table(df.toArrow(), run_sql(sql, data_dir))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order, with a 1e-9 tolerance for floats."""
    assert actual.column_names == expected.column_names
    actual = _normalise_for_comparison(actual)
    expected = _normalise_for_comparison(expected)
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_floating(left.type):
            assert left.is_null().equals(right.is_null()), f"nulls differ in {name}"
            np.testing.assert_allclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-9, err_msg=name
            )
        elif not left.equals(right):
            differences = [
                pair
                for pair in zip(left.to_pylist(), right.to_pylist(), strict=True)
                if pair[0] != pair[1]
            ]
            raise AssertionError(
                f"{len(differences)} values differ in {name}, such as {differences[:3]}"
            )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    collected_rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, collected_rows),
        key=lambda row: [(value is not None, value) for value in row],
    )


def collect_ranked_lists(
    df: DataFrame, key_col: str = "user_id", item_col: str = "item_id"
) -> dict[int, list[tuple]]:
    """Collect ``(item, score)`` lists by key, asserting consecutive ranks, descending scores and distinct items."""
    ranked_lists = defaultdict(list)
    for key, rank, item, score in rows(df, key_col, "rank", item_col, "score"):
        ranked_lists[key].append((item, score))
        assert rank == len(ranked_lists[key])
    for entries in ranked_lists.values():
        assert entries == sorted(entries, key=lambda entry: (-entry[1], entry[0]))
        assert len(dict(entries)) == len(entries)
    return dict(ranked_lists)


def run_with_crash_and_restart(
    job: Callable, spark: SparkSession, data_dir: str, out_dir: Path, **options: str
) -> DataFrame:
    """Run a streaming job with one file per micro-batch, crash it after a merge in the second batch, and restart it."""
    original_merge = KeyedTable.merge

    def merge_then_crash(
        table: KeyedTable, changes: DataFrame, batch: BatchId | None = None
    ) -> None:
        original_merge(table, changes, batch)
        if batch and batch.number == 1:
            raise ConnectionError("simulated crash")

    run_job = partial(
        job,
        spark,
        data_dir,
        out_dir=str(out_dir),
        pace=TriggerConfig(files_per_batch=1),
        **options,
    )
    with patch.object(KeyedTable, "merge", merge_then_crash), pytest.raises(
        StreamingQueryException, match="simulated"
    ):
        run_job()
    return run_job()


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its physical plan, including changes made by adaptive query execution."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def _normalise_for_comparison(table: pa.Table) -> pa.Table:
    def normalise_column(column: pa.ChunkedArray) -> pa.ChunkedArray | pa.Array:
        if pa.types.is_timestamp(column.type):
            return column.cast(pa.timestamp("us"))
        if pa.types.is_list(column.type):
            return pa.array(
                [f"{column.type.value_type}{value}" for value in column.to_pylist()],
                pa.string(),
            )
        return column

    table = pa.table(
        [normalise_column(column) for column in table.columns], names=table.column_names
    )
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
