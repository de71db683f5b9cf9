import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import count, count_distinct

from tallyloom.operators.quantiles import (
    SKETCH_ACCURACY,
    clamp_to_brackets,
    column_quantiles,
)

N_ROWS = 6 * SKETCH_ACCURACY


@pytest.fixture(scope="module")
def columns():
    rng = np.random.default_rng(3)
    samples = rng.lognormal(0, 3, N_ROWS)
    row_index = np.arange(N_ROWS)
    return {
        "spread": samples,
        "ascending": row_index.astype(float),
        "hot": np.where(row_index % 3, samples, 1.0),
        "split_at_the_median": np.where(row_index % 2, samples + 1e9, -samples),
        "flag": (row_index % 4 == 0).astype(float),
        "infinite_tails": np.select(
            [row_index % 11 == 0, row_index % 11 == 1], [math.inf, -math.inf], samples
        ),
        "just_sketched": np.where(row_index < SKETCH_ACCURACY, samples, math.nan),
        "few": np.where(row_index < 4, samples, math.nan),
        "absent": np.full(N_ROWS, math.nan),
    }


@pytest.fixture(scope="module")
def table(spark, columns):
    return spark.createDataFrame(pa.table(columns)).repartition(23)


def reference_quantile(values, q):
    sorted_values = np.sort(values[~np.isnan(values)])
    position = q * (len(sorted_values) - 1)
    low = sorted_values[math.floor(position)]
    high = sorted_values[math.ceil(position)]
    return (
        low if low == high else low + (high - low) * (position - math.floor(position))
    )


@pytest.mark.parametrize("wanted", [[0.5], [0.75, 0.25], [0, 0.5, 0.5005, 1]])
def test_column_quantiles_match_full_sort(table, columns, wanted):
    actual = column_quantiles(
        table, table.columns, {f"q{i}": q for i, q in enumerate(wanted)}
    ).collect()
    expected = {
        name: [reference_quantile(columns[name], q) for q in wanted]
        for name in columns
        if name != "absent"
    }
    assert {name: values for name, *values in actual} == expected


def test_clamp_to_brackets_preserves_row_count_and_reduces_cardinality(table):
    clamped_df = clamp_to_brackets(table, ["spread"], [0.25, 0.75])
    n_values, n_distinct = clamped_df.agg(
        count("spread"), count_distinct("spread")
    ).first()
    assert n_values == N_ROWS and n_distinct < N_ROWS / 200
