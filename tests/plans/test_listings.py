import math

import numpy as np
import pytest

from tallyloom.plans.listings import reports, sql
from tallyloom.plans.listings.layout import ATTRIBUTES
from tests.support import rows, run_sql


def test_approx_quartiles_are_within_tolerance_and_outlier_counts_are_exact(
    spark, messy_data
):
    listings = run_sql(sql.LISTINGS, messy_data)
    report = reports.listings_fences_approx(spark, messy_data).collect()
    assert sorted(row.attribute for row in report) == sorted(ATTRIBUTES)
    for row in report:
        values = np.sort(listings[row.attribute].drop_null().to_numpy())
        assert row.value_count == len(values)
        for q, estimate in ((0.25, row.q1), (0.75, row.q3)):
            assert (
                values[math.floor((q - 0.001) * len(values))]
                <= estimate
                <= values[int((q + 0.001) * len(values))]
            )
        assert row.fence_high - row.fence_low == pytest.approx(4 * (row.q3 - row.q1))
        assert row.outlier_count == np.sum(
            (values < row.fence_low) | (values > row.fence_high)
        )


def test_iqr_fences_are_null_for_empty_attributes(spark, empty_data):
    assert {
        row[1:] for row in rows(reports.listings_fences_approx(spark, empty_data))
    } == {(0, *[None] * 4, 0)}
