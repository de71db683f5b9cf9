import math

import pytest

from tallyloom.operators import experiments, funnels, profiling
from tests.support import rows


def test_histogram_widens_range_for_constant_column(frame):
    histogram_df = profiling.histogram(
        frame("x double", [3.0, 3.0, math.inf, math.nan, None]), "x", bins=2
    )
    assert rows(histogram_df) == [(0, 2.5, 3.0, 0, 0.0), (1, 3.0, 3.5, 2, 2.0)]


def test_clipped_histogram_counts_all_rows(frame):
    histogram_df = profiling.histogram(
        frame("x int", [0, 1, 2, 4, 1000]), "x", bins=2, clip_quantile=0.75
    )
    assert rows(histogram_df, "bin_high", "count") == [(2.0, 2), (4.0, 3)]


def test_box_stats_handle_outliers_and_single_value_groups(frame):
    df = frame(
        "grp int, x double",
        [(1, x) for x in (1.0, 2.0, 3.0, 4.0, 100.0, math.inf)] + [(2, 5.0)],
    )
    assert rows(profiling.box_stats(df, "x", ["grp"])) == [
        (1, 5, 2, 3, 4, 1, 4, 1),
        (2, 1, 5, 5, 5, 5, 5, 0),
    ]


def test_correlation_uses_complete_pairs_and_is_null_for_constants(frame):
    df = frame(
        "x int, y double, c double",
        [(1, 6.0, 2.7), (2, 4.0, 2.7), (3, 2.0, 2.7), (None, 9.0, 1.0)],
    )
    matrix = {
        (a, b): stats
        for a, b, *stats in profiling.correlation_matrix(df, df.columns).collect()
    }
    assert matrix["x", "y"] == matrix["y", "x"] == [3, pytest.approx(-1)]
    assert matrix["x", "c"] == [3, None]
    assert matrix["c", "c"] == [4, pytest.approx(1)]


def test_category_funnel_applies_min_support_per_rate(frame):
    counts_df = frame(
        "category int, views long, adds long, purchases long",
        [(1, 10, 1, 1), (2, 10, 5, 1), (3, 9, 9, 9)],
    )
    funnel_df = funnels.category_funnel(
        counts_df, "category", min_views=10, min_adds=5, k=2
    )
    assert rows(funnel_df, "category", "add_rank", "purchase_rank") == [
        (1, 2, None),
        (2, 1, 2),
        (3, None, 1),
    ]


def test_ztest_and_chi_square_match_known_values(frame):
    counts_df = frame("n1 long, s1 long, n0 long, s0 long", [(100, 30, 100, 20)])
    assert experiments.proportion_ztest(counts_df).first()[4:] == pytest.approx(
        (1.632993, 0.102470), abs=1e-6
    )
    assert experiments.chi_square_test(counts_df).first()[4:] == pytest.approx(
        (2.666667, 0.102470, 0.115470), abs=1e-6
    )


@pytest.mark.parametrize("counts", [(10, 3, 0, 0), (10, 0, 10, 0), (10, 10, 10, 10)])
def test_ztest_is_null_for_empty_arm_or_zero_variance(frame, counts):
    result_df = experiments.proportion_ztest(
        frame("n1 long, s1 long, n0 long, s0 long", [counts])
    )
    assert rows(result_df, "z", "p_value") == [(None, None)]
