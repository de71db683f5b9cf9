import itertools
import math
from collections import Counter
from datetime import UTC, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from tallyloom.operators import splits
from tallyloom.operators.ordering import (
    encode_ids,
    global_rank,
    running_totals,
    top_k_per_group,
)
from tallyloom.operators.quantiles import group_quantiles
from tests.support import rows, session_settings

GROUP_KEYS = ["hot"] * 300 + ["small"] * 2 + [None] * 40 + ["single"]


@pytest.fixture(scope="module")
def records():
    values = np.random.default_rng(1).integers(0, 25, len(GROUP_KEYS)).tolist()
    return [
        (group, value, key)
        for key, (group, value) in enumerate(zip(GROUP_KEYS, values, strict=True))
    ]


@pytest.fixture(scope="module")
def table(frame, records):
    return frame("grp string, value int, key long", records).repartition(5)


@pytest.fixture(params=["few groups", "too many groups to broadcast"])
def any_number_of_groups(request, monkeypatch):
    if request.param != "few groups":
        monkeypatch.setattr("tallyloom.operators.ordering.MAX_BROADCAST_ROWS", 2)


def get_sorted_group(records, group):
    return sorted(
        (record for record in records if record[0] == group),
        key=lambda record: (-record[1], record[2]),
    )


@pytest.mark.usefixtures("any_number_of_groups")
def test_global_rank_spans_partitions_and_restarts_per_group(table, records):
    ranked_df = global_rank(table, [desc("value"), "key"], ["grp"], total="size")
    assert len(ranked_df.inputFiles()) > 1
    groups = [get_sorted_group(records, group) for group in set(GROUP_KEYS)]
    expected = [
        (key, rank, len(group))
        for group in groups
        for rank, (_, _, key) in enumerate(group, start=1)
    ]
    assert rows(ranked_df, "key", "rank", "size") == sorted(expected)


@pytest.mark.usefixtures("any_number_of_groups")
def test_running_totals_span_partitions(table, records):
    totals_df = running_totals(table, [desc("value"), "key"], ["value"], ["grp"])
    expected = []
    for group in set(GROUP_KEYS):
        _, values, keys = zip(*get_sorted_group(records, group), strict=True)
        expected += zip(
            keys, itertools.accumulate(values), itertools.repeat(sum(values))
        )
    assert rows(totals_df, "key", "running_value", "total_value") == sorted(expected)


@pytest.mark.parametrize("planned_up_to", [1000, 2])
def test_top_k_per_group_with_and_without_window_group_limit(
    spark, table, records, planned_up_to
):
    with session_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": planned_up_to}
    ):
        actual = rows(
            top_k_per_group(table, ["grp"], [desc("value"), "key"], 5), "key", "rank"
        )
    expected = [
        (row[2], rank)
        for group in set(GROUP_KEYS)
        for rank, row in enumerate(get_sorted_group(records, group)[:5], start=1)
    ]
    assert actual == sorted(expected)


def test_top_k_per_group_rejects_negative_k(table):
    with pytest.raises(ValueError):
        top_k_per_group(table, ["grp"], ["key"], -1)


def test_encode_ids_assigns_contiguous_indices(frame):
    assert rows(encode_ids(frame("id long", [2**62, -5, 7, 7, None]), "id")) == [
        (-5, 0),
        (7, 1),
        (2**62, 2),
    ]


def test_group_quantiles_match_numpy(table, records):
    quantiles = {f"q{i}": q for i, q in enumerate([0, 0.25, 0.5, 0.99, 1])}
    for group, *actual in group_quantiles(table, "value", quantiles, ["grp"]).collect():
        assert actual == pytest.approx(
            np.quantile(
                [row[1] for row in get_sorted_group(records, group)],
                list(quantiles.values()),
            )
        )


def test_group_quantiles_ignore_null_and_nan(frame):
    df = frame("x double", [1.0, 2.0, 3.0, 10.0, math.nan, None])
    assert rows(group_quantiles(df, "x", {"median": 0.5})) == [(2.5,)]


def test_random_split_has_exact_sizes_and_depends_only_on_rows_and_seed(table):
    def get_test_keys(df, seed):
        return rows(
            splits.random_split(df, ["key"], 0.2, seed).filter("split = 'test'"), "key"
        )

    test_keys = get_test_keys(table, 42)
    assert len(test_keys) == math.ceil(len(GROUP_KEYS) / 5)
    assert (
        test_keys
        == get_test_keys(table.coalesce(1).orderBy(desc("key")), 42)
        != get_test_keys(table, 43)
    )
    assert np.mean(test_keys) == pytest.approx(len(GROUP_KEYS) / 2, rel=0.25)


def test_stratified_split_allocates_test_rows_by_largest_remainder(frame):
    strata = [0] * 7 + [1] * 7 + [2] * 6 + [3]
    split_df = splits.stratified_split(
        frame("key int, stratum int", list(enumerate(strata))),
        ["key"],
        ["stratum"],
        0.1,
    )
    assert Counter(
        row.stratum for row in split_df.filter("split = 'test'").collect()
    ) == {0: 1, 1: 1, 2: 1}
    tied_df = splits.stratified_split(
        frame("key int, stratum int", [(1, 5), (2, 4)]), ["key"], ["stratum"]
    )
    assert rows(tied_df, "stratum", "split") == [(4, "test"), (5, "train")]


def test_stratified_split_folds_match_assign_folds(table):
    train_df = splits.stratified_split(table, ["key"], ["grp"], folds=3).filter(
        "split = 'train'"
    )
    assert rows(train_df) == rows(
        splits.assign_folds(train_df.drop("fold"), ["key"], 3, strata=["grp"])
    )


@pytest.mark.parametrize(
    ("size", "folds"), [(8, [0, 0, 0, 1, 1, 1, 2, 2]), (2, [0, 1])]
)
def test_remainder_rows_are_assigned_to_first_folds(spark, size, folds):
    assert [
        fold
        for _, fold in rows(
            splits.assign_folds(spark.range(size), ["id"], 3, shuffle=False)
        )
    ] == folds


def test_samples_have_exact_sizes(table):
    assert [
        draw for (draw,) in rows(splits.sample_n(table, 10, ["key"]), "draw")
    ] == list(range(1, 11))
    group_counts = Counter(
        row.grp for row in splits.sample_n(table, 4, ["key"], by=["grp"]).collect()
    )
    assert group_counts == {"hot": 4, None: 4, "small": 2, "single": 1}


@pytest.fixture
def days(frame):
    start = datetime(2020, 1, 1, tzinfo=UTC)
    return frame(
        "day int, ts timestamp",
        [(day, start + timedelta(days=day)) for day in range(6)] + [(9, None)],
    )


def collect_days_by_period(periods):
    return [[day for (day,) in rows(period, "day")] for period in periods]


def test_time_split_assigns_boundary_event_to_later_period(days):
    periods = splits.time_split(days, [datetime(2020, 1, 2), datetime(2020, 1, 5)])
    assert collect_days_by_period(periods) == [[0], [1, 2, 3], [4, 5]]


def test_quantile_time_split_falls_back_when_later_period_lacks_required_rows(days):
    assert collect_days_by_period(
        splits.quantile_time_split(days, required=col("day") == 4)
    ) == [[0, 1, 2, 3], [4, 5]]
    assert collect_days_by_period(
        splits.quantile_time_split(days, required=col("day") == 0)
    ) == [[0, 1, 2], [3, 4, 5]]
    assert collect_days_by_period(splits.quantile_time_split(days, 0.81)) == [
        [0, 1, 2, 3, 4],
        [5],
    ]
