import math
from datetime import date

import pytest

from tallyloom.operators import cleaning, joins
from tests.support import rows


def test_conform_columns(frame):
    df = frame("Id long, Junk int, Name string", [(1, 2, "a")])
    conformed_df = cleaning.conform_columns(
        df, {"id": "key"}, {"key": "short"}, ["Junk"], lowercase=True
    )
    assert conformed_df.dtypes == [("key", "smallint"), ("name", "string")]


def test_unparseable_numbers_become_null(frame):
    df = frame("x string", ["12", "12.0", "1.5", "n/a", "99999999999"])
    assert rows(cleaning.coerce_numeric(df, ["x"], "int")) == [
        (None,),
        (None,),
        (None,),
        (12,),
        (12,),
    ]
    assert rows(cleaning.coerce_numeric(df, ["x"], "double"))[:2] == [(None,), (1.5,)]


def test_parse_event_time_optionally_keeps_invalid_timestamps(frame):
    df = frame("at string", ["2022-12-15T23:30:00Z", "soon"])
    assert rows(cleaning.parse_event_time(df, "at", "text"), "event_date") == [
        (date(2022, 12, 15),)
    ]
    assert cleaning.parse_event_time(df, "at", "text", drop_invalid=False).count() == 2


def test_drop_duplicate_groups_removes_all_occurrences(frame):
    df = frame("id int, a int, b int", [(1, 1, None), (2, 1, None), (3, 1, 2)])
    assert rows(cleaning.drop_duplicate_groups(df, ["id"])) == [(3, 1, 2)]


def test_impute_missing_uses_mean_or_smallest_mode(frame):
    df = frame(
        "x double, s string, none int",
        [(1.0, "b", None), (2.0, "a", None), (math.nan, None, None)],
    )
    assert rows(cleaning.impute_missing(df, df.columns)) == [
        (1.0, "b", None),
        (1.5, "a", None),
        (2.0, "a", None),
    ]


def test_imputed_constant_column_has_no_outliers(frame):
    imputed_df = cleaning.impute_missing(
        frame("x double", [2.7] * 1000 + [None]), ["x"]
    )
    assert cleaning.filter_iqr_outliers(imputed_df, ["x"]).count() == 1001


@pytest.mark.parametrize(
    ("values", "kept"),
    [
        ([1, 2, 3, 4, 100], [1, 2, 3, 4]),
        ([-1, 2, 3, 4, 7, None], [-1, 2, 3, 4, 7]),
        ([0, 0, 0, 0, 1], [0, 0, 0, 0]),
        ([None], []),
    ],
)
def test_iqr_filter_has_inclusive_bounds_and_drops_nulls(frame, values, kept):
    assert [
        x for (x,) in rows(cleaning.filter_iqr_outliers(frame("x int", values), ["x"]))
    ] == kept


def test_normalized_id_arrays_are_never_null(frame):
    df = frame("one int, many array<int>", [(5, [1, None, 1]), (None, None)])
    assert rows(cleaning.normalize_id_arrays(df, df.columns)) == [
        ([], []),
        ([5], [1, 1]),
    ]


@pytest.mark.parametrize("max_inline", [0, 100])
def test_prune_unknown_ids_preserves_order_and_duplicates_for_small_and_large_lookups(
    frame, max_inline
):
    df = frame("key int, ids array<long>", [(1, [4, 3, 9, 3]), (2, [9]), (3, [])])
    pruned_df = cleaning.prune_unknown_ids(
        df, "key", "ids", frame("id long", [3, 3, 4, None]), max_inline=max_inline
    )
    assert rows(pruned_df) == [(1, [4, 3, 3], 1), (2, [], 1), (3, [], 0)]


def test_latest_property_breaks_timestamp_ties_by_greatest_value(frame):
    changes = [
        (1, 5, "c", "old"),
        (1, 6, "c", None),
        (2, 5, "c", "a"),
        (2, 5, "c", "b"),
        (2, 5, "c", None),
    ]
    ignored = [
        (1, None, "c", "untimed"),
        (1, 9, "C", "other"),
        (None, 9, "c", "nobody's"),
    ]
    changelog_df = frame(
        "item int, at int, property string, value string", changes + ignored
    )
    assert rows(joins.latest_property(changelog_df, "c", "item", "at")) == [
        (1, None),
        (2, "b"),
    ]


def test_orphan_report_counts_occurrences_or_distinct_ids(frame):
    child_df = frame("ids array<int>", [[1, 9, 9, None], None])
    parent_df = frame("id int", [1, 1, None])
    assert rows(joins.orphan_report(child_df, "ids", parent_df)) == [(2, 3)]
    assert rows(joins.orphan_report(child_df, "ids", parent_df, distinct=True)) == [
        (1, 2)
    ]


def test_known_users_and_items_are_matched_independently(frame):
    known_df = frame("user_id int, item_id int", [(1, 10), (2, 20)])
    events_df = frame(
        "user_id int, item_id int", [(1, 20), (1, 20), (1, 30), (3, 10), (None, 10)]
    )
    assert rows(joins.filter_known_values(events_df, known_df, known_df.columns)) == [
        (1, 20),
        (1, 20),
    ]
    assert rows(joins.common_users(events_df, known_df, events_df)) == [(1,)]
