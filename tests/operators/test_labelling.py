from tallyloom.operators.reranking import (
    label_candidates,
    merge_candidates,
    popular_candidates,
    sample_negatives,
)
from tallyloom.session import temporary_setting
from tests.support import rows

PAIRS_SCHEMA = "user_id long, item_id long"


def test_duplicate_and_null_positives_do_not_duplicate_candidates(frame):
    candidates_df = frame(
        f"score int, {PAIRS_SCHEMA}",
        [(7, 1, 1), (7, 1, 1), (8, 1, None), (9, 2, 1), (9, None, 1), (9, 3, 1)],
    )
    labelled_df = label_candidates(
        candidates_df,
        frame(PAIRS_SCHEMA, [(1, 1), (1, 1), (1, None), (2, 5), (None, 1)]),
    )
    assert labelled_df.columns == ["user_id", "item_id", "score", "target"]
    assert rows(labelled_df) == [(1, None, 8, 0), (1, 1, 7, 1), (1, 1, 7, 1)]


def test_merged_candidates_are_labelled_and_sampled_without_another_shuffle(
    spark, frame, capsys
):
    merged_df = merge_candidates(
        {"own": frame(f"{PAIRS_SCHEMA}, score int", [(1, 1, 1), (1, 2, 1)])}
    )
    with temporary_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        sample_negatives(
            label_candidates(merged_df, frame(PAIRS_SCHEMA, [(1, 1)]))
        ).explain()
    assert "REPARTITION_BY_NUM" in next(
        line for line in capsys.readouterr().out.splitlines() if "Exchange" in line
    )
