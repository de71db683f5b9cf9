from tallyloom.plans.vectors import neighbours, sql
from tests.support import collect_ranked_lists, run_sql


def test_approximate_neighbours_meet_minimum_recall_at_10(spark, any_data):
    rank_10_scores = run_sql(
        f"SELECT item_id_1, score FROM ({sql.COSINE_NEIGHBOURS}) WHERE rank = 10",
        any_data,
    )
    thresholds = dict(zip(*rank_10_scores.to_pydict().values(), strict=True))
    ranked_lists = collect_ranked_lists(
        neighbours.factor_neighbours_approx(spark, any_data), "item_id_1", "item_id_2"
    )
    hits = [
        score >= thresholds[item] - 1e-6
        for item, entries in ranked_lists.items()
        for _, score in entries
    ]
    assert len(hits) == 10 * len(thresholds) and sum(hits) >= 0.8 * len(hits)
