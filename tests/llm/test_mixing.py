import numpy as np
import pandas as pd
import pytest

from tallyloom.llm import groups, mixing
from tallyloom.llm.mixing import TemperedTarget, mix_to_targets
from tallyloom.llm.recipe import TARGETS, with_mix_columns
from tests.llm.corpora import EDGE_CASE_ROWS
from tests.support import rows

SCHEMA = "doc_id long, source string, lang string, topic string, n_tokens long"
TARGET_WEIGHTS = {
    "source": {"web": 2, "books": 1, None: 1},
    "lang": {"en": 0.6, "de": 0.4},
    "topic": {"law": 1, "art": 1},
}


@pytest.fixture(scope="module")
def corpus(frame):
    """Build a corpus skewed toward one source, with language and topic correlated with source."""
    rng = np.random.default_rng(0)
    records = []
    for doc_id, source in enumerate(
        rng.choice(["web", "books", None], 12_000, p=[0.7, 0.2, 0.1])
    ):
        lang = "de" if rng.random() < (0.2 if source == "web" else 0.6) else "en"
        topic = "law" if rng.random() < (0.3 if lang == "en" else 0.5) else "art"
        records.append((doc_id, source, lang, topic, int(rng.integers(1, 200))))
    return frame(SCHEMA, records)


def compute_token_shares(pdf, column, weight_col):
    tokens = (pdf.n_tokens * pdf[weight_col]).groupby(pdf[column].fillna("none")).sum()
    return (tokens / tokens.sum()).to_dict()


def wanted(column):
    return {
        value or "none": weight / sum(TARGET_WEIGHTS[column].values())
        for value, weight in TARGET_WEIGHTS[column].items()
    }


def test_probabilities_match_reference_raking(corpus):
    pdf = (
        mix_to_targets(corpus, TARGET_WEIGHTS, 0.1)
        .toPandas()
        .fillna({"source": "none"})
    )
    weighted_tokens = pdf.n_tokens * 1.0
    budget = 0.1 * pdf.n_tokens.sum()
    for column in list(TARGET_WEIGHTS) * 50:
        weighted_tokens *= (
            budget
            * pdf[column].map(wanted(column))
            / weighted_tokens.groupby(pdf[column]).transform("sum")
        )
    np.testing.assert_allclose(
        pdf.probability, weighted_tokens / pdf.n_tokens, rtol=1e-3
    )


def test_sample_meets_all_targets_when_a_stratum_is_exhausted(corpus):
    pdf = pd.concat(
        [
            mix_to_targets(corpus, TARGET_WEIGHTS, 0.36, seed=n).toPandas()
            for n in range(4)
        ],
        ignore_index=True,
    )
    assert pdf.probability.max() == 1
    assert (pdf.n_tokens * pdf.probability).sum() == pytest.approx(
        0.36 * pdf.n_tokens.sum(), rel=1e-3
    )
    for column in TARGET_WEIGHTS:
        assert compute_token_shares(pdf, column, "probability") == pytest.approx(
            wanted(column), abs=1e-3
        )
        assert compute_token_shares(pdf, column, "sampled") == pytest.approx(
            wanted(column), abs=0.01
        )


def test_rare_value_limits_sample_size_and_unlisted_values_are_excluded(frame):
    docs = frame(
        SCHEMA,
        [(1, "web", "", "", 900), (2, "books", "", "", 100), (3, "spam", "", "", 500)],
    )
    mixed_df = mix_to_targets(
        docs, {"source": {"web": 1, "books": 1, "absent": 5}}, 1.0
    )
    assert [p for _, p in rows(mixed_df, "doc_id", "probability")] == pytest.approx(
        [1 / 9, 1, 0]
    )


def test_tempered_target_handles_null_and_non_positive_token_counts(frame):
    sources = [("web", 900), ("books", 100), ("web", None), ("web", -5), ("void", 0)]
    docs = frame(
        SCHEMA,
        [(n, source, "", "", tokens) for n, (source, tokens) in enumerate(sources)],
    )
    mixed_df = mix_to_targets(docs, {"source": TemperedTarget(0.5)}, 0.2)
    assert [p for _, p in rows(mixed_df, "doc_id", "probability")] == pytest.approx(
        [1 / 6, 0.5, 1 / 6, 1 / 6, 0]
    )


def test_single_document_source_is_fully_sampled_and_budget_is_met(
    corpus, frame, caplog
):
    pdf = mix_to_targets(
        corpus.union(frame(SCHEMA, [(-1, "lone", "en", "art", 60)])), TARGETS, 0.6
    ).toPandas()
    assert pdf.probability[pdf.source == "lone"].tolist() == [1]
    assert (pdf.n_tokens * pdf.probability).sum() == pytest.approx(
        0.6 * pdf.n_tokens.sum(), rel=1e-3
    )
    assert "taken whole" in caplog.text and "cannot all be met" not in caplog.text


@pytest.mark.parametrize(
    ("keep_share", "expected"),
    [(0.5, [1, 1, 23.995 / 40, 23.995 / 60]), (1, [1, 1, 1, 1])],
)
def test_shortfall_is_redistributed_by_tempered_share(frame, keep_share, expected):
    sources = [(None, 1), ("news", 400), ("books", 1_600), ("web", 3_600)]
    docs = frame(
        SCHEMA,
        [(n, source, "", "", tokens) for n, (source, tokens) in enumerate(sources)],
    )
    mixed_df = mix_to_targets(docs, {"source": TemperedTarget(0.5)}, keep_share)
    assert [p for _, p in rows(mixed_df, "doc_id", "probability")] == pytest.approx(
        expected
    )


def test_conflicting_targets_log_a_warning(frame, caplog):
    docs = frame(SCHEMA, [(1, "web", "en", "", 100), (2, "books", "de", "", 100)])
    mixed_df = mix_to_targets(
        docs, {"source": {"web": 3, "books": 1}, "lang": {"en": 1, "de": 3}}, 0.2
    )
    assert [p for _, p in rows(mixed_df, "doc_id", "probability")] == pytest.approx(
        [0.1, 0.3]
    )
    assert "cannot all be met" in caplog.text


def test_sample_depends_on_seed_but_not_on_execution_plan(corpus, monkeypatch):
    def sample(docs, seed=0):
        targets = {"source": TemperedTarget(0.5), "topic": TemperedTarget(0)}
        return rows(mix_to_targets(docs, targets, 0.3, seed=seed).where("sampled"))

    expected = sample(corpus)
    assert sample(corpus, seed=1) != expected
    monkeypatch.setattr(mixing, "MAX_CELLS_PER_TASK", 0)
    monkeypatch.setattr(groups, "MAX_BROADCAST_ROWS", 0)
    assert sample(corpus.repartition(5)) == expected


def test_edge_case_rows_get_valid_probabilities(odd_docs):
    actual = rows(
        mix_to_targets(with_mix_columns(odd_docs), TARGETS, 0.5),
        "probability",
        "cell",
        "tokens",
    )
    assert len(actual) == len(EDGE_CASE_ROWS) and all(
        0 <= p <= 1 and rest == ["cell", "tokens"] for p, *rest in actual
    )


def test_with_mix_columns_adds_topic_and_token_count(texts):
    enriched_df = with_mix_columns(
        texts(["Copyright; x = 1", "x = 1", "just\twords ", None])
    )
    expected = [
        (0, "legal", 4),
        (1, "technical", 3),
        (2, "general", 2),
        (3, "general", 0),
    ]
    assert rows(enriched_df, "doc_id", "topic", "n_tokens") == expected


def test_accepts_empty_input_and_rejects_invalid_arguments(frame):
    assert rows(mix_to_targets(frame(SCHEMA, []), TARGETS, 0.5), "sampled") == []
    for targets, keep_share in (({}, 0.5), (TARGETS, 0), ({"lang": {"en": -1}}, 0.5)):
        with pytest.raises(ValueError):
            mix_to_targets(frame(SCHEMA, []), targets, keep_share)
