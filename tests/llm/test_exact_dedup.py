import re
from collections import Counter, defaultdict

from tallyloom.llm import exact_dedup, groups
from tallyloom.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpora import EDGE_CASE_ROWS, nulls_last, prose
from tests.support import rows

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def brute_force_dedup(documents):
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in documents:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    sorted_groups = [sorted(ids, key=nulls_last) for ids in ids_by_text.values()]
    return Counter(
        (doc_id, ids[0], len(ids), rank == 0)
        for ids in sorted_groups
        for rank, doc_id in enumerate(ids)
    )


def test_edge_case_rows_match_brute_force(odd_docs):
    result = find_exact_duplicates(odd_docs)
    assert Counter(rows(result, *RESULT_COLUMNS)) == brute_force_dedup(EDGE_CASE_ROWS)
    assert set(rows(result, "group", "size")) == {("group", "size")}


def test_texts_differing_at_any_stage_are_not_duplicates(texts, monkeypatch):
    # A saturated prefilter passes every row, which must not affect the result.
    long_text = prose(0, 500)
    values = [
        "a b",
        "a\t\r\n b",
        "a\x0bb",
        "a  b",
        "a b ",
        " a b",
        "A b",
        "a\xa0b",
        "a c",
    ]
    values += [long_text + "x", long_text + "y", long_text + "x"]
    for max_words in (groups.MAX_SIEVE_WORDS, 1):
        monkeypatch.setattr(groups, "MAX_SIEVE_WORDS", max_words)
        assert Counter(
            rows(find_exact_duplicates(texts(values)), *RESULT_COLUMNS)
        ) == brute_force_dedup(enumerate(values))


def test_only_rows_that_share_length_and_prefix_are_hashed_in_full(texts, monkeypatch):
    hashed_ids = []

    def elect_keepers_spy(candidates):
        hashed_ids.extend(rows(candidates, "id"))
        return groups.elect_keepers(candidates)

    monkeypatch.setattr(exact_dedup, "elect_keepers", elect_keepers_spy)
    find_exact_duplicates(
        texts(["same", "same", "samp", "else", "longer"]), prefix_chars=2
    )
    assert hashed_ids == [(0,), (1,), (2,)]


def test_handles_large_duplicate_group(texts):
    values = ["copy"] * 700 + [f"text {i}" for i in range(300)]
    assert Counter(
        rows(find_exact_duplicates(texts(values)), *RESULT_COLUMNS)
    ) == brute_force_dedup(enumerate(values))


def test_drop_duplicates_keeps_one_unchanged_row_per_text(odd_docs):
    deduplicated = drop_exact_duplicates(odd_docs)
    assert deduplicated.columns == odd_docs.columns and set(rows(deduplicated)) <= set(
        rows(odd_docs)
    )
    expected = [
        (doc_id,)
        for doc_id, _, _, is_kept in brute_force_dedup(EDGE_CASE_ROWS).elements()
        if is_kept
    ]
    assert Counter(rows(deduplicated, "doc_id")) == Counter(expected)


def test_empty_input_returns_no_rows(texts):
    assert rows(find_exact_duplicates(texts([])), *RESULT_COLUMNS) == []
