import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tallyloom.operators import vector_search
from tallyloom.operators.vector_search import exact_matches, filter_valid_vectors
from tests.support import rows

FIRST_ID = 2**60


@pytest.fixture
def vectors(frame):
    return lambda matrix: frame(
        "id long, vector array<double>",
        list(enumerate(matrix.tolist(), start=FIRST_ID)),
    )


def normalise_rows(matrix):
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)


def brute_force_top_k(scores, k):
    """Return ``(query_id, rank, item_id)`` for the top ``k`` finite scores in each row."""
    return [
        (FIRST_ID + query, rank, FIRST_ID + int(item))
        for query, row in enumerate(scores.round(9))
        for rank, item in enumerate(
            np.argsort(-row, kind="stable")[: min(k, np.isfinite(row).sum())], start=1
        )
    ]


def test_filter_valid_vectors_keeps_only_complete_finite_vectors(frame):
    candidates = [
        [1.0, 2.0],
        [1.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
        None,
    ]
    assert rows(filter_valid_vectors(frame("vector array<float>", candidates), 2)) == [
        ([1.0, 2.0],)
    ]


@pytest.mark.parametrize("block_size", [1000, 16])
def test_dot_product_search_with_ties_and_exclusions_matches_brute_force(
    vectors, frame, block_size
):
    rng = np.random.default_rng(3)
    users = rng.integers(-2, 3, (40, 4)) * 1.0
    items = rng.integers(-2, 3, (70, 4)) * rng.integers(1, 5, (70, 1)) * 1.0
    users[0] = 0
    seen = rng.random((40, 70)) < 0.2
    seen[1], seen[2, 3:] = True, True
    excluded_df = frame(
        "user_id long, item_id long",
        [tuple(pair) for pair in (np.argwhere(seen) + FIRST_ID).tolist()],
    )
    matches_df = exact_matches(
        vectors(users), vectors(items), 6, excluded=excluded_df, block_size=block_size
    )
    assert rows(matches_df, "query_id", "rank", "item_id") == brute_force_top_k(
        np.where(seen, -np.inf, users @ items.T), 6
    )


@pytest.mark.parametrize("block_size", [1000, 16])
def test_cosine_search_ignores_magnitude_and_excludes_only_same_tag(
    vectors, block_size
):
    items = np.random.default_rng(4).normal(size=(50, 6))
    items[1], items[2], items[3] = items[0], 3 * items[0], 0
    tagged_df = vectors(items).withColumn("tag", col("id"))
    actual = rows(
        exact_matches(
            tagged_df, tagged_df, 20, cosine=True, decimals=9, block_size=block_size
        )
    )
    cosines = normalise_rows(items) @ normalise_rows(items).T
    assert [row[:3] for row in actual] == brute_force_top_k(
        np.where(np.eye(50), -np.inf, cosines), 20
    )
    assert [row[3] for row in actual] == pytest.approx(
        [cosines[a - FIRST_ID, b - FIRST_ID] for a, _, b, _ in actual]
    )


def test_search_prunes_low_norm_blocks(vectors, monkeypatch):
    rng = np.random.default_rng(5)
    users = rng.random((30, 4))
    items = rng.random((200, 4)) / np.arange(1, 201)[:, None]
    probe_counts = []
    original_search = vector_search.search_blocks

    def search_spy(queries, blocks, load, **kwargs):
        probe_counts.append(sum(load.values()))
        return original_search(queries, blocks, load, **kwargs)

    monkeypatch.setattr(vector_search, "search_blocks", search_spy)
    matches_df = exact_matches(vectors(users), vectors(items), 3, block_size=20)
    assert rows(matches_df, "query_id", "rank", "item_id") == brute_force_top_k(
        users @ items.T, 3
    )
    assert sum(probe_counts) < 2 * len(users)


def validate_and_compute_recall(matches_df, items, k=10):
    """Return recall@k after asserting that all neighbour lists are complete and all scores are correct."""
    actual = np.array(rows(matches_df), dtype=object)
    query_idx, item_idx = (
        (actual[:, column] - FIRST_ID).astype(int) for column in (0, 2)
    )
    cosines = np.where(
        np.eye(len(items)), -np.inf, normalise_rows(items) @ normalise_rows(items).T
    )
    assert (
        len(set(zip(query_idx, item_idx, strict=True))) == len(actual) == k * len(items)
    )
    assert actual[:, 3] == pytest.approx(cosines[query_idx, item_idx])
    return np.mean(
        cosines[query_idx, item_idx] >= np.sort(cosines)[query_idx, -k] - 1e-6
    )
