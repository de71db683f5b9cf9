"""Executor-side helpers for vector search: Arrow-to-NumPy conversion and top-k selection."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

MATCHES_SCHEMA = "query_id long, rank int, item_id long, score double"
SCORE_TOLERANCE = 1e-9
MIN_SCORE = float(np.finfo(np.float64).min)


def as_matrix(vectors: pa.Array | pa.ChunkedArray, unit: bool = False) -> np.ndarray:
    """Convert equal-length Arrow lists to the rows of a float64 matrix, L2-normalised if ``unit`` is set."""
    return to_float64(stack_vectors(vectors), unit)


def stack_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length Arrow lists as the rows of a matrix, preserving their element type."""
    return (
        pc.list_flatten(vectors)
        .to_numpy(zero_copy_only=False)
        .reshape(len(vectors), -1)
    )


def to_float64(vectors: np.ndarray, unit: bool) -> np.ndarray:
    """Return a float64 copy, with rows L2-normalised if ``unit`` is set."""
    matrix = vectors.astype(np.float64)
    if unit:
        norms = np.linalg.norm(matrix, axis=1, keepdims=True)
        matrix /= np.where(norms > 0, norms, 1)
    return matrix


def top_k_matches(match_batches: list, k: int, decimals: int) -> list[np.ndarray]:
    """Return the row, item ID, score and rank of each query's top ``k`` matches, breaking ties by lowest item ID."""
    rows, item_ids, scores = (
        np.concatenate(parts) for parts in zip(*match_batches, strict=True)
    )
    order = np.lexsort(
        (item_ids, -(scores if decimals is None else scores.round(decimals)), rows)
    )
    rows, item_ids, scores = rows[order], item_ids[order], scores[order]
    ranks = (np.arange(len(rows)) - np.searchsorted(rows, rows) + 1).astype(np.int32)
    return [values[ranks <= k] for values in (rows, item_ids, scores, ranks)]


def top_k_per_row(
    scores: np.ndarray, k: int, min_scores: np.ndarray | float, decimals: int | None
) -> list[np.ndarray]:
    """Return the row, rank and column of each row's top ``k`` scores at or above ``min_scores``.

    Ties are broken by lowest column index.
    """

    def round_scores(values: np.ndarray) -> np.ndarray:
        return values if decimals is None else values.round(decimals)

    # The k-th highest maximum across disjoint column groups is a cheap lower bound on the k-th highest score.
    n_rows, n_columns = scores.shape
    n_groups = min(n_columns, max(8 * k, 256))
    maxima = (
        scores[:, : n_columns - n_columns % n_groups]
        .reshape(n_rows, -1, n_groups)
        .max(axis=1)
    )
    is_candidate = (
        scores
        >= np.maximum(
            _kth_highest(maxima, k) - rounding_tolerance(decimals), min_scores
        )[:, None]
    )

    # Prune candidates before sorting in rows with many ties, such as the scores of a zero vector.
    rows_to_prune = np.flatnonzero(np.count_nonzero(is_candidate, axis=1) > n_groups)
    rounded_scores = round_scores(scores[rows_to_prune])
    kth_score = _kth_highest(rounded_scores, k)[:, None]
    is_tied = rounded_scores == kth_score
    is_candidate[rows_to_prune] &= (rounded_scores > kth_score) | (
        is_tied & (is_tied.cumsum(axis=1) <= k)
    )

    rows, columns = np.divmod(np.flatnonzero(is_candidate), n_columns)
    order = np.lexsort((-round_scores(scores[rows, columns]), rows))
    ranks = (np.arange(len(rows)) - np.searchsorted(rows, rows) + 1).astype(np.int32)
    return [values[ranks <= k] for values in (rows, ranks, columns[order])]


def _kth_highest(matrix: np.ndarray, k: int) -> np.ndarray:
    index = max(matrix.shape[1] - k, 0)
    return np.partition(matrix, index, axis=1)[:, index]


def rounding_tolerance(decimals: int | None) -> float:
    """Return a safe upper bound on the difference between two scores that are equal after rounding."""
    return 0.0 if decimals is None else 2 * 10.0**-decimals
