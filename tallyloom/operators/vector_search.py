"""Top-k similarity search between two tables of vectors, by dot product or cosine similarity.

Inputs are ``(id, vector)`` rows. Items are partitioned into blocks of bounded size, and each block's queries
into groups of bounded size. A tile pairs one query group with one block. Each tile is scored in a single task
with BLAS and returns only the top ``k`` per query, so the cross join is never materialized as rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_set,
    explode,
    forall,
    get,
    lit,
    pmod,
    rint,
    sequence,
    size,
    sqrt,
)

from tallyloom.functions.arrays import literal_array
from tallyloom.functions.numeric import as_column, is_finite, random_sort_key
from tallyloom.operators.length_sweep import sweep_by_length
from tallyloom.operators.ordering import validate_k, top_k_per_group
from tallyloom.operators.partitioning import lookup_join, task_count
from tallyloom.operators.score_matrices import (
    MIN_SCORE,
    MATCHES_SCHEMA,
    SCORE_TOLERANCE,
    as_matrix,
    top_k_per_row,
    rounding_tolerance,
)
from tallyloom.session import run_concurrently, pickle_module_by_value

pickle_module_by_value(__name__)

BLOCK_SIZE = 32_768
_MIN_QUERIES_PER_TILE = 200
_CELLS_PER_PRODUCT = 1 << 21

# Takes a block's item vectors and returns a function that scores a batch of query vectors against all of them.
Scorer = Callable[[pa.ChunkedArray], Callable[[pa.ChunkedArray], np.ndarray]]


def filter_valid_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Keep rows whose vector has exactly ``dimensions`` elements, all finite and non-null."""
    return vectors.filter((size("vector") == dimensions) & forall("vector", is_finite))


def norm(vector_col: str = "vector") -> Column:
    return sqrt(
        aggregate(vector_col, lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )


def round_score(score: Column | str, decimals: int | None) -> Column:
    """Round a score to the precision used for ranking, or leave it unchanged if ``decimals`` is None."""
    value = as_column(score)
    return value if decimals is None else rint(value * 10.0**decimals) / 10.0**decimals


def exact_matches(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    cosine: bool = False,
    excluded: DataFrame | None = None,
    decimals: int | None = None,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each query's top ``k`` items as ``(query_id, rank, item_id, score)``, breaking ties by lowest item ID.

    Scores are compared after rounding to ``decimals``. Cosine similarity with a zero vector is 0. If both tables
    have a ``tag`` column, items with the same non-null tag as the query are skipped. So are the
    ``(query_id, item_id)`` pairs in ``excluded``.

    If the items span multiple blocks, they are searched in descending order of norm, and a query terminates early
    once the remaining norms are too small to reach its top ``k``.
    """
    validate_k(k)
    queries, items = _with_tag_column(queries), _with_tag_column(items)
    query_count, item_count = run_concurrently(
        queries.sparkSession, queries.count, items.count
    )
    if item_count <= block_size:
        single_block_dfs = (
            vectors.withColumn("block", lit(0)) for vectors in (queries, items)
        )
        return search_blocks(
            *single_block_dfs,
            {0: query_count},
            k,
            cosine,
            excluded,
            decimals,
            block_size,
        )
    items_with_norm = items.withColumn("length", lit(1.0) if cosine else norm())
    return sweep_by_length(
        queries,
        items_with_norm,
        (query_count, item_count),
        k,
        cosine,
        excluded,
        decimals,
        block_size,
    )


def get_score_thresholds(matches: DataFrame, k: int, decimals: int | None) -> DataFrame:
    """For each query ``id`` with ``k`` matches, return the ``floor`` score below which no item can enter its top k."""
    tolerance = SCORE_TOLERANCE * (1 + F.abs("score")) + rounding_tolerance(decimals)
    kth_matches = matches.filter(col("rank") == k)
    return kth_matches.select(
        col("query_id").alias("id"), (col("score") - tolerance).alias("floor")
    )


def merge_top_k_matches(matches: DataFrame, k: int, decimals: int | None) -> DataFrame:
    """Merge per-block matches into the overall top ``k`` for each query."""
    return top_k_per_group(
        matches, ["query_id"], [round_score("score", decimals).desc(), "item_id"], k
    )


def search_blocks(
    queries: DataFrame,
    items: DataFrame,
    load: dict[int, int],
    k: int,
    cosine: bool = False,
    excluded: DataFrame | None = None,
    decimals: int | None = None,
    block_size: int = BLOCK_SIZE,
    scorer: Scorer | None = None,
) -> DataFrame:
    """Return each query row's top ``k`` items within its ``block`` that score at least its optional ``floor``.

    ``load`` maps each block to its query count. Blocks with many queries are replicated across multiple tiles.
    Exclusions are grouped by query and block, so no exclusion list can exceed the block size.
    ``scorer`` overrides the default dot product.
    """
    spark = queries.sparkSession
    query_count = sum(load.values())
    num_tasks = task_count(
        spark, query_count, min(_MIN_QUERIES_PER_TILE, block_size), block_size
    )
    tile_counts = [
        math.ceil(load.get(block, 0) * num_tasks / max(query_count, 1))
        for block in range(max(load, default=0) + 1)
    ]
    num_tiles, first_tile = (
        get(literal_array(values, "int"), "block")
        for values in (tile_counts, [0, *accumulate(tile_counts)])
    )

    extra_cols = ["floor"] if "floor" in queries.columns else []
    if excluded is not None:
        block_exclusions = lookup_join(
            excluded.toDF("id", "item_id"),
            items.selectExpr("id AS item_id", "block"),
            "item_id",
        )
        exclusion_lists = block_exclusions.groupBy("id", "block").agg(
            collect_set("item_id").alias("excluded")
        )
        queries = queries.join(exclusion_lists, ["id", "block"], "left")
        extra_cols = [*extra_cols, "excluded"]
    query_tile = (first_tile + pmod(random_sort_key(0, "id"), num_tiles)).cast("int")
    item_tiles = explode(sequence(first_tile, first_tile + num_tiles - 1))

    def group_by_tile(vectors: DataFrame, tile: Column, *columns: str) -> GroupedData:
        selected_cols = ["id", "vector", "tag", *columns]
        tiled = (
            _with_tag_column(vectors)
            .filter(num_tiles > 0)
            .select(tile, *selected_cols)
            .toDF("tile", *selected_cols)
        )
        return tiled.repartitionById(num_tasks, "tile").groupBy("tile")

    def search_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        return _search_tile(
            left,
            right,
            k,
            cosine,
            decimals,
            scorer or partial(_make_dot_product_scorer, unit=cosine),
        )

    return (
        group_by_tile(queries, query_tile, *extra_cols)
        .cogroup(group_by_tile(items, item_tiles))
        .applyInArrow(search_tile, MATCHES_SCHEMA)
    )


def _with_tag_column(vectors: DataFrame) -> DataFrame:
    return vectors.withColumn(
        "tag", (col("tag") if "tag" in vectors.columns else lit(None)).cast("long")
    )


def _make_dot_product_scorer(
    items: pa.ChunkedArray, unit: bool
) -> Callable[[pa.ChunkedArray], np.ndarray]:
    item_matrix = as_matrix(items, unit)
    return lambda queries: as_matrix(queries, unit) @ item_matrix.T


def _search_tile(
    queries: pa.Table,
    items: pa.Table,
    k: int,
    cosine: bool,
    decimals: int | None,
    scorer: Scorer,
) -> pa.Table:
    matches = [
        (
            np.empty(0, np.int64),
            np.empty(0, np.int32),
            np.empty(0, np.int64),
            np.empty(0),
        )
    ]
    if items.num_rows and k:
        items = items.sort_by("id").combine_chunks()
        item_ids = items["id"].to_numpy()
        score_fn = scorer(items["vector"])
        tag_index = _build_tag_index(items["tag"])
        batch_size = max(1, _CELLS_PER_PRODUCT // items.num_rows)
        for start in range(0, queries.num_rows, batch_size):
            batch = queries.slice(start, batch_size)
            scores = score_fn(batch["vector"])
            _mask_excluded_scores(scores, batch, item_ids, *tag_index)
            min_scores = (
                batch["floor"].fill_null(MIN_SCORE).to_numpy()
                if "floor" in batch.column_names
                else MIN_SCORE
            )
            rows, ranks, columns = top_k_per_row(scores, k, min_scores, decimals)
            top_scores = (
                scores[rows, columns].clip(-1, 1) if cosine else scores[rows, columns]
            )
            matches.append(
                (batch["id"].to_numpy()[rows], ranks, item_ids[columns], top_scores)
            )
    columns = [np.concatenate(parts) for parts in zip(*matches, strict=True)]
    return pa.table(columns, names=["query_id", "rank", "item_id", "score"])


def _build_tag_index(tags: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-null tags in ascending order and their column indices in the score matrix."""
    columns = pc.sort_indices(tags)[: len(tags) - tags.null_count]
    return tags.take(columns).to_numpy(), columns.to_numpy()


def _mask_excluded_scores(
    scores: np.ndarray,
    queries: pa.Table,
    item_ids: np.ndarray,
    item_tags: np.ndarray,
    tag_columns: np.ndarray,
) -> None:
    """Set the scores of same-tag and explicitly excluded pairs to negative infinity, in place."""
    query_tags = queries["tag"].fill_null(0).to_numpy()
    starts = np.searchsorted(item_tags, query_tags, "left")
    ends = np.searchsorted(item_tags, query_tags, "right")
    for row in np.flatnonzero((starts < ends) & queries["tag"].is_valid().to_numpy()):
        scores[row, tag_columns[starts[row] : ends[row]]] = -np.inf
    if "excluded" in queries.column_names:
        exclusion_lists = queries["excluded"].combine_chunks()
        columns = np.searchsorted(item_ids, pc.list_flatten(exclusion_lists).to_numpy())
        scores[pc.list_parent_indices(exclusion_lists).to_numpy(), columns] = -np.inf
