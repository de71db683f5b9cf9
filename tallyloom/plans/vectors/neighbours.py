"""Item similarity tables built from stored vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators.factors import similar_items, round_cosine_scores
from tallyloom.operators.vector_search import norm, filter_valid_vectors
from tallyloom.sources.tables import read_table


def factor_neighbours(
    spark: SparkSession, data_dir: str, k: int = 50, dimensions: int = 64
) -> DataFrame:
    """Find each item's exact ``k`` nearest neighbours by cosine similarity, excluding the item itself."""
    return similar_items(_read_nonzero_vectors(spark, data_dir, dimensions), k)


def factor_neighbours_approx(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    dimensions: int = 64,
    recall: float = 0.9,
    seed: int = 0,
) -> DataFrame:
    """Approximate :func:`factor_neighbours` for catalogues too large for an all-pairs comparison."""
    return round_cosine_scores(
        similar_items(
            _read_nonzero_vectors(spark, data_dir, dimensions),
            k,
            recall=recall,
            seed=seed,
        )
    )


def _read_nonzero_vectors(
    spark: SparkSession, data_dir: str, dimensions: int
) -> DataFrame:
    """Read the vectors that have the expected length, only finite values and a nonzero norm."""
    vectors = read_table(spark, data_dir, "embeddings").selectExpr(
        "vec_id AS id", "embedding AS vector"
    )
    return filter_valid_vectors(vectors, dimensions).filter(norm() > 0)
