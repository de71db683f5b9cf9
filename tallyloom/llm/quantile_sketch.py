"""Mergeable quantile sketches as tables: DDSketch (Masson, Rim and Lee, 2019), in built-in functions only.

A sketch counts non-negative values in buckets of geometrically growing width. Merging adds the counts, so the
result does not depend on partitions, order or retries, and a sketch's size does not depend on its rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, lit, log, when

RELATIVE_ERROR = 0.01
_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketches(values: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """One sketch per group, as rows ``(*by, bucket, count)``. Zeros count in the null bucket."""
    return values.groupBy(
        *by, ceil(log(_BUCKET_GROWTH_FACTOR, value)).alias("bucket")
    ).count()


def merge_sketches(sketches: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge all sketches that agree in ``by``, such as those of several sources or of several days."""
    return sketches.groupBy(*by, "bucket").agg(F.sum("count").alias("count"))


def sketch_quantiles(
    sketches: DataFrame, by: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Per sketch, its ``count`` of values and a column for each named quantile, within ``RELATIVE_ERROR``."""
    sketch = Window.partitionBy(*by)
    reached = F.sum("count").over(sketch.orderBy("bucket")) / F.sum("count").over(
        sketch
    )
    middle = coalesce(
        2 * F.pow(lit(_BUCKET_GROWTH_FACTOR), "bucket") / (_BUCKET_GROWTH_FACTOR + 1),
        lit(0.0),
    )
    found = [
        F.min(when(col("reached") >= share, middle)).alias(name)
        for name, share in quantiles.items()
    ]
    return (
        sketches.withColumn("reached", reached)
        .groupBy(*by)
        .agg(F.sum("count").alias("count"), *found)
    )
