"""Read documents into balanced partitions so that expensive text processing uses every core."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from tallyloom.sources.files import read_parquet
from tallyloom.sources.filesystem import Location
from tallyloom.sources.workspace import materialize

MIN_TASK_BYTES = 1 << 20
# Typical Parquet row group size. Tables with at least this much data per core are neither checked nor repartitioned.
_ROW_GROUP_BYTES = 128 << 20


def read_balanced_parquet(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    min_task_bytes: int = MIN_TASK_BYTES,
) -> DataFrame:
    """Read a Parquet table, materializing a repartitioned copy if its row groups would leave half the cores idle.

    A row group is read by a single task however Spark splits the file, so the partition count can overstate
    parallelism. Non-empty partitions are counted instead, which reads only the file footers.
    """
    df = read_parquet(spark, path, schema)
    size_bytes = Location(spark, path).size()
    n_cores = spark.sparkContext.defaultParallelism
    target_partitions = min(n_cores, size_bytes // min_task_bytes)
    if target_partitions < 2 or size_bytes >= n_cores * _ROW_GROUP_BYTES:
        return df
    non_empty_partitions = df.select(spark_partition_id()).distinct().count()
    return (
        df
        if 2 * non_empty_partitions > target_partitions
        else materialize(df.repartition(target_partitions))
    )
