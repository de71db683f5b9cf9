import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from tallyloom.llm.reading import read_balanced_parquet
from tests.llm.corpora import prose
from tests.support import rows


def test_single_row_group_is_partitioned_evenly_across_cores(spark, tmp_path):
    n_cores = spark.sparkContext.defaultParallelism
    pq.write_table(
        pa.table({"text": [prose(seed) for seed in range(25 * n_cores)]}),
        tmp_path / "docs.parquet",
    )
    df = read_balanced_parquet(
        spark, str(tmp_path / "docs.parquet"), min_task_bytes=1_000
    )
    assert rows(df.groupBy(spark_partition_id()).count(), "count") == [(25,)] * n_cores


def test_rebalancing_preserves_rows_and_schema(spark, odd_docs, tmp_path):
    pq.write_table(odd_docs.toArrow(), tmp_path / "docs.parquet")
    df = read_balanced_parquet(
        spark, str(tmp_path / "docs.parquet"), min_task_bytes=1_000
    )
    assert df.dtypes == odd_docs.dtypes and rows(df) == rows(odd_docs)
    assert len(df.inputFiles()) == spark.sparkContext.defaultParallelism


@pytest.mark.parametrize(("n_files", "min_task_bytes"), [(8, 100), (1, 1 << 20)])
def test_already_balanced_or_small_table_is_read_in_place(
    spark, tmp_path, n_files, min_task_bytes
):
    for index in range(n_files):
        pq.write_table(
            pa.table({"text": [prose(index)]}), tmp_path / f"{index}.parquet"
        )
    df = read_balanced_parquet(spark, str(tmp_path), min_task_bytes=min_task_bytes)
    assert sorted(df.inputFiles()) == sorted(
        path.as_uri() for path in tmp_path.iterdir()
    )


def test_empty_input_preserves_schema(spark, odd_docs, tmp_path):
    pq.write_table(odd_docs.toArrow()[:0], tmp_path / "docs.parquet")
    df = read_balanced_parquet(spark, str(tmp_path / "docs.parquet"), min_task_bytes=1)
    assert df.dtypes == odd_docs.dtypes and df.isEmpty()
