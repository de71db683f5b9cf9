import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id, xxhash64

from tallyloom.operators.partitioning import (
    broadcast_if_small,
    lookup_join,
    salted_lookup_join,
    task_count,
)
from tests.support import get_executed_plan, rows, session_settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture
def facts(spark):
    """Return a skewed fact table in which two thirds of the rows have key 0."""
    return spark.range(0, 30_000, 1, 6).select(
        xxhash64("id").alias("id"), expr("IF(id % 3 > 0, 0, id) AS key")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_splits_skewed_partition_when_lookup_is_aggregated_by_join_key(
    spark, facts, how
):
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(spark, NO_BROADCAST_CONF | skew_join_conf):
        counts_df = facts.groupBy("key").count()
        assert "skew=true" in get_executed_plan(
            lookup_join(facts, counts_df, "key", how)
        )


def test_salted_lookup_join_distributes_hot_key_and_matches_plain_join(
    spark, facts, frame
):
    lookup_df = frame("key long, items array<int>", [(0, [1, 2]), (3, [4]), (1, [5])])
    with session_settings(spark, NO_BROADCAST_CONF):
        joined_df = salted_lookup_join(facts, lookup_df, "key", "left")
        assert rows(joined_df) == rows(facts.join(lookup_df, "key", "left"))
        (max_partition_rows,) = (
            joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()
        )
    assert max_partition_rows < 15_000


def test_broadcast_if_small_respects_row_limit(spark, facts):
    keys_df = spark.range(10).toDF("key")
    with session_settings(spark, NO_BROADCAST_CONF):
        assert "BroadcastHashJoin" in get_executed_plan(
            facts.join(broadcast_if_small(keys_df, 10), "key")
        )
        assert "BroadcastHashJoin" not in get_executed_plan(
            facts.join(broadcast_if_small(keys_df, 9), "key")
        )


def test_task_count_scales_with_row_count(spark):
    assert [task_count(spark, n_rows, 10, 100) for n_rows in (0, 25, 300, 10_000)] == [
        1,
        2,
        4,
        100,
    ]
