import random
from collections import Counter

import pytest
import xxhash
from pyspark.sql.functions import col

from tallyloom.llm.sharding import (
    assign_shards,
    jump_hash,
    assign_slots,
    rows_to_move,
    write_shards,
)
from tests.llm.corpora import EDGE_CASE_ROWS
from tests.support import rows


def reference_jump_hash(key, n_shards):
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("shards", [1, 8, 1_000, 2**31 - 1])
def test_jump_hash_matches_reference_implementation(frame, shards):
    keys = sorted(
        [
            0,
            1,
            -1,
            -(2**63),
            2**63 - 1,
            *[random.Random(n).getrandbits(64) - 2**63 for n in range(300)],
        ]
    )
    hashed_df = frame("key long", keys).select("key", jump_hash(col("key"), shards))
    assert rows(hashed_df) == [(key, reference_jump_hash(key, shards)) for key in keys]


def test_shards_are_balanced_and_resharding_moves_minimal_rows(spark):
    docs = spark.range(18_000).toDF("doc_id")
    assignments = rows(assign_shards(docs, 8))
    assert assignments == [
        (key, reference_jump_hash(xxhash.xxh64_intdigest(str(key).encode(), 42), 8))
        for key in range(18_000)
    ]
    assert list(Counter(shard for _, shard in assignments).values()) == pytest.approx(
        [2_250] * 8, rel=0.08
    )
    moved = rows(rows_to_move(docs, 8, 9), "new_shard")
    assert set(moved) == {(8,)} and len(moved) == pytest.approx(2_000, rel=0.08)


def test_edge_case_rows_get_contiguous_slots(odd_docs):
    actual = rows(
        assign_slots(assign_shards(odd_docs, 3), ["doc_id"]),
        "shard",
        "slot",
        "doc_id",
        "range",
    )
    shard_sizes = Counter(shard for shard, *_ in actual)
    assert [row[:2] for row in actual] == [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]
    assert Counter(row[2:] for row in actual) == Counter(
        (doc_id, "range") for doc_id, *_ in EDGE_CASE_ROWS
    )
    assert len({(doc_id, shard) for shard, _, doc_id, _ in actual}) == len(
        {doc_id for doc_id, *_ in EDGE_CASE_ROWS}
    )


def test_slots_follow_sort_order_regardless_of_partitioning_and_skew(frame):
    docs = assign_shards(frame("doc_id long", [7] * 400 + list(range(800))), 4)
    actual = rows(assign_slots(docs, ["doc_id"]), "shard", "slot", "doc_id")
    assert actual == rows(
        assign_slots(docs.repartition(7), ["doc_id"]), "shard", "slot", "doc_id"
    )
    assert [(shard, doc_id) for shard, _, doc_id in actual] == rows(
        docs, "shard", "doc_id"
    )
    assert len({row[:2] for row in actual}) == 1_200


def test_written_shards_contain_all_documents(spark, texts, tmp_path):
    docs = texts([f"text {index}" for index in range(50)])
    write_shards(docs, str(tmp_path / "shards"), 3)
    assert sorted(path.name for path in tmp_path.glob("shards/shard=*")) == [
        "shard=0",
        "shard=1",
        "shard=2",
    ]
    assert rows(spark.read.parquet(str(tmp_path / "shards"))) == rows(
        assign_shards(docs, 3)
    )


def test_accepts_empty_input_and_rejects_zero_shards(texts):
    assert rows(assign_slots(assign_shards(texts([]), 8), ["doc_id"]), "slot") == []
    with pytest.raises(ValueError):
        assign_shards(texts([]), 0)
