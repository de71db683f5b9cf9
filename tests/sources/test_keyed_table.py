from pathlib import Path

import pytest
from pyspark.sql.functions import col, xxhash64

from tallyloom.operators.monitoring import add_up
from tallyloom.sources import keyed_table
from tallyloom.sources.filesystem import Location
from tallyloom.sources.keyed_table import BatchId, KeyedTable
from tests.support import rows

SCHEMA = "key long, value long"


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda combine=None: KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], combine
    )


def adding(counts):
    return add_up(counts, ["key"])


def test_missing_table_reads_as_empty(open_table):
    table = open_table()
    assert not table.exists()
    assert (table.read().columns, table.read().count()) == (["key", "value"], 0)


def test_merge_upserts_by_key_without_deleting_rows(open_table, frame):
    for updates in ([(1, 10), (2, 20)], [(2, None), (3, 30)], [], [(3, 31)]):
        open_table().merge(frame(SCHEMA, updates))
    assert rows(open_table().read()) == [(1, 10), (2, None), (3, 31)]
    assert rows(open_table().read(matching=frame("key long", [3, 4]))) == [(3, 31)]


def test_merge_is_idempotent_for_replayed_batch(open_table, frame):
    for batch_id in (
        BatchId("a", 0),
        BatchId("a", 1),
        BatchId("a", 1),
        BatchId("b", 0),
    ):
        open_table(adding).merge(frame(SCHEMA, [(1, 1)]), batch_id)
    assert rows(open_table(adding).read()) == [(1, 3)]


def test_merge_interrupted_before_commit_leaves_table_unchanged(
    open_table, frame, monkeypatch
):
    open_table(adding).merge(frame(SCHEMA, [(1, 1)]), BatchId("a", 0))

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Location, "publish_text", raise_interrupt)
        open_table(adding).merge(frame(SCHEMA, [(1, 5)]), BatchId("a", 1))
    assert rows(open_table(adding).read()) == [(1, 1)]

    table = open_table(adding)
    table.merge(frame(SCHEMA, [(1, 5)]), BatchId("a", 1))
    assert rows(table.read()) == [(1, 6)]
    assert [Path(path).is_dir() for path in table.unused_folders()] == [True]


def test_small_merges_are_compacted_without_rewriting_large_table(
    open_table, spark, frame, tmp_path
):
    table = open_table()
    table.merge(
        spark.range(50_000).select(
            col("id").alias("key"), xxhash64("id").alias("value")
        )
    )
    (initial_load_dir,) = tmp_path.glob("rows-*")
    for n in range(9):
        table.merge(frame(SCHEMA, [(n % 3, n)]))
    assert (
        initial_load_dir.exists()
        and str(initial_load_dir) not in table.unused_folders()
    )
    assert len(list(tmp_path.glob("rows-*"))) <= 5
    assert rows(table.read().filter("key < 3")) == [(0, 6), (1, 7), (2, 8)]
    assert table.read().count() == 50_000


def test_key_lookup_prunes_buckets(open_table, spark, frame, monkeypatch):
    monkeypatch.setattr(keyed_table, "BUCKET_BYTES", 20_000)
    open_table().merge(
        spark.range(50_000).select(
            col("id").alias("key"), (2 * col("id")).alias("value")
        )
    )
    open_table().merge(frame(SCHEMA, [(3, -1)]))
    matched_df = open_table().read(matching=frame("key int", [3, 49_999, None]))
    full_df = open_table().read()
    assert rows(matched_df) == [(3, -1), (49_999, 99_998)] and full_df.count() == 50_000
    assert len(matched_df.inputFiles()) < len(full_df.inputFiles()) / 5
    assert rows(open_table().read(matching=frame("key long", []))) == []


def test_reader_sees_new_commits_from_another_writer(open_table, frame):
    reader = open_table()
    for value in (1, 2):
        open_table().merge(frame(SCHEMA, [(1, value)]))
        assert rows(reader.read()) == [(1, value)]


def test_large_merge_with_size_hint_is_written_once(open_table, spark, monkeypatch):
    monkeypatch.setattr(keyed_table, "BUCKET_BYTES", 20_000)
    table, bucket_counts = open_table(), []
    original_write = table._write
    monkeypatch.setattr(
        table,
        "_write",
        lambda *args: bucket_counts.append(args[-1]) or original_write(*args),
    )
    table.expect(150_000)
    table.merge(spark.range(20_000).selectExpr("id AS key", "2 * id AS value"))
    assert bucket_counts == [8] and rows(table.read()) == [
        (key, 2 * key) for key in range(20_000)
    ]
