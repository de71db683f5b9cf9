from collections import defaultdict
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import rand

from tallyloom.session import map_concurrently
from tallyloom.sources import workspace
from tallyloom.sources.workspace import (
    RollingScratchTable,
    enable_checkpoints,
    materialize,
    get_shared_folder,
    temporary,
)
from tests.support import rows


def mock_session_without_dir(master: str) -> Mock:
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


def test_materialize_persists_stable_results_in_shared_folder(spark):
    materialized_df = materialize(spark.range(5).select(rand()))
    assert rows(materialized_df) == rows(materialized_df.repartition(2))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_rolling_scratch_table_keeps_only_latest_version(spark):
    scratch_table = RollingScratchTable()
    first_df = scratch_table.replace_with(spark.range(5))
    first_files = [Path(urlparse(path).path) for path in first_df.inputFiles()]
    assert rows(scratch_table.replace_with(first_df.filter("id > 2"))) == [(3,), (4,)]
    assert not any(path.exists() for path in first_files)


def test_temporary_table_is_deleted_on_context_exit(spark):
    with temporary(spark.range(5)) as df:
        files = [Path(urlparse(path).path) for path in df.inputFiles()]
        assert df.count() == 5
    assert files and not any(path.exists() for path in files)


def test_scratch_scope_deletes_only_tables_created_by_its_threads(spark):
    existing_df = materialize(spark.range(1))
    with workspace.scratch_scope(spark):
        scoped_dfs = map_concurrently(spark, materialize, [spark.range(2), existing_df])
        files = [
            Path(urlparse(path).path) for df in scoped_dfs for path in df.inputFiles()
        ]
    assert (
        files
        and not any(path.exists() for path in files)
        and materialize(existing_df).count() == 1
    )


def test_cleanup_scratch_preserves_untracked_files_in_shared_folder(spark, monkeypatch):
    existing_df = materialize(spark.range(5))
    monkeypatch.setattr(workspace, "_scratch", defaultdict(dict))
    files = [
        Path(urlparse(path).path) for path in materialize(spark.range(5)).inputFiles()
    ]
    enable_checkpoints(spark)
    spark.range(5).checkpoint()
    files.append(Path(urlparse(spark.sparkContext.getCheckpointDir()).path))
    assert all(path.exists() for path in files)
    workspace.cleanup_scratch(spark)
    assert existing_df.count() == 5 and not any(path.exists() for path in files)


@pytest.mark.parametrize("master", ["yarn", "spark://master.invalid:7077"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_session_without_dir(master))


def test_shared_folder_defaults_to_temp_dir_in_local_mode():
    assert Path(
        urlparse(get_shared_folder(mock_session_without_dir("local[2]"))).path
    ).is_dir()


def test_map_concurrently_preserves_order_and_propagates_local_properties_and_errors(
    spark,
):
    spark.sparkContext.setLocalProperty("owner", "test")
    results = map_concurrently(
        spark, lambda n: (n, spark.sparkContext.getLocalProperty("owner")), range(20)
    )
    assert results == [(n, "test") for n in range(20)]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda n: 1 / n, [1, 0])
