"""Intermediate results, stored in the cluster's shared checkpoint folder so they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tallyloom.session import temporary_setting
from tallyloom.sources.filesystem import ManagedFolder

# Scratch folders, keyed by application ID and then by shared folder path.
_scratch: defaultdict[str, dict[str, ManagedFolder]] = defaultdict(dict)
_lock = threading.RLock()
# Use a Spark local property so that threads running concurrent steps inherit the scope.
_SCOPE_PROPERTY = "tallyloom.scratch.scope"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tallyloom-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, or else the checkpoint folder that the context came with.

    Only a single-machine session may have neither; it gets a temporary folder.
    """
    sc = spark.sparkContext
    with _lock:
        active_folder = next(iter(_scratch.get(sc.applicationId, ())), None)
        folder = (
            spark.conf.get("spark.checkpoint.dir", None)
            or active_folder
            or sc.getCheckpointDir()
        )
        if not folder:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that every executor can reach"
                )
            folder = f"file://{_get_local_temp_folder().name}"
        return folder.rstrip("/")


def enable_checkpoints(spark: SparkSession) -> None:
    """Set the checkpoint directory inside this application's scratch folder, so both are cleaned up together."""
    with _lock:
        app_folder = _get_application_folder(spark)
        if not _contains_checkpoint_dir(spark, app_folder):
            spark.sparkContext.setCheckpointDir(f"{app_folder.path}/checkpoints")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path inside this application's scratch folder."""
    return _create_managed_folder(spark, label).path


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir``, or a new scratch folder if none is given."""
    return out_dir or new_scratch_path(spark, "job")


def cleanup_scratch(spark: SparkSession) -> None:
    """Delete this application's intermediate results and checkpoints, invalidating DataFrames that depend on them."""
    with _lock:
        for shared_folder, app_folder in _scratch.pop(
            spark.sparkContext.applicationId, {}
        ).items():
            if _contains_checkpoint_dir(spark, app_folder):
                spark.sparkContext.setCheckpointDir(shared_folder)
            app_folder.remove()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate results created in the block. Final output must be written elsewhere."""
    sc = spark.sparkContext
    folder = _create_managed_folder(spark, "scope")
    outer_scope = sc.getLocalProperty(_SCOPE_PROPERTY)
    sc.setLocalProperty(_SCOPE_PROPERTY, folder.path)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE_PROPERTY, outer_scope)
        folder.remove()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action instead of waiting for garbage collection.

    Useful when each pipeline step materializes its output. The setting applies session-wide until the block exits.
    """
    with temporary_setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and return a DataFrame that reads from it.

    This truncates the lineage like ``checkpoint()``. Downstream steps also get column pruning, filter pushdown
    and accurate size statistics for join planning.
    """
    return RollingScratchTable().replace_with(df)


@contextmanager
def temporary(df: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the table on exit. All reads must finish inside the block."""
    table = RollingScratchTable()
    try:
        yield table.replace_with(df)
    finally:
        table.release()


class RollingScratchTable:
    """A scratch table that is replaced on each iteration, so only the latest version stays on disk."""

    def __init__(self) -> None:
        self._folder: ManagedFolder | None = None

    def replace_with(self, df: DataFrame) -> DataFrame:
        """Materialize ``df``, which may read the previous version, then delete that version, invalidating its readers."""
        previous_folder, self._folder = self._folder, _create_managed_folder(
            df.sparkSession, "step"
        )
        df.write.parquet(self._folder.path)
        if previous_folder:
            previous_folder.remove()
        return df.sparkSession.read.schema(df.schema).parquet(self._folder.path)

    def release(self) -> None:
        """Delete the current table."""
        if self._folder:
            self._folder.remove()
            self._folder = None


def _create_managed_folder(spark: SparkSession, label: str) -> ManagedFolder:
    return ManagedFolder(
        spark,
        spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY)
        or _get_application_folder(spark).path,
        label,
    )


def _get_application_folder(spark: SparkSession) -> ManagedFolder:
    with _lock:
        shared_folder = get_shared_folder(spark)
        app_folders = _scratch[spark.sparkContext.applicationId]
        if shared_folder not in app_folders:
            app_folders[shared_folder] = ManagedFolder(
                spark, shared_folder, "tallyloom"
            )
        return app_folders[shared_folder]


def _contains_checkpoint_dir(spark: SparkSession, folder: ManagedFolder) -> bool:
    return folder.name in (spark.sparkContext.getCheckpointDir() or "")
