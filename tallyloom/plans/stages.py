"""Run multi-stage jobs that can resume after an interruption."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from tallyloom.sources.filesystem import Location
from tallyloom.sources.workspace import scratch_scope

logger = logging.getLogger(__name__)


def run_stages(
    spark: SparkSession,
    output_dir: str,
    stages: Mapping[str, Callable[[], object]],
    input_paths: Sequence[str],
    params: object,
    only: str | None = None,
) -> None:
    """Run the stages in order, skipping those already completed in ``output_dir``.

    Each stage writes its own output, and its intermediate results are cleaned up when it ends. Saved progress is
    valid only for the same ``params`` and unchanged input files, so new data restarts the job. ``only`` runs a
    single stage, even if it has already completed, and invalidates the downstream stages.
    """
    if only is not None and only not in stages:
        raise ValueError(f"unknown stage {only!r}; the stages are {', '.join(stages)}")
    run_signature = {
        "params": repr(params),
        "inputs": _fingerprint_files(spark, input_paths),
    }
    progress_file = Location(spark, output_dir) / "_progress.json"
    stage_names = list(stages)
    num_finished = _count_finished_stages(progress_file, run_signature)

    def save_progress(count: int) -> None:
        progress_file.write_text(
            json.dumps(
                {"run": run_signature, "finished": stage_names[:count]}, indent=2
            )
        )

    for index in (
        [stage_names.index(only)] if only else range(num_finished, len(stage_names))
    ):
        num_finished = min(num_finished, index)
        save_progress(num_finished)
        logger.info("Running stage %s in %s", stage_names[index], output_dir)
        with scratch_scope(spark):
            stages[stage_names[index]]()
        if num_finished == index:
            num_finished += 1
            save_progress(num_finished)


def _fingerprint_files(spark: SparkSession, paths: Sequence[str]) -> int | None:
    """Hash the path, size and modification time of every file without reading its contents."""
    files = spark.read.load(list(paths), format="binaryFile", recursiveFileLookup=True)
    return files.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]


def _count_finished_stages(progress_file: Location, run_signature: dict) -> int:
    if not progress_file.exists():
        return 0
    try:
        progress = json.loads(progress_file.read_text())
    except json.JSONDecodeError:
        logger.warning(
            "%s was cut off by a stop; starting from the first stage",
            progress_file.path,
        )
        return 0
    return len(progress["finished"]) if progress["run"] == run_signature else 0
