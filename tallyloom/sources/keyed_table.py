"""Atomic merges into a table stored as plain Parquet folders."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tallyloom.sources.filesystem import Location, ManagedFolder
from tallyloom.sources.local import create_local_dataframe

BUCKET_BYTES = 8 << 20
MAX_BUCKETS = 1 << 14
_BUCKET_COLUMN = "key_bucket"


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows of ``updates`` plus the rows of ``target`` with no matching key in ``updates``."""
    return updates.unionByName(target.join(updates, list(keys), "left_anti"))


class BatchId(NamedTuple):
    """Identifier of a micro-batch within a stream."""

    stream: str
    number: int


@dataclass(frozen=True)
class _Commit:
    """Metadata for one table version: its folders and their sizes, oldest first, and each stream's last batch.

    ``buckets`` maps each bucketed folder to its bucket count.
    """

    version: int = 0
    folders: dict[str, int] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)
    buckets: dict[str, int] = field(default_factory=dict)


class KeyedTable:
    """A merge-on-read table with upserts by key. Supports one writer at a time.

    A merge writes its rows to a new folder and then publishes a small commit file that lists the active
    folders. A failure between the two steps leaves the table unchanged. Merge cost scales with the size
    of the update rather than the table: folders are merged on read and compacted only with others of
    similar size, which keeps the folder count logarithmic. Large folders are hash-bucketed on the first
    key column and sorted, so looking up a few keys opens only a few files.

    By default a row replaces older rows with the same ``keys``, which must not be null. ``combine``
    supplies a custom merge function, such as summing counts. It reduces the old and new rows for each key
    and must be associative, giving the same result however the rows are grouped into calls.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.path = path
        self.keys = list(keys)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._spark = spark
        self._combine = combine
        self._commits = Location(spark, path) / "_commits"
        self._known = _Commit()
        self._written: list[ManagedFolder] = []
        self._expected = 0

    def exists(self) -> bool:
        return self._latest().version > 0

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, optionally semi-joined with ``matching``, a DataFrame of key columns.

        ``matching`` must include the first key column, which is used for bucket pruning in large folders and
        for pushing a range filter down to the scans.
        """
        parts = self._parts(matching)
        if matching is not None:
            parts = [
                part.join(matching, matching.columns, "left_semi") for part in parts
            ]
        return self._reconcile(parts)

    def read_at_least(self, matching: DataFrame) -> DataFrame:
        """Like :meth:`read`, for callers that join by key anyway. May include rows for other keys, possibly stale."""
        return self._reconcile(self._parts(matching))

    def expect(self, size: int) -> None:
        """Set a size hint in bytes for the next merge, avoiding an extra write just to measure it."""
        self._expected = size

    def merge(self, rows: DataFrame, batch: BatchId | None = None) -> None:
        """Merge ``rows``, which must already be reduced per key, creating the table if it does not exist.

        An already committed ``batch`` is skipped, so replaying it after a stream restart is idempotent.
        """
        expected_bytes, self._expected = self._expected, 0
        base_commit = self._latest()
        if batch and base_commit.batches.get(batch.stream, -1) >= batch.number:
            return
        folders_to_compact = _select_folders_to_compact(base_commit.folders)
        parts = [
            *map(self._folder, folders_to_compact),
            rows.select(*self.schema.names).to(self.schema.toNullable()),
        ]
        num_buckets = self._bucket_count(
            expected_bytes
            + sum(base_commit.folders[name] for name in folders_to_compact)
        )
        target = self._write(
            self._reconcile(parts), base_commit.version + 1, num_buckets
        )
        if (required_buckets := self._bucket_count(target.size())) > 2 * num_buckets:
            # The actual size is known only after writing. Rewrite large output with more buckets.
            initial_folder = target
            num_buckets = required_buckets
            target = self._write(
                self._folder(initial_folder.name), base_commit.version + 1, num_buckets
            )
            initial_folder.remove()

        def exclude_compacted(per_folder: dict[str, int]) -> dict[str, int]:
            return {
                name: value
                for name, value in per_folder.items()
                if name not in folders_to_compact
            }

        new_commit = _Commit(
            base_commit.version + 1,
            exclude_compacted(base_commit.folders) | {target.name: target.size()},
            base_commit.batches | ({batch.stream: batch.number} if batch else {}),
            exclude_compacted(base_commit.buckets)
            | ({target.name: num_buckets} if num_buckets > 1 else {}),
        )
        self._commit_file(new_commit.version).publish_text(
            json.dumps(asdict(new_commit))
        )
        self._known = new_commit
        self._written.append(target)
        self._remove_own_folders(keep={*base_commit.folders, *new_commit.folders})

    def unused_folders(self) -> list[str]:
        """List folders the current version does not reference. Those from earlier runs need manual cleanup."""
        active_folders = self._latest().folders
        names = Location(self._spark, self.path).names()
        return [
            f"{self.path}/{name}"
            for name in names
            if name.startswith("rows-") and name not in active_folders
        ]

    def _commit_file(self, version: int) -> Location:
        return self._commits / f"{version:012d}.json"

    def _latest(self) -> _Commit:
        """Find the latest commit by exponential search. Versions are contiguous, so no listing is needed."""
        version, step = self._known.version, 1
        while step:
            found = self._commit_file(version + step).exists()
            version, step = (
                (version + step, 2 * step) if found else (version, step // 2)
            )
        if version > self._known.version:
            self._known = _Commit(**json.loads(self._commit_file(version).read_text()))
        return self._known

    def _parts(self, matching: DataFrame | None) -> list[DataFrame]:
        """Read the active folders, oldest first, pruning files by the first key column of ``matching``."""
        commit = self._latest()
        if matching is None or not commit.buckets:
            return [self._folder(name) for name in commit.folders]
        first_key = col(self.keys[0])
        key_stats = matching.agg(
            F.min(first_key), F.max(first_key), collect_set(self._bucket(MAX_BUCKETS))
        )
        min_key, max_key, bucket_ids = key_stats.toArrow().to_pylist()[0].values()
        buckets_by_folder = {
            name: {bucket % count for bucket in bucket_ids}
            for name, count in commit.buckets.items()
        }
        in_range = first_key.between(lit(min_key), lit(max_key))
        return [
            self._folder(name, buckets_by_folder.get(name)).filter(in_range)
            for name in commit.folders
        ]

    def _bucket(self, count: int) -> Column:
        key_field = self.schema[self.keys[0]]
        return pmod(xxhash64(col(key_field.name).cast(key_field.dataType)), lit(count))

    def _bucket_count(self, size: int) -> int:
        """Return a power of two, so a key's bucket in any folder can be derived from its ``MAX_BUCKETS`` bucket."""
        return (
            min(MAX_BUCKETS, 2 ** math.ceil(math.log2(max(1, size / BUCKET_BYTES))))
            if self.keys
            else 1
        )

    def _write(self, rows: DataFrame, version: int, num_buckets: int) -> ManagedFolder:
        target = ManagedFolder(self._spark, self.path, f"rows-{version}")
        partition_cols = []
        if num_buckets > 1:
            rows = rows.withColumn(_BUCKET_COLUMN, self._bucket(num_buckets)).hint(
                "rebalance", _BUCKET_COLUMN
            )
            partition_cols = [_BUCKET_COLUMN]
            rows = rows.sortWithinPartitions(_BUCKET_COLUMN, *self.keys)
        rows.write.partitionBy(*partition_cols).parquet(target.path)
        return target

    def _folder(self, name: str, bucket_ids: set[int] | None = None) -> DataFrame:
        folder = Location(self._spark, self.path) / name
        paths = [folder.path]
        if bucket_ids is not None:
            paths = [
                partition.path
                for bucket in sorted(bucket_ids)
                if (partition := folder / f"{_BUCKET_COLUMN}={bucket}").exists()
            ]
        return (
            self._spark.read.schema(self.schema)
            .parquet(*paths)
            .select(*self.schema.names)
        )

    def _reconcile(self, parts: list[DataFrame]) -> DataFrame:
        if not parts:
            return create_local_dataframe(self._spark, [], self.schema)
        if self._combine and len(parts) > 1:
            return self._combine(reduce(DataFrame.unionByName, parts)).select(
                *self.schema.names
            )
        return reduce(
            lambda target, updates: upsert(target, updates, self.keys), parts
        ).select(*self.schema.names)

    def _remove_own_folders(self, keep: set[str]) -> None:
        for folder in [folder for folder in self._written if folder.name not in keep]:
            folder.remove()
            self._written.remove(folder)


def _select_folders_to_compact(folder_sizes: dict[str, int]) -> list[str]:
    """Select the oldest folder smaller than twice the total size of all newer folders, plus those newer folders."""
    names = list(folder_sizes)
    sizes = list(folder_sizes.values())
    for index, size in enumerate(sizes):
        if size < 2 * sum(sizes[index + 1 :]):
            return names[index:]
    return []
