"""Shared micro-batch processing for the streaming jobs.

Rows must be counted no matter how late they arrive, so watermarks cannot evict state. To avoid an unbounded
state store, each micro-batch is aggregated and merged into a persisted table that records the last committed
batch ID. Batches replayed after a restart are skipped, so every row is counted exactly once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyloom.sources.keyed_table import BatchId, KeyedTable
from tallyloom.sources.local import create_local_dataframe
from tallyloom.sources.tables import stream_table
from tallyloom.sources.workspace import temporary

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings. Without an ``interval`` (e.g. ``30 seconds``), the query processes available data and stops."""

    interval: str | None = None
    files_per_batch: int | None = None

    def read(self, spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
        return stream_table(spark, data_dir, table_name, self.files_per_batch)

    def run(self, writer: DataStreamWriter, checkpoint_dir: str) -> None:
        """Start the query, or resume it from ``checkpoint_dir``, and block until it terminates."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query = (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()


AVAILABLE_NOW = TriggerConfig()


@dataclass(frozen=True)
class IncrementalAggregate:
    """An aggregate updated per batch: ``reduce`` computes partial aggregates and ``combine`` merges them."""

    name: str
    keys: Sequence[str]
    reduce: Transform
    combine: Transform

    def table(self, stream: DataFrame, folder: str) -> KeyedTable:
        schema = self.reduce(create_empty_batch(stream)).schema
        return KeyedTable(
            stream.sparkSession,
            f"{folder}/{self.name}",
            schema,
            self.keys,
            self.combine,
        )


@dataclass(frozen=True)
class View:
    """A view that ``finish`` derives from an aggregate, independently for each value of the ``scope`` columns."""

    summary: IncrementalAggregate
    scope: Sequence[str]
    finish: Transform

    @contextmanager
    def refresh(
        self, state: KeyedTable, batch_df: DataFrame, batch_id: BatchId
    ) -> Iterator[DataFrame]:
        """Aggregate a batch once, merge it into the state table and yield the affected view rows."""
        aggregated = self.summary.reduce(batch_df)
        with (
            temporary(aggregated) if state.exists() else nullcontext(aggregated)
        ) as updates:
            yield self.finish(
                merge_and_read(
                    state, updates, updates.select(*self.scope).distinct(), batch_id
                )
            )


def merge_and_read(
    state: KeyedTable, updates: DataFrame, affected_keys: DataFrame, batch_id: BatchId
) -> DataFrame:
    """Merge a batch and return the state for ``affected_keys``. The first batch affects all keys, so needs no filter."""
    is_first_batch = not state.exists()
    state.merge(updates, batch_id)
    return state.read(None if is_first_batch else affected_keys)


def create_empty_batch(stream: DataFrame) -> DataFrame:
    """Create an empty static DataFrame with the stream's schema, used to derive output table schemas."""
    return create_local_dataframe(stream.sparkSession, [], stream.schema)


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, BatchId], None],
    table: KeyedTable,
    pace: TriggerConfig,
) -> DataFrame:
    """Call ``process_batch`` on each micro-batch to update ``table``, and return its contents when the query stops.

    The checkpoint is stored inside the table's folder, so the two are moved or replaced together.
    """
    sc = stream.sparkSession.sparkContext

    def on_batch(batch_df: DataFrame, batch_number: int) -> None:
        process_batch(
            batch_df,
            BatchId(sc.getLocalProperty("sql.streaming.queryId"), batch_number),
        )

    pace.run(stream.writeStream.foreachBatch(on_batch), f"{table.path}/_checkpoint")
    return table.read()


def maintain_aggregate(
    stream: DataFrame,
    aggregate: IncrementalAggregate,
    folder: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a running aggregate of the stream in a persisted table."""
    table = aggregate.table(stream, folder)
    return for_each_batch(
        stream,
        lambda batch_df, batch_id: table.merge(aggregate.reduce(batch_df), batch_id),
        table,
        pace,
    )


def maintain_view(
    stream: DataFrame,
    view: View,
    table: KeyedTable,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``table`` as a materialized view of the stream, upserting only the affected rows."""
    state = view.summary.table(stream, f"{table.path}/state")

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with view.refresh(state, batch_df, batch_id) as updates:
            table.merge(updates, batch_id)

    return for_each_batch(stream, process_batch, table, pace)
