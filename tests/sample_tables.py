"""Build variants of the sample tables. The data quality issues injected here are synthetic."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from tallyloom.sources.tables import SCHEMAS
from tests.support import read_arrow

FILES_PER_TABLE = 3
NON_NULL_COLUMNS = {
    "buildings": ["id"],
    "flats": ["id"],
    "flat_updates": ["update_id", "extracted_at", "id"],
    "price_requests": ["request_id", "received_at"],
    "metric_samples": ["ts", "instance", "metric"],
    "tracks": ["track_id"],
    "interactions": ["user_id", "track_id"],
    "campaign": ["user_id"],
    "embeddings": ["vec_id"],
}
TABLES_WITHOUT_DUPLICATES = {"buildings", "flats", "tracks", "campaign", "embeddings"}
# Rows sharing these keys must be exact duplicates, so duplicates are added only after values are corrupted.
DEDUP_KEYS = {
    "flat_updates": ["update_id"],
    "price_requests": ["request_id"],
    "metric_samples": ["ts", "instance", "metric"],
}
SKEW_COLUMNS = {
    "flats": "building_id",
    "interactions": "track_id",
    "shop_events": "visitorid",
    "campaign": "history",
}


def messed_up(name: str, table: pa.Table) -> pa.Table:
    """Return a shuffled copy with key skew, nulls, NaNs and duplicates injected where the table's constraints allow."""
    rng = np.random.default_rng(7)

    def replace_randomly(
        column: pa.ChunkedArray, fraction: float, value: object
    ) -> pa.ChunkedArray:
        return pc.if_else(
            pa.array(rng.random(len(column)) < fraction),
            pa.scalar(value, column.type),
            column,
        )

    if name in DEDUP_KEYS:
        table = table.filter(
            ~table.select(DEDUP_KEYS[name]).to_pandas().duplicated().to_numpy()
        )
    columns = dict(zip(table.column_names, table.columns, strict=True))
    if skew_column := SKEW_COLUMNS.get(name):
        columns[skew_column] = replace_randomly(
            columns[skew_column], 0.2, pc.mode(columns[skew_column])[0]["mode"].as_py()
        )
    for column in [
        column for column in columns if column not in NON_NULL_COLUMNS.get(name, [])
    ]:
        columns[column] = replace_randomly(columns[column], 0.01, None)
        if pa.types.is_floating(columns[column].type):
            columns[column] = replace_randomly(columns[column], 0.01, float("nan"))
    row_indices = np.arange(len(table))
    if name not in TABLES_WITHOUT_DUPLICATES:
        row_indices = np.concatenate(
            [row_indices, rng.choice(row_indices, len(table) // 20)]
        )
    return pa.table(columns).take(rng.permutation(row_indices))


def write_table(output_dir: Path, name: str, table: pa.Table) -> None:
    table_dir = output_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True)
    for part, row_indices in enumerate(
        np.array_split(np.arange(len(table)), FILES_PER_TABLE)
    ):
        pq.write_table(table.take(row_indices), table_dir / f"part-{part}.parquet")


def write_all_tables(
    source_dir: str, output_dir: Path, transform: Callable[[str, pa.Table], pa.Table]
) -> str:
    for name in SCHEMAS:
        write_table(output_dir, name, transform(name, read_arrow(source_dir, name)))
    return str(output_dir)
