"""Parquet, CSV and JSON I/O. Table writes overwrite previous Spark output but never unrelated files."""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit, regexp_count
from pyspark.sql.types import StructType

from tallyloom.sources.filesystem import Location

# RFC 4180 quoting, with whitespace preserved.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_SPARK_FILE_PREFIXES = ("part-", ".part-", "_temporary")


def read_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read a Parquet file or directory, with an optional explicit schema and column projection."""
    df = (spark.read.schema(schema) if schema else spark.read).parquet(path)
    return df.select(*columns) if columns else df


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to Parquet and read it back. The schema is preserved even if ``df`` is empty."""
    _get_safe_overwrite_writer(df, path).parquet(path)
    return read_parquet(df.sparkSession, path, df.schema)


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType | str,
    columns: Sequence[str] | None = None,
    predicate: Column | None = None,
    multiline: bool | None = None,
) -> DataFrame:
    """Read CSV files with headers into one DataFrame, pushing down the filter and column projection.

    A file with line breaks inside quoted values is not splittable and must be read by a single task. If
    ``multiline`` is None, a parallel scan detects such files by looking for lines with an unclosed quote; all other
    files remain splittable.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)

    def parse_csv(is_multiline: bool) -> DataFrame:
        return (
            spark.read.schema(schema)
            .options(**_CSV_DIALECT, multiLine=is_multiline)
            .csv(paths)
        )

    df = parse_csv(bool(multiline))
    if multiline is None:
        file_path = col("_metadata.file_path")
        quote_count = regexp_count("value", lit('"'))
        unclosed_quote_lines = spark.read.text(paths).filter(
            col("value").contains('"') & (quote_count % 2 == 1)
        )
        if multiline_paths := [
            path
            for (path,) in unclosed_quote_lines.select(file_path).distinct().collect()
        ]:
            df = df.filter(~file_path.isin(multiline_paths)).union(
                parse_csv(True).filter(file_path.isin(multiline_paths))
            )
    if predicate is not None:
        df = df.filter(predicate)
    return df.select(*columns) if columns else df


def export_table(df: DataFrame, path: str, file_format: str = "csv") -> None:
    """Export ``df`` for external tools, as CSV with headers or as JSON Lines."""
    writer = _get_safe_overwrite_writer(df, path)
    if file_format == "csv":
        writer.options(**_CSV_DIALECT).csv(path)
    elif file_format == "json":
        writer.json(path, ignoreNullFields=False)
    else:
        raise ValueError(f"unknown export format {file_format!r}; use 'csv' or 'json'")


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write one small JSON document, such as settings or metrics."""
    Location(spark, path).write_text(json.dumps(document, indent=2, default=str))


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(Location(spark, path).read_text())


def _get_safe_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, refusing to replace non-Spark output in case ``path`` is mistyped."""
    target = Location(df.sparkSession, path)
    if not (target / "_SUCCESS").exists() and not all(
        name.startswith(_SPARK_FILE_PREFIXES) for name in target.names()
    ):
        raise FileExistsError(
            f"{path} holds files that are not a table written by Spark"
        )
    return df.write.mode("overwrite")
