"""Pipeline from raw documents to training token ids: filter, deduplicate, mix and encode.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages except the last
return a subset of their input rows with the schema unchanged. Each output is written to storage before the next stage
reads it, so losing an executor only reruns its active tasks. Every stage supports empty input.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyloom.llm import recipe
from tallyloom.llm.columns import pack_row, unpack_row
from tallyloom.llm.exact_dedup import drop_exact_duplicates
from tallyloom.llm.mixing import mix_to_targets
from tallyloom.llm.piece_encoding import encode_pieces
from tallyloom.llm.piece_model import load_piece_model
from tallyloom.llm.quality import filter_quality
from tallyloom.llm.reading import read_balanced_parquet
from tallyloom.llm.simhash import SimHashParams, drop_near_duplicates
from tallyloom.plans.stages import run_stages
from tallyloom.sources.files import read_parquet, write_parquet
from tallyloom.sources.tables import table_path
from tallyloom.sources.workspace import resolve_output_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Apply the quality filters, which also drop null and empty texts. Null languages and sources form groups."""
    return filter_quality(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the smallest id. Null text counts as empty; repeated rows are duplicates."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts without words form one cluster."""
    return drop_near_duplicates(
        docs, params=SimHashParams(shingle_words=3, max_distance=2)
    )


def sample_training_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents by recipe weight. Null is a valid source or language; equal ids get the same random draw."""
    packed_df = pack_row(
        docs, **{name: col(name) for name in ("doc_id", "text", "lang", "source")}
    )
    return unpack_row(
        mix_to_targets(
            recipe.with_mix_columns(packed_df), recipe.TARGETS, recipe.KEEP_SHARE
        ).filter("sampled")
    )


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with token ids, verified by round-trip decoding. Null and empty texts have no tokens."""
    return encode_pieces(docs, load_piece_model()).drop("text")


STAGES = [
    ("quality_rules", keep_good_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("mix_sources", sample_training_mix),
    ("sentencepiece", encode_texts),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the encoded training mix.

    Each stage writes to its own subdirectory of ``out_dir``. An interrupted run resumes after the last completed stage.
    """
    output_root = resolve_output_folder(spark, out_dir)
    paths = [
        table_path(sf_dir, "documents"),
        *[f"{output_root}/{name}" for name, _ in STAGES],
    ]

    def run_stage(index: int) -> None:
        _, stage = STAGES[index]
        write_parquet(
            stage(spark, read_balanced_parquet(spark, paths[index]), sf_dir),
            paths[index + 1],
        )

    steps = {name: partial(run_stage, index) for index, (name, _) in enumerate(STAGES)}
    run_stages(
        spark, output_root, steps, paths[:1], (recipe.TARGETS, recipe.KEEP_SHARE)
    )
    return read_parquet(spark, paths[-1])
