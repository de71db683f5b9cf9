"""Corpus jobs that run each operator with its production settings over all documents in a data directory.

The directory contains ``documents.parquet`` and, for toxicity, ``labels.parquet``. Jobs that train a model hold out
a fixed fold of the documents, so that the model can be evaluated on unseen rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from tallyloom.llm import recipe
from tallyloom.llm.columns import sanitize_text
from tallyloom.llm.credentials import STRONG_KINDS, scan_secrets
from tallyloom.llm.exact_dedup import find_exact_duplicates, normalize_text
from tallyloom.llm.language_id import fit_languages, identify_language
from tallyloom.llm.lm_scoring import fit_and_score
from tallyloom.llm.mixing import mix_to_targets
from tallyloom.llm.piece_encoding import encode_pieces
from tallyloom.llm.piece_model import load_piece_model
from tallyloom.llm.quality import evaluate_quality
from tallyloom.llm.reading import read_balanced_parquet
from tallyloom.llm.sharding import assign_shards, assign_slots
from tallyloom.llm.simhash import find_near_duplicates
from tallyloom.llm.toxicity import fit_toxicity, score_toxicity
from tallyloom.sources.files import read_parquet
from tallyloom.sources.tables import table_path
from tallyloom.sources.workspace import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, "documents"), DOCUMENTS_SCHEMA)


def read_repartitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents into balanced partitions, for jobs where processing costs far more than a shuffle."""
    return read_balanced_parquet(
        spark, table_path(data_dir, "documents"), DOCUMENTS_SCHEMA
    )


def held_out(folds: int, fold: int = 2) -> Column:
    """Flag rows that the CRC-32 of ``doc_id`` assigns to the held-out fold. Rows with a null id are in no fold."""
    return (
        (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold).alias("held_out")
    )


def corpus_mix(
    spark: SparkSession, data_dir: str, keep_share: float = recipe.KEEP_SHARE
) -> DataFrame:
    """Return each document's calibrated sampling probability for the training mix, and whether it was sampled."""
    docs = recipe.with_mix_columns(read_documents(spark, data_dir))
    doc_metadata = materialize(docs.select("doc_id", *recipe.TARGETS, "n_tokens"))
    return mix_to_targets(doc_metadata, recipe.TARGETS, keep_share)


def corpus_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Build a manifest of each document's size, checksum, shard and slot, and its shard after adding one more.

    Sizes include a one-byte record terminator, and ``law`` records that shards are assigned by key alone.
    """
    records = read_documents(spark, data_dir).select(
        "doc_id",
        (octet_length(sanitize_text("text")).cast("long") + 1).alias("size"),
        crc32(sanitize_text("text")).alias("text_crc32"),
        lit("key").alias("law"),
    )
    manifest = assign_slots(
        assign_shards(records, shards), ["doc_id", "size", "text_crc32"]
    )
    return assign_shards(manifest, shards + 1, shard="grown_shard")


def corpus_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest of the standalone ``STRONG_KINDS``."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in STRONG_KINDS
        ],
        sha2(format_spans(filter_spans(*STRONG_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def corpus_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept among its exact duplicates, with a text digest for auditing."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    dedup_results = find_exact_duplicates(
        docs.withColumn("text_sha256", sha2(normalize_text("text"), 256))
    )
    return dedup_results.select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def corpus_token_ids(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece token ids, with a round-trip decoding check."""
    encoded = encode_pieces(
        read_repartitioned_documents(spark, data_dir), load_piece_model(model_path)
    )
    return encoded.select("doc_id", "token_ids", "n_tokens", "round_trip")


def corpus_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    dedup_results = find_near_duplicates(
        read_repartitioned_documents(spark, data_dir).select("doc_id", "text")
    )
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0")
    return dedup_results.select(
        "doc_id",
        fingerprint_hex.alias("fingerprint"),
        "component_id",
        "group_size",
        "kept",
    )


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the language labels of three quarters of the documents."""
    docs = read_repartitioned_documents(spark, data_dir).select(
        "doc_id", "text", "lang", held_out(folds=4)
    )
    model = fit_languages(docs.filter(~col("held_out")))
    return identify_language(docs, model, keep_text=False).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def corpus_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and check them against the thresholds for its language and source."""
    evaluated = evaluate_quality(read_repartitioned_documents(spark, data_dir))
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        array_join("outliers", ",").alias("outliers"),
    )


def corpus_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a suffix-tree model trained on six sevenths of the corpus."""
    docs = read_repartitioned_documents(spark, data_dir).select(
        "doc_id", "text", held_out(folds=7)
    )
    model, scored = fit_and_score(docs, ~col("held_out"))
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def corpus_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted label, training on three quarters of the labels."""
    docs = read_repartitioned_documents(spark, data_dir)
    labels = read_parquet(spark, table_path(data_dir, "labels"), LABELS_SCHEMA)
    model = fit_toxicity(docs, labels.filter(~held_out(folds=4)))
    return score_toxicity(docs, model).select(
        "doc_id", held_out(folds=4), "score", "predicted"
    )
