"""Toxicity scoring over sliding windows of text, using a bidirectional gated recurrent network with attention.

Spark takes a bounded sample of the labelled documents, and the network is trained on it in NumPy. The fitted model
is a few megabytes regardless of corpus size and scores every document without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    octet_length,
    xxhash64,
)

from tallyloom.llm.batches import map_text_batches
from tallyloom.llm.columns import named, sanitize_text
from tallyloom.llm.toxicity_model import NetworkParams, ToxicityModel, train_network
from tallyloom.operators.partitioning import lookup_join
from tallyloom.sources.workspace import temporary

THRESHOLD = 0.3
# Prior for the fraction of toxic texts, weighted as one labelled example.
_TOXIC_SHARE_PRIOR = 0.1


@dataclass(frozen=True)
class SampleLimits:
    """Per-label limits on the number of distinct texts and total bytes in the training sample."""

    max_docs: int = 4_000
    max_bytes: int = 8 << 20


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    limits: SampleLimits = SampleLimits(),
    params: NetworkParams = NetworkParams(),
) -> ToxicityModel:
    """Train on whole documents whose id has a ``label`` of 0 or 1 in ``labels``, sampled by text hash.

    Null ids and labels are ignored. Texts are deduplicated and treated as toxic if any duplicate is labelled toxic.
    If either class has no examples, the model returns a constant score for every text with words.
    """
    doc_labels = labels.select(
        named(doc_id).alias("id"), named(label).try_cast("int").alias("label")
    )
    doc_labels = (
        doc_labels.filter(col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    texts = docs.select(
        named(doc_id).alias("id"), sanitize_text(text).alias("text")
    ).withColumn("draw", xxhash64("text"))
    metadata = lookup_join(
        texts.select("id", "draw", octet_length("text").alias("bytes")).distinct(),
        doc_labels,
        "id",
    )

    with temporary(
        metadata.groupBy("draw", "bytes").agg(F.max("label").alias("label"))
    ) as labelled:
        n_texts, n_toxic = labelled.agg(count("*"), count_if(col("label") == 1)).first()
        clean, toxic = (
            _sample_texts(texts, labelled.filter(col("label") == value), limits)
            for value in (0, 1)
        )
    return train_network(
        clean, toxic, (n_toxic + _TOXIC_SHARE_PRIOR) / (n_texts + 1), params
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add ``score`` in [0, 1] and ``predicted``, which is 1 if ``score >= threshold`` and 0 otherwise.

    The score is the maximum over all windows, for a text of any length. Rows are scored independently, using only
    their text. Null texts and texts without words score 0, and empty input returns an empty result.
    """
    scored = map_text_batches(
        docs, text, "score double", lambda texts: [model.score(texts)]
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _sample_texts(
    texts: DataFrame, labelled: DataFrame, limits: SampleLimits
) -> pa.Array:
    """Collect the lowest-hash texts that fit within ``limits``, selecting on size metadata before fetching any text."""
    candidates = (
        labelled.filter(col("bytes") <= limits.max_bytes)
        .orderBy("draw")
        .limit(limits.max_docs)
    )
    running_bytes = F.sum("bytes").over(Window.partitionBy("label").orderBy("draw"))
    sample_hashes = (
        candidates.withColumn("total", running_bytes)
        .filter(col("total") <= limits.max_bytes)
        .select("draw")
    )
    sample = (
        texts.join(broadcast(sample_hashes), "draw", "left_semi")
        .select("draw", "text")
        .distinct()
    )
    return sample.toArrow().sort_by("draw")["text"].combine_chunks()
