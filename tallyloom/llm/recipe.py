"""Training mix configuration: the corpus sampling fraction and target weights by source, language and topic."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, size, when

from tallyloom.llm.columns import sanitize_text, split_on_whitespace
from tallyloom.llm.mixing import TemperedTarget

KEEP_SHARE = 0.6
# Sources are rebalanced most, since their size is the weakest indicator of what a model should train on.
TARGETS = {
    "source": TemperedTarget(0.5),
    "lang": TemperedTarget(0.8),
    "topic": TemperedTarget(0.95),
}

# Documents have no topic label, so each is assigned the first topic with a matching marker.
TOPIC_MARKERS = {
    "legal": ("License", "Copyright", "rights reserved"),
    "technical": ("://", " = ", "();"),
}
OTHER_TOPIC = "general"


def classify_topic(
    text: Column, markers: Mapping[str, Sequence[str]] = TOPIC_MARKERS
) -> Column:
    """Return the first topic with a marker in the text, or ``OTHER_TOPIC`` if none matches."""
    topic_matches = [
        when(reduce(or_, map(text.contains, substrings)), topic)
        for topic, substrings in markers.items()
    ]
    return coalesce(*topic_matches, lit(OTHER_TOPIC))


def with_mix_columns(docs: DataFrame) -> DataFrame:
    """Add ``topic`` and ``n_tokens``. Word count approximates token count, keeping the mix tokenizer-independent."""
    text = sanitize_text("text")
    return docs.withColumns(
        {
            "topic": classify_topic(text),
            "n_tokens": size(split_on_whitespace(text)).cast("long"),
        }
    )
