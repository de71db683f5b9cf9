"""Language-model scoring with a probabilistic suffix tree over words.

Texts are split on ASCII whitespace, A-Z is lowercased, and one end token is appended per text. At the root of the
tree a token with count ``c`` has probability ``(c + 1) / (N + V + 1)``, for ``N`` training tokens of which ``V`` are
distinct. Every word seen at least ``min_count`` times gets its own symbol. Rarer words could not form a context or
transition on their own, so they share one symbol and split its probability in proportion to their root probabilities.

The full vocabulary and tree are kept as tables, since they grow with the corpus. Their most frequent entries,
which are also the hot keys, are shipped to tasks for in-memory lookup; the rest are looked up with joins.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    desc,
    lit,
    log10,
    lpad,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    reverse,
    struct,
    unhex,
    when,
    zeroifnull,
)

from tallyloom.llm import batches
from tallyloom.llm.columns import pack_row, sanitize_text, unpack_row
from tallyloom.llm.grams import END_SYMBOL, SYMBOL_DTYPE, flatten_symbols
from tallyloom.llm.suffix_tree import SuffixTree, TreeParams, fit_suffix_tree
from tallyloom.operators.partitioning import lookup_join
from tallyloom.session import temporary_setting
from tallyloom.sources.local import create_local_dataframe
from tallyloom.sources.workspace import (
    RollingScratchTable,
    materialize,
    short_lived_shuffles,
    temporary,
)

RARE_SYMBOL = -1
# Words are never empty, so the empty string is a safe end-of-text sentinel in the vocabulary.
END_TOKEN = ""
MAX_COMMON_TOKENS = 1 << 17
MAX_COMMON_TOKEN_BYTES = 64
# Caps the number of common-token candidates at the inverse of this share, regardless of vocabulary size.
_MIN_COMMON_TOKEN_SHARE = 2.0**-21
_HASH_JOIN_THRESHOLD_KEY = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"


@dataclass(frozen=True)
class CommonTokens:
    """In-memory lookup of the most frequent words. ``counts`` and ``symbols`` end with a default for other words."""

    words: pa.Array
    counts: np.ndarray
    symbols: np.ndarray
    end_count: int

    def read(self, texts: pa.Array) -> tuple:
        """Tokenize the texts and look up their words among the common tokens.

        Return each text's token count, number of matched tokens, their sum of log10(c + 1), word indices, and
        unmatched words. The indices point into ``words`` and are packed as int32 bytes, with -1 for unmatched words.
        """
        words = batches.split_words(texts)
        indices = batches.lookup_indices(words.vocabulary, self.words).astype(np.int32)[
            words.ids
        ]
        n_unmatched = batches.segment_sums(indices < 0, words.counts)
        unmatched_words = words.vocabulary.take(words.ids[indices < 0])
        return (
            words.counts + 1,
            words.counts - n_unmatched + (self.end_count > 0),
            batches.segment_sums(np.log10(self.counts + 1)[indices], words.counts)
            + math.log10(self.end_count + 1),
            batches.array_from_bytes(
                indices.view(np.uint8),
                batches.lengths_to_offsets(words.counts) * indices.itemsize,
                pa.binary(),
            ),
            pa.ListArray.from_arrays(
                batches.lengths_to_offsets(n_unmatched).astype(np.int32),
                unmatched_words,
            ),
        )

    def encode(
        self, packed_indices: pa.Array, joined_symbols: pa.ListArray
    ) -> pa.Array:
        """Encode each text as packed symbol bytes.

        ``joined_symbols`` supplies a ``symbol`` for unmatched words, keyed by ``rank`` among a text's unmatched words.
        """
        data, offsets = batches.utf8_bytes(packed_indices)
        indices = data.view(np.int32)
        symbols = self.symbols[indices]
        n_words = np.diff(offsets) // indices.itemsize
        entries = joined_symbols.flatten()
        unmatched_offsets = batches.lengths_to_offsets(
            batches.segment_sums(indices < 0, n_words)
        )[:-1]
        ranks = (
            np.repeat(
                unmatched_offsets,
                joined_symbols.value_lengths().fill_null(0).to_numpy(),
            )
            + entries.field("rank").to_numpy()
        )
        symbols[np.flatnonzero(indices < 0)[ranks]] = flatten_symbols(
            entries.field("symbol")
        )[0]
        terminated = np.insert(symbols, np.cumsum(n_words), END_SYMBOL)
        return batches.array_from_bytes(
            terminated.view(np.uint8),
            batches.lengths_to_offsets(n_words + 1) * SYMBOL_DTYPE.itemsize,
            pa.binary(),
        )


@dataclass(frozen=True)
class Lexicon:
    """Training token statistics. ``vocabulary`` is a materialized table of ``token``, ``count`` and any ``symbol``."""

    vocabulary: DataFrame
    n_tokens: int
    n_distinct: int
    common: CommonTokens

    def root(self) -> DataFrame:
        """Return the unigram distribution: each symbol as a ``gram``, with its ``count`` and probability ``share``."""
        word_symbols = self.vocabulary.select(
            col("symbol").alias("gram"), "count", lit(1).alias("added")
        ).dropna()
        n_word_symbols, n_covered_tokens = word_symbols.agg(
            F.count("*"), zeroifnull(F.sum("count"))
        ).first()
        n_texts = self.common.end_count
        n_rare = max(self.n_distinct - n_word_symbols, 1)
        special_symbols = [
            (END_SYMBOL, n_texts, 1),
            (RARE_SYMBOL, self.n_tokens - n_texts - n_covered_tokens, n_rare),
        ]
        rows = [
            (np.array(symbol, SYMBOL_DTYPE).tobytes(), count, pseudocount)
            for symbol, count, pseudocount in special_symbols
        ]
        symbols = word_symbols.union(
            create_local_dataframe(
                word_symbols.sparkSession, rows, "gram binary, count long, added long"
            )
        )
        probability = (col("count") + col("added")) / (
            self.n_tokens + self.n_distinct + 1
        )
        return symbols.select("gram", "count", probability.alias("share"))


@dataclass(frozen=True)
class WordModel(Lexicon):
    """A lexicon with a suffix tree over its symbols."""

    tree: SuffixTree


def fit_word_model(
    docs: DataFrame, text_col: str = "text", params: TreeParams = TreeParams()
) -> WordModel:
    """Train on every row, including duplicates. A null text is treated as empty and contributes only an end token."""
    texts = docs.select(sanitize_text(text_col).alias("text"))
    with _tuned_shuffle_config(docs.sparkSession):
        lexicon = _build_lexicon(texts, params.min_count)
        with _encode_texts(texts, lexicon) as encoded:
            return _fit_tree_model(lexicon, encoded, params)


def score_texts(docs: DataFrame, model: WordModel, text_col: str = "text") -> DataFrame:
    """Replace the text column with ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity``.

    ``score`` is the log10 probability of the whole text, and ``base_score`` is its unigram equivalent. Rows are
    scored independently, so ids may be null or duplicated. A null or empty text has only the end token. A model
    trained on no data scores every text as 0, and empty input gives an empty result.
    """
    with _tuned_shuffle_config(docs.sparkSession), _encode_texts(
        pack_row(docs, text_col, text=sanitize_text(text_col)), model
    ) as encoded:
        return _score_encoded_texts(encoded, model)


def fit_and_score(
    docs: DataFrame,
    is_training: Column,
    text_col: str = "text",
    params: TreeParams = TreeParams(),
) -> tuple[WordModel, DataFrame]:
    """Train on rows matching ``is_training`` and return the model and all rows' scores. Each text is encoded once."""
    texts = pack_row(docs, text_col, text=sanitize_text(text_col), training=is_training)
    with _tuned_shuffle_config(docs.sparkSession):
        lexicon = _build_lexicon(
            texts.filter("training").select("text"), params.min_count
        )
        with _encode_texts(texts, lexicon) as encoded:
            model = _fit_tree_model(lexicon, encoded.filter("training"), params)
            return model, _score_encoded_texts(encoded, model)


@contextmanager
def _tuned_shuffle_config(spark: SparkSession) -> Iterator[None]:
    """Free shuffle files after each materialized step, and use shuffled hash joins when all partitions are small."""
    with short_lived_shuffles(spark), temporary_setting(
        spark, _HASH_JOIN_THRESHOLD_KEY, "64m"
    ):
        yield


def _build_lexicon(texts: DataFrame, min_count: int) -> Lexicon:
    partial_counts = texts.mapInArrow(
        lambda record_batches: batches.partial_counts(_token_counts(record_batches)),
        "token string, count long",
    )
    token_counts = partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    # Least significant digits first: Arrow's group-by is very slow on integers that differ only in their high bytes.
    symbol_id = unhex(
        reverse(
            lpad(
                F.hex(monotonically_increasing_id() + 1), 2 * SYMBOL_DTYPE.itemsize, "0"
            )
        )
    )
    symbol = when((col("count") >= min_count) & (col("token") != END_TOKEN), symbol_id)
    vocabulary = materialize(token_counts.withColumn("symbol", symbol))
    end_count = F.sum(when(col("token") == END_TOKEN, col("count")))
    n_tokens, n_distinct, n_texts = (
        n or 0 for n in vocabulary.agg(F.sum("count"), F.count("*"), end_count).first()
    )

    short_words = vocabulary.filter(
        octet_length("token").between(1, MAX_COMMON_TOKEN_BYTES)
    )
    frequent_words = short_words.filter(
        col("count") >= _MIN_COMMON_TOKEN_SHARE * n_tokens
    )
    top_words = (
        frequent_words.orderBy(desc("count"), "token")
        .limit(MAX_COMMON_TOKENS)
        .toArrow()
    )
    words, counts, word_symbols = (
        top_words[name].combine_chunks() for name in ("token", "count", "symbol")
    )
    symbols = np.full(len(top_words) + 1, RARE_SYMBOL, SYMBOL_DTYPE)
    symbols[np.flatnonzero(word_symbols.is_valid())] = flatten_symbols(
        word_symbols.drop_null()
    )[0]
    common = CommonTokens(words, np.append(counts.to_numpy(), 0), symbols, n_texts)
    return Lexicon(vocabulary, n_tokens, n_distinct, common)


@contextmanager
def _encode_texts(texts: DataFrame, lexicon: Lexicon) -> Iterator[DataFrame]:
    """Yield a table with ``number``, ``n_tokens``, ``n_known``, ``log_counts`` and ``symbols`` in place of ``text``."""
    common = lexicon.common
    scratch_table = RollingScratchTable()

    @arrow_udf("binary")
    def encode(
        column_batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for packed_indices, joined_symbols in column_batches:
            for chunk in batches.chunk_slices(packed_indices):
                yield common.encode(packed_indices[chunk], joined_symbols[chunk])

    schema = "n_tokens long, n_common long, log_counts double, places binary, others array<string>"
    tokenized = batches.map_text_batches(texts, "text", schema, common.read).drop(
        "text"
    )
    try:
        with temporary(
            tokenized.withColumn("number", monotonically_increasing_id())
        ) as indexed:
            uncommon_tokens = indexed.select(
                "number", posexplode("others").alias("rank", "token")
            )
            known_tokens = (
                lookup_join(uncommon_tokens, lexicon.vocabulary, "token")
                .drop("token")
                .repartition("number")
            )
            stats_per_text = known_tokens.groupBy("number").agg(
                F.count("*").alias("n_other"),
                F.sum(log10(col("count") + 1)).alias("other_log_counts"),
                collect_list(
                    when(col("symbol").isNotNull(), struct("rank", "symbol"))
                ).alias("joined"),
            )
            with temporary(stats_per_text) as lookup_results:
                merged = indexed.join(lookup_results, "number", "left").select(
                    *texts.drop("text").columns,
                    "number",
                    "n_tokens",
                    (col("n_common") + zeroifnull("n_other")).alias("n_known"),
                    (col("log_counts") + zeroifnull("other_log_counts")).alias(
                        "log_counts"
                    ),
                    encode("places", "joined").alias("symbols"),
                )
                encoded = scratch_table.replace_with(merged)
        yield encoded
    finally:
        scratch_table.release()


def _fit_tree_model(
    lexicon: Lexicon, encoded: DataFrame, params: TreeParams
) -> WordModel:
    with temporary(lexicon.root()) as root:
        return WordModel(
            **vars(lexicon),
            tree=fit_suffix_tree(encoded, root, lexicon.n_tokens, params),
        )


def _score_encoded_texts(encoded: DataFrame, model: WordModel) -> DataFrame:
    base_score = col("log_counts") - col("n_tokens") * math.log10(
        model.n_tokens + model.n_distinct + 1
    )
    output_cols = {
        "base_score": base_score,
        "score": base_score + col("gain"),
        "perplexity": F.pow(lit(10.0), -(base_score + col("gain")) / col("n_tokens")),
    }
    (n_tokens,) = encoded.agg(zeroifnull(F.sum("n_tokens"))).first()
    return unpack_row(
        model.tree.with_gains(encoded, n_tokens).withColumns(output_cols),
        "n_tokens",
        "n_known",
        *output_cols,
    )


def _token_counts(record_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    for batch in record_batches:
        for chunk in batches.chunk_slices(batch["text"]):
            words = batches.split_words(batch["text"][chunk])
            tokens = pa.concat_arrays(
                [words.vocabulary, pa.array([END_TOKEN], words.vocabulary.type)]
            )
            yield pa.table(
                {
                    "token": tokens,
                    "count": np.append(np.bincount(words.ids), len(words.counts)),
                }
            )
