"""Language identification by word-first back-off (the HeLI method; Jauhiainen, Lindén and Jauhiainen, 2016).

A word seen in any training language is scored by its log frequency in each language. An out-of-vocabulary word is
scored by the mean over its longest known character n-grams, backing off to shorter ones until some match. The
predicted language is the one with the highest mean word score.

The model retains every word and n-gram in the training data. Frequent features, which are also the hot keys, are
shipped to tasks as an in-memory model; the rest stay in a table and are looked up with salted joins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    element_at,
    explode,
    greatest,
    lit,
    log10,
    map_from_entries,
    max_by,
    monotonically_increasing_id,
    size,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
    zip_with,
)

from tallyloom.llm import batches
from tallyloom.llm.columns import named, pack_row, sanitize_text, unpack_row
from tallyloom.llm.groups import join_groups
from tallyloom.operators.partitioning import salted_lookup_join
from tallyloom.sources.workspace import materialize, temporary

UNDETERMINED = "und"
_WHOLE_WORD = 0
_NOT_LETTERS = r"[^\p{L}\p{M}]+"


@dataclass(frozen=True)
class LanguageParams:
    """Smoothing and memory settings. A feature missing from a language gets ``absent_frequency``, capped at the
    frequency of half an occurrence in the largest language, so that seen features always outscore unseen ones.

    The in-memory model holds features that reach ``min_frequency`` in some language and fit ``max_word_chars``, up to
    ``max_entries`` (feature, language) pairs. The rest are joined, so these three settings do not affect results.
    """

    longest_gram: int = 4
    min_frequency: float = 1e-6
    absent_frequency: float = 1e-7
    max_entries: int = 1_000_000
    max_word_chars: int = 40


@dataclass(frozen=True)
class LanguageModel:
    """A HeLI model. ``features`` holds the in-memory strings by n-gram length, in back-off order, whole words first.

    Feature ids are consecutive across lengths. ``gains`` maps each language to its feature ids and their log10
    frequency ratios to an absent feature. ``table`` holds every known ``feature``, with its ``length`` and its
    ``gains`` in all languages. It is None if all features are in memory.
    """

    features: dict[int, pa.Array]
    gains: dict[str, tuple[np.ndarray, np.ndarray]]
    table: DataFrame | None = None

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each text's best language and its probability normalized over languages, without using ``table``."""
        if not self.gains:
            return pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))
        words = batches.split_words_by_pattern(texts, _NOT_LETTERS)
        word_ids, feature_ids = self._evidence(words.vocabulary)
        features_per_word = np.maximum(
            np.bincount(word_ids, minlength=len(words.vocabulary)), 1
        )
        means = self._text_sums(
            words, word_ids, feature_ids, features_per_word
        ) / np.maximum(words.counts, 1)
        has_letter = _has_letter(texts)
        best_lang_ids = np.where(has_letter, means.argmax(axis=0), len(self.gains))
        return pa.array([*self.gains, UNDETERMINED]).take(best_lang_ids), has_letter / (
            10 ** (means - means.max(axis=0))
        ).sum(0)

    def read(self, texts: pa.Array) -> tuple:
        """Return each text's has-letter flag, word count, summed gains of in-memory words, and unmatched words."""
        words = batches.split_words_by_pattern(texts, _NOT_LETTERS)
        feature_ids = batches.lookup_indices(
            words.vocabulary, self.features[_WHOLE_WORD]
        )
        sums = self._text_sums(
            words, np.flatnonzero(feature_ids >= 0), feature_ids[feature_ids >= 0], 1
        )
        is_unmatched = feature_ids[words.ids] < 0
        unmatched = _to_list_array(
            words.vocabulary.take(words.ids[is_unmatched]),
            batches.segment_sums(is_unmatched, words.counts),
        )
        return (
            _has_letter(texts),
            words.counts,
            _to_list_array(sums.T.ravel(), np.full(len(texts), len(sums))),
            unmatched,
        )

    def back_off(self, words: pa.Array) -> tuple:
        """Match each word's longest in-memory n-grams.

        Return their length, count and summed gains, plus all unmatched n-grams that are at least as long.
        """
        pending = np.arange(len(words))
        id_offset = len(self.features[_WHOLE_WORD])
        lengths = np.zeros(len(words), np.int32)
        n_grams = np.zeros(len(words), np.int64)
        sums = np.zeros((len(words), len(self.gains)))
        unmatched_grams = [pa.array([], pa.string())]
        unmatched_word_ids = [pending[:0]]
        for length, known_features in list(self.features.items())[1:]:
            grams, parent_indices = _features(words.take(pending), length)
            indices = batches.lookup_indices(grams, known_features)
            word_ids = pending[parent_indices[indices >= 0]]
            lengths[word_ids] = length
            n_grams += np.bincount(word_ids, minlength=len(words))
            sums += np.column_stack(
                list(
                    self._word_sums(
                        word_ids, indices[indices >= 0] + id_offset, len(words)
                    )
                )
            )
            unmatched_grams.append(grams.filter(indices < 0))
            unmatched_word_ids.append(pending[parent_indices[indices < 0]])
            pending = np.delete(pending, parent_indices[indices >= 0])
            id_offset = id_offset + len(known_features)
        parent_indices = np.concatenate(unmatched_word_ids)
        unmatched_by_word = pa.concat_arrays(unmatched_grams).take(
            np.argsort(parent_indices, kind="stable")
        )
        gains = _to_list_array(sums.ravel(), np.full(len(words), len(self.gains)))
        return (
            lengths,
            n_grams,
            gains,
            _to_list_array(
                unmatched_by_word, np.bincount(parent_indices, minlength=len(words))
            ),
        )

    def _word_sums(
        self, word_ids: np.ndarray, feature_ids: np.ndarray, n_words: int
    ) -> Iterator[np.ndarray]:
        """Yield the summed feature gains of each word, one language at a time."""
        n_features = sum(map(len, self.features.values()))
        for lang_feature_ids, gains in self.gains.values():
            yield np.bincount(
                word_ids,
                np.bincount(lang_feature_ids, gains, n_features)[feature_ids],
                n_words,
            )

    def _text_sums(
        self,
        words: batches.TokenizedTexts,
        word_ids: np.ndarray,
        feature_ids: np.ndarray,
        features_per_word: np.ndarray | int,
    ) -> np.ndarray:
        """Sum the word scores by language and text."""
        sums_by_language = self._word_sums(word_ids, feature_ids, len(words.vocabulary))
        return np.array(
            [
                batches.segment_sums(
                    (sums / features_per_word)[words.ids], words.counts
                )
                for sums in sums_by_language
            ]
        )

    def _evidence(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of word ids and feature ids from each word's first back-off level with a match."""
        pending = np.arange(len(vocabulary))
        id_offset = 0
        word_ids = []
        feature_ids = []
        for length, known_features in self.features.items():
            candidates, parent_indices = _features(vocabulary.take(pending), length)
            indices = batches.lookup_indices(candidates, known_features)
            word_ids.append(pending[parent_indices[indices >= 0]])
            feature_ids.append(indices[indices >= 0] + id_offset)
            pending = np.delete(pending, parent_indices[indices >= 0])
            id_offset = id_offset + len(known_features)
        return np.concatenate(word_ids), np.concatenate(feature_ids)


def fit_languages(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    params: LanguageParams = LanguageParams(),
) -> LanguageModel:
    """Train on all documents where ``lang_col`` is not null. Duplicate rows are counted each time."""
    labelled = docs.select(
        named(lang_col).cast("string").alias("lang"),
        sanitize_text(text_col).alias("text"),
    ).dropna()
    schema = "lang string, length int, feature string, count long"

    def merge_counts(partial_counts: DataFrame) -> DataFrame:
        return partial_counts.groupBy("lang", "length", "feature").agg(
            F.sum("count").alias("count")
        )

    def count_words(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return batches.partial_counts(_word_counts(record_batches))

    def count_ngrams(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return batches.partial_counts(
            _ngram_counts(record_batches, params.longest_gram)
        )

    # Count n-grams from the distinct words, which are far fewer than the tokens in the corpus.
    with (
        temporary(
            merge_counts(labelled.mapInArrow(count_words, schema))
        ) as word_counts,
        temporary(
            merge_counts(word_counts.mapInArrow(count_ngrams, schema))
        ) as ngram_counts,
    ):
        return _model(
            *_compute_feature_gains(word_counts.union(ngram_counts), params), params
        )


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    keep_text: bool = True,
) -> DataFrame:
    """Add ``lang_pred`` and its confidence ``score``, from 0 to 1, classifying each whole text independently.

    Null texts and texts without letters get ``und`` with score 0, as does every text if the model is empty.
    Ties are broken alphabetically. Empty input gives an empty result. Setting ``keep_text`` to False drops the
    text column, which avoids shuffling it when the model requires a join.
    """
    if model.table is None:
        predictions = batches.map_text_batches(
            docs, text_col, "lang_pred string, score double", model.predict
        )
        return predictions if keep_text else predictions.drop(text_col)
    in_memory_model = replace(model, table=None)
    n_languages = len(model.gains)
    packed = pack_row(
        docs, None if keep_text else text_col, text=sanitize_text(text_col)
    )
    schema = "lettered boolean, n_words long, gains array<double>, others array<string>"
    partial_scores = batches.map_text_batches(
        packed, "text", schema, in_memory_model.read
    ).drop("text")
    indexed = materialize(
        partial_scores.withColumn("number", monotonically_increasing_id())
    )

    rare_words = indexed.select("number", explode("others").alias("feature"))
    rare_gains = salted_lookup_join(
        rare_words,
        _score_rare_words(rare_words.select("feature"), in_memory_model, model.table),
        "feature",
    )
    rare_gains_per_text = rare_gains.groupBy("number").agg(
        _sum_gains(n_languages).alias("joined")
    )
    sums = coalesce(
        zip_with(
            "gains", "joined", lambda common_gain, rare_gain: common_gain + rare_gain
        ),
        "gains",
    )
    means = (
        indexed.drop("others")
        .join(rare_gains_per_text, "number", "left")
        .withColumn("means", _average_gains(sums, "n_words"))
    )
    best_lang = element_at(
        lit(list(model.gains)), array_position("means", col("top")).cast("int")
    )
    normalizer = aggregate(
        "means",
        lit(0.0),
        lambda total, mean: total + F.pow(lit(10.0), mean - col("top")),
    )
    output_cols = {
        "lang_pred": when(col("lettered"), best_lang).otherwise(UNDETERMINED),
        "score": when(col("lettered"), 1 / normalizer).otherwise(0.0),
    }
    return unpack_row(
        means.withColumn("top", array_max("means")).withColumns(output_cols),
        *output_cols,
    )


def _score_rare_words(
    words: DataFrame, in_memory_model: LanguageModel, feature_table: DataFrame
) -> DataFrame:
    """Look up ``gains`` for each distinct word missing from the in-memory model, backing off to n-grams if needed."""
    is_word = col("length") == _WHOLE_WORD
    schema = "length int, n_grams long, gains array<double>, others array<string>"
    with temporary(
        words.distinct().join(
            feature_table.filter(is_word).drop("length"), "feature", "left"
        )
    ) as word_gains:
        oov_words = word_gains.filter(col("gains").isNull()).select(
            col("feature").alias("word")
        )
        with temporary(
            batches.map_text_batches(
                oov_words, "word", schema, in_memory_model.back_off
            )
        ) as backoff_scores:
            grams = backoff_scores.select("word", explode("others").alias("feature"))
            gram_gains = salted_lookup_join(
                grams, feature_table.filter(~is_word), "feature"
            ).withColumn("n_grams", lit(1))
            levels = (
                backoff_scores.drop("others")
                .unionByName(gram_gains.drop("feature"))
                .groupBy("word", "length")
            )
            sums = levels.agg(
                _sum_gains(len(in_memory_model.gains)).alias("gains"),
                F.sum("n_grams").alias("n_grams"),
            )
            oov_gains = sums.groupBy("word").agg(
                max_by(_average_gains(col("gains"), "n_grams"), "length")
            )
            return materialize(
                word_gains.filter(col("gains").isNotNull()).union(oov_gains)
            )


def _sum_gains(n_languages: int) -> Column:
    return array(*[F.sum(col("gains")[lang_id]) for lang_id in range(n_languages)])


def _average_gains(sums: Column, count_col: str) -> Column:
    return transform(sums, lambda total: total / greatest(count_col, lit(1)))


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)


def _to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        batches.lengths_to_offsets(lengths).astype(np.int32), values
    )


def _features(words: pa.Array, length: int) -> tuple[pa.Array, np.ndarray]:
    """Return the n-grams of the given length and the index of each one's word. Spaces mark word boundaries."""
    if length == _WHOLE_WORD:
        return words, np.arange(len(words))
    padded_words = batches.padded(words, " ", " ") if length > 1 else words
    data, _ = batches.utf8_bytes(padded_words)
    char_starts = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    n_chars = pc.utf8_length(padded_words).to_numpy()
    n_grams = np.maximum(n_chars - length + 1, 0)
    gram_starts = batches.expand_ranges(
        batches.lengths_to_offsets(n_chars)[:-1], n_grams
    )
    # Slicing every `length` characters gives all n-grams of one phase (start modulo length) without copying.
    phases = [
        batches.array_from_bytes(data, char_starts[phase::length])
        for phase in range(min(length, len(char_starts)))
    ]
    indices = (
        batches.lengths_to_offsets(np.array([len(phase) for phase in phases]))[
            gram_starts % length
        ]
        + gram_starts // length
    )
    return pa.concat_arrays(phases).take(indices), np.repeat(
        np.arange(len(words)), n_grams
    )


def _word_counts(record_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    for batch in record_batches:
        for chunk in batches.chunk_slices(batch["text"]):
            words = batches.split_words_by_pattern(batch["text"][chunk], _NOT_LETTERS)
            langs = pc.dictionary_encode(batch["lang"][chunk])
            pair_keys = words.ids.astype(np.int64) * len(langs.dictionary) + np.repeat(
                langs.indices, words.counts
            )
            unique_keys, counts = np.unique(pair_keys, return_counts=True)
            word_ids, lang_ids = np.divmod(unique_keys, len(langs.dictionary))
            yield _count_table(
                langs.dictionary.take(lang_ids),
                _WHOLE_WORD,
                words.vocabulary.take(word_ids),
                counts,
            )


def _ngram_counts(
    record_batches: Iterator[pa.RecordBatch], max_length: int
) -> Iterator[pa.Table]:
    for batch in record_batches:
        for chunk in batches.chunk_slices(batch["feature"], batches.CHUNK_BYTES // 8):
            words = batch[chunk]
            for length in range(1, max_length + 1):
                grams, parent_indices = _features(words["feature"], length)
                yield _count_table(
                    words["lang"].take(parent_indices),
                    length,
                    grams,
                    words["count"].take(parent_indices),
                )


def _count_table(
    langs: pa.Array, length: int, features: pa.Array, counts: pa.Array | np.ndarray
) -> pa.Table:
    lengths = np.full(len(features), length, np.int32)
    return pa.table(
        {"lang": langs, "length": lengths, "feature": features, "count": counts}
    )


def _compute_feature_gains(
    counts: DataFrame, params: LanguageParams
) -> tuple[DataFrame, list[str]]:
    """Return a materialized table of each feature's max ``frequency`` and per-language ``gains``, and the languages."""
    counts = counts.withColumn("level", struct("lang", "length"))
    with temporary(
        counts.groupBy("level").agg(
            F.sum("count").alias("total"), count("*").alias("size")
        )
    ) as totals:
        languages, max_total = totals.agg(
            collect_set("level.lang"), F.max("total")
        ).first()
        absent_frequency = min(params.absent_frequency, 0.5 / (max_total or 1))
        frequency = col("count") / col("total")
        gains = map_from_entries(
            collect_list(struct("lang", log10(frequency / absent_frequency)))
        )
        features = join_groups(counts, totals, "level", col("feature")).groupBy(
            "length", "feature"
        )
        return materialize(
            features.agg(F.max(frequency).alias("frequency"), gains.alias("gains"))
        ), sorted(languages)


def _collect_frequent_features(
    feature_table: DataFrame, params: LanguageParams
) -> pa.Table:
    """Collect the most frequent features that fit in the in-memory model, with their gains in all languages."""
    is_eligible = (col("frequency") >= params.min_frequency) & (
        F.length("feature") <= params.max_word_chars
    )
    ranked = feature_table.filter(is_eligible).orderBy(
        desc("frequency"), "length", "feature"
    )
    selected_ranks = []
    entry_budget = params.max_entries
    for rank, n_entries in enumerate(
        ranked.select(size("gains")).limit(entry_budget).toArrow()[0].to_pylist()
    ):
        if n_entries <= entry_budget:
            selected_ranks.append(rank)
            entry_budget -= n_entries
    return (
        ranked.limit(max(selected_ranks, default=0) + 1)
        .toArrow()
        .take(np.array(selected_ranks, np.int64))
    )


def _model(
    feature_table: DataFrame, languages: list[str], params: LanguageParams
) -> LanguageModel:
    frequent_features = _collect_frequent_features(feature_table, params)
    feature_ids, features = np.empty(len(frequent_features), np.int64), {}
    for length in (_WHOLE_WORD, *range(params.longest_gram, 0, -1)):
        length_mask = frequent_features["length"].to_numpy() == length
        feature_ids[length_mask] = np.arange(length_mask.sum()) + sum(
            map(len, features.values())
        )
        features[length] = (
            frequent_features["feature"].filter(length_mask).combine_chunks()
        )
    entries = frequent_features["gains"].combine_chunks()
    feature_ids, values = (
        np.repeat(feature_ids, np.diff(entries.offsets) if len(entries) else 0),
        entries.items.to_numpy(),
    )
    lang_masks = {
        lang: pc.equal(entries.keys, lang).to_numpy(zero_copy_only=False)
        for lang in languages
    }
    gains = {
        lang: (feature_ids[mask], values[mask]) for lang, mask in lang_masks.items()
    }
    if len(frequent_features) == feature_table.count():
        return LanguageModel(features, gains)
    dense_gains = array(
        *[zeroifnull(try_element_at("gains", lit(lang))) for lang in languages]
    )
    return LanguageModel(
        features,
        gains,
        feature_table.select("length", "feature", dense_gains.alias("gains")),
    )
