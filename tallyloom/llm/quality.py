"""Quality filtering with adaptive thresholds per language and source, using only built-in Spark functions.

Each signal is summarised in a quantile sketch per group, and a document is rejected if a signal falls far outside
its group's quartiles (Tukey fences). This avoids penalising symbols in source code or long words in German. Unlike
a percentile cutoff, the fences reject nothing when a group has no outliers.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    create_map,
    explode,
    flatten,
    get,
    greatest,
    lit,
    map_from_entries,
    max_by,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from tallyloom.llm.columns import (
    group_key,
    pack_row,
    sanitize_text,
    unpack_row,
    split_on_whitespace,
)
from tallyloom.llm.groups import join_groups
from tallyloom.llm.quantile_sketch import (
    build_sketches,
    merge_sketches,
    sketch_quantiles,
)
from tallyloom.operators.partitioning import lookup_join
from tallyloom.sources.workspace import materialize

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_WINDOW_WORDS = 3
_START_BITS = 31


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two ``COUNT_COLUMNS``.

    ``least_spread`` is a lower bound on the interquartile range. Without it, a group whose documents mostly have
    no symbols would reject any document that contains one.
    """

    name: str
    numerator: str
    denominator: str
    least_spread: float
    two_sided: bool = False

    def value(self) -> Column:
        return col(self.numerator) / greatest(self.denominator, lit(1))


@dataclass(frozen=True)
class QualityParams:
    """Parameters for the two global base rules and the per-group outlier fences.

    Fences lie ``fence_spreads`` interquartile ranges outside the quartiles. A group with fewer than
    ``min_group_docs`` documents falls back to its parent group's merged sketch, and ultimately to the corpus sketch.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    fence_spreads: float = 3.0
    min_group_docs: int = 100
    signals: tuple[QualitySignal, ...] = (
        QualitySignal(
            "word_length", "word_chars", "n_words", least_spread=0.6, two_sided=True
        ),
        QualitySignal("symbols", "n_symbols", "n_words", least_spread=0.04),
        QualitySignal("duplicate_lines", "n_dup_lines", "n_lines", least_spread=0.12),
        QualitySignal("repeated_words", "n_repeat_words", "n_words", least_spread=0.12),
        QualitySignal("capitals", "n_capitals", "word_chars", least_spread=0.08),
    )


def evaluate_quality(
    docs: DataFrame,
    text: str = "text",
    by: Sequence[str] = ("lang", "source"),
    params: QualityParams = QualityParams(),
) -> DataFrame:
    """Drop the text column and add ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and ``outliers`` to every row.

    ``by`` lists the grouping columns from coarsest to finest, and null is treated as a regular value. The sketches
    cover every document that passes the base rules, including duplicates. Fences are inclusive. Null and empty
    texts have zero counts and fail the base rules, and long texts are not truncated. Empty input returns an empty
    result.
    """
    return unpack_row(
        _apply_quality_rules(docs, text, by, params, without=text),
        *COUNT_COLUMNS,
        "base_failed",
        "kept",
        "outliers",
    )


def filter_quality(
    docs: DataFrame,
    text: str = "text",
    by: Sequence[str] = ("lang", "source"),
    params: QualityParams = QualityParams(),
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, unchanged."""
    return unpack_row(
        _apply_quality_rules(docs, text, by, params, without=None).filter("kept")
    )


def _apply_quality_rules(
    docs: DataFrame,
    text: str,
    by: Sequence[str],
    params: QualityParams,
    without: str | None,
) -> DataFrame:
    counts_df = pack_row(
        docs, without, group=group_key(by), counts=_text_counts(sanitize_text(text))
    ).select("row", "group", "counts.*")
    is_repetitive = 100 * col("n_repeat_words") > params.max_repeat_percent * col(
        "n_words"
    )
    metrics_df = materialize(
        counts_df.withColumn(
            "base_failed", (col("n_words") < params.min_words) | is_repetitive
        )
    )

    def flag_outlier(signal: QualitySignal) -> Column:
        fence = col("fences")[signal.name]
        return when(~signal.value().between(fence["low"], fence["high"]), signal.name)

    joined_df = join_groups(
        metrics_df,
        materialize(_compute_fences(metrics_df, len(by), params)),
        "group",
        to_json("row"),
    )
    flagged_df = joined_df.withColumn(
        "outliers", array_compact(array(*map(flag_outlier, params.signals)))
    )
    return flagged_df.withColumn("kept", ~col("base_failed") & (size("outliers") == 0))


def _compute_fences(
    metrics_df: DataFrame, depth: int, params: QualityParams
) -> DataFrame:
    """Return each group's ``size`` and a map from each signal to its ``low`` and ``high`` fence."""
    signal_map = create_map(
        *[
            expr
            for signal in params.signals
            for expr in (lit(signal.name), signal.value())
        ]
    )
    values_df = metrics_df.filter(~col("base_failed")).select(
        "group", explode(signal_map).alias("signal", "value")
    )
    sketches_df = build_sketches(values_df, ["group", "signal"], "value")

    # Roll each group up to one scope per prefix of its key; the empty prefix is the whole corpus.
    scopes = explode(
        array(*[F.slice("group", 1, length) for length in range(depth + 1)])
    )
    merged_df = merge_sketches(
        sketches_df.withColumn("scope", scopes), ["scope", "signal"]
    )
    quartiles_df = sketch_quantiles(
        merged_df, ["scope", "signal"], {"q1": 0.25, "q3": 0.75}
    )

    def build_fence(signal: QualitySignal) -> Column:
        margin = params.fence_spreads * greatest(
            col("q3") - col("q1"), lit(signal.least_spread)
        )
        low = col("q1") - margin if signal.two_sided else lit(0.0)
        return when(
            col("signal") == signal.name,
            struct(low.alias("low"), (col("q3") + margin).alias("high")),
        )

    eligible_df = quartiles_df.filter(
        (col("count") >= params.min_group_docs) | (size("scope") == 0)
    )
    fence_entry = struct("signal", coalesce(*map(build_fence, params.signals)))
    scope_fences_df = eligible_df.groupBy("scope").agg(
        map_from_entries(collect_list(fence_entry)).alias("fences")
    )
    groups_df = (
        metrics_df.groupBy("group")
        .agg(F.count("*").alias("size"))
        .withColumn("scope", scopes)
    )
    most_specific_fences = max_by(
        "fences", when(col("fences").isNotNull(), size("scope"))
    )
    return (
        lookup_join(groups_df, scope_fences_df, "scope", "left")
        .groupBy("group", "size")
        .agg(most_specific_fences.alias("fences"))
    )


def _text_counts(text: Column) -> Column:
    """Compute the ``COUNT_COLUMNS`` of a text as a struct. Blank lines are ignored."""

    def build_counts(words: Column, lines: Column) -> Column:
        counts = (
            size(words),
            F.length(concat_ws("", words)),
            regexp_count(text, lit(_SYMBOL_PATTERN)),
            size(lines) - size(array_distinct(lines)),
            _count_repeated_words(words),
            size(lines),
            regexp_count(text, lit(r"\p{Lu}")),
        )
        return struct(
            *[
                count.cast("long").alias(name)
                for name, count in zip(COUNT_COLUMNS, counts, strict=True)
            ]
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    return _evaluate_once(
        split_on_whitespace(text),
        lambda words: _evaluate_once(
            non_blank_lines, lambda lines: build_counts(words, lines)
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Each n-gram is first packed into a long (hash in the high bits, start index in the low bits), since longs sort
    much faster than strings. Only n-grams that share a hash are then compared as strings.
    """
    n_ngrams = size(words) - (_WINDOW_WORDS - 1)

    def get_ngram(start: Column) -> list[Column]:
        return [
            words[start],
            *[words[start + offset] for offset in range(1, _WINDOW_WORDS)],
        ]

    def pack_ngram(start: Column) -> Column:
        return shiftleft(xxhash64(*get_ngram(start)), _START_BITS).bitwiseOR(start)

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**_START_BITS - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("text"), start.alias("start")
        )

    packed_ngrams = transform(sequence(lit(0), n_ngrams - 1), pack_ngram)
    candidates = _find_duplicate_entries(
        packed_ngrams, lambda packed: shiftright(packed, _START_BITS)
    )
    duplicates = _find_duplicate_entries(
        transform(candidates, unpack_ngram), lambda entry: entry["text"]
    )
    spans = transform(
        duplicates["start"], lambda start: sequence(start, start + (_WINDOW_WORDS - 1))
    )
    return when(n_ngrams < 2, 0).otherwise(size(array_distinct(flatten(spans))))


def _find_duplicate_entries(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return the entries whose ``key`` is not unique. Sorting the entries must make equal keys adjacent."""

    def select_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return key(entry).isin(
                key(get(sorted_entries, index - 1)), key(get(sorted_entries, index + 1))
            )

        return F.filter(sorted_entries, is_duplicate)

    return _evaluate_once(sort_array(entries), select_duplicates)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would recompute it per element."""
    return transform(array(value), func)[0]
