import random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tallyloom.llm import batches, groups
from tallyloom.llm.columns import pack_row, unpack_row
from tallyloom.llm.components import connected_components
from tallyloom.llm.quantile_sketch import (
    RELATIVE_ERROR,
    build_sketches,
    merge_sketches,
    sketch_quantiles,
)
from tests.llm.corpora import split_lowercase_words
from tests.support import rows, session_settings


def test_result_columns_replace_same_named_inputs_and_others_pass_through(odd_docs):
    result = unpack_row(pack_row(odd_docs, "text", kept=lit(True), size=lit(1)), "kept")
    assert result.columns == [
        name for name in odd_docs.columns if name not in ("text", "KEPT")
    ] + ["kept"]
    first_row = result.first()
    assert (
        first_row["size"],
        first_row["row"],
        first_row["a.b"],
        first_row["c`d"],
    ) == ("size", "row", "a.b", "c`d")


@settings(deadline=None, database=None)
@given(st.lists(st.text(" \t\n\x0b\x1c\x85\xa0aAÉ\x00")))
def test_split_words_splits_on_ascii_whitespace_only(texts):
    words = batches.split_words(pa.array(["skipped", *texts])[1:])
    assert words.vocabulary.take(words.ids).to_pylist() == [
        word for text in texts for word in split_lowercase_words(text)
    ]
    assert words.counts.tolist() == [len(split_lowercase_words(text)) for text in texts]


def test_map_text_batches_replaces_invalid_utf8(frame):
    # The malformed text is synthetic test data.
    docs = frame("raw binary", [b"a\xff"]).selectExpr("CAST(raw AS STRING) AS text")
    uppercased_df = batches.map_text_batches(
        docs, "text", "upper string", lambda texts: [pc.utf8_upper(texts)]
    )
    assert rows(uppercased_df, "upper") == [("A\ufffd",)]


def test_chunk_slices_cover_all_texts_without_splitting_long_ones():
    texts = pa.array(["ab", "", "cd", "far too long", "e"])
    actual = [texts[chunk].to_pylist() for chunk in batches.chunk_slices(texts, 4)]
    assert actual == [["ab", "", "cd"], ["far too long"], ["e"]]


def test_partial_counts_preserve_totals_when_memory_limit_is_exceeded(monkeypatch):
    monkeypatch.setattr(batches, "MAX_PARTIAL_BYTES", 400)
    tables = [
        pa.table({"key": np.arange(start, start + 10), "count": np.ones(10, int)})
        for start in range(30)
    ]
    partial = pa.Table.from_batches(batches.partial_counts(tables))
    assert len(partial) < 300
    np.testing.assert_array_equal(
        np.bincount(partial["key"], partial["count"]),
        np.convolve(np.ones(30), np.ones(10)),
    )


@pytest.mark.parametrize(
    ("max_words", "most_passing"), [(groups.MAX_SIEVE_WORDS, 1_200), (1, 20_000)]
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, max_words, most_passing
):
    monkeypatch.setattr(groups, "MAX_SIEVE_WORDS", max_words)
    candidates, rejected = map(
        rows, groups.BloomFilter(spark.range(1_000)).split(spark.range(20_000), "id")
    )
    assert (
        candidates[:1_000] == [(key,) for key in range(1_000)]
        and len(candidates) <= most_passing
    )
    assert sorted(candidates + rejected) == [(key,) for key in range(20_000)]


def test_salted_join_spreads_skewed_key_across_partitions(spark):
    members_df = spark.range(30_000).withColumn(
        "key", when(col("id") % 3 == 0, 0).otherwise(col("id"))
    )
    sizes_df = members_df.groupBy("key").agg(F.count("*").alias("size"))
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with session_settings(
        spark, shuffle_join_conf | {"spark.sql.shuffle.partitions": 16}
    ):
        joined_df = groups.join_salted(members_df, sizes_df, "key", col("id"))
        partition_sizes = [
            count for _, count in rows(joined_df.groupBy(spark_partition_id()).count())
        ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 4_000


def test_connected_components_on_path_star_and_cycle_graphs(frame):
    path = random.Random(0).sample(range(-20, 20), 40)
    edges = [
        *zip(path, path[1:]),
        *[(999, leaf) for leaf in range(100, 400)],
        (51, 52),
        (52, 53),
        (53, 51),
        (51, 52),
    ]
    edges_df = frame(
        "node long, parent long", [(max(edge), min(edge)) for edge in edges]
    )
    expected = [(node, -20) for node in range(-19, 20)] + [(52, 51), (53, 51)]
    assert rows(connected_components(edges_df)) == expected + [
        (node, 100) for node in [*range(101, 400), 999]
    ]


def test_merged_sketches_approximate_global_quantiles(frame):
    values = [0.0] * 300 + np.random.default_rng(0).lognormal(0, 3, 700).tolist()
    df = frame(
        "part int, whole int, value double",
        [(n % 3, 0, value) for n, value in enumerate(values)],
    )
    merged_df = merge_sketches(
        build_sketches(df, ["whole", "part"], "value"), ["whole"]
    )
    assert rows(merged_df) == rows(build_sketches(df, ["whole"], "value"))
    probabilities = {"low": 0.25, "middle": 0.5, "high": 0.99}
    ((_, count, *estimates),) = rows(
        sketch_quantiles(merged_df, ["whole"], probabilities)
    )
    exact = np.quantile(values, list(probabilities.values()), method="inverted_cdf")
    assert count == 1_000 and estimates == pytest.approx(exact, rel=RELATIVE_ERROR)
