import itertools
import random
from collections import Counter

import pyarrow as pa
import pytest
import xxhash
from pyspark.sql.functions import lit, xxhash64

from tallyloom.llm import simhash
from tallyloom.llm.simhash import (
    SimHashParams,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpora import EDGE_CASE_ROWS, split_lowercase_words, nulls_last, prose
from tests.support import rows


def to_signed_int64(bits):
    return bits - 2**64 if bits >= 2**63 else bits


def reference_simhash(text, shingle_size=3):
    words = split_lowercase_words(text)
    shingles = [
        " ".join(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return components


def find_pairs_within_distance(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in itertools.combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def brute_force_dedup(documents):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text, *_ in documents]
    distinct = {fp for _, fp in fingerprints}
    components = find_connected_components(
        distinct, find_pairs_within_distance(distinct, 2)
    )
    component_ids = {
        node: min(
            (i for i, fp in fingerprints if fp in components[node]), key=nulls_last
        )
        for node in distinct
    }
    return Counter((doc_id, fp, component_ids[fp]) for doc_id, fp in fingerprints), len(
        set(components.values())
    )


@pytest.fixture(scope="module")
def drifting():
    """Return shuffled, successive one-word edits that form near-duplicate chains, followed by unrelated texts."""
    words, versions = prose(0, 600).split(), []
    for step in range(40):
        words[15 * step] = f"changed{step}"
        versions.append(" ".join(words))
    return [*random.Random(0).sample(versions, 40), *map(prose, range(1, 20))]


def test_edge_case_rows_match_brute_force(odd_docs):
    actual = rows(
        find_near_duplicates(odd_docs), "doc_id", "fingerprint", "component_id", "kept"
    )
    assert (
        Counter(row[:3] for row in actual),
        sum(row[3] for row in actual),
    ) == brute_force_dedup(EDGE_CASE_ROWS)


def test_near_duplicate_chains_match_brute_force_and_keep_one_document_per_component(
    texts, drifting
):
    expected, n_components = brute_force_dedup(enumerate(drifting))
    assert n_components < len({fp for _, fp, _ in expected})
    assert (
        Counter(
            rows(
                find_near_duplicates(texts(drifting)),
                "doc_id",
                "fingerprint",
                "component_id",
            )
        )
        == expected
    )
    component_ids = sorted({component_id for _, _, component_id in expected})
    assert rows(drop_near_duplicates(texts(drifting)), "doc_id", "text") == [
        (i, drifting[i]) for i in component_ids
    ]


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    (expected,) = spark.range(1).select(xxhash64(lit("a b É"))).first()
    assert simhash.compute_fingerprints(pa.array(["A\n b\tÉ"]), 3).tolist() == [
        expected
    ]


@pytest.mark.parametrize("width", [1, 2, 5])
def test_fingerprints_match_reference_for_other_shingle_sizes_and_bit_ties(width):
    values = ["", "a", "a b", "a b c d e f", prose(1)]
    assert simhash.compute_fingerprints(pa.array(values), width).tolist() == [
        reference_simhash(v, width) for v in values
    ]


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_masks_cover_all_bit_flips_within_hamming_distance(distance):
    masks = simhash.covering_masks(distance)
    for flipped_bits in itertools.combinations(range(64), distance):
        assert any(not mask & sum(1 << bit for bit in flipped_bits) for mask in masks)


@pytest.mark.parametrize(("distance", "max_bucket"), [(2, 10_000), (2, 4), (3, 16)])
def test_splitting_oversized_buckets_preserves_components(frame, distance, max_bucket):
    rng = random.Random(1)
    base_fingerprint = rng.getrandbits(64)
    fingerprints = {
        to_signed_int64(
            base_fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), 3))
        )
        for _ in range(300)
    }
    params = SimHashParams(max_distance=distance, max_bucket=max_bucket)
    edges = rows(
        simhash.link_fingerprints(
            frame("fingerprint long", sorted(fingerprints)), params
        )
    )
    expected = find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )
    assert find_connected_components(fingerprints, edges) == expected and 1 < len(
        set(expected.values())
    ) < len(fingerprints)


def test_empty_input_returns_no_rows(texts):
    assert rows(find_near_duplicates(texts([])), "fingerprint", "component_id") == []
