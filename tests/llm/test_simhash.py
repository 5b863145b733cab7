"""Test SimHash fingerprints and near-duplicate groups against a brute-force reference."""

from itertools import combinations, combinations_with_replacement
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from eventmart.llm import simhash
from eventmart.llm.queries import simhash_groups
from tests.builders import make_df, collect_tuples, values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    WORD_PATTERN,
    sort_rows,
    create_documents_from_texts,
    prose,
)

ASCII_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def reference_fingerprint(text):
    words = WORD_PATTERN.findall((text or "").translate(ASCII_LOWER))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        2**bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def to_signed_int64(value):
    return value - 2**64 * (value >> 63)


def reference_edges(fingerprints, max_distance=4):
    pairs = combinations(set(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(
                    components[a] | components[b], components[a] | components[b]
                )
            )
    return components


def test_sample_groups_match_reference(spark, sample_dataset, sample_texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in sample_texts.items()
    }
    components = find_connected_components(
        fingerprints.values(), reference_edges(fingerprints.values())
    )
    min_doc_ids = {
        components[value]: doc_id for doc_id, value in reversed(fingerprints.items())
    }
    expected = [
        (doc_id, f"{value:016x}", min_doc_ids[components[value]])
        for doc_id, value in fingerprints.items()
    ]
    assert (
        collect_tuples(simhash_groups(spark, sample_dataset).drop("component_size"))
        == expected
    )


@pytest.mark.parametrize("distance", range(6))
def test_fingerprints_within_hamming_distance_share_a_blocking_key(distance):
    ring = simhash.SegmentRing(distance)
    for key_length in range(1, ring.size + 1):
        masks = [mask for _, mask in ring.probes(key_length)]
        for changed_segments in combinations_with_replacement(
            ring.segments(0), distance
        ):
            assert any(not mask & sum(set(changed_segments)) for mask in masks)


@pytest.mark.parametrize(
    ("distance", "settings"),
    [
        (4, {}),
        (4, {"key_length": 1, "block_rows": 16}),
        (4, {"key_length": 6, "block_rows": 8}),
        (4, {"block_rows": 8, "max_blocks": 3}),
        (3, {"key_length": 4}),
        (3, {"block_rows": 1, "max_blocks": 1}),
        (7, {"block_rows": 40}),
        (0, {}),
    ],
)
def test_spanning_edges_preserve_connected_components(spark, distance, settings):
    rng = Random(distance)

    def flip_bits(value, num_bits):
        return value ^ sum(2**bit for bit in rng.sample(range(64), num_bits))

    centres = [rng.getrandbits(64) for _ in range(300)]
    neighbours = [
        flip_bits(centre, distance + i % 2) for i, centre in enumerate(centres)
    ]
    cluster = [flip_bits(centres[0], rng.randint(1, 6)) for _ in range(300)]
    fingerprints = {to_signed_int64(value) for value in centres + neighbours + cluster}

    fingerprints_df = make_df(spark, "fingerprint long", *zip(fingerprints))
    edges = collect_tuples(
        simhash.find_spanning_edges(fingerprints_df, distance, **settings)
    )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, reference_edges(fingerprints, distance)
    )


def test_dense_cluster_is_connected_without_emitting_all_pairs(spark):
    cluster = [2**a + 2**b for a, b in combinations(range(50), 2)]
    edges = collect_tuples(
        simhash.find_spanning_edges(make_df(spark, "fingerprint long", *zip(cluster)))
    )
    assert len(set(find_connected_components(cluster, edges).values())) == 1
    assert len(edges) < 20 * len(cluster)


def test_edge_case_rows_have_expected_fingerprints_and_groups(odd_docs):
    groups_df = simhash.find_near_duplicate_groups(odd_docs)
    expected = sort_rows(
        (doc_id, to_signed_int64(reference_fingerprint(text)))
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert collect_tuples(groups_df, "doc_id", "fingerprint") == expected
    duplicates = collect_tuples(
        groups_df.where("component_size > 1"),
        "doc_id",
        "component_id",
        "component_size",
    )
    assert duplicates == [
        (None, 1, 4),
        (1, 1, 4),
        (2, 1, 4),
        (3, 1, 4),
        (4, 4, 2),
        (4, 4, 2),
    ]


def test_deduplication_keeps_one_row_per_group_with_repeated_rows(odd_docs):
    deduplicated_df = simhash.drop_near_duplicates(odd_docs)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    assert values(deduplicated_df, "doc_id") == [None, -9, 1, 4, 5, 5, 6, 7, 8]


def test_deduplication_ignores_case_whitespace_and_small_edits(spark):
    text = prose(1, 3_000)
    docs = create_documents_from_texts(
        spark, prose(2), text, text.upper().replace(" ", "\n "), f"{text} more"
    )
    deduplicated_df = simhash.drop_near_duplicates(
        docs.withColumn("source", F.lit(None).cast("string"))
    )
    assert values(deduplicated_df, "doc_id") == [0, 1]


def test_empty_input_produces_no_groups(no_docs):
    assert simhash.find_near_duplicate_groups(no_docs).isEmpty()
