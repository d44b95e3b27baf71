"""Test SimHash connected components against a brute-force pairwise comparison."""

from __future__ import annotations

from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from boughline.llm import queries
from boughline.llm.hamming import MultiIndex
from boughline.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprints,
    group_near_duplicates,
    find_spanning_edges,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    LONG_TEXT,
    assert_filtered_docs,
    documents,
    generate_prose,
    read_table_rows,
)
from tests.support import assert_rows_equal, make_df, collect_rows


def signed(value):
    return value - (value >> 63 << 64)


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + 4]), 42)
        for start in range(max(len(words) - 3, bool(words)))
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes)
    )


def reference_components(vertices, edges):
    components = {vertex: {vertex} for vertex in vertices}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {vertex: min(component) for vertex, component in components.items()}


def pairs_within_distance(fingerprints, max_distance):
    return (
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    )


def expected_groups(rows):
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    fingerprints = [fingerprint for _, fingerprint in doc_fingerprints]
    roots = reference_components(fingerprints, pairs_within_distance(fingerprints, 4))
    for doc_id, fingerprint in doc_fingerprints:
        member_ids = (
            other_id
            for other_id, other_fingerprint in doc_fingerprints
            if roots[other_fingerprint] == roots[fingerprint] and other_id is not None
        )
        yield doc_id, fingerprint, min(member_ids, default=None)


def flip_random_bits(rng, value, num_bits):
    return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))


def test_edge_case_groups_match_brute_force(spark):
    rows = [*EDGE_CASE_DOCS, (0, LONG_TEXT + " and a few more words")]
    expected = [
        (doc_id, signed(fingerprint), component_id)
        for doc_id, fingerprint, component_id in expected_groups(rows)
    ]
    assert_rows_equal(group_near_duplicates(documents(spark, rows)), expected)
    assert (8, 0) in {(doc_id, component_id) for doc_id, _, component_id in expected}


def test_short_text_fingerprint_equals_xxhash64_of_normalized_text(spark):
    fingerprints = compute_fingerprints(documents(spark, [(1, " Two\tWÖRDS ")]))
    assert collect_rows(
        fingerprints.select(F.col("fingerprint") == F.xxhash64(F.lit("two wÖrds")))
    ) == [(True,)]


@pytest.mark.parametrize(
    ("distance", "segments"), [(4, None), (4, 2), (4, 5), (1, 4), (7, 3)]
)
def test_components_match_brute_force_at_distance_boundary(spark, distance, segments):
    rng, fingerprints = Random(distance), [2**64 - 1]
    for _ in range(600):
        fingerprints.append(
            flip_random_bits(
                rng, fingerprints[-1], rng.choice([distance, distance, distance + 1])
            )
        )
    fingerprints = list(map(signed, fingerprints))
    edges = find_spanning_edges(
        make_df(spark, zip(fingerprints), "fingerprint bigint"),
        distance,
        segments,
        tile_size=2,
    )
    assert reference_components(
        fingerprints, collect_rows(edges)
    ) == reference_components(
        fingerprints, pairs_within_distance(fingerprints, distance)
    )


def test_dense_component_is_connected_without_emitting_all_pairs(spark):
    edges = collect_rows(find_spanning_edges(spark.range(4096).toDF("fingerprint")))
    assert set(reference_components(range(4096), edges).values()) == {0}
    assert len(edges) < 10 * 4096


def test_longer_segments_reduce_search_cost_only_at_large_scale():
    short_segment_index = MultiIndex(4, 3)
    long_segment_index = MultiIndex(4, 2)
    assert short_segment_index.search_cost(
        10**7, 100
    ) < long_segment_index.search_cost(10**7, 100)
    assert short_segment_index.search_cost(
        10**11, 100
    ) > long_segment_index.search_cost(10**11, 100)


def test_keeps_one_row_per_component_with_ties_and_exact_duplicates(awkward):
    dropped = [
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (None, None),
        (5, "WORD"),
        (None, generate_prose(2, 40)),
    ]
    assert_filtered_docs(
        drop_near_duplicates(awkward), awkward, set(EDGE_CASE_DOCS).difference(dropped)
    )


def test_empty_input_returns_no_rows(nothing):
    assert group_near_duplicates(nothing).isEmpty()


def test_query_matches_brute_force(spark, data_dirs):
    expected = expected_groups(
        read_table_rows(data_dirs["sample"], "documents", "doc_id", "text")
    )
    result = queries.report_near_duplicates(spark, data_dirs["sample"])
    assert result.columns == ["doc_id", "fingerprint", "component_id"]
    assert_rows_equal(
        result,
        [
            (doc_id, f"{fingerprint:016x}", component_id)
            for doc_id, fingerprint, component_id in expected
        ],
    )
