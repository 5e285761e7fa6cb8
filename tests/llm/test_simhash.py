"""Tests for SimHash fingerprints, pivot-based similarity search and connected components."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from cohorta.llm.pivots import PIVOTS, ZONE_BITS, ZONES, find_similarity_edges
from cohorta.llm.simhash import find_near_duplicates
from cohorta.runtime import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_empty_documents,
    make_edge_case_documents,
    make_text,
)
from tests.llm.plain import connected_components


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def fingerprint(text):
    words = text.encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]


def brute_force(texts):
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in texts.items()}
    return {
        doc_id: (to_signed_int64(fingerprints[doc_id]), root)
        for doc_id, root in connected_components(
            fingerprints, find_near_duplicate_pairs(fingerprints, 2)
        ).items()
    }


def test_pivot_distance_profile_is_unique_for_each_zone_value():
    for zone, zone_pivots in enumerate(PIVOTS.reshape(ZONES, -1).tolist()):
        distances = [
            [(value << ZONE_BITS * zone ^ pivot).bit_count() for pivot in zone_pivots]
            for value in range(16)
        ]
        assert (
            len({tuple(distance - row[0] for distance in row) for row in distances})
            == 16
        )


@pytest.mark.parametrize(
    ("max_distance", "cell_rows"), [(0, 1024), (1, 2), (2, 1024), (2, 3), (3, 12)]
)
def test_components_match_brute_force_for_any_cell_size(spark, max_distance, cell_rows):
    rng = random.Random(max_distance)
    values = [rng.getrandbits(64) for _ in range(8)]
    while len(values) < 400:
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    fingerprints = dict(enumerate(set(values)))
    df = create_small_df(
        spark,
        [(node, to_signed_int64(bits)) for node, bits in fingerprints.items()],
        "node long, fingerprint long",
    )
    edges = find_similarity_edges(df, max_distance, cell_rows).collect()
    assert connected_components(fingerprints, edges) == connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, max_distance)
    )


def test_only_near_duplicates_share_a_component(spark, as_if_large):
    texts = {
        doc_id: f"{make_text(doc_id % 3, 900)} extra{doc_id % 20} more{doc_id % 4}"
        for doc_id in range(45)
    }
    texts |= {doc_id: make_text(doc_id, 40) for doc_id in range(100, 120)} | {
        200: "One TWO",
        201: "one\ntwo",
    }
    expected = brute_force(texts)
    assert len({root for _, root in expected.values()}) < len(
        {bits for bits, _ in expected.values()}
    )
    assert (
        collect_by_id(
            find_near_duplicates(make_documents_df(spark, texts)),
            "fingerprint",
            "component_id",
        )
        == expected
    )


def test_handles_edge_cases_and_empty_input(spark):
    actual = collect_by_id(
        find_near_duplicates(make_edge_case_documents(spark)),
        "fingerprint",
        "component_id",
    )
    assert actual == brute_force(EDGE_CASE_TEXTS)
    assert actual[1] == actual[2] == actual[3] == (0, 1)
    assert find_near_duplicates(make_empty_documents(spark)).count() == 0
