"""Tests for SimHash fingerprints, Hamming pairs and connected components against brute force."""

import random
from itertools import combinations

import pytest
import xxhash

from stockpot.llm import queries
from stockpot.llm.components import connected_components
from stockpot.llm.hamming import find_hamming_pairs
from stockpot.llm.simhash import drop_near_duplicates, near_duplicate_groups
from stockpot.runtime.execution import create_local_df
from tests.llm.corpora import SCHEMA, prose, words_of


def fingerprint(text: str | None) -> int:
    words = words_of(text)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def test_near_duplicate_groups_match_brute_force(documents):
    fingerprints = {row.doc_id: fingerprint(row.text) for row in documents.collect()}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    rows = near_duplicate_groups(documents).collect()
    assert {row.doc_id: row.fingerprint % 2**64 for row in rows} == fingerprints
    assert {
        row.doc_id: row.component_id for row in rows
    } == reference_connected_components(fingerprints, edges)
    assert len(rows) == len(fingerprints) and edges


def test_query_formats_fingerprints_as_16_hex_digits(spark, sample_dir):
    texts_df = queries.read_corpus_table(spark, sample_dir).select("doc_id", "text")
    for row in (
        queries.near_duplicates(spark, sample_dir).join(texts_df, "doc_id").collect()
    ):
        assert row.fingerprint == f"{fingerprint(row.text):016x}"


@pytest.mark.parametrize(
    ("max_distance", "n_segments", "max_bucket"),
    [
        (2, 2, None),
        (2, 2, 3),
        (2, 2, 0),
        (3, 2, 8),
        (4, 3, None),
        (1, 1, None),
        (0, 2, None),
    ],
)
def test_hamming_pairs_match_brute_force(spark, max_distance, n_segments, max_bucket):
    rng, fingerprints = random.Random(1), set()
    for centre in (0, 2**64 - 1, rng.getrandbits(64), rng.getrandbits(64)):
        candidate_bits = [0, 31, 32, 63, *rng.sample(range(64), 10)]
        for _ in range(120):
            flipped_bits = set(rng.choices(candidate_bits, k=rng.randrange(5)))
            fingerprints.add((centre ^ sum(1 << bit for bit in flipped_bits)) - 2**63)
    fingerprints_df = create_local_df(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )
    actual = find_hamming_pairs(
        fingerprints_df, max_distance, n_segments, max_bucket
    ).collect()
    expected = {
        pair
        for pair in combinations(sorted(fingerprints), 2)
        if hamming_distance(*pair) <= max_distance
    }
    assert {tuple(sorted(row)) for row in actual} == expected


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    chain = rng.sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((500, i) for i in range(400, 700))]
    edges += [(rng.randrange(-300, 0), rng.randrange(-300, 0)) for _ in range(170)]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        create_local_df(spark, edges * 2, "a bigint, b bigint")
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        item for item in roots.items() if item[0] != item[1]
    )


def test_connected_components_with_broadcast_disabled(spark):
    edges = [*((50, i) for i in range(100)), (200, 201), (202, 201)]
    components_df = connected_components(
        create_local_df(spark, edges, "a bigint, b bigint"), max_bytes=0
    )
    assert dict(components_df.collect()) == dict.fromkeys(range(1, 100), 0) | {
        201: 200,
        202: 200,
    }


def test_deduplication_keeps_one_row_per_group(spark):
    long_text = prose(1, 20_000)
    null_id_text = prose(2)
    assert (
        hamming_distance(fingerprint(long_text), fingerprint(long_text + " more")) <= 2
    )
    rows = [
        (7, long_text, "en", "a"),
        (3, long_text + " more", "en", "b"),
        (3, long_text + " more", "en", "a"),
        (None, long_text.upper(), "en", "a"),
        *[(None, null_id_text, None, None)] * 2,
        (3, prose(3), "en", "a"),
        (9, None, None, None),
        (8, " ", None, None),
    ]
    deduplicated_rows = drop_near_duplicates(
        create_local_df(spark, rows, SCHEMA)
    ).collect()
    assert sorted(rows.index(tuple(row)) for row in deduplicated_rows) == [2, 4, 6, 8]
