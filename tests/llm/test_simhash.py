"""Test SimHash fingerprints against a reference implementation, and components against all-pairs comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, xxhash64
from xxhash import xxh64_intdigest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import make_df, normalize_rows, collect_rows
from tillroll.llm import simhash


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bits = sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )
    return bits - (bits >> 63 << 64)


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def partition(nodes, edges):
    """Return the connected components as a set of frozensets."""
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return set(components.values())


def mutate_text(text, seed):
    words = text.split()
    words[random.Random(seed).randrange(len(words))] = f"edit{seed}"
    return " ".join(words)


def test_components_match_all_pairs_reference(spark):
    bases = [generate_text(base, 300) for base in range(6)]
    texts = [mutate_text(base, seed) for base in bases for seed in range(10)] + [
        bases[0].replace("th", "TH")
    ] * 3
    rows = [*zip(range(len(texts), 0, -1), texts), *EDGE_CASE_ROWS]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = partition(
        fingerprints,
        [pair for pair in combinations(set(fingerprints), 2) if distance(*pair) <= 4],
    )
    assert max(map(len, components)) > 5

    def get_min_doc_id(fingerprint):
        component = next(
            component for component in components if fingerprint in component
        )
        return min(
            {i for (i, _), value in zip(rows, fingerprints) if value in component}
            - {None},
            default=None,
        )

    expected = [
        (doc_id, value, get_min_doc_id(value))
        for (doc_id, _), value in zip(rows, fingerprints)
    ]
    assert collect_rows(
        simhash.near_duplicate_components(documents(spark, rows))
    ) == normalize_rows(expected)
    deduplicated = simhash.drop_near_duplicates(documents(spark, rows)).collect()
    assert len(deduplicated) == len(components) and {
        row.doc_id for row in deduplicated
    } == {min_id for *_, min_id in expected}


def test_single_shingle_fingerprint_equals_shingle_hash(spark):
    docs = documents(spark, [(1, "Just\tTHREE  words")])
    assert docs.select(
        simhash.fingerprint() == xxhash64(lit("just three words"))
    ).first()[0]


@pytest.mark.parametrize(
    ("max_distance", "crowded"),
    [(4, False), (4, True), (0, False), (1, False), (5, True)],
)
def test_anchor_edges_produce_same_components_as_all_pairs(
    spark, monkeypatch, max_distance, crowded
):
    if crowded:
        for name, value in {
            "TILE_RESIDENTS": 100,
            "TILE_VISITORS": 20_000,
            "BUCKET_RESIDENTS": 300,
        }.items():
            monkeypatch.setattr(simhash, name, value)
    rng, fingerprints = random.Random(3), set()

    def flip_bits(value, num_bits, positions=range(64)):
        return value ^ sum(1 << bit for bit in rng.sample(positions, num_bits))

    for index in range(300):
        fingerprints |= {(value := rng.getrandbits(64)), flip_bits(value, index % 8)}
    fingerprints |= {flip_bits(0, rng.randint(2, 9), range(20, 44)) for _ in range(300)}
    fingerprints = [value - (value >> 63 << 64) for value in fingerprints]

    input_df = make_df(spark, [(value,) for value in fingerprints], "fingerprint long")
    edges = simhash.build_fingerprint_edges(
        input_df, len(fingerprints), max_distance
    ).collect()
    reference_edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if distance(*pair) <= max_distance
    ]
    assert partition(fingerprints, edges) == partition(fingerprints, reference_edges)


def test_every_fingerprint_half_is_within_one_bit_of_an_anchor():
    halves = np.random.default_rng(0).integers(0, 2**32, 5000)
    assignments = simhash._replicate_to_anchors(
        halves, 0, [flips[:1] for flips in simhash._bit_flips_within_radius(1)]
    )
    assert (
        len(assignments) == len(halves)
        and not simhash._compute_syndromes(assignments["anchor"]).any()
    )
    assert (
        np.bitwise_count(assignments["anchor"] ^ assignments["fingerprint"]).max() == 1
    )


def test_near_duplicate_clique_reduces_to_star_edges():
    edges = np.array(list(combinations(range(100), 2))).T
    assert simhash._to_star_edges(edges).tolist() == [list(range(1, 100)), [0] * 99]


def test_shuffle_fanout_stays_low_for_one_billion_fingerprints():
    """With two billion sorted fingerprint halves, a batch of 10,000 spans about 21,000 values."""
    values = np.sort(
        np.random.default_rng(0).integers(0x5A5A_0000, 0x5A5A_0000 + 21_475, 10_000)
    )
    halves = np.arange(10_000) % 2
    batch = pa.record_batch({"fingerprint": values << 32 * halves, "half": halves})
    assert sum(map(len, simhash._replicate([batch], 4, 10**9))) < 3 * 5000
