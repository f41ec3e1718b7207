"""Test the Jaccard similarity join against a brute-force comparison of all pairs of shingle sets."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import normalize_rows, collect_rows
from tillroll.llm import jaccard, shingle_sets
from tillroll.llm.jaccard import drop_similar_texts, similar_text_components


def reference_components(rows, shingle_size=5, threshold=Fraction(4, 5)):
    sets = []
    for _, text in rows:
        words = tuple((text or "").encode().lower().split())
        sets.append(
            {
                words[start : start + shingle_size]
                for start in range(max(len(words) - shingle_size + 1, 1))
            }
            - {()}
        )
    components = [{index} for index in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(sets[left] & sets[right])
        if overlap and overlap >= threshold * (
            len(sets[left]) + len(sets[right]) - overlap
        ):
            for index in (merged := components[left] | components[right]):
                components[index] = merged
    min_ids = [
        min({rows[index][0] for index in members} - {None}, default=None)
        for members in components
    ]
    return normalize_rows(
        (row[0], len(shingles), min_id)
        for row, shingles, min_id in zip(rows, sets, min_ids)
    )


def mutate_text(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for i in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{seed}-{i}"
    return " ".join(words)


def make_near_duplicate_rows():
    """Build pairs on both sides of the threshold and a band boundary, a chain, and clusters with outliers."""
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words[:end]) for end in (64, 79, 99, 260, 325)]
    texts += [
        " ".join(words[start : start + 104]).replace("w", "chain")
        for start in range(0, 200, 10)
    ]
    texts += [mutate_text(generate_text("family", 200), i % 9, i) for i in range(120)]
    texts += [
        mutate_text(generate_text("orphans", 150), 1 + i % 3, i) for i in range(60)
    ]
    texts += [
        f"{generate_text('common passage', 90)} {generate_text(i, i)}"
        for i in range(50)
    ]
    texts += [
        "Two Words",
        "two\twords",
        "two words more",
        "ÄRGER",
        "äRGER",
        *[generate_text("copied", 30)] * 40,
    ]
    ids = random.Random(0).sample(range(800), len(texts))
    return [*zip(ids, texts), (None, "TWO WORDS"), *EDGE_CASE_ROWS]


@pytest.mark.parametrize("tile_bytes", [jaccard.TILE_BYTES, 12_000])
def test_components_match_brute_force_regardless_of_tile_size(
    spark, monkeypatch, tile_bytes
):
    monkeypatch.setattr(jaccard, "TILE_BYTES", tile_bytes)
    rows = make_near_duplicate_rows()
    assert collect_rows(
        similar_text_components(documents(spark, rows))
    ) == reference_components(rows)


def test_random_sets_match_brute_force_at_custom_threshold(spark):
    rng = random.Random(1)
    rows = [
        (n, " ".join(rng.choices("abcdefgh", k=rng.randint(0, 9)))) for n in range(300)
    ]
    actual = similar_text_components(documents(spark, rows), 2, 0.4)
    assert collect_rows(actual) == reference_components(rows, 2, Fraction(2, 5))


def test_dedup_keeps_one_row_per_component_with_all_columns(spark):
    base_text = generate_text("family", 200)
    uppercase_text = base_text.encode().upper().decode()
    retained_rows = [
        (3, mutate_text(base_text, 1, 1)),
        (20, mutate_text(base_text, 40, 2)),
        *set(EDGE_CASE_ROWS),
    ]
    duplicate_rows = [
        (None, base_text),
        (4, uppercase_text),
        *[(9, base_text)] * 30,
        retained_rows[0],
        (900, None),
    ]
    colliding_columns = dict.fromkeys(
        ["leader", "size", "copy", "doc", "row"], lit("mine")
    )
    docs = documents(spark, duplicate_rows + retained_rows).withColumns(
        colliding_columns
    )
    expected = [(*row, *["mine"] * len(colliding_columns)) for row in retained_rows]
    assert collect_rows(
        drop_similar_texts(docs), "doc_id", "text", *colliding_columns
    ) == normalize_rows(expected)
    assert collect_rows(drop_similar_texts(documents(spark, []))) == []


def test_join_tile_prunes_pairs_and_returns_one_row_per_matched_set(monkeypatch):
    texts = [mutate_text(generate_text("family", 300), 1, n) for n in range(100)] + [
        generate_text(n, 300) for n in range(100)
    ]
    text_array = pa.array([text.encode() for text in texts])
    sets = list(shingle_sets.shingle_sets(text_array, 5))
    set_ids = np.arange(200)
    zeros = np.zeros(200, np.int64)
    tile = pa.table(
        {
            **dict.fromkeys(["pivot", "band", "rarity"], zeros),
            **dict.fromkeys(["set", "root"], set_ids),
            "size": [len(shingles) for shingles in sets],
            "signature": [shingle_sets.signature(shingles) for shingles in sets],
            "text": text_array,
        }
    )
    overlap_calls = []
    original_overlap = shingle_sets._overlap
    monkeypatch.setattr(
        shingle_sets,
        "_overlap",
        lambda *pair: overlap_calls.append(pair) or original_overlap(*pair),
    )
    matches = shingle_sets.join_tile(tile, Fraction(4, 5), 5)
    assert sorted(matches["set"].to_pylist()) == list(range(100)) and set(
        matches["pivot"].to_pylist()
    ) == {0}
    assert len(overlap_calls) == 99
