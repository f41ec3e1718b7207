"""Test hard negative mining against brute-force scoring, and early termination of the top-k search."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.support import make_df, normalize_rows, collect_rows
from tillroll.llm import hard_negatives
from tillroll.llm.hard_negatives import mine_hard_negatives
from tillroll.llm.shared_lists import Candidates, search_top_k

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"
EDGE_CASE_VECTORS = [
    (1000, None, 1),
    (1005, [0.5, None], 1),
    (1010, [math.nan, 1.0], 1),
    (1015, [-math.inf], 1),
    (1020, [0.5, 0.5], None),
    (None, [9.0, 9.0], 1),
    (1025, [], 1),
    (1030, [0.0] * 4, 2),
    (1035, [0.75], 0),
    (1040, [0.25] * 7, 99),
    *[(-5, [1.0, 0.5, 0.25, 2.0], 0)] * 2,
]


def reference_triplets(rows, anchor_stride):
    valid_rows = {
        vec_id: ([math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    for anchor in (vec_id for vec_id in valid_rows if vec_id % anchor_stride == 0):
        anchor_vector, label = valid_rows[anchor]
        scores = {
            n: sum(x * y for x, y in zip(anchor_vector, vector))
            for n, (vector, _) in valid_rows.items()
        }
        ranked = sorted(set(valid_rows) - {anchor}, key=lambda n: (-scores[n], n))
        for positive in [n for n in ranked if valid_rows[n][1] == label][:5]:
            negative_ids = (n for n in ranked if valid_rows[n][1] != label)
            hard_ids = [
                n
                for n in negative_ids
                if 50 * scores[positive] <= 100 * scores[n] <= 95 * scores[positive]
            ]
            for rank, negative in enumerate(hard_ids[:3], start=1):
                yield anchor, positive, rank, negative, scores[positive], scores[
                    negative
                ]


def make_embedding_rows():
    """Build coarsely quantized embeddings to force score ties; a third of the rows share one vector."""
    rng = np.random.default_rng(3)
    vectors = rng.integers(-4, 5, (600, 4)) / 8
    vectors[::3] = vectors[0]
    return [
        *zip(range(600), vectors.tolist(), rng.integers(0, 3, 600).tolist()),
        *EDGE_CASE_VECTORS,
    ]


@pytest.mark.parametrize("block_rows", [hard_negatives.MAX_BLOCK_ROWS, 50])
def test_triplets_match_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(hard_negatives, "MAX_BLOCK_ROWS", block_rows)
    monkeypatch.setattr(hard_negatives, "CLUSTER_ANCHORS", 4)
    colliding_columns = dict.fromkeys(
        ["id", "row", "vector", "is_anchor", "score", "rank", "block"], lit("mine")
    )
    embeddings = make_df(spark, make_embedding_rows(), EMBEDDINGS_SCHEMA).withColumns(
        colliding_columns
    )
    actual = collect_rows(mine_hard_negatives(embeddings, col("vec_id") % 5 == 0))
    assert (
        actual == normalize_rows(reference_triplets(make_embedding_rows(), 5))
        and len(actual) > 1500
    )


def test_score_bounds_are_inclusive_and_duplicate_ids_keep_smallest_row(spark):
    scores = {
        2: (100, 0),
        3: (96, 1),
        4: (95, 1),
        5: (50, 1),
        6: (49, 1),
        7: (-20, 0),
        8: (-15, 1),
    }
    rows = [
        (1, [1.0], 0),
        (4, [96.0], 1),
        *((n, [float(x)], label) for n, (x, label) in scores.items()),
    ]
    actual = mine_hard_negatives(
        make_df(spark, rows, EMBEDDINGS_SCHEMA), col("vec_id") == 1, scale=1
    )
    assert collect_rows(actual) == [(1, 2, 1, 4, 100, 95), (1, 2, 2, 5, 100, 50)]


def test_empty_input_returns_no_triplets_and_inexact_scores_raise(spark):
    assert (
        collect_rows(
            mine_hard_negatives(make_df(spark, [], EMBEDDINGS_SCHEMA), lit(True))
        )
        == []
    )
    with pytest.raises(ValueError, match="smaller scale"):
        mine_hard_negatives(
            make_df(spark, [(1, [1e30], 0)], EMBEDDINGS_SCHEMA), lit(True)
        )


@pytest.mark.parametrize(("noise", "most_scored"), [(3, 0.1), (300, 1)])
def test_top_k_is_exact_and_terminates_early_for_tight_clusters(noise, most_scored):
    rng = np.random.default_rng(0)
    vectors = np.round(rng.normal(0, 60, (20_000, 6)))
    queries = np.round(vectors[0] + rng.normal(0, noise, (40, 6)))
    unbounded = np.full((40, 1), 2.0**53)
    hits = search_top_k(
        queries,
        Candidates(vectors),
        -unbounded,
        unbounded,
        lambda _, candidate: candidate % 2 == 0,
        3,
    )
    expected_top_k = np.argsort(-queries @ vectors[::2].T, axis=1, kind="stable")[:, :3]
    assert hits.candidate.tolist() == (2 * expected_top_k).ravel().tolist()
    assert hits.pairs_scored <= most_scored * 40 * 20_000
