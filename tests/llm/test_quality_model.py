"""Test the ordinal regression on simulated grades and the quality classifier on held-out texts."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from tests.llm.corpus import TOXIC_WORDS, documents, generate_text
from tests.support import make_df, collect_rows
from tillroll.llm.ordinal import fit_cumulative_link
from tillroll.llm.quality_model import (
    QualityModel,
    grade_documents,
    select_documents,
    train_quality_model,
)
from tillroll.llm.words import TokenizedTexts

RATINGS_SCHEMA = "doc_id long, grade int"


def make_text(doc_id):
    """Generate toxic text if ``doc_id % 5`` is 0, one of three kinds of junk if it is 1, else clean text."""
    rng = random.Random(doc_id)
    words = generate_text(doc_id, rng.choice([30, 100, 600])).split()
    if doc_id % 5 == 0:
        for _ in range(2):
            words.insert(rng.randrange(len(words)), rng.choice(TOXIC_WORDS))
    elif doc_id % 5 == 1:
        words = rng.choice(
            [[f"{word}###" for word in words], words[:4] * 30, [*map(str.upper, words)]]
        )
    return " ".join(words)


def make_grade(doc_id):
    return [-10, 0, 10, 10, 10][doc_id % 5]


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, [(doc_id, make_text(doc_id)) for doc_id in range(900)])


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2, -1.5, 0.7, 0, 0])
    thresholds = np.array([-1, 0.5, 2])
    feature_matrix = rng.random((20_000, 5)) < 0.4
    levels = np.searchsorted(
        thresholds, feature_matrix @ weights + rng.logistic(size=len(feature_matrix))
    )
    fitted_weights, fitted_thresholds = fit_cumulative_link(
        *np.nonzero(feature_matrix), levels, 5, 0.3, 150
    )
    assert fitted_weights == pytest.approx(weights, abs=0.1)
    assert fitted_thresholds == pytest.approx(thresholds, abs=0.1)


def test_held_out_texts_are_graded_accurately(spark, docs):
    edge_cases = [(None, 0), (2, None), (5000, 0), (0, 10)]
    ratings = make_df(
        spark,
        [(doc_id, make_grade(doc_id)) for doc_id in range(600)] + edge_cases,
        RATINGS_SCHEMA,
    )
    model = train_quality_model(docs, ratings, max_ratings=500)
    assert (
        model.grades.tolist() == [-10, 0, 10]
        and model.thresholds[0] < model.thresholds[1]
    )

    held_out_docs = docs.filter("doc_id >= 600")
    graded = grade_documents(held_out_docs, model, min_grade=10).collect()
    assert (
        np.mean([row.kept == (make_grade(row.doc_id) == 10) for row in graded]) >= 0.98
    )
    assert (
        np.mean([abs(row.expected_grade - make_grade(row.doc_id)) for row in graded])
        < 1
    )
    assert all(0 <= row.tail_probability <= 1 for row in graded)
    assert {
        row.doc_id for row in select_documents(held_out_docs, model, 10).collect()
    } == {row.doc_id for row in graded if row.kept}


def test_repeated_stem_generalises_to_unseen_words_and_single_match_passes(spark):
    def make_stem_text(doc_id):
        suffixes = generate_text((doc_id, "endings"), [3, 1, 0, 0][doc_id % 4]).split()
        return " ".join(
            [
                generate_text(doc_id, 80),
                *(f"theronx{suffix}{doc_id}" for suffix in suffixes),
            ]
        )

    docs = documents(spark, [(doc_id, make_stem_text(doc_id)) for doc_id in range(400)])
    model = train_quality_model(
        docs, make_df(spark, [(n, int(n % 4 > 0)) for n in range(200)], RATINGS_SCHEMA)
    )
    selected_ids = {
        row.doc_id
        for row in select_documents(docs.filter("doc_id >= 200"), model, 1).collect()
    }
    assert selected_ids == {n for n in range(200, 400) if n % 4}


@pytest.mark.parametrize(
    ("ratings", "expected"),
    [
        ([], (None, 1.0, True)),
        ([(1, 3)], (3.0, 1.0, True)),
        ([(1, 0), (2, 0)], (0.0, 0.0, False)),
    ],
)
def test_fewer_than_two_grades_predicts_constant_and_rejects_blank_texts(
    spark, docs, ratings, expected
):
    model = train_quality_model(docs, make_df(spark, ratings, RATINGS_SCHEMA))
    graded = grade_documents(
        documents(spark, [(1, "words"), (2, None), (3, " \n")]), model, min_grade=2
    )
    expected_blank = (expected[0], 0, False)
    assert collect_rows(graded.drop("text")) == [
        (1, *expected),
        (2, *expected_blank),
        (3, *expected_blank),
    ]


def test_retains_all_features_with_sufficient_support(spark):
    vocabularies = [" ".join(f"{prefix}{i:x}" for i in range(3000)) for prefix in "gh"]
    docs = documents(spark, [(n, f"{vocabularies[n % 2]} only{n}") for n in range(40)])
    model = train_quality_model(
        docs, make_df(spark, [(n, n % 2) for n in range(40)], RATINGS_SCHEMA), penalty=0
    )
    assert len(model.features) >= 6000


def test_scores_match_manual_calculation_for_word_stem_and_ratio_features(spark):
    def hash_feature(word, is_stem=False):
        hashed = TokenizedTexts([word]).hashes()
        return int((~hashed if is_stem else hashed)[0] >> 16)

    # Features: a word, a repeated word, a four-letter stem, and over 10% digits (the last ratio's third threshold).
    weights = {
        hash_feature(b"good"): 1.5,
        hash_feature(b"bad") ^ 0x5555_5555_5555: -2,
        hash_feature(b"help", True): 0.25,
    }
    weights[3 * 7 + 2] = -0.5
    features, values = map(np.array, zip(*sorted(weights.items())))
    model = QualityModel(np.array([1, 2, 5]), np.array([-1.0, 0.5]), features, values)
    scores = {
        "Good, good!": 1.5,
        "bad": 0,
        "bad BAD helpful": -1.75,
        "help": 0,
        "good 12": 1.0,
    }
    graded = grade_documents(
        documents(spark, enumerate(scores)), model, min_grade=3
    ).collect()
    for row in graded:
        p_at_least_2, p_at_least_5 = (
            1 / (1 + math.exp(threshold - scores[row.text]))
            for threshold in (-1.0, 0.5)
        )
        assert row.expected_grade == pytest.approx(
            1 * (1 - p_at_least_2)
            + 2 * (p_at_least_2 - p_at_least_5)
            + 5 * p_at_least_5
        )
        assert (row.tail_probability, row.kept) == (
            pytest.approx(p_at_least_5),
            p_at_least_5 >= 0.5,
        )
