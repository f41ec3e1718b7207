"""Test naive Bayes language identification against an unhashed reference, using synthetic languages."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import documents
from tests.support import make_df, collect_rows
from tillroll.llm import language
from tillroll.llm.language import identify_languages, train_language_model

LABELLED_SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = {
    "aa": ["ta", "ka", "na", "ti"],
    "bb": ["at", "ak", "an", "ti"],
    "ru": ["да", "не", "ко", "ti"],
}


def generate_language_text(lang, seed, num_words):
    rng = random.Random(seed)
    return ", ".join(
        "".join(rng.choices(SYLLABLES[lang], k=3)).capitalize()
        for _ in range(num_words)
    )


def count_ngrams(text):
    normalized = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
    ngrams = (
        normalized[start : start + size]
        for size in (1, 2, 3)
        for start in range(len(normalized) - size + 1)
    )
    return Counter(ngram for ngram in ngrams if ngram != " ")


TRAINING_ROWS = [
    (n, generate_language_text(lang, n, 20), lang)
    for n, lang in enumerate(["aa", "aa", "bb", "ru"] * 10)
]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [(90, None, "xx"), (91, "unlabelled", None), (None, "", "aa")]
    return train_language_model(
        make_df(spark, TRAINING_ROWS + edge_cases, LABELLED_SCHEMA).repartition(3)
    )


def test_posteriors_match_unhashed_reference(spark, model):
    counts = {lang: Counter() for lang in SYLLABLES}
    for _, text, lang in TRAINING_ROWS:
        counts[lang] += count_ngrams(text)
    vocabulary = set().union(*counts.values())
    priors = {"aa": 21, "bb": 10, "ru": 10}

    def reference_prediction(text):
        joint = {
            lang: priors[lang]
            * math.prod(
                (
                    (lang_counts[ngram] + 0.5)
                    / (lang_counts.total() + 0.5 * len(vocabulary))
                )
                ** count
                for ngram, count in count_ngrams(text).items()
                if ngram in vocabulary
            )
            for lang, lang_counts in counts.items()
        }
        return max(joint, key=joint.get), pytest.approx(
            max(joint.values()) / sum(joint.values()), abs=1e-4
        )

    texts = ["ti", "Ti  ti!", "t", "an 12 na", "титi", "qqq"]
    actual = (
        identify_languages(documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.lang_pred, row.score) for row in actual] == [
        reference_prediction(text) for text in texts
    ]


def test_identifies_held_out_texts_without_truncation(spark, model):
    rows = [
        (n, generate_language_text(lang, 1000 + n, 8), lang)
        for n, lang in enumerate([*SYLLABLES] * 30)
    ]
    rows.append(
        (
            99,
            generate_language_text("aa", 1, 2000)
            + " "
            + generate_language_text("bb", 2, 200_000),
            "bb",
        )
    )
    assert (
        identify_languages(make_df(spark, rows, LABELLED_SCHEMA), model)
        .filter("lang_pred <> lang")
        .isEmpty()
    )


def test_language_is_undetermined_without_letters_or_training_data(spark, model):
    non_alpha_docs = documents(spark, enumerate([None, "", "12 + 3 = \U0001f34e\n"]))
    assert (
        collect_rows(identify_languages(non_alpha_docs, model), "lang_pred", "score")
        == [("und", 0)] * 3
    )
    empty_model = train_language_model(make_df(spark, [], LABELLED_SCHEMA))
    assert collect_rows(
        identify_languages(documents(spark, [(1, "ta")]), empty_model), "lang_pred"
    ) == [("und",)]


def test_raises_on_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(Exception, match="more than 2 languages"):
        train_language_model(make_df(spark, TRAINING_ROWS, LABELLED_SCHEMA))


def test_ties_are_broken_alphabetically(spark):
    tied_model = train_language_model(
        make_df(spark, [(1, "taka", "zz"), (2, "taka", "yy")], LABELLED_SCHEMA)
    )
    actual = identify_languages(documents(spark, [(3, "kata")]), tied_model)
    assert collect_rows(actual, "lang_pred", "score") == [("yy", 0.5)]
