"""Test suffix-array and chunk-based passage deduplication against a brute-force sliding-window reference."""

from __future__ import annotations

import math
import random
import re
from itertools import groupby
from os.path import commonprefix

import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import NO_COALESCE_CONF, get_final_plan
from tillroll.llm.chunking import chunk_texts, remove_repeated_chunks
from tillroll.llm.suffix_array import _sample_suffixes, remove_repeated_passages
from tillroll.session import overriding

DEDUP_METHODS = [remove_repeated_passages, remove_repeated_chunks]
SMALL_BATCHES_CONF = NO_COALESCE_CONF | {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7"
}


def split_words(text):
    return tuple((text or "").encode().split())


def reference_passage_dedup(rows, min_words):
    """Return each row's ID and words, excluding windows that also occur in a document with a smaller ID."""
    ranked = [
        (math.inf if doc_id is None else doc_id, doc_id, split_words(text))
        for doc_id, text in rows
    ]
    first_seen, deduplicated = {}, []
    for rank, doc_id, words in sorted(ranked, key=lambda row: row[0]):
        starts = range(len(words) - min_words + 1)
        duplicate_starts = [
            start
            for start in starts
            if first_seen.setdefault(words[start : start + min_words], rank) < rank
        ]
        removed = {
            start + offset for start in duplicate_starts for offset in range(min_words)
        }
        deduplicated.append(
            (
                doc_id,
                tuple(word for pos, word in enumerate(words) if pos not in removed),
            )
        )
    return sorted(deduplicated, key=repr)


def check(result_df, rows, min_words):
    actual = result_df.collect()
    assert sorted(
        ((row.doc_id, split_words(row.text)) for row in actual), key=repr
    ) == reference_passage_dedup(rows, min_words)
    return actual


def make_repeated_passage_rows():
    """Build rows with passages below, at and above the minimum length at varying positions, plus a hot passage."""
    rows = []
    for i, length in enumerate([20, 49, 50, 51, 52, 60, 75, 120, 400]):
        passage = generate_text(f"passage {i}", length)
        for copy, (prefix_len, suffix_len) in enumerate(
            [(30, 30), (0, 41), (17, 0), (0, 0)]
        ):
            prefix = generate_text((i, copy), prefix_len)
            suffix = generate_text((copy, i, 1), suffix_len)
            parts = [prefix, f"<{copy}", passage, f"{copy}>", suffix]
            text = " ".join(parts[0 if prefix_len else 2 : 5 if suffix_len else 3])
            rows.append(
                (10 * i + copy, text.replace(". ", ".\n\n") if copy == 2 else text)
            )
    rows += [
        (
            200 + n,
            f"{generate_text(-n, n)} [{n} {generate_text('hot', 70)} {n}] {generate_text(n + 0.5, 9)}",
        )
        for n in range(60)
    ]
    return [
        *rows,
        (300, f"{generate_text('own', 80)} {generate_text('own', 80)}"),
        (None, generate_text("hot", 70)),
        *EDGE_CASE_ROWS,
    ]


@pytest.mark.parametrize("method", DEDUP_METHODS)
def test_removes_duplicate_passages_and_preserves_other_text(spark, method):
    rows = make_repeated_passage_rows()
    with overriding(spark, SMALL_BATCHES_CONF):
        actual = check(
            method(documents(spark, rows).selectExpr("*", "text AS old")), rows, 50
        )
    assert sum(row.removed_words > 0 for row in actual) == 7 * 3 + 59 + 1
    for row in actual:
        text = row.old
        for start, end in reversed(row.removed_spans):
            text = text[:start] + text[end:]
        assert row.text == text
        assert row.removed_words == len(split_words(row.old)) - len(
            split_words(row.text)
        )


@pytest.mark.parametrize("method", DEDUP_METHODS)
def test_removes_passage_when_boundary_chunks_match_unrelated_earlier_documents(
    spark, method
):
    rows = []
    for i in range(20):
        words = generate_text(f"passage {i}", 53).split()
        parts = [words[:22], words[-22:], words, words]
        for doc_id, part in enumerate(parts, start=10 * i):
            passage = (" \n\n" if doc_id % 20 == 3 else " ").join(part)
            rows.append(
                (
                    doc_id,
                    f"{generate_text(doc_id, 30)} <{doc_id} {passage} {doc_id}> {generate_text(~doc_id, 30)}",
                )
            )
    with overriding(spark, SMALL_BATCHES_CONF):
        actual = check(method(documents(spark, rows)), rows, 50)
    assert [row.removed_words for row in actual if row.removed_words] == [53] * 20


def test_chunk_dedup_removes_passage_concatenated_from_multiple_documents(spark):
    first = generate_text("one piece", 40)
    second = generate_text("other piece", 40)
    rows = [
        (1, f"<1 {first} 1>"),
        (2, f"<2 {second} 2>"),
        (3, f"<3 {first} {second} 3>"),
    ]
    actual = remove_repeated_chunks(documents(spark, rows)).collect()
    assert {(row.doc_id, row.text) for row in actual} == {*rows[:2], (3, "<3 3>")}


def reference_chunk_dedup(texts, min_words):
    """Yield each text's words after removing long runs of chunks seen in earlier texts.

    Runs are extended over adjacent words that match the source text before the minimum length is applied.
    """
    first_seen = {}
    for doc_index, text in enumerate(texts):
        words, covered = split_words(text), set()
        chunks = chunk_texts([text.encode()], 4, min_words).to_pylist()[0]
        sources = [
            (chunk, *first_seen.setdefault(chunk["digest"], (doc_index, chunk, words)))
            for chunk in chunks
        ]
        for run in (
            list(run)
            for is_duplicate, run in groupby(sources, lambda s: s[1] < doc_index)
            if is_duplicate
        ):
            (first_chunk, _, first_source, left_words), (
                last_chunk,
                _,
                last_source,
                right_words,
            ) = (run[0], run[-1])
            left = commonprefix(
                [
                    words[: first_chunk["start"]][::-1],
                    left_words[: first_source["start"]][::-1],
                ]
            )[:min_words]
            right = commonprefix(
                [words[last_chunk["end"] :], right_words[last_source["end"] :]]
            )[:min_words]
            covered.update(
                range(first_chunk["start"] - len(left), last_chunk["end"] + len(right))
            )
        spans = (
            list(run) for _, run in groupby(range(len(words)), covered.__contains__)
        )
        yield tuple(
            words[pos]
            for run in spans
            for pos in run
            if len(run) < min_words or pos not in covered
        )


def test_chunk_dedup_matches_reference_on_concatenated_passages(spark):
    rng = random.Random(7)
    fragments = [generate_text(("piece", i), rng.randint(8, 45)) for i in range(240)]
    texts = [f"<{i} {fragment} {i}>" for i, fragment in enumerate(fragments)]
    texts += [f"[{i} {' '.join(fragments[i::80])} {i}]" for i in range(80)]
    actual = sorted(
        remove_repeated_chunks(documents(spark, enumerate(texts))).collect()
    )
    assert [split_words(row.text) for row in actual] == list(
        reference_chunk_dedup(texts, 50)
    )
    assert 20 < sum(row.removed_words > 0 for row in actual) < 80


@pytest.mark.parametrize("method", DEDUP_METHODS)
def test_overlapping_hot_passages_match_reference(spark, method):
    rng = random.Random(3)
    words = generate_text("crowded", 150).split()
    starts = [rng.choice([0, 0, 30, rng.randrange(90)]) for _ in range(200)]
    rows = [
        (n, f"<{n} {' '.join(words[start : start + 60])} {n}>")
        for n, start in enumerate(starts)
    ]
    rows += [(-1, " ".join(words)), *[rows[0]] * 30]
    check(method(documents(spark, rows)), rows, 50)


@pytest.mark.parametrize("method", DEDUP_METHODS)
def test_removes_periodic_runs_of_different_lengths(spark, method):
    phrases = ["and", "buy now", "one two three", "a b c d"]
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 20)} <{doc_id} {f'{phrase} ' * repeats}{doc_id}>",
        )
        for i, phrase in enumerate(phrases)
        for doc_id, repeats in enumerate([11, 400, 170, 93], start=10 * i)
    ]
    actual = check(method(documents(spark, rows)), rows, 50)
    assert {row.doc_id for row in actual if row.removed_words} == {
        n for n, _ in rows if n % 10 > 1
    }


@pytest.mark.parametrize("method", DEDUP_METHODS)
def test_removes_periodic_run_when_earlier_run_is_just_above_minimum_length(
    spark, method
):
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 20)} <{doc_id} {' '.join((phrase.split() * length)[:length])} {doc_id}>",
        )
        for i, phrase in enumerate(["a", "spam", "buy now", "one two three"])
        for doc_id, length in enumerate([52, 135, 50, 49], start=10 * i)
    ]
    actual = check(method(documents(spark, rows)), rows, 50)
    assert (
        sorted(row.removed_words for row in actual if row.removed_words)
        == [50] * 4 + [135] * 4
    )


def test_samples_one_suffix_per_periodic_run_regardless_of_length():
    texts = [b"spam " * 5000, b"spam " * 70, b"buy now " * 900, b"short"]
    batch = pa.record_batch({"doc": [1, 2, 3, 4], "version": [0] * 4, "text": texts})
    spans = _sample_suffixes(batch, 50).select(["doc", "start", "end"]).to_pydict()
    assert spans == {"doc": [1, 2, 3], "start": [0, 0, 0], "end": [5000, 70, 1800]}


@pytest.mark.parametrize("length", [1, 9, 12])
def test_suffix_array_is_exact_for_heavily_overlapping_matches(spark, length):
    rng = random.Random(length)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randint(0, 60)))) for n in range(80)]
    check(remove_repeated_passages(documents(spark, rows), length), rows, length)


@pytest.mark.parametrize("method", DEDUP_METHODS)
def test_texts_are_shuffled_only_once(spark, tmp_path, method):
    documents(spark, make_repeated_passage_rows()).write.parquet(str(tmp_path / "docs"))
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_final_plan(method(spark.read.parquet(str(tmp_path / "docs"))))
    assert (
        len(set(re.findall("FileScan.*text:.*", plan))) == 1
        and "ReusedExchange" in plan
    )
