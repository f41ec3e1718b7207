"""Test winnowing-based decontamination against a brute-force sliding-window search."""

from __future__ import annotations

import random
import re

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import make_df, normalize_rows, collect_rows
from tillroll.llm import filters
from tillroll.llm.decontamination import find_benchmark_overlaps, drop_contaminated

BENCHMARK_SCHEMA = "item_id long, text string"


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_overlap(doc_id, text, items):
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        length = min(len(item_words := split_words(item_text)), 10)
        ngrams = {
            tuple(item_words[start : start + length])
            for start in range(len(item_words) - length + 1)
            if item_words
        }
        for start in range(len(words)):
            if tuple(words[start : start + length]) in ngrams:
                hit_positions.update(range(start, start + length))
                matched_ids.add(item_id)
    boundaries = sorted(hit_positions ^ {pos + 1 for pos in hit_positions})
    spans = list(zip(boundaries[::2], boundaries[1::2]))
    return (
        doc_id,
        len(words),
        len(hit_positions),
        spans,
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


def planted():
    rng = random.Random(4)
    long_item = generate_text("item", 40).split()
    items = [
        (2, " ".join(long_item)),
        (10, " ".join(long_item[20:])),
        (10, " ".join(long_item[20:])),
        (3, "Büro? im ÄRGER"),
    ]
    items += [
        (4, "Seven short words stand in this item"),
        (5, "ONE"),
        (6, "?!"),
        (7, None),
        (None, "la la"),
    ]
    items += [
        (20 + n, " ".join(rng.choices("ab", k=rng.randint(8, 14)))) for n in range(6)
    ]
    rows = [
        (
            n,
            f"{generate_text(n, 15)} {', '.join(long_item[n : 2 * n])}\n{generate_text(-n, 5)}",
        )
        for n in range(7, 22)
    ]
    rows += [(30 + n, " ".join(rng.choices("ab", k=150))) for n in range(8)]
    rows += [
        (50, "SEVEN short-words stand in this item_x"),
        (51, "seven short words stand in this"),
    ]
    return [*rows, *EDGE_CASE_ROWS], items


@pytest.mark.parametrize(("gram", "filter_bits"), [(5, 1 << 28), (1, 64), (10, 64)])
def test_overlaps_match_brute_force(spark, monkeypatch, gram, filter_bits):
    monkeypatch.setattr(filters, "MAX_FILTER_BITS", filter_bits)
    rows, items = planted()
    actual = find_benchmark_overlaps(
        documents(spark, rows), make_df(spark, items, BENCHMARK_SCHEMA), gram=gram
    )
    assert collect_rows(actual) == normalize_rows(
        reference_overlap(*row, items) for row in rows
    )


def test_only_contaminated_rows_are_dropped(spark):
    rows, items = planted()
    clean_rows = [row for row in rows if not reference_overlap(*row, items)[2]]
    assert 5 < len(clean_rows) < len(rows) - 5
    actual = drop_contaminated(
        documents(spark, rows), make_df(spark, items, BENCHMARK_SCHEMA)
    )
    assert collect_rows(actual) == normalize_rows(clean_rows)


def test_empty_benchmark_has_no_overlaps(spark):
    actual = find_benchmark_overlaps(
        documents(spark, [(1, "some words")]), make_df(spark, [], BENCHMARK_SCHEMA)
    )
    assert collect_rows(actual) == [(1, 2, 0, (), ())]


def test_prompt_shared_by_all_items_does_not_cause_join_explosion(spark):
    prompt = "answer the following question with a single word and nothing else"
    items = spark.range(10_000).selectExpr(
        "id AS item_id", f"concat('{prompt} ', id) AS text"
    )
    docs = spark.range(20).selectExpr(
        "id AS doc_id", f"repeat('{prompt} x ', 2000) AS text"
    )
    actual = find_benchmark_overlaps(docs, items).selectExpr("n_hit", "size(item_ids)")
    assert collect_rows(actual) == [(22_000, 10_000)] * 20
