"""Test text statistics against a pure Python reference, and each quality rule on a text that violates it."""

from __future__ import annotations

import random
import re
from collections import Counter

from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import get_final_plan, normalize_rows, collect_rows
from tillroll.llm.quality_rules import Rule, apply_rules

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)


def reference_counts(doc_id, text):
    words, text = re.findall(WORD_PATTERN, text or ""), text or ""
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for i in range(3)
    }
    n_symbols, n_dup_lines = len(re.findall("[#*$%&|<>]", text)), len(lines) - len(
        set(lines)
    )
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines),
        n_dup_lines,
        len(repeated_positions),
    )


def test_counts_match_reference(spark):
    rng, fragments = random.Random(7), [
        "a ",
        "a ",
        "b ",
        "ab",
        "A\n",
        "\n",
        "\r\n",
        "#|",
        " ",
        "\U0001f34e ",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 40)))) for n in range(300)
    ]
    rows += [
        (400, "a a a"),
        (401, "a a a a"),
        (402, generate_text(1, 150_000)),
        *EDGE_CASE_ROWS,
    ]
    actual = collect_rows(apply_rules(documents(spark, rows)), *COUNT_COLUMNS)
    assert actual == normalize_rows(reference_counts(*row) for row in rows)


def test_each_rule_rejects_only_the_text_that_violates_it(spark):
    lines = [generate_text(n, 12) for n in range(10)]
    texts_by_rule = {
        "": "\n".join(lines),
        "too_short": generate_text(1, 49),
        "repeated_phrases": f"{generate_text(2, 30)} {generate_text(2, 30)}",
        "word_length": " ".join(f"the {'long' * 9}{n}" for n in range(40)),
        "symbols": generate_text(3, 100).replace(".", "##"),
        "few_stop_words": " ".join(f"key{n}" for n in range(60)),
        "repeated_lines": "\n".join(f"{line}\nMenu" for line in lines),
        "bullet_lines": "\n".join(f" • {line}" for line in lines),
        "ellipsis_lines": "\n".join(f"{line}.. " for line in lines),
    }
    actual = (
        apply_rules(documents(spark, enumerate(texts_by_rule.values())))
        .orderBy("doc_id")
        .collect()
    )
    assert [(",".join(row.broken_rules), row.kept) for row in actual] == [
        (name, not name) for name in texts_by_rule
    ]


def test_bounds_are_inclusive_and_zero_denominator_passes(spark):
    rules = [Rule("symbols", "n_symbols", per="n_words", least=0.25, most=0.5)]
    docs = documents(spark, enumerate(["a# b", "a# b c d", "a# b# c", "a", None]))
    assert collect_rows(apply_rules(docs, rules).filter("kept"), "doc_id") == [
        (0,),
        (1,),
        (4,),
    ]


def test_rules_are_evaluated_once_without_python_udfs_or_shuffle(spark):
    docs = spark.range(3).selectExpr(
        "id AS doc_id", "repeat('the word ', int(id)) AS text"
    )
    plan = get_final_plan(apply_rules(docs).filter("kept OR n_words > 1"))
    assert not re.search("Python|Arrow|Exchange", plan)
    assert sum("split(" in line for line in plan.splitlines()) == 1


def test_too_long_rule_triggers_one_word_over_the_limit(spark):
    actual = apply_rules(
        documents(
            spark, [(extra, generate_text("long", 100_000 + extra)) for extra in (0, 1)]
        )
    )
    assert collect_rows(actual, "doc_id", "broken_rules") == [
        (0, ()),
        (1, ("too_long",)),
    ]
