"""Heuristic quality rules (based on Rae et al., 2021), compiled into a single projection of Spark expressions.

Each text is tokenized once, and no shuffle is needed. Words are delimited by ASCII whitespace.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    flatten,
    get,
    inline,
    length,
    lit,
    lower,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tillroll.llm.documents import let, quoted

SYMBOLS = "#*$%&|<>"

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    *"the be to of and that have with a in is it for on was as".split(),
    *"der die das und den des dem ist mit von zu im nicht ein eine für".split(),
    *"le la les de et un une du est que qui dans pour pas en".split(),
    *"el los las y del se por con para no una al".split(),
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_stop_words",
    "n_lines",
    "n_dup_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on one of ``COUNT_COLUMNS``, or on its ratio to another. A zero denominator passes."""

    name: str
    count: str
    per: str | None = None
    least: float | None = None
    most: float | None = None

    def is_broken(self, counts: Column) -> Column:
        value = (
            try_divide(counts[self.count], counts[self.per])
            if self.per
            else counts[self.count]
        )
        return coalesce(
            (value < lit(self.least)) | (value > lit(self.most)), lit(False)
        )


RULES = (
    Rule("too_short", "n_words", least=50),
    Rule("repeated_phrases", "n_repeat_words", per="n_words", most=0.5),
    Rule("too_long", "n_words", most=100_000),
    Rule("word_length", "word_chars", per="n_words", least=3, most=10),
    Rule("symbols", "n_symbols", per="n_words", most=0.1),
    Rule("few_stop_words", "n_stop_words", per="n_words", least=0.02),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", most=0.4),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", most=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", most=0.3),
)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by trigrams that occur more than once. Sorting makes duplicates adjacent."""

    def count_covered_words(sorted_trigrams: Column) -> Column:
        repeated = F.filter(
            sorted_trigrams,
            lambda trigram, index: (
                trigram["hash"] == get(sorted_trigrams, index - 1)["hash"]
            )
            | (trigram["hash"] == get(sorted_trigrams, index + 1)["hash"]),
        )
        positions = transform(
            repeated["start"], lambda start: array(start, start + 1, start + 2)
        )
        return size(array_distinct(flatten(positions)))

    def hash_trigram(start: Column) -> Column:
        digest = xxhash64(words[start], words[start + 1], words[start + 2])
        return struct(digest.alias("hash"), start.alias("start"))

    trigrams = transform(sequence(lit(0), size(words) - 3), hash_trigram)
    return when(
        size(words) > 3, let(sort_array(trigrams), count_covered_words)
    ).otherwise(0)


def _counts(
    text: Column, words: Column, lines: Column, stop_words: Sequence[str]
) -> Column:
    def count_matching_lines(pattern: str) -> Column:
        return size(F.filter(lines, lambda line: line.rlike(pattern)))

    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(f"[{SYMBOLS}]")),
        "n_stop_words": size(
            F.filter(words, lambda word: lower(word).isin(*stop_words))
        ),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": count_matching_lines(r"\A\s*+[-*•‣◦]"),
        "n_ellipsis_lines": count_matching_lines(r"(?:\.\.\.|…)\s*+\z"),
        "n_repeat_words": _count_repeated_words(words),
    }
    return struct(*(counts[name].cast("long").alias(name) for name in COUNT_COLUMNS))


def verdict(
    text: Column, rules: Sequence[Rule] = RULES, stop_words: Sequence[str] = STOP_WORDS
) -> Column:
    """Return a struct of the text's ``COUNT_COLUMNS``, the names of its ``broken_rules``, and a ``kept`` flag."""
    text = coalesce(text, lit(""))
    words = array_remove(split(text, r"[\x20\x09-\x0D]"), "")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = let(
        words,
        lambda words: let(lines, lambda lines: _counts(text, words, lines, stop_words)),
    )

    def evaluate_rules(counts: Column) -> Column:
        names = array(
            *(when(rule.is_broken(counts), rule.name) for rule in rules)
        ).cast("array<string>")
        broken_rules = array_compact(names)
        return counts.withField("broken_rules", broken_rules).withField(
            "kept", size(broken_rules) == 0
        )

    return let(counts, evaluate_rules)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add the fields of the ``verdict`` struct to every row.

    Blank lines are not counted. A null or empty text has all counts zero, so it fails ``too_short``.
    The default stop words cover English, German, French and Spanish; text in any other language, such as
    Polish, fails ``few_stop_words`` unless stop words for that language are provided.
    """
    new_columns = {*COUNT_COLUMNS, "broken_rules", "kept"}
    passthrough_columns = [
        quoted(name) for name in docs.columns if name.lower() not in new_columns
    ]
    # Emitting the struct from a generator evaluates it only once, even when filtering on one of its fields.
    return docs.select(
        *passthrough_columns, inline(array(verdict(col("text"), rules, stop_words)))
    )
