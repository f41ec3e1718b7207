"""Small test corpora. All text, including the toxic examples, is synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string"
TOXIC_WORDS = ["blockhead", "nitwit", "dunce"]

_SYLLABLES = ["th", "er", "on", "an", "re", "he", "in", "ed", "nd", "ha", "ä", "ción"]
_FUNCTION_WORDS = ["the", "of", "and", "to", "with"]


def generate_text(seed: object, num_words: int) -> str:
    """Generate deterministic text from synthetic words and function words, in 12-word sentences."""
    rng = random.Random(str(seed))

    def generate_word(index: int) -> str:
        synthetic_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        return (
            rng.choice(_FUNCTION_WORDS) if rng.random() < 0.2 else synthetic_word
        ) + "." * (index % 12 == 11)

    return " ".join(generate_word(index) for index in range(num_words))


def documents(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    return make_df(spark, rows, DOCUMENTS_SCHEMA).repartition(num_partitions)


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


# Covers nulls, blank texts, special characters, a very long word, a duplicate row and an id with two texts.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c"),
    (903, "One"),
    (904, "ÄRGER im Büro \x00 \x01 \x1c İ \U0001f34e é <|endoftext|>"),
    (905, "x" * 70_000),
    (906, generate_text("twice", 70)),
    (906, generate_text("twice", 70)),
    (907, generate_text("one text", 60)),
    (907, generate_text("another text", 60)),
    (-5, "la " * 200),
    (2**63 - 1, generate_text("greatest id", 80)),
    (None, generate_text("no id", 80)),
    (None, None),
]
