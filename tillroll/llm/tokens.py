"""Encode whole texts to token ids with a tokenizer from the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillroll.llm.words import build_list_array, counts_to_offsets

# Each worker caches the token ids of the first this many distinct words it sees, which takes about 25 MB.
REMEMBERED_WORDS = 800_000
WORDS_PER_CALL = 256

_MARK = "\x01"
_PROBE = "It's 12 o'clock,\tÄrger\n\nend. x ́y  <b>"


class Encoder:
    """Encodes texts to token ids without adding special tokens.

    If the tokenizer discards whitespace and never merges across it, texts are encoded word by word and
    only cache misses are tokenized. This is several times faster and produces the same ids.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        text_ids, *per_word_ids = self._each([_PROBE, *_PROBE.split()]).to_pylist()
        self._mark = self._each([_MARK]).flatten().to_pylist()
        self._by_word = text_ids == sum(per_word_ids, []) and len(self._mark) == 1
        self._words, self._ids = pa.array([], pa.string()), self._each([])

    def _each(self, texts: list[str]) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))

    def _of_words(self, words: list[str]) -> pa.ListArray:
        """Encode words as one delimited string, or individually if any word produces the delimiter token."""
        ids = self._each([f" {_MARK} ".join([*words, ""])]).flatten().to_numpy()
        delimiter_positions = np.flatnonzero(ids == self._mark[0])
        if len(delimiter_positions) != len(words):
            return self._each(words)
        return build_list_array(
            np.diff(delimiter_positions, prepend=-1) - 1,
            np.delete(ids, delimiter_positions),
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each text's start offset. ``texts`` must not contain nulls."""
        if not self._by_word:
            encoded = pa.concat_arrays(
                [self._each([text]) for text in texts.to_pylist()]
            )
            return encoded.flatten().to_numpy(), encoded.offsets.to_numpy()
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays(
            [self._words, word_lists.flatten()]
        ).dictionary_encode()
        new_words = dict_encoded.dictionary[num_cached:]
        batches = (
            new_words[start : start + WORDS_PER_CALL]
            for start in range(0, len(new_words), WORDS_PER_CALL)
        )
        ids = pa.concat_arrays(
            [self._ids, *(self._of_words(words.to_pylist()) for words in batches)]
        )
        self._words, self._ids = (
            dict_encoded.dictionary[:REMEMBERED_WORDS],
            ids[:REMEMBERED_WORDS],
        )
        per_word_ids = ids.take(dict_encoded.indices[num_cached:])
        word_offsets = counts_to_offsets(word_lists.value_lengths().to_numpy())
        return (
            per_word_ids.flatten().to_numpy(),
            per_word_ids.offsets.to_numpy()[word_offsets],
        )


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[], Encoder]:
    """Broadcast a tokenizer and return a getter for the per-worker encoder. Only the driver needs the file."""
    with open(tokenizer_file, encoding="utf-8") as file:
        broadcast = spark.sparkContext.broadcast({"definition": file.read()})

    def get_encoder() -> Encoder:
        # Workers reuse a broadcast value across tasks, so storing the encoder in it preserves the word cache.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
        return broadcast.value["encoder"]

    return get_encoder
