"""Repeated passage removal using a sparse word-level suffix array (based on Grabowski and Raniszewski, 2017).

Only suffixes that start at a minimiser are sampled, about one in thirteen. Sampling depends only on content,
so every copy of a passage samples the same suffixes. As in prefix doubling, suffixes are sorted by fixed-size
keys instead of by their words: first the hash of the leading words (``head``), then the hash of the context
to the left and right (``name``). Adjacent suffixes in that order are then compared:

- if both hashes are equal, the match covers the whole context, and the later document holds a duplicate;
- if only the first is equal, the match ends somewhere in the context. It is extended left and right
  word by word, by hashing each minimum-length window that contains the start of the suffix.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, struct

from tillroll.llm.documents import KEY_COLUMNS, shuffle_hash_join, add_document_key
from tillroll.llm.passages import remove_passages, hashed_windows, salted_places
from tillroll.llm.words import TokenizedTexts, rebatch_by_text_size
from tillroll.operators.joins import attach
from tillroll.workspace import materialize

_POSITION_SCHEMA = "doc long, version long, start int, end int"


def _sample_suffixes(block: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    """Sample the suffixes at minimisers. Periodic text has one per repeat, and these are merged into one context."""
    words = TokenizedTexts(block["text"].to_pylist())
    head_hashes, starts, ends = words.minimisers((min_words + 1) // 2, min_words)
    is_run_start = np.ones(len(head_hashes), bool)
    is_run_start[1:] = (head_hashes[1:] != head_hashes[:-1]) | (starts[1:] >= ends[:-1])
    head_hashes = head_hashes[is_run_start]
    starts = starts[is_run_start]
    ends = ends[np.roll(is_run_start, -1)]
    doc_indices = words.owner[starts]
    return pa.record_batch(
        {
            **{name: block[name].take(doc_indices) for name in KEY_COLUMNS},
            "start": (starts - words.first[doc_indices]).astype(np.int32),
            "end": (ends - words.first[doc_indices]).astype(np.int32),
            "name": words.run_hashes(starts, ends).view(np.int64),
            "head": head_hashes.view(np.int64),
        }
    )


def _compare_neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the sorted suffixes that match another, with ``whole`` set if an earlier document has the same context.

    Suffixes at a batch boundary may have a neighbour in another batch, so they are treated as partial matches.
    No task therefore needs all suffixes of a frequent passage, and partition boundaries do not affect the result.
    """
    for batch in filter(len, batches):
        head_hash, context_hash, doc = (
            batch[column].to_numpy() for column in ("head", "name", "doc")
        )
        is_new_head = np.append(True, head_hash[1:] != head_hash[:-1])
        is_new_context = is_new_head | np.append(
            True, context_hash[1:] != context_hash[:-1]
        )
        is_full_match = doc > doc[is_new_context][np.cumsum(is_new_context) - 1]
        group = np.cumsum(is_new_head) - 1
        needs_extension = np.bincount(group[is_new_context]) > 1
        needs_extension[[0, -1]] = True
        flagged = batch.drop_columns(["name", "head"]).append_column(
            "whole", pa.array(is_full_match)
        )
        yield flagged.filter(is_full_match | needs_extension[group])


def _hash_extension_windows(
    batches: Iterable[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    return (hashed_windows(block, min_words) for block in rebatch_by_text_size(batches))


def remove_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove every passage of at least ``min_words`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly; the whitespace between them may differ. The first
    document containing a passage keeps all its occurrences. Every row is returned, with the updated ``text``
    (null stays null), ``removed_words``, and ``removed_spans`` as character offsets into the original text.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    texts = add_document_key(docs)
    sample_suffixes = partial(
        salted_places, find=partial(_sample_suffixes, min_words=min_words), by="head"
    )
    suffixes = texts.drop("row").mapInArrow(
        sample_suffixes, f"{_POSITION_SCHEMA}, name long, head long, salt long"
    )
    # The sort keys are hashes, so order across partitions is irrelevant and no range-partition sampling is needed.
    partitioned = suffixes.repartition("head", "salt").drop("salt")
    suffix_array = partitioned.sortWithinPartitions("head", "name", "doc")
    matches = materialize(
        suffix_array.mapInArrow(
            _compare_neighbours, f"{_POSITION_SCHEMA}, whole boolean"
        ),
        "matches",
    )

    span = struct("start", "end")
    partial_matches = (
        matches.filter(~col("whole"))
        .groupBy(*KEY_COLUMNS)
        .agg(collect_set(span).alias("spans"))
    )
    windows = shuffle_hash_join(texts, partial_matches, "inner").mapInArrow(
        partial(_hash_extension_windows, min_words=min_words),
        f"{_POSITION_SCHEMA}, digest long",
    )
    doc_ranges = windows.groupBy("digest").agg(
        F.min("doc").alias("first"), F.max("doc").alias("last")
    )
    shared_digests = doc_ranges.filter(col("first") < col("last")).drop("last")
    extended = attach(windows, shared_digests, "digest").filter(
        col("doc") > col("first")
    )

    duplicates = (
        matches.filter("whole")
        .select(*KEY_COLUMNS, "start", "end")
        .union(extended.select(*KEY_COLUMNS, "start", "end"))
    )
    spans_by_doc = duplicates.groupBy(*KEY_COLUMNS).agg(
        collect_set(span).alias("marks")
    )
    return remove_passages(
        docs,
        texts,
        spans_by_doc,
        lambda _, spans: [(s["start"], s["end"]) for s in spans],
    )
