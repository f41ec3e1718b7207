"""Helpers shared by both passage deduplication methods: grouping matching occurrences and removing spans."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillroll.llm.documents import (
    MAX_LONG,
    KEY_COLUMNS,
    shuffle_hash_join,
    restore_columns,
)
from tillroll.llm.words import (
    TokenizedTexts,
    rebatch_by_text_size,
    ranges,
    slice_texts_by_size,
)

Span = tuple[int, int]

# Maps one tokenized text and the marks an operator found for it to the word spans to remove.
SpanFinder = Callable[[TokenizedTexts, list[dict]], Iterable[Span]]

# To limit skew, only a few occurrences of each hash per split are grouped with those from other splits.
SPLIT_BYTES = 16 << 20
HOT_KEY_THRESHOLD = 8

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_REMOVAL_SCHEMA = (
    "text binary, removed_words long, removed_spans array<struct<start: int, end: int>>"
)


def _deduplicate_documents(batch: pa.RecordBatch) -> pa.RecordBatch:
    _, unique_indices = np.unique(
        np.stack([batch[name].to_numpy() for name in KEY_COLUMNS]),
        axis=1,
        return_index=True,
    )
    return batch.take(unique_indices) if len(unique_indices) < len(batch) else batch


def salted_places(
    batches: Iterable[pa.RecordBatch],
    find: Callable[[pa.RecordBatch], pa.RecordBatch],
    by: str,
) -> Iterator[pa.RecordBatch]:
    """Yield the occurrences ``find`` returns for each block of texts, adding a ``salt`` to group on with ``by``.

    The salt is 0 except for hot keys, which many documents in a split share. Their occurrences get a separate
    salt, and only those in the first document are also emitted with salt 0. This keeps groups from growing
    with a passage's frequency, while every repeated occurrence is still grouped with an earlier one. The
    input order must be deterministic.
    """
    for batch in map(_deduplicate_documents, batches):
        for split in slice_texts_by_size(batch["text"], SPLIT_BYTES):
            occurrences = pa.concat_batches(
                [find(block) for block in rebatch_by_text_size([batch[split]])]
            )
            keys, group_ids = np.unique(occurrences[by].to_numpy(), return_inverse=True)
            doc_ids = occurrences["doc"].to_numpy()
            first_doc_ids = np.full(len(keys), MAX_LONG)
            np.minimum.at(first_doc_ids, group_ids, doc_ids)
            is_later = doc_ids > first_doc_ids[group_ids]
            is_hot = (
                np.bincount(group_ids[is_later], minlength=len(keys))
                > HOT_KEY_THRESHOLD
            )[group_ids]
            yield occurrences.append_column(
                "salt", pa.array(np.zeros_like(doc_ids))
            ).filter(~(is_hot & is_later))
            yield occurrences.append_column(
                "salt", pa.array(first_doc_ids[group_ids] << 1 | 1)
            ).filter(is_hot)


def hashed_windows(block: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    """Return the position and hash of every window in the given spans, which may overlap or overrun a text.

    Identical overlapping windows, as in periodic text, are kept or removed together, so they are merged
    into one occurrence.
    """
    words = TokenizedTexts(block["text"].to_pylist())
    spans = block["spans"]
    text_indices = np.repeat(np.arange(len(block)), spans.value_lengths().to_numpy())
    starts, ends = (
        pc.struct_field(spans.flatten(), field).to_numpy() for field in ("start", "end")
    )
    counts = np.minimum(ends, words.counts[text_indices]) - starts - min_words + 1
    windows = np.unique(ranges(words.first[text_indices] + starts, counts))
    digests = words.run_hashes(windows, windows + min_words).view(np.int64)
    order = np.argsort(digests, kind="stable")
    windows, digests = windows[order], digests[order]
    is_run_start = np.ones(len(windows), bool)
    is_run_start[1:] = (np.diff(digests) != 0) | (np.diff(windows) >= min_words)
    text_indices = words.owner[windows[is_run_start]]
    return pa.record_batch(
        {
            **{name: block[name].take(text_indices) for name in KEY_COLUMNS},
            "start": (windows[is_run_start] - words.first[text_indices]).astype(
                np.int32
            ),
            "end": (
                windows[np.roll(is_run_start, -1)]
                + min_words
                - words.first[text_indices]
            ).astype(np.int32),
            "digest": digests[is_run_start],
        }
    )


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Sort the spans and merge those that overlap or are adjacent."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _remove_spans(
    text: bytes, words: TokenizedTexts, spans: list[Span]
) -> tuple[bytes, int, list[Span]]:
    """Remove word spans and the whitespace after them. Return the text, removed word count and character spans."""
    segments = []
    char_spans = []
    byte_offset = 0
    char_offset = 0
    for start, end in spans:
        byte_start = words.starts[start]
        byte_end = words.starts[end] if end < len(words) else len(text)
        segments.append(text[byte_offset:byte_start])
        char_start = char_offset + len(segments[-1].decode(errors="replace"))
        char_offset = char_start + len(
            text[byte_start:byte_end].decode(errors="replace")
        )
        char_spans.append((char_start, char_offset))
        byte_offset = byte_end
    return (
        b"".join([*segments, text[byte_offset:]]),
        sum(end - start for start, end in spans),
        char_spans,
    )


def _remove_spans_in_batches(
    batches: Iterable[pa.RecordBatch], find_spans: SpanFinder
) -> Iterator[pa.RecordBatch]:
    for block in rebatch_by_text_size(batches):
        results = []
        for text, marks in zip(block["text"].to_pylist(), block["marks"].to_pylist()):
            if marks:
                words = TokenizedTexts([text])
                results.append(
                    _remove_spans(text, words, merge_spans(find_spans(words, marks)))
                )
            else:
                results.append((text, 0, []))
        texts, counts, spans = zip(*results)
        yield pa.record_batch(
            {
                "row": block["row"],
                "text": pa.array(texts, pa.binary()),
                "removed_words": pa.array(counts, pa.int64()),
                "removed_spans": pa.array(spans, _SPANS_TYPE),
            }
        )


def remove_passages(
    docs: DataFrame, texts: DataFrame, marks: DataFrame, find_spans: SpanFinder
) -> DataFrame:
    """Remove the marked passages from the ``text`` of ``docs``, and add ``removed_words`` and ``removed_spans``.

    ``texts`` is ``keyed(docs)``, and ``marks`` holds a ``marks`` array column for a subset of its keys.
    """
    schema = StructType([texts.schema["row"], *StructType.fromDDL(_REMOVAL_SCHEMA)])
    cleaned = shuffle_hash_join(texts, marks).mapInArrow(
        partial(_remove_spans_in_batches, find_spans=find_spans), schema
    )
    return restore_columns(
        cleaned,
        docs,
        removed_words=col("removed_words"),
        removed_spans=col("removed_spans"),
    )
