"""Passage deduplication using content-defined chunking with a gear rolling hash (Xia et al., 2016).

A chunk boundary is placed before each word where the rolling hash is a local minimum. Boundaries depend
only on nearby bytes, so an insertion does not shift other boundaries, and copies of a passage produce the
same chunks. In repetitive text the minimum keeps recurring, so fixed-length chunks are used instead.
Chunks are deduplicated by digest: a chunk is a duplicate if it occurs in an earlier document.

Passages rarely align with chunk boundaries, so their edges are resolved with sliding windows of the minimum
length. A window's anchor is its first chunk determined entirely by the window's own words, and is therefore
the same in every copy. The windows that share an anchor form that chunk's context. If a context occurs in an
earlier document, all of it is a duplicate. If a chunk has several contexts, the windows in the first occurrence
of each are hashed and compared individually, as are all unanchored windows, such as those in repetitive text.

A passage may also be a concatenation of shorter ones. To detect these, each run of duplicate chunks is extended
with the words that also surround its boundary chunks in their first document, then checked for minimum length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    isnotnull,
    lag,
    lead,
    sort_array,
    struct,
    when,
)

from tillroll.llm.documents import KEY_COLUMNS, shuffle_hash_join, add_document_key
from tillroll.llm.passages import (
    Span,
    remove_passages,
    hashed_windows,
    merge_spans,
    salted_places,
)
from tillroll.llm.words import (
    TokenizedTexts,
    rebatch_by_text_size,
    build_list_array,
    splitmix64,
    sliding_minimum,
)
from tillroll.operators.joins import attach, union_all
from tillroll.workspace import materialize

# The hash has 16 bits and shifts by one bit per byte, so it depends only on the last 16 bytes.
GEAR_BITS = 16
GEAR_TABLE = splitmix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)

_CHUNKS_SCHEMA = (
    "doc long, version long, start int, end int, digest long, "
    "context_start int, context_end int, context long, loose boolean, salt long"
)
_WINDOWS_SCHEMA = "doc long, version long, start int, end int, digest long, salt long"
_MARGINS_SCHEMA = pa.schema(
    {"digest": pa.int64(), "before": pa.binary(), "after": pa.binary()}
)


def gear_hashes(data: bytes) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR_TABLE[byte]`` at every byte, doubling the window width on each pass."""
    hashes = GEAR_TABLE[np.frombuffer(data, np.uint8)]
    width = 1
    while width < GEAR_BITS:
        hashes[width:] += hashes[:-width] << width
        width *= 2
    return hashes


def _thin_ties(ties: np.ndarray, radius: int, interval: int) -> np.ndarray:
    """Return a mask keeping the first tie, then one per ``interval``, in each run of ties at most ``radius`` apart."""
    is_run_start = np.diff(ties, prepend=-radius - 1) > radius
    buckets = (
        ties - np.maximum.accumulate(np.where(is_run_start, ties, 0))
    ) // interval
    return is_run_start | (np.diff(buckets, prepend=-1) != 0)


def _compute_contexts(
    words: TokenizedTexts,
    starts: np.ndarray,
    ends: np.ndarray,
    ties: np.ndarray,
    radius: int,
    min_words: int,
) -> dict[str, pa.Array]:
    """Compute each chunk's context (null if it anchors no window) and whether an unanchored window starts in it."""
    # A boundary depends on the hashes within the radius, and each hash on at most GEAR_BITS / 2 words.
    lookbehind = radius + GEAR_BITS // 2 - 1
    lookahead = radius + 1
    # Which ties become boundaries depends on where the repetition starts, which may be outside the window.
    stable_chunks = np.flatnonzero(
        np.searchsorted(ties, starts) == np.searchsorted(ties, ends, "right")
    )
    windows = words.window_starts(min_words)
    next_stable = np.searchsorted(starts[stable_chunks], windows + lookbehind)
    has_anchor = (
        np.append(ends[stable_chunks], len(words))[next_stable] + lookahead
        <= windows + min_words
    )
    has_unanchored_window = np.zeros(len(starts), bool)
    has_unanchored_window[
        np.searchsorted(starts, windows[~has_anchor], "right") - 1
    ] = True

    anchors = stable_chunks[next_stable[has_anchor]]
    windows = windows[has_anchor]
    is_first = np.diff(anchors, prepend=-1) != 0
    is_last = np.diff(anchors, append=-1) != 0
    context_starts = starts.copy()
    context_ends = starts.copy()
    context_starts[anchors[is_first]], context_ends[anchors[is_last]] = (
        windows[is_first],
        windows[is_last] + min_words,
    )
    offsets = words.first[words.owner[starts]]
    null_mask = context_starts == context_ends
    return {
        "context_start": pa.array(
            (context_starts - offsets).astype(np.int32), mask=null_mask
        ),
        "context_end": pa.array(
            (context_ends - offsets).astype(np.int32), mask=null_mask
        ),
        "context": pa.array(
            words.run_hashes(context_starts, context_ends).view(np.int64),
            mask=null_mask,
        ),
        "loose": pa.array(has_unanchored_window),
    }


def chunk_texts(texts: list[bytes], radius: int, min_words: int = 50) -> pa.Array:
    """Split each text into chunks, returning their word offsets, digests and contexts.

    Interior chunks exceed ``radius`` words, except next to repetitive text, where chunks have about ``min_words``.
    """
    # The padding isolates each text's hashes from the previous text, and the gaps between slots isolate the minima.
    # Normalizing whitespace gives copies the same boundaries regardless of formatting.
    words = TokenizedTexts(
        [b" " * GEAR_BITS + b" ".join(text.split()) for text in texts]
    )
    slots = np.arange(len(words)) + radius * (words.owner + 1)
    hashes = np.full(len(words) + radius * (len(texts) + 1), 1 << GEAR_BITS)
    hashes[slots] = gear_hashes(words.data)[words.ends - 1]
    minima = sliding_minimum(hashes, radius)
    is_boundary = hashes[slots] <= np.minimum(minima[slots - radius], minima[slots + 1])
    ties = np.flatnonzero(is_boundary & (hashes[slots] == minima[slots - radius]))
    is_boundary[ties] = _thin_ties(slots[ties], radius, min_words)
    is_boundary[words.first[:-1][words.counts > 0]] = True

    starts = np.flatnonzero(is_boundary)
    ends = np.append(starts, len(words))[1:]
    text_indices = words.owner[starts]
    positions = [
        (bound - words.first[text_indices]).astype(np.int32) for bound in (starts, ends)
    ]
    digests = words.run_hashes(starts, ends).view(np.int64)
    contexts = _compute_contexts(words, starts, ends, ties, radius, min_words)
    field_names = ["start", "end", "digest", *contexts]
    chunks = pa.StructArray.from_arrays(
        [*positions, digests, *contexts.values()], field_names
    )
    return build_list_array(np.bincount(text_indices, minlength=len(texts)), chunks)


def _chunk_block(block: pa.RecordBatch, radius: int, min_words: int) -> pa.RecordBatch:
    chunk_lists = chunk_texts(
        [text or b"" for text in block["text"].to_pylist()], radius, min_words
    )
    doc_keys = block.select(KEY_COLUMNS).take(pc.list_parent_indices(chunk_lists))
    chunks = chunk_lists.flatten()
    return pa.record_batch(
        [*doc_keys.columns, *chunks.flatten()], [*KEY_COLUMNS, *chunks.type.names]
    )


def _extract_margins(
    batches: Iterable[pa.RecordBatch], reach: int
) -> Iterator[pa.RecordBatch]:
    """Yield up to ``reach`` words before and after each listed chunk."""
    for block in rebatch_by_text_size(batches):
        margins = []
        for text, chunks in zip(block["text"].to_pylist(), block["chunks"].to_pylist()):
            words = text.split()
            for chunk in chunks:
                before = b" ".join(
                    words[max(chunk["start"] - reach, 0) : chunk["start"]]
                )
                after = b" ".join(words[chunk["end"] : chunk["end"] + reach])
                margins.append(
                    {"digest": chunk["digest"], "before": before, "after": after}
                )
        yield pa.RecordBatch.from_pylist(margins, _MARGINS_SCHEMA)


def _common_prefix_length(left: Sequence[bytes], right: Sequence[bytes]) -> int:
    mismatches = (index for index, (a, b) in enumerate(zip(left, right)) if a != b)
    return next(mismatches, min(len(left), len(right)))


def _find_long_runs(
    words: TokenizedTexts, boundary_chunks: list[dict], min_words: int
) -> list[Span]:
    """Pair boundary chunks into runs, extend them over matching margins, and keep those of at least ``min_words``."""
    tokens, runs = words.data.split(), []
    for chunk in boundary_chunks:
        if chunk["before"] is not None:
            before = tokens[max(chunk["start"] - min_words, 0) : chunk["start"]]
            start = chunk["start"] - _common_prefix_length(
                before[::-1], chunk["before"].split()[::-1]
            )
        if chunk["after"] is not None:
            after = tokens[chunk["end"] : chunk["end"] + min_words]
            runs.append(
                (
                    start,
                    chunk["end"] + _common_prefix_length(after, chunk["after"].split()),
                )
            )
    return [
        (start, end) for start, end in merge_spans(runs) if end - start >= min_words
    ]


def _find_spans_to_remove(
    words: TokenizedTexts, marks: list[dict], min_words: int
) -> list[Span]:
    """Convert marks to spans. Marks without margins are confirmed duplicates; the rest are boundary chunks of runs."""
    duplicate_spans, boundary_chunks = [], []
    for mark in marks:
        if mark["before"] is None and mark["after"] is None:
            duplicate_spans.append((mark["start"], mark["end"]))
        else:
            boundary_chunks.append(mark)
    return duplicate_spans + _find_long_runs(words, boundary_chunks, min_words)


def _classify_chunks(chunks: DataFrame) -> DataFrame:
    """Keep chunks that are shared or start an unanchored window (``loose``), and add duplicate flags.

    ``original`` and ``later`` flag the first and subsequent documents with a digest. ``copied`` flags a
    duplicate context, and ``unsettled`` flags a context whose windows must be compared individually.
    """
    by_digest = Window.partitionBy("digest", "salt")
    by_context = Window.partitionBy("digest", "salt", "context")
    has_multiple = {
        name: F.min(name).over(by_digest) < F.max(name).over(by_digest)
        for name in (*KEY_COLUMNS, "context")
    }
    annotated = chunks.withColumns(
        {
            "later": col("doc") > F.min("doc").over(by_digest),
            "shared": has_multiple["doc"],
            "varies": has_multiple["version"]
            & has_multiple["context"]
            & isnotnull("context"),
        }
    )
    is_duplicate_context = isnotnull("context") & (
        col("doc") > F.min("doc").over(by_context)
    )
    flags = {
        "original": col("shared") & ~col("later"),
        "copied": is_duplicate_context,
        "unsettled": col("varies") & ~is_duplicate_context,
    }
    candidates = annotated.filter(col("shared") | col("varies") | col("loose"))
    return candidates.withColumns(flags).drop("context", "salt", "shared", "varies")


def _find_duplicate_spans(
    texts: DataFrame, chunks: DataFrame, min_words: int
) -> DataFrame:
    """Return spans that cover exactly the windows that also occur in an earlier document."""
    context_columns = [
        *KEY_COLUMNS,
        col("context_start").alias("start"),
        col("context_end").alias("end"),
    ]
    unanchored_spans = chunks.filter("loose").select(
        *KEY_COLUMNS, "start", col("end") + (min_words - 1)
    )
    candidate_spans = (
        chunks.filter("unsettled").select(context_columns).union(unanchored_spans)
    )
    spans_per_doc = candidate_spans.groupBy(*KEY_COLUMNS).agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    hash_fn = partial(
        salted_places, find=partial(hashed_windows, min_words=min_words), by="digest"
    )
    windows = (
        shuffle_hash_join(texts, spans_per_doc, "inner")
        .sortWithinPartitions(*KEY_COLUMNS)
        .mapInArrow(hash_fn, _WINDOWS_SCHEMA)
    )
    first_doc = F.min("doc").over(Window.partitionBy("digest", "salt"))
    duplicates = windows.withColumn("first", first_doc).filter(
        col("doc") > col("first")
    )
    return (
        chunks.filter("copied")
        .select(context_columns)
        .union(duplicates.select(*KEY_COLUMNS, "start", "end"))
    )


def _find_run_boundaries(texts: DataFrame, chunks: DataFrame, reach: int) -> DataFrame:
    """Return the first and last chunk of each duplicate run, with the words ``before`` or ``after`` its original."""
    by_doc = Window.partitionBy(*KEY_COLUMNS).orderBy("start")
    boundary_chunks = (
        chunks.filter("later")
        .select(*KEY_COLUMNS, "start", "end", "digest")
        .repartition(*KEY_COLUMNS)
        .distinct()
        .withColumn("opens", ~lag("end").over(by_doc).eqNullSafe(col("start")))
        .withColumn("closes", ~lead("start").over(by_doc).eqNullSafe(col("end")))
        .filter(col("opens") | col("closes"))
    )
    boundary_chunks = materialize(boundary_chunks, "outer-chunks")
    first_occurrence = F.min(struct(*KEY_COLUMNS, "start", "end")).alias("place")
    originals = chunks.filter("original").groupBy("digest").agg(first_occurrence)
    boundary_originals = attach(
        originals, boundary_chunks.select("digest").distinct(), "digest", "left_semi"
    )
    chunk_list = collect_list(struct("digest", "start", "end")).alias("chunks")
    chunks_per_doc = (
        boundary_originals.select("digest", "place.*")
        .groupBy(*KEY_COLUMNS)
        .agg(chunk_list)
    )
    margins = shuffle_hash_join(texts, chunks_per_doc, "inner").mapInArrow(
        partial(_extract_margins, reach=reach),
        "digest long, before binary, after binary",
    )
    before = when(col("opens"), col("before"))
    after = when(col("closes"), col("after"))
    return attach(boundary_chunks, margins, "digest").select(
        *KEY_COLUMNS, "start", "end", before.alias("before"), after.alias("after")
    )


def remove_repeated_chunks(
    docs: DataFrame, min_words: int = 50, radius: int = 4
) -> DataFrame:
    """Remove runs of at least ``min_words`` words whose chunks occur in earlier documents.

    Any passage of that length found in a single earlier document is removed in full, regardless of the radius.
    Chunks have about ``2 * radius + 1`` words. A concatenation of shorter passages is also removed, to the
    extent that it is covered by its chunks and the words surrounding their first occurrences.

    Words are split on ASCII whitespace and compared exactly. The first document containing a passage keeps all
    its occurrences. Every row is returned with its updated ``text`` (null stays null), ``removed_words``, and
    ``removed_spans`` as character offsets into the original text. ``docs`` is scanned more than once, so it
    should be materialized.
    """
    if min_words < 1 or radius < 1:
        raise ValueError("min_words and radius must be positive")
    texts = add_document_key(docs)
    chunk_fn = partial(
        salted_places,
        find=partial(_chunk_block, radius=radius, min_words=min_words),
        by="digest",
    )
    chunks = materialize(
        _classify_chunks(texts.drop("row").mapInArrow(chunk_fn, _CHUNKS_SCHEMA)),
        "shared-chunks",
    )
    marks = union_all(
        [
            _find_run_boundaries(texts, chunks, min_words),
            _find_duplicate_spans(texts, chunks, min_words),
        ]
    )
    mark_struct = struct("start", "end", "before", "after")
    marks_per_doc = marks.groupBy(*KEY_COLUMNS).agg(
        sort_array(collect_list(mark_struct)).alias("marks")
    )
    return remove_passages(
        docs, texts, marks_per_doc, partial(_find_spans_to_remove, min_words=min_words)
    )
