"""Detect benchmark contamination in training documents using winnowing (Schleimer et al., 2003).

For both documents and benchmark items, the k-gram with the minimum hash in each window of words is selected
as a fingerprint. Identical windows select the same k-gram, so joining on fingerprints finds every shared window.
Each hit is then expanded to its surrounding windows and verified exactly, so hash collisions cause no false matches.

Words are sequences of digits, letters and non-ASCII characters, with A to Z lowercased.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    bit_xor,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    get,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from tillroll.llm.documents import (
    KEY_COLUMNS,
    doc_id_from_key,
    add_document_key,
    let,
    apply_text_kernel,
    restore_columns,
)
from tillroll.llm.filters import HashFilter, build_hash_filter
from tillroll.llm.words import (
    ALPHANUMERIC_TRANSLATION,
    TokenizedTexts,
    build_list_array,
)
from tillroll.operators.joins import attach
from tillroll.workspace import materialize, materialize_with_metrics

# A seed is a fingerprint plus the words, from offset ``start``, of all windows of size ``length`` that selected it.
_SEED_TYPE = pa.struct(
    {
        "fingerprint": pa.int64(),
        "length": pa.int32(),
        "start": pa.int32(),
        "context": pa.binary(),
    }
)
_WINNOWED_SCHEMA = "n_words long, seeds array<struct<fingerprint: long, length: int, start: int, context: binary>>"
_SPANS_TYPE = "array<struct<start: int, end: int>>"


def _select_seeds(
    words: TokenizedTexts, length: int, gram: int, wanted: HashFilter | None
) -> list[tuple[int, tuple]]:
    """Return ``(text index, seed)`` pairs for all windows of the given length, optionally filtered by ``wanted``."""
    hashes, starts, ends = words.minimisers(min(gram, length), length)
    fingerprints = hashes.view(np.int64) ^ length
    if wanted:
        mask = wanted(fingerprints)
        fingerprints, starts, ends = fingerprints[mask], starts[mask], ends[mask]
    text_indices = words.owner[starts]
    return [
        (
            text_index,
            (
                fingerprint,
                length,
                start - words.first[text_index],
                words.run(start, end),
            ),
        )
        for text_index, fingerprint, start, end in zip(
            text_indices, fingerprints, starts, ends
        )
    ]


def _build_winnowed_array(
    words: TokenizedTexts, seeds: list[tuple[int, tuple]]
) -> pa.Array:
    seeds.sort(key=lambda entry: entry[0])
    counts = np.bincount(
        [text_index for text_index, _ in seeds], minlength=len(words.counts)
    )
    seed_lists = build_list_array(
        counts, pa.array([seed for _, seed in seeds], _SEED_TYPE)
    )
    return pa.StructArray.from_arrays(
        [pa.array(words.counts), seed_lists], ["n_words", "seeds"]
    )


def _winnow_items(texts: list[bytes], window: int, gram: int) -> pa.Array:
    words = TokenizedTexts(texts, ALPHANUMERIC_TRANSLATION)
    lengths = np.minimum(words.counts, window)
    seeds = [
        (text_index, seed)
        for length in np.unique(lengths[lengths > 0]).tolist()
        for text_index, seed in _select_seeds(words, length, gram, None)
        if lengths[text_index] == length
    ]
    return _build_winnowed_array(words, seeds)


def _winnow_documents(
    texts: list[bytes], lengths: Sequence[int], gram: int, wanted: HashFilter
) -> pa.Array:
    words = TokenizedTexts(texts, ALPHANUMERIC_TRANSLATION)
    return _build_winnowed_array(
        words,
        [
            seed
            for length in lengths
            for seed in _select_seeds(words, length, gram, wanted)
        ],
    )


def _expand_seeds(seeds: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode each seed into one row per window, with the window's ``start``, ``length`` and words."""
    length = col("length")
    windows = let(
        split(col("context").cast("string"), " "),
        lambda words: transform(
            sequence(lit(1), size(words) - length + 1),
            lambda start: array_join(F.slice(words, start, length), " "),
        ),
    )
    exploded = seeds.select(
        *passthrough_columns,
        "start",
        "length",
        posexplode(windows).alias("shift", "window"),
    )
    return exploded.withColumn("start", col("start") + col("shift")).drop("shift")


def _positions_to_spans(positions: Column) -> Column:
    """Merge sorted word positions into maximal contiguous spans."""
    starts = F.filter(
        positions, lambda pos, index: ~get(positions, index - 1).eqNullSafe(pos - 1)
    )
    inclusive_ends = F.filter(
        positions, lambda pos, index: ~get(positions, index + 1).eqNullSafe(pos + 1)
    )
    return arrays_zip(starts, transform(inclusive_ends, lambda end: end + 1)).cast(
        _SPANS_TYPE
    )


def _find_candidate_windows(
    docs: DataFrame, benchmark: DataFrame, window: int, gram: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's key and ``n_words``, the windows around its hits, and the distinct windows per ``item``."""
    if not 0 < gram <= window:
        raise ValueError("gram must be from 1 to the length of the window")
    winnowed = apply_text_kernel(
        partial(_winnow_items, window=window, gram=gram), _WINNOWED_SCHEMA
    )
    items = benchmark.select(
        col("item_id").cast("string").alias("item"), winnowed.alias("winnowed")
    )
    item_seeds, (seed_count, lengths) = materialize_with_metrics(
        items.select("item", inline("winnowed.seeds")),
        "item-seeds",
        count("*"),
        collect_set("length"),
    )
    fingerprint_filter = build_hash_filter(item_seeds, col("fingerprint"), seed_count)
    winnow_fn = partial(
        _winnow_documents, lengths=list(lengths), gram=gram, wanted=fingerprint_filter
    )
    doc_seeds = add_document_key(docs).select(
        *KEY_COLUMNS, apply_text_kernel(winnow_fn, _WINNOWED_SCHEMA).alias("winnowed")
    )
    doc_seeds = materialize(
        doc_seeds.select(*KEY_COLUMNS, "winnowed.*"), "document-seeds"
    )

    fingerprints = item_seeds.select("fingerprint").distinct()
    hits = attach(
        doc_seeds.select(*KEY_COLUMNS, inline("seeds")),
        fingerprints,
        "fingerprint",
        "left_semi",
    )
    item_windows = _expand_seeds(item_seeds, "item").select("window", "item").distinct()
    return (
        doc_seeds.select(*KEY_COLUMNS, "n_words"),
        _expand_seeds(hits, *KEY_COLUMNS),
        item_windows,
    )


def _resolve_item_ids(
    overlaps: DataFrame, window_item_sets: DataFrame, item_windows: DataFrame
) -> DataFrame:
    """Resolve each distinct ``item_sets`` array, which many documents may share, to its ``item_ids``."""
    representative_windows = window_item_sets.groupBy("item_set").agg(
        F.min("window").alias("window")
    )
    members = attach(item_windows, representative_windows, "window").select(
        "item_set", "item"
    )
    matched_sets = (
        overlaps.select("item_sets")
        .distinct()
        .withColumn("item_set", explode("item_sets"))
    )
    grouped = matched_sets.join(members, "item_set").groupBy("item_sets")
    return grouped.agg(sort_array(collect_set("item")).alias("item_ids"))


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Find each row's overlap with a benchmark that has ``item_id`` and ``text`` columns.

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter; an item without
    words has none. Returns ``doc_id``, ``n_words``, ``n_hit`` (the number of words covered by matching windows),
    their ``spans`` (zero-based word offsets, end exclusive), and the sorted ``item_ids`` as strings. Items with
    a null id are matched but omitted from ``item_ids``. ``gram`` affects performance only, not the result.
    """
    word_counts, candidate_windows, item_windows = _find_candidate_windows(
        docs, benchmark, window, gram
    )
    # A shared prompt may appear in every item, so each match carries only a hash of its window's item set.
    item_windows = materialize(item_windows, "item-windows")
    window_item_sets = item_windows.groupBy("window").agg(
        bit_xor(xxhash64("item")).alias("item_set")
    )
    covered_positions = sequence("start", col("start") + col("length") - 1)
    overlaps = (
        attach(candidate_windows, window_item_sets, "window")
        .groupBy(*KEY_COLUMNS)
        .agg(
            sort_array(array_distinct(flatten(collect_set(covered_positions)))).alias(
                "positions"
            ),
            sort_array(collect_set("item_set")).alias("item_sets"),
        )
    )
    overlaps = materialize(overlaps, "overlaps")
    item_ids = _resolve_item_ids(overlaps, window_item_sets, item_windows)
    joined = attach(
        attach(word_counts, overlaps, KEY_COLUMNS, "left"),
        item_ids,
        "item_sets",
        "left",
    )
    positions = coalesce("positions", array().cast("array<int>"))
    return joined.select(
        doc_id_from_key(struct(*KEY_COLUMNS)).alias("doc_id"),
        "n_words",
        size(positions).cast("long").alias("n_hit"),
        let(positions, _positions_to_spans).alias("spans"),
        coalesce("item_ids", array().cast("array<string>")).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Drop rows that contain any benchmark window, and return the rest unchanged."""
    _, candidate_windows, item_windows = _find_candidate_windows(
        docs, benchmark, window, gram
    )
    matches = attach(
        candidate_windows,
        item_windows.select("window").distinct(),
        "window",
        "left_semi",
    )
    # Materialize so that Spark knows the size and can broadcast a small result instead of shuffling the texts.
    contaminated = materialize(matches.select(*KEY_COLUMNS).distinct(), "contaminated")
    return restore_columns(
        add_document_key(docs).join(contaminated, KEY_COLUMNS, "left_anti"), docs
    )
