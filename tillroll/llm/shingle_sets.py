"""Word shingle sets as sorted hashes, their bitmap signatures, and a per-tile Jaccard similarity join."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from tillroll.llm.words import (
    WHITESPACE_TRANSLATION,
    TokenizedTexts,
    ranges,
    slice_texts_by_size,
)


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit shingle hashes of each text."""
    for block in slice_texts_by_size(texts):
        words = TokenizedTexts(texts[block].to_pylist(), WHITESPACE_TRANSLATION.lower())
        lengths = np.minimum(words.counts, shingle_words)
        counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
        starts = ranges(words.first[:-1], counts)
        hashes = words.run_hashes(starts, starts + np.repeat(lengths, counts)).view(
            np.int64
        )
        for shingles in np.split(hashes, np.cumsum(counts)[:-1]):
            shingles.sort()
            is_new = np.ones(len(shingles), bool)
            is_new[1:] = shingles[1:] != shingles[:-1]
            yield shingles[is_new]


def signature(shingles: np.ndarray) -> bytes:
    """Build a bitmap of two to four bits per shingle, in which each shingle toggles one bit.

    Shared shingles toggle the same bits, so the Hamming distance between two bitmaps is a lower bound on the size
    of the sets' symmetric difference (Sandes et al., 2020). The bound still holds after XOR-folding the bitmaps.
    """
    num_bits = max(2 << len(shingles).bit_length(), 64)
    return np.packbits(
        (np.bincount(shingles & num_bits - 1, minlength=num_bits) & 1).astype(bool)
    ).tobytes()


def _xor_fold_signatures(signatures: list[bytes]) -> np.ndarray:
    width = min(map(len, signatures)) // 8
    chunked_bitmaps = (
        np.frombuffer(bitmap, np.uint64).reshape(-1, width) for bitmap in signatures
    )
    return np.stack([np.bitwise_xor.reduce(bitmap) for bitmap in chunked_bitmaps])


def _overlap(one: np.ndarray, other: np.ndarray) -> int:
    return np.count_nonzero(other.take(np.searchsorted(other, one), mode="clip") == one)


def _generate_candidate_pairs(
    group: np.ndarray, size: np.ndarray, centre_rows: np.ndarray, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each row with its group's centre, then with later rows in the group that pass the length filter."""
    rows = np.arange(len(group))
    yield rows, centre_rows
    for offset in range(1, len(group)):
        rows = rows[rows + offset < len(group)]
        passes_length_filter = (
            size[rows + offset] * threshold.numerator
            <= size[rows] * threshold.denominator
        )
        rows = rows[passes_length_filter & (group[rows + offset] == group[rows])]
        if not len(rows):
            return
        yield rows, rows + offset


def _union_labels(labels: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Merge the components of each pair of rows with union-find, keeping the minimum label."""
    edges = np.stack([labels[one], labels[other]])
    parent = np.arange(len(labels))
    while (edges := parent[edges][:, parent[edges[0]] != parent[edges[1]]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
    return parent[labels]


def _min_per_key(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    _, group = np.unique(keys, return_inverse=True)
    group_min = np.full(len(keys), len(keys))
    np.minimum.at(group_min, group, values)
    return group_min[group]


def join_tile(tile: pa.Table, threshold: Fraction, shingle_words: int) -> pa.Table:
    """Link similar sets within each ``pivot``, and return each linked ``set`` with its component's most central set.

    Sets that share a ``root`` are already connected, and connected sets are not compared again. Without a
    ``text`` column only the bitmap filter is applied, which allows false positives but no false negatives.
    """
    tile = tile.sort_by([("pivot", "ascending"), ("size", "ascending")])
    group, ids, size = (
        tile[name].to_numpy().astype(np.int64) for name in ("pivot", "set", "size")
    )
    bitmaps = _xor_fold_signatures(tile["signature"].to_pylist())
    sets = (
        list(shingle_sets(tile["text"], shingle_words))
        if "text" in tile.column_names
        else None
    )
    by_centrality = np.lexsort((ids, tile["rarity"].to_numpy()))
    rank = np.argsort(by_centrality)
    labels = _min_per_key(tile["root"].to_numpy(), rank)

    def meets_threshold(overlap: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        return (
            overlap * threshold.denominator
            >= (size_sums - overlap) * threshold.numerator
        )

    for pairs in _generate_candidate_pairs(
        group, size, by_centrality[_min_per_key(group, rank)], threshold
    ):
        left, right = (rows[labels[pairs[0]] != labels[pairs[1]]] for rows in pairs)
        size_sums = size[left] + size[right]
        hamming_distances = np.bitwise_count(bitmaps[left] ^ bitmaps[right]).sum(
            axis=1, dtype=np.int64
        )
        matches = np.flatnonzero(
            meets_threshold((size_sums - hamming_distances) // 2, size_sums)
        )
        if sets is not None:
            overlaps = np.array(
                [_overlap(sets[left[pair]], sets[right[pair]]) for pair in matches],
                np.int64,
            )
            matches = matches[meets_threshold(overlaps, size_sums[matches])]
        if len(matches):
            labels = _union_labels(labels, left[matches], right[matches])
    components = pa.table(
        {"pivot": ids[by_centrality[labels]], "band": tile["band"], "set": ids}
    )
    return components.filter(np.bincount(labels)[labels] > 1)
