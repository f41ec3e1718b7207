"""Vectorised tokenisation and word n-gram hashing for batches of texts, using NumPy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate amount of text a task processes at a time. A longer text is still processed whole.
BLOCK_BYTES = 1 << 20

SPACE = 0x20
_HASH_BASE = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Byte translation tables that map every separator to a space. The second also lowercases ASCII letters.
WHITESPACE_TRANSLATION = bytes(
    SPACE if 0x09 <= byte <= 0x0D else byte for byte in range(256)
)
ALPHANUMERIC_TRANSLATION = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else SPACE for byte in range(256)
).lower()


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices whose total weight, excluding the last element, is at most ``limit``."""
    group_ids = (np.cumsum(weights) - weights) // limit
    bounds = [0, *(np.flatnonzero(np.diff(group_ids)) + 1), len(weights)]
    return (slice(start, end) for start, end in zip(bounds, bounds[1:]) if end > start)


def slice_texts_by_size(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Return slices that split a text column into blocks of at most 4,096 texts, including empty ones."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    return slice_by_weight(np.maximum(sizes, block_bytes >> 12), block_bytes)


def rebatch_by_text_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split a partition's record batches into blocks based on the size of the ``text`` column."""
    return (
        batch[block]
        for batch in batches
        for block in slice_texts_by_size(batch["text"])
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a uint64 bijection in which each input bit affects every output bit."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at each ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def build_list_array(counts: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values, in O(log width) passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


class TokenizedTexts:
    """A batch of UTF-8 texts split into words, indexed consecutively across the batch.

    Word ``i`` is ``data[starts[i]:ends[i]]`` and belongs to text ``owner[i]``. Text ``t`` has
    ``counts[t]`` words, starting at word index ``first[t]``.
    """

    def __init__(
        self, texts: Sequence[bytes | None], translation: bytes = WHITESPACE_TRANSLATION
    ) -> None:
        texts = [text or b"" for text in texts]
        # Pad with spaces so that an 8-byte read from any position inside a word stays in bounds.
        self.data = b" ".join([*texts, b" " * 8]).translate(translation)
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(self.data, np.uint8) != SPACE, prepend=False)
        )
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.first = np.searchsorted(
            self.starts, counts_to_offsets([len(text) + 1 for text in texts])
        )
        self.counts = np.diff(self.first)
        self.owner = np.repeat(np.arange(len(texts)), self.counts)
        self._sums = None

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix_bytes`` bytes if given."""
        lengths = self.ends - self.starts
        if prefix_bytes:
            lengths = np.minimum(lengths, prefix_bytes)
        u64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        hashes = u64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        if len(long_words := np.flatnonzero(lengths > 8)):
            chunk_counts = (lengths[long_words] - 1) // 8
            word_idx = np.repeat(long_words, chunk_counts)
            offset = 8 * ranges(np.ones_like(long_words), chunk_counts)
            chunks = (
                u64_view[self.starts[word_idx] + offset]
                & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offset, 8)]
            )
            chunks = splitmix64(chunks + offset.astype(np.uint64) * _HASH_BASE)
            hashes[long_words] += np.add.reduceat(
                chunks, counts_to_offsets(chunk_counts)[:-1]
            )
        return splitmix64(hashes + lengths.astype(np.uint64) * _HASH_BASE)

    def run_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit rolling hash of each word span ``[start, end)``, ignoring separators."""
        if self._sums is None:
            powers = np.cumprod(np.full(len(self), _HASH_BASE, np.uint64))
            self._sums = np.concatenate(
                [np.zeros(1, np.uint64), np.cumsum(self.hashes() * powers)]
            )
            self._inverses = np.cumprod(
                np.full(len(self), pow(_HASH_BASE, -1, 1 << 64), np.uint64)
            )
        return splitmix64(
            (self._sums[ends] - self._sums[starts]) * self._inverses[starts]
        )

    def run(self, start: int, end: int) -> bytes:
        """Return the words in the span ``[start, end)``, joined by single spaces."""
        return (
            b" ".join(self.data[self.starts[start] : self.ends[end - 1]].split())
            if end > start
            else b""
        )

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` words that lies within a single text."""
        return ranges(self.first[:-1], np.maximum(self.counts - length + 1, 0))

    def minimisers(
        self, gram: int, window: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Select the ``gram``-word n-gram with the minimum hash in each window of ``window`` words.

        Ties go to the rightmost n-gram, so identical windows select the same one at any position. Returns
        each minimiser's hash, and the start and end word indices of the windows that selected it.
        """
        window_starts = self.window_starts(window)
        positions = np.arange(max(len(self) - gram + 1, 0))
        hashes = self.run_hashes(positions, positions + gram)
        sort_keys = (hashes >> 32 << 32) | (0xFFFFFFFF - positions).astype(np.uint64)
        min_keys = sliding_minimum(sort_keys, window - gram + 1)[window_starts]
        selected = 0xFFFFFFFF - (min_keys & 0xFFFFFFFF).astype(np.int64)
        is_first = np.diff(selected, prepend=-1) != 0
        is_last = np.diff(selected, append=-1) != 0
        return (
            hashes[selected[is_first]],
            window_starts[is_first],
            window_starts[is_last] + window,
        )
