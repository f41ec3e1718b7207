"""NumPy kernels that process bounded batches of vectors inside Spark tasks."""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of scores held in memory at once.
MAX_SCORES_PER_SLICE = 1_000_000


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(vectors), dtype=np.float64).reshape(
        len(vectors), -1
    )


def pack_counts(places: np.ndarray, amounts: np.ndarray) -> bytes:
    """Losslessly compress a sparse integer vector to about one byte per entry.

    ``places`` holds the ascending indices and ``amounts`` the values. Index deltas and most values are
    small, so their bytes are grouped by significance (byte shuffle) before zlib compression.
    """
    deltas_and_counts = np.array([np.diff(places, prepend=0), amounts], "<i8")
    byte_planes = deltas_and_counts.view(np.uint8).reshape(2, -1, 8).transpose(2, 0, 1)
    byte_width = (int(deltas_and_counts.max()).bit_length() + 7) // 8
    return bytes([byte_width]) + zlib.compress(byte_planes[:byte_width].tobytes())


def unpack_counts(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``pack_counts`` into the original indices and values."""
    byte_planes = np.frombuffer(zlib.decompress(packed[1:]), np.uint8).reshape(
        packed[0], 2, -1
    )
    deltas, amounts = sum(
        plane.astype(np.int64) << 8 * byte_index
        for byte_index, plane in enumerate(byte_planes)
    )
    return deltas.cumsum(), amounts


def pack_mixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress each ``shop``'s sparse vector (``places`` and ``amounts``) into a binary ``mix`` column."""
    for batch in batches:
        places, amounts = (
            [np.asarray(list_scalar.values) for list_scalar in batch[name]]
            for name in ("places", "amounts")
        )
        packed_vectors = [*map(pack_counts, places, amounts)]
        yield pa.record_batch(
            {"shop": batch["shop"], "mix": pa.array(packed_vectors, pa.binary())}
        )


def top_k_similar_in_group(group: pa.Table, k: int) -> pa.Table:
    """Return each ``shop``'s ``k`` nearest neighbours in a small group, by cosine similarity of the packed ``mix``.

    Ties are broken by ascending shop label.
    """
    group = group.sort_by("shop")
    places, amounts = zip(*map(unpack_counts, group["mix"].to_pylist()))
    products, columns = np.unique(np.concatenate(places), return_inverse=True)
    rows = np.repeat(np.arange(len(group)), [len(indices) for indices in places])
    matrix = np.zeros((len(group), len(products)))
    matrix[rows, columns] = np.concatenate(
        [counts / np.linalg.norm(counts) for counts in amounts]
    )
    scores = matrix @ matrix.T
    np.fill_diagonal(scores, -np.inf)
    top_k_idx = np.argsort(-scores, axis=1, kind="stable")[:, : min(k, len(group) - 1)]
    shop_idx = np.repeat(np.arange(len(group)), top_k_idx.shape[1])
    neighbour_idx = top_k_idx.ravel()
    pairs = {
        "shop": group["shop"].take(shop_idx),
        "neighbour": group["shop"].take(neighbour_idx),
    }
    return pa.table({**pairs, "score": scores[shop_idx, neighbour_idx]})


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    num_rows, num_columns = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_columns, matrix.ravel()
    )


def normalize_vectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalized rows and their original norms. All-zero rows are left unchanged."""
    norms = np.linalg.norm(matrix, axis=1)
    return matrix / np.where(norms > 0, norms, 1)[:, None], norms


def slice_batch(
    batch: pa.RecordBatch | pa.Table, num_candidates: int
) -> Iterator[pa.RecordBatch | pa.Table]:
    """Yield slices of a batch that are small enough to score against ``num_candidates`` vectors in memory."""
    slice_size = max(1, MAX_SCORES_PER_SLICE // num_candidates)
    for start in range(0, batch.num_rows, slice_size):
        yield batch.slice(start, slice_size)


def _top_k_lower_bound(scores: np.ndarray, wanted: int) -> np.ndarray:
    """Return a per-row threshold that at least ``wanted`` scores reach, and usually only a few more.

    Sorting the maxima of column groups is much cheaper than sorting all the scores.
    """
    num_rows, num_columns = scores.shape
    num_groups = min(num_columns, 16 * wanted)
    group_maxima = (
        scores[:, : num_columns - num_columns % num_groups]
        .reshape(num_rows, -1, num_groups)
        .max(axis=1)
    )
    return np.sort(group_maxima, axis=1)[:, -wanted]


def _mask(
    scores: np.ndarray,
    excluded_ids: pa.Array | pa.ChunkedArray,
    candidate_ids: pa.ChunkedArray,
) -> None:
    """Set the scores of each row's excluded ids to ``-inf`` in place, so they never pass a threshold."""
    rows = np.repeat(
        np.arange(len(scores)),
        np.asarray(pc.list_value_length(excluded_ids).fill_null(0)),
    )
    columns = np.asarray(
        pc.index_in(pc.list_flatten(excluded_ids), candidate_ids).fill_null(-1)
    )
    scores[rows[columns >= 0], columns[columns >= 0]] = -np.inf


def top_k_dot_products(
    queries: pa.RecordBatch | pa.Table, candidates: pa.Table, k: int
) -> pa.Table:
    """Return each query's top ``k`` dot products above its ``bar`` threshold, breaking ties by ascending id.

    If ``queries`` has a ``masked`` column, the candidate ids listed there are excluded for that query.
    """
    candidates, effective_k = candidates.sort_by("id"), min(k, candidates.num_rows)
    candidate_matrix = np.ascontiguousarray(to_matrix(candidates["features"]).T)
    results = []
    for query_slice in slice_batch(queries, candidates.num_rows):
        scores = to_matrix(query_slice["features"]) @ candidate_matrix
        if "masked" in query_slice.column_names:
            _mask(scores, query_slice["masked"], candidates["id"])
        min_scores = np.maximum(
            _top_k_lower_bound(scores, effective_k),
            np.nextafter(np.asarray(query_slice["bar"]), np.inf),
        )
        rows, columns = np.divmod(
            np.flatnonzero(scores >= min_scores[:, None]), candidates.num_rows
        )
        columns = columns[np.lexsort((-scores[rows, columns], rows))]
        is_top_k = np.arange(len(rows)) - np.searchsorted(rows, rows) < effective_k
        rows, columns = rows[is_top_k], columns[is_top_k]
        pairs = {
            "id": query_slice["id"].take(rows),
            "match": candidates["id"].take(columns),
        }
        results.append(pa.table({**pairs, "score": scores[rows, columns]}))
    return pa.concat_tables(results).combine_chunks()


def solve_ridge(moments: np.ndarray, penalties: np.ndarray, rank: int) -> np.ndarray:
    """Solve the ridge normal equations ``(X^T X + penalty * I) v = X^T y`` for each row of ``moments``.

    Each row holds the upper triangle of ``X^T X`` in row-major order, followed by ``X^T y``.
    """
    upper_idx = np.triu_indices(rank)
    gram_matrices = np.zeros((len(moments), rank, rank))
    gram_matrices[:, upper_idx[0], upper_idx[1]] = gram_matrices[
        :, upper_idx[1], upper_idx[0]
    ] = moments[:, :-rank]
    gram_matrices += penalties[:, None, None] * np.eye(rank)
    return np.linalg.solve(gram_matrices, moments[:, -rank:, None])[:, :, 0]


@dataclass(frozen=True)
class BlockBounds:
    """Geometric bounds on the vectors in each block. Every array has one entry per ``block``.

    A block's vectors are closer to its ``pivot`` than to any other pivot, point within ``angle`` of it,
    and have norms between ``shortest`` and ``longest``.
    """

    block: np.ndarray
    pivot: np.ndarray
    angle: np.ndarray
    longest: np.ndarray
    shortest: np.ndarray

    def homes(self, queries: np.ndarray) -> np.ndarray:
        """Return the index of each query's home block.

        This is the block that would score highest if its longest vector were aligned with its pivot.
        """
        unit_pivots, _ = normalize_vectors(self.pivot)
        return (queries @ unit_pivots.T * self.longest).argmax(axis=1)

    def upper_bounds(self, queries: np.ndarray) -> np.ndarray:
        """Return, for each query and block, an upper bound on the dot product with any vector in the block."""
        unit_queries, norms = normalize_vectors(queries)
        bounds = np.minimum(
            self._within_cone(unit_queries), self._beyond_bisector(unit_queries)
        )
        return norms[:, None] * bounds

    def _within_cone(self, unit_queries: np.ndarray) -> np.ndarray:
        unit_pivots, _ = normalize_vectors(self.pivot)
        angle_to_pivot = np.arccos(np.clip(unit_queries @ unit_pivots.T, -1, 1))
        max_cosine = np.cos(np.maximum(angle_to_pivot - self.angle, 0))
        return max_cosine * np.where(max_cosine > 0, self.longest, self.shortest)

    def _beyond_bisector(self, unit_queries: np.ndarray) -> np.ndarray:
        """Return the maximum score on each block's side of the plane bisecting its pivot and the home block's."""
        home_pivots = self.pivot[self.homes(unit_queries)]
        pivot_sq_norms = (self.pivot**2).sum(axis=1)
        home_sq_norms = (home_pivots**2).sum(axis=1)[:, None]
        sq_distance = home_sq_norms + pivot_sq_norms - 2 * home_pivots @ self.pivot.T
        is_separated = sq_distance > 1e-6 * (home_sq_norms + pivot_sq_norms)
        distance = np.sqrt(np.where(is_separated, sq_distance, 1))
        # The plane's signed distance from the origin, and the query's component along its normal.
        offset = (pivot_sq_norms - home_sq_norms) / (2 * distance)
        normal_component = (
            unit_queries @ self.pivot.T
            - (unit_queries * home_pivots).sum(axis=1)[:, None]
        ) / distance
        in_plane_score = np.sqrt(
            np.maximum(self.longest**2 - offset**2, 0)
            * np.maximum(1 - normal_component**2, 0)
        )
        return np.where(
            is_separated & (normal_component * self.longest < offset),
            offset * normal_component + in_plane_score,
            self.longest,
        )
