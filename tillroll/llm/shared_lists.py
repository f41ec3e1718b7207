"""Exact inner-product search for query clusters that share one sorted candidate list (Abuzaid et al., 2019).

If every query in a cluster is within some angular radius of the centroid, a candidate's angle to any query is
at least its angle to the centroid minus that radius. This gives an upper bound on its score per unit of query norm.
Candidates are sorted by that bound once, and a query stops scanning when the bound falls below its score threshold.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

CLUSTERING_PASSES = 5
INITIAL_BATCH_SIZE = 64
# Maximum pairs scored per batch, unless the cluster is so large that INITIAL_BATCH_SIZE candidates exceed it.
MAX_SCORES_PER_BATCH = 1 << 20

# Well above the rounding error of an angle or cosine, so that an upper bound is never underestimated.
_TOLERANCE = 1e-6


def _directions(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def spherical_kmeans(vectors: np.ndarray, num_clusters: int) -> np.ndarray:
    """Return each vector's cluster index, using spherical k-means initialised from evenly spaced rows."""
    unit_vectors = _directions(vectors)
    centroids = unit_vectors[np.arange(num_clusters) * len(vectors) // num_clusters]
    for _ in range(CLUSTERING_PASSES):
        assignments = (unit_vectors @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, unit_vectors)
        centroids = _directions(sums)
    return assignments


class Candidates:
    """Integer-valued candidate vectors. Ties in score go to the lower index."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        self._lengths = np.linalg.norm(vectors, axis=1)
        self._directions = _directions(vectors)

    def shared_list(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate indices and their upper bounds for a query cluster, by descending bound."""
        unit_vectors = _directions(queries[queries.any(axis=1)])
        centroid = _directions(unit_vectors.sum(axis=0))
        radius = np.arccos(np.clip(unit_vectors @ centroid, -1, 1)).max(initial=0)
        min_angle = np.maximum(
            np.arccos(np.clip(self._directions @ centroid, -1, 1)) - radius, 0
        )
        bounds = self._lengths * (np.cos(min_angle) + _TOLERANCE)
        order = np.argsort(-bounds)
        return order, bounds[order]


@dataclass(frozen=True)
class Hits:
    """Parallel arrays of each hit's query index (``member``), ``search`` index, ``candidate`` index and ``score``."""

    member: np.ndarray
    search: np.ndarray
    candidate: np.ndarray
    score: np.ndarray
    pairs_scored: int


def search_top_k(
    queries: np.ndarray,
    candidates: Candidates,
    min_scores: np.ndarray,
    max_scores: np.ndarray,
    is_eligible: Callable[[np.ndarray, np.ndarray], np.ndarray],
    k: int,
) -> Hits:
    """Return the top ``k`` eligible candidates per search that score from ``min_scores`` to ``max_scores``.

    Both arrays have one row per query and one column per search. An unused search has an infinite minimum score.
    """
    order, bounds = candidates.shared_list(queries)
    norms = np.linalg.norm(queries, axis=1)
    thresholds = min_scores.copy()
    # The rows are search index, negated score and candidate index, so sorting ranks each search's hits best first.
    top_hits = np.empty((3, 0), np.int64)
    start = pairs_scored = 0
    while start < len(order):
        active = np.flatnonzero(norms * bounds[start] >= thresholds.min(axis=1))
        if not len(active):
            break
        batch = order[
            start : start
            + max(min(start, MAX_SCORES_PER_BATCH // len(active)), INITIAL_BATCH_SIZE)
        ]
        scores = queries[active] @ candidates.vectors[batch].T
        start = start + len(batch)
        pairs_scored = pairs_scored + scores.size

        lower = thresholds[active].min(axis=1, keepdims=True)
        upper = max_scores[active].max(axis=1, keepdims=True)
        rows, columns = np.nonzero((scores >= lower) & (scores <= upper))
        query = active[rows]
        candidate = batch[columns]
        score = scores[rows, columns, None]
        in_range = (score >= thresholds[query]) & (score <= max_scores[query])
        hit, search = np.nonzero(in_range & is_eligible(query, candidate)[:, None])
        new_hits = [
            query[hit] * min_scores.shape[1] + search,
            -score[hit, 0].astype(np.int64),
            candidate[hit],
        ]
        top_hits = np.hstack([top_hits, new_hits])
        top_hits = top_hits[:, np.lexsort(top_hits[::-1])]
        rank = np.arange(top_hits.shape[1]) - np.searchsorted(top_hits[0], top_hits[0])
        thresholds.flat[top_hits[0, rank == k - 1]] = -top_hits[1, rank == k - 1]
        top_hits = top_hits[:, rank < k]
    return Hits(
        *np.divmod(top_hits[0], min_scores.shape[1]),
        top_hits[2],
        -top_hits[1],
        pairs_scored,
    )
