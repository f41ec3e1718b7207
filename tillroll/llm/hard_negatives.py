"""Hard negative mining for contrastive training: find rows with a different label that score close to a positive.

Anchors and candidates are partitioned into blocks of bounded size, and each pair of blocks forms a tile.
Within a tile, each anchor cluster scans one shared candidate list, so the search is exact and the tile
emits only a few rows per anchor. The search runs twice: first for positives, then for negatives below them.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from tillroll.llm.shared_lists import Candidates, spherical_kmeans, search_top_k
from tillroll.operators.joins import repartition_across_cluster, union_all
from tillroll.operators.ranking import with_global_row_number, top_k_per_group
from tillroll.workspace import materialize, materialize_with_metrics

# Tuning parameters that never affect results: vector components and rows per block, and anchors per cluster.
BLOCK_COMPONENTS = 1 << 21
MAX_BLOCK_ROWS = 1 << 15
CLUSTER_ANCHORS = 128

# Doubles represent integers exactly below this limit.
MAX_SCORE = 2**53

_HIT = ["anchor_id", "tag", "id", "score"]


def _lists_to_matrix(
    lists: pa.ChunkedArray,
    width: int,
    field: str | None = None,
    fill_value: float = 0.0,
) -> np.ndarray:
    """Convert lists, or one field of their struct elements, to the rows of a padded matrix."""
    values = pc.list_flatten(lists)
    lengths = pc.list_value_length(lists).to_numpy()
    matrix = np.full((len(lists), width), fill_value)
    matrix[np.arange(width) < lengths[:, None]] = (
        pc.struct_field(values, field) if field else values
    )
    return matrix


def _assign_clusters(block: pa.Table, width: int, anchors_per_cluster: int) -> pa.Table:
    block = block.sort_by("position")
    clusters = spherical_kmeans(
        _lists_to_matrix(block["vector"], width), len(block) // anchors_per_cluster + 1
    )
    return block.select(["id", "label", "vector", "block"]).append_column(
        "cluster", pa.array(clusters)
    )


def _search_tile(tile: pa.Table, width: int, same_label: bool, k: int) -> pa.Table:
    """Return the top-k hits for the tile's anchors (the rows with ``searches``) among its other rows."""
    tile = tile.sort_by("id")
    ids = tile["id"].to_numpy()
    labels = pc.index_in(tile["label"], tile["label"].unique()).to_numpy()
    vectors = _lists_to_matrix(tile["vector"], width)
    clusters = tile["cluster"].fill_null(-1).to_numpy()
    candidate_rows = np.flatnonzero(clusters < 0)
    candidates = Candidates(vectors[candidate_rows])

    def search_cluster(members: np.ndarray) -> np.ndarray:
        def is_eligible(member: np.ndarray, candidate: np.ndarray) -> np.ndarray:
            anchor_row = members[member]
            candidate_row = candidate_rows[candidate]
            return ((labels[anchor_row] == labels[candidate_row]) == same_label) & (
                ids[anchor_row] != ids[candidate_row]
            )

        searches = tile["searches"].take(members)
        max_searches = pc.max(pc.list_value_length(searches)).as_py()
        low = _lists_to_matrix(searches, max_searches, "low", np.inf)
        high = _lists_to_matrix(searches, max_searches, "high", -np.inf)
        hits = search_top_k(vectors[members], candidates, low, high, is_eligible, k)
        tags = _lists_to_matrix(searches, max_searches, "tag", 0)[
            hits.member, hits.search
        ]
        return np.stack(
            [
                ids[members[hits.member]],
                tags,
                ids[candidate_rows[hits.candidate]],
                hits.score,
            ]
        )

    cluster_hits = [
        search_cluster(np.flatnonzero(clusters == cluster_id))
        for cluster_id in set(clusters) - {-1}
    ]
    return pa.table(list(np.hstack([np.empty((4, 0), np.int64), *cluster_hits])), _HIT)


class _TileGrid:
    """Holds the materialized vectors and clustered anchors, and partitions both into tiles for search."""

    def __init__(self, vectors: DataFrame) -> None:
        squared_norm = aggregate(
            "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
        )
        metrics = [
            count("*"),
            count_if("is_anchor"),
            F.max(size("vector")),
            F.max(squared_norm),
        ]
        materialized, (num_rows, num_anchors, width, max_score) = (
            materialize_with_metrics(vectors, "vectors", *metrics)
        )
        if (max_score or 0) >= MAX_SCORE:
            raise ValueError(
                "scores would exceed 2^53 and be inexact; use a smaller scale"
            )
        self._rows = materialized.drop("is_anchor")
        self._width = width or 1
        rows_per_block = min(BLOCK_COMPONENTS // self._width + 1, MAX_BLOCK_ROWS)
        self._anchor_blocks = (max(num_anchors, 1) - 1) // rows_per_block + 1
        parallelism = vectors.sparkSession.sparkContext.defaultParallelism
        self._row_blocks = max(
            num_rows // rows_per_block + 1, parallelism // self._anchor_blocks
        )

        # Co-locate anchors with the same label and component signs so that each block's clusters stay tight.
        sort_keys = [
            "label",
            transform(F.slice("vector", 1, 16), lambda x: x > 0),
            "id",
        ]
        numbered = with_global_row_number(materialized.filter("is_anchor"), sort_keys)
        blocks = numbered.withColumn(
            "block", expr(f"(position - 1) div {rows_per_block}")
        ).groupBy("block")
        clustering_args = self._width, CLUSTER_ANCHORS
        clustered = blocks.applyInArrow(
            lambda block: _assign_clusters(block, *clustering_args),
            "id long, label string, vector array<long>, block long, cluster long",
        )
        self.anchors = materialize(clustered, "anchors")

    def search(self, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
        """Return the top ``k`` rows for each of the anchors' ``searches``, with its ``tag`` and their ``position``."""

        def explode_block_ids(num_blocks: int) -> Column:
            return explode(sequence(lit(0), lit(num_blocks - 1).cast("long")))

        candidates = self._rows.withColumn(
            "row_block", pmod(xxhash64("id"), lit(self._row_blocks))
        )
        replicated_dfs = [
            anchors.withColumn("row_block", explode_block_ids(self._row_blocks)),
            candidates.withColumn("block", explode_block_ids(self._anchor_blocks)),
        ]
        tiles = repartition_across_cluster(
            union_all(replicated_dfs), "block", "row_block"
        ).groupBy("block", "row_block")
        width = self._width
        schema = ", ".join(f"{name} long" for name in _HIT)
        hits = tiles.applyInArrow(
            lambda tile: _search_tile(tile, width, same_label, k), schema
        )
        return top_k_per_group(hits, ["anchor_id", "tag"], [desc("score"), "id"], k)


def _quantise_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    valid_df = embeddings.filter(isnotnull("vec_id") & isnotnull("label") & is_finite)
    row = struct(
        col("label").cast("string").alias("label"),
        transform("embedding", lambda x: floor(x.cast("double") * scale)).alias(
            "vector"
        ),
        is_anchor.eqNullSafe(True).alias("is_anchor"),
    )
    quantised_df = valid_df.select(
        col("vec_id").cast("long").alias("id"), row.alias("row")
    )
    return (
        quantised_df.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")
    )


def _score_range(tag: Column, low: Column, high: Column) -> Column:
    return struct(tag.cast("long").alias("tag"), low.alias("low"), high.alias("high"))


def _floor_scaled_score(score: Column, factor: float) -> Column:
    """Compute ``floor(score * factor)`` using integer arithmetic."""
    ratio = Fraction(factor).limit_denominator(1000)
    scaled = score * ratio.numerator
    divisor = lit(ratio.denominator)
    return call_function("div", scaled - pmod(scaled, divisor), divisor)


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    band: tuple[float, float] = (0.5, 0.95),
    scale: int = 256,
) -> DataFrame:
    """Return (``anchor_id``, ``positive_id``, ``negative_id``) triplets with the negative's ``rank`` and both scores.

    ``embeddings`` must have ``vec_id``, ``embedding`` and ``label``. Each component x is quantised to
    ``floor(scale * x)``. The score is the inner product with the anchor; rows rank by descending score, with
    ties broken by the smaller id. An anchor's positives are the top-ranked other rows with the same label.
    For each positive, the negatives are the top-ranked rows with a different label whose score lies within
    ``band`` times the positive's score, inclusive. A row scoring closer to the positive is more likely
    mislabelled than a hard negative. The band is applied with a precision of 0.001.

    Rows with a null id, label or vector, or with a null or non-finite component, are dropped. Shorter vectors
    are zero-padded. Duplicate ids are resolved by keeping the smallest row, ordered by label (as a string) and
    then by vector. A positive with a score below zero has an empty band. Other columns are ignored unless
    ``is_anchor`` references them. The result is empty if there are no anchors.
    """
    if positives < 1 or negatives < 1 or not 0 <= band[0] <= band[1] <= 1:
        raise ValueError(
            "positives and negatives must be positive, and the band must lie within 0 and 1"
        )
    grid = _TileGrid(_quantise_embeddings(embeddings, is_anchor, scale))
    full_range = array(_score_range(lit(0), lit(-MAX_SCORE), lit(MAX_SCORE)))
    positive_hits = grid.search(
        grid.anchors.withColumn("searches", full_range), True, positives
    )
    positive_pairs = materialize(
        positive_hits.selectExpr("anchor_id", "id AS tag", "score AS positive_score"),
        "positives",
    )

    score = col("positive_score")
    low = -_floor_scaled_score(-score, band[0])
    high = _floor_scaled_score(score, band[1])
    bands = positive_pairs.filter(low <= high).groupBy(col("anchor_id").alias("id"))
    bands = bands.agg(
        collect_list(_score_range(col("tag"), low, high)).alias("searches")
    )
    negative_hits = grid.search(grid.anchors.join(bands, "id"), False, negatives)
    return negative_hits.join(positive_pairs, ["anchor_id", "tag"]).selectExpr(
        "anchor_id",
        "tag AS positive_id",
        "position AS rank",
        "id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )
