"""Top-k maximum inner product search: find the highest-scoring candidates for each query vector.

Queries and candidates are DataFrames with ``id`` and ``features`` columns. The candidates are counted and
broadcast if small enough. Otherwise the search runs in three stages, each raising the score threshold
(``bar``) that a query's further matches must exceed (after Teflioudi et al., 2015, and Ram and Gray, 2012):

1. broadcast the highest-norm vectors, which account for most of the top dot products;
2. partition the rest into blocks of near neighbours and search each query's most promising (``home``) block;
3. search any other block only if its upper bound exceeds the query's threshold.

Both strategies are exact and return the same rows, except that they may break ties differently when scores
differ only by rounding error. Tasks emit only the top scores per query, never the full score matrix.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    sqrt,
    xxhash64,
)
from pyspark.sql.types import DoubleType, LongType, StructType

from tillroll.functions import dense
from tillroll.operators.joins import attach, repartition_across_cluster
from tillroll.operators.ranking import with_group_row_number, top_k_per_group
from tillroll.workspace import materialize, create_empty_df

BROADCAST_LIMIT = 50_000
NUM_TOP_NORM_CANDIDATES = 20_000
BLOCK_SIZE = 4096
QUERIES_PER_GROUP = 20_000

# Caps the size of the block bounds sent to every task. The block size grows to stay within this limit.
MAX_PIVOTS = 16_384

# Scores within this relative tolerance are ties, so the search need not scan every duplicate of a vector.
FLOAT_TOLERANCE = 1e-9


def length(vector: Column) -> Column:
    """Return the Euclidean (L2) norm of a vector."""
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x * x))


def find_top_k_matches(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    excluded: DataFrame | None = None,
    broadcast_limit: int = BROADCAST_LIMIT,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return the top ``k`` candidates for each query ``id`` as ``match``, ``score`` and ``position``.

    ``excluded`` holds (``id``, ``match``) pairs to skip. They are joined to their query and masked
    before ranking, so a query emits ``k`` rows regardless of how many exclusions it has.
    """
    queries = queries.select("id", "features", lit(-math.inf).alias("bar"))
    if excluded is not None:
        match_id = col("match").cast(candidates.schema["id"].dataType)
        masks = excluded.groupBy("id").agg(collect_set(match_id).alias("masked"))
        queries = queries.join(masks, "id", "left")

    candidates = candidates.select("id", "features")
    schema = (
        StructType()
        .add("id", queries.schema["id"].dataType)
        .add("match", candidates.schema["id"].dataType)
        .add("score", DoubleType())
    )
    num_candidates = candidates.count()
    if num_candidates == 0:
        matches = create_empty_df(queries.sparkSession, schema)
    elif num_candidates <= broadcast_limit:
        matches = _search_broadcast(queries, candidates, k, schema)
    else:
        sorted_by_norm = candidates.orderBy(length(col("features")).desc(), "id")
        top_norm = materialize(
            sorted_by_norm.limit(min(NUM_TOP_NORM_CANDIDATES, broadcast_limit)),
            "longest",
        )
        queries = materialize(queries, "queries")
        initial_matches = materialize(
            _search_broadcast(queries, top_norm, k, schema), "matches"
        )

        remaining = candidates.join(top_norm, "id", "left_anti")
        block_size = max(block_size, math.ceil(num_candidates / MAX_PIVOTS))
        block_members, bounds = _build_blocks(
            remaining, math.ceil(num_candidates / block_size), block_size
        )
        matches = _search_blocks(
            queries, initial_matches, block_members, bounds, k, schema
        )

    return top_k_per_group(matches, "id", [desc("score"), "match"], k)


def find_nearest_neighbours(vectors: DataFrame, k: int, **search_options) -> DataFrame:
    """Run ``find_top_k_matches`` on the vectors against themselves, excluding self-matches."""
    matches = find_top_k_matches(vectors, vectors, k + 1, **search_options).filter(
        col("id") != col("match")
    )
    return top_k_per_group(matches, "id", [desc("score"), "match"], k)


def _search_broadcast(
    queries: DataFrame, candidates: DataFrame, k: int, schema: StructType
) -> DataFrame:
    broadcast_candidates = queries.sparkSession.sparkContext.broadcast(
        candidates.toArrow()
    )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from dense.top_k_dot_products(
                batch, broadcast_candidates.value, k
            ).to_batches()

    return repartition_across_cluster(queries, "id").mapInArrow(search_batches, schema)


def _raise_score_thresholds(
    queries: DataFrame, matches: DataFrame, k: int
) -> DataFrame:
    """Raise the threshold (``bar``) of each query with at least ``k`` matches to its ``k``-th best score."""
    ranked = top_k_per_group(matches, "id", [desc("score")], k)
    kth_scores = ranked.filter(col("position") == k).select("id", "score")
    threshold = coalesce(col("score") + F.abs("score") * FLOAT_TOLERANCE, col("bar"))
    return (
        queries.join(kth_scores, "id", "left")
        .withColumn("bar", threshold)
        .select(queries.columns)
    )


def _assign_cells(candidates: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add each candidate's nearest pivot (``cell``), its ``angle`` to that pivot and its norm (``length``)."""
    unit_pivots, pivot_norms = dense.normalize_vectors(pivots)

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in dense.slice_batch(batch, len(pivots)):
                vectors = dense.to_matrix(chunk["features"])
                nearest = (vectors @ pivots.T - pivot_norms**2 / 2).argmax(axis=1)
                unit_vectors, norms = dense.normalize_vectors(vectors)
                angles = np.arccos(
                    np.clip((unit_vectors * unit_pivots[nearest]).sum(axis=1), -1, 1)
                )
                cell_columns = {"cell": nearest, "angle": angles, "length": norms}
                yield pa.record_batch(
                    {"id": chunk["id"], "features": chunk["features"], **cell_columns}
                )

    schema = StructType(list(candidates.schema))
    schema.add("cell", LongType()).add("angle", DoubleType()).add(
        "length", DoubleType()
    )
    return materialize(
        repartition_across_cluster(candidates, "id").mapInArrow(assign_batches, schema),
        "cells",
    )


def _build_blocks(
    candidates: DataFrame, num_cells: int, block_size: int
) -> tuple[DataFrame, dense.BlockBounds]:
    """Return the candidates with their ``block``, and the block bounds. Oversized cells are split by norm."""
    sample = candidates.orderBy(xxhash64("id"), "id").limit(num_cells).toArrow()
    pivots = dense.to_matrix(sample["features"])
    ranked = with_group_row_number(
        _assign_cells(candidates, pivots), "cell", [desc("length"), "id"]
    )
    norm_bucket = floor((col("position") - 1) / block_size)
    block_members = materialize(
        ranked.withColumn("block", norm_bucket * num_cells + col("cell")), "blocks"
    )

    block_stats = block_members.groupBy("block").agg(
        F.max("angle").alias("angle"),
        F.max("length").alias("longest"),
        F.min("length").alias("shortest"),
    )
    stats_table = block_stats.toArrow().sort_by("block")
    bounds = {name: stats_table[name].to_numpy() for name in stats_table.column_names}
    return block_members, dense.BlockBounds(
        pivot=pivots[bounds["block"] % num_cells], **bounds
    )


def _route_queries(
    queries: DataFrame, bounds: dense.BlockBounds, *, to_home: bool
) -> DataFrame:
    """Materialize one row per query and ``block`` whose upper bound exceeds the query's threshold.

    ``to_home`` selects whether to consider only the query's home block or only the other blocks.
    """

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in dense.slice_batch(batch, len(bounds.block)):
                vectors = dense.to_matrix(chunk["features"])
                above_threshold = (
                    bounds.upper_bounds(vectors) > np.asarray(chunk["bar"])[:, None]
                )
                is_home = np.asarray(chunk["home"])[:, None] == bounds.block
                query_indices, block_indices = np.nonzero(
                    above_threshold & (is_home == to_home)
                )
                yield chunk.take(query_indices).append_column(
                    "block", pa.array(bounds.block[block_indices])
                )

    schema = StructType(list(queries.schema)).add("block", LongType())
    return materialize(
        repartition_across_cluster(queries, "id").mapInArrow(route_batches, schema),
        "visits",
    )


def _score_routed_queries(
    routed: DataFrame, block_members: DataFrame, k: int, schema: StructType
) -> DataFrame:
    """Score queries against their blocks. To limit skew, replicate hot blocks and salt their queries."""
    replica_counts = routed.groupBy("block").agg(
        ceil(count("*") / QUERIES_PER_GROUP).alias("copies")
    )
    queries = attach(routed, replica_counts, "block").select(
        *routed.columns, pmod(xxhash64("id"), "copies").alias("copy")
    )
    replica_id = explode(sequence(lit(0), col("copies") - 1)).alias("copy")
    blocks = attach(block_members, replica_counts, "block").select(
        "block", "id", "features", replica_id
    )

    def search_block(query_group: pa.Table, block: pa.Table) -> pa.Table:
        if query_group.num_rows == 0:
            return pa.table(
                {
                    "id": query_group["id"],
                    "match": block["id"][:0],
                    "score": np.zeros(0),
                }
            )
        return dense.top_k_dot_products(query_group, block, k)

    group_keys = ("block", "copy")
    return (
        queries.groupBy(*group_keys)
        .cogroup(blocks.groupBy(*group_keys))
        .applyInArrow(search_block, schema)
    )


def _search_blocks(
    queries: DataFrame,
    initial_matches: DataFrame,
    block_members: DataFrame,
    bounds: dense.BlockBounds,
    k: int,
    schema: StructType,
) -> DataFrame:
    """Return ``initial_matches`` plus the matches from blocks that could contain higher scores."""

    def assign_home_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in dense.slice_batch(batch, len(bounds.block)):
                home_blocks = bounds.block[
                    bounds.homes(dense.to_matrix(chunk["features"]))
                ]
                yield chunk.append_column("home", pa.array(home_blocks))

    queries = _raise_score_thresholds(queries, initial_matches, k)
    home_schema = StructType(list(queries.schema)).add("home", LongType())
    queries = materialize(
        repartition_across_cluster(queries, "id").mapInArrow(
            assign_home_blocks, home_schema
        ),
        "queries",
    )
    home_matches = _score_routed_queries(
        _route_queries(queries, bounds, to_home=True), block_members, k, schema
    )
    matches = initial_matches.unionByName(materialize(home_matches, "matches"))
    remaining_routes = _route_queries(
        _raise_score_thresholds(queries, matches, k), bounds, to_home=False
    )
    return matches.unionByName(
        _score_routed_queries(remaining_routes, block_members, k, schema)
    )
