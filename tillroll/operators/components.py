"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

The number of iterations is logarithmic rather than linear in path length. Neighbours are aggregated and
never collected into adjacency lists, so a high-degree node costs no more than its edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
)

from tillroll.operators.joins import attach
from tillroll.workspace import materialize


def _orient_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return distinct edges directed from the larger ``node`` to the smaller ``neighbour``, without self-loops."""
    return (
        edges.filter(col(src_col) != col(dst_col))
        .select(
            greatest(src_col, dst_col).alias("node"),
            least(src_col, dst_col).alias("neighbour"),
        )
        .distinct()
    )


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("neighbour").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "neighbour")
    return attach(edges, min_neighbours, "neighbour", "left").select(
        "node", coalesce("least", "neighbour").alias("neighbour")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    endpoints = attach(edges, _get_min_neighbours(edges), "node").select(
        explode(array("node", "neighbour")).alias("end"), "least"
    )
    return _orient_edges(endpoints, "end", "least")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a star centre or a leaf with a single edge to a centre."""
    endpoints = edges.select(
        posexplode(array("node", "neighbour")).alias("side", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), count("*").alias("edges")
    )
    return degrees.filter((col("side") == 0) & (col("edges") > 1)).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` must have ``node`` and ``neighbour`` columns. Root nodes have no row of their own in the result.
    """
    edges = materialize(_orient_edges(edges, "node", "neighbour"), "edges")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "edges")
    return edges.withColumnRenamed("neighbour", "root")
