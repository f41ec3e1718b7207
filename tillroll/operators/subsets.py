"""Enumerate the subsets of baskets by extending itemsets one item at a time.

Identical baskets are deduplicated and processed once, with a weight. Long baskets are split into chunks
distributed across the cluster; each chunk generates the subsets whose first item falls in its range.
Subsets should be filtered and aggregated in the task that generates them; they are never materialized
or shuffled as individual rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_except,
    col,
    collect_list,
    concat,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from tillroll.operators.joins import attach, repartition_across_cluster
from tillroll.workspace import materialize, materialize_with_metrics

PIECE_LENGTH = 256

# Pruning shuffles a basket's items once, which pays off when it has several times more pairs than items.
TRIM_LENGTH = 12


def item_columns(size: int) -> list[str]:
    """Return the column names for an itemset of the given size, in ascending item order."""
    return [f"item_{position}" for position in range(1, size + 1)]


@dataclass(frozen=True)
class DistinctBaskets:
    """Baskets deduplicated within each group, with ``items``, a ``weight`` and a ``basket`` id per row."""

    rows: DataFrame
    count: int
    longest: int


def deduplicate_baskets(baskets: DataFrame, by: Sequence[str] = ()) -> DistinctBaskets:
    """Deduplicate baskets and materialize the result, since every mining level reads it again."""
    weighted_baskets = (
        baskets.groupBy(*by, "items")
        .agg(F.count("*").alias("weight"))
        .withColumn("basket", monotonically_increasing_id())
    )
    rows, (count, max_length) = materialize_with_metrics(
        weighted_baskets, "baskets", F.sum("weight"), F.max(F.size("items"))
    )
    return DistinctBaskets(rows, count or 0, max_length or 0)


def _is_longer_than(length: int) -> Column:
    return F.size("items") > length


def _keep_short_baskets(baskets: DataFrame, length: int) -> DataFrame:
    return baskets.filter(~_is_longer_than(length)).withColumn("_start", lit(1))


def _split_baskets(baskets: DataFrame) -> DataFrame:
    chunk_starts = sequence(lit(1), F.size("items"), lit(PIECE_LENGTH))
    return repartition_across_cluster(
        baskets.withColumn("_start", explode(chunk_starts)), xxhash64("items"), "_start"
    )


def chunk_baskets(baskets: DataFrame) -> DataFrame:
    """Chunk baskets for ``generate_subsets``, so that a long basket is processed by multiple tasks."""
    return _keep_short_baskets(baskets, PIECE_LENGTH).unionByName(
        _split_baskets(baskets.filter(_is_longer_than(PIECE_LENGTH)))
    )


def prune_and_chunk_baskets(
    distinct_baskets: DistinctBaskets,
    wanted: DataFrame,
    by: Sequence[str],
    only_long: bool = False,
) -> DataFrame:
    """Like ``chunk_baskets``, but first prune the items that are not an ``item_1`` in ``wanted``.

    Only baskets longer than ``TRIM_LENGTH`` are pruned, or longer than ``PIECE_LENGTH`` if ``only_long``
    is set. Shorter baskets are not shuffled.
    """
    length_threshold = PIECE_LENGTH if only_long else TRIM_LENGTH
    short_baskets = _keep_short_baskets(distinct_baskets.rows, length_threshold)
    if distinct_baskets.longest <= length_threshold:
        return short_baskets
    group_cols = [name for name in distinct_baskets.rows.columns if name != "items"]
    long_baskets = distinct_baskets.rows.filter(_is_longer_than(length_threshold))
    exploded_items = long_baskets.select(*group_cols, explode("items").alias("item_1"))
    pruned_baskets = (
        attach(
            exploded_items, wanted.select(*by, "item_1"), [*by, "item_1"], "left_semi"
        )
        .groupBy(*group_cols)
        .agg(sort_array(collect_list("item_1")).alias("items"))
    )
    return short_baskets.unionByName(
        materialize(_split_baskets(pruned_baskets), "pieces")
    )


def extend(itemsets: DataFrame, size: int, or_not: bool = False) -> DataFrame:
    """Extend each itemset to ``size`` items, emitting one row per basket item from ``_start`` onwards.

    If ``or_not`` is set, also emit the unextended itemset, with null as its last item.
    """
    candidate_items = F.slice(
        "items", col("_start"), lit(PIECE_LENGTH) if size == 1 else F.size("items")
    )
    next_item = posexplode(
        array_append(candidate_items, None) if or_not else candidate_items
    ).alias("_step", f"item_{size}")
    extended = itemsets.select("*", next_item)
    return extended.withColumn("_start", col("_start") + col("_step") + 1).drop("_step")


def has_remaining_items(count: int) -> Column:
    """Check whether an itemset's basket has at least ``count`` items from ``_start`` onwards."""
    return F.size("items") - col("_start") + 1 >= count


def generate_subsets(chunks: DataFrame, size: int) -> DataFrame:
    """Generate the subsets of ``size`` items from chunked baskets. Aggregate them before any shuffle."""
    for current_size in range(1, size + 1):
        chunks = extend(chunks, current_size)
    return chunks


def generate_added_subsets(updated_baskets: DataFrame) -> DataFrame:
    """Generate the subsets of up to two ``items`` introduced by each basket's ``added`` items.

    These are the added items, the pairs with at least one of them, and the empty set if the basket ``is_new``.
    """
    # Put the added items first, since each pair is generated from its earlier item. Nulls pad smaller subsets.
    ordered_items = concat("added", array_except("items", "added")).alias("items")
    first_items = when(col("is_new"), array_append("added", None)).otherwise(
        col("added")
    )
    prefixes = updated_baskets.select(
        ordered_items, posexplode(first_items).alias("_start", "item_1")
    )
    next_start = when(isnull("item_1"), F.size("items") + 1).otherwise(
        col("_start") + 2
    )
    subsets = extend(prefixes.withColumn("_start", next_start), 2, or_not=True)
    return subsets.select(
        sort_array(array_compact(array(*item_columns(2)))).alias("items")
    )
