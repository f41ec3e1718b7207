"""Level-wise frequent itemset mining with Apriori (Agrawal and Srikant, 1994).

Each pass over the deduplicated baskets extends only the itemsets already found frequent and sums their
weights with map-side aggregation. Tasks hold counters rather than baskets, so a label that appears in a
third of all baskets is still a single counter and causes no skew. Between passes, baskets and items that
cannot be part of a larger frequent itemset are pruned (Park et al., 1995).
FP-growth would collect all of that label's baskets in one task, and could not mine many groups,
each with its own support threshold, in the same scans.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    sort_array,
    transform,
)

from tillroll.operators.joins import attach, union_all
from tillroll.operators.ranking import top_k_per_group
from tillroll.operators.subsets import (
    DistinctBaskets,
    has_remaining_items,
    deduplicate_baskets,
    extend,
    chunk_baskets,
    prune_and_chunk_baskets,
    item_columns,
    generate_subsets,
)
from tillroll.workspace import materialize, materialize_with_metrics, run_concurrently

MIN_SUPPORT = 0.001

# Per-group pair mining skips pair generation for up to MASK_BITS baskets longer than USUAL_LENGTH.
USUAL_LENGTH = 32
MASK_BITS = 64

# Count two itemset sizes in one pass when that needs at most this many counters.
LOOKAHEAD_COUNTERS = 4_000_000


def meets_min_support(freq: Column, baskets: Column, min_support: float) -> Column:
    """Check ``freq >= min_support * baskets`` with integers, as float rounding can be off by one basket."""
    support = Fraction(str(min_support))
    return freq * support.denominator >= baskets * support.numerator


@dataclass(frozen=True)
class Itemsets:
    """Frequent itemsets by size. ``levels[n]`` holds those with ``n + 1`` items, one item per column.

    Each row has the ``by`` grouping columns, the itemset's ``freq`` and the group's ``baskets`` count.
    """

    levels: Sequence[DataFrame]
    by: Sequence[str] = ()

    def as_lists(self) -> DataFrame:
        """Return the itemsets of all sizes, each as a sorted ``items`` array."""
        return union_all(
            [
                level.select(
                    *self.by,
                    array(*item_columns(size)).alias("items"),
                    "freq",
                    "baskets",
                )
                for size, level in enumerate(self.levels, start=1)
            ]
        )


def _filter_by_level(
    candidates: DataFrame, level: DataFrame, by: Sequence[str], size: int
) -> DataFrame:
    join_keys = [*by, *item_columns(size)]
    return attach(candidates, level.select(*join_keys), join_keys, "left_semi")


class _SupportThreshold:
    """Per-group frequency threshold that combines a minimum support and a minimum absolute count."""

    def __init__(
        self,
        distinct_baskets: DistinctBaskets,
        by: Sequence[str],
        min_support: float,
        min_freq: int,
    ):
        self._by = by
        self._min_support = min_support
        self._min_freq = min_freq
        self._overall = lit(distinct_baskets.count).cast("bigint")
        if by:
            totals = distinct_baskets.rows.groupBy(*by).agg(
                F.sum("weight").alias("baskets")
            )
            self._totals = materialize(totals, "group-sizes")

    def with_baskets(self, rows: DataFrame) -> DataFrame:
        """Add a ``baskets`` column with the basket count of each row's group."""
        if self._by:
            return attach(rows, self._totals, self._by)
        return rows.withColumn("baskets", self._overall)

    def is_reached_by(self, freq: Column) -> Column:
        has_min_support = meets_min_support(freq, col("baskets"), self._min_support)
        return (freq >= self._min_freq) & has_min_support

    def store_frequent(self, counts: DataFrame, size: int) -> tuple[DataFrame, int]:
        """Materialize the frequent itemsets and return them with the number that have ``size`` items."""
        frequent = self.with_baskets(counts).filter(self.is_reached_by(col("freq")))
        materialized, (num_frequent,) = materialize_with_metrics(
            frequent, "itemsets", count(f"item_{size}")
        )
        return materialized, num_frequent


def _count_itemsets(candidates: DataFrame, by: Sequence[str], size: int) -> DataFrame:
    return candidates.groupBy(*by, *item_columns(size)).agg(
        F.sum("weight").alias("freq")
    )


def _count_single_items(
    distinct_baskets: DistinctBaskets, by: Sequence[str]
) -> DataFrame:
    return _count_itemsets(
        distinct_baskets.rows.withColumn("item_1", explode("items")), by, 1
    )


def _match_frequent_prefixes(
    chunks: DataFrame, levels: Sequence[DataFrame], by: Sequence[str], room: int
) -> DataFrame:
    """Find the last level's itemsets in each basket that are followed by at least ``room`` more items.

    Baskets and prefixes with too few remaining items are filtered out before each join.
    """
    size = len(levels) + room
    prefixes = chunks.filter(has_remaining_items(size))
    for length, level in enumerate(levels, start=1):
        prefixes = _filter_by_level(
            extend(prefixes, length).filter(has_remaining_items(size - length)),
            level,
            by,
            length,
        )
    return prefixes


def _generate_candidates(
    chunks: DataFrame, levels: Sequence[DataFrame], by: Sequence[str], size: int
) -> DataFrame:
    """Extend the last level's itemsets to at most ``size`` items, keeping each new adjacent pair frequent."""
    candidates = _match_frequent_prefixes(chunks, levels, by, room=1)
    if size == 2:
        second_items = levels[0].select(*by, col("item_1").alias("item_2"))
        return attach(extend(candidates, 2), second_items, [*by, "item_2"], "left_semi")
    # Represent single items as (item, null) pairs so that unextended candidates also match the join.
    pairs = union_all([level.drop("freq", "baskets") for level in levels[:2]])
    for length in range(len(levels) + 1, size + 1):
        extended = extend(candidates, length, or_not=length > len(levels) + 1)
        join_keys = [*by, *item_columns(length)[-2:]]
        candidates = attach(extended, pairs.toDF(*join_keys), join_keys, "left_semi")
    return candidates


def _prune_baskets(
    chunks: DataFrame, levels: Sequence[DataFrame], by: Sequence[str]
) -> DataFrame:
    """Drop items that cannot be in a frequent itemset of the next size, then deduplicate the baskets.

    To be in a frequent (k + 1)-itemset, an item must appear in at least k of the basket's frequent k-itemsets.
    """
    size = len(levels)
    basket_keys = [*by, "basket", "weight"]
    matches = _match_frequent_prefixes(chunks, levels, by, room=0)
    exploded = matches.withColumn("item", explode(array(item_columns(size))))
    retained_items = (
        exploded.groupBy(*basket_keys, "item").count().filter(col("count") >= size)
    )
    pruned = retained_items.groupBy(basket_keys).agg(
        sort_array(collect_list("item")).alias("items")
    )
    deduplicated = pruned.filter(F.size("items") > size).groupBy(*by, "items")
    deduplicated = deduplicated.agg(
        F.sum("weight").alias("weight"), F.min("basket").alias("basket")
    )
    return chunk_baskets(materialize(deduplicated, "shrunk-baskets"))


def mine(
    distinct_baskets: DistinctBaskets,
    min_support: float = MIN_SUPPORT,
    *,
    by: Sequence[str] = (),
    min_freq: int = 1,
    max_size: int | None = None,
) -> Itemsets:
    """Find the itemsets that meet both ``min_support`` and ``min_freq`` within each group of baskets.

    If ``by`` is empty, all baskets are treated as one group.
    """
    threshold = _SupportThreshold(distinct_baskets, by, min_support, min_freq)
    frequent_items, num_frequent = threshold.store_frequent(
        _count_single_items(distinct_baskets, by), 1
    )
    levels, num_pairs = [frequent_items], None
    chunks = prune_and_chunk_baskets(
        distinct_baskets, frequent_items, by, only_long=True
    )
    # A frequent (n + 1)-itemset requires n + 1 frequent n-item subsets.
    while len(levels) != max_size and num_frequent > len(levels):
        if len(levels) > 2:
            chunks = _prune_baskets(chunks, levels, by)
        size = len(levels) + 1
        if (
            num_pairs
            and num_frequent * num_pairs <= LOOKAHEAD_COUNTERS
            and size != max_size
        ):
            size += 1
        counts = _count_itemsets(
            _generate_candidates(chunks, levels, by, size), by, size
        )
        frequent, num_frequent = threshold.store_frequent(counts, size)
        last_item_col = f"item_{size}"
        if size > len(levels) + 1:
            levels.append(frequent.filter(isnull(last_item_col)).drop(last_item_col))
        levels.append(frequent.filter(isnotnull(last_item_col)))
        num_pairs = num_pairs or num_frequent
    return Itemsets(levels, tuple(by))


def mine_frequent_itemsets(
    baskets: DataFrame,
    min_support: float = MIN_SUPPORT,
    *,
    by: Sequence[str] = (),
    min_freq: int = 1,
    max_size: int | None = None,
) -> Itemsets:
    """Deduplicate the baskets and run ``mine`` on the result."""
    distinct_baskets = deduplicate_baskets(baskets, by)
    return mine(
        distinct_baskets, min_support, by=by, min_freq=min_freq, max_size=max_size
    )


def frequent_pairs_per_group(
    baskets: DataFrame,
    by: Sequence[str],
    min_support: float = MIN_SUPPORT,
    min_freq: int = 1,
) -> Itemsets:
    """Mine frequent items and pairs for many groups, each of which may have a few very large baskets.

    Each group's longest baskets are excluded from pair generation. Their number stays below the
    frequency threshold, so every frequent pair still occurs in the remaining baskets. A per-item
    bitmask records which excluded baskets contain the item and is used to restore exact pair counts.
    """
    distinct_baskets = deduplicate_baskets(baskets, by)
    threshold = _SupportThreshold(distinct_baskets, by, min_support, min_freq)

    long_baskets = distinct_baskets.rows.filter(
        (F.size("items") > USUAL_LENGTH) & (col("weight") == 1)
    )
    longest_baskets = top_k_per_group(
        long_baskets, by, [F.size("items").desc(), "basket"], MASK_BITS
    )
    excludable = threshold.with_baskets(longest_baskets).filter(
        ~threshold.is_reached_by(col("position"))
    )
    (frequent_items, _), excluded = run_concurrently(
        baskets.sparkSession,
        [
            lambda: threshold.store_frequent(
                _count_single_items(distinct_baskets, by), 1
            ),
            lambda: materialize(excludable, "longest-baskets"),
        ],
    )
    masks = (
        excluded.select(*by, "position", explode("items").alias("item"))
        .groupBy(*by, "item")
        .agg(bit_or(expr("shiftleft(1L, position - 1)")).alias("mask"))
    )

    remaining = replace(
        distinct_baskets,
        rows=distinct_baskets.rows.join(excluded, "basket", "left_anti"),
    )
    pairs = _count_itemsets(
        generate_subsets(prune_and_chunk_baskets(remaining, frequent_items, by), 2),
        by,
        2,
    )
    for item_col in item_columns(2):
        item_masks = masks.withColumnsRenamed(
            {"item": item_col, "mask": f"{item_col}_mask"}
        )
        pairs = attach(pairs, item_masks, [*by, item_col], "left")
    excluded_freq = bit_count(col("item_1_mask").bitwiseAND(col("item_2_mask")))
    freq = (col("freq") + coalesce(excluded_freq, lit(0))).alias("freq")
    frequent_pairs, _ = threshold.store_frequent(
        pairs.select(*by, *item_columns(2), freq), 2
    )
    return Itemsets([frequent_items, frequent_pairs], tuple(by))


def find_itemset_occurrences(
    distinct_baskets: DistinctBaskets, itemsets: Itemsets
) -> DataFrame:
    """Return one row for each distinct basket and each mined ``itemset`` it contains.

    Prefixes are extended by equi-joins with each level, which avoids a cross join of baskets and itemsets.
    """

    def iter_occurrences_by_size() -> Iterator[DataFrame]:
        matches = prune_and_chunk_baskets(
            distinct_baskets, itemsets.levels[0], itemsets.by
        )
        for size, level in enumerate(itemsets.levels, start=1):
            matches = _filter_by_level(extend(matches, size), level, itemsets.by, size)
            yield matches.select(
                *distinct_baskets.rows.columns,
                array(*item_columns(size)).alias("itemset"),
            )

    return union_all(list(iter_occurrences_by_size()))


def count_itemset_occurrences(
    distinct_baskets: DistinctBaskets, itemsets: Itemsets, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each mined itemset's ``freq`` per group of the given baskets, omitting zero counts."""
    occurrences = find_itemset_occurrences(distinct_baskets, itemsets)
    return occurrences.groupBy(*by, col("itemset").alias("items")).agg(
        F.sum("weight").alias("freq")
    )


def find_closed_itemsets(itemsets: DataFrame) -> DataFrame:
    """Return itemsets with no superset of equal ``freq``, flagged ``maximal`` if no superset is frequent."""
    immediate_subsets = explode(
        transform("items", lambda item: array_remove("items", item))
    )
    superset_freqs = (
        itemsets.select(immediate_subsets.alias("items"), "freq")
        .groupBy("items")
        .agg(F.max("freq").alias("larger_freq"))
    )
    return (
        itemsets.join(superset_freqs, "items", "left")
        .filter(~col("freq").eqNullSafe(col("larger_freq")))
        .select("items", "freq", isnull("larger_freq").alias("maximal"))
    )
