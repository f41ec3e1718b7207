"""Find the most frequently co-purchased product pairs without counting every pair on every receipt."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, size, xxhash64

from tillroll.operators.baskets import collect_sorted_set
from tillroll.operators.ranking import with_global_row_number
from tillroll.operators.subsets import chunk_baskets, generate_subsets
from tillroll.workspace import materialize, materialize_with_metrics


def _count_top_pairs(receipt_products: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` most frequent product pairs in (receipt, product) rows, with exact counts."""
    baskets = (
        receipt_products.groupBy("receipt_id")
        .agg(collect_sorted_set("product_id").alias("items"))
        .filter(size("items") > 1)
    )
    counts = (
        generate_subsets(chunk_baskets(baskets), 2)
        .groupBy(col("item_1").alias("product_a"), col("item_2").alias("product_b"))
        .agg(count("*").alias("receipts"))
    )
    return materialize(
        counts.orderBy(desc("receipts"), "product_a", "product_b").limit(k), "pairs"
    )


def find_top_product_pairs(
    lines: DataFrame, k: int = 50, tolerance: float = 1 / 10_000
) -> DataFrame:
    """Return the approximate top ``k`` product pairs, with the exact number of ``receipts`` containing both.

    The error bound is ``tolerance`` times the sum of all pair counts: no omitted pair's count exceeds a
    returned pair's by more than this. A pair cannot be more frequent than either of its products, so only
    products whose receipt count exceeds the bound are paired. The bound grows quadratically with receipt
    size, so very large receipts cause more pruning. If this yields fewer than ``k`` pairs, the next most
    frequent products are added in increasingly large batches, always counting over whole receipts.
    """
    receipt_products = materialize(
        lines.select("receipt_id", "product_id").dropna().distinct(), "contents"
    )
    basket_size = col("count").cast("double")
    total_pairs = (
        receipt_products.groupBy("receipt_id")
        .count()
        .agg(F.sum(basket_size * (basket_size - 1) / 2))
    )
    error_bound = (total_pairs.first()[0] or 0) * tolerance
    product_counts = receipt_products.groupBy("product_id").count()
    frequent_products, (num_candidates,) = materialize_with_metrics(
        product_counts.filter(col("count") > error_bound).select("product_id"),
        "common-products",
        count("*"),
    )
    top_pairs = _count_top_pairs(
        receipt_products.join(frequent_products, "product_id", "left_semi"), k
    )
    if top_pairs.count() == k:
        return top_pairs

    ranked_products = with_global_row_number(
        product_counts, [desc("count"), xxhash64("product_id"), "product_id"]
    )
    num_products = ranked_products.count()
    while num_candidates < num_products and top_pairs.count() < k:
        num_candidates = 4 * num_candidates + k
        candidates = ranked_products.filter(col("position") <= num_candidates)
        top_pairs = _count_top_pairs(
            receipt_products.join(candidates, "product_id", "left_semi"), k
        )
    return top_pairs
