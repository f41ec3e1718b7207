"""Build and summarise baskets, the sorted sets of ``items`` on each receipt.

A receipt is identified by a non-null ``receipt_id``, regardless of shop or month. Sets are aggregated
map-side, so even a very large receipt needs only one set per task, bounded by the catalogue's label count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    flatten,
    inline,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tillroll.functions.sampling import is_sampled
from tillroll.operators.catalogue import get_product_descriptions, get_product_labels
from tillroll.operators.joins import attach
from tillroll.operators.ranking import with_global_row_number
from tillroll.operators.sales import count_lines_by
from tillroll.schemas import CATEGORY_COLUMNS
from tillroll.workspace import materialize


def _filter_valid_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(isnotnull("receipt_id") & isnotnull("product_id"))


def collect_sorted_set(column: Column | str) -> Column:
    """Aggregate the distinct non-null values of a group into a sorted array."""
    return sort_array(collect_set(column))


def label_baskets(
    lines: DataFrame, catalogue: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Build a basket of leaf-level labels per ``by`` group and receipt with a catalogued product.

    A product contributes the labels from all of its catalogue rows. A basket whose labels are all
    null is kept as an empty basket.
    """
    labelled_lines = _filter_valid_lines(lines).join(
        get_product_labels(catalogue), "product_id"
    )
    return labelled_lines.groupBy(*by, "receipt_id").agg(
        collect_sorted_set("label").alias("items")
    )


def build_hierarchy_baskets(
    lines: DataFrame, catalogue: DataFrame, levels: Sequence[int]
) -> DataFrame:
    """Build one basket per receipt and category ``level``, shuffling the lines only once."""
    level_columns = {level: CATEGORY_COLUMNS[level] for level in levels}
    categories = catalogue.select("product_id", *level_columns.values()).distinct()
    level_structs = [
        struct(lit(level).alias("level"), collect_sorted_set(name).alias("items"))
        for level, name in level_columns.items()
    ]
    return (
        _filter_valid_lines(lines)
        .join(categories, "product_id")
        .groupBy("receipt_id")
        .agg(array(*level_structs).alias("levels"))
        .select("receipt_id", inline("levels"))
    )


def build_product_baskets(lines: DataFrame, min_support: float) -> DataFrame:
    """Build one basket of product IDs per receipt, pruning products that cannot reach ``min_support``.

    Basket size is bounded by this pruning rather than by the catalogue: at most
    ``lines per receipt / min_support`` products remain.
    """
    valid_lines = _filter_valid_lines(lines)
    receipt_count = valid_lines.select("receipt_id").distinct().count()
    frequent_products = (
        count_lines_by(valid_lines, "product_id")
        .filter(col("amount") >= int(receipt_count * min_support))
        .select("product_id", col("product_id").alias("item"))
    )
    masked_lines = valid_lines.join(
        materialize(frequent_products, "common-products"), "product_id", "left"
    )
    return masked_lines.groupBy("receipt_id").agg(
        collect_sorted_set("item").alias("items")
    )


def build_label_lists(lines: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return each receipt's labels, one entry per line, along with the labels that occur more than once.

    Labels are shuffled as counts and only expanded in the final projection.
    """
    label_counts = (
        attach(
            _filter_valid_lines(lines),
            get_product_descriptions(catalogue),
            "product_id",
        )
        .groupBy("receipt_id", col("description").alias("label"))
        .agg(count("*").alias("lines"))
    )
    count_struct = when(isnotnull("label"), struct("label", "lines"))
    receipts = label_counts.groupBy("receipt_id").agg(
        F.sum("lines").alias("line_count"),
        sort_array(collect_list(count_struct)).alias("tallies"),
    )
    expanded_labels = transform(
        "tallies", lambda t: array_repeat(t["label"], t["lines"].cast("int"))
    )
    repeated = F.filter("tallies", lambda t: t["lines"] > 1)
    return receipts.select(
        "receipt_id",
        "line_count",
        flatten(expanded_labels).alias("labels"),
        repeated["label"].alias("repeated_labels"),
    )


def build_receipt_profiles(line_counts: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return each receipt's line count, distinct product, shop and month counts, and basket, if any.

    ``line_counts`` must have an ``amount`` column. No shuffle is needed if it is bucketed by receipt.
    """
    distinct_columns = {
        "products": "product_id",
        "shops": "shop",
        "months": "year_month",
    }
    profiles = line_counts.groupBy("receipt_id").agg(
        F.sum("amount").alias("line_count")
    )
    for name, column in distinct_columns.items():
        # Aggregate separately: multiple distinct counts in one aggregation cause an Expand and a shuffle.
        counts = line_counts.groupBy("receipt_id").agg(
            count_distinct(column).alias(name)
        )
        profiles = profiles.join(counts, "receipt_id")
    return profiles.join(label_baskets(line_counts, catalogue), "receipt_id", "left")


def compute_size_distribution(baskets: DataFrame) -> DataFrame:
    """Return the count, share and cumulative share of baskets for each basket size."""
    size_counts = baskets.groupBy(size("items").alias("label_count")).agg(
        count("*").alias("baskets")
    )
    ordered = with_global_row_number(
        size_counts, ["label_count"], accumulating="baskets"
    )
    return ordered.select("label_count", "baskets", "share", "cumulative_share")


def flatten_baskets(baskets: DataFrame, separator: str = ",") -> DataFrame:
    """Join each basket's items into a delimited string, adding the count since the string can be ambiguous."""
    return baskets.select(
        "receipt_id",
        size("items").alias("label_count"),
        concat_ws(separator, "items").alias("items"),
    )


def sample_receipts(lines: DataFrame, fraction: float, seed: int = 42) -> DataFrame:
    """Return all lines for a random ``fraction`` of receipts, filtering before any shuffle."""
    return lines.filter(is_sampled(fraction, seed, "receipt_id"))
