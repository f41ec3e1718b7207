"""Cross-selling with association rules: basket recommendations, stocking gaps and co-purchase groups."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    element_at,
    explode,
    inline,
    isnotnull,
    lit,
    min_by,
    size,
    sort_array,
    struct,
)

from tillroll.operators.catalogue import get_product_label_sets, get_product_labels
from tillroll.operators.components import connected_components
from tillroll.operators.itemsets import MIN_SUPPORT, mine, find_itemset_occurrences
from tillroll.operators.joins import attach, repartition_across_cluster
from tillroll.operators.ranking import collect_in_order, top_k_per_group
from tillroll.operators.rules import generate_association_rules, lift_margin, pair_rules
from tillroll.operators.subsets import deduplicate_baskets
from tillroll.workspace import materialize


def suggest_basket_labels(
    baskets: DataFrame, min_support: float = MIN_SUPPORT, k: int = 3
) -> DataFrame:
    """Suggest each basket's top ``k`` missing labels by confidence, using rules mined from ``baskets``.

    Suggestions are computed once per distinct basket. Only an antecedent's top ``k`` applicable
    rules can reach the result, so the rest are pruned before the shuffle.
    """
    baskets = materialize(baskets, "receipts")
    deduplicated = deduplicate_baskets(baskets)
    itemsets = mine(deduplicated, min_support)

    sortable_rule = struct(
        (-col("confidence")).alias("doubt"), "consequent", "confidence"
    )
    consequents = (
        generate_association_rules(itemsets.as_lists())
        .groupBy(col("antecedent").alias("itemset"))
        .agg(sort_array(collect_list(sortable_rule)).alias("rules"))
        .select(
            "itemset",
            col("rules.consequent").alias("labels"),
            col("rules.confidence").alias("confidences"),
        )
    )
    # A basket of n labels contains at most n of an antecedent's consequents, so the top n + k are enough.
    top_labels = F.slice("labels", 1, size("items") + k)
    label_position = array_position("labels", col("label")).cast("int")
    # Repartition: baskets are tiny on disk but fan out to many candidates, so scan partitions would be too large.
    repartitioned = replace(
        deduplicated, rows=repartition_across_cluster(deduplicated.rows, "basket")
    )
    candidates = (
        attach(
            find_itemset_occurrences(repartitioned, itemsets),
            materialize(consequents, "implied-labels"),
            "itemset",
        )
        .withColumn("label", explode(F.slice(array_except(top_labels, "items"), 1, k)))
        .groupBy("basket", "label")
        .agg(F.max(element_at("confidences", label_position)).alias("confidence"))
    )
    suggestions = (
        top_k_per_group(candidates, "basket", [desc("confidence"), "label"], k)
        .groupBy("basket")
        .agg(collect_in_order("position", "label", "confidence").alias("suggestions"))
        .join(deduplicated.rows, "basket")
        .select("items", "suggestions")
    )
    return attach(baskets, suggestions, "items").select(
        "receipt_id", inline("suggestions")
    )


def find_companion_labels(rules: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return each product's highest-confidence pair rule from one of its labels to a label it does not have."""
    product_labels = get_product_label_sets(catalogue).withColumn(
        "antecedent", explode("labels")
    )
    matching_rules = product_labels.join(rules, "antecedent").filter(
        ~array_contains("labels", col("consequent"))
    )
    best_rules = top_k_per_group(
        matching_rules,
        "product_id",
        [desc("confidence"), "consequent", "antecedent"],
        1,
    )
    return best_rules.select("product_id", "antecedent", "consequent", "confidence")


def shop_ranges(lines: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Materialise each shop's assortment as the distinct ``shop`` and ``label`` pairs with sales."""
    labelled_lines = attach(
        lines.filter(isnotnull("shop")), get_product_labels(catalogue), "product_id"
    )
    return materialize(labelled_lines.select("shop", "label").distinct(), "shop-ranges")


def find_stocking_gaps(shop_labels: DataFrame, rules: DataFrame) -> DataFrame:
    """Find labels a shop does not sell that are implied by labels it does, using rules with lift above 1."""
    positive_rules = rules.filter(lift_margin(1) > 0).select(
        col("antecedent").alias("label"), "consequent", "confidence"
    )
    candidates = attach(shop_labels, positive_rules, "label").withColumnRenamed(
        "consequent", "missing_label"
    )
    gaps = candidates.join(
        shop_labels.withColumnRenamed("label", "missing_label"),
        ["shop", "missing_label"],
        "left_anti",
    )
    return gaps.groupBy("shop", "missing_label").agg(
        count("*").alias("rule_count"),
        min_by("label", struct(-col("confidence"), "label")).alias("best_antecedent"),
        F.max("confidence").alias("confidence"),
    )


def find_co_purchase_groups(itemsets: DataFrame, min_lift: int = 3) -> DataFrame:
    """Group frequent labels into connected components, using frequent pairs that reach ``min_lift`` as edges."""
    edges = materialize(
        pair_rules(itemsets)
        .filter(lift_margin(min_lift) >= 0)
        .select(col("antecedent").alias("node"), col("consequent").alias("neighbour")),
        "links",
    )
    degrees = edges.groupBy("node").agg(count("*").alias("links"))
    labels = (
        itemsets.filter(size("items") == 1)
        .select(col("items")[0].alias("node"))
        .join(connected_components(edges), "node", "left")
        .join(degrees, "node", "left")
        .select(
            col("node").alias("label"),
            coalesce("root", "node").alias("group_label"),
            coalesce("links", lit(0)).alias("links"),
        )
    )
    group_sizes = labels.groupBy("group_label").agg(count("*").alias("group_size"))
    return attach(labels, group_sizes, "group_label").select(
        "label", "group_label", "group_size", "links"
    )
