"""Association rule mining and evaluation for basket items."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    desc,
    explode,
    isnotnull,
    lit,
    size,
    sqrt,
    transform,
    try_divide,
)

from tillroll.functions.receipts import is_valid_month
from tillroll.operators.baskets import label_baskets
from tillroll.operators.catalogue import label_numbers, encode_catalogue_labels
from tillroll.operators.itemsets import (
    MIN_SUPPORT,
    Itemsets,
    count_itemset_occurrences,
    mine_frequent_itemsets,
    frequent_pairs_per_group,
    mine,
)
from tillroll.operators.joins import attach
from tillroll.operators.ranking import with_global_row_number
from tillroll.operators.subsets import DistinctBaskets, deduplicate_baskets
from tillroll.session import small_tasks
from tillroll.workspace import materialize


def generate_association_rules(
    sets: DataFrame, by: Sequence[str] = (), min_confidence: float = 0.0
) -> DataFrame:
    """Generate one rule per itemset of two or more ``items`` and choice of ``consequent`` from it.

    ``confidence`` is the fraction of baskets containing the antecedent that also contain the
    consequent. ``lift`` is the confidence divided by the consequent's support.
    """
    candidates = (
        sets.filter(size("items") > 1)
        .withColumn("consequent", explode("items"))
        .withColumn("antecedent", array_remove("items", col("consequent")))
    )
    antecedents = sets.select(
        *by, col("items").alias("antecedent"), col("freq").alias("antecedent_freq")
    )
    consequents = sets.filter(size("items") == 1).select(
        *by, col("items")[0].alias("consequent"), col("freq").alias("consequent_freq")
    )
    candidates_with_freqs = attach(
        attach(candidates, antecedents, [*by, "antecedent"]),
        consequents,
        [*by, "consequent"],
    )
    confidence = col("freq") / col("antecedent_freq")
    lift = confidence / (col("consequent_freq") / col("baskets"))
    return candidates_with_freqs.withColumns(
        {"confidence": confidence, "lift": lift}
    ).filter(col("confidence") >= min_confidence)


def lift_margin(lift: int) -> Column:
    """Return an integer-valued column with the same sign as a rule's lift minus ``lift``.

    Uses decimal arithmetic to avoid rounding errors and overflow.
    """
    joint_freq, basket_count, antecedent_freq, consequent_freq = (
        col(name).cast("decimal(16, 0)")
        for name in ("freq", "baskets", "antecedent_freq", "consequent_freq")
    )
    return joint_freq * basket_count - antecedent_freq * consequent_freq * lift


def pair_rules(sets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Generate two-item rules, with ``antecedent`` as a scalar instead of an array."""
    rules = generate_association_rules(sets.filter(size("items") <= 2), by)
    return rules.withColumn("antecedent", col("antecedent")[0])


def label_pair_rules(
    lines: DataFrame, catalogue: DataFrame, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Mine chain-wide association rules between pairs of labels."""
    itemsets = mine_frequent_itemsets(
        label_baskets(lines, catalogue), min_support, max_size=2
    )
    return pair_rules(itemsets.as_lists())


def numbered_itemsets(sets: DataFrame) -> DataFrame:
    """Format itemsets for publishing, with a 0-based ``id`` in descending order of frequency."""
    ranked = with_global_row_number(
        sets.select("items", "freq"), [desc("freq"), "items"]
    )
    return ranked.select("items", "freq", (col("position") - 1).alias("id"))


def numbered_rules(rules: DataFrame) -> DataFrame:
    """Format rules for publishing, with a 0-based ``id`` in descending order of confidence."""
    formatted = rules.select(
        "antecedent", array("consequent").alias("consequent"), "confidence", "lift"
    )
    ranked = with_global_row_number(
        formatted, [desc("confidence"), "antecedent", "consequent"]
    )
    return ranked.select(*formatted.columns, (col("position") - 1).alias("id"))


def find_informative_rules(sets: DataFrame, min_z: float = 3.0) -> DataFrame:
    """Return rules whose confidence is significantly higher than that of all their parent rules.

    A parent rule has one antecedent label removed. ``baseline`` is the highest parent confidence, or
    the consequent's support for a single-label antecedent. ``z`` is the confidence gain in standard
    errors, under the null hypothesis that the true confidence equals the baseline (after Webb, 2007).
    """
    rules = generate_association_rules(sets)
    parent_rules = rules.select(
        col("antecedent").alias("shorter"),
        "consequent",
        col("confidence").alias("simpler"),
    )
    parent_antecedents = transform(
        "antecedent", lambda label: array_remove("antecedent", label)
    )
    parent_confidence = coalesce("simpler", col("consequent_freq") / col("baskets"))
    baseline = col("baseline")
    standard_error = sqrt(baseline * (1 - baseline) / col("antecedent_freq"))
    return (
        rules.withColumn("shorter", explode(parent_antecedents))
        .join(parent_rules, ["shorter", "consequent"], "left")
        .groupBy("antecedent", "consequent", "freq", "confidence", "antecedent_freq")
        .agg(F.max(parent_confidence).alias("baseline"))
        .withColumn("z", try_divide(col("confidence") - baseline, standard_error))
        .filter(col("z") >= min_z)
        .drop("antecedent_freq")
    )


def _decode_rule_labels(rules: DataFrame, label_mapping: DataFrame) -> DataFrame:
    for side in ("antecedent", "consequent"):
        lookup = label_mapping.withColumnRenamed("label", side)
        rules = attach(rules.withColumnRenamed(side, "number"), lookup, "number").drop(
            "number"
        )
    return rules


def mine_rules_per_shop(
    lines: DataFrame,
    catalogue: DataFrame,
    min_support: float = MIN_SUPPORT,
    min_freq: int = 3,
) -> DataFrame:
    """Mine two-label rules independently for each shop label, sharing the scans across shops.

    Baskets and counters grow with the input, so tasks are sized by line count and the result is materialized.
    Labels are encoded as integers to save space during mining; only the final rules are decoded.
    """
    by = ["shop"]
    label_mapping = label_numbers(catalogue)
    baskets = label_baskets(
        lines.filter(isnotnull("shop")),
        encode_catalogue_labels(catalogue, label_mapping),
        by,
    )
    with small_tasks(lines.sparkSession, lines.count()):
        itemsets = frequent_pairs_per_group(baskets, by, min_support, min_freq)
        rules = _decode_rule_labels(pair_rules(itemsets.as_lists(), by), label_mapping)
        columns = ["shop", "antecedent", "consequent", "freq", "confidence", "lift"]
        return materialize(rules.select(columns), "shop-rules")


def compute_monthly_confidence(
    lines: DataFrame, catalogue: DataFrame, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Compute each chain-wide two-label rule's confidence for every month its antecedent was sold."""
    by = ["year_month"]
    distinct_baskets = deduplicate_baskets(
        label_baskets(lines.filter(is_valid_month()), catalogue, by), by
    )
    itemsets = mine(distinct_baskets, min_support, max_size=2)
    monthly_counts = materialize(
        count_itemset_occurrences(distinct_baskets, itemsets, by), "monthly-itemsets"
    )

    rules = pair_rules(itemsets.as_lists()).select(
        "items",
        "antecedent",
        "consequent",
        col("confidence").alias("overall_confidence"),
    )
    antecedents = monthly_counts.filter(size("items") == 1).select(
        "year_month",
        col("items")[0].alias("antecedent"),
        col("freq").alias("antecedent_baskets"),
    )
    joint_freq = coalesce("freq", lit(0))
    return (
        rules.join(antecedents, "antecedent")
        .join(monthly_counts, ["year_month", "items"], "left")
        .select(
            "antecedent",
            "consequent",
            "year_month",
            "antecedent_baskets",
            joint_freq.alias("both_baskets"),
            (joint_freq / col("antecedent_baskets")).alias("confidence"),
            "overall_confidence",
        )
    )


def evaluate_on_holdout(itemsets: Itemsets, holdout: DistinctBaskets) -> DataFrame:
    """Compute each mined rule's antecedent count, hit count and confidence on the holdout baskets."""
    counts = materialize(
        count_itemset_occurrences(holdout, itemsets), "holdout-itemsets"
    )
    antecedent_counts = counts.select(
        col("items").alias("antecedent"), col("freq").alias("test_baskets")
    )
    hit_counts = counts.select("items", col("freq").alias("test_hits"))
    return (
        generate_association_rules(itemsets.as_lists())
        .join(antecedent_counts, "antecedent", "left")
        .join(hit_counts, "items", "left")
        .fillna(0, ["test_baskets", "test_hits"])
        .select(
            "antecedent",
            "consequent",
            "confidence",
            "test_baskets",
            "test_hits",
            try_divide("test_hits", "test_baskets").alias("test_confidence"),
        )
    )
