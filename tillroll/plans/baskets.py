"""Market-basket queries. An itemset is frequent if it appears in at least 0.1% of all baskets."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll.operators import baskets, cross_selling, itemsets, rules
from tillroll.operators.months import get_latest_month, split_off_latest_month
from tillroll.operators.product_pairs import find_top_product_pairs
from tillroll.operators.subsets import deduplicate_baskets
from tillroll.plans.outputs import (
    get_database_name,
    create_publishing_run,
    resolve_output_folder,
    publish_result,
)
from tillroll.session import small_tasks
from tillroll.sinks import results
from tillroll.sinks.receipts import ReceiptTable
from tillroll.sources.tables import Tables
from tillroll.workspace import materialize, run_concurrently


def _mine_label_itemsets(
    spark: SparkSession, data_dir: str, max_size: int | None = None
) -> DataFrame:
    return itemsets.mine_frequent_itemsets(
        receipt_baskets(spark, data_dir), max_size=max_size
    ).as_lists()


def receipt_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted, distinct leaf-category labels of each receipt that has a catalogued line."""
    tables = Tables(spark, data_dir)
    return baskets.label_baskets(tables.basket_lines, tables.catalogue)


def receipt_label_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each receipt's labels including duplicates, to show multiple purchases that baskets omit."""
    tables = Tables(spark, data_dir)
    return baskets.build_label_lists(tables.lines, tables.catalogue)


def stored_receipt_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the lines to a table bucketed by receipt, then profile each receipt without a shuffle.

    The latest month is loaded separately to simulate a monthly incremental load.
    """
    tables = Tables(spark, data_dir)
    output = resolve_output_folder(spark, output)
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    receipt_table = ReceiptTable(
        spark, get_database_name(output), f"{output}/tables", num_buckets
    )
    is_latest = col("year_month").eqNullSafe(get_latest_month(tables.lines))
    for load_number, load_filter in enumerate([~is_latest, is_latest]):
        receipt_table.load(tables.lines.filter(load_filter), load_number)
    return baskets.build_receipt_profiles(receipt_table.read(), tables.catalogue)


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count baskets by number of labels, to estimate the cost of itemset mining."""
    return baskets.compute_size_distribution(receipt_baskets(spark, data_dir))


def frequent_itemsets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish all frequent label itemsets."""
    numbered = rules.numbered_itemsets(_mine_label_itemsets(spark, data_dir))
    return publish_result(
        create_publishing_run(spark, output), results.ITEMSETS, numbered
    )


def association_rules(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish all association rules from the frequent label itemsets, with confidence and lift."""
    numbered = rules.numbered_rules(
        rules.generate_association_rules(_mine_label_itemsets(spark, data_dir))
    )
    return publish_result(create_publishing_run(spark, output), results.RULES, numbered)


def informative_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statistically significant rules that are not explained by a simpler rule."""
    return rules.find_informative_rules(_mine_label_itemsets(spark, data_dir))


def closed_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed frequent itemsets (no superset has equal support), flagging the maximal ones."""
    return itemsets.find_closed_itemsets(_mine_label_itemsets(spark, data_dir))


def hierarchy_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets at each of the top three levels of the category hierarchy."""
    tables = Tables(spark, data_dir)
    level_baskets = baskets.build_hierarchy_baskets(
        tables.basket_lines, tables.catalogue, levels=(0, 1, 2)
    )
    itemsets_df = itemsets.mine_frequent_itemsets(
        level_baskets, by=["level"]
    ).as_lists()
    return itemsets_df.select(
        "level", "items", "freq", (col("freq") / col("baskets")).alias("support")
    )


def product_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine product-level association rules, including products missing from the catalogue."""
    product_baskets = baskets.build_product_baskets(
        Tables(spark, data_dir).basket_lines, itemsets.MIN_SUPPORT
    )
    rules_df = rules.generate_association_rules(
        itemsets.mine_frequent_itemsets(product_baskets).as_lists()
    )
    return rules_df.select("antecedent", "consequent", "freq", "confidence", "lift")


def shop_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine two-label rules per ``shop`` value, from pairs in at least three of that shop's baskets."""
    tables = Tables(spark, data_dir)
    return rules.mine_rules_per_shop(tables.basket_lines, tables.catalogue)


def monthly_rule_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each two-label rule's monthly confidence, to distinguish stable rules from seasonal ones."""
    tables = Tables(spark, data_dir)
    return rules.compute_monthly_confidence(tables.basket_lines, tables.catalogue)


def rule_holdout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules from the earlier months and evaluate them on the latest month as a holdout set."""
    tables = Tables(spark, data_dir)
    train_baskets, test_baskets = (
        baskets.label_baskets(lines, tables.catalogue)
        for lines in split_off_latest_month(tables.lines)
    )
    train_itemsets, holdout = run_concurrently(
        spark,
        [
            lambda: itemsets.mine_frequent_itemsets(train_baskets),
            lambda: deduplicate_baskets(test_baskets),
        ],
    )
    return rules.evaluate_on_holdout(train_itemsets, holdout)


def basket_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the association rules to suggest up to three labels that each basket does not already contain.

    All lines and baskets are sorted, so tasks are sized by line count and the result is materialized.
    """
    with small_tasks(spark, Tables(spark, data_dir).basket_lines.count()):
        suggestions = cross_selling.suggest_basket_labels(
            receipt_baskets(spark, data_dir)
        )
        return materialize(suggestions, "suggestions")


def rule_stocking_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels a shop has never sold that chain-wide rules associate with labels it does sell."""
    tables = Tables(spark, data_dir)
    steps = [cross_selling.shop_ranges, rules.label_pair_rules]
    assortments, chain_rules = run_concurrently(
        spark, [partial(step, tables.lines, tables.catalogue) for step in steps]
    )
    return cross_selling.find_stocking_gaps(assortments, chain_rules)


def co_purchase_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group labels into connected components of strong co-purchases, as candidates for shelving together."""
    return cross_selling.find_co_purchase_groups(
        _mine_label_itemsets(spark, data_dir, max_size=2)
    )


def sampled_itemsets(
    spark: SparkSession, data_dir: str, chance: float = 0.1
) -> DataFrame:
    """Quickly estimate the frequent itemsets from a reproducible random sample of baskets (10% by default)."""
    tables = Tables(spark, data_dir)
    sample = baskets.label_baskets(
        baskets.sample_receipts(tables.basket_lines, chance), tables.catalogue
    )
    return (
        itemsets.mine_frequent_itemsets(sample, min_freq=2)
        .as_lists()
        .withColumnsRenamed({"freq": "sample_freq", "baskets": "sample_size"})
        .withColumn("support", col("sample_freq") / col("sample_size"))
    )


def approx_top_product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the top 50 product pairs by receipt count, with error within a small fraction of all pairs."""
    return find_top_product_pairs(Tables(spark, data_dir).basket_lines)
