"""Query tests with hand-computed results for a small retail chain, plus model quality checks on the sample data.

January has the baskets Ale+Nuts (twice), Ale+Crisps+Nuts, Ale and Milk. February has Ale+Nuts, Ale+Milk
and Crisps. So of 8 baskets, Ale is in 6, Nuts in 4, and Crisps and Milk in 2 each.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    posexplode,
    sort_array,
    var_pop,
)

from tests import odd_tables
from tests.support import make_df, normalize_rows, collect_rows
from tillroll.operators import peers, rules, stocking
from tillroll.plans import baskets, recommender, sales
from tillroll.sources.tables import Tables

ALE, NUTS, CRISPS, MILK = 1, 2, 3, 4
CATALOGUE = [
    (ALE, "Drinks", None, None, "Ale"),
    (NUTS, "Food", None, None, "Nuts"),
    (CRISPS, "Food", None, None, "Crisps"),
    (MILK, "Drinks", None, None, "Milk"),
]
RECEIPTS = [
    ("North", "2024-01", [ALE, NUTS]),
    ("North", "2024-01", [ALE, NUTS, NUTS, NUTS]),
    ("North", "2024-01", [ALE, CRISPS, NUTS]),
    ("South", "2024-01", [ALE]),
    ("South", "2024-01", [MILK]),
    ("North", "2024-02", [ALE, NUTS]),
    ("South", "2024-02", [ALE, MILK]),
    ("North", "2024-02", [CRISPS]),
]


@pytest.fixture(scope="module")
def chain(tmp_path_factory):
    lines = [
        (shop, f"R{receipt_no}", None, product, None, None, None, month)
        for receipt_no, (shop, month, products) in enumerate(RECEIPTS)
        for product in products
    ]
    tables = {"receipt_lines": lines, "catalogue": CATALOGUE}
    return odd_tables.write(tmp_path_factory.mktemp("chain"), tables)


def test_closed_itemsets_exclude_subsets_with_equal_support(spark, chain):
    assert collect_rows(baskets.closed_itemsets(spark, chain)) == normalize_rows(
        [
            (["Ale"], 6, False),
            (["Crisps"], 2, False),
            (["Milk"], 2, False),
            (["Ale", "Nuts"], 4, False),
            (["Ale", "Milk"], 1, True),
            (["Ale", "Crisps", "Nuts"], 1, True),
        ]
    )


def test_hierarchy_itemsets_treat_top_level_categories_as_items(spark, chain):
    assert collect_rows(baskets.hierarchy_itemsets(spark, chain)) == normalize_rows(
        [
            (0, ["Drinks"], 7, 0.875),
            (0, ["Food"], 5, 0.625),
            (0, ["Drinks", "Food"], 4, 0.5),
        ]
    )


def test_rule_confidence_is_reported_for_each_month_with_antecedent_sales(spark, chain):
    confidence_df = baskets.monthly_rule_confidence(spark, chain).filter(
        "antecedent = 'Ale' AND consequent > 'D'"
    )
    assert collect_rows(confidence_df.drop("antecedent")) == normalize_rows(
        [
            ("Nuts", "2024-01", 4, 3, 0.75, 4 / 6),
            ("Nuts", "2024-02", 2, 1, 0.5, 4 / 6),
            ("Milk", "2024-01", 4, 0, 0.0, 1 / 6),
            ("Milk", "2024-02", 2, 1, 0.5, 1 / 6),
        ]
    )


def test_holdout_check_evaluates_january_rules_on_february(spark, chain):
    holdout_df = baskets.rule_holdout_check(spark, chain)
    assert holdout_df.count() == 9
    assert collect_rows(
        holdout_df.filter("consequent = 'Nuts'").drop("consequent")
    ) == normalize_rows(
        [
            (["Ale"], 0.75, 2, 1, 0.5),
            (["Crisps"], 1.0, 1, 0, 0.0),
            (["Ale", "Crisps"], 1.0, 0, 0, None),
        ]
    )


def test_stocking_gaps_flag_shop_selling_antecedent_without_consequent(spark, chain):
    gaps_df = baskets.rule_stocking_gaps(spark, chain)
    assert collect_rows(gaps_df) == normalize_rows([("South", "Nuts", 1, "Ale", 4 / 6)])


def test_monthly_top_products_include_previous_month_rank_and_count(spark, chain):
    assert collect_rows(sales.top_products_per_month(spark, chain)) == [
        ("2024-01", 1, NUTS, 5, None, 0),
        ("2024-01", 2, ALE, 4, None, 0),
        ("2024-01", 3, CRISPS, 1, None, 0),
        ("2024-01", 4, MILK, 1, None, 0),
        ("2024-02", 1, ALE, 2, 2, 4),
        ("2024-02", 2, NUTS, 1, 1, 5),
        ("2024-02", 3, CRISPS, 1, 3, 1),
        ("2024-02", 4, MILK, 1, 4, 1),
    ]


def test_informative_rules_exclude_redundant_longer_rules(spark):
    """Across 400 baskets, a and b are correlated, while c is independent of both with 50% support."""
    counts = {"a": 100, "b": 200, "c": 200, "ab": 100, "ac": 50, "bc": 100, "abc": 50}
    rows = [(list(items), freq, 400) for items, freq in counts.items()]
    itemsets_df = make_df(spark, rows, "items array<string>, freq long, baskets long")
    assert collect_rows(rules.find_informative_rules(itemsets_df)) == normalize_rows(
        [
            (["a"], "b", 100, 1.0, 0.5, 10.0),
            (["b"], "a", 100, 0.5, 0.25, (200 / 3) ** 0.5),
        ]
    )


@pytest.fixture(scope="module")
def sample(spark, larger_sample_dir):
    tables = Tables(spark, larger_sample_dir)
    trained_recommender = stocking.Recommender(tables.lines)
    return (
        tables,
        trained_recommender,
        trained_recommender.ratings.select("shop_id", "product_id").distinct(),
    )


def compute_sold_fraction(recommendations_df, sold_df):
    return (
        recommendations_df.join(sold_df, ["shop_id", "product_id"], "left_semi").count()
        / recommendations_df.count()
    )


def test_model_beats_zero_baseline_and_personalizes_recommendations(sample):
    _, trained_recommender, sold_df = sample
    recommendations_df = trained_recommender.model.products_for_shops()
    product_sets_df = recommendations_df.groupBy("shop_id").agg(
        sort_array(collect_list("product_id")).alias("products")
    )
    assert (
        product_sets_df.select("products").distinct().count()
        >= product_sets_df.count() / 2
        and compute_sold_fraction(recommendations_df, sold_df) >= 0.25
    )
    mse_exprs = ("avg(pow(rating - prediction, 2))", "avg(pow(rating, 2))")
    model_mse, baseline_mse = (
        trained_recommender.heldout_predictions().selectExpr(*mse_exprs).first()
    )
    assert model_mse < baseline_mse


def test_count_based_and_new_shop_recommendations_overlap_actual_sales(
    spark, larger_sample_dir, sample
):
    tables, _, sold_df = sample
    assert (
        compute_sold_fraction(stocking.recommend_from_counts(tables.lines), sold_df)
        >= 0.7
    )
    assert (
        compute_sold_fraction(
            recommender.new_shop_recommendations(spark, larger_sample_dir), sold_df
        )
        >= 0.1
    )


def test_shop_clusters_explain_at_least_20_percent_of_variance(sample):
    tables, _, _ = sample
    profiles_df = peers.build_category_profiles(tables.lines, tables.catalogue).select(
        posexplode("profile")
    )
    sum_of_squares = (var_pop("col") * count("*")).alias("squares")
    total_ss_df = profiles_df.groupBy("pos").agg(sum_of_squares).agg(F.sum("squares"))
    within_cluster_ss_df = peers.cluster_shops(tables.lines, tables.catalogue).agg(
        F.sum(col("distance") ** 2)
    )
    assert within_cluster_ss_df.first()[0] <= 0.8 * total_ss_df.first()[0]
