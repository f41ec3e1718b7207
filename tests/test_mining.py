"""Test basket mining against brute-force reference implementations."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, pairwise, permutations
from unittest import mock

import pytest
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import functions as F
from pyspark.sql.functions import col, signum, sort_array

from tests.support import (
    make_catalogue_df,
    make_df,
    normalize_rows,
    make_lines_df,
    collect_rows,
)
from tillroll.operators import cross_selling, itemsets, rules, subsets
from tillroll.operators.baskets import (
    label_baskets,
    build_product_baskets,
    sample_receipts,
)
from tillroll.operators.components import connected_components
from tillroll.operators.product_pairs import find_top_product_pairs
from tillroll.plans import baskets as queries
from tillroll.session import overriding
from tillroll.sources.tables import Tables


def random_baskets(count, longest, items=12, seed=1):
    rng = random.Random(seed)
    return [
        sorted(rng.sample(range(items), rng.randint(0, longest))) for _ in range(count)
    ]


def make_baskets_df(spark, baskets):
    return make_df(spark, enumerate(baskets), "receipt_id bigint, items array<bigint>")


def count_subsets(baskets, min_freq, max_size=None):
    counts = Counter(
        subset
        for basket in baskets
        for size in range(1, (max_size or len(basket)) + 1)
        for subset in combinations(basket, size)
    )
    return {subset: freq for subset, freq in counts.items() if freq >= min_freq}


@pytest.fixture
def tiny_pieces(monkeypatch):
    monkeypatch.setattr(subsets, "PIECE_LENGTH", 3)
    monkeypatch.setattr(subsets, "TRIM_LENGTH", 2)


def test_chunked_mining_of_long_baskets_is_exact(spark, tiny_pieces):
    baskets = [*random_baskets(199, 7), [*range(12), 50, 51]]
    itemsets_df = itemsets.mine_frequent_itemsets(
        make_baskets_df(spark, baskets), 0.03
    ).as_lists()
    assert collect_rows(itemsets_df, "items", "freq") == normalize_rows(
        count_subsets(baskets, 6).items()
    )


@pytest.mark.parametrize(
    ("counters", "tables"), [(0, 3), (itemsets.LOOKAHEAD_COUNTERS, 1)]
)
def test_later_passes_read_only_pruned_baskets(spark, monkeypatch, counters, tables):
    item_counts = []
    materialize = itemsets.materialize

    def materialize_spy(df, purpose):
        materialized_df = materialize(df, purpose)
        item_counts.append(materialized_df.agg(F.sum(F.size("items"))).first()[0])
        return materialized_df

    monkeypatch.setattr(itemsets, "materialize", materialize_spy)
    monkeypatch.setattr(itemsets, "LOOKAHEAD_COUNTERS", counters)
    baskets = random_baskets(400, 8, items=30)
    for index, injected_items in enumerate(
        [[40, 41, 42, 43, 44, 45]] * 20 + [[50, 51, 52, 53]] * 20
    ):
        baskets[index] += injected_items
    itemsets_df = itemsets.mine_frequent_itemsets(
        make_baskets_df(spark, baskets), 0.03
    ).as_lists()
    assert collect_rows(itemsets_df, "items", "freq") == normalize_rows(
        count_subsets(baskets, 12).items()
    )
    assert item_counts == [6 + 4, 6, 6][-tables:]


def test_mining_stops_at_max_size(spark):
    baskets = random_baskets(60, 10)
    itemsets_df = itemsets.mine_frequent_itemsets(
        make_baskets_df(spark, baskets), 0.05, max_size=3
    ).as_lists()
    assert collect_rows(itemsets_df, "items", "freq") == normalize_rows(
        count_subsets(baskets, 3, max_size=3).items()
    )


def test_updated_basket_yields_only_new_subsets(spark):
    updates = [(False, basket, basket[1::3]) for basket in random_baskets(30, 12)]
    updates += [(True, [], []), (True, [2, 1], [1, 2])]
    subsets_df = subsets.generate_added_subsets(
        make_df(spark, updates, "is_new boolean, items array<int>, added array<int>")
    )
    expected = [
        (subset,)
        for is_new, basket, added in updates
        for size in range(3)
        for subset in combinations(sorted(basket), size)
        if is_new or {*subset} & {*added}
    ]
    assert collect_rows(subsets_df) == normalize_rows(expected)


def test_mining_works_with_auto_broadcast_disabled(spark):
    baskets = random_baskets(100, 5)
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        itemsets_df = itemsets.mine_frequent_itemsets(
            make_baskets_df(spark, baskets), 0.03
        ).as_lists()
        assert collect_rows(itemsets_df, "items", "freq") == normalize_rows(
            count_subsets(baskets, 3).items()
        )


def test_support_threshold_avoids_float_rounding_error(spark):
    assert 0.07 * 100 > 7
    baskets = [[1]] * 7 + [[2]] * 6 + [[]] * 87
    itemsets_df = itemsets.mine_frequent_itemsets(
        make_baskets_df(spark, baskets), 0.07
    ).as_lists()
    assert collect_rows(itemsets_df) == [((1,), 7, 100)]


def test_support_threshold_is_applied_per_group(spark, tiny_pieces):
    groups = {"large": random_baskets(200, 5), None: random_baskets(20, 5, seed=2)}
    rows = [(shop, basket) for shop, baskets in groups.items() for basket in baskets]
    result = itemsets.mine_frequent_itemsets(
        make_df(spark, rows, "shop string, items array<bigint>"),
        0.05,
        by=["shop"],
        min_freq=2,
    )
    expected = [
        (shop, subset, freq, len(baskets))
        for shop, baskets in groups.items()
        for subset, freq in count_subsets(baskets, max(2, len(baskets) // 20)).items()
    ]
    assert collect_rows(result.as_lists()) == normalize_rows(expected)


def test_pairs_per_group_are_exact_when_longest_baskets_are_handled_separately(
    spark, tiny_pieces
):
    huge_baskets = [[*range(index % 3, 36), 100 + index] for index in range(80)]
    groups = {
        "one huge basket": [*random_baskets(40, 4), huge_baskets[0]],
        "nothing but huge baskets": huge_baskets[:4],
        "a huge basket twice": [huge_baskets[0], huge_baskets[0], huge_baskets[1]],
        "more than a mask holds": [*random_baskets(1400, 2, items=100), *huge_baskets],
    }
    rows = [(shop, basket) for shop, baskets in groups.items() for basket in baskets]
    baskets_df = make_df(spark, rows, "shop string, items array<bigint>")
    result = itemsets.frequent_pairs_per_group(
        baskets_df, ["shop"], min_support=0.05, min_freq=3
    )
    expected = [
        (shop, subset, freq, len(shop_baskets))
        for shop, shop_baskets in groups.items()
        for subset, freq in count_subsets(
            shop_baskets, max(3, len(shop_baskets) / 20), max_size=2
        ).items()
    ]
    assert collect_rows(result.as_lists()) == normalize_rows(expected)


def test_itemsets_and_rules_match_fp_growth(spark, sample_dir):
    baskets_df = queries.receipt_baskets(spark, sample_dir)
    model = FPGrowth(minSupport=0.002, minConfidence=0.2).fit(baskets_df)
    itemsets_df = itemsets.mine_frequent_itemsets(baskets_df, 0.002).as_lists()
    expected_itemsets_df = model.freqItemsets.withColumn("items", sort_array("items"))
    assert collect_rows(itemsets_df, "items", "freq") == collect_rows(
        expected_itemsets_df
    )
    expected_rules_df = model.associationRules.select(
        sort_array("antecedent").alias("antecedent"),
        col("consequent")[0],
        "confidence",
        "lift",
    )
    rules_df = rules.generate_association_rules(itemsets_df, min_confidence=0.2)
    assert collect_rows(
        rules_df, "antecedent", "consequent", "confidence", "lift"
    ) == collect_rows(expected_rules_df)


def test_rules_match_hand_computed_values(spark):
    catalogue_df = make_catalogue_df(
        spark,
        [
            (1, "Beer", "Lager"),
            (2, "Beer", "Lager"),
            (3, "Packaging", "Crate"),
            (4, "Other", None),
        ],
    )
    sales = {
        "R1": [1, 1, 3],
        "R2": [2, 3],
        "R3": [1],
        "R4": [1],
        "R5": [4],
        "R6": [999],
        None: [3],
    }
    lines_df = make_lines_df(
        spark,
        [("Sklep1", r, None, p) for r, products in sales.items() for p in products],
    )
    itemsets_df = itemsets.mine_frequent_itemsets(
        label_baskets(lines_df, catalogue_df)
    ).as_lists()
    assert collect_rows(
        rules.numbered_rules(rules.generate_association_rules(itemsets_df))
    ) == [
        (("Crate",), ("Lager",), 1.0, 1.25, 0),
        (("Lager",), ("Crate",), 0.5, 1.25, 1),
    ]


def test_shop_rules_encode_labels_as_integers_and_decode_them_exactly(spark):
    # Synthetic labels, some of which differ only in case, whitespace or Unicode normalization form.
    labels = ["", "tea", "Tea", "tea ", "caf\u00e9", "cafe\u0301", "0", "long" * 500]
    catalogue_rows = [(index // 2, None, label) for index, label in enumerate(labels)]
    catalogue_df = make_catalogue_df(
        spark,
        [
            *catalogue_rows,
            *catalogue_rows,
            (0, None, None),
            (8, None, None),
            (None, None, "x"),
        ],
    )
    sales = [(f"R{n}", product) for n in range(3) for product in (0, 0, 1, 2, 3, None)]
    sales += [("unlabelled", 8), ("unlisted", 9), (None, 1)]
    lines_df = make_lines_df(
        spark, [("A", receipt, None, product) for receipt, product in sales]
    )
    with mock.patch.object(
        rules, "frequent_pairs_per_group", wraps=rules.frequent_pairs_per_group
    ) as mining_spy:
        rules_df = rules.mine_rules_per_shop(lines_df, catalogue_df)
    assert collect_rows(rules_df) == normalize_rows(
        ("A", *pair, 3, 1.0, 4 / 3) for pair in permutations(labels, 2)
    )
    assert dict(mining_spy.call_args.args[0].dtypes)["items"] == "array<bigint>"


def test_lift_comparison_is_exact_for_trillions_of_baskets(spark):
    trillion = 10**12
    counts = [
        (3 * trillion + offset, 9 * trillion, 3 * trillion, 3 * trillion)
        for offset in (-1, 0, 1)
    ]
    counts_df = make_df(
        spark,
        counts,
        "freq long, baskets long, antecedent_freq long, consequent_freq long",
    )
    assert [
        row[0] for row in counts_df.select(signum(rules.lift_margin(3))).collect()
    ] == [-1, 0, 1]


def test_suggestions_match_brute_force(spark, tiny_pieces):
    baskets = [*random_baskets(119, 5), [0, 1, 2, 3, 4, 5, 6, 7, 50]]
    freq = count_subsets(baskets, 3)
    expected = []
    for receipt, basket in enumerate(baskets):
        max_confidence = {}
        for subset in freq:
            missing_items = set(subset) - set(basket)
            if len(missing_items) == 1 and len(subset) > 1:
                label = missing_items.pop()
                confidence = (
                    freq[subset] / freq[tuple(item for item in subset if item != label)]
                )
                max_confidence[label] = max(confidence, max_confidence.get(label, 0))
        top_labels = sorted(
            max_confidence, key=lambda label: (-max_confidence[label], label)
        )[:3]
        expected += [
            (receipt, rank, label, max_confidence[label])
            for rank, label in enumerate(top_labels, start=1)
        ]
    suggestions_df = cross_selling.suggest_basket_labels(
        make_baskets_df(spark, baskets), 0.025
    )
    assert collect_rows(suggestions_df) == normalize_rows(expected)


def test_infrequent_products_are_pruned_but_empty_baskets_are_kept(spark):
    sales = [("R1", 1), ("R1", 7), ("R2", 1), ("R3", 8), ("R4", 9), ("R5", None)]
    lines_df = make_lines_df(
        spark, [("Sklep1", receipt, None, product) for receipt, product in sales]
    )
    assert collect_rows(build_product_baskets(lines_df, 0.5)) == [
        ("R1", (1,)),
        ("R2", (1,)),
        ("R3", ()),
        ("R4", ()),
    ]


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = random.Random(4).sample(range(200), 200)
    star_edges = [(350, leaf) for leaf in range(300, 350)]
    edges = [
        *pairwise(chain),
        *star_edges,
        (402, 401),
        (401, 400),
        (400, 402),
        (500, 500),
    ]
    roots = dict(
        connected_components(make_df(spark, edges, "node int, neighbour int")).collect()
    )
    members = {0: range(1, 200), 300: range(301, 351), 400: (401, 402)}
    assert roots == {node: root for root, nodes in members.items() for node in nodes}


def test_sampled_itemsets_match_brute_force_on_complete_sampled_baskets(
    spark, larger_sample_dir
):
    tables = Tables(spark, larger_sample_dir)
    all_baskets = dict(label_baskets(tables.lines, tables.catalogue).collect())
    sampled_receipts = (
        sample_receipts(tables.lines, 0.1).select("receipt_id").distinct().collect()
    )
    sample = [
        all_baskets[receipt] for receipt, in sampled_receipts if receipt in all_baskets
    ]
    assert abs(len(sample) - len(all_baskets) / 10) <= 1.5 * len(all_baskets) ** 0.5

    counts = count_subsets(sample, max(2, len(sample) / 1000), max_size=None)
    expected = [
        (items, freq, len(sample), freq / len(sample)) for items, freq in counts.items()
    ]
    assert collect_rows(
        queries.sampled_itemsets(spark, larger_sample_dir)
    ) == normalize_rows(expected)


@pytest.mark.parametrize(
    "baskets",
    [
        random_baskets(400, 6, items=25),
        [*random_baskets(300, 3, items=8), list(range(700))],
        [list(range(700))],
        [[1, 2], [1, 2], [3], [4, 5]],
    ],
    ids=[
        "ordinary",
        "with a huge receipt",
        "only a huge receipt",
        "fewer than asked for",
    ],
)
def test_top_pairs_have_exact_counts_and_omissions_are_within_error_bound(
    spark, baskets
):
    sales = [
        (f"R{n}", product) for n, basket in enumerate(baskets) for product in basket * 2
    ]
    lines_df = make_lines_df(
        spark,
        [("Sklep1", receipt, None, p) for receipt, p in [*sales, (None, 1), (None, 3)]],
    )
    top_pairs = {
        (a, b): receipts
        for a, b, receipts in find_top_product_pairs(lines_df).collect()
    }

    exact_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    assert len(top_pairs) == min(50, len(exact_counts))
    assert top_pairs == {pair: exact_counts[pair] for pair in top_pairs}
    max_omitted_count = max(
        (count for pair, count in exact_counts.items() if pair not in top_pairs),
        default=0,
    )
    assert max_omitted_count <= min(top_pairs.values()) + exact_counts.total() / 10_000
