"""Tests for the factor model, verified against NumPy on synthetic sales with known shop preferences."""

from __future__ import annotations

import json
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql.functions import array_repeat, col, lit, when

from tests.support import (
    make_catalogue_df,
    make_df,
    normalize_rows,
    make_lines_df,
    collect_rows,
)
from tillroll.operators import factor_model, peers, ratings, stocking
from tillroll.operators.factor_model import FactorModel
from tillroll.session import overriding

BAR_CODE = 5901234123457
PRODUCTS = [*range(59), BAR_CODE]
EDGE_CASE_LINES = [
    ("Depot", None, None, 1),
    (None, None, None, 2),
    ("Sklep1", None, None, None),
]


def make_sales(shops, month="2024-01"):
    """Generate sales that favour products with the shop's ID parity, omitting about 20% of shop-product pairs."""
    return [
        (f"Sklep{shop}", None, None, product, month)
        for shop in shops
        for product in PRODUCTS
        if random.Random(f"{shop} {product}").random() > 0.2
        for _ in range(9 if shop % 2 == product % 2 else 1)
    ]


SALES = [
    *make_sales(range(40)),
    *[("Sklep01", None, None, p, "2024-01") for p in range(1, 59, 2)],
]
SOLD_PAIRS = {(int(shop[5:]), product) for shop, _, _, product, _ in SALES}


@pytest.fixture(scope="module")
def recommender(spark):
    return stocking.Recommender(make_lines_df(spark, SALES + EDGE_CASE_LINES))


def collect_vectors(model, side):
    return {row.id: np.array(row.features) for row in model.vectors(side).collect()}


@pytest.fixture(scope="module")
def scores(recommender):
    model = recommender.model
    shop_vectors = collect_vectors(model, "shop")
    product_vectors = collect_vectors(model, "product")
    return {
        (s, p): float(x @ y) * model.scale
        for s, x in shop_vectors.items()
        for p, y in product_vectors.items()
    }


def get_top_products(scores, shop, candidates=PRODUCTS):
    return sorted(candidates, key=lambda product: -scores[shop, product])[:10]


def test_large_training_set_requires_explicit_block_count(spark, monkeypatch):
    monkeypatch.setattr(factor_model, "RATINGS_PER_BLOCK", 2)
    rows = [(shop, product, 1.0) for shop in range(3) for product in range(3)]
    training_set = factor_model.TrainingSet(
        make_df(spark, rows, "shop_id int, product_id bigint, rating double")
    )
    with pytest.raises(ValueError, match="blocks to 5 or more"):
        training_set.fit()
    with overriding(spark, {factor_model.BLOCKS_SETTING: 5}):
        assert (
            training_set.fit(factor_model.ALSSettings(iterations=1)).factors.count()
            == 6
        )


def test_split_is_unbiased_keeps_pairs_together_and_ignores_partitioning(
    spark, recommender
):
    rows = recommender.ratings.collect()
    train_count = sum(row.split == "train" for row in rows)
    assert abs(train_count - 0.85 * len(rows)) <= 2 * len(rows) ** 0.5
    assert (
        len({(r.shop_id, r.product_id, r.split) for r in rows})
        == len(SOLD_PAIRS)
        < len(rows)
    )
    shuffled_df = ratings.with_train_test_split(
        ratings.compute_shares_with_shop_id(
            make_lines_df(spark, SALES[::-1]).repartition(5)
        )
    )
    assert collect_rows(shuffled_df, *recommender.ratings.columns) == normalize_rows(
        rows
    )


def test_shop_vectors_match_least_squares_solution(recommender):
    model = recommender.model
    train_df = recommender.training.ratings
    rows = train_df.collect()
    product_vectors = collect_vectors(model, "product")
    assert model.scale == pytest.approx(np.mean([row.rating for row in rows]))
    recomputed_vectors = dict(model.solve("shop", train_df, 0.01).collect())
    for shop, vector in collect_vectors(model, "shop").items():
        shop_rows = [row for row in rows if row.shop_id == shop]
        x = np.array([product_vectors[row.product_id] for row in shop_rows])
        y = np.array([row.rating for row in shop_rows]) / model.scale
        expected = np.linalg.solve(
            x.T @ x + 0.01 * len(shop_rows) * np.eye(10), x.T @ y
        )
        assert vector == pytest.approx(expected, abs=1e-4)
        assert recomputed_vectors[shop] == pytest.approx(expected, abs=1e-4)


def test_model_is_reproducible_and_round_trips_through_save_and_load(
    spark, recommender, tmp_path
):
    stocking.Recommender(make_lines_df(spark, SALES[::-1]).repartition(3)).model.save(
        str(tmp_path)
    )
    loaded_model = FactorModel.load(spark, str(tmp_path))
    assert (loaded_model.rank, loaded_model.scale) == (
        10,
        pytest.approx(recommender.model.scale),
    )
    actual = collect_vectors(loaded_model, "product")
    expected = collect_vectors(recommender.model, "product")
    assert set(actual) == set(PRODUCTS)
    assert all(
        actual[product] == pytest.approx(expected[product], abs=1e-3)
        for product in PRODUCTS
    )


def test_heldout_predictions_are_dot_products_and_beat_constant_baseline(
    spark, recommender, scores
):
    predictions_df = recommender.heldout_predictions()
    for row in predictions_df.collect():
        assert row.prediction == pytest.approx(scores[row.shop_id, row.product_id])
    metrics = {row.model: row for row in recommender.compare_scalings().collect()}
    expected_rmse = RegressionEvaluator(labelCol="rating").evaluate(predictions_df)
    assert metrics["rescaled"].test_rmse == pytest.approx(expected_rmse)
    assert metrics["rescaled"].test_rmse < 0.3 * metrics["constant"].test_rmse
    assert metrics["rescaled"].test_rmse < 0.3 * metrics["raw"].test_rmse
    assert len({(row.train_rows, row.test_rows) for row in metrics.values()}) == 1

    cold_start_df = spark.createDataFrame(
        [(1, 777), (777, 1)], "shop_id int, product_id bigint"
    )
    assert recommender.model.predict(cold_start_df).isEmpty()


def test_tuning_flags_trial_with_lowest_test_rmse(recommender):
    trials = recommender.tune(ranks=(2, 10), regularisations=(0.01, 3.0)).collect()
    assert [trial for trial in trials if trial.best] == [
        min(trials, key=lambda t: t.test_rmse)
    ]
    default_trial = next(t for t in trials if (t.rank, t.regularisation) == (10, 0.01))
    assert default_trial.test_rmse == pytest.approx(
        recommender.errors().first().test_rmse, rel=1e-3
    )


def test_published_lists_contain_top_scores_and_match_known_preferences(
    recommender, scores
):
    shop_lists_df = stocking.shop_lists(recommender.model)
    expected = [
        (shop, position, product, scores[shop, product])
        for shop in range(40)
        for position, product in enumerate(get_top_products(scores, shop), start=1)
    ]
    assert collect_rows(stocking.explode_shop_lists(shop_lists_df)) == normalize_rows(
        expected
    )
    assert all(shop % 2 == product % 2 for shop, _, product, _ in expected)

    product_lists = dict(stocking.product_lists(recommender.model).collect())
    assert set(product_lists) == set(PRODUCTS)
    for product, payload in product_lists.items():
        top_shops = sorted(range(40), key=lambda shop: -scores[shop, product])[:10]
        assert json.loads(payload) == [
            {"shop_id": s, "rating": pytest.approx(scores[s, product])}
            for s in top_shops
        ]


def test_unstocked_lists_contain_only_catalogue_products_the_shop_never_sold(
    spark, recommender, scores
):
    catalogue_df = make_catalogue_df(
        spark, [(p, "Any", label) for p in range(45) for label in ("b", "a", None)]
    )
    expected = [
        (shop, position, product, scores[shop, product], "a")
        for shop in range(40)
        for position, product in enumerate(
            get_top_products(
                scores, shop, [p for p in range(45) if (shop, p) not in SOLD_PAIRS]
            ),
            start=1,
        )
    ]
    assert collect_rows(recommender.unstocked(catalogue_df)) == normalize_rows(expected)


def test_demand_aggregates_recommendations_per_product(recommender, scores):
    entries = [
        (s, p, n)
        for s in range(40)
        for n, p in enumerate(get_top_products(scores, s), start=1)
    ]
    expected = [
        (
            product,
            list_count,
            sum(p == product and (s, p) not in SOLD_PAIRS for s, p, _ in entries),
            min(position for _, p, position in entries if p == product),
        )
        for product, list_count in Counter(p for _, p, _ in entries).items()
    ]
    assert collect_rows(recommender.demand()) == normalize_rows(expected)


def test_diff_shop_lists_reports_retained_added_and_dropped_products(spark):
    def make_lists_df(products_by_shop):
        rows = [
            (
                shop,
                json.dumps(
                    [{"product_id": product, "rating": 1.0} for product in products]
                ),
            )
            for shop, products in products_by_shop.items()
        ]
        return make_df(spark, rows, "shop_id int, products string")

    diff_df = stocking.diff_shop_lists(
        make_lists_df({1: [5, 6, 7], 2: [5]}), make_lists_df({1: [7, 8, 5], 3: [9]})
    )
    assert collect_rows(diff_df) == [
        (1, (7, 5), (8,), (6,)),
        (2, (), (), (5,)),
        (3, (), (9,), ()),
    ]


def test_existing_model_gives_new_shops_recommendations_matching_their_preferences(
    spark, recommender
):
    new_sales = [*make_sales([0, 100, 101]), ("Sklep102", None, None, 777, "2024-01")]
    recommendations = stocking.recommend_for_new_shops(
        recommender.model, make_lines_df(spark, new_sales + EDGE_CASE_LINES)
    ).collect()
    assert Counter(row.shop_id for row in recommendations) == {100: 10, 101: 10}
    assert all(row.shop_id % 2 == row.product_id % 2 for row in recommendations)


def test_backtest_evaluates_recommendations_against_latest_month(spark):
    latest_sales = [
        (f"Sklep{s}", None, None, p, "2024-02")
        for s in (0, 1, 100)
        for p in (*range(0, 40, 2), 2)
    ]
    invalid_month_sales = [("Sklep2", None, None, 1, "2024-13")]
    results = stocking.backtest(
        make_lines_df(
            spark, SALES + latest_sales + invalid_month_sales + EDGE_CASE_LINES
        )
    ).collect()
    sales_counts = Counter(row[3] for row in SALES)
    popularity_baseline = sorted(
        sales_counts, key=lambda product: (-sales_counts[product], product)
    )[:10]
    sold_products = set(range(0, 40, 2))
    assert {row.shop_id for row in results} == {0, 1}
    for row in results:
        assert [product % 2 for product in row.products] == [row.shop_id] * 10
        assert row[2:] == (
            20,
            len(sold_products & set(row.products)),
            len(sold_products & set(popularity_baseline)),
        )


def test_implicit_feedback_recommends_products_matching_shop_preferences(spark):
    same_parity_sales = [
        row for row in make_sales(range(20)) if int(row[0][5:]) % 2 == row[3] % 2
    ]
    recommendations = stocking.recommend_from_counts(
        make_lines_df(spark, same_parity_sales + EDGE_CASE_LINES)
    ).collect()
    assert Counter(row.shop_id for row in recommendations) == dict.fromkeys(
        range(20), 10
    )
    assert all(
        row.shop_id % 2 == row.product_id % 2 and 0.5 < row.score < 1.5
        for row in recommendations
    )


def test_similar_products_are_ranked_by_cosine_similarity(recommender):
    model = recommender.model
    features_col = when(
        col("id") == 0, array_repeat(lit(0).cast("float"), 10)
    ).otherwise(col("features"))
    model = FactorModel(
        model.factors.withColumn("features", features_col), model.rank, model.scale
    )
    unit_vectors = {
        p: v / np.linalg.norm(v)
        for p, v in collect_vectors(model, "product").items()
        if v.any()
    }
    expected = [
        (product, position, neighbour, float(vector @ unit_vectors[neighbour]))
        for product, vector in unit_vectors.items()
        for position, neighbour in enumerate(
            sorted(
                set(unit_vectors) - {product}, key=lambda p: -vector @ unit_vectors[p]
            )[:5],
            1,
        )
    ]
    assert collect_rows(peers.find_similar_products(model)) == normalize_rows(expected)


def test_latest_month_changes_lists_only_for_shops_whose_sales_mix_shifted(spark):
    history = [*make_sales(range(40)), *make_sales([40], month="junk")]
    repeated_sales = make_sales(range(40), month="2024-02")
    shifted_sales = [
        (f"Sklep{shop}", None, None, product, "2024-02")
        for shop in (0, 2)
        for product in range(1, 59, 2)
    ]
    changes = stocking.diff_lists_for_latest_month(
        make_lines_df(spark, history + repeated_sales + 60 * shifted_sales)
    ).collect()
    assert {row.shop_id for row in changes} == set(range(41))
    assert {row.shop_id for row in changes if row.added or row.dropped} == {0, 2}
    assert all(
        len(row.added) >= 8 and all(p % 2 for p in row.added)
        for row in changes
        if row.added
    )
