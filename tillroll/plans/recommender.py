"""Queries that train the factor model and generate recommendations. Scores use the sales share scale."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs.publish import report_error
from tillroll.operators import peers, stocking, stored_lists
from tillroll.operators.factor_model import FactorModel, fit
from tillroll.operators.months import split_off_latest_month
from tillroll.operators.ratings import compute_shares_with_shop_id
from tillroll.plans.outputs import (
    create_publishing_run,
    resolve_output_folder,
    publish_result,
)
from tillroll.sinks import results
from tillroll.sources.tables import Tables
from tillroll.workspace import materialize, run_concurrently


def _build_recommender(spark: SparkSession, data_dir: str) -> stocking.Recommender:
    return stocking.Recommender(Tables(spark, data_dir).lines)


def shop_recommendations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the top ten product recommendations per shop, and report the model's prediction error."""
    recommender = _build_recommender(spark, data_dir)
    run = create_publishing_run(spark, output)
    recommendations = stocking.shop_lists(recommender.model)
    published_df, _ = run_concurrently(
        spark,
        [
            partial(publish_result, run, results.SHOP_LISTS, recommendations),
            partial(report_error, recommender, run),
        ],
    )
    return published_df


def product_recommendations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the top ten shop recommendations per product, for warehouse distribution."""
    recommendations = stocking.product_lists(_build_recommender(spark, data_dir).model)
    return publish_result(
        create_publishing_run(spark, output), results.PRODUCT_LISTS, recommendations
    )


def stored_recommendations_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse recommendation lists stored by earlier releases, in any of their formats, into one row per entry."""
    return stored_lists.parse_list_entries(Tables(spark, data_dir).stored_lists)


def recommender_factors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train, save and reload the model, then return its shop and product factor vectors."""
    model_path = f"{resolve_output_folder(spark, output)}/model"
    _build_recommender(spark, data_dir).model.save(model_path)
    return FactorModel.load(spark, model_path).factors


def heldout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the held-out ratings, excluding cold-start shops and products."""
    return _build_recommender(spark, data_dir).heldout_predictions()


def recommender_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare training and held-out RMSE on rescaled and raw sales shares with a constant baseline."""
    return _build_recommender(spark, data_dir).compare_scalings()


def recommender_lead_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the model significantly beats a constant baseline, using 1,000 shop-level bootstrap samples."""
    return _build_recommender(spark, data_dir).lead_over_constant()


def recommender_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search three ranks and two regularisation strengths, returning the errors with the best flagged."""
    return _build_recommender(spark, data_dir).tune()


def unstocked_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top ten catalogued products that each shop has never sold."""
    return _build_recommender(spark, data_dir).unstocked(
        Tables(spark, data_dir).catalogue
    )


def recommended_product_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shops each product is recommended to, and how many of them do not sell it yet."""
    return _build_recommender(spark, data_dir).demand()


def recommendation_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each shop's recommendations with and without the latest month, to assess churn before republishing."""
    return stocking.diff_lists_for_latest_month(Tables(spark, data_dir).lines)


def recommender_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest recommendations from earlier months on the latest month's sales, with a best-seller baseline."""
    return stocking.backtest(Tables(spark, data_dir).lines)


def new_shop_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend products for shops that opened in the latest month, using a model trained on earlier months."""
    history_lines, latest_month_lines = split_off_latest_month(
        Tables(spark, data_dir).lines
    )
    model = fit(materialize(compute_shares_with_shop_id(history_lines), "ratings"))
    return stocking.recommend_for_new_shops(model, latest_month_lines)


def count_based_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top ten products per shop, using line counts as implicit feedback."""
    return stocking.recommend_from_counts(Tables(spark, data_dir).lines)


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's five nearest neighbours by factor vector, i.e. products sold in similar shops."""
    return peers.find_similar_products(_build_recommender(spark, data_dir).model)
