"""Queries on the rating matrix, where a rating is a product's share of a shop label's receipt lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import peers, ratings
from tillroll.sources.tables import Tables


def shop_product_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating of every (shop label, product) pair with sales."""
    return ratings.compute_sales_shares(Tables(spark, data_dir).lines)


def ratings_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 85/15 train/test split of the ratings of shops that have an ID."""
    split_df = ratings.with_train_test_split(
        ratings.compute_shares_with_shop_id(Tables(spark, data_dir).lines)
    )
    return split_df.select("shop", "product_id", "shop_id", "rating", "split")


def rating_baseline_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE of four baseline predictors for comparison with the recommender."""
    return ratings.compute_baseline_errors(shop_product_ratings(spark, data_dir))


def product_best_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten shop labels per product, ranked by the product's share of the shop's sales."""
    return ratings.get_top_shops_per_product(shop_product_ratings(spark, data_dir))


def rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's rating quantiles across the shops that sell it."""
    return ratings.compute_rating_quantiles(shop_product_ratings(spark, data_dir))


def similar_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five similar shops for each shop label, based on product mix."""
    return peers.find_similar_shops(Tables(spark, data_dir).lines)


def shop_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster shop labels into six segments by broad category mix, for assortment planning."""
    tables = Tables(spark, data_dir)
    return peers.cluster_shops(tables.lines, tables.catalogue)
