"""The shop-by-product rating matrix. A rating is a product's share of a shop label's lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    grouping,
    isnotnull,
    lit,
    percentile_approx,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from tillroll.functions.receipts import shop_number
from tillroll.functions.sampling import is_sampled
from tillroll.operators.joins import attach
from tillroll.operators.ranking import top_k_per_group
from tillroll.operators.sales import count_lines_by


def ratings_from_counts(counts: DataFrame) -> DataFrame:
    """Normalize the ``amount`` per shop label and product into ratings that sum to 1 per label.

    Labels that share a ``shop_id``, such as ``Sklep27`` and ``Sklep027``, are normalized separately.
    """
    total = F.sum("amount")
    # total > 0 is always true, but it blocks pushdown of later shop_id filters below this aggregation.
    # A pushed-down filter would parse every line's label and shuffle the lines a second time.
    shop_totals = counts.groupBy("shop").agg(
        when(total > 0, shop_number()).alias("shop_id"), total.alias("shop_total")
    )
    rating = (col("amount") / col("shop_total")).alias("rating")
    return attach(counts, shop_totals, "shop").select(
        "shop", "product_id", "shop_id", "amount", "shop_total", rating
    )


def compute_sales_shares(lines: DataFrame) -> DataFrame:
    """Compute ratings from all lines with a shop and a product, including products not in the catalogue."""
    return ratings_from_counts(count_lines_by(lines, "shop", "product_id"))


def compute_shares_with_shop_id(lines: DataFrame) -> DataFrame:
    """Compute ratings for shop labels that have a ``shop_id``, which the model requires."""
    return compute_sales_shares(lines).filter(isnotnull("shop_id"))


def with_train_test_split(
    ratings: DataFrame, train_fraction: float = 0.85, seed: int = 42
) -> DataFrame:
    """Add a ``split`` column with the value ``train`` or ``test``.

    Sampling is keyed on shop id and product, so no test pair leaks into training under another label.
    """
    is_train = is_sampled(train_fraction, seed, "shop_id", "product_id")
    return ratings.withColumn("split", when(is_train, "train").otherwise("test"))


def compute_baseline_errors(ratings: DataFrame) -> DataFrame:
    """Compute the RMSE of four baseline predictors: zero, global mean, shop mean and product mean.

    A group's sum of squared errors about its mean is its size times its variance, so one aggregation
    covers all four without joining the means back.
    """
    shop, product = col("shop"), col("product_id")
    predictor = (
        when(grouping(shop) == 0, "shop_mean")
        .when(grouping(product) == 0, "product_mean")
        .otherwise("global_mean")
    )
    group_stats = ratings.groupingSets([[], [shop], [product]], shop, product).agg(
        predictor.alias("predictor"),
        count("*").alias("ratings"),
        (count("*") * var_pop("rating")).alias("about_mean"),
        F.sum(col("rating") ** 2).alias("about_zero"),
    )

    def sum_for_predictor(column: str, predictor_name: str):
        return F.sum(when(col("predictor") == predictor_name, col(column)))

    squared_errors = {"zero": sum_for_predictor("about_zero", "global_mean")}
    for name in ("global_mean", "shop_mean", "product_mean"):
        squared_errors[name] = sum_for_predictor("about_mean", name)
    return (
        group_stats.agg(
            coalesce(sum_for_predictor("ratings", "global_mean"), lit(0)).alias(
                "rating_count"
            ),
            *[error.alias(name) for name, error in squared_errors.items()],
        )
        .unpivot("rating_count", list(squared_errors), "predictor", "squared_error")
        .select(
            "predictor",
            "rating_count",
            sqrt(try_divide("squared_error", "rating_count")).alias("rmse"),
        )
    )


def get_top_shops_per_product(ratings: DataFrame, k: int = 10) -> DataFrame:
    """For each product, return the ``k`` shop labels where it has the highest sales share."""
    return top_k_per_group(ratings, "product_id", [desc("rating"), "shop"], k).select(
        "product_id", "position", "shop", "amount", "rating"
    )


def compute_rating_quantiles(ratings: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Compute each product's approximate median and 90th-percentile rating across the shops that sell it.

    Both are observed ratings rather than interpolated, with a relative rank error of at most ``1 / accuracy``.
    """
    quantiles = percentile_approx("rating", [0.5, 0.9], accuracy)
    return ratings.groupBy("product_id").agg(
        count("*").alias("shops"),
        quantiles[0].alias("median_rating"),
        quantiles[1].alias("p90_rating"),
    )
