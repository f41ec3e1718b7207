"""Monthly demand forecasts, in receipt lines per shop and product.

Most shop-product histories are too sparse to forecast on their own. The baseline is therefore the shop's
volume times the chain's recent product mix. This is multiplied by the shop's affinity for the product: the
ratio of its actual lines to those expected from the chain's mix, shrunk towards 1. That is the posterior
mean of a Poisson rate with a gamma prior, and requires only sums per pair, per shop and per product.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnotnull,
    lit,
    sqrt,
    try_divide,
    when,
)

from tillroll.functions.receipts import is_valid_month, month_number, format_month
from tillroll.operators.joins import attach
from tillroll.operators.sales import count_lines_by
from tillroll.session import small_tasks
from tillroll.workspace import materialize, materialize_with_metrics

PREDICTORS = ("forecast", "previous_amount", "mean_amount", "zero")


@dataclass(frozen=True)
class SmoothingParams:
    """Forecast smoothing parameters.

    ``decay`` is a month's weight relative to the following month. The priors are pseudo-counts, in lines:
    ``taste_prior`` for shop-product affinity and ``trend_prior`` for the product trend.
    """

    decay: float = 0.5
    taste_prior: float = 4.0
    trend_prior: float = 20.0


def _aggregate_sales_history(
    monthly_counts: DataFrame, target_months: list[int], decay: float
) -> DataFrame:
    """Return historical line totals and the actual ``amount`` per ``target`` month, shop and product."""
    amount = col("amount")
    months_ago = col("target") - col("month")
    return (
        monthly_counts.withColumn("target", explode(lit(target_months)))
        .groupBy("target", "shop", "product_id")
        .agg(
            F.sum(when(months_ago == 0, amount).otherwise(0)).alias("amount"),
            F.sum(when(months_ago == 1, amount).otherwise(0)).alias("previous_amount"),
            F.sum(when(months_ago > 0, amount)).alias("earlier"),
            F.sum(when(months_ago > 0, amount * F.pow(decay, months_ago - 1))).alias(
                "recent"
            ),
        )
        .filter(isnotnull("earlier"))
    )


def _compute_shop_volumes(
    monthly_counts: DataFrame, target_months: list[int], decay: float
) -> DataFrame:
    """Return historical line and month counts and a smoothed ``volume`` per ``target`` month and shop.

    ``volume`` is the exponentially weighted mean of monthly lines since the shop's first sale.
    """
    months_ago = col("target") - col("month")
    shop_totals = monthly_counts.groupBy("shop", "month").agg(
        F.sum("amount").alias("amount")
    )
    total_weight = (1 - F.pow(decay, F.max(months_ago))) / (1 - decay)
    return (
        shop_totals.withColumn("target", explode(lit(target_months)))
        .filter(months_ago > 0)
        .groupBy("target", "shop")
        .agg(
            F.sum("amount").alias("shop_lines"),
            count("*").alias("shop_months"),
            (F.sum(col("amount") * F.pow(decay, months_ago - 1)) / total_weight).alias(
                "volume"
            ),
        )
    )


def _compute_product_shares(history: DataFrame, trend_prior: float) -> DataFrame:
    """Return each product's ``share`` of all historical lines and its recent ``trend`` per ``target`` month."""
    sum_exprs = [F.sum(name).alias(name) for name in ("earlier", "recent")]
    product_totals = history.groupBy("target", "product_id").agg(*sum_exprs)
    chain_totals = (
        product_totals.groupBy("target")
        .agg(*sum_exprs)
        .toDF("target", "all_earlier", "all_recent")
    )
    share = col("earlier") / col("all_earlier")
    trend = (col("recent") + trend_prior) / (share * col("all_recent") + trend_prior)
    return attach(product_totals, chain_totals, "target").select(
        "target", "product_id", share.alias("share"), trend.alias("trend")
    )


def _compute_forecasts(lines: DataFrame, smoothing: SmoothingParams) -> DataFrame:
    monthly_counts = count_lines_by(lines, "shop", "product_id", "year_month").filter(
        is_valid_month()
    )
    monthly_counts, (latest_month,) = materialize_with_metrics(
        monthly_counts.withColumn("month", month_number()),
        "monthly-counts",
        F.max("month"),
    )
    target_months = [latest_month or 0, (latest_month or 0) + 1]
    history = materialize(
        _aggregate_sales_history(monthly_counts, target_months, smoothing.decay),
        "histories",
    )
    features = attach(
        history,
        _compute_shop_volumes(monthly_counts, target_months, smoothing.decay),
        ["target", "shop"],
    )
    features = attach(
        features,
        _compute_product_shares(history, smoothing.trend_prior),
        ["target", "product_id"],
    )

    expected_lines = col("shop_lines") * col("share")
    affinity = (col("earlier") + smoothing.taste_prior) / (
        expected_lines + smoothing.taste_prior
    )
    return features.select(
        format_month(col("target")).alias("year_month"),
        "shop",
        "product_id",
        (col("volume") * col("share") * col("trend") * affinity).alias("forecast"),
        when(col("target") == target_months[0], col("amount")).alias("amount"),
        "previous_amount",
        (col("earlier") / col("shop_months")).alias("mean_amount"),
    )


def forecast_demand(
    lines: DataFrame, smoothing: SmoothingParams = SmoothingParams()
) -> DataFrame:
    """Return a ``forecast`` for the latest month and the next, for each shop and product with earlier sales.

    Each forecast uses only earlier months, so the latest month's ``amount`` serves as a holdout; it is null
    for the next month. Two baselines are included: ``previous_amount``, and ``mean_amount`` over the months
    in which the shop had sales.

    Aggregation barely reduces the row count, so tasks are sized by line count and the result is materialised.
    """
    with small_tasks(lines.sparkSession, lines.count()):
        return materialize(_compute_forecasts(lines, smoothing), "forecasts")


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return the total squared error and RMSE per ``predictor`` over the holdout month's shop-product ``pairs``."""
    holdout = forecasts.filter(isnotnull("amount")).withColumn("zero", lit(0))
    squared_errors = [
        F.sum((col(name) - col("amount")) ** 2).alias(name) for name in PREDICTORS
    ]
    return (
        holdout.agg(count("*").alias("pairs"), *squared_errors)
        .unpivot("pairs", list(PREDICTORS), "predictor", "squared_error")
        .select("predictor", "pairs", "squared_error")
        .withColumn("rmse", sqrt(try_divide("squared_error", "pairs")))
    )
