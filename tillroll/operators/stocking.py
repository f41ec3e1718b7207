"""Stocking recommendations from the ALS factor model, and metrics to evaluate them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import cached_property, partial
from itertools import product

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_intersect,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    from_json,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sqrt,
    to_json,
    when,
)

from tillroll.functions.receipts import shop_number
from tillroll.operators.bootstrap import bootstrap_rmse_gain_interval
from tillroll.operators.catalogue import (
    get_product_descriptions,
    get_distinct_product_ids,
)
from tillroll.operators.factor_model import (
    DEFAULT_SETTINGS,
    FactorModel,
    ALSSettings,
    TrainingSet,
    fit,
)
from tillroll.operators.joins import attach
from tillroll.operators.months import split_off_latest_month, exclude_latest_month
from tillroll.operators.ranking import collect_in_order
from tillroll.operators.ratings import (
    compute_shares_with_shop_id,
    with_train_test_split,
)
from tillroll.operators.sales import count_lines_by
from tillroll.workspace import materialize, run_concurrently


class Recommender:
    """A recommender trained on ratings derived from receipt lines, with an 85/15 train/test split."""

    def __init__(self, lines: DataFrame, settings: ALSSettings = DEFAULT_SETTINGS):
        self.settings = settings
        split_ratings = with_train_test_split(
            compute_shares_with_shop_id(lines), seed=settings.seed
        )
        self.ratings = materialize(
            split_ratings.drop("amount", "shop_total"), "ratings"
        )
        self.training = TrainingSet(self.ratings.filter(col("split") == "train"))

    @cached_property
    def model(self) -> FactorModel:
        return self.training.fit(self.settings)

    def heldout_predictions(self) -> DataFrame:
        """Return the test ratings with a ``prediction``, excluding cold-start shops and products."""
        return self.model.predict(
            self.ratings.filter(col("split") == "test").drop("split")
        )

    def errors(self) -> DataFrame:
        """Return a single row with the row count and RMSE of the train and test splits."""
        return compute_prediction_errors(self.model.predict(self.ratings))

    def lead_over_constant(self) -> DataFrame:
        """Estimate the test RMSE gain over predicting the training mean, with a 95% confidence interval."""
        return bootstrap_rmse_gain_interval(
            self.heldout_predictions(), self.training.mean, seed=self.settings.seed
        )

    def _fit_and_score(self, **overrides) -> DataFrame:
        return self.training.fit(replace(self.settings, **overrides)).predict(
            self.ratings
        )

    def compare_scalings(self) -> DataFrame:
        """Compare ``errors`` with and without rescaling, and for a baseline that predicts the training mean."""
        rescaled, raw = run_concurrently(
            self.ratings.sparkSession,
            [
                partial(self._fit_and_score, rescale=rescale)
                for rescale in (True, False)
            ],
        )
        baseline = rescaled.withColumn(
            "prediction", lit(self.training.mean).cast("double")
        )
        rescaled, raw, baseline = (
            compute_prediction_errors(predictions).select(lit(name).alias("model"), "*")
            for name, predictions in (
                ("rescaled", rescaled),
                ("raw", raw),
                ("constant", baseline),
            )
        )
        return rescaled.union(raw).union(baseline)

    def tune(
        self,
        ranks: Sequence[int] = (5, 10, 20),
        regularisations: Sequence[float] = (0.01, 0.1),
    ) -> DataFrame:
        """Run a grid search over rank and regularisation, flagging the lowest test RMSE as ``best``.

        Ties go to the simpler model: the smaller rank, then the stronger regularisation.
        """

        def run_trial(rank: int, regularisation: float) -> Row:
            predictions = self._fit_and_score(rank=rank, regularisation=regularisation)
            return Row(
                rank=rank,
                strength=regularisation,
                **compute_prediction_errors(predictions).first().asDict(),
            )

        spark = self.ratings.sparkSession
        trials = run_concurrently(
            spark,
            [partial(run_trial, *params) for params in product(ranks, regularisations)],
        )
        evaluated_trials = [t for t in trials if t.test_rows]
        best_trial = min(
            evaluated_trials,
            key=lambda t: (t.test_rmse, t.rank, -t.strength),
            default=None,
        )
        return spark.createDataFrame(
            [
                (
                    t.rank,
                    t.strength,
                    t.test_rows,
                    t.train_rmse,
                    t.test_rmse,
                    t is best_trial,
                )
                for t in trials
            ],
            "rank int, regularisation double, test_rows bigint, train_rmse double, "
            "test_rmse double, best boolean",
        )

    def unstocked(self, catalogue: DataFrame, k: int = 10) -> DataFrame:
        """Recommend the top ``k`` catalogued products each shop has never sold under any of its labels."""
        recommendations = self.model.products_for_shops(
            k, among=get_distinct_product_ids(catalogue), excluded=self.ratings
        )
        return attach(
            recommendations,
            get_product_descriptions(catalogue).drop("category"),
            "product_id",
        )

    def demand(self, k: int = 10) -> DataFrame:
        """Count the shops each product is recommended to, and how many of them have never sold it."""
        sold_pairs = (
            self.ratings.select("shop_id", "product_id")
            .distinct()
            .withColumn("sold", lit(True))
        )
        return (
            self.model.products_for_shops(k)
            .join(sold_pairs, ["shop_id", "product_id"], "left")
            .groupBy("product_id")
            .agg(
                count("*").alias("shops"),
                count_if(isnull("sold")).alias("new_shops"),
                F.min("position").alias("best_position"),
            )
        )


def compute_prediction_errors(predictions: DataFrame) -> DataFrame:
    """Return a single row with each ``split``'s row count and RMSE; an empty split has a null RMSE."""

    def squared_error(split: str) -> Column:
        return when(col("split") == split, (col("rating") - col("prediction")) ** 2)

    splits = ("train", "test")
    return predictions.agg(
        *[count(squared_error(split)).alias(f"{split}_rows") for split in splits],
        *[sqrt(avg(squared_error(split))).alias(f"{split}_rmse") for split in splits],
    )


def to_json_lists(
    scores: DataFrame, group_col: str, item_col: str, output_col: str
) -> DataFrame:
    """Serialize ranked scores to one JSON array per ``group_col``, with fields ``item_col`` and ``rating``."""
    entries = collect_in_order(item_col, col("score").alias("rating"))
    return scores.groupBy(group_col).agg(to_json(entries).alias(output_col))


def shop_lists(model: FactorModel, k: int = 10) -> DataFrame:
    """Return each shop's top ``k`` ``products`` in the published JSON format."""
    return to_json_lists(
        model.products_for_shops(k), "shop_id", "product_id", "products"
    )


def product_lists(model: FactorModel, k: int = 10) -> DataFrame:
    """Return each product's top ``k`` ``shops`` in the published JSON format."""
    return to_json_lists(model.shops_for_products(k), "product_id", "shop_id", "shops")


def _parse_product_entries() -> Column:
    return from_json("products", "array<struct<product_id: bigint, rating: double>>")


def explode_shop_lists(lists: DataFrame) -> DataFrame:
    """Explode published shop lists into one row per entry, with a 1-based ``position``."""
    return lists.select(
        "shop_id", posexplode(_parse_product_entries()).alias("index", "entry")
    ).select(
        "shop_id",
        (col("index") + 1).alias("position"),
        "entry.product_id",
        "entry.rating",
    )


def diff_shop_lists(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the product ids kept, added and dropped per shop; a missing list is treated as empty."""

    def extract_product_ids(lists: DataFrame, output_col: str) -> DataFrame:
        return lists.select(
            "shop_id", _parse_product_entries()["product_id"].alias(output_col)
        )

    old_ids, new_ids = (
        coalesce(name, array().cast("array<bigint>")) for name in ("old", "new")
    )
    return (
        extract_product_ids(before, "old")
        .join(extract_product_ids(after, "new"), "shop_id", "full")
        .select(
            "shop_id",
            array_intersect(new_ids, old_ids).alias("kept"),
            array_except(new_ids, old_ids).alias("added"),
            array_except(old_ids, new_ids).alias("dropped"),
        )
    )


def diff_lists_for_latest_month(
    lines: DataFrame, k: int = 10, settings: ALSSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Apply ``diff_shop_lists`` to the lists built without and with the latest month.

    Two independent fits would differ as much from randomness as from the new data. Instead, one model is
    fitted on the earlier lines, its product factors are held fixed, and the shop factors are solved for
    each set of lines. Products first sold in the latest month are then folded in.
    """
    previous_ratings, current_ratings = (
        materialize(compute_shares_with_shop_id(df), "ratings")
        for df in (exclude_latest_month(lines), lines)
    )
    model = fit(previous_ratings, settings)
    regularisation = settings.regularisation
    old_model, new_model = (
        model.with_vectors("shop", model.solve("shop", ratings, regularisation))
        for ratings in (previous_ratings, current_ratings)
    )
    known_products = model.vectors("product").select(col("id").alias("product_id"))
    new_product_factors = new_model.solve(
        "product",
        attach(current_ratings, known_products, "product_id", "left_anti"),
        regularisation,
    )
    return diff_shop_lists(
        shop_lists(old_model, k),
        shop_lists(new_model.with_vectors("product", new_product_factors), k),
    )


def _count_by_shop_id_and_product(lines: DataFrame) -> DataFrame:
    """Count lines per shop id and product. Shop labels are parsed only after pre-aggregation."""
    return (
        count_lines_by(lines, "shop", "product_id")
        .groupBy(shop_number().alias("shop_id"), "product_id")
        .agg(F.sum("amount").alias("amount"))
        .filter(isnotnull("shop_id"))
    )


def backtest(
    lines: DataFrame, k: int = 10, settings: ALSSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Evaluate recommendations trained on earlier months against each shop's sales in the latest month.

    ``hits`` counts the recommended products the shop sold in that month, and ``baseline_hits`` does
    the same for the ``k`` best sellers of the earlier months.
    """
    history, latest_month = split_off_latest_month(lines)
    ratings = materialize(compute_shares_with_shop_id(history), "ratings")
    product_totals = ratings.groupBy("product_id").agg(F.sum("amount").alias("amount"))
    model, best_sellers = run_concurrently(
        lines.sparkSession,
        [
            partial(fit, ratings, settings),
            product_totals.orderBy(desc("amount"), "product_id").limit(k).collect,
        ],
    )
    recommendations = (
        model.products_for_shops(k)
        .groupBy("shop_id")
        .agg(collect_in_order("product_id")["product_id"].alias("products"))
    )
    sold_product_id = col("product_id")
    return (
        attach(_count_by_shop_id_and_product(latest_month), recommendations, "shop_id")
        .groupBy("shop_id", "products")
        .agg(
            count("*").alias("sold_products"),
            count_if(array_contains("products", sold_product_id))
            .cast("int")
            .alias("hits"),
            count_if(sold_product_id.isin([row.product_id for row in best_sellers]))
            .cast("int")
            .alias("baseline_hits"),
        )
    )


def recommend_for_new_shops(
    model: FactorModel,
    lines: DataFrame,
    k: int = 10,
    settings: ALSSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Recommend products for the cold-start shops in ``lines``, without modifying the model."""
    known_shops = model.vectors("shop").select(col("id").alias("shop_id"))
    ratings = attach(
        compute_shares_with_shop_id(lines), known_shops, "shop_id", "left_anti"
    )
    return model.products_for_shops(
        k, shops=model.solve("shop", ratings, settings.regularisation)
    )


def recommend_from_counts(
    lines: DataFrame, k: int = 10, settings: ALSSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Recommend products using implicit-feedback ALS on line counts, where zero sales are also a signal."""
    counts = materialize(
        _count_by_shop_id_and_product(lines).withColumnRenamed("amount", "rating"),
        "counts",
    )
    return fit(
        counts, replace(settings, implicit=True, rescale=False)
    ).products_for_shops(k)
