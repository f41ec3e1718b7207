"""Streaming job that incrementally updates the ALS model and each shop's stocking recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from tillroll import storage
from tillroll.functions.receipts import shop_number
from tillroll.operators.factor_model import (
    DEFAULT_SETTINGS,
    FACTORS,
    FactorModel,
    ALSSettings,
    TrainingSet,
)
from tillroll.operators.joins import attach, union_all
from tillroll.operators.ratings import ratings_from_counts
from tillroll.operators.sales import count_lines_by
from tillroll.operators.stocking import shop_lists
from tillroll.sinks.incremental import NUM_BUCKETS, hash_bucket_partition
from tillroll.sinks.results import SHOP_LISTS
from tillroll.streaming.sales import ShopRatings
from tillroll.workspace import materialize


class RecommenderRefreshJob(ShopRatings):
    """Incrementally update the model's factors as scans arrive, and refresh ``shoprecs``.

    Each batch updates the ratings, then re-solves the factors of the shops with new sales, followed by those
    of the products sold. Neither step can increase the model's loss, and together they assign factors to
    new shops and products. Each factor vector records the ``version`` that wrote it: 0 for the initial model
    trained on historical data, incremented for each batch. An updated product may enter any shop's
    recommendations, so all lists are recomputed and only the changed ones are upserted.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        settings: ALSSettings = DEFAULT_SETTINGS,
        buckets: int = NUM_BUCKETS,
    ):
        super().__init__(spark, output, buckets)
        self._settings = settings
        self._trained_note = f"{output}/pending/trained"
        self._history = self.current_table(
            "past_counts",
            "shop string, product_id bigint, amount bigint",
            "shop",
            "product_id",
            partition=hash_bucket_partition("shop", buckets=buckets),
        )
        self.factors = self.current_table(
            "factors", f"{FACTORS}, version bigint", "side", "id"
        )
        self._lists = self.current_table(
            SHOP_LISTS.name, SHOP_LISTS.schema, SHOP_LISTS.key
        )

    def _numbered_ratings(self) -> DataFrame:
        return self.ratings.read().filter(isnotnull("shop_id"))

    def train(self, history_df: DataFrame) -> None:
        """Fit the initial model on historical receipt lines. Does nothing if it is already trained.

        The model is fitted only once, so the ALS block count is derived from the history's size unless configured.
        """
        if not storage.read_marker(self.spark, self._trained_note):
            self._history.load(count_lines_by(history_df, "shop", "product_id"))
            self.ratings.load(ratings_from_counts(self._history.read()))
            training_set = TrainingSet(self._numbered_ratings())
            model = training_set.fit(training_set.sized(self._settings))
            self.factors.overwrite(
                model.factors.withColumn("version", lit(0).cast("bigint"))
            )
            self._lists.overwrite(shop_lists(model))
            storage.write_marker(self.spark, self._trained_note, "trained")

    def model(self) -> FactorModel:
        return FactorModel.of(self.factors.read().drop("version"))

    def _solve(self, sales_df: DataFrame, version: int) -> None:
        ratings_df = self._numbered_ratings()
        model = self.model()
        factor_dfs = []
        for side in ("shop", "product"):
            join_key = f"{side}_id"
            affected_ratings_df = attach(
                ratings_df, sales_df.select(join_key).distinct(), join_key, "left_semi"
            )
            vectors_df = model.solve(
                side, affected_ratings_df, self._settings.regularisation
            )
            factor_dfs.append(model.stored_factors(side, vectors_df))
            model = model.with_factors(factor_dfs[-1])
        self.factors.upsert(
            union_all(factor_dfs).withColumn("version", lit(version).cast("bigint"))
        )

    def write(self, changes_df: DataFrame, batch_id: int) -> None:
        if not storage.read_marker(self.spark, self._trained_note):
            raise RuntimeError("Train the first model before starting the stream.")
        history_df = self._history.read(
            self._history.partitions_of(changes_df)
        ).withColumnRenamed("amount", "past")
        total_amount = (col("amount") + coalesce("past", lit(0))).alias("amount")
        join_keys = ["shop", "product_id"]
        super().write(
            materialize(
                changes_df.join(history_df, join_keys, "left").select(
                    *join_keys, total_amount
                ),
                "totals",
            ),
            batch_id,
        )

        # Solving starts from the stored factors and is not idempotent, so skip it if this batch already did it.
        if self.factors.read().filter(col("version") == batch_id + 1).isEmpty():
            self._solve(
                changes_df.select(
                    shop_number().alias("shop_id"), "product_id"
                ).dropna(),
                batch_id + 1,
            )
        changed_lists_df = shop_lists(self.model()).join(
            self._lists.read(), ["shop_id", "products"], "left_anti"
        )
        self._lists.upsert(materialize(changed_lists_df, "changed-lists"))

    def result(self) -> DataFrame:
        return self._lists.read()
