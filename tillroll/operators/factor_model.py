"""Matrix factorisation of shop-product sales using alternating least squares (Zhou et al., 2008)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, expr, lit

from tillroll.functions import dense
from tillroll.operators.joins import attach
from tillroll.operators.ranking import with_global_row_number
from tillroll.operators.vector_search import find_top_k_matches
from tillroll.workspace import (
    materialize,
    new_folder_path,
    create_empty_df,
    run_concurrently,
)

FACTORS = "side string, id bigint, features array<float>, scale double"

BLOCKS_SETTING = "spark.tillroll.solver.blocks"
DEFAULT_BLOCKS = 4
RATINGS_PER_BLOCK = 10_000_000
RATINGS_PER_SIZED_BLOCK = 2_500_000


@dataclass(frozen=True)
class ALSSettings:
    """Training parameters for ALS.

    Sales shares are so small that regularisation dominates and shrinks every score to zero.
    ``rescale`` prevents this by dividing the ratings by their mean. With ``implicit``, ratings are
    counts that set the confidence in a preference of 1, and unsold pairs have a preference of 0
    (Hu et al., 2008).

    ``blocks`` is the number of tasks used to solve each side; allow one per few million ratings. It affects
    factor initialisation, so it is never adjusted automatically to the data or cluster size. If unset, it
    falls back to the session's ``spark.tillroll.solver.blocks``, then to 4. Above 40 million ratings, one
    of the two must be set so that the cluster is not bottlenecked on four tasks.
    """

    rank: int = 10
    iterations: int = 5
    regularisation: float = 0.01
    seed: int = 42
    rescale: bool = True
    implicit: bool = False
    blocks: int | None = None


DEFAULT_SETTINGS = ALSSettings()


@dataclass(frozen=True)
class FactorModel:
    """Latent factor vectors for shops and products. A score is their dot product times ``scale``."""

    factors: DataFrame
    rank: int
    scale: float

    @classmethod
    def of(cls, factors: DataFrame) -> FactorModel:
        """Build a model from stored factor rows, inferring the rank and scale from the first row."""
        first_row = factors.first()
        return (
            cls(factors, len(first_row.features), first_row.scale)
            if first_row
            else cls(factors, 1, 1.0)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FactorModel:
        return cls.of(spark.read.schema(FACTORS).parquet(f"{folder}/factors"))

    def save(self, folder: str) -> None:
        self.factors.write.parquet(f"{folder}/factors", mode="overwrite")

    def vectors(self, side: str) -> DataFrame:
        """Return the ``id`` and ``features`` columns for one side, either ``shop`` or ``product``."""
        return self.factors.filter(col("side") == side).select("id", "features")

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add a ``prediction`` for each ``shop_id`` and ``product_id`` pair, dropping rows with unseen IDs."""
        dot_product = " + ".join(
            f"double(shop_vector[{i}]) * product_vector[{i}]" for i in range(self.rank)
        )
        joined = self._with_vector(self._with_vector(rows, "shop"), "product")
        return joined.select(
            *rows.columns, (expr(dot_product) * self.scale).alias("prediction")
        )

    def _with_vector(self, rows: DataFrame, side: str) -> DataFrame:
        """Add ``<side>_vector`` by joining on ``<side>_id``, dropping unmatched rows."""
        join_key = f"{side}_id"
        return attach(
            rows, self.vectors(side).toDF(join_key, f"{side}_vector"), join_key
        )

    def _scores(
        self, matches: DataFrame, query_id: Column, match_id: Column
    ) -> DataFrame:
        return matches.select(
            query_id, "position", match_id, (col("score") * self.scale).alias("score")
        )

    def products_for_shops(
        self,
        k: int = 10,
        *,
        shops: DataFrame | None = None,
        among: DataFrame | None = None,
        excluded: DataFrame | None = None,
    ) -> DataFrame:
        """Return the top ``k`` products per shop as ``shop_id``, ``position``, ``product_id``, ``score``.

        ``shops`` overrides the model's shop vectors. ``among`` restricts the candidates to its
        ``product_id`` values, and ``excluded`` lists shop-product pairs to skip.
        """
        products = self.vectors("product")
        if among is not None:
            products = products.join(
                among.select(col("product_id").alias("id")), "id", "semi"
            )
        if excluded is not None:
            excluded = excluded.select("shop_id", "product_id").toDF("id", "match")
        shops = self.vectors("shop") if shops is None else shops
        matches = find_top_k_matches(shops, products, k, excluded=excluded)
        shop_id = col("id").cast("int").alias("shop_id")
        return self._scores(matches, shop_id, col("match").alias("product_id"))

    def shops_for_products(self, k: int = 10) -> DataFrame:
        """Return the top ``k`` shops per product as ``product_id``, ``position``, ``shop_id``, ``score``."""
        matches = find_top_k_matches(self.vectors("product"), self.vectors("shop"), k)
        shop_id = col("match").cast("int").alias("shop_id")
        return self._scores(matches, col("id").alias("product_id"), shop_id)

    def solve(self, side: str, ratings: DataFrame, regularisation: float) -> DataFrame:
        """Fit one side's vectors to ``ratings`` while holding the other side's vectors fixed.

        This is half an ALS iteration. The normal equations are sums, so ratings for skewed keys,
        such as large shops or best sellers, are aggregated map-side.
        """
        fixed_side = "product" if side == "shop" else "shop"
        rank = self.rank
        observations = self._with_vector(ratings, fixed_side).select(
            col(f"{side}_id").cast("bigint").alias("id"),
            col(f"{fixed_side}_vector").cast("array<double>").alias("x"),
            (col("rating") / self.scale).alias("y"),
        )
        terms = [f"sum(x[{i}] * x[{j}])" for i in range(rank) for j in range(i, rank)]
        terms += [f"sum(x[{i}] * y)" for i in range(rank)]
        normal_equations = observations.groupBy("id").agg(
            expr(f"array({', '.join(terms)})").alias("moments"),
            (count("*") * regularisation).alias("penalty"),
        )

        def solve_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                moments = dense.to_matrix(batch["moments"])
                penalties = np.asarray(batch["penalty"])
                solutions = dense.solve_ridge(moments, penalties, rank).astype(
                    np.float32
                )
                yield pa.record_batch(
                    {"id": batch["id"], "features": dense.to_vectors(solutions)}
                )

        return normal_equations.mapInArrow(
            solve_batches, "id bigint, features array<float>"
        )

    def with_vectors(self, side: str, vectors: DataFrame) -> FactorModel:
        """Return a new model with ``vectors`` upserted by ID into the given side."""
        return self.with_factors(self.stored_factors(side, vectors))

    def stored_factors(self, side: str, vectors: DataFrame) -> DataFrame:
        """Materialise one side's vectors as rows in the ``FACTORS`` schema."""
        return materialize(_to_factor_rows(vectors, side, self.scale), "vectors")

    def with_factors(self, updates: DataFrame) -> FactorModel:
        unchanged = self.factors.join(updates, ["side", "id"], "left_anti")
        return FactorModel(unchanged.unionByName(updates), self.rank, self.scale)


def _to_factor_rows(vectors: DataFrame, side: str, scale: float) -> DataFrame:
    return vectors.select(
        lit(side).alias("side"),
        col("id").cast("bigint"),
        "features",
        lit(scale).alias("scale"),
    )


class TrainingSet:
    """Materialised ratings, prepared once and reused across fits.

    Spark's ALS requires 32-bit IDs and barcodes exceed that range, so products are indexed in ID order.
    """

    def __init__(self, ratings: DataFrame):
        spark = ratings.sparkSession
        self.ratings = ratings.select("shop_id", "product_id", "rating")
        products = ratings.select("product_id").distinct()
        (self.size, self.mean), indexed_products = run_concurrently(
            spark,
            [
                ratings.agg(count("*"), avg("rating")).first,
                lambda: with_global_row_number(products, ["product_id"]),
            ],
        )
        self.numbers = indexed_products.select(
            "product_id", col("position").cast("int").alias("id")
        )

    def _chosen_blocks(self, settings: ALSSettings) -> int | str | None:
        return settings.blocks or self.ratings.sparkSession.conf.get(
            BLOCKS_SETTING, None
        )

    def sized(self, settings: ALSSettings) -> ALSSettings:
        """Return ``settings`` with ``blocks`` derived from the rating count, unless explicitly configured."""
        required_blocks = max(DEFAULT_BLOCKS, -(-self.size // RATINGS_PER_SIZED_BLOCK))
        return replace(
            settings, blocks=int(self._chosen_blocks(settings) or required_blocks)
        )

    def _blocks(self, settings: ALSSettings) -> int:
        if configured_blocks := self._chosen_blocks(settings):
            return int(configured_blocks)
        required_blocks = -(-self.size // RATINGS_PER_BLOCK)
        if required_blocks > DEFAULT_BLOCKS:
            raise ValueError(
                f"Set {BLOCKS_SETTING} to {required_blocks} or more to fit {self.size:,} ratings."
            )
        return DEFAULT_BLOCKS

    def fit(self, settings: ALSSettings = DEFAULT_SETTINGS) -> FactorModel:
        spark = self.ratings.sparkSession
        if self.size == 0:
            return FactorModel(create_empty_df(spark, FACTORS), settings.rank, 1.0)

        scale = self.mean if settings.rescale else 1.0
        num_blocks = self._blocks(settings)
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(new_folder_path(spark, "solver"))
        als = ALS(
            userCol="shop_id",
            itemCol="id",
            rank=settings.rank,
            maxIter=settings.iterations,
            regParam=settings.regularisation,
            implicitPrefs=settings.implicit,
            seed=settings.seed,
            numUserBlocks=num_blocks,
            numItemBlocks=num_blocks,
        )
        indexed_ratings = attach(self.ratings, self.numbers, "product_id")
        als_model = als.fit(indexed_ratings.withColumn("rating", col("rating") / scale))

        product_factors = als_model.itemFactors.join(self.numbers, "id").withColumn(
            "id", col("product_id")
        )
        factors = _to_factor_rows(als_model.userFactors, "shop", scale).unionByName(
            _to_factor_rows(product_factors, "product", scale)
        )
        return FactorModel(materialize(factors, "factors"), settings.rank, scale)


def fit(ratings: DataFrame, settings: ALSSettings = DEFAULT_SETTINGS) -> FactorModel:
    """Fit a model to rows of ``shop_id``, ``product_id`` and ``rating``. The input is scanned three times."""
    return TrainingSet(ratings).fit(settings)
