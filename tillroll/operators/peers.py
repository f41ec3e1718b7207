"""Product and shop similarity search, and shop clustering."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    map_from_entries,
    min_by,
    posexplode,
    sequence,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from tillroll.functions import dense
from tillroll.operators.catalogue import get_product_descriptions
from tillroll.operators.factor_model import FactorModel
from tillroll.operators.joins import attach, with_group_total
from tillroll.operators.ranking import with_global_row_number, top_k_per_group
from tillroll.operators.sales import count_lines_by
from tillroll.operators.vector_search import length, find_nearest_neighbours
from tillroll.workspace import materialize, materialize_with_metrics

# Candidate blocking: sort shops by several signatures of sampled products and compare them within blocks.
NUM_SORT_ORDERS = 12
SAMPLES_PER_ORDER = 3
SHOPS_PER_BLOCK = 64

# Number of neighbours tracked per shop during the search, in addition to the k that are returned.
EXTRA_NEIGHBOURS = 5


def _clamp_cosine(cosine: Column) -> Column:
    """Clamp a cosine similarity to [-1, 1] to guard against rounding error."""
    return greatest(least(cosine, lit(1.0)), lit(-1.0)).alias("similarity")


def find_similar_products(model: FactorModel, k: int = 5) -> DataFrame:
    """Find each product's ``k`` nearest neighbours by cosine similarity of their factor vectors."""
    unit_vectors = (
        model.vectors("product")
        .withColumn("features", col("features").cast("array<double>"))
        .withColumn("length", length(col("features")))
        .filter(col("length") > 0)
        .select(
            "id", transform("features", lambda x: x / col("length")).alias("features")
        )
    )
    return find_nearest_neighbours(unit_vectors, k).select(
        col("id").alias("product_id"),
        "position",
        col("match").alias("neighbour_id"),
        _clamp_cosine(col("score")),
    )


def _sample_weighted_product(sample_index: int) -> Column:
    """Sample one of a shop's products with probability proportional to its weight or squared weight.

    This is a weighted MinHash: all shops use the same hash values, so similar shops are more likely to
    sample the same product (Moulton and Jiang, 2018).
    """
    uniform = (
        shiftrightunsigned(xxhash64("product_id", lit(sample_index)), 11) + 1
    ) / float(2**53)
    return min_by(
        "product_id",
        -log(uniform) / col("weight") ** (1 + sample_index // SAMPLES_PER_ORDER % 2),
    )


def _assign_candidate_blocks(product_weights: DataFrame, num_shops: int) -> DataFrame:
    """Assign each shop one ``group`` per sort order, splitting by row number so best sellers cause no skew."""
    signatures = [
        array(
            *(
                _sample_weighted_product(order * SAMPLES_PER_ORDER + i)
                for i in range(SAMPLES_PER_ORDER)
            )
        )
        for order in range(NUM_SORT_ORDERS)
    ]
    shop_signatures = product_weights.groupBy("shop").agg(
        array(*signatures).alias("orders")
    )
    exploded = shop_signatures.select(
        "shop", posexplode("orders").alias("order", "samples")
    )
    numbered = with_global_row_number(
        exploded, ["order", "samples", xxhash64("shop", "order"), "shop"]
    )
    num_blocks = -(-num_shops // SHOPS_PER_BLOCK)
    return numbered.select(
        expr(f"(position - 1) * {num_blocks} DIV {max(num_shops, 1)}").alias("group"),
        "shop",
    )


def _build_neighbourhoods(neighbours: DataFrame, num_neighbours: int) -> DataFrame:
    """Build one ``group`` per shop from the shop itself, its neighbours and its closest reverse neighbours."""
    reverse_neighbours = top_k_per_group(
        neighbours, "neighbour", [desc("score"), "shop"], num_neighbours
    )
    forward_members = neighbours.select(
        col("shop").alias("group"), explode(array("shop", "neighbour")).alias("shop")
    )
    return forward_members.union(
        reverse_neighbours.select("neighbour", "shop")
    ).distinct()


def _pack_sales_vectors(counts: DataFrame) -> DataFrame:
    """Pack each shop's sales vector into a binary ``mix``, since it is shuffled to every group the shop is in."""
    product_indices = with_global_row_number(
        counts.select("product_id").distinct(), ["product_id"]
    )
    entries = sort_array(collect_list(struct("position", "amount")))
    shop_entries = (
        attach(counts, product_indices, "product_id")
        .groupBy("shop")
        .agg(entries.alias("sold"))
    )
    sparse_vectors = shop_entries.select("shop", "sold.position", "sold.amount").toDF(
        "shop", "places", "amounts"
    )
    return sparse_vectors.mapInArrow(dense.pack_mixes, "shop string, mix binary")


def _score_within_groups(
    groups: DataFrame, vectors: DataFrame, num_neighbours: int
) -> DataFrame:
    grouped_vectors = attach(groups, vectors, "shop").groupBy("group")
    return grouped_vectors.applyInArrow(
        lambda group: dense.top_k_similar_in_group(group, num_neighbours),
        "shop string, neighbour string, score double",
    )


def _select_top_neighbours(
    scored_pairs: DataFrame, num_neighbours: int
) -> tuple[DataFrame, float]:
    """Materialize each shop's top distinct neighbours and return them with their total score."""
    distinct_pairs = scored_pairs.groupBy("shop", "neighbour").agg(
        F.max("score").alias("score")
    )
    top_pairs = top_k_per_group(
        distinct_pairs, "shop", [desc("score"), "neighbour"], num_neighbours
    )
    neighbours, (total_score,) = materialize_with_metrics(
        top_pairs, "peers", F.sum("score")
    )
    return neighbours, total_score or 0.0


def find_similar_shops(
    lines: DataFrame, k: int = 5, min_gain: float = 0.005
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours per shop label by product mix, with exact cosine similarity.

    Nearly all shops share a best seller, so a self-join on product would generate almost every pair. Instead,
    shops are sorted by sampled products and compared within blocks. NN-Descent (Dong et al., 2011) then
    compares each shop's neighbours with one another until an iteration improves the total similarity by less
    than the fraction ``min_gain``. Every shop is compared using its full vector, in groups of bounded size.
    """
    if not 0 < k < SHOPS_PER_BLOCK // 2:
        raise ValueError(f"k must be from 1 to {SHOPS_PER_BLOCK // 2 - 1}")
    counts = count_lines_by(lines, "shop", "product_id").withColumn(
        "square", col("amount") ** 2
    )
    weight = (col("amount") / sqrt("squares")).alias("weight")
    product_weights = materialize(
        with_group_total(counts, "shop", "square", "squares").select(
            "shop", "product_id", "amount", weight
        ),
        "sales-mixes",
    )
    vectors, (num_shops,) = materialize_with_metrics(
        _pack_sales_vectors(product_weights), "shop-vectors", count("*")
    )

    num_neighbours = k + EXTRA_NEIGHBOURS
    previous_total = 0.0
    neighbours, total = _select_top_neighbours(
        _score_within_groups(
            _assign_candidate_blocks(product_weights, num_shops),
            vectors,
            num_neighbours,
        ),
        num_neighbours,
    )
    while total > previous_total * (1 + min_gain):
        candidates = _score_within_groups(
            _build_neighbourhoods(neighbours, num_neighbours), vectors, num_neighbours
        )
        previous_total, (neighbours, total) = total, _select_top_neighbours(
            candidates.union(neighbours.drop("position")), num_neighbours
        )
    return neighbours.filter(col("position") <= k).select(
        "shop", "position", "neighbour", _clamp_cosine(col("score"))
    )


def build_category_profiles(lines: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compute each shop label's ``line_count`` and ``profile``, its share of lines per top-level category."""
    products = get_product_descriptions(catalogue).filter(isnotnull("category"))
    category_indices = with_global_row_number(
        products.select("category").distinct(), ["category"]
    )
    num_categories = lit(category_indices.count())
    counts = count_lines_by(attach(lines, products, "product_id"), "shop", "category")
    shop_counts = (
        attach(counts, category_indices, "category")
        .groupBy("shop")
        .agg(
            F.sum("amount").alias("line_count"),
            map_from_entries(collect_list(struct("position", "amount"))).alias(
                "amounts"
            ),
        )
    )
    profile = transform(
        sequence(lit(1), num_categories),
        lambda index: coalesce(col("amounts")[index], lit(0)) / col("line_count"),
    )
    return shop_counts.select("shop", "line_count", profile.alias("profile"))


def cluster_shops(
    lines: DataFrame, catalogue: DataFrame, k: int = 6, seed: int = 42
) -> DataFrame:
    """Cluster shops by category profile with k-means and compute each shop's distance to its centroid."""
    profiles = materialize(build_category_profiles(lines, catalogue), "profiles")
    if profiles.isEmpty():
        return profiles.select(
            "shop", "line_count", lit(0).alias("segment"), lit(0.0).alias("distance")
        )
    features = profiles.withColumn("features", array_to_vector("profile"))
    kmeans = KMeans(k=k, seed=seed, maxIter=100, tol=1e-6, predictionCol="segment")
    assignments = kmeans.fit(features).transform(features)
    centroids = assignments.groupBy("segment").agg(
        vector_to_array(Summarizer.mean(col("features"))).alias("mean")
    )
    distance = length(zip_with("profile", "mean", lambda share, mean: share - mean))
    return attach(assignments, centroids, "segment").select(
        "shop", "line_count", "segment", distance.alias("distance")
    )
