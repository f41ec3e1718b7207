"""Sales reports by product, shop and time period.

``amount`` is always a count of receipt lines. Lines are aggregated before the catalogue join, so raw
lines are never shuffled and a best seller contributes only one row per task, which avoids skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    asc,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    desc,
    element_at,
    explode,
    floor,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    to_json,
    when,
    xxhash64,
)

from tillroll.functions.receipts import (
    clock_hour,
    hour_text,
    is_valid_month,
    month_number,
    shop_number,
)
from tillroll.operators.catalogue import (
    get_product_descriptions,
    get_distinct_product_ids,
    get_category_paths,
)
from tillroll.operators.joins import attach
from tillroll.operators.ranking import (
    collect_in_order,
    with_global_row_number,
    with_group_row_number,
    top_k_per_group,
)
from tillroll.schemas import CATEGORY_COLUMNS


def _best_seller_order() -> list[Column]:
    return [desc("amount"), asc("product_id")]


def count_lines_by(lines: DataFrame, *keys: str) -> DataFrame:
    """Count lines per combination of keys as ``amount``, excluding lines with a null key."""
    for key in keys:
        lines = lines.filter(col(key).isNotNull())
    return lines.groupBy(*keys).agg(count("*").alias("amount"))


def best_sellers(
    product_counts: DataFrame, catalogue: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` catalogued products by amount, with category and description."""
    enriched_counts = attach(
        product_counts, get_product_descriptions(catalogue), "product_id"
    )
    return enriched_counts.orderBy(*_best_seller_order()).limit(k)


def format_best_seller_report(top_sellers: DataFrame) -> DataFrame:
    """Format best sellers for publishing, casting the product id to a string."""
    return top_sellers.select(col("product_id").cast("string"), "amount", "description")


def rank_best_seller_categories(top_sellers: DataFrame, k: int = 3) -> DataFrame:
    """Return the first ``k`` top-level categories of the best sellers, ranked by highest product amount."""
    return (
        top_sellers.filter(col("category").isNotNull())
        .groupBy("category")
        .agg(F.max("amount").alias("best_amount"))
        .orderBy(desc("best_amount"), "category")
        .limit(k)
        .select("category")
    )


def top_products(lines: DataFrame, catalogue: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` catalogued products by line count, breaking ties by ascending id."""
    return format_best_seller_report(
        best_sellers(count_lines_by(lines, "product_id"), catalogue, k)
    )


def get_top_product_categories(
    lines: DataFrame, catalogue: DataFrame, k: int = 3, num_products: int = 10
) -> DataFrame:
    """Return up to ``k`` top-level categories of the ``num_products`` best-selling products."""
    return rank_best_seller_categories(
        best_sellers(count_lines_by(lines, "product_id"), catalogue, num_products), k
    )


def count_lines_per_hour(lines: DataFrame) -> DataFrame:
    """Count lines per raw receipt hour; null and invalid hours form their own groups."""
    return lines.groupBy(hour_text().alias("hour")).agg(count("*").alias("amount"))


def rank_hours(lines: DataFrame) -> DataFrame:
    """Return ``count_lines_per_hour`` with each hour's rank as ``position``, busiest first."""
    ranked = with_global_row_number(
        count_lines_per_hour(lines), [desc("amount"), "hour"]
    )
    return ranked.select("hour", "amount", col("position").cast("int"))


def _get_best_sellers_per_shop(
    lines: DataFrame, catalogue: DataFrame, k: int
) -> DataFrame:
    counts = count_lines_by(lines, "shop", "product_id")
    enriched_counts = attach(counts, get_product_descriptions(catalogue), "product_id")
    return top_k_per_group(enriched_counts, "shop", _best_seller_order(), k)


def top_products_per_shop(
    lines: DataFrame, catalogue: DataFrame, k: int = 10
) -> DataFrame:
    """Return the ``k`` best-selling catalogued products for each shop label."""
    return _get_best_sellers_per_shop(lines, catalogue, k).select(
        "shop", "position", "product_id", "amount", "description"
    )


def get_top_categories_per_shop(
    lines: DataFrame, catalogue: DataFrame, k: int = 3, num_products: int = 10
) -> DataFrame:
    """Compute ``get_top_product_categories`` for all shop labels in a single query."""
    categories = (
        _get_best_sellers_per_shop(lines, catalogue, num_products)
        .filter(col("category").isNotNull())
        .groupBy("shop", "category")
        .agg(F.max("amount").alias("best_amount"))
    )
    return top_k_per_group(
        categories, "shop", [desc("best_amount"), "category"], k
    ).select("shop", "position", "category", "best_amount")


def get_top_products_per_month(
    lines: DataFrame, catalogue: DataFrame, k: int = 10
) -> DataFrame:
    """Return each month's ``k`` best sellers, with their rank and amount in the previous calendar month."""
    counts = count_lines_by(lines.filter(is_valid_month()), "year_month", "product_id")
    catalogued_counts = attach(
        counts, get_distinct_product_ids(catalogue), "product_id", "left_semi"
    )
    ranked = with_group_row_number(
        catalogued_counts, "year_month", _best_seller_order()
    ).withColumns({"month": month_number(), "position": col("position").cast("int")})
    previous_month = ranked.select(
        (col("month") + 1).alias("month"),
        "product_id",
        col("position").alias("previous_position"),
        col("amount").alias("previous_amount"),
    )
    return (
        ranked.filter(col("position") <= k)
        .join(previous_month, ["month", "product_id"], "left")
        .select(
            "year_month",
            "position",
            "product_id",
            "amount",
            "previous_position",
            coalesce("previous_amount", lit(0)).alias("previous_amount"),
        )
    )


def rank_products_by_sales(lines: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Rank all sold catalogued products by sales, with a 0-based ``id`` and their cumulative share."""
    product_sales = attach(
        count_lines_by(lines, "product_id"),
        get_product_descriptions(catalogue),
        "product_id",
    )
    ranked = with_global_row_number(
        product_sales.drop("category"), _best_seller_order(), accumulating="amount"
    )
    return ranked.select(
        "product_id",
        (col("position") - 1).alias("id"),
        "amount",
        "cumulative_share",
        "description",
    )


def get_peak_hours(lines: DataFrame, k: int = 3) -> DataFrame:
    """Return each shop label's ``k`` busiest clock hours, with receipt counts and share of its lines."""
    hourly_counts = (
        lines.select("shop", clock_hour().alias("hour"), "receipt_id")
        .filter(col("shop").isNotNull() & col("hour").isNotNull())
        .groupBy("shop", "hour")
        .agg(count("*").alias("amount"), count_distinct("receipt_id").alias("receipts"))
    )
    # Each window partition has at most 24 rows per shop.
    share = col("amount") / F.sum("amount").over(Window.partitionBy("shop"))
    peak_hours = top_k_per_group(
        hourly_counts.withColumn("share", share), "shop", [desc("amount"), "hour"], k
    )
    return peak_hours.select("shop", "position", "hour", "amount", "receipts", "share")


def category_hour_profile(lines: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Count lines per top-level category and clock hour, with each hour's share of the category total."""
    counts = count_lines_by(
        lines.withColumn("hour", clock_hour()), "product_id", "hour"
    )
    hourly_counts = (
        attach(counts, get_product_descriptions(catalogue), "product_id")
        .groupBy("category", "hour")
        .agg(F.sum("amount").alias("amount"))
    )
    # Each window partition has at most 24 rows per category.
    category_total = F.sum("amount").over(Window.partitionBy("category"))
    return hourly_counts.withColumn("share", col("amount") / category_total)


def rollup_category_totals(lines: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Count lines and distinct products at every ``depth`` of the hierarchy; 0 is the grand total."""
    depth = len(CATEGORY_COLUMNS) - bit_count(grouping_id())
    return (
        attach(
            count_lines_by(lines, "product_id"),
            get_category_paths(catalogue),
            "product_id",
        )
        .rollup(*CATEGORY_COLUMNS)
        .agg(
            depth.alias("depth"),
            F.sum("amount").alias("amount"),
            count("*").alias("products"),
        )
        .filter(col("products") > 0)
        .select("depth", *CATEGORY_COLUMNS, "amount", "products")
    )


def best_seller_lists(lines: DataFrame, k: int = 10) -> DataFrame:
    """Return each shop label's ``k`` best sellers as structs, JSON and comma-separated ids.

    Includes products that are not in the catalogue.
    """
    top_sellers = top_k_per_group(
        count_lines_by(lines, "shop", "product_id"), "shop", _best_seller_order(), k
    )
    lists = top_sellers.groupBy("shop").agg(
        collect_in_order("product_id", "amount").alias("pairs")
    )
    return lists.withColumns(
        {
            "products": to_json("pairs"),
            "product_ids": concat_ws(
                ",", col("pairs.product_id").cast("array<string>")
            ),
        }
    )


def best_seller_pages(lines: DataFrame, page_size: int = 10) -> DataFrame:
    """Paginate each shop label's full product ranking, with 0-based page numbers."""
    ranked = with_group_row_number(
        count_lines_by(lines, "shop", "product_id"), "shop", _best_seller_order()
    )
    page = floor((col("position") - 1) / page_size).cast("int")
    return (
        ranked.groupBy("shop", page.alias("page"))
        .agg(collect_in_order("product_id", "amount").alias("entries"))
        .select(
            "shop",
            "page",
            col("entries.product_id").alias("product_ids"),
            col("entries.amount").alias("amounts"),
        )
    )


def assortment_gaps(lines: DataFrame, catalogue: DataFrame, k: int = 100) -> DataFrame:
    """Find the chain-wide top ``k`` products that each shop label has never sold."""
    top_sellers = best_sellers(
        count_lines_by(lines, "product_id"), catalogue, k
    ).collect()
    top_ids = [product.product_id for product in top_sellers]
    chain_ids = lit(top_ids).cast("array<bigint>")
    chain_amounts = lit([product.amount for product in top_sellers]).cast(
        "array<bigint>"
    )

    best_seller_id = when(col("product_id").isin(top_ids), col("product_id"))
    sold_per_shop = (
        lines.filter(col("shop").isNotNull())
        .select("shop", best_seller_id.alias("product_id"))
        .distinct()
        .groupBy("shop")
        .agg(collect_list("product_id").alias("sold"))
    )
    position = array_position(chain_ids, col("product_id")).cast("int")
    return sold_per_shop.select(
        "shop", explode(array_except(chain_ids, "sold")).alias("product_id")
    ).withColumns(
        {
            "chain_position": position,
            "chain_amount": element_at(chain_amounts, position),
        }
    )


def estimate_product_reach(lines: DataFrame, precision: int = 13) -> DataFrame:
    """Count lines and estimate distinct receipts and shops per product and valid month.

    A row with a null month covers all months. Its HyperLogLog sketches are unions of the monthly
    ones, so lines are read once. Sketches use ``2 ** precision`` registers; the default gives a
    relative error of about 1%.
    """

    def build_hll_sketch(name: str) -> Column:
        # HLL sketches ignore empty strings, so hash the values first to count them too.
        hashed = when(col(name).isNotNull(), xxhash64(name))
        return hll_sketch_agg(hashed, precision)

    monthly = (
        lines.filter(is_valid_month() & col("product_id").isNotNull())
        .groupBy("product_id", "year_month")
        .agg(
            count("*").alias("amount"),
            build_hll_sketch("receipt_id").alias("receipts"),
            build_hll_sketch("shop").alias("shops"),
        )
    )
    overall = monthly.groupBy("product_id").agg(
        F.sum("amount").alias("amount"),
        hll_union_agg("receipts").alias("receipts"),
        hll_union_agg("shops").alias("shops"),
    )
    return monthly.unionByName(overall, allowMissingColumns=True).withColumns(
        {name: hll_sketch_estimate(name) for name in ("receipts", "shops")}
    )


def enrich_lines(lines: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Add shop id, hour and categories to the lines of catalogued products, without duplicating rows."""
    return attach(lines, get_category_paths(catalogue), "product_id").select(
        "shop",
        shop_number().alias("shop_id"),
        "receipt_id",
        hour_text().alias("hour"),
        "product_id",
        "year_month",
        *CATEGORY_COLUMNS,
    )
