"""Sales queries by product, shop and time. Every ``amount`` is a count of receipt lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll.jobs.net_sales import publish_net_sales
from tillroll.jobs.planning import publish_demand_forecast
from tillroll.operators import revenue, sales
from tillroll.plans.outputs import (
    create_publishing_run,
    resolve_output_folder,
    publish_result,
)
from tillroll.sinks import results
from tillroll.sources.tables import Tables


def top_products(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the top ten catalogued products by line count."""
    tables = Tables(spark, data_dir)
    report = sales.top_products(tables.lines, tables.catalogue)
    return publish_result(
        create_publishing_run(spark, output), results.TOP_PRODUCTS, report
    )


def busiest_hours(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish line counts per raw hour string. Null and empty hours are excluded from the table."""
    report = sales.count_lines_per_hour(Tables(spark, data_dir).lines)
    return publish_result(
        create_publishing_run(spark, output), results.BUSIEST_HOURS, report
    )


def top_product_categories(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish up to three broad categories that the top ten products belong to."""
    tables = Tables(spark, data_dir)
    report = sales.get_top_product_categories(tables.lines, tables.catalogue)
    return publish_result(
        create_publishing_run(spark, output), results.TOP_CATEGORIES, report
    )


def top_products_one_shop(
    spark: SparkSession, data_dir: str, shop: str = "Sklep13"
) -> DataFrame:
    """Return the top ten products of the shop whose label exactly matches ``shop``."""
    tables = Tables(spark, data_dir)
    return sales.top_products(
        tables.lines.filter(col("shop") == shop), tables.catalogue
    )


def top_products_per_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products per shop label."""
    tables = Tables(spark, data_dir)
    return sales.top_products_per_shop(tables.lines, tables.catalogue)


def top_products_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products per month, with their rank in the previous month."""
    tables = Tables(spark, data_dir)
    return sales.get_top_products_per_month(tables.lines, tables.catalogue)


def product_sales_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sold catalogued products by sales, with a consecutive ID and cumulative share."""
    tables = Tables(spark, data_dir)
    return sales.rank_products_by_sales(tables.lines, tables.catalogue)


def busiest_hours_complete_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hours by line count, excluding lines with a null in any column."""
    return sales.rank_hours(Tables(spark, data_dir).lines.dropna())


def shop_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three busiest hours of the day per shop label, for staff planning."""
    return sales.get_peak_hours(Tables(spark, data_dir).lines)


def category_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each broad category's sales distribution by hour of day."""
    tables = Tables(spark, data_dir)
    return sales.category_hour_profile(tables.lines, tables.catalogue)


def shop_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to three broad categories that each shop label's top ten products belong to."""
    tables = Tables(spark, data_dir)
    return sales.get_top_categories_per_shop(tables.lines, tables.catalogue)


def category_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up line counts and distinct products sold at every level of the category hierarchy."""
    tables = Tables(spark, data_dir)
    return sales.rollup_category_totals(tables.lines, tables.catalogue)


def best_seller_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each shop label's top ten products into lists, as a fallback when no model is available."""
    return sales.best_seller_lists(Tables(spark, data_dir).lines)


def best_seller_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each shop label's full product ranking, ten products per page."""
    return sales.best_seller_pages(Tables(spark, data_dir).lines)


def assortment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find which of the chain's top 100 products each shop label has never sold."""
    tables = Tables(spark, data_dir)
    return sales.assortment_gaps(tables.lines, tables.catalogue)


def approx_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct receipt and shop counts per product, monthly and overall."""
    return sales.estimate_product_reach(Tables(spark, data_dir).lines)


def net_sales_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish net sales per shop, month and broad category, quarantining unparseable values."""
    tables = Tables(spark, data_dir)
    return publish_net_sales(
        tables.lines, tables.catalogue, resolve_output_folder(spark, output)
    )


def promotion_basket_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each promoted product's price and rest-of-basket spend with and without the promotion."""
    return revenue.promotion_effects(Tables(spark, data_dir).lines)


def shop_demand_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast line counts per shop and product, backtest on the latest month, and publish the next month."""
    return publish_demand_forecast(
        Tables(spark, data_dir).lines, resolve_output_folder(spark, output)
    )
