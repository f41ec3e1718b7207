"""Data quality checks for the input and result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.receipts import shop_number
from tillroll.jobs.exports import quarantine_faulty_lines
from tillroll.operators import quality, sales
from tillroll.operators.joins import union_all
from tillroll.plans.outputs import resolve_output_folder
from tillroll.sinks import results
from tillroll.sources.tables import Tables


def receipt_line_checks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine lines that reports or the recommender would drop or misread, and count them per month."""
    tables = Tables(spark, data_dir)
    return quarantine_faulty_lines(
        tables.lines, tables.catalogue, resolve_output_folder(spark, output)
    )


def catalogue_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate product IDs, and categories with multiple parents."""
    return quality.find_catalogue_issues(Tables(spark, data_dir).catalogue)


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find label spellings that basket mining treats as distinct items, and the best-selling variant."""
    tables = Tables(spark, data_dir)
    return quality.find_label_variants(tables.lines, tables.catalogue)


def catalogue_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sold products missing from the catalogue, and catalogued products with no sales."""
    tables = Tables(spark, data_dir)
    return quality.catalogue_coverage(tables.lines, tables.catalogue)


def shop_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shop ID parsed from each shop label, showing missing and duplicate IDs."""
    return quality.audit_shop_ids(Tables(spark, data_dir).lines)


def reused_receipt_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find receipt numbers reused across shops or months, whose lines would merge into one basket."""
    return quality.find_reused_receipt_numbers(Tables(spark, data_dir).lines)


def result_key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the results against unique key and 32-bit integer constraints without writing them."""
    tables = Tables(spark, data_dir)
    lines, catalogue = tables.lines, tables.catalogue
    valid_lines = lines.dropna(subset=["shop", "product_id"])
    shop_ids = (
        valid_lines.select("shop").distinct().select(shop_number().alias("shop_id"))
    )
    checks = [
        (results.SHOP_LISTS, shop_ids, []),
        (
            results.PRODUCT_LISTS,
            valid_lines.select("product_id").distinct(),
            ["product_id"],
        ),
        (results.TOP_PRODUCTS, sales.top_products(lines, catalogue), ["amount"]),
        (results.BUSIEST_HOURS, sales.count_lines_per_hour(lines), ["amount"]),
        (
            results.TOP_CATEGORIES,
            sales.get_top_product_categories(lines, catalogue),
            [],
        ),
    ]
    return union_all(
        [
            quality.check_key_constraints(table.name, df, table.key, int32_cols)
            for table, df, int32_cols in checks
        ]
    )
