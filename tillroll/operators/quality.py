"""Data quality checks for records that the reports and recommender would drop, merge or misinterpret."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    collate,
    count,
    count_distinct,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    min_by,
    nvl,
    struct,
    when,
)

from tillroll.functions.receipts import clock_hour, shop_number
from tillroll.operators.catalogue import get_distinct_product_ids, get_product_labels
from tillroll.operators.joins import attach, union_all
from tillroll.operators.sales import count_lines_by
from tillroll.schemas import CATEGORY_COLUMNS
from tillroll.workspace import materialize

LINE_QUALITY_CHECKS = (
    "null_shop",
    "no_shop_id",
    "null_receipt",
    "bad_time",
    "null_product",
    "unlisted_product",
)


def _with_catalogue_flag(lines: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Add a ``listed`` flag indicating whether the line's product is in the catalogue."""
    catalogue_ids = get_distinct_product_ids(catalogue).withColumn("listed", lit(True))
    return attach(lines, catalogue_ids, "product_id", "left").withColumn(
        "listed", isnotnull("listed")
    )


def find_invalid_lines(lines: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return lines that fail any of the ``LINE_QUALITY_CHECKS``, with the failed checks in ``faults``."""
    failure_conditions = {
        "null_shop": isnull("shop"),
        "no_shop_id": isnotnull("shop") & shop_number().isNull(),
        "null_receipt": isnull("receipt_id"),
        "bad_time": clock_hour().isNull(),
        "null_product": isnull("product_id"),
        "unlisted_product": isnotnull("product_id") & ~col("listed"),
    }
    failed_checks = array_compact(
        array(
            *[when(failure_conditions[check], check) for check in LINE_QUALITY_CHECKS]
        )
    )
    return (
        _with_catalogue_flag(lines, catalogue)
        .filter(greatest(*failure_conditions.values()))
        .select(*lines.columns, failed_checks.alias("faults"))
    )


def count_violations_per_month(lines: DataFrame, invalid_lines: DataFrame) -> DataFrame:
    """Count total lines, violations of each check and clean lines per raw ``year_month`` value."""
    violation_counts = invalid_lines.groupBy("year_month").agg(
        *[
            count_if(array_contains("faults", check)).alias(check)
            for check in LINE_QUALITY_CHECKS
        ],
        count("*").alias("faulty"),
    )
    monthly_counts = lines.groupBy("year_month").agg(count("*").alias("line_count"))
    return (
        attach(monthly_counts, violation_counts, "year_month", "left")
        .fillna(0)
        .withColumn("clean_lines", col("line_count") - col("faulty"))
        .drop("faulty")
    )


def find_catalogue_issues(catalogue: DataFrame) -> DataFrame:
    """Find null, duplicate and conflicting product ids, and categories with multiple parents."""
    variants = catalogue.groupBy("product_id", *CATEGORY_COLUMNS).agg(
        count("*").alias("copies")
    )
    row_count = F.sum("copies").alias("row_count")

    id_issue = (
        when(isnull("product_id"), "null_id")
        .when(col("variants") > 1, "conflicting_id")
        .when(col("row_count") > 1, "repeated_id")
    )
    issues = [
        variants.groupBy("product_id")
        .agg(count("*").alias("variants"), row_count)
        .select(
            id_issue.alias("problem"),
            col("product_id").cast("string").alias("subject"),
            "row_count",
        )
        .filter(isnotnull("problem"))
    ]
    for parent, child in pairwise(CATEGORY_COLUMNS):
        issues.append(
            catalogue.filter(isnotnull(child))
            .groupBy(col(child).alias("subject"))
            .agg(
                (F.min(parent) != F.max(parent)).alias("split"),
                count("*").alias("row_count"),
            )
            .filter("split")
            .select(lit(f"split_{child}").alias("problem"), "subject", "row_count")
        )
    return union_all(issues)


def find_label_variants(lines: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Find labels that are counted separately but differ only in case, trailing spaces or Unicode form.

    ``usual_label`` is the variant that appears on the most lines.
    """
    label_counts = (
        get_product_labels(catalogue)
        .filter(isnotnull("label"))
        .join(count_lines_by(lines, "product_id"), "product_id", "left")
        .groupBy("label")
        .agg(count("*").alias("products"), F.sum(nvl("amount", lit(0))).alias("amount"))
        .withColumn("alike", collate("label", "UNICODE_CI_RTRIM"))
    )
    most_common_label = min_by("label", struct(-col("amount"), "label")).alias(
        "usual_label"
    )
    variant_groups = label_counts.groupBy("alike").agg(
        most_common_label, count("*").alias("spellings")
    )
    return label_counts.join(
        variant_groups.filter(col("spellings") > 1), "alike"
    ).select("label", "usual_label", "products", "amount")


def catalogue_coverage(lines: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Find sold products that are missing from the catalogue, and catalogue products with no sales."""
    flagged_lines = _with_catalogue_flag(
        lines.filter(isnotnull("product_id")), catalogue
    )
    # Shop counts are only needed for unlisted products; nulling the other shops reduces the shuffle.
    shop_if_unlisted = when(~col("listed"), col("shop"))
    product_sales = flagged_lines.groupBy("product_id").agg(
        count("*").alias("amount"), count_distinct(shop_if_unlisted).alias("shops")
    )
    catalogue_ids = get_distinct_product_ids(catalogue).withColumn("listed", lit(True))
    return (
        product_sales.join(catalogue_ids, "product_id", "full")
        .filter(isnull("amount") | isnull("listed"))
        .select(
            "product_id",
            when(isnull("listed"), "unlisted").otherwise("unsold").alias("status"),
            "amount",
            "shops",
        )
        .fillna(0, ["amount", "shops"])
    )


def audit_shop_ids(lines: DataFrame) -> DataFrame:
    """Return each shop label's parsed ``shop_id`` and the number of labels that share that id."""
    labels = count_lines_by(lines, "shop").select(
        "shop", shop_number().alias("shop_id"), col("amount").alias("line_count")
    )
    labels_per_id = labels.groupBy("shop_id").agg(
        count("shop_id").alias("labels_with_id")
    )
    return attach(labels, labels_per_id, "shop_id")


def find_reused_receipt_numbers(lines: DataFrame) -> DataFrame:
    """Find receipt numbers reused across shops or months, which basket analysis treats as one receipt."""
    receipt_keys = lines.select("receipt_id", "shop", "year_month").dropna()
    usage_counts = (
        receipt_keys.distinct().groupBy("receipt_id").agg(count("*").alias("uses"))
    )
    reused_receipts = materialize(
        usage_counts.filter(col("uses") > 1), "reused-receipts"
    )
    # Multiple distinct aggregates expand the rows, so compute them only for the few reused numbers.
    return (
        receipt_keys.join(reused_receipts, "receipt_id")
        .groupBy("receipt_id", "uses")
        .agg(
            count_distinct("shop").alias("shops"),
            count_distinct("year_month").alias("months"),
            count("*").alias("line_count"),
        )
    )


def is_key_missing(key: str) -> Column:
    """Check whether the key is null or an empty string, neither of which is a valid primary key."""
    return coalesce(col(key).cast("string"), lit("")) == ""


def check_key_constraints(
    table_name: str, df: DataFrame, key: str, int32_columns: Sequence[str] = ()
) -> DataFrame:
    """Return a one-row report on missing or duplicate keys and on overflows in ``int32_columns``."""
    has_overflow = lit(False)
    for column in int32_columns:
        has_overflow |= ~col(column).between(-(2**31), 2**31 - 1)
    key_counts = df.groupBy(key).agg(
        count("*").alias("rows"), count_if(has_overflow).alias("wide")
    )
    totals = key_counts.agg(
        F.sum("rows").alias("row_count"),
        F.sum(when(is_key_missing(key), col("rows"))).alias("null_keys"),
        count_if(~is_key_missing(key) & (col("rows") > 1)).alias("repeated_keys"),
        F.sum("wide").alias("too_large"),
    ).fillna(0)
    violation_count = col("null_keys") + col("repeated_keys") + col("too_large")
    return totals.select(
        lit(table_name).alias("table_name"), "*", (violation_count == 0).alias("passed")
    )
