"""Revenue aggregations using exact decimal amounts. Negative line values represent returns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    lit,
    try_divide,
    when,
)

from tillroll.functions.receipts import parse_amount
from tillroll.operators.catalogue import get_product_descriptions
from tillroll.operators.joins import attach, with_group_total
from tillroll.session import small_tasks
from tillroll.workspace import materialize

PROMOTION_MARKERS = ("promo_a", "promo_b")


def net_sales(lines: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Aggregate total and unparseable line counts and revenue by month, shop label and top-level category.

    Every line is counted exactly once. Null and malformed keys form their own groups, and products
    missing from the catalogue have a null category.
    """
    value = col("value")
    product_totals = (
        lines.withColumn("value", parse_amount())
        .groupBy("year_month", "shop", "product_id")
        .agg(
            count("*").alias("line_count"),
            count_if(isnull(value)).alias("unreadable_lines"),
            F.sum(greatest(value, lit(0))).alias("sales"),
            F.sum(greatest(-value, lit(0))).alias("returns"),
        )
    )
    amounts = {"sales": F.sum("sales"), "returns": F.sum("returns")}
    amounts["net_sales"] = amounts["sales"] - amounts["returns"]
    return (
        attach(
            product_totals,
            get_product_descriptions(catalogue).drop("description"),
            "product_id",
            "left",
        )
        .groupBy("year_month", "shop", "category")
        .agg(
            *[F.sum(name).alias(name) for name in ("line_count", "unreadable_lines")],
            *[
                amount.cast("decimal(28,2)").alias(name)
                for name, amount in amounts.items()
            ],
        )
    )


def _aggregate_purchases(lines: DataFrame) -> DataFrame:
    """Aggregate the line count, amount paid and one promotion flag per marker, by receipt and product."""

    def build_promotion_flag(marker: str) -> Column:
        any_promoted = bool_or(col(marker).eqNullSafe("1"))
        all_regular = bool_and(col(marker).eqNullSafe("0"))
        return when(any_promoted, True).when(all_regular, False).alias(marker)

    # Use explode to drop unparseable values, since a filter would parse each value a second time.
    value = explode(array_compact(array(parse_amount())))
    valid_lines = lines.dropna(subset=["receipt_id", "product_id"]).withColumn(
        "value", value
    )
    return valid_lines.groupBy("receipt_id", "product_id").agg(
        count("*").alias("lines"),
        F.sum("value").alias("paid"),
        *map(build_promotion_flag, PROMOTION_MARKERS),
    )


def _compute_promotion_effects(lines: DataFrame) -> DataFrame:
    purchases = with_group_total(
        materialize(_aggregate_purchases(lines), "purchases"),
        "receipt_id",
        "paid",
        "total",
    )
    id_columns = ["product_id", "lines", "paid", "total"]
    unpivoted = purchases.unpivot(id_columns, PROMOTION_MARKERS, "marker", "promoted")

    def build_metrics(prefix: str, condition: Column) -> list[Column]:
        def sum_matching(value: Column) -> Column:
            return F.sum(when(condition, value))

        receipt_count = count_if(condition)
        other_spend = col("total") - col("paid")
        return [
            receipt_count.alias(f"{prefix}_receipts"),
            (
                sum_matching(col("paid")).cast("double") / sum_matching(col("lines"))
            ).alias(f"{prefix}_price"),
            try_divide(sum_matching(other_spend).cast("double"), receipt_count).alias(
                f"{prefix}_rest"
            ),
        ]

    return (
        unpivoted.groupBy("marker", "product_id")
        .agg(
            *build_metrics("promoted", col("promoted")),
            *build_metrics("plain", ~col("promoted")),
        )
        .filter(col("promoted_receipts") > 0)
    )


def promotion_effects(lines: DataFrame) -> DataFrame:
    """Compute the mean price and mean spend on the rest of the receipt, per marker and promoted product.

    A purchase consists of all lines with the same product and receipt number. It is ``promoted`` if any
    line's marker is ``1`` and ``plain`` if all are ``0``; metrics for the two are reported side by side.
    Lines without a receipt, a product or a parseable value are excluded.

    There are nearly as many purchases as lines, so tasks are sized by line count and the result is materialized.
    """
    with small_tasks(lines.sparkSession, lines.count()):
        return materialize(_compute_promotion_effects(lines), "promotion-effects")
