"""Definitions of the published result tables. Dashboards query them by these names."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ResultTable:
    """A table with a single-column key. It is also exported as CSV if ``report_order`` is set.

    ``report_order`` lists the report's sort columns; a leading ``-`` sorts descending.
    """

    name: str
    schema: str
    key: str
    report_order: tuple[str, ...] = ()


# Preserves the row order of a small result that was ranked by a metric not included in its columns.
ORIGINAL_ROW_ORDER = ("_metadata.row_index",)

SHOP_LISTS = ResultTable("shoprecs", "shop_id int, products string", "shop_id")
PRODUCT_LISTS = ResultTable("itemrecs", "product_id bigint, shops string", "product_id")
TOP_PRODUCTS = ResultTable(
    "top10products",
    "product_id string, amount bigint, description string",
    "product_id",
    ("-amount", "product_id"),
)
BUSIEST_HOURS = ResultTable(
    "busiesthourofday", "hour string, amount bigint", "hour", ("-amount", "hour")
)
TOP_CATEGORIES = ResultTable(
    "top3popularcategoryproduct", "category string", "category", ORIGINAL_ROW_ORDER
)
ITEMSETS = ResultTable(
    "mostpopulariteminabasket",
    "items array<string>, freq bigint, id bigint",
    "id",
    ("id",),
)
RULES = ResultTable(
    "ifthen",
    "antecedent array<string>, consequent array<string>, confidence double, lift double, id bigint",
    "id",
    ("id",),
)
PAIR_RULES = ResultTable(
    "pair_rules",
    "rule string, antecedent string, consequent string, freq bigint, confidence double, lift double",
    "rule",
)

STOCKING_TABLES = (SHOP_LISTS, PRODUCT_LISTS)
SALES_TABLES = (TOP_PRODUCTS, BUSIEST_HOURS, TOP_CATEGORIES)
BASKET_TABLES = (ITEMSETS, RULES)
ALL_TABLES = STOCKING_TABLES + SALES_TABLES + BASKET_TABLES
