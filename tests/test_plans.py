"""Tests for physical plan properties whose regressions would only be noticeable at scale."""

from __future__ import annotations

import re

import pytest

from tests.support import get_final_plan
from tillroll.cli import get_named_queries
from tillroll.operators import sales
from tillroll.sources.csv_files import parse_receipt_files
from tillroll.sources.tables import Tables
from tillroll.sources.workbooks import decode_sheets

LAZY_QUERIES = [
    "top_products_per_shop",
    "shop_peak_hours",
    "category_hour_profile",
    "shop_product_ratings",
    "product_best_shops",
    "assortment_gaps",
    "catalogue_coverage",
    "receipt_baskets",
    "receipt_label_lists",
]


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_plan_prunes_columns_and_avoids_cross_joins_udfs_and_single_partition(
    spark, sample_dir, name
):
    plan = get_final_plan(get_named_queries()[name](spark, sample_dir))
    assert not re.search("CartesianProduct|NestedLoop|EvalPython|SinglePartition", plan)
    assert "promo_b" not in plan and "net_value" not in plan


def test_top_products_aggregates_before_join_and_avoids_global_sort(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    plan = get_final_plan(sales.top_products(tables.lines, tables.catalogue))
    assert (
        plan.index("TakeOrderedAndProject")
        < plan.index("Join")
        < plan.index("partial_count")
    )
    assert "ReadSchema: struct<product_id:bigint>" in plan


def test_shop_filter_is_pushed_down(spark, sample_dir):
    assert "EqualTo(shop,Sklep13)" in get_final_plan(
        get_named_queries()["top_products_one_shop"](spark, sample_dir)
    )


def test_parsing_with_shuffle_disabled_only_shuffles_later_csv_chunks(
    spark, sample_dir
):
    tables = Tables(spark, sample_dir)
    csv_plan = get_final_plan(parse_receipt_files(tables.receipt_files, shuffle=False))
    workbook_plan = get_final_plan(
        decode_sheets(tables.receipt_workbooks, shuffle=False)
    )
    first_chunk_plan = csv_plan[: csv_plan.index("FileScan")]
    assert (
        "Exchange" not in first_chunk_plan + workbook_plan
        and csv_plan.count("Exchange") <= 1
    )
    assert "Python" not in csv_plan and "Arrow" not in csv_plan
