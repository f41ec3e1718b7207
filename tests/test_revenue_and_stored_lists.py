"""Tests for revenue and stored lists, with hand-computed expected values. The malformed lists are synthetic."""

from __future__ import annotations

from decimal import Decimal

from tests.support import make_catalogue_df, make_df, normalize_rows, collect_rows
from tillroll import schemas
from tillroll.jobs.net_sales import publish_net_sales
from tillroll.operators.revenue import promotion_effects
from tillroll.operators.stored_lists import parse_list_entries


def test_net_sales_are_exact_and_unparseable_lines_are_quarantined(spark, tmp_path):
    sales = [
        (1, "0.1"),
        (1, "0,2"),
        (2, "-0.05"),
        (1, "1.234"),
        (1, None),
        (9, " 4"),
        (None, "-7"),
    ]
    rows = [
        ("A", "R", None, product, None, None, net_value, "2024-01")
        for product, net_value in sales
    ]
    lines_df = make_df(spark, rows, schemas.RECEIPT_LINES_SCHEMA)
    catalogue_df = make_catalogue_df(
        spark, [(1, "Beer", None), (1, "Wine", None), (2, "Beer", None)]
    )
    for _ in range(2):
        report_df = publish_net_sales(lines_df, catalogue_df, str(tmp_path))
    assert {row.category: row[3:] for row in report_df.collect()} == {
        "Beer": (5, 2, Decimal("0.30"), Decimal("0.05"), Decimal("0.25")),
        None: (2, 1, 0, 7, -7),
    }
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected/net_sales")
    assert collect_rows(rejected_df, "net_value") == normalize_rows(
        [("1.234",), (None,), (" 4",)]
    )


def test_promotion_effects_compares_promoted_and_regular_purchases(spark):
    purchases = [
        *[
            ("R1", 1, "1", "0", "2"),
            ("R1", 1, "0", "0", "3"),
            ("R1", 2, "0", "1", "10"),
        ],
        *[("R1", 3, "1", "1", "?"), ("R2", 1, "1", None, "4")],
        *[("R3", 1, "0", "0", "6"), ("R3", 2, None, "", "-1")],
        *[
            ("R4", 1, "0", "0", "8"),
            ("R4", 1, None, "0", "8"),
            (None, 2, "1", "1", "5"),
        ],
    ]
    lines_df = make_df(
        spark,
        [(None, receipt, None, *rest) for receipt, *rest in purchases],
        schemas.RECEIPT_LINES_SCHEMA,
    )
    assert collect_rows(promotion_effects(lines_df)) == [
        ("promo_a", 1, 2, 3.0, 5.0, 1, 6.0, -1.0),
        ("promo_b", 2, 1, 10.0, 5.0, 0, None, None),
    ]


def test_parses_all_list_formats_and_flags_malformed_entries(spark):
    raw_lists = [
        '[{"Produkt ID":101,"rating":5.0E-4},{"Produkt ID":5901234123457,"rating":-1}]',
        ' [\n {"note": "a } \\" {", "rating": "NaN", "product_id": "7"} ,{"product_id":7},{"rating":1},]',
        '[{"product_id":8,"rating":null},{"product_id":9',
        " 101, x ,,7,\n",
        "[]",
        "",
        None,
    ]
    assert collect_rows(
        parse_list_entries(
            make_df(spark, enumerate(raw_lists), schemas.STORED_LISTS_SCHEMA)
        )
    ) == normalize_rows(
        [
            (0, 1, 101, 0.0005, "json", "ok"),
            (0, 2, 5901234123457, -1.0, "json", "ok"),
            (1, 1, 7, None, "json", "ok"),
            (1, 2, 7, None, "json", "repeated"),
            (1, 3, None, 1.0, "json", "unreadable"),
            (2, 1, 8, None, "json", "ok"),
            (2, 2, None, None, "json", "unreadable"),
            (3, 1, 101, None, "plain", "ok"),
            (3, 2, None, None, "plain", "unreadable"),
            (3, 3, None, None, "plain", "unreadable"),
            (3, 4, 7, None, "plain", "ok"),
            (4, None, None, None, "json", "empty"),
            (5, None, None, None, None, "empty"),
            (6, None, None, None, None, "empty"),
        ]
    )
