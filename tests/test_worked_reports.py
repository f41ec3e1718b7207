"""Report tests with hand-computed results for nine receipt lines that have common data quality issues."""

from __future__ import annotations

import pytest

from tests import odd_tables
from tests.support import normalize_rows, make_lines_df, collect_rows
from tillroll.cli import get_named_queries
from tillroll.operators import sales

CATALOGUE = [
    (9, "Drinks", "Beer", "Cans", "Lager"),
    (9, "Drinks", "Beer", "Cans", "Ale"),
    (10, "Food", None, None, "Nuts"),
    (11, None, None, None, None),
]
LINES = [
    ("Sklep13", "R1", "7:05", 10, "0", "0", "1,50", "2024-01"),
    ("Sklep13", "R1", "7:05", 10, "0", "0", "1,50", "2024-01"),
    ("Sklep13", "R1", "7:06", 9, "0", None, "3", "2024-01"),
    ("Sklep13", "R2", "07:10", 9, "0", "0", "3", "2024-02"),
    ("Sklep13", "R2", "07:10", 77, "0", "0", "9", "2024-02"),
    ("Sklep013", "R3", "18:00", 10, "0", "0", "1,50", "0000-00"),
    ("Sklep013", "R3", "18:00", None, "0", "0", "2", "2024-02"),
    ("Depot", "R4", None, 11, "0", "0", "5", None),
    (None, None, "n/a", 77, "0", "0", "9", "2024-02"),
]
ALE = ("Drinks", "Beer", "Cans", "Ale")
NUTS = ("Food", None, None, "Nuts")

EXPECTED = {
    "top_products_one_shop": [("9", 2, "Ale"), ("10", 2, "Nuts")],
    "product_sales_ranking": [
        (10, 0, 3, 3 / 6, "Nuts"),
        (9, 1, 2, 5 / 6, "Ale"),
        (11, 2, 1, 1.0, None),
    ],
    "busiest_hours_complete_lines": [("07", 2, 1), ("7", 2, 2), ("18", 1, 3)],
    "shop_id_audit": [
        ("Sklep13", 13, 5, 2),
        ("Sklep013", 13, 2, 2),
        ("Depot", None, 1, 0),
    ],
    "receipt_label_lists": [
        ("R1", 3, ["Ale", "Nuts", "Nuts"], ["Nuts"]),
        ("R2", 1, ["Ale"], []),
        ("R3", 1, ["Nuts"], []),
        ("R4", 1, [], []),
    ],
    "best_seller_lists": [
        (
            "Sklep13",
            [(9, 2), (10, 2), (77, 1)],
            '[{"product_id":9,"amount":2},{"product_id":10,"amount":2},{"product_id":77,"amount":1}]',
            "9,10,77",
        ),
        ("Sklep013", [(10, 1)], '[{"product_id":10,"amount":1}]', "10"),
        ("Depot", [(11, 1)], '[{"product_id":11,"amount":1}]', "11"),
    ],
    "best_seller_pages": [
        ("Sklep13", 0, [9, 10, 77], [2, 2, 1]),
        ("Sklep013", 0, [10], [1]),
        ("Depot", 0, [11], [1]),
    ],
    "enriched_lines": [
        *[("Sklep13", 13, "R1", "7", 10, "2024-01", *NUTS)] * 2,
        ("Sklep13", 13, "R1", "7", 9, "2024-01", *ALE),
        ("Sklep13", 13, "R2", "07", 9, "2024-02", *ALE),
        ("Sklep013", 13, "R3", "18", 10, "0000-00", *NUTS),
        ("Depot", None, "R4", None, 11, None, None, None, None, None),
    ],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, tmp_path, name):
    data_dir = odd_tables.write(
        tmp_path, {"receipt_lines": LINES, "catalogue": CATALOGUE}
    )
    assert collect_rows(get_named_queries()[name](spark, data_dir)) == normalize_rows(
        EXPECTED[name]
    )


def test_best_sellers_are_paginated_by_ten_products(spark):
    lines_df = make_lines_df(
        spark, [("A", None, None, product) for product in [*range(11), 10]]
    )
    assert collect_rows(sales.best_seller_pages(lines_df), "page", "product_ids") == [
        (0, (10, *range(9))),
        (1, (9,)),
    ]
