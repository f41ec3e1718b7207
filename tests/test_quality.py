"""Tests for data quality checks, using datasets small enough to verify by hand."""

from __future__ import annotations

from pyspark.sql.functions import col

from tests.support import (
    make_catalogue_df,
    make_df,
    normalize_rows,
    make_lines_df,
    collect_rows,
)
from tillroll.jobs.exports import quarantine_faulty_lines
from tillroll.operators import quality


def test_invalid_lines_are_quarantined_with_failure_reasons(spark, tmp_path):
    line_rows = [
        ("Sklep1", "R1", "7:05", 1, "2024-01"),
        ("Depot", None, "24:00", 9, "2024-01"),
        (None, "R2", "07:05", None, None),
    ]
    catalogue_df = make_catalogue_df(
        spark, [(1, None, None), (1, None, None), (None, None, None)]
    )
    totals_df = quarantine_faulty_lines(
        make_lines_df(spark, line_rows), catalogue_df, str(tmp_path)
    )
    assert collect_rows(totals_df) == [
        ("2024-01", 2, 0, 1, 1, 1, 0, 1, 1),
        (None, 1, 1, 0, 0, 0, 1, 0, 0),
    ]
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/rejected/receipt_lines"), "shop", "faults"
    ) == [
        ("Depot", ("no_shop_id", "null_receipt", "bad_time", "unlisted_product")),
        (None, ("null_shop", "null_product")),
    ]


def test_finds_label_spelling_variants(spark):
    labels = ["Crème", "Cre\u0300me", "CRÈME ", "Creme", "Lager", None]
    catalogue_df = make_catalogue_df(
        spark, [(product, None, label) for product, label in enumerate(labels)]
    )
    lines_df = make_lines_df(
        spark, [(None, None, None, product) for product in (0, 1, 1, 4, 5)]
    )
    assert collect_rows(
        quality.find_label_variants(lines_df, catalogue_df)
    ) == normalize_rows(
        [
            (labels[0], labels[1], 1, 1),
            (labels[1], labels[1], 1, 2),
            (labels[2], labels[1], 1, 0),
        ]
    )


def test_key_constraint_check_counts_each_violation_type(spark):
    rows = [
        ("a", 2**31),
        ("a", -(2**31)),
        ("b", 2**31 - 1),
        ("", 1),
        ("", 1),
        (None, None),
    ]
    df = make_df(spark, rows, "key string, amount bigint")
    assert collect_rows(quality.check_key_constraints("t", df, "key", ["amount"])) == [
        ("t", 6, 3, 1, 1, False)
    ]
    valid_df = df.filter(col("key") == "b")
    assert collect_rows(
        quality.check_key_constraints("t", valid_df, "key", ["amount"])
    ) == [("t", 1, 0, 0, 0, True)]
