"""Tests for Spark catalog tables: atomically swapped result versions and lines bucketed by receipt."""

from __future__ import annotations

import re
import uuid
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import col, expr

from tests.support import (
    make_catalogue_df,
    get_final_plan,
    make_df,
    make_lines_df,
    collect_rows,
)
from tillroll.operators import baskets
from tillroll.operators.changes import diff_snapshots
from tillroll.session import overriding
from tillroll.sinks.receipts import ReceiptTable
from tillroll.sinks.results import BUSIEST_HOURS
from tillroll.sinks.stores import CatalogStore
from tillroll.sources.tables import Tables


def unique_database_name():
    return f"test_{uuid.uuid4().hex}"


@pytest.fixture
def store(spark, tmp_path):
    return CatalogStore(spark, unique_database_name(), str(tmp_path / "it's a folder"))


def hours(spark, amount):
    return spark.range(0, 24, numPartitions=4).selectExpr(
        "string(id) AS hour", f"{amount}L AS amount"
    )


def test_replace_is_atomic_for_concurrent_readers(spark, store):
    store.replace(BUSIEST_HOURS, hours(spark, 0))
    initial_df = spark.table(f"{store.database}.busiesthourofday")
    seen = set()
    query = f"SELECT count(*), min(amount), max(amount) FROM {store.database}.busiesthourofday"
    with ThreadPoolExecutor(max_workers=1) as pool:
        for amount in range(1, 6):
            future = pool.submit(store.replace, BUSIEST_HOURS, hours(spark, amount))
            while not future.done():
                seen.add(tuple(spark.sql(query).first()))
            future.result()
    assert len(seen) > 1 and seen <= {(24, amount, amount) for amount in range(6)}
    assert collect_rows(store.read(BUSIEST_HOURS)) == collect_rows(hours(spark, 5))
    assert collect_rows(initial_df) == collect_rows(hours(spark, 0))


def test_failed_load_leaves_table_unchanged_and_bad_load_can_be_rolled_back(
    spark, store
):
    store.replace(BUSIEST_HOURS, hours(spark, 1))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        store.replace(
            BUSIEST_HOURS, hours(spark, 2).withColumn("amount", expr("1 div int(hour)"))
        )
    assert collect_rows(store.read(BUSIEST_HOURS)) == collect_rows(hours(spark, 1))

    store.replace(BUSIEST_HOURS, hours(spark, 3).limit(0))
    assert collect_rows(store.read(BUSIEST_HOURS)) == []
    good_version, _ = store.versions(BUSIEST_HOURS)
    for restored_store in (
        store,
        CatalogStore(spark, unique_database_name(), store.folder),
    ):
        restored_store.switch(BUSIEST_HOURS, good_version)
        assert collect_rows(
            spark.table(f"{restored_store.database}.busiesthourofday")
        ) == collect_rows(hours(spark, 1))
    assert (
        collect_rows(
            CatalogStore(spark, unique_database_name(), store.folder).read(
                BUSIEST_HOURS
            )
        )
        == []
    )
    with pytest.raises(ValueError, match="no complete version"):
        store.switch(BUSIEST_HOURS, "unknown")


def test_diff_snapshots_compares_by_key(spark):
    previous_df = make_df(
        spark, [("7", 1), ("8", None), ("9", 3), ("10", None)], BUSIEST_HOURS.schema
    )
    current_df = make_df(
        spark, [("6", None), ("7", 1), ("8", 2), ("10", None)], BUSIEST_HOURS.schema
    )
    assert collect_rows(diff_snapshots(previous_df, current_df, "hour")) == [
        ("6", "added", None, None),
        ("8", "altered", None, 2),
        ("9", "removed", 3, None),
    ]


def test_bucketed_table_avoids_shuffle_on_receipt_id(spark, sample_dir, tmp_path):
    tables = Tables(spark, sample_dir)
    receipt_table = ReceiptTable(spark, unique_database_name(), str(tmp_path), 5)
    in_first_batch = (col("product_id") % 2).eqNullSafe(0)
    receipt_table.load(tables.lines.filter(in_first_batch), 0)
    receipt_table.load(tables.lines.filter(~in_first_batch), 1)
    assert len(list(tmp_path.rglob("*.parquet"))) == 2 * 5

    def get_shuffle_keys(df):
        return " ".join(re.findall(r"Exchange \w+partitioning.*", get_final_plan(df)))

    for build in (
        baskets.label_baskets,
        lambda lines, catalogue: baskets.label_baskets(
            lines, catalogue, by=["shop", "year_month"]
        ),
        lambda lines, catalogue: baskets.build_hierarchy_baskets(
            lines, catalogue, [0, 1]
        ),
    ):
        bucketed_df = build(receipt_table.read(), tables.catalogue)
        unbucketed_df = build(tables.lines, tables.catalogue)
        assert "receipt_id" in get_shuffle_keys(
            unbucketed_df
        ) and "receipt_id" not in get_shuffle_keys(bucketed_df)
        assert collect_rows(bucketed_df) == collect_rows(unbucketed_df)
    assert "receipt_id" not in get_shuffle_keys(
        baskets.build_receipt_profiles(receipt_table.read(), tables.catalogue)
    )


@pytest.mark.parametrize("overwrite_mode", ["static", "dynamic"])
def test_loads_are_idempotent_and_recovered_by_new_catalog(
    spark, tmp_path, overwrite_mode
):
    receipt_table = ReceiptTable(spark, unique_database_name(), str(tmp_path), 3)
    late_df = make_lines_df(
        spark,
        [
            ("B", "R1", None, 2, "2024-02"),
            ("A", "R2", None, None),
            ("A", None, None, 1),
        ],
    )
    with overriding(
        spark, {"spark.sql.sources.partitionOverwriteMode": overwrite_mode}
    ):
        receipt_table.load(
            make_lines_df(spark, [("A", "R1", None, 1, "2024-01")] * 5000), 0
        )
        receipt_table.load(late_df, 1)
        receipt_table.load(late_df, 1)
    line_counts_df = ReceiptTable(
        spark, unique_database_name(), str(tmp_path), 3
    ).read()
    profiles_df = baskets.build_receipt_profiles(
        line_counts_df, make_catalogue_df(spark, [(1, None, "Ale"), (2, None, "Nuts")])
    )
    assert line_counts_df.count() == 3
    assert collect_rows(profiles_df) == [
        ("R1", 5001, 2, 2, 2, ("Ale", "Nuts")),
        ("R2", 1, 0, 1, 0, None),
    ]
    with pytest.raises(ValueError, match="3-buckets"):
        ReceiptTable(spark, unique_database_name(), str(tmp_path), 4)
