"""Task count scales with input rows, without changing task size or results. The sales data is synthetic."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from threading import Event

import pytest
from pyspark.sql.functions import col, when, xxhash64

from tests import odd_tables
from tests.support import (
    NO_COALESCE_CONF,
    make_catalogue_df,
    get_final_plan,
    make_df,
    make_lines_df,
    collect_rows,
    stage_widths,
)
from tillroll import schemas, session
from tillroll.operators.joins import attach
from tillroll.operators.revenue import promotion_effects
from tillroll.operators.rules import mine_rules_per_shop
from tillroll.plans.baskets import basket_suggestions


@pytest.fixture(autouse=True)
def one_task_per_line(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 1)
    with session.overriding(spark, NO_COALESCE_CONF):
        yield


def test_shop_rule_mining_scales_task_count_with_input_rows(spark):
    product_labels = [
        (1, "Lager"),
        (1, "Lager"),
        (2, "Crate"),
        (3, None),
        (None, "Lost"),
    ]
    catalogue_df = make_catalogue_df(
        spark, [(product, None, label) for product, label in product_labels]
    )
    sales_rows = [
        (shop, f"R{n}", product)
        for shop in ("A", None)
        for n in range(3)
        for product in (1, 2)
    ]
    sales_rows += [
        ("A", "R0", 1),
        ("A", "R3", 1),
        ("A", "R4", 3),
        ("A", "R5", None),
        ("A", "R6", 9),
    ]
    sales_rows += [("A", None, 2), ("B", "R0", 1)]
    lines_df = make_lines_df(
        spark, [(shop, receipt, None, product) for shop, receipt, product in sales_rows]
    )
    with stage_widths(spark) as task_counts:
        result_df = mine_rules_per_shop(lines_df, catalogue_df)
    assert collect_rows(result_df) == [
        ("A", "Crate", "Lager", 3, 1.0, 1.25),
        ("A", "Lager", "Crate", 3, 0.75, 1.25),
    ]
    assert (
        collect_rows(mine_rules_per_shop(make_lines_df(spark, []), catalogue_df)) == []
    )
    assert len(sales_rows) in task_counts and "Exchange" not in get_final_plan(
        result_df
    )


def test_promotion_effects_scales_task_count_with_input_rows(spark):
    sales_rows = [
        *[
            ("R1", 1, "1", "0", "2"),
            ("R1", 1, "1", "0", "2"),
            ("R1", 2, None, "", "-0,5"),
        ],
        *[
            ("R1", None, "1", "1", "7"),
            ("R1", 3, "1", "1", None),
            (None, 1, "1", "1", "5"),
        ],
        *[
            ("", 1, "0", "0", "3"),
            ("", 2, "0", "1", "10"),
            ("R3", 1, "1", "1", "1.234"),
        ],
        *[("R4", 1, "0", None, "8"), ("R4", 1, None, None, "8")],
    ]
    lines_df = make_df(
        spark,
        [(None, receipt, None, *rest) for receipt, *rest in sales_rows],
        schemas.RECEIPT_LINES_SCHEMA,
    )
    with stage_widths(spark) as task_counts:
        result_df = promotion_effects(lines_df)
    assert collect_rows(result_df) == [
        ("promo_a", 1, 1, 2.0, -0.5, 1, 3.0, 10.0),
        ("promo_b", 2, 1, 10.0, 3.0, 0, None, None),
    ]
    assert collect_rows(promotion_effects(make_lines_df(spark, []))) == []
    assert len(sales_rows) in task_counts and "Exchange" not in get_final_plan(
        result_df
    )


def test_basket_suggestions_scales_task_count_with_input_rows(
    spark, tmp_path, empty_dir
):
    product_labels = [
        (1, "Lager"),
        (1, "Lager"),
        (2, "Crate"),
        (3, None),
        (None, "Lost"),
    ]
    sales_rows = [
        ("R1", 1),
        ("R1", 2),
        ("R2", 1),
        ("R2", 1),
        ("R3", 1),
        ("", 1),
        ("R4", 2),
    ]
    sales_rows += [("R5", 3), ("R6", None), ("R7", 9), (None, 2)]
    tables = {
        "catalogue": [
            (product, None, None, None, label) for product, label in product_labels
        ],
        "receipt_lines": [
            (None, receipt, None, product) for receipt, product in sales_rows
        ],
    }
    with stage_widths(spark) as task_counts:
        result_df = basket_suggestions(spark, odd_tables.write(tmp_path, tables))
    crate_suggestions = [(receipt, 1, "Crate", 0.25) for receipt in ("", "R2", "R3")]
    assert collect_rows(result_df) == [*crate_suggestions, ("R4", 1, "Lager", 0.5)]
    assert collect_rows(basket_suggestions(spark, empty_dir)) == []
    assert len(sales_rows) in task_counts and "Exchange" not in get_final_plan(
        result_df
    )


def test_skewed_join_key_is_split_when_it_exceeds_task_size(spark, monkeypatch):
    monkeypatch.setattr(session, "BYTES_PER_TASK", 1024)
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("basket")
    receipts_df = spark.range(30_000, numPartitions=8).select(
        skewed_key, xxhash64("id").alias("receipt_id")
    )
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with session.overriding(spark, no_broadcast_conf), session.small_tasks(spark, 32):
        joined_df = attach(receipts_df, spark.range(30_000).toDF("basket"), "basket")
        assert "skew=true" in get_final_plan(joined_df)


def test_concurrent_jobs_restore_session_conf(spark):
    original_conf = spark.conf.getAll
    second_started = Event()
    first_finished = Event()

    def run_second_job():
        with session.small_tasks(spark, 20):
            second_started.set()
            first_finished.wait(60)
            return spark.conf.get("spark.sql.shuffle.partitions")

    with ThreadPoolExecutor() as pool:
        with session.small_tasks(spark, 10):
            second_future = pool.submit(run_second_job)
            second_started.wait(1)
        first_finished.set()
    assert second_future.result() == "20"
    assert spark.conf.getAll == original_conf
