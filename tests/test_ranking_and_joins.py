from __future__ import annotations

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import col, lit, when, xxhash64

from tests.support import (
    NO_COALESCE_CONF,
    get_final_plan,
    make_df,
    normalize_rows,
    collect_rows,
)
from tillroll.operators.joins import attach, with_group_total
from tillroll.operators.ranking import (
    with_global_row_number,
    with_group_row_number,
    top_k_per_group,
)
from tillroll.session import overriding

ORDER_COLUMNS = ["amount", "id"]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    groups = ["hot"] * 5 + ["a", "b", "z", None]
    return [(rng.choice(groups), rng.randint(1, 5), row_id) for row_id in range(600)]


@pytest.fixture
def table(spark, rows):
    with overriding(spark, NO_COALESCE_CONF):
        yield make_df(spark, rows, "shop string, amount bigint, id bigint")


def reference_row_numbers(rows):
    sorted_rows = sorted(rows, key=lambda row: (str(row[0]), row[1:]))
    groups = groupby(sorted_rows, key=lambda row: row[0])
    return [
        (*row, row_number)
        for _, group in groups
        for row_number, row in enumerate(group, start=1)
    ]


def test_global_row_numbers_and_running_totals_span_range_partitions(table, rows):
    sorted_rows = sorted(rows, key=lambda row: row[1:])
    running_totals = list(accumulate(row[1] for row in sorted_rows))
    expected = [
        (
            *row,
            index + 1,
            row[1] / running_totals[-1],
            running_totals[index] / running_totals[-1],
        )
        for index, row in enumerate(sorted_rows)
    ]
    assert collect_rows(
        with_global_row_number(table, ORDER_COLUMNS, accumulating="amount")
    ) == normalize_rows(expected)


def test_group_row_numbers_are_consecutive_across_range_partitions(table, rows):
    assert collect_rows(
        with_group_row_number(table, "shop", ORDER_COLUMNS)
    ) == normalize_rows(reference_row_numbers(rows))


def test_top_k_applies_partial_limit_before_shuffle(table, rows):
    top_k_df = top_k_per_group(table, "shop", ORDER_COLUMNS, 3)
    assert collect_rows(top_k_df) == normalize_rows(
        row for row in reference_row_numbers(rows) if row[-1] <= 3
    )
    assert "3, Partial" in get_final_plan(top_k_df)


def test_join_is_null_safe(spark):
    facts_df = make_df(spark, [(None,), ("",), ("a",)], "key string")
    lookup_df = make_df(spark, [(None, 1), ("", 2)], "key string, value int")
    assert collect_rows(attach(facts_df, lookup_df, "key", "left")) == normalize_rows(
        [(None, 1), ("", 2), ("a", None)]
    )


def test_skew_join_splits_hot_key_when_lookup_is_too_large_to_broadcast(spark):
    shop_col = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("shop")
    ids_df = spark.range(30_000, numPartitions=8)
    skewed_df = ids_df.select(
        shop_col, xxhash64("id").alias("payload"), lit(1).alias("n")
    )
    cluster_like_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with overriding(spark, cluster_like_conf):
        totals_df = with_group_total(skewed_df, "shop", "n", "total")
        assert "skew=true" in get_final_plan(totals_df)
        assert collect_rows(totals_df.groupBy("total").count()) == [
            (1, 20_000),
            (10_000, 10_000),
        ]
