"""Test jump consistent hashing against the published algorithm, and check shard assignment invariants."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.support import (
    NO_COALESCE_CONF,
    get_final_plan,
    make_df,
    normalize_rows,
    collect_rows,
)
from tillroll.llm.sharding import (
    assign_shards,
    jump_hash,
    find_moved_rows,
    shard_for_key,
    write_shards,
)
from tillroll.session import overriding


def reference_jump_hash(key, num_shards):
    shard, next_shard, key = -1, 0, key % 2**64
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def test_jump_hash_matches_reference(spark):
    rng = random.Random(1)
    shard_counts = [1, 2, 24, 1000, 2**31 - 1]
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        2**32 - 1,
        *(rng.getrandbits(64) - 2**63 for _ in range(500)),
    ]
    actual_df = make_df(spark, zip(keys), "key long").select(
        "key", *(jump_hash(col("key"), n) for n in shard_counts)
    )
    assert collect_rows(
        actual_df.toDF("key", *map(str, shard_counts))
    ) == normalize_rows(
        (key, *(reference_jump_hash(key, n) for n in shard_counts)) for key in keys
    )
    with pytest.raises(ValueError):
        jump_hash(col("key"), 0)


def test_adding_shard_rebalances_evenly_and_moves_rows_only_to_new_shard(spark):
    df = spark.range(50_000).toDF("doc_id")
    sizes = dict(df.groupBy(shard_for_key("doc_id", 24)).count().collect())
    assert sorted(sizes) == list(range(24)) and max(sizes.values()) < 1.15 * min(
        sizes.values()
    )
    moved = find_moved_rows(df, 24, 25).collect()
    assert {row.to_shard for row in moved} == {24} and len(
        {row.from_shard for row in moved}
    ) == 24
    assert len(moved) == pytest.approx(2000, rel=0.1)


def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    df = make_df(
        spark, [(key,) for key in [*range(600), None, None, 7, 7]], "doc_id long"
    )
    with overriding(spark, NO_COALESCE_CONF | {"spark.sql.shuffle.partitions": "13"}):
        assigned = collect_rows(assign_shards(df.repartition(5), 3))
    shard_slots = defaultdict(list)
    for _, shard, slot in assigned:
        shard_slots[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in shard_slots.values()
    )
    assert len(assigned) == 604 and len({row[:2] for row in assigned}) == 601
    assert assigned == collect_rows(assign_shards(df, 3))


def test_hot_key_maps_to_one_shard_with_slots_assigned_across_tasks(spark):
    df = spark.range(6000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'hot', string(id)) AS source"
    )
    conf = {
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overriding(spark, NO_COALESCE_CONF | conf):
        assigned_df = assign_shards(df, 500, "source", row_id="doc_id")
        actual = assigned_df.withColumn("task", spark_partition_id()).collect()
        row_shuffle_key, *size_shuffle_keys = re.findall(
            r"Exchange hashpartitioning\((shard#\d+)", get_final_plan(assigned_df)
        )
    assert row_shuffle_key not in size_shuffle_keys and len(set(size_shuffle_keys)) == 1
    (hot_shard,) = {row.shard for row in actual if row.source == "hot"}
    slots = sorted(row.slot for row in actual if row.shard == hot_shard)
    assert slots == list(range(len(slots)))
    assert (
        max(Counter(row.task for row in actual if row.source == "hot").values())
        < 2000 / 3
    )


def test_writes_all_rows_to_shards_without_python_udfs(spark, tmp_path):
    df = spark.range(200).select(col("id").cast("string").alias("url"))
    write_shards(df, str(tmp_path / "shards"), 4, key="url")
    assert (
        Counter(path.name for path in (tmp_path / "shards").glob("shard=*")).total()
        == 4
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_rows(written_df, "url", "shard", "slot") == collect_rows(
        assigned_df := assign_shards(df, 4, "url")
    )
    assert not any(
        keyword in get_final_plan(assigned_df)
        for keyword in ("Python", "Arrow", "SinglePartition")
    )


def test_resharding_and_writing_handle_empty_input_and_conflicting_columns(
    spark, tmp_path
):
    base_df = spark.range(50).toDF("doc_id")
    conflicting_df = base_df.selectExpr(
        "*", "'mine' AS from_shard", "'mine' AS TO_SHARD"
    )
    assert (
        collect_rows(find_moved_rows(conflicting_df, 2, 3))
        == collect_rows(find_moved_rows(base_df, 2, 3))
        != []
    )
    assert collect_rows(find_moved_rows(base_df.limit(0), 2, 3)) == []
    write_shards(
        base_df.selectExpr("*", "'mine' AS shard", "'mine' AS slot"),
        str(tmp_path / "full"),
        3,
    )
    written_df = spark.read.parquet(str(tmp_path / "full"))
    assert collect_rows(written_df, "doc_id", "shard", "slot") == collect_rows(
        assign_shards(base_df, 3)
    )
    write_shards(base_df.limit(0), str(tmp_path / "empty"), 3)
    assert not list((tmp_path / "empty").glob("shard=*"))
