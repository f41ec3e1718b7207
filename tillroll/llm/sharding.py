"""Sharding with jump consistent hashing (Lamping and Veach, 2014), using only native Spark expressions.

A row's shard depends only on its key and the shard count, so no lookup table is needed. Adding a shard
moves an equal fraction of every existing shard's rows to it, and no other rows move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    floor,
    lit,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tillroll.llm.documents import quoted, unpack_row

# The paper's linear congruential generator: key = key * 2862933555777941757 + 1 modulo 2^64. Spark arithmetic
# does not wrap on overflow, so we use 32-bit halves; the multiplier's low half is signed to keep products in range.
_MULTIPLIER = 2862933555777941757
_MULTIPLIER_LOW = _MULTIPLIER % 2**32 - 2**32
_MULTIPLIER_HIGH = (_MULTIPLIER - _MULTIPLIER_LOW) >> 32

# A key takes about ln(num_shards) jumps, or 22 at the maximum shard count, so no key comes close to this limit.
_MAX_JUMPS = 128


def _low_32_bits(value: Column) -> Column:
    return value.bitwiseAND(0xFFFFFFFF)


def jump_hash(key: Column, num_shards: int) -> Column:
    """Return the zero-based shard of a 64-bit key, exactly matching the published algorithm."""
    if not 0 < num_shards < 2**31:
        raise ValueError("shards must be from 1 to 2^31 - 1")

    def make_state(
        high: Column, low: Column, shard: Column, next_shard: Column
    ) -> Column:
        return struct(
            high.alias("high"),
            low.alias("low"),
            shard.alias("shard"),
            next_shard.alias("landing"),
        )

    def jump(state: Column, _: Column) -> Column:
        product = state["low"] * _MULTIPLIER_LOW + 1
        cross_terms = _low_32_bits(state["low"] * _MULTIPLIER_HIGH) + _low_32_bits(
            state["high"] * _MULTIPLIER_LOW
        )
        high = _low_32_bits(shiftright(product, 32) + cross_terms)
        next_shard = floor(
            (state["landing"] + 1) * (float(2**31) / (shiftright(high, 1) + 1))
        )
        next_state = make_state(
            high, _low_32_bits(product), state["landing"], next_shard
        )
        return when(state["landing"] < num_shards, next_state).otherwise(state)

    zero = lit(0).cast("long")
    initial_state = make_state(
        shiftrightunsigned(key, 32), _low_32_bits(key), zero, zero
    )
    steps = array_repeat(lit(0), min(num_shards, _MAX_JUMPS))
    return aggregate(
        steps, initial_state, jump, lambda state: state["shard"].cast("int")
    )


def shard_for_key(key: Column | str, num_shards: int) -> Column:
    """Return the shard for a key of any type, including null. Keys are hashed as strings, so 7 and "7" match."""
    return jump_hash(
        xxhash64((quoted(key) if isinstance(key, str) else key).cast("string")),
        num_shards,
    )


def assign_shards(
    df: DataFrame, num_shards: int, key: str = "doc_id", row_id: str | None = None
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot``, a contiguous zero-based index within it. No rows are dropped.

    Rows with equal keys share a shard. Slots are ordered by a hash of ``row_id``, which permutes each shard
    deterministically; rows with equal or null IDs get consecutive slots. ``row_id`` defaults to ``key``, so
    set it when many rows share a key, for example when sharding by source.

    To handle skew, no shard is processed by a single task, even if it holds a third of all rows. Rows are
    numbered within hash-range buckets, each offset by the total size of the preceding buckets. Bucket sizes
    are computed from the key and ID columns alone.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_bits = max(
        16 * num_partitions // num_shards, num_partitions // 3, 1
    ).bit_length()
    sort_key = xxhash64(quoted(row_id or key).cast("string"), lit("slot"))
    bucketed = df.select(
        struct("*").alias("row"),
        shard_for_key(key, num_shards).alias("shard"),
        sort_key.alias("order"),
        shiftright(sort_key, 64 - bucket_bits).alias("stretch"),
    )
    bucket_sizes = bucketed.groupBy("shard", "stretch").count()
    offset = F.sum("count").over(Window.partitionBy("shard").orderBy("stretch")) - col(
        "count"
    )
    bucket_offsets = bucket_sizes.select("shard", "stretch", offset.alias("before"))
    index_in_bucket = (
        row_number().over(Window.partitionBy("shard", "stretch").orderBy("order")) - 1
    )
    # The window has already partitioned the rows by the join keys, so the join does not shuffle them again.
    numbered = bucketed.withColumn("within", index_in_bucket).join(
        bucket_offsets, ["shard", "stretch"]
    )
    return unpack_row(
        numbered, df, shard=col("shard"), slot=col("before") + col("within")
    )


def find_moved_rows(
    df: DataFrame, old_shards: int, new_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when the shard count changes, with their ``from_shard`` and ``to_shard``."""
    assigned = df.withColumns(
        {
            "from_shard": shard_for_key(key, old_shards),
            "to_shard": shard_for_key(key, new_shards),
        }
    )
    return assigned.filter(col("from_shard") != col("to_shard"))


def write_shards(
    df: DataFrame,
    output_dir: str,
    num_shards: int,
    key: str = "doc_id",
    row_id: str | None = None,
) -> None:
    """Write the rows to a new directory as Parquet, with one ``shard=N`` partition per shard, sorted by slot."""
    assigned = assign_shards(df, num_shards, key, row_id).sortWithinPartitions(
        "shard", "slot"
    )
    assigned.write.partitionBy("shard").parquet(output_dir)
