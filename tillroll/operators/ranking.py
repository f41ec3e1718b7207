"""Top-k selection and consecutive row numbering without sorting a whole table or group in one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    try_divide,
)

from tillroll.operators.joins import attach
from tillroll.workspace import materialize, materialize_with_metrics

SortOrder = Sequence[Column | str]


def top_k_per_group(
    df: DataFrame, by: str | Sequence[str], order: SortOrder, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``position``.

    Spark pushes a limit on ``row_number`` below the shuffle (for ``k`` up to 1,000), so each task
    shuffles at most ``k`` rows per group regardless of the group's size.
    """
    position = row_number().over(Window.partitionBy(by).orderBy(*order))
    return df.withColumn("position", position).filter(col("position") <= k)


def collect_in_order(*fields: Column | str) -> Column:
    """Collect a small group of ranked rows into an array of structs, ordered by ``position``."""
    entry = struct("position", struct(*fields).alias("entry"))
    return sort_array(collect_list(entry))["entry"]


def _range_partition(df: DataFrame, order: SortOrder) -> DataFrame:
    """Range-partition and sort the rows, adding the partition id ``_range`` and local row number ``_place``.

    Partition boundaries are sampled and may differ between runs, so the result must be materialized.
    """
    # The lower 33 bits of monotonically_increasing_id hold the row index within the partition.
    local_row_number = monotonically_increasing_id().bitwiseAND(2**33 - 1) + 1
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return sorted_df.withColumns(
        {"_range": spark_partition_id(), "_place": local_row_number}
    )


def with_global_row_number(
    df: DataFrame, order: SortOrder, accumulating: str | None = None
) -> DataFrame:
    """Add a consecutive, 1-based global row number as ``position``. ``order`` must not have ties.

    If ``accumulating`` names a column, also add the row's ``share`` of that column's total and the
    ``cumulative_share`` up to and including the row. Partitions are numbered in parallel and offset by the
    sizes of the preceding ones. Only those sizes, one row per shuffle partition, are collected to the driver.
    """
    weight = col(accumulating) if accumulating else lit(1)
    partitioned, (last_partition_id, total_weight) = materialize_with_metrics(
        _range_partition(df, order), "ranges", F.max("_range"), F.sum(weight)
    )
    row_offset = weight_offset = lit(0)
    if last_partition_id:
        stats_rows = (
            partitioned.groupBy("_range").agg(F.count("*"), F.sum(weight)).collect()
        )
        partition_stats = {
            index: (count, weight_sum) for index, count, weight_sum in stats_rows
        }
        preceding_stats = [
            partition_stats.get(index, (0, 0)) for index in range(last_partition_id)
        ]
        row_offset, weight_offset = (
            expr(f"array(0L, {', '.join(map(str, accumulate(values)))})[_range]")
            for values in zip(*preceding_stats)
        )

    new_columns = {"position": row_offset + col("_place")}
    if accumulating:
        running_total = weight_offset + F.sum(weight).over(
            Window.partitionBy("_range").orderBy("_place")
        )
        new_columns["share"] = try_divide(weight, lit(total_weight or 0))
        new_columns["cumulative_share"] = try_divide(
            running_total, lit(total_weight or 0)
        )
    return partitioned.withColumns(new_columns).drop("_range", "_place")


def with_group_row_number(df: DataFrame, by: str, order: SortOrder) -> DataFrame:
    """Add each row's 1-based ``position`` within its group. Large groups are split across tasks."""
    partitioned = materialize(_range_partition(df, [by, *order]), "ranges")
    partition_stats = partitioned.groupBy(by, "_range").agg(
        F.count("*").alias("rows"), F.max("_place").alias("end")
    )
    # This window is small: it has one row for each partition that the group spans.
    last_position = F.sum("rows").over(Window.partitionBy(by).orderBy("_range"))
    offsets = partition_stats.select(
        by, "_range", (last_position - col("end")).alias("_shift")
    )
    return (
        attach(partitioned, offsets, [by, "_range"])
        .withColumn("position", col("_place") + col("_shift"))
        .drop("_range", "_place", "_shift")
    )
