"""Join and shuffle helpers that tolerate skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def attach(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a lookup table to rows with potentially skewed keys, using null-safe equality.

    No join hint is used. Spark broadcasts the lookup if it is below the session's broadcast threshold;
    otherwise adaptive query execution (AQE) splits the skewed partitions. AQE only does so when both
    sides are shuffled for this join. With plain equality, a lookup that was just aggregated by the
    join key would reuse its partitioning, whereas null-safe equality forces the shuffle.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    aliases = {key: f"_lookup_{key}" for key in ([on] if isinstance(on, str) else on)}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return rows.join(lookup.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def with_group_total(
    rows: DataFrame, by: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the group's sum of ``value_col`` to each row, without shuffling a whole group to one task."""
    return attach(rows, rows.groupBy(by).agg(F.sum(value_col).alias(output_col)), by)


def repartition_across_cluster(rows: DataFrame, *by: Column | str) -> DataFrame:
    """Repartition a small but compute-intensive DataFrame to use the whole cluster.

    The partition count is explicit because adaptive query execution considers only data size and
    would otherwise coalesce the partitions.
    """
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), *by
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
