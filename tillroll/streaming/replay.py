"""Backfill a streaming job by replaying archived data in its original arrival order.

The archive is written to the job's input directory in several parts. After each part, the job resumes
from its checkpoint, processes the new files and stops, as it would in a scheduled run.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    spark_partition_id,
)

from tillroll.operators.joins import union_all
from tillroll.session import overriding
from tillroll.streaming.base import FolderJob
from tillroll.workspace import materialize

DEFAULT_NUM_PARTS = 2

# Spark's output file names contain the writing task's partition ID and a per-task file counter.
_PART_FILE_PATTERN = r"/([0-9]+)/part-([0-9]+)-[^/]*-c([0-9]+)\.txt[^/]*\z"


def split_by_range(
    df: DataFrame, order_column: str, parts: int = DEFAULT_NUM_PARTS
) -> list[DataFrame]:
    """Split a DataFrame into consecutive ranges of an integer column, with each row in exactly one range."""
    column = col(order_column)
    min_value, max_value = df.agg(F.min(column), F.max(column)).first()
    if min_value is None:
        return [df]
    range_size = (max_value - min_value) // parts + 1
    starts = range(min_value, max_value + 1, range_size)
    return [
        df.filter(column.between(start, min(start + range_size - 1, max_value)))
        for start in starts
    ]


def split_by_file_order(
    df: DataFrame, parts: int = DEFAULT_NUM_PARTS
) -> list[DataFrame]:
    """Split a file-backed DataFrame into evenly sized parts, ordered by file path and then row index."""
    path = col("_metadata.file_path")
    row_index = col("_metadata.row_index")
    file_counts = sorted(df.groupBy(path).count().collect())
    offsets = [0, *accumulate(count for _, count in file_counts)]
    if not file_counts:
        return [df]
    lower_bounds = [lit(True)]
    for split_offset in sorted(
        {offsets[-1] * part // parts for part in range(parts)} - {0}
    ):
        i = bisect_right(offsets, split_offset) - 1
        lower_bounds.append(
            (path > file_counts[i][0])
            | (path == file_counts[i][0]) & (row_index >= split_offset - offsets[i])
        )
    return [
        df.filter(bound & ~next_bound)
        for bound, next_bound in zip(lower_bounds, [*lower_bounds[1:], lit(False)])
    ]


def replay_feed(
    feed_df: DataFrame, job: FolderJob, parts: int = DEFAULT_NUM_PARTS
) -> DataFrame:
    """Run a job over an archived feed and return its result. The feed must be read directly from its files."""
    input_dir = f"{job.output}/inbox"
    # Duplicate scans have identical timestamps, so only their position in the archive gives their arrival order.
    for part_df in split_by_file_order(feed_df, parts):
        part_df.write.parquet(input_dir, mode="append")
        job.catch_up(input_dir)
    return job.result()


def _write_text_files(files_df: DataFrame, output_dir: str) -> DataFrame:
    """Write each ``csv_text`` to its own file in one directory.

    Returns each ``file_name`` with the partition ID (``task``) and file counter (``place``) of its output file.
    """
    spark = files_df.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    partitioned_df = files_df.repartition(
        num_partitions, "file_id"
    ).sortWithinPartitions("file_id")
    # The writer appends a line separator to each record. Using CRLF preserves the last line, even
    # if it was truncated between its CR and LF.
    writer = partitioned_df.select(coalesce("csv_text", lit(""))).write.option(
        "maxRecordsPerFile", 1
    )
    writer.mode("append").text(output_dir, lineSep="\r\n")
    # The lower 33 bits of monotonically_increasing_id hold the row index within the partition.
    row_index = monotonically_increasing_id().bitwiseAND(2**33 - 1)
    return partitioned_df.select(
        "file_name", spark_partition_id().alias("task"), row_index.alias("place")
    )


def replay_files(
    files_df: DataFrame, job: FolderJob, parts: int = DEFAULT_NUM_PARTS
) -> DataFrame:
    """Run a job over archived CSV files and return its result keyed by ``file_name``.

    All files in a part share one directory. The job lists the entire input directory on every start, and one
    directory per file would trigger a distributed listing whose tasks send all their results to the driver.
    """
    input_dir = f"{job.output}/inbox"
    parallelism = job.spark.sparkContext.defaultParallelism
    manifest_dfs = []
    # Cap the listing parallelism, or Spark would launch one task to look up each file in a batch.
    with overriding(
        job.spark,
        {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism},
    ):
        for part_index, part_df in enumerate(
            split_by_range(files_df, "file_id", parts)
        ):
            manifest_df = _write_text_files(
                part_df, f"{input_dir}/{part_index}"
            ).withColumn("part", lit(part_index))
            manifest_dfs.append(materialize(manifest_df, "delivered-files"))
            job.catch_up(input_dir)
    join_keys = ["part", "task", "place"]
    key_exprs = {
        name: regexp_extract("file_path", _PART_FILE_PATTERN, group).cast("bigint")
        for group, name in enumerate(join_keys, start=1)
    }
    return (
        union_all(manifest_dfs)
        .join(job.result().withColumns(key_exprs), join_keys)
        .drop(*join_keys, "file_path")
    )
