"""Parse CSV files of any size from a folder, each with its own header.

Spark's text source divides a large file into input splits that are read by different tasks, and only the
first split contains the header. A small metadata table with one row per split provides the header and
line number offset for the others. Building it takes an extra scan, which keeps the text of first splits
only and just counts the lines of the rest. Data lines are never materialized.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from contextvars import copy_context
from typing import TypeVar

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    first,
    left,
    length,
    min_by,
    monotonically_increasing_id,
    raise_error,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from tillroll.operators.joins import attach
from tillroll.schemas import RECEIPT_HEADERS
from tillroll.sources.csv_files import parse_lines, with_header, cast_product_id
from tillroll.sources.deliveries import decode_utf8
from tillroll.workspace import materialize, create_empty_df, new_scratch_path

Result = TypeVar("Result")

_SPLIT = ["file_path", "split"]


def read_folder_lines(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Read each ``line`` of the files under a folder, with its ``file_path`` and ``split`` start offset.

    The text source strips the byte-order mark. LF and CRLF are line terminators, but a lone CR is not.
    """
    text_df = reader.schema("value string").text(
        folder, lineSep="\n", recursiveFileLookup=True
    )
    line = decode_utf8("value")
    return text_df.select(
        "_metadata.file_path",
        col("_metadata.file_block_start").alias("split"),
        when(line.endswith("\r"), left(line, length(line) - 1))
        .otherwise(line)
        .alias("line"),
    )


def run_with_fixed_splits(
    spark: SparkSession, folder: str, pattern: str, use: Callable[[DataFrame], Result]
) -> Result:
    """Call ``use`` with the ``read_folder_lines`` output for the matching files, using stable input splits.

    The files are read as a single streaming micro-batch, which Spark plans once however often it is evaluated.
    """
    results, context = [], copy_context()
    reader = spark.readStream.options(pathGlobFilter=pattern, maxFileAge="36500d")
    writer = read_folder_lines(reader, folder).writeStream.trigger(availableNow=True)
    writer = writer.foreachBatch(
        lambda lines, _: results.append(context.run(use, lines))
    )
    writer.start(
        checkpointLocation=new_scratch_path(spark, "listing")
    ).awaitTermination()
    return (
        results[0]
        if results
        else use(create_empty_df(spark, "file_path string, split bigint, line string"))
    )


def _compute_split_metadata(
    indexed_df: DataFrame, headers: Mapping[str, str]
) -> DataFrame:
    """Return each split's file header and the offset (``shift``) from row ID (``place``) to line number."""
    masked_df = indexed_df.withColumn("line", when(col("split") == 0, col("line")))
    splits_df = masked_df.groupBy(*_SPLIT).agg(
        count("*").alias("lines"),
        F.max("place").alias("last_place"),
        min_by("line", "place").alias("first_line"),
    )
    # Window partitions stay small: one row per split of the file.
    cumulative_window = Window.partitionBy("file_path").orderBy("split")
    metadata_df = splits_df.select(
        *_SPLIT,
        "lines",
        "last_place",
        (F.sum("lines").over(cumulative_window) - col("last_place")).alias("shift"),
        first("first_line").over(cumulative_window).alias("header_line"),
    )
    return with_header(metadata_df, headers).drop("header_line")


def parse_folder_lines(lines: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Parse ``read_folder_lines`` output the same way ``parse_csv`` parses whole files, keeping ``file_path``.

    The lines are scanned twice and need identical input splits both times, which a micro-batch guarantees.
    A batch scan is split differently if the cluster is resized, in which case this raises an error.
    """
    indexed_df = lines.withColumn("place", monotonically_increasing_id())
    is_in_split_range = (col("last_place") - col("place")).between(0, col("lines") - 1)
    line_no = when(is_in_split_range, col("place") + col("shift"))
    line_no = line_no.otherwise(
        raise_error("The files were cut into other splits than before.")
    )
    metadata_df = materialize(_compute_split_metadata(indexed_df, headers), "layouts")
    numbered_df = attach(indexed_df, metadata_df, _SPLIT, "left").withColumn(
        "line_no", line_no
    )
    return parse_lines(numbered_df.filter(col("line_no") > 1), ["file_path"], headers)


def parse_receipt_lines(lines: DataFrame) -> DataFrame:
    """Parse receipt lines with ``parse_folder_lines``, casting ``product_id`` to a number (null if invalid)."""
    return cast_product_id(parse_folder_lines(lines, RECEIPT_HEADERS))
