"""Parse delivered CSV files, each with its own header, using only native Spark expressions."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_remove,
    array_size,
    coalesce,
    col,
    count_if,
    get,
    inline,
    isnull,
    lit,
    nullif,
    octet_length,
    posexplode,
    replace,
    sequence,
    size,
    struct,
    transform,
    when,
)

from tillroll.functions.csv_text import (
    first_line,
    find_header_indices,
    split_line,
    split_into_lines,
)
from tillroll.functions.receipts import product_number
from tillroll.operators.joins import attach, repartition_across_cluster
from tillroll.schemas import CATALOGUE_HEADERS, RECEIPT_HEADERS
from tillroll.sources.deliveries import get_latest_file_ids

# Files are split into chunks of this many lines, so that a large file is parsed by many tasks in parallel.
LINES_PER_CHUNK = 2000


def _extract_chunks(
    files_df: DataFrame, file_columns: list[str], get_starts: Callable[[Column], Column]
) -> DataFrame:
    """Return one row per chunk with its lines (``run``), ``first_line_no`` and the file's header line."""
    lines_df = files_df.select(
        *file_columns, split_into_lines(col("csv_text")).alias("lines")
    )
    chunks = transform(
        get_starts(size("lines")),
        lambda start: struct(
            get("lines", 0).alias("header_line"),
            start.cast("bigint").alias("first_line_no"),
            F.slice("lines", start, LINES_PER_CHUNK).alias("run"),
        ),
    )
    return lines_df.select(*file_columns, inline(chunks))


def _split_into_line_chunks(
    files_df: DataFrame, file_columns: list[str], shuffle: bool
) -> DataFrame:
    """Split files into chunks and repartition them. Without ``shuffle``, each file's first chunk is not shuffled."""

    def distribute_chunks(df: DataFrame, first_line_no: int) -> DataFrame:
        def get_starts(num_lines: Column) -> Column:
            return when(
                num_lines >= first_line_no,
                sequence(lit(first_line_no), num_lines, lit(LINES_PER_CHUNK)),
            )

        return repartition_across_cluster(
            _extract_chunks(df, file_columns, get_starts),
            *file_columns,
            "first_line_no",
        )

    if shuffle:
        return distribute_chunks(files_df, 2)
    newline_count = octet_length("csv_text") - octet_length(
        replace("csv_text", lit("\n"))
    )
    first_chunks_df = _extract_chunks(files_df, file_columns, lambda _: array(lit(2)))
    return first_chunks_df.union(
        distribute_chunks(
            files_df.filter(newline_count > LINES_PER_CHUNK), LINES_PER_CHUNK + 2
        )
    )


def with_header(df: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Split ``header_line`` into ``header``, and add the indices of the requested columns as ``places``."""
    header_df = split_line(df, "header_line", "header")
    return header_df.withColumn("places", find_header_indices("header", headers))


def parse_lines(
    lines_df: DataFrame, file_columns: list[str], headers: Mapping[str, str]
) -> DataFrame:
    """Parse each non-empty ``line``. Requires ``line_no`` and the columns added by ``with_header``."""
    field_count_matches = array_size("fields") == array_size("header")
    return (
        split_line(lines_df.filter(col("line") != ""), "line", "fields")
        .withColumn("fields", when(field_count_matches, col("fields")))
        .select(
            *file_columns,
            "line_no",
            when(isnull("fields"), "malformed").otherwise("ok").alias("status"),
            *[
                nullif(get("fields", f"places.{name}"), lit("")).alias(name)
                for name in headers
            ],
            "line",
        )
    )


def parse_csv(
    files_df: DataFrame, headers: Mapping[str, str], shuffle: bool = True
) -> DataFrame:
    """Parse files into one row per non-empty data line, with a string column per entry in ``headers``.

    ``files_df`` holds each file's content in ``csv_text``; its other columns are passed through. A line
    with a stray or unclosed quote, or whose field count differs from the header's, gets ``status``
    ``malformed`` and null values. Missing columns and empty fields are also null.

    Parsing costs far more than shuffling the text, so files are scanned once and repartitioned evenly.
    With ``shuffle=False`` they are scanned twice, and only chunks after each file's first are shuffled.
    """
    file_columns = [name for name in files_df.columns if name != "csv_text"]
    lines_df = (
        with_header(_split_into_line_chunks(files_df, file_columns, shuffle), headers)
        .select("*", posexplode("run").alias("offset", "line"))
        .withColumn("line_no", col("first_line_no") + col("offset"))
    )
    return parse_lines(lines_df, file_columns, headers)


def cast_product_id(parsed_df: DataFrame) -> DataFrame:
    """Cast ``product_id`` from a string to a number. Invalid values become null."""
    return parsed_df.withColumn("product_id", product_number(col("product_id")))


def parse_receipt_files(files_df: DataFrame, shuffle: bool = True) -> DataFrame:
    """Parse receipt files with ``parse_csv``, casting ``product_id`` to a number (null if invalid)."""
    return cast_product_id(parse_csv(files_df, RECEIPT_HEADERS, shuffle))


def parse_catalogue_files(files_df: DataFrame) -> DataFrame:
    """Parse catalogue exports with ``parse_csv``, casting ``product_id`` to a number (null if invalid)."""
    return cast_product_id(parse_csv(files_df, CATALOGUE_HEADERS))


def audit_deliveries(files_df: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Report each file's missing and unknown headers, line counts by status and whether it is superseded."""
    expected_headers = lit(list(headers.values()))
    actual_headers = coalesce("header", array().cast("array<string>"))
    header_lines_df = files_df.select(
        "file_id", "file_name", first_line(col("csv_text")).alias("header_line")
    )
    header_diff_df = split_line(header_lines_df, "header_line", "header").select(
        "file_id",
        "file_name",
        array_except(expected_headers, actual_headers).alias("missing_headers"),
        array_except(array_remove(actual_headers, ""), expected_headers).alias(
            "unknown_headers"
        ),
    )
    is_valid = col("status") == "ok"
    line_counts_df = (
        parse_csv(files_df.select("file_id", "csv_text"), {})
        .groupBy("file_id")
        .agg(
            count_if(is_valid).alias("ok_lines"),
            count_if(~is_valid).alias("malformed_lines"),
        )
    )
    latest_ids_df = get_latest_file_ids(files_df).withColumnRenamed(
        "file_id", "newest_id"
    )
    return (
        attach(
            header_diff_df.join(line_counts_df, "file_id", "left"),
            latest_ids_df,
            "file_name",
        )
        .withColumn("superseded", col("file_id") < col("newest_id"))
        .drop("newest_id")
        .fillna(0, ["ok_lines", "malformed_lines"])
    )
