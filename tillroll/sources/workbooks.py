"""Read delivered workbooks in parallel, with each workbook decoded by a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    count_if,
    get,
    inline,
    inline_outer,
    isnotnull,
    lit,
    nvl,
    posexplode,
    posexplode_outer,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll.functions.csv_text import find_header_indices
from tillroll.functions.receipts import product_number, format_time_of_day
from tillroll.operators.joins import repartition_across_cluster
from tillroll.schemas import RECEIPT_HEADERS
from tillroll.sources import xlsx
from tillroll.workspace import materialize

# Serialize the decoder with the task, so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

# Excel's column limit per sheet.
MAX_COLUMNS = 16_384


def decode_sheets(workbooks_df: DataFrame, shuffle: bool = True) -> DataFrame:
    """Decode the first sheet of each workbook into chunks of ``rows`` aligned with its ``header``.

    Every workbook yields at least one chunk, flagged as ``first_run``. For an unreadable workbook, that
    chunk has an error in ``problem`` and no header. Empty sheet rows are skipped.

    Decoding a workbook costs hundreds of times more than shuffling its compressed bytes, so workbooks are
    first repartitioned evenly. Pass ``shuffle=False`` if the scan already has many small splits.
    """
    files_df = workbooks_df.select("file_id", "file_name", "xlsx_bytes")
    files_df = repartition_across_cluster(files_df, "file_id") if shuffle else files_df
    return files_df.mapInArrow(xlsx.decode, from_arrow_schema(xlsx.RUNS))


def parse_receipt_rows(sheets_df: DataFrame) -> DataFrame:
    """Return one typed receipt line per sheet row, plus one error row (``problem``) per unreadable file."""
    columns = {name: get("texts", f"places.{name}") for name in RECEIPT_HEADERS}
    raw_time = columns["receipt_time"]
    is_fraction_of_day = get("numeric", "places.receipt_time")
    columns["receipt_time"] = when(
        is_fraction_of_day, format_time_of_day(raw_time.try_cast("double"))
    ).otherwise(raw_time)
    columns["product_id"] = product_number(columns["product_id"])
    return (
        sheets_df.withColumn("places", find_header_indices("header", RECEIPT_HEADERS))
        .select("file_id", "file_name", "problem", "places", inline_outer("rows"))
        .where(isnotnull("row_no") | isnotnull("problem"))
        .select(
            "file_id",
            "file_name",
            "row_no",
            *[column.alias(name) for name, column in columns.items()],
            "problem",
        )
    )


def infer_column_types(sheets_df: DataFrame) -> DataFrame:
    """Return each header's workbook count, cell counts by type and the narrowest type that fits all cells."""
    # Use an outer explode to keep the headers of sheets with no rows.
    cells_df = (
        sheets_df.select(
            "header", "first_run", posexplode_outer("rows").alias("row_index", "row")
        )
        .withColumn(
            "opens_workbook", col("first_run") & (nvl("row_index", lit(0)) == 0)
        )
        .select("*", posexplode("header").alias("place", "title"))
    )
    cell_text = get("row.texts", "place")
    is_numeric = get("row.numeric", "place")
    is_first_occurrence = array_position("header", col("title")) == col("place") + 1

    def count_where(condition: Column, name: str) -> Column:
        return count_if(condition).alias(name)

    inferred_type = (
        when(col("text_cells") > 0, "string")
        .when(col("fraction_cells") > 0, "double")
        .when(col("whole_cells") > 0, "bigint")
        .otherwise("string")
    )
    return (
        cells_df.groupBy(col("title").alias("header"))
        .agg(
            count_where(col("opens_workbook") & is_first_occurrence, "workbooks"),
            count_where(is_numeric & ~cell_text.contains("."), "whole_cells"),
            count_where(is_numeric & cell_text.contains("."), "fraction_cells"),
            count_where(~is_numeric, "text_cells"),
        )
        .withColumn("inferred_type", inferred_type)
    )


def _deduplicate_column_names(
    headers: Sequence[str], reserved: Sequence[str]
) -> list[str]:
    """Make headers unique, ignoring case, by appending the lowest available numeric suffix where needed."""
    used_names = {name.lower() for name in reserved}
    original_names = {header.lower() for header in headers}
    names = []
    for header in headers:
        name, suffix = header, 1
        while name.lower() in used_names or (
            suffix > 1 and name.lower() in original_names
        ):
            suffix += 1
            name = f"{header}_{suffix}"
        used_names.add(name.lower())
        names.append(name)
    return names


def build_typed_table(sheets_df: DataFrame) -> DataFrame:
    """Combine sheets into one table with ``file_id``, ``row_no`` and a column of inferred type per header.

    If headers differ only in case, the first in code point order keeps its name and the others are
    suffixed with ``_2``, ``_3`` and so on. Headers that collide with ``file_id`` or ``row_no`` are too.
    """
    sheets_df = materialize(sheets_df, "sheets")
    column_types = (
        infer_column_types(sheets_df).orderBy("header").limit(MAX_COLUMNS + 1).collect()
    )
    if len(column_types) > MAX_COLUMNS:
        raise ValueError(
            f"The workbooks have more than {MAX_COLUMNS} different headers."
        )
    columns_by_key = {
        f"column_{index}": column for index, column in enumerate(column_types)
    }
    header_indices = find_header_indices(
        "header", {key: column.header for key, column in columns_by_key.items()}
    )
    column_names = _deduplicate_column_names(
        [column.header for column in column_types], ["file_id", "row_no"]
    )
    return (
        sheets_df.withColumn("places", header_indices)
        .select("file_id", "places", inline("rows"))
        .select(
            "file_id",
            "row_no",
            *[
                get("texts", f"places.{key}").try_cast(column.inferred_type).alias(name)
                for name, (key, column) in zip(column_names, columns_by_key.items())
            ],
        )
    )
