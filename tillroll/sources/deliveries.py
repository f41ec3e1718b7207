"""Read and deduplicate deliveries: one row per delivered file, with ``file_id`` increasing in arrival order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8

from tillroll.operators.joins import attach
from tillroll.operators.ranking import with_global_row_number
from tillroll.workspace import materialize

# Match file extensions case-insensitively.
CSV_GLOB = "*.[cC][sS][vV]"
WORKBOOK_GLOB = "*.[xX][lL][sS][xX]"


def get_latest_file_ids(deliveries_df: DataFrame) -> DataFrame:
    """Return the latest ``file_id`` for each ``file_name``."""
    return deliveries_df.groupBy("file_name").agg(F.max("file_id").alias("file_id"))


def deduplicate_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Keep only the latest delivery for each file name.

    Superseded IDs are computed from ``file_id`` and ``file_name`` alone. Materializing them gives the
    planner their actual size, so it can broadcast the anti join instead of shuffling file contents.
    """
    ids_df = deliveries_df.select("file_id")
    superseded_df = ids_df.join(
        get_latest_file_ids(deliveries_df).select("file_id"), "file_id", "left_anti"
    )
    return deliveries_df.join(
        materialize(superseded_df, "superseded-files"), "file_id", "left_anti"
    )


def decode_utf8(column_name: str) -> Column:
    """Decode a column as UTF-8, substituting the replacement character for invalid bytes."""
    return make_valid_utf8(col(column_name).cast("string"))


def _read_folder_deliveries(
    spark: SparkSession, folder: str, pattern: str
) -> DataFrame:
    files_df = spark.read.load(
        folder, format="binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    file_order_df = with_global_row_number(
        files_df.select("path", "modificationTime"), ["modificationTime", "path"]
    )
    return attach(files_df.select("path", "content"), file_order_df, "path").select(
        col("position").alias("file_id"), col("path").alias("file_name"), "content"
    )


def read_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``*.csv`` files under a folder as deliveries, numbered by modification time.

    Each file is read as a single value, which suits catalogue exports. Use ``csv_folders`` for receipts.
    """
    files_df = _read_folder_deliveries(spark, folder, CSV_GLOB)
    return files_df.select(
        "file_id", "file_name", decode_utf8("content").alias("csv_text")
    )


def read_workbook_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``*.xlsx`` files under a folder as deliveries, numbered by modification time."""
    return _read_folder_deliveries(spark, folder, WORKBOOK_GLOB).withColumnRenamed(
        "content", "xlsx_bytes"
    )
