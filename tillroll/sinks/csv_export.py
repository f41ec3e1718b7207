"""Read and write UTF-8 CSV files with a header, preserving values on a round trip.

By default, Spark trims values, escapes quotes with a backslash and alters line breaks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws
from pyspark.sql.types import ArrayType, StructType

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(rows: DataFrame, folder: str, separator: str = ",") -> None:
    """Overwrite a folder with one CSV file per partition, joining array elements with ``separator``."""
    array_columns = [
        field.name for field in rows.schema if isinstance(field.dataType, ArrayType)
    ]
    flattened_df = rows.withColumns(
        {name: concat_ws(separator, name) for name in array_columns}
    )
    flattened_df.write.options(**_CSV_OPTIONS).csv(folder, mode="overwrite")


def write_report(
    rows: DataFrame, folder: str, order: Sequence[Column], single_file: bool = True
) -> None:
    """Overwrite a folder with sorted CSV: one file written by a single task, or globally sorted part files."""
    if single_file:
        write_csv(rows.repartition(1).sortWithinPartitions(*order), folder)
    else:
        write_csv(rows.orderBy(*order), folder)


def read_csv(
    spark: SparkSession, folder: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read ``write_csv`` output. Columns default to strings, and empty strings are read as null."""
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
    # charToEscapeQuoteEscaping defaults to NUL, which would drop any NUL character next to a quote.
    return reader.csv(folder, schema=schema, charToEscapeQuoteEscaping='"')
