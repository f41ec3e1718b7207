"""Jobs that export full datasets for downstream tools."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tillroll.functions.receipts import is_valid_month
from tillroll.operators import quality, sales
from tillroll.operators.baskets import flatten_baskets
from tillroll.sinks.csv_export import read_csv, write_csv


def export_baskets(baskets: DataFrame, output: str) -> DataFrame:
    """Overwrite the ``baskets.csv`` directory with one record per basket, and read it back."""
    path = f"{output}/reports/baskets.csv"
    records = flatten_baskets(baskets)
    write_csv(records, path)
    # The CSV reader turns empty strings into nulls, and neither string column has real nulls.
    return read_csv(baskets.sparkSession, path, records.schema).fillna("")


def store_enriched_lines(
    lines: DataFrame, catalogue: DataFrame, output: str
) -> DataFrame:
    """Overwrite the ``enriched_lines`` table, partitioned by ``month``, and read it back.

    Partition paths cannot distinguish null from an empty string, so ``year_month`` is kept as a
    separate column and all lines without a valid month go to the ``unknown`` partition.
    """
    path = f"{output}/tables/enriched_lines"
    month = when(is_valid_month(), col("year_month")).otherwise("unknown")
    enriched = sales.enrich_lines(lines, catalogue).withColumn("month", month)
    writer = enriched.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy="month")
    return lines.sparkSession.read.schema(enriched.schema).parquet(path)


def quarantine_faulty_lines(
    lines: DataFrame, catalogue: DataFrame, output: str
) -> DataFrame:
    """Overwrite the quarantine table with the invalid lines, and return violation counts per month."""
    path = f"{output}/rejected/receipt_lines"
    invalid_lines = quality.find_invalid_lines(lines, catalogue)
    invalid_lines.write.parquet(path, mode="overwrite")
    quarantined = lines.sparkSession.read.schema(invalid_lines.schema).parquet(path)
    return quality.count_violations_per_month(lines, quarantined)
