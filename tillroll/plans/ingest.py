"""Queries that ingest delivered files into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs.catalogue_updates import update_catalogue
from tillroll.jobs.ingest import ingest_csv, ingest_workbooks
from tillroll.jobs.monthly_counts import MonthlyCounts
from tillroll.plans.outputs import resolve_output_folder
from tillroll.schemas import RECEIPT_HEADERS
from tillroll.sources.csv_files import audit_deliveries
from tillroll.sources.deliveries import deduplicate_deliveries
from tillroll.sources.tables import Tables
from tillroll.sources.workbooks import (
    infer_column_types,
    decode_sheets,
    build_typed_table,
)
from tillroll.streaming.replay import split_by_range


def ingest_receipt_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the delivered CSV files and return every line, typed if valid and quarantined if malformed."""
    ingested = ingest_csv(
        Tables(spark, data_dir).receipt_files, resolve_output_folder(spark, output)
    )
    return ingested.rows.select("file_id", "line_no", "status", *RECEIPT_HEADERS)


def ingest_receipt_workbooks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the delivered workbooks as typed receipt lines, quarantining unreadable files."""
    ingested = ingest_workbooks(
        Tables(spark, data_dir).receipt_workbooks, resolve_output_folder(spark, output)
    )
    return ingested.accepted.select("file_id", "row_no", *RECEIPT_HEADERS)


def workbook_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a common type for each workbook column and report how mixed its cell types are."""
    return infer_column_types(
        decode_sheets(deduplicate_deliveries(Tables(spark, data_dir).receipt_workbooks))
    )


def workbook_typed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all workbook rows with their original headers and inferred types, for exploring an export."""
    workbooks = deduplicate_deliveries(Tables(spark, data_dir).receipt_workbooks)
    return build_typed_table(decode_sheets(workbooks))


def receipt_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report header changes and malformed lines per CSV file, so they can be traced to the sender."""
    return audit_deliveries(Tables(spark, data_dir).receipt_files, RECEIPT_HEADERS)


def catalogue_csv_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert all later exports into the catalogue and return the latest row for each product."""
    tables = Tables(spark, data_dir)
    return update_catalogue(
        tables.catalogue, tables.catalogue_files, resolve_output_folder(spark, output)
    )


def monthly_counts_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count lines per month, shop and product by merging the CSV files in several incremental loads.

    The last load is submitted twice to simulate a retry after an interruption left its outcome unknown.
    """
    counts = MonthlyCounts(spark, resolve_output_folder(spark, output))
    batches = split_by_range(Tables(spark, data_dir).receipt_files, "file_id", parts=3)
    for batch in [*batches, batches[-1]]:
        counts.load(batch)
    return counts.read()
