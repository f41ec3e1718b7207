"""Ingest delivered files into typed receipt line tables. Invalid input is quarantined and never fails the job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from tillroll.sinks.quarantine import ValidatedRows, quarantine_invalid_rows
from tillroll.sources.csv_files import parse_receipt_files
from tillroll.sources.csv_folders import parse_receipt_lines, run_with_fixed_splits
from tillroll.sources.deliveries import CSV_GLOB, deduplicate_deliveries
from tillroll.sources.workbooks import decode_sheets, parse_receipt_rows


def _write_csv_lines(
    parsed: DataFrame, output: str, read_session: SparkSession | None = None
) -> ValidatedRows:
    return quarantine_invalid_rows(
        parsed,
        col("status") != "ok",
        f"{output}/ingest/csv_lines",
        "line",
        read_session,
    )


def ingest_csv(receipt_files: DataFrame, output: str) -> ValidatedRows:
    """Ingest the latest delivery of each file, quarantining malformed lines with their raw text."""
    return _write_csv_lines(
        parse_receipt_files(deduplicate_deliveries(receipt_files)), output
    )


def ingest_csv_folder(
    spark: SparkSession, input_dir: str, output: str
) -> ValidatedRows:
    """Like ``ingest_csv``, but read the ``*.csv`` files under a directory. Files may be of any size."""
    return run_with_fixed_splits(
        spark,
        input_dir,
        CSV_GLOB,
        lambda lines: _write_csv_lines(parse_receipt_lines(lines), output, spark),
    )


def ingest_workbooks(workbooks: DataFrame, output: str) -> ValidatedRows:
    """Ingest the latest delivery of each workbook, quarantining unreadable workbooks by name."""
    rows = parse_receipt_rows(decode_sheets(deduplicate_deliveries(workbooks)))
    return quarantine_invalid_rows(
        rows, isnotnull("problem"), f"{output}/ingest/workbook_lines"
    )
