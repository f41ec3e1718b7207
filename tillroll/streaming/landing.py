"""Streaming ingestion jobs that append incoming records to a table exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from tillroll import schemas
from tillroll.functions.receipts import is_late
from tillroll.sinks.incremental import AppendTable
from tillroll.sinks.quarantine import ValidatedRows, with_verdict
from tillroll.sources.csv_folders import read_folder_lines, parse_receipt_lines
from tillroll.streaming.base import ScanFeedJob, FolderJob, deduplicate_scans


class ScanIngestionJob(ScanFeedJob):
    """Ingest the feed, including late scans, into ``scans``, partitioned by the date each was first sent."""

    columns = (
        "scan_id",
        "shop",
        "receipt_id",
        "receipt_time",
        "product_id",
        "sold_at",
        "sent_at",
    )

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = f"{self.scan_schema}, sent_on date"
        self.scans = AppendTable(spark, self.table_folder("scans"), schema, "sent_on")

    def changes(self, feed_df: DataFrame) -> DataFrame:
        return deduplicate_scans(feed_df)

    def write(self, changes_df: DataFrame, batch_id: int) -> None:
        self.scans.append(
            changes_df.withColumn("sent_on", col("sent_at").cast("date")), batch_id
        )

    def result(self) -> DataFrame:
        return self.scans.read().select(*self.columns, is_late().alias("late"))


class ReceiptCsvIngestionJob(FolderJob):
    """Append the lines of receipt CSV files to ``csv_lines`` and quarantine malformed ones.

    Files must appear atomically, for example through a rename. Each file path is read only once.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = f"file_path string, line_no bigint, {schemas.RECEIPT_LINES_SCHEMA}, line string, verdict string"
        self._lines = AppendTable(
            spark, self.table_folder("csv_lines"), schema, "verdict"
        )

    def source(self, input_dir: str, **options) -> DataFrame:
        return read_folder_lines(self.spark.readStream.options(**options), input_dir)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = parse_receipt_lines(batch_df)
        self._lines.append(
            with_verdict(parsed_df, col("status") != "ok", evidence="line"), batch_id
        )

    def lines(self) -> ValidatedRows:
        return ValidatedRows(self._lines.read())

    def result(self) -> DataFrame:
        """Return per-file counts of accepted lines, malformed lines and lines with a product ID."""
        is_accepted = col("verdict") == "accepted"
        return (
            self._lines.read()
            .groupBy("file_path")
            .agg(
                count_if(is_accepted).alias("ok_lines"),
                count_if(~is_accepted).alias("malformed_lines"),
                count("product_id").alias("product_lines"),
            )
        )
