"""Read the input tables from a data folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillroll import schemas

# Spark config key naming a catalog table that holds the receipt lines, bucketed by receipt.
RECEIPTS_TABLE_CONF_KEY = "spark.tillroll.receipts.table"


@dataclass(frozen=True)
class Tables:
    """Input tables stored in a folder, each as a ``<name>.parquet`` file or directory."""

    spark: SparkSession
    folder: str

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")

    @property
    def lines(self) -> DataFrame:
        """One row per receipt line. Duplicate rows are separate sales."""
        return self._read("receipt_lines", schemas.RECEIPT_LINES_SCHEMA)

    @property
    def basket_lines(self) -> DataFrame:
        """Lines for building baskets as sets, read from the bucketed receipts table if one is configured.

        Duplicate lines and lines without a receipt ID may be missing, so do not use these to count sales.
        """
        bucketed_table = self.spark.conf.get(RECEIPTS_TABLE_CONF_KEY, None)
        return self.spark.table(bucketed_table) if bucketed_table else self.lines

    @property
    def catalogue(self) -> DataFrame:
        """Products with their four-level category hierarchy, as exported."""
        return self._read("catalogue", schemas.CATALOGUE_SCHEMA)

    @property
    def receipt_files(self) -> DataFrame:
        """Delivered receipt CSV files, with ``file_id`` increasing in arrival order."""
        return self._read("receipt_files", schemas.CSV_DELIVERIES_SCHEMA)

    @property
    def receipt_workbooks(self) -> DataFrame:
        """Delivered receipt workbooks, with ``file_id`` increasing in arrival order."""
        return self._read("receipt_workbooks", schemas.WORKBOOK_DELIVERIES_SCHEMA)

    @property
    def catalogue_files(self) -> DataFrame:
        """Catalogue exports delivered after the base catalogue."""
        return self._read("catalogue_files", schemas.CSV_DELIVERIES_SCHEMA)

    @property
    def line_feed(self) -> DataFrame:
        """Raw scan events from the tills. Rows with the same ``scan_id`` are duplicates."""
        return self._read("line_feed", schemas.LINE_FEED_SCHEMA)

    @property
    def stored_lists(self) -> DataFrame:
        """The most recently stored stocking list for each shop, as a string."""
        return self._read("stored_recs", schemas.STORED_LISTS_SCHEMA)
