"""Maintain one current catalogue row per product as new exports arrive."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnull, lit

from tillroll import schemas
from tillroll.operators.catalogue import get_category_paths
from tillroll.operators.ranking import top_k_per_group
from tillroll.sinks.incremental import UpsertTable
from tillroll.sinks.quarantine import quarantine_invalid_rows
from tillroll.sources.csv_files import parse_catalogue_files


class CurrentCatalogue:
    """The ``catalogue`` table, where ``source_file_id`` identifies the export that last updated each row."""

    def __init__(self, spark: SparkSession, output: str):
        self._output = output
        schema = f"{schemas.CATALOGUE_SCHEMA}, source_file_id bigint"
        self.table = UpsertTable(spark, output, "catalogue", schema, ["product_id"])

    def reset(self, catalogue: DataFrame) -> None:
        """Overwrite the table with a full export, keeping the row that sorts first for duplicate products."""
        snapshot = get_category_paths(catalogue).withColumn(
            "source_file_id", lit(None).cast("bigint")
        )
        self.table.overwrite(snapshot)

    def apply(self, exports: DataFrame) -> DataFrame:
        """Upsert the latest line for each product in the exports, and return the quarantined lines.

        Rows written by a newer export are not overwritten, so exports can be replayed or arrive out of order.
        """
        self.table.recover()
        validated = quarantine_invalid_rows(
            parse_catalogue_files(exports),
            isnull("product_id"),
            f"{self._output}/ingest/catalogue_lines/{uuid.uuid4().hex}",
            evidence="line",
        )
        latest = top_k_per_group(
            validated.accepted, "product_id", [desc("file_id"), desc("line_no")], 1
        )
        current_versions = self.table.read().select("product_id", "source_file_id")
        updates = latest.join(current_versions, "product_id", "left").filter(
            isnull("source_file_id") | (col("file_id") > col("source_file_id"))
        )
        self.table.upsert(updates.withColumn("source_file_id", col("file_id")))
        return validated.quarantined


def update_catalogue(
    catalogue: DataFrame, exports: DataFrame, output: str
) -> DataFrame:
    """Rebuild the catalogue from a full export and all subsequent exports, and return it."""
    current = CurrentCatalogue(catalogue.sparkSession, output)
    current.reset(catalogue)
    current.apply(exports)
    return current.table.read()
