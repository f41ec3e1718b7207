"""Output locations and publishing helpers for queries that write tables."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tillroll.sinks.publishing import PublishingRun
from tillroll.sinks.results import ResultTable
from tillroll.sinks.stores import CatalogStore
from tillroll.workspace import new_folder_path


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if set, otherwise a new folder path in the shared workspace."""
    return output or new_folder_path(spark, "output")


def create_publishing_run(spark: SparkSession, output: str | None) -> PublishingRun:
    return PublishingRun(spark, resolve_output_folder(spark, output))


def get_database_name(output: str) -> str:
    """Derive the catalog database name from a hash of the output folder path."""
    return f"tillroll_{hashlib.sha256(output.encode()).hexdigest()[:16]}"


def create_catalog_store(
    spark: SparkSession, output: str, database: str | None = None
) -> CatalogStore:
    """Create a catalog store that keeps its table versions under the output folder."""
    return CatalogStore(
        spark, database or get_database_name(output), f"{output}/versions"
    )


def publish_result(
    run: PublishingRun, table: ResultTable, rows: DataFrame
) -> DataFrame:
    """Publish one result table and return all staged rows, including those without a valid key."""
    run.stage([table], lambda: [rows])
    run.publish([table])
    return run.staged(table)
