"""External Parquet tables in the Spark catalog, visible to other processes if the session has a metastore."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillroll import storage


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


@dataclass(frozen=True)
class ExternalTable:
    """An unmanaged catalog table. Dropping it does not delete the data files."""

    spark: SparkSession
    database: str
    table: str
    schema: str

    @property
    def name(self) -> str:
        return f"{_quote_identifier(self.database)}.{_quote_identifier(self.table)}"

    def _located(self, statement: str, location: str) -> None:
        # Qualify the path: the catalog resolves relative paths against the warehouse, writers against the cwd.
        self.spark.sql(
            f"{statement} LOCATION :path",
            {"path": storage.qualify_path(self.spark, location)},
        )

    def create(
        self, location: str, database_location: str, partition_clause: str = ""
    ) -> None:
        """Create the database and table if they do not exist. ``partition_clause`` is raw SQL."""
        self._located(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.database)}",
            database_location,
        )
        definition = f"{self.name} ({self.schema}) USING parquet {partition_clause}"
        self._located(f"CREATE TABLE IF NOT EXISTS {definition}", location)

    def move_to(self, location: str) -> None:
        """Point the table at a new location in a single catalog update."""
        self._located(f"ALTER TABLE {self.name} SET", location)

    def read(self) -> DataFrame:
        """Read the table, refreshing it first to pick up writes from other sessions."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)
