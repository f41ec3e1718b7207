"""Storage backends for result tables: Parquet folders, versioned catalog tables and Cassandra."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from tillroll import storage
from tillroll.sinks.catalog import ExternalTable
from tillroll.sinks.results import ResultTable


class Store(Protocol):
    def replace(self, table: ResultTable, rows: DataFrame) -> None:
        """Truncate the table and load ``rows``."""

    def read(self, table: ResultTable) -> DataFrame:
        """Read the table with its declared columns."""


@dataclass(frozen=True)
class ParquetStore:
    """Stores each table as a folder of Parquet files."""

    spark: SparkSession
    folder: str

    def replace(self, table: ResultTable, rows: DataFrame) -> None:
        storage.replace_table(rows, f"{self.folder}/{table.name}")

    def read(self, table: ResultTable) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(
            f"{self.folder}/{table.name}"
        )


@dataclass(frozen=True)
class CatalogStore:
    """Stores versioned tables in a Spark catalog database, so they can be replaced during concurrent reads.

    Each load is written to a new folder, ``<folder>/<table>/<version>``, and the table location is then
    switched to it. Queries see either the old or the new snapshot, and running queries are unaffected
    because this store never deletes a version. Expire old versions once they have no readers.
    """

    spark: SparkSession
    database: str
    folder: str

    def _external(self, table: ResultTable) -> ExternalTable:
        return ExternalTable(self.spark, self.database, table.name, table.schema)

    def _location(self, table: ResultTable, version: str = "") -> str:
        return f"{self.folder}/{table.name}/{version}"

    def replace(self, table: ResultTable, rows: DataFrame) -> None:
        latest_version = max(
            storage.entries(self.spark, self._location(table)), default="0"
        )
        version = (
            f"{int(latest_version.partition('-')[0]) + 1:09d}-{uuid.uuid4().hex[:8]}"
        )
        storage.replace_table(rows, self._location(table, version))
        self.switch(table, version)

    def read(self, table: ResultTable, version: str | None = None) -> DataFrame:
        """Read a snapshot of the current or given version. Later loads do not affect the returned DataFrame.

        If the table is not in the catalog (e.g. after a restart without a metastore), register its latest version.
        """
        if version:
            return self.spark.read.schema(table.schema).parquet(
                self._location(table, version)
            )
        if not self.spark.catalog.tableExists(self._external(table).name):
            for latest_version in self.versions(table)[-1:]:
                self.switch(table, latest_version)
        return self._external(table).read()

    def versions(self, table: ResultTable) -> list[str]:
        """List the fully written versions, oldest first."""
        names = storage.entries(self.spark, self._location(table))
        return [
            name
            for name in names
            if storage.is_complete(self.spark, self._location(table, name))
        ]

    def switch(self, table: ResultTable, version: str) -> None:
        """Point the table at one of its ``versions``, e.g. to roll back a bad load."""
        location = self._location(table, version)
        if not storage.is_complete(self.spark, location):
            raise ValueError(f"{table.name} has no complete version {version}")
        external_table = self._external(table)
        external_table.create(location, database_location=self.folder)
        external_table.move_to(location)


@dataclass(frozen=True)
class CassandraStore:
    """Stores results in existing Cassandra tables. Requires the Spark Cassandra connector on the classpath."""

    spark: SparkSession
    keyspace: str

    FORMAT = "org.apache.spark.sql.cassandra"

    def _options(self, table: ResultTable) -> dict[str, str]:
        return {"keyspace": self.keyspace, "table": table.name}

    def replace(self, table: ResultTable, rows: DataFrame) -> None:
        options = {**self._options(table), "confirm.truncate": "true"}
        rows.write.save(format=self.FORMAT, mode="overwrite", **options)

    def read(self, table: ResultTable) -> DataFrame:
        df = self.spark.read.load(format=self.FORMAT, **self._options(table))
        return df.select(*StructType.fromDDL(table.schema).fieldNames())

    def definition(self, table: ResultTable) -> str:
        """Return the CQL ``CREATE TABLE`` statement for a table."""
        schema = StructType.fromDDL(table.schema)
        column_defs = ", ".join(
            f"{field.name} {_to_cql_type(field.dataType)}" for field in schema
        )
        qualified_name = f"{self.keyspace}.{table.name}"
        return f"CREATE TABLE IF NOT EXISTS {qualified_name} ({column_defs}, PRIMARY KEY ({table.key}));"


def _to_cql_type(data_type: DataType) -> str:
    if isinstance(data_type, ArrayType):
        return f"list<{_to_cql_type(data_type.elementType)}>"
    return "text" if isinstance(data_type, StringType) else data_type.simpleString()
