"""Plain Parquet tables updated incrementally using Spark's dynamic partition overwrite.

All writes are idempotent and safe to retry after a crash: an append overwrites the partition for its
batch ID, and an upsert sets totals instead of incrementing them.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import IntegerType, StructType

from tillroll import storage
from tillroll.operators.joins import attach
from tillroll.workspace import create_empty_df

NUM_BUCKETS = 16


class AppendTable:
    """A plain Parquet table, partitioned by an optional column and then by ``batch``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        partition: str | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.columns = StructType.fromDDL(schema).fieldNames()
        self._schema = StructType.fromDDL(schema).add("batch", IntegerType())
        self._partition = [partition] if partition else []

    def append(self, rows: DataFrame, batch_id: int) -> None:
        writer = rows.select(*self.columns, lit(batch_id).alias("batch")).write
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.folder, mode="overwrite", partitionBy=[*self._partition, "batch"]
        )

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Return the rows with their ``batch`` column, optionally filtered to one batch."""
        if not storage.exists(self.spark, self.folder):
            return create_empty_df(self.spark, self._schema)
        df = (
            self.spark.read.schema(self._schema)
            .parquet(self.folder)
            .select(*self._schema.fieldNames())
        )
        return df if batch_id is None else df.filter(col("batch") == batch_id)


def hash_bucket_partition(*key: str, buckets: int = NUM_BUCKETS) -> tuple[str, Column]:
    """Return a partition spec that hashes the key columns. The bucket count must never change."""
    return "bucket", pmod(xxhash64(*key), lit(buckets))


class UpsertTable:
    """A table at ``<output>/tables/<name>`` with one row per key. Key comparison is null-safe.

    ``partition`` is a column name and an integer expression derived from the key. An update reads and
    rewrites only the affected partitions. Without it the whole table is rewritten, which suits small tables.

    Partition overwrite is not atomic: Spark deletes a partition before moving the new one in. New partitions
    are therefore staged under ``<output>/pending``, so that ``recover`` can complete an interrupted write.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        name: str,
        schema: str,
        key: Sequence[str],
        partition: tuple[str, Column] | None = None,
    ):
        self.spark = spark
        self.folder = f"{output}/tables/{name}"
        self.key = list(key)
        self.columns = StructType.fromDDL(schema).fieldNames()
        self._schema = schema
        self._pending = f"{output}/pending/{name}"
        self._part_name, self._part = partition or (None, None)

    def _scan(self, folder: str) -> DataFrame:
        schema = (
            f"{self._schema}, {self._part_name} bigint"
            if self._part_name
            else self._schema
        )
        return self.spark.read.schema(schema).parquet(folder)

    def partitions_of(self, rows: DataFrame) -> list[int] | None:
        """Return the distinct partition values of ``rows``, or ``None`` (the whole table) if unpartitioned."""
        return self._part_name and [
            value for (value,) in rows.select(self._part).distinct().collect()
        ]

    def read(self, partitions: Sequence[int] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing files in the others."""
        entries = storage.entries(self.spark, self.folder)
        if partitions is None and entries:
            return self._scan(self.folder).select(self.columns)
        requested_dirs = {f"{self._part_name}={value}" for value in partitions or ()}
        if folders := [
            f"{self.folder}/{name}" for name in entries if name in requested_dirs
        ]:
            return self.spark.read.schema(self._schema).parquet(*folders)
        return create_empty_df(self.spark, self._schema)

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        rows = rows.select(self.columns)
        if not self._part_name:
            return rows
        # Rebalance so that small partitions produce one file and large ones are split across tasks.
        return rows.withColumn(self._part_name, self._part.cast("bigint")).hint(
            "rebalance", self._part_name
        )

    def load(self, rows: DataFrame) -> None:
        """Overwrite the table without staging. ``rows`` must not read from it. Rerun the load after a crash."""
        self.recover()
        writer = self._laid_out(rows).write.option("partitionOverwriteMode", "static")
        writer.parquet(self.folder, mode="overwrite", partitionBy=self._part_name)

    def overwrite(
        self, rows: DataFrame, partitions: Sequence[int] | None = None
    ) -> None:
        """Overwrite the whole table, or only the given partitions, to which all ``rows`` must belong."""
        self.recover()
        storage.replace_table(self._laid_out(rows), f"{self._pending}/rows")
        storage.write_marker(
            self.spark, f"{self._pending}/partitions", json.dumps(partitions)
        )
        self.recover()

    def upsert(self, rows: DataFrame, is_deleted: Column | None = None) -> None:
        """Insert, update or delete by key. ``rows`` is evaluated three times, so materialize it first."""
        self.recover()
        partitions = self.partitions_of(rows)
        if partitions != []:
            unchanged_df = attach(
                self.read(partitions), rows.select(self.key), self.key, "left_anti"
            )
            rows = rows if is_deleted is None else rows.filter(~is_deleted)
            self.overwrite(unchanged_df.union(rows.select(self.columns)), partitions)

    def recover(self) -> None:
        """Commit any pending partitions to the table. Only the table's single writer may call this."""
        marker_path = f"{self._pending}/partitions"
        if not (marker_json := storage.read_marker(self.spark, marker_path)):
            return
        partitions = json.loads(marker_json)
        pending_df = self._scan(f"{self._pending}/rows")
        writer = pending_df.write.option(
            "partitionOverwriteMode", "static" if partitions is None else "dynamic"
        )
        writer.parquet(self.folder, mode="overwrite", partitionBy=self._part_name)
        # Dynamic overwrite skips partitions that receive no rows, so clear those explicitly.
        empty_partitions = (
            set(partitions) - set(self.partitions_of(pending_df))
            if partitions
            else set()
        )
        for value in empty_partitions:
            folder = f"{self.folder}/{self._part_name}={value}"
            storage.replace_table(create_empty_df(self.spark, self._schema), folder)
        storage.write_marker(self.spark, marker_path, "")
