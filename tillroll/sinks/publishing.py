"""Publish results so that a run can be interrupted at any point and resumed.

A run stages and validates all its results before it overwrites anything. The output folder
contains:

``tables/<name>``        the keyed tables, unless another store is given
``reports/<name>.csv``   a single CSV file with a header and every row of the result
``rejected/<name>``      the rows rejected because their key is null or empty
``runs/<run id>/<name>`` the staged results of each run
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, col, count_if, desc, lit
from pyspark.sql.types import StructType

from tillroll import storage
from tillroll.operators.joins import union_all
from tillroll.operators.quality import is_key_missing
from tillroll.sinks.csv_export import read_csv, write_report
from tillroll.sinks.results import ResultTable
from tillroll.sinks.stores import ParquetStore, Store
from tillroll.workspace import run_concurrently

log = logging.getLogger(__name__)


class ResultValidationError(ValueError):
    """A result has the wrong schema or duplicate keys. Raised before any table is overwritten."""


class PublishingRun:
    """A single run of a job. Creating another instance with the same ``run_id`` resumes it."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        run_id: str | None = None,
        store: Store | None = None,
    ):
        self.spark = spark
        self.output = output
        self.run_id = run_id or uuid.uuid4().hex
        self.store = store or ParquetStore(spark, f"{output}/tables")
        self._staging = ParquetStore(spark, f"{output}/runs/{self.run_id}")
        self._rejects = ParquetStore(spark, f"{output}/rejected")

    def has_staged(self, tables: Sequence[ResultTable]) -> bool:
        folders = [f"{self._staging.folder}/{table.name}" for table in tables]
        return all(storage.is_complete(self.spark, folder) for folder in folders)

    def stage(
        self, tables: Sequence[ResultTable], compute: Callable[[], Sequence[DataFrame]]
    ) -> None:
        """Compute and stage one result per table, unless a previous attempt already staged them all."""
        if self.has_staged(tables):
            log.info(
                "Run %s resumes with its staged %s",
                self.run_id,
                [t.name for t in tables],
            )
            return
        results = list(zip(tables, compute(), strict=True))
        for table, df in results:
            expected_schema = StructType.fromDDL(table.schema).simpleString()
            if df.schema.simpleString() != expected_schema:
                raise ResultValidationError(
                    f"{table.name} takes {expected_schema}, not {df.schema.simpleString()}"
                )
        run_concurrently(
            self.spark, [partial(self._staging.replace, *result) for result in results]
        )

    def check(self, tables: Sequence[ResultTable]) -> None:
        """Raise ``ResultValidationError`` if a staged result has duplicate keys."""
        duplicate_dfs = [
            self.staged(table)
            .filter(~is_key_missing(table.key))
            .groupBy(
                lit(table.name).alias("table"),
                col(table.key).cast("string").alias("key"),
            )
            .count()
            .filter(col("count") > 1)
            for table in tables
        ]
        for row in union_all(duplicate_dfs).take(1):
            raise ResultValidationError(
                f"{row.table} has the key {row.key!r} {row['count']} times"
            )

    def replace(self, tables: Sequence[ResultTable]) -> None:
        """Overwrite tables, rejected rows and reports with the staged results. Idempotent."""
        writes = []
        for table in tables:
            staged_df = self.staged(table)
            has_missing_key = is_key_missing(table.key)
            writes.append(
                partial(self.store.replace, table, staged_df.filter(~has_missing_key))
            )
            writes.append(
                partial(self._rejects.replace, table, staged_df.filter(has_missing_key))
            )
            if table.report_order:
                order = [
                    desc(c[1:]) if c[0] == "-" else asc(c) for c in table.report_order
                ]
                writes.append(
                    partial(write_report, staged_df, self._report_folder(table), order)
                )
        run_concurrently(self.spark, writes)
        log.info("Run %s replaced %s", self.run_id, [table.name for table in tables])

    def publish(self, tables: Sequence[ResultTable]) -> None:
        """Validate all staged results, then overwrite the published outputs."""
        self.check(tables)
        self.replace(tables)

    def _report_folder(self, table: ResultTable) -> str:
        return f"{self.output}/reports/{table.name}.csv"

    def staged(self, table: ResultTable) -> DataFrame:
        """Read a staged result, including rows with a missing key."""
        return self._staging.read(table)

    def published(self, table: ResultTable) -> DataFrame:
        return self.store.read(table)

    def rejected(self, table: ResultTable) -> DataFrame:
        return self._rejects.read(table)

    def report(self, table: ResultTable) -> DataFrame:
        """Read a table's CSV report with all columns as strings."""
        column_names = StructType.fromDDL(table.schema).fieldNames()
        string_schema = ", ".join(f"{name} string" for name in column_names)
        return read_csv(self.spark, self._report_folder(table), string_schema)

    def row_counts(self, tables: Sequence[ResultTable]) -> DataFrame:
        """Count the published, rejected and (if there is a report) CSV rows of each table."""

        def count_rows(table: ResultTable) -> DataFrame:
            outputs = {
                "table_rows": self.published(table),
                "rejected_rows": self.rejected(table),
            }
            if table.report_order:
                outputs["csv_rows"] = self.report(table)
            labeled_df = union_all(
                [df.select(lit(label).alias("place")) for label, df in outputs.items()]
            )
            return labeled_df.agg(
                lit(table.name).alias("table_name"),
                *[count_if(col("place") == label).alias(label) for label in outputs],
            )

        return union_all([count_rows(table) for table in tables])
