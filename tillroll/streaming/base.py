"""Base classes for streaming jobs that monitor a directory and process each scan exactly once.

Tills may be offline for days and no scan may be dropped, so a watermark cannot be used to evict state. Seen
scan IDs, running counts and open baskets are therefore kept in Spark's RocksDB state store, which reads only
the current micro-batch's keys from disk. The stream emits updated totals for those keys, and the job writes
them to plain Parquet tables. A batch retried after a crash starts from the same state and writes the same output.
"""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillroll import schemas, storage
from tillroll.session import overriding
from tillroll.sinks.incremental import UpsertTable
from tillroll.sinks.results import ResultTable
from tillroll.sinks.stores import ParquetStore, Store
from tillroll.workspace import materialize, create_empty_df, scratch_scope

MAX_BATCH_BYTES = 64 * 2**30

STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Upload only each batch's changelog instead of the RocksDB files.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count for progress metrics would cost an extra lookup for every key written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A query copies the session config on startup, so queries in the same process must start one at a time.
_query_start_lock = threading.Lock()


class FolderJob(ABC):
    """Base class for jobs that update tables under ``output`` from files arriving in an input directory.

    Results that are fully overwritten by every batch go to ``store``, which is also under ``output`` by default.
    """

    output_mode = "append"
    stream_settings = STATE_STORE_CONFIG

    def __init__(self, spark: SparkSession, output: str, store: Store | None = None):
        self.spark = spark
        self.output = output
        self.store = store or ParquetStore(spark, f"{output}/tables")
        self._tables: list[UpsertTable] = []

    def table_folder(self, name: str) -> str:
        return f"{self.output}/tables/{name}"

    def current_table(
        self,
        name: str,
        schema: str,
        *key_columns: str,
        partition: tuple[str, Column] | None = None,
    ) -> UpsertTable:
        self._tables.append(
            UpsertTable(self.spark, self.output, name, schema, key_columns, partition)
        )
        return self._tables[-1]

    def replaced_table(self, table: ResultTable) -> DataFrame:
        """Read a table from the store, or return an empty DataFrame if no batch has been committed yet."""
        commits = storage.entries(self.spark, f"{self.output}/checkpoint/commits")
        return (
            self.store.read(table)
            if commits
            else create_empty_df(self.spark, table.schema)
        )

    @abstractmethod
    def source(self, input_dir: str, **options) -> DataFrame:
        """Return a streaming DataFrame over the files in the input directory."""

    @abstractmethod
    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. After a crash, this is called again with the same rows and batch ID."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output. The DataFrame is valid until a batch modifies the table."""

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            for table in self._tables:
                table.recover()
            self.update(batch_df, batch_id)

    def start(
        self,
        input_dir: str,
        interval: str | None = None,
        max_batch_bytes: int = MAX_BATCH_BYTES,
    ) -> StreamingQuery:
        """Start the query from its checkpoint, triggering at ``interval`` (e.g. ``1 minute``).

        Without an interval, the query processes all available files and stops.
        """
        # Without maxFileAge, Spark ignores files over a week older than the newest file it has seen.
        stream_df = self.source(
            input_dir, maxBytesPerTrigger=max_batch_bytes, maxFileAge="36500d"
        )
        writer = stream_df.writeStream.outputMode(self.output_mode).foreachBatch(
            self._run_batch
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        with _query_start_lock, overriding(self.spark, self.stream_settings):
            return writer.start(checkpointLocation=f"{self.output}/checkpoint")

    def catch_up(self, input_dir: str, max_batch_bytes: int = MAX_BATCH_BYTES) -> None:
        """Process the files that have arrived since the job last ran, and stop."""
        self.start(input_dir, max_batch_bytes=max_batch_bytes).awaitTermination()


def deduplicate_scans(scans_df: DataFrame) -> DataFrame:
    """Keep the first record for each ``scan_id``, no matter how late its duplicates arrive."""
    return scans_df.dropDuplicates(["scan_id"])


class ScanFeedJob(FolderJob):
    """Base class for jobs that consume the tills' Parquet scan feed. Only ``columns`` are read."""

    columns: tuple[str, ...]

    def __init__(self, spark: SparkSession, output: str, store: Store | None = None):
        super().__init__(spark, output, store)
        feed_schema = StructType.fromDDL(schemas.LINE_FEED_SCHEMA)
        self.scan_schema = StructType(
            [feed_schema[name] for name in self.columns]
        ).toDDL()

    @abstractmethod
    def changes(self, feed_df: DataFrame) -> DataFrame:
        """Apply the job's stateful transformations to the feed and return a stream of changed rows."""

    @abstractmethod
    def write(self, changes_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of ``changes`` to the output tables."""

    def source(self, input_dir: str, **options) -> DataFrame:
        feed_df = (
            self.spark.readStream.schema(schemas.LINE_FEED_SCHEMA)
            .options(**options)
            .parquet(input_dir)
        )
        return self.changes(feed_df.select(*self.columns))

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch, since every action on it would reload and recommit the state. Read it back with
        # the job's session, because a stateful query's session has no adaptive execution to handle skewed keys.
        self.write(materialize(batch_df, "changes", self.spark), batch_id)
