"""SparkSession configuration. The library accepts any session; the CLI builds its own."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import RLock

from pyspark.sql import SparkSession

SETTINGS = {
    # Split skewed join partitions even when that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Receipt lines compress to a few bytes each, so even small files benefit from multiple tasks.
    "spark.sql.files.openCostInBytes": "1m",
    # Generated code is reused across itemset mining levels and streaming micro-batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression adds JVM calls to each batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Narrow rows compress to a few bytes each, but take about 100 bytes in a hash table or sort buffer.
ROWS_PER_TASK = 500_000
BYTES_PER_TASK = 8 * 2**20

_task_sizing_lock = RLock()


def builder(name: str = "tillroll") -> SparkSession.Builder:
    """Return a builder with ``SETTINGS`` applied. The deployment sets master, memory and shared directory."""
    return SparkSession.builder.appName(name).config(map=SETTINGS)


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _get_small_task_settings(spark: SparkSession, rows: int) -> dict[str, int]:
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    size_keys = (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
    )
    settings = {
        key: min(parse_bytes(spark.conf.get(key)), BYTES_PER_TASK) for key in size_keys
    }
    # Set both keys, since Spark only uses initialPartitionNum when AQE can coalesce partitions.
    count_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
    )
    min_partitions = -(-rows // ROWS_PER_TASK)
    shuffle_partitions = spark.conf.get(count_keys[0])
    settings |= {
        key: max(int(spark.conf.get(key, None) or shuffle_partitions), min_partitions)
        for key in count_keys
    }
    return settings


@contextmanager
def small_tasks(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily cap scan and shuffle partition sizes for the given number of narrow rows.

    Task count then grows with the input while task size stays bounded. Stricter existing settings are kept.
    A lock is held for the whole block so that threads cannot overwrite each other's settings. To avoid
    deadlock, the block must not wait on another thread that also enters this context manager.
    """
    with _task_sizing_lock, overriding(spark, _get_small_task_settings(spark, rows)):
        yield
