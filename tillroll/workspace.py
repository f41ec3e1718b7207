"""Utilities for materializing intermediate results and running Spark actions concurrently.

Any DataFrame that a job reads more than once is written as a Parquet table under
``spark.checkpoint.dir``. This truncates the lineage, tolerates executor loss, and gives the planner
accurate size statistics for choosing a join strategy.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from tillroll import storage

Result = TypeVar("Result")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_scratch_folders: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    If none is configured, local sessions fall back to a temporary directory and others raise an error.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under this application's subdirectory of the shared folder."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_folder(spark)}/tillroll-{app_id}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the tables that were materialized within this scope.

    DataFrames that depend on those tables are unusable afterwards, so write out any results that
    are still needed before leaving the block.
    """
    scratch_paths: list[str] = []
    token = _scoped_scratch_folders.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for path in scratch_paths:
            storage.delete_folder(spark, path)


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path, registered for cleanup with the active ``scratch_scope``, if any."""
    path = new_folder_path(spark, purpose)
    if (scratch_paths := _scoped_scratch_folders.get()) is not None:
        scratch_paths.append(path)
    return path


def materialize(
    rows: DataFrame, purpose: str, reader: SparkSession | None = None
) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and return a DataFrame that scans it.

    The table is read with the ``reader`` session if given, otherwise with the input's own session.
    """
    spark = reader or rows.sparkSession
    path = new_scratch_path(spark, purpose)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, purpose: str, *metrics: Column
) -> tuple[DataFrame, list[Any]]:
    """Materialize ``rows`` and return the result with aggregate metrics observed during the write."""
    observation = Observation()
    aliased_metrics = [
        metric.alias(f"measure_{index}") for index, metric in enumerate(metrics)
    ]
    materialized_df = materialize(rows.observe(observation, *aliased_metrics), purpose)
    metric_values = observation.get
    return materialized_df, [
        metric_values[f"measure_{index}"] for index in range(len(metrics))
    ]


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame with the given schema.

    ``limit(0)`` lets the optimizer detect the empty relation and prune plans that use it.
    """
    return spark.createDataFrame([], schema).limit(0)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order.

    Running small jobs sequentially leaves most of the cluster idle. All actions finish before the
    first exception is re-raised.
    """
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
