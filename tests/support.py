"""Helpers for building small DataFrames and comparing results."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.odd_tables import SCHEMAS
from tillroll import schemas


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a local DataFrame, padding rows shorter than the schema with nulls."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.fieldNames(), row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_lines_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a receipt lines DataFrame from (shop, receipt, time, product[, month]) rows."""
    padded = [(*row[:4], None, None, None, *row[4:]) for row in rows]
    return make_df(spark, padded, schemas.RECEIPT_LINES_SCHEMA)


def make_catalogue_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a catalogue DataFrame from (product, top-level category, label) rows."""
    return make_df(
        spark,
        [(p, category, None, None, label) for p, category, label in rows],
        schemas.CATALOGUE_SCHEMA,
    )


def _normalize_value(value: object) -> object:
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_normalize_value(element) for element in value)
    return float(f"{value:.10g}") if isinstance(value, float) else value


def normalize_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return rows as sorted tuples, converting lists to tuples and rounding floats to ten significant digits."""
    return sorted((_normalize_value(row) for row in rows), key=repr)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame, or only the given columns, for comparison with ``normalize_rows`` output."""
    return normalize_rows(
        (df.select(*columns) if columns else df).toArrow().to_pylist()
    )


def run_sql(
    query: str, data_dir: str, expected_columns: Sequence[str] | None = None
) -> list[tuple]:
    """Run a DuckDB query on the tables in ``data_dir`` and return its normalized rows.

    If ``expected_columns`` is given, assert that the result has exactly those columns.
    """
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        result = connection.execute(query)
        if expected_columns is not None:
            assert [column[0] for column in result.description] == list(
                expected_columns
            )
        return normalize_rows(result.fetchall())


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return the final physical plan chosen by adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def stage_widths(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the task count of each stage run in the block."""
    tracker = spark.sparkContext.statusTracker()
    task_counts = []
    previous_job_ids = set(tracker.getJobIdsForGroup())
    yield task_counts
    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - previous_job_ids)
    stages = [tracker.getStageInfo(stage) for job in jobs for stage in job.stageIds]
    task_counts += [stage.numTasks for stage in stages if stage]


# Prevents AQE from coalescing small test data into a single partition.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
