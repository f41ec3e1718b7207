"""Write valid and invalid rows to separate partitions in a single pass over the input."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when


@dataclass(frozen=True)
class ValidatedRows:
    """Stored rows partitioned by ``verdict``. Partition pruning limits each read to one verdict's folder."""

    rows: DataFrame

    def _with_verdict(self, verdict: str) -> DataFrame:
        return self.rows.filter(col("verdict") == verdict).drop("verdict")

    @property
    def accepted(self) -> DataFrame:
        return self._with_verdict("accepted")

    @property
    def quarantined(self) -> DataFrame:
        return self._with_verdict("quarantined")


def with_verdict(
    df: DataFrame, is_invalid: Column, evidence: str | None = None
) -> DataFrame:
    """Add a ``verdict`` column, and null out the ``evidence`` column (e.g. the raw line) for valid rows."""
    new_columns = {"verdict": when(is_invalid, "quarantined").otherwise("accepted")}
    if evidence:
        new_columns[evidence] = when(is_invalid, col(evidence))
    return df.withColumns(new_columns)


def quarantine_invalid_rows(
    df: DataFrame,
    is_invalid: Column,
    folder: str,
    evidence: str | None = None,
    read_session: SparkSession | None = None,
) -> ValidatedRows:
    """Overwrite a folder with ``verdict=accepted`` and ``verdict=quarantined`` partitions and read them back."""
    validated_df = with_verdict(df, is_invalid, evidence)
    writer = validated_df.write.option("partitionOverwriteMode", "static")
    writer.parquet(folder, mode="overwrite", partitionBy="verdict")
    return ValidatedRows(
        (read_session or df.sparkSession)
        .read.schema(validated_df.schema)
        .parquet(folder)
    )
