"""Monthly line counts per shop and product, updated incrementally as late and redelivered files arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, translate, when

from tillroll import storage
from tillroll.functions.receipts import is_valid_month
from tillroll.sinks.incremental import AppendTable, UpsertTable
from tillroll.sources.csv_files import parse_receipt_files
from tillroll.sources.deliveries import get_latest_file_ids
from tillroll.workspace import materialize

_KEY_COLUMNS = ["year_month", "shop", "product_id"]
_COUNTS_SCHEMA = "year_month string, shop string, product_id bigint, amount bigint"


def _month_key() -> Column:
    """Return the month as an integer partition key like 202401, or 0 if the month is invalid."""
    return when(
        is_valid_month(), translate("year_month", "-", "").try_cast("int")
    ).otherwise(0)


class MonthlyCounts:
    """Maintains three tables: the monthly counts, the per-file counts, and a log of loaded files.

    Each load parses only its own files and commits them to the log. Months with lines in those files or
    their earlier versions are then recomputed from the per-file counts of the latest versions. A load that
    fails before the commit has no effect, and one that fails after it is completed by the next load.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._spark = spark
        self._merged_note = f"{output}/pending/merged_load"
        tables_dir = f"{output}/tables"
        self._counts = UpsertTable(
            spark,
            output,
            "monthly_counts",
            _COUNTS_SCHEMA,
            _KEY_COLUMNS,
            ("month", _month_key()),
        )
        self._contributions = AppendTable(
            spark,
            f"{tables_dir}/file_counts",
            f"file_id bigint, {_COUNTS_SCHEMA}, month int",
            "month",
        )
        self.loaded_files = AppendTable(
            spark, f"{tables_dir}/loaded_files", "file_id bigint, file_name string"
        )

    def read(self) -> DataFrame:
        """Return the counts as of the last completed load."""
        return self._counts.read()

    def _merge(self, batch_id: int) -> None:
        loaded = self.loaded_files.read()
        file_counts = self._contributions.read()
        join_keys = ["file_id", "batch"]
        affected_files = loaded.join(
            self.loaded_files.read(batch_id).select("file_name"),
            "file_name",
            "left_semi",
        )
        # Including the batch in the join keys lets Spark prune partitions that contain none of these files.
        months = self._counts.partitions_of(
            file_counts.join(affected_files, join_keys, "left_semi")
        )
        latest_files = loaded.groupBy("file_name").agg(
            *[F.max(name).alias(name) for name in join_keys]
        )
        latest_counts = file_counts.filter(col("month").isin(months)).join(
            latest_files, join_keys, "left_semi"
        )
        self._counts.overwrite(
            latest_counts.groupBy(*_KEY_COLUMNS).agg(F.sum("amount").alias("amount")),
            months,
        )
        storage.write_marker(self._spark, self._merged_note, str(batch_id))

    def load(self, files: DataFrame) -> None:
        """Merge delivered CSV files, skipping any that are already loaded or older than the loaded version."""
        last_batch_id = self.loaded_files.read().agg(F.max("batch")).first()[0]
        if last_batch_id is not None and storage.read_marker(
            self._spark, self._merged_note
        ) != str(last_batch_id):
            self._merge(last_batch_id)
        batch_id = 0 if last_batch_id is None else last_batch_id + 1
        loaded_versions = (
            self.loaded_files.read()
            .groupBy("file_name")
            .agg(F.max("file_id").alias("replaced_id"))
        )
        incoming = materialize(
            get_latest_file_ids(files)
            .join(loaded_versions, "file_name", "left")
            .filter(isnull("replaced_id") | (col("file_id") > col("replaced_id"))),
            "incoming-files",
        )
        if incoming.isEmpty():
            return

        file_contents = files.select("file_id", "csv_text").join(
            incoming, "file_id", "left_semi"
        )
        file_counts = (
            parse_receipt_files(file_contents)
            .groupBy("file_id", *_KEY_COLUMNS)
            .agg(count("*").alias("amount"))
            .filter(isnotnull("shop") & isnotnull("product_id"))
        )
        self._contributions.append(
            file_counts.withColumn("month", _month_key()), batch_id
        )
        self.loaded_files.append(incoming, batch_id)
        self._merge(batch_id)
