"""Store lines bucketed by receipt, so that the shuffle every basket job needs happens only once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnotnull

from tillroll import storage
from tillroll.sinks.catalog import ExternalTable

_KEY_COLUMNS = ["receipt_id", "shop", "year_month", "product_id"]
_SCHEMA = "receipt_id string, shop string, year_month string, product_id bigint, amount bigint, load int"
_BUCKETING_CLAUSE = "PARTITIONED BY (load) CLUSTERED BY (receipt_id) SORTED BY (receipt_id) INTO {:d} BUCKETS"


class ReceiptTable:
    """The ``receipts`` catalog table: line counts (``amount``) per receipt, shop, month and product.

    All loads are bucketed by ``receipt_id``, so Spark can group and join by receipt without a shuffle,
    even with late-arriving lines. Identical lines are pre-aggregated before bucketing, which limits
    skew from very large receipts. Each bucket is read by one task, so allow one bucket per gigabyte of
    expected table size. The bucket count is part of the table's path and cannot change, so it is only
    required for a new table.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        folder: str,
        buckets: int | None = None,
    ):
        layout_dirs = storage.entries(spark, f"{folder}/receipts")
        bucket_counts = {
            buckets,
            *(int(name.removesuffix("-buckets")) for name in layout_dirs),
        } - {None}
        if len(bucket_counts) != 1:
            raise ValueError(
                f"Name one number of buckets: {folder} has {layout_dirs}, and {buckets} was given."
            )
        (buckets,) = bucket_counts
        self._spark, self._buckets = spark, buckets
        self._table = ExternalTable(spark, database, "receipts", _SCHEMA)
        self.name = self._table.name
        self._table.create(
            f"{folder}/receipts/{buckets}-buckets",
            folder,
            _BUCKETING_CLAUSE.format(buckets),
        )
        if layout_dirs:
            spark.catalog.recoverPartitions(self.name)

    def load(self, lines: DataFrame, load_id: int) -> None:
        """Load lines with a non-null ``receipt_id``, overwriting the partition for ``load_id``. Idempotent."""
        counts_df = (
            lines.filter(isnotnull("receipt_id"))
            .groupBy(_KEY_COLUMNS)
            .agg(count("*").alias("amount"))
        )
        # Repartitioning and bucketing use the same hash function, so each task writes one file.
        self._spark.sql(
            f"INSERT OVERWRITE {self.name} PARTITION (load = {load_id:d}) SELECT * FROM {{counted}}",
            counted=counts_df.repartition(self._buckets, "receipt_id"),
        )

    def read(self) -> DataFrame:
        """Return the aggregated lines, which can replace raw lines wherever baskets are built as sets."""
        return self._table.read().drop("load")
