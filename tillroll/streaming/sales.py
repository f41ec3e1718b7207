"""Streaming jobs that update the sales reports and ratings from running counts in the state store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, isnotnull, isnull

from tillroll.functions.receipts import is_late, period_number, start_of_period
from tillroll.operators import sales
from tillroll.operators.joins import union_all
from tillroll.operators.quality import is_key_missing
from tillroll.operators.ratings import ratings_from_counts
from tillroll.sinks.incremental import NUM_BUCKETS, AppendTable, hash_bucket_partition
from tillroll.sinks.results import BUSIEST_HOURS, TOP_PRODUCTS
from tillroll.sinks.stores import Store
from tillroll.streaming.base import ScanFeedJob, deduplicate_scans
from tillroll.workspace import run_concurrently


class TopProductsJob(ScanFeedJob):
    """Upsert per-product sales totals into ``product_counts`` and overwrite ``top10products``."""

    columns = ("scan_id", "product_id")
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        catalogue: DataFrame,
        store: Store | None = None,
    ):
        super().__init__(spark, output, store)
        self._catalogue = catalogue
        self.counts = self.current_table(
            "product_counts", "product_id bigint, amount bigint", "product_id"
        )

    def changes(self, feed_df: DataFrame) -> DataFrame:
        return sales.count_lines_by(deduplicate_scans(feed_df), "product_id")

    def write(self, changes_df: DataFrame, batch_id: int) -> None:
        self.counts.upsert(changes_df)
        best_sellers_df = sales.best_sellers(self.counts.read(), self._catalogue)
        self.store.replace(
            TOP_PRODUCTS, sales.format_best_seller_report(best_sellers_df)
        )

    def result(self) -> DataFrame:
        return self.replaced_table(TOP_PRODUCTS)


class BusiestHoursJob(ScanFeedJob):
    """Upsert each batch's updated hourly counts into ``busiesthourofday``."""

    columns = ("scan_id", "receipt_time")
    output_mode = "update"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.hours = self.current_table(
            BUSIEST_HOURS.name, BUSIEST_HOURS.schema, BUSIEST_HOURS.key
        )

    def changes(self, feed_df: DataFrame) -> DataFrame:
        return sales.count_lines_per_hour(deduplicate_scans(feed_df))

    def write(self, changes_df: DataFrame, batch_id: int) -> None:
        self.hours.upsert(changes_df.filter(~is_key_missing("hour")))

    def result(self) -> DataFrame:
        return self.hours.read()


class ShopRatings(ScanFeedJob):
    """Maintain ``shop_ratings``, rewriting only the hash buckets that contain shops with new sales."""

    columns = ("scan_id", "shop", "product_id")
    output_mode = "update"

    def __init__(self, spark: SparkSession, output: str, buckets: int = NUM_BUCKETS):
        super().__init__(spark, output)
        self.ratings = self.current_table(
            "shop_ratings",
            "shop string, product_id bigint, shop_id int, amount bigint, rating double",
            "shop",
            "product_id",
            partition=hash_bucket_partition("shop", buckets=buckets),
        )

    def changes(self, feed_df: DataFrame) -> DataFrame:
        return sales.count_lines_by(deduplicate_scans(feed_df), "shop", "product_id")

    def write(self, changes_df: DataFrame, batch_id: int) -> None:
        # One sale changes every product's share of that shop's sales. Totals only increase, so the max is the latest.
        affected_buckets = self.ratings.partitions_of(changes_df)
        totals_df = (
            self.ratings.read(affected_buckets)
            .select(changes_df.columns)
            .union(changes_df)
        )
        latest_counts_df = totals_df.groupBy("shop", "product_id").agg(
            F.max("amount").alias("amount")
        )
        self.ratings.overwrite(ratings_from_counts(latest_counts_df), affected_buckets)

    def result(self) -> DataFrame:
        return self.ratings.read()


class ShopHourlySalesJob(ScanFeedJob):
    """Count on-time and late scans per shop and hour of sale in ``shop_hourly_sales``, partitioned by day.

    Lateness depends on the scan itself rather than on processing time, so hourly windows are never finalized.
    Scans with a null ``shop`` or ``sold_at`` go to ``unplaced_scans``.
    """

    columns = ("scan_id", "sent_at", "shop", "sold_at")
    output_mode = "update"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.hours = self.current_table(
            "shop_hourly_sales",
            "shop string, hour_start timestamp_ntz, amount bigint, late_amount bigint",
            "shop",
            "hour_start",
            partition=("period", period_number("hour_start", 24)),
        )
        self.unplaced = AppendTable(
            spark, self.table_folder("unplaced_scans"), self.scan_schema
        )

    def changes(self, feed_df: DataFrame) -> DataFrame:
        has_shop_and_time = isnotnull("shop") & isnotnull("sold_at")
        hourly_counts_df = (
            deduplicate_scans(feed_df.filter(has_shop_and_time))
            .groupBy("shop", start_of_period("sold_at", 60).alias("hour_start"))
            .agg(
                count_if(~is_late()).alias("amount"),
                count_if(is_late()).alias("late_amount"),
            )
        )
        return union_all(
            [hourly_counts_df, deduplicate_scans(feed_df.filter(~has_shop_and_time))]
        )

    def write(self, changes_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            [
                lambda: self.hours.upsert(changes_df.filter(isnull("scan_id"))),
                lambda: self.unplaced.append(
                    changes_df.filter(isnotnull("scan_id")), batch_id
                ),
            ],
        )

    def result(self) -> DataFrame:
        return self.hours.read()
