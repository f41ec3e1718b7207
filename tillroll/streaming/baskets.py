"""Streaming jobs that build baskets from individual scans and maintain or apply association rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    size,
    to_json,
)

from tillroll.functions.receipts import is_late, period_number
from tillroll.operators.cross_selling import find_companion_labels
from tillroll.operators.itemsets import MIN_SUPPORT, meets_min_support
from tillroll.operators.joins import attach, union_all
from tillroll.operators.rules import pair_rules
from tillroll.operators.subsets import generate_added_subsets
from tillroll.sinks.incremental import AppendTable
from tillroll.sinks.results import PAIR_RULES
from tillroll.sinks.stores import Store
from tillroll.streaming.base import STATE_STORE_CONFIG, ScanFeedJob, deduplicate_scans
from tillroll.streaming.receipt_state import (
    STATE_ROWS,
    sessionize_baskets,
    track_basket_additions,
)
from tillroll.workspace import materialize, run_concurrently


class ReceiptBasketsJob(ScanFeedJob):
    """Maintain ``receipt_baskets`` by sessionizing scans with a ten-minute inactivity gap.

    The table is partitioned by basket start time into periods of ``partition_hours``, so a batch rewrites
    the current period but not historical ones. Scans sent over two hours late go to ``late_scans``.
    Receipts are hashed into ``state_rows`` state store rows; this value must never change.
    """

    columns = ("scan_id", "sent_at", "shop", "receipt_id", "product_id", "sold_at")
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        catalogue: DataFrame,
        partition_hours: int = 24,
        state_rows: int = STATE_ROWS,
    ):
        super().__init__(spark, output)
        self._catalogue = catalogue
        self._state_rows = state_rows
        self.baskets = self.current_table(
            "receipt_baskets",
            "shop string, receipt_id string, first_sold_at timestamp_ntz, "
            "last_sold_at timestamp_ntz, line_count bigint, items array<string>",
            "shop",
            "receipt_id",
            "first_sold_at",
            partition=("period", period_number("first_sold_at", partition_hours)),
        )
        self.late = AppendTable(
            spark, self.table_folder("late_scans"), self.scan_schema
        )

    def changes(self, feed_df: DataFrame) -> DataFrame:
        on_time_df = deduplicate_scans(feed_df.filter(~is_late()))
        late_df = deduplicate_scans(feed_df.filter(is_late()))
        return union_all(
            [sessionize_baskets(on_time_df, self._catalogue, self._state_rows), late_df]
        )

    def write(self, changes_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            [
                lambda: self.baskets.upsert(
                    changes_df.filter(isnull("scan_id")), col("merged_away")
                ),
                lambda: self.late.append(
                    changes_df.filter(isnotnull("scan_id")), batch_id
                ),
            ],
        )

    def result(self) -> DataFrame:
        return self.baskets.read()


class PairRulesJob(ScanFeedJob):
    """Overwrite ``pair_rules`` from running counts of baskets, labels and label pairs.

    When a basket grows, only itemsets containing a new label are counted. Each new basket changes the lift
    of every rule, so every batch emits all counts; their number is bounded by the catalogue's labels.
    Receipts are hashed into ``state_rows`` state store rows; this value must never change.
    """

    columns = ("receipt_id", "product_id")
    output_mode = "complete"
    # Spark rejects chained stateful operators because the first may emit late rows. With no watermark, it cannot.
    stream_settings = STATE_STORE_CONFIG | {
        "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false"
    }

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        catalogue: DataFrame,
        min_support: float = MIN_SUPPORT,
        store: Store | None = None,
        state_rows: int = STATE_ROWS,
    ):
        super().__init__(spark, output, store)
        self._catalogue = catalogue
        self._min_support = min_support
        self._state_rows = state_rows

    def changes(self, feed_df: DataFrame) -> DataFrame:
        new_itemsets_df = generate_added_subsets(
            track_basket_additions(feed_df, self._catalogue, self._state_rows)
        )
        return new_itemsets_df.groupBy("items").agg(count("*").alias("freq"))

    def write(self, changes_df: DataFrame, batch_id: int) -> None:
        basket_count = (
            changes_df.filter(size("items") == 0).agg(F.sum("freq")).first()[0]
        )
        counts_df = changes_df.withColumn("baskets", lit(basket_count).cast("bigint"))
        rules_df = pair_rules(
            counts_df.filter(
                meets_min_support(col("freq"), col("baskets"), self._min_support)
            )
        )
        rule_columns = ["antecedent", "consequent"]
        rule_key = to_json(array(rule_columns)).alias("rule")
        self.store.replace(
            PAIR_RULES,
            rules_df.select(rule_key, *rule_columns, "freq", "confidence", "lift"),
        )

    def result(self) -> DataFrame:
        return self.replaced_table(PAIR_RULES).drop("rule")


class ScanSuggestionsJob(ScanFeedJob):
    """Append a cross-sell suggestion for each scan to ``scan_suggestions``, using static label-pair rules.

    The best rule depends only on the product, so it is precomputed and each scan needs a single lookup.
    """

    columns = ("scan_id", "product_id")

    def __init__(
        self, spark: SparkSession, output: str, rules: DataFrame, catalogue: DataFrame
    ):
        super().__init__(spark, output)
        self._companions = materialize(
            find_companion_labels(rules, catalogue), "companions"
        )
        self._suggestions = AppendTable(
            spark,
            self.table_folder("scan_suggestions"),
            "scan_id bigint, antecedent string, consequent string, confidence double",
        )

    def changes(self, feed_df: DataFrame) -> DataFrame:
        return deduplicate_scans(feed_df)

    def write(self, changes_df: DataFrame, batch_id: int) -> None:
        self._suggestions.append(
            attach(changes_df, self._companions, "product_id"), batch_id
        )

    def result(self) -> DataFrame:
        return self._suggestions.read().drop("batch")
