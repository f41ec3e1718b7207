"""Queries that replay archived data through a streaming job and return the job's final table.

The archive is replayed in chunks, and the job is stopped and restarted between them. To run a job
on a live directory instead, instantiate it from ``tillroll.streaming`` and call ``start``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.rules import label_pair_rules
from tillroll.plans.outputs import resolve_output_folder
from tillroll.sources.deliveries import deduplicate_deliveries
from tillroll.sources.tables import Tables
from tillroll.streaming.baskets import (
    PairRulesJob,
    ReceiptBasketsJob,
    ScanSuggestionsJob,
)
from tillroll.streaming.landing import ScanIngestionJob, ReceiptCsvIngestionJob
from tillroll.streaming.recommender import RecommenderRefreshJob
from tillroll.streaming.replay import replay_feed, replay_files
from tillroll.streaming.sales import (
    BusiestHoursJob,
    ShopHourlySalesJob,
    ShopRatings,
    TopProductsJob,
)


def stream_receipt_folder(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest receipt CSV files from a watched directory and count the lines per file."""
    files = deduplicate_deliveries(Tables(spark, data_dir).receipt_files)
    return replay_files(
        files,
        ReceiptCsvIngestionJob(spark, resolve_output_folder(spark, output)),
        parts=3,
    )


def stream_line_landing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest each scan from the point-of-sale feed exactly once, flagging late arrivals."""
    job = ScanIngestionJob(spark, resolve_output_folder(spark, output))
    return replay_feed(Tables(spark, data_dir).line_feed, job, parts=3)


def stream_top_products(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the top ten catalogued products by sales."""
    tables = Tables(spark, data_dir)
    job = TopProductsJob(spark, resolve_output_folder(spark, output), tables.catalogue)
    return replay_feed(tables.line_feed, job)


def stream_busiest_hours(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update scan counts per hour of the receipt time."""
    job = BusiestHoursJob(spark, resolve_output_folder(spark, output))
    return replay_feed(Tables(spark, data_dir).line_feed, job)


def stream_shop_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each product's share of each shop label's scans."""
    job = ShopRatings(spark, resolve_output_folder(spark, output))
    return replay_feed(Tables(spark, data_dir).line_feed, job)


def stream_shop_hourly_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count on-time and late scans separately per shop label and event-time hour."""
    job = ShopHourlySalesJob(spark, resolve_output_folder(spark, output))
    return replay_feed(Tables(spark, data_dir).line_feed, job)


def stream_receipt_baskets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionise scans into baskets with a ten-minute inactivity gap."""
    tables = Tables(spark, data_dir)
    job = ReceiptBasketsJob(
        spark, resolve_output_folder(spark, output), tables.catalogue
    )
    return replay_feed(tables.line_feed, job)


def stream_pair_rules(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update association rules for label pairs, even when a receipt spans micro-batches."""
    tables = Tables(spark, data_dir)
    job = PairRulesJob(spark, resolve_output_folder(spark, output), tables.catalogue)
    return replay_feed(tables.line_feed, job)


def stream_scan_suggestions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Suggest a cross-sell label for each scan, using association rules mined from historical receipts."""
    tables = Tables(spark, data_dir)
    rules = label_pair_rules(tables.lines, tables.catalogue)
    job = ScanSuggestionsJob(
        spark, resolve_output_folder(spark, output), rules, tables.catalogue
    )
    return replay_feed(tables.line_feed, job)


def stream_recommender_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train once on historical lines, then update the model and shop recommendations as scans arrive."""
    tables = Tables(spark, data_dir)
    job = RecommenderRefreshJob(spark, resolve_output_folder(spark, output))
    job.train(tables.lines)
    return replay_feed(tables.line_feed, job)
