"""End-to-end jobs from delivered files to published tables. Each reads back and returns its output."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tillroll.jobs import exports, publish
from tillroll.operators.baskets import label_baskets
from tillroll.operators.changes import diff_snapshots
from tillroll.operators.joins import union_all
from tillroll.operators.months import split_off_latest_month, exclude_latest_month
from tillroll.operators.sales import count_lines_by
from tillroll.plans.outputs import (
    create_catalog_store,
    create_publishing_run,
    resolve_output_folder,
    publish_result,
)
from tillroll.sinks import results
from tillroll.sinks.publishing import PublishingRun
from tillroll.sinks.results import ResultTable
from tillroll.sources.tables import Tables

PRODUCT_COUNTS = ResultTable(
    "product_counts", "product_id bigint, amount bigint", "product_id"
)


def _read_with_table_name(
    run: PublishingRun, table: ResultTable, name_col: str, *columns
) -> DataFrame:
    return run.published(table).select(lit(table.name).alias(name_col), *columns)


def publish_all_results(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish all seven tables and five reports from raw deliveries, and return counts of what was written.

    Each table is replaced atomically in the Spark catalog, so readers see either its old or its new rows.
    """
    tables = Tables(spark, data_dir)
    output = resolve_output_folder(spark, output)
    return publish.publish_all(
        PublishingRun(spark, output, store=create_catalog_store(spark, output)),
        tables.receipt_files,
        tables.receipt_workbooks,
        tables.catalogue,
        tables.catalogue_files,
    )


def publish_rerun_after_stop(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Simulate failure recovery to show that an interrupted run can resume without leaving stale data.

    Last month's snapshot is published first. The run over all lines is interrupted after its first table
    and resumed with the same run ID. Returns each final table's row count and total.
    """
    tables = Tables(spark, data_dir)
    output = resolve_output_folder(spark, output)
    lines, catalogue = tables.lines, tables.catalogue
    target_tables = results.SALES_TABLES + results.BASKET_TABLES

    publish.publish_reports(
        PublishingRun(spark, output), exclude_latest_month(lines), catalogue
    )

    interrupted_run = PublishingRun(spark, output)
    publish.stage_reports(interrupted_run, lines, catalogue)
    interrupted_run.check(target_tables)
    interrupted_run.replace(target_tables[:1])

    resumed_run = PublishingRun(spark, output, interrupted_run.run_id)
    publish.publish_reports(resumed_run, lines, catalogue)

    def summarize_table(table: ResultTable) -> DataFrame:
        df = resumed_run.published(table)
        measures = [name for name in ("amount", "freq") if name in df.columns]
        return df.agg(
            lit(table.name).alias("table_name"),
            count("*").alias("table_rows"),
            *[coalesce(F.sum(name), lit(0)).alias("total") for name in measures],
        )

    return union_all([summarize_table(table) for table in target_tables])


def stocking_job_from_workbooks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish both recommendation tables from the receipt workbooks, using a single model."""
    run = create_publishing_run(spark, output)
    publish.publish_stocking(run, Tables(spark, data_dir).receipt_workbooks)
    shops = _read_with_table_name(
        run, results.SHOP_LISTS, "table_name", col("shop_id").cast("bigint"), "products"
    )
    products = _read_with_table_name(
        run, results.PRODUCT_LISTS, "table_name", "product_id", "shops"
    )
    return shops.union(products).toDF("table_name", "id", "recommendations")


def sales_reports_job_from_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the best-seller, busiest-hour and top-category reports from the receipt CSV files."""
    tables = Tables(spark, data_dir)
    run = create_publishing_run(spark, output)
    publish.publish_sales(run, tables.receipt_files, tables.catalogue)
    return union_all(
        [
            _read_with_table_name(run, table, "report", "*").withColumnRenamed(
                table.key, "entry"
            )
            for table in results.SALES_TABLES
        ]
    )


def market_basket_job_from_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish frequent label itemsets and their association rules from the receipt CSV files."""
    tables = Tables(spark, data_dir)
    run = create_publishing_run(spark, output)
    publish.publish_baskets(run, tables.receipt_files, tables.catalogue)
    itemsets = _read_with_table_name(
        run, results.ITEMSETS, "table_name", "items", "freq"
    )
    rules = _read_with_table_name(
        run,
        results.RULES,
        "table_name",
        col("antecedent").alias("items"),
        col("consequent")[0].alias("consequent"),
        "confidence",
        "lift",
    )
    return union_all([itemsets, rules]).select(
        "table_name", "items", "consequent", "freq", "confidence", "lift"
    )


def keyed_table_reload(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load a table with all-time product counts, then overwrite it with only the latest month's counts.

    The table is in the Spark catalog, so readers never see it empty between loads.
    """
    lines = Tables(spark, data_dir).lines
    output = resolve_output_folder(spark, output)
    _, latest_month_lines = split_off_latest_month(lines)
    for snapshot in (lines, latest_month_lines):
        run = PublishingRun(spark, output, store=create_catalog_store(spark, output))
        publish_result(run, PRODUCT_COUNTS, count_lines_by(snapshot, "product_id"))
    return run.published(PRODUCT_COUNTS)


def published_report_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the dashboard report rows that the latest month adds, removes or updates.

    The sales reports are published without that month and then with it, and the two versions are compared.
    """
    tables = Tables(spark, data_dir)
    output = resolve_output_folder(spark, output)
    store = create_catalog_store(spark, output)
    for lines in (exclude_latest_month(tables.lines), tables.lines):
        run = PublishingRun(spark, output, store=store)
        run.stage(
            results.SALES_TABLES,
            partial(publish.sales_results, lines, tables.catalogue),
        )
        run.publish(results.SALES_TABLES)

    def diff_latest_versions(table: ResultTable) -> DataFrame:
        diff = diff_snapshots(
            store.read(table, store.versions(table)[-2]), store.read(table), table.key
        )
        return diff.withColumnRenamed(table.key, "entry").withColumn(
            "report", lit(table.name)
        )

    changes = union_all([diff_latest_versions(table) for table in results.SALES_TABLES])
    return changes.select("report", "entry", "change", "previous_amount", "amount")


def basket_csv_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each basket as a CSV record whose values round-trip without loss."""
    tables = Tables(spark, data_dir)
    baskets = label_baskets(tables.lines, tables.catalogue)
    return exports.export_baskets(baskets, resolve_output_folder(spark, output))


def enriched_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the lines of catalogued products, enriched with shop number, hour and categories."""
    tables = Tables(spark, data_dir)
    enriched = exports.store_enriched_lines(
        tables.lines, tables.catalogue, resolve_output_folder(spark, output)
    )
    return enriched.drop("month")
