"""The sales, basket and stocking publishing jobs, and an end-to-end job that runs all three from raw deliveries.

``receipt_files`` is either a DataFrame of delivered CSV files or the path to a directory of them.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame

from tillroll.jobs.catalogue_updates import update_catalogue
from tillroll.jobs.ingest import ingest_csv, ingest_csv_folder, ingest_workbooks
from tillroll.operators import rules, sales, stocking
from tillroll.operators.baskets import label_baskets
from tillroll.operators.itemsets import MIN_SUPPORT, mine_frequent_itemsets
from tillroll.sinks.publishing import PublishingRun
from tillroll.sinks.results import (
    ALL_TABLES,
    BASKET_TABLES,
    SALES_TABLES,
    STOCKING_TABLES,
)
from tillroll.workspace import materialize, run_concurrently

log = logging.getLogger(__name__)


def sales_results(lines: DataFrame, catalogue: DataFrame) -> list[DataFrame]:
    """Build the results for ``SALES_TABLES``. The product ranking is computed once and shared by two of them."""
    counts = sales.count_lines_by(lines, "product_id")
    ranking = materialize(sales.best_sellers(counts, catalogue), "best-sellers")
    return [
        sales.format_best_seller_report(ranking),
        sales.count_lines_per_hour(lines),
        sales.rank_best_seller_categories(ranking),
    ]


def basket_results(
    lines: DataFrame,
    catalogue: DataFrame,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = 0.0,
) -> list[DataFrame]:
    """Build the results for ``BASKET_TABLES``, mining the frequent itemsets only once."""
    itemsets = mine_frequent_itemsets(
        label_baskets(lines, catalogue), min_support
    ).as_lists()
    association_rules = rules.generate_association_rules(
        itemsets, min_confidence=min_confidence
    )
    return run_concurrently(
        lines.sparkSession,
        [
            partial(rules.numbered_itemsets, itemsets),
            partial(rules.numbered_rules, association_rules),
        ],
    )


def report_error(recommender: stocking.Recommender, run: PublishingRun) -> None:
    """Write the model's training and held-out error to the run directory, and log the held-out error."""
    path = f"{run.output}/runs/{run.run_id}/recommender_error"
    errors = recommender.errors()
    errors.write.json(path, mode="overwrite")
    metrics = run.spark.read.json(path, schema=errors.schema).first()
    log.info(
        "Held-out root-mean-square error: %s over %d ratings",
        metrics.test_rmse,
        metrics.test_rows,
    )


def build_stocking_results(lines: DataFrame, run: PublishingRun) -> list[DataFrame]:
    """Build the results for ``STOCKING_TABLES`` from a single model, and report its error metrics."""
    recommender = stocking.Recommender(lines)
    model = recommender.model
    *recommendations, _ = run_concurrently(
        run.spark,
        [
            partial(stocking.shop_lists, model),
            partial(stocking.product_lists, model),
            partial(report_error, recommender, run),
        ],
    )
    return recommendations


def stage_reports(run: PublishingRun, lines: DataFrame, catalogue: DataFrame) -> None:
    """Stage the sales reports and the market basket analysis concurrently from the same lines."""
    run_concurrently(
        run.spark,
        [
            partial(run.stage, SALES_TABLES, partial(sales_results, lines, catalogue)),
            partial(
                run.stage, BASKET_TABLES, partial(basket_results, lines, catalogue)
            ),
        ],
    )


def publish_reports(run: PublishingRun, lines: DataFrame, catalogue: DataFrame) -> None:
    """Publish the sales reports and the market basket analysis for already ingested lines."""
    stage_reports(run, lines, catalogue)
    run.publish(SALES_TABLES + BASKET_TABLES)


def _ingest_csv_lines(run: PublishingRun, receipt_files: DataFrame | str) -> DataFrame:
    if isinstance(receipt_files, str):
        return ingest_csv_folder(run.spark, receipt_files, run.output).accepted
    return ingest_csv(receipt_files, run.output).accepted


def publish_sales(
    run: PublishingRun, receipt_files: DataFrame | str, catalogue: DataFrame
) -> None:
    """Ingest delivered CSV files and publish the best sellers, busiest hours and top categories."""
    run.stage(
        SALES_TABLES,
        lambda: sales_results(_ingest_csv_lines(run, receipt_files), catalogue),
    )
    run.publish(SALES_TABLES)


def publish_baskets(
    run: PublishingRun, receipt_files: DataFrame | str, catalogue: DataFrame
) -> None:
    """Ingest delivered CSV files and publish the frequent itemsets and association rules."""
    run.stage(
        BASKET_TABLES,
        lambda: basket_results(_ingest_csv_lines(run, receipt_files), catalogue),
    )
    run.publish(BASKET_TABLES)


def _stage_stocking(run: PublishingRun, workbooks: DataFrame) -> None:
    run.stage(
        STOCKING_TABLES,
        lambda: build_stocking_results(
            ingest_workbooks(workbooks, run.output).accepted, run
        ),
    )


def publish_stocking(run: PublishingRun, workbooks: DataFrame) -> None:
    """Ingest delivered workbooks and publish the stocking recommendations per shop and per product."""
    _stage_stocking(run, workbooks)
    run.publish(STOCKING_TABLES)


def publish_all(
    run: PublishingRun,
    receipt_files: DataFrame | str,
    workbooks: DataFrame,
    catalogue: DataFrame,
    catalogue_files: DataFrame,
) -> DataFrame:
    """Publish all seven tables and five reports, and return their row counts.

    Workbooks feed the recommender and CSV files feed the rest. No table is replaced until every
    result is staged and validated, and a resumed run does not reread the input of staged results.
    """

    def stage_from_csv() -> None:
        if run.has_staged(SALES_TABLES + BASKET_TABLES):
            return
        lines, current_catalogue = run_concurrently(
            run.spark,
            [
                partial(_ingest_csv_lines, run, receipt_files),
                partial(update_catalogue, catalogue, catalogue_files, run.output),
            ],
        )
        stage_reports(run, lines, current_catalogue)

    run_concurrently(
        run.spark, [partial(_stage_stocking, run, workbooks), stage_from_csv]
    )
    run.publish(ALL_TABLES)
    return run.row_counts(ALL_TABLES)
