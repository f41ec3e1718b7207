"""Command-line interface to list and run named queries, publish results and run streaming jobs."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll import session
from tillroll.jobs.publish import publish_all
from tillroll.operators.rules import label_pair_rules
from tillroll.plans import (
    baskets,
    ingest,
    publishing,
    quality,
    ratings,
    recommender,
    sales,
    streams,
)
from tillroll.plans.outputs import create_catalog_store, get_database_name
from tillroll.schemas import CATALOGUE_SCHEMA
from tillroll.sinks.publishing import PublishingRun
from tillroll.sinks.receipts import ReceiptTable
from tillroll.sinks.results import ALL_TABLES
from tillroll.sinks.stores import CassandraStore, Store
from tillroll.sources.deliveries import read_csv_folder, read_workbook_folder
from tillroll.sources.tables import RECEIPTS_TABLE_CONF_KEY, Tables
from tillroll.streaming.base import FolderJob
from tillroll.streaming.baskets import (
    PairRulesJob,
    ReceiptBasketsJob,
    ScanSuggestionsJob,
)
from tillroll.streaming.landing import ScanIngestionJob, ReceiptCsvIngestionJob
from tillroll.streaming.recommender import RecommenderRefreshJob
from tillroll.streaming.sales import (
    BusiestHoursJob,
    ShopHourlySalesJob,
    ShopRatings,
    TopProductsJob,
)
from tillroll.workspace import create_empty_df, scratch_scope

QUERY_MODULES = (
    publishing,
    ingest,
    quality,
    sales,
    ratings,
    recommender,
    baskets,
    streams,
)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and name[0] != "_"
    }


def _scan_suggestions(data: Tables, output: str) -> FolderJob:
    rules_df = label_pair_rules(data.lines, data.catalogue)
    return ScanSuggestionsJob(data.spark, output, rules_df, data.catalogue)


def _recommender_refresh(data: Tables, output: str) -> FolderJob:
    job = RecommenderRefreshJob(data.spark, output)
    job.train(data.lines)
    return job


STREAM_JOBS: dict[str, Callable[[Tables, str], FolderJob]] = {
    "receipt_folder": lambda data, output: ReceiptCsvIngestionJob(data.spark, output),
    "line_landing": lambda data, output: ScanIngestionJob(data.spark, output),
    "top_products": lambda data, output: TopProductsJob(
        data.spark, output, data.catalogue
    ),
    "busiest_hours": lambda data, output: BusiestHoursJob(data.spark, output),
    "shop_ratings": lambda data, output: ShopRatings(data.spark, output),
    "shop_hourly_sales": lambda data, output: ShopHourlySalesJob(data.spark, output),
    "receipt_baskets": lambda data, output: ReceiptBasketsJob(
        data.spark, output, data.catalogue
    ),
    "pair_rules": lambda data, output: PairRulesJob(data.spark, output, data.catalogue),
    "scan_suggestions": _scan_suggestions,
    "recommender_refresh": _recommender_refresh,
}


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    query = get_named_queries()[options.name]
    accepts_output = "output" in inspect.signature(query).parameters
    conf_overrides = {}
    if options.bucketed:
        conf_overrides[RECEIPTS_TABLE_CONF_KEY] = ReceiptTable(
            spark, get_database_name(options.bucketed), options.bucketed
        ).name
    with session.overriding(spark, conf_overrides):
        result_df = query(
            spark,
            options.data,
            **({"output": options.output} if accepts_output else {}),
        )
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(options.rows, truncate=60)


def _bucket(spark: SparkSession, options: argparse.Namespace) -> None:
    receipt_table = ReceiptTable(
        spark, get_database_name(options.output), options.output, options.buckets
    )
    receipt_table.load(Tables(spark, options.data).lines, options.load)


def _create_store(spark: SparkSession, options: argparse.Namespace) -> Store | None:
    if options.database:
        return create_catalog_store(spark, options.output, options.database)
    return CassandraStore(spark, options.keyspace) if options.keyspace else None


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    run = PublishingRun(
        spark, options.output, options.run_id, _create_store(spark, options)
    )
    print(f"Run id: {run.run_id}", flush=True)
    catalogue_df = (
        Tables(spark, options.data).catalogue
        if options.data
        else create_empty_df(spark, CATALOGUE_SCHEMA)
    )
    counts_df = publish_all(
        run,
        options.receipts,
        read_workbook_folder(spark, options.workbooks),
        catalogue_df,
        read_csv_folder(spark, options.catalogue_exports),
    )
    counts_df.show(truncate=False)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    job = STREAM_JOBS[options.name](Tables(spark, options.data), options.output)
    if options.database:
        job.store = create_catalog_store(spark, options.output, options.database)
    job.start(options.inbox, options.every).awaitTermination()
    job.result().show(truncate=60)


def _cql(spark: SparkSession, options: argparse.Namespace) -> None:
    for table in ALL_TABLES:
        print(CassandraStore(spark, options.keyspace).definition(table))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillroll", description="Point-of-sale analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the named queries")

    query_parser = subparsers.add_parser("query", help="run a named query")
    query_parser.set_defaults(action=_query)
    query_parser.add_argument("name", choices=get_named_queries(), metavar="NAME")
    query_parser.add_argument("--data", required=True, help="folder of input tables")
    query_parser.add_argument(
        "--output", help="folder for the tables that the query publishes"
    )
    query_parser.add_argument(
        "--save", help="new folder for the result as Parquet; otherwise it is shown"
    )
    query_parser.add_argument(
        "--bucketed",
        help="output of the bucket command, to build baskets without a shuffle",
    )
    query_parser.add_argument("--rows", type=int, default=20, help="rows to show")

    bucket_parser = subparsers.add_parser(
        "bucket", help="store the lines bucketed by receipt, for basket queries"
    )
    bucket_parser.set_defaults(action=_bucket)
    bucket_parser.add_argument("--data", required=True, help="folder of input tables")
    bucket_parser.add_argument(
        "--output", required=True, help="folder for the bucketed table"
    )
    bucket_parser.add_argument(
        "--buckets",
        type=int,
        help="for a new table: one per gigabyte that it will have",
    )
    bucket_parser.add_argument(
        "--load",
        type=int,
        default=0,
        help="number of this load; a used one is replaced",
    )

    publish_parser = subparsers.add_parser(
        "publish", help="publish all results from folders of files"
    )
    publish_parser.set_defaults(action=_publish)
    publish_parser.add_argument(
        "--receipts", required=True, help="folder of receipt CSV files"
    )
    publish_parser.add_argument(
        "--workbooks", required=True, help="folder of receipt workbooks"
    )
    publish_parser.add_argument(
        "--catalogue-exports", required=True, help="folder of catalogue CSV files"
    )
    publish_parser.add_argument(
        "--data", help="folder with the catalogue table that the exports update"
    )
    publish_parser.add_argument(
        "--output", required=True, help="folder for tables, reports and rejects"
    )
    publish_parser.add_argument("--run-id", help="id of a stopped run to resume")
    store_group = publish_parser.add_mutually_exclusive_group()
    store_group.add_argument(
        "--database", help="publish the tables to this database of Spark's catalog"
    )
    store_group.add_argument(
        "--keyspace", help="publish the tables to this Cassandra keyspace"
    )

    stream_parser = subparsers.add_parser(
        "stream", help="run a streaming job on a folder"
    )
    stream_parser.set_defaults(action=_stream)
    stream_parser.add_argument("name", choices=STREAM_JOBS)
    stream_parser.add_argument(
        "--inbox", required=True, help="folder in which files arrive"
    )
    stream_parser.add_argument(
        "--output", required=True, help="folder for the job's tables and checkpoint"
    )
    stream_parser.add_argument(
        "--data", default=".", help="folder with the catalogue and past lines"
    )
    stream_parser.add_argument(
        "--database", help="catalog database for the tables that each batch replaces"
    )
    stream_parser.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )

    cql_parser = subparsers.add_parser(
        "cql", help="print the CQL that creates the result tables"
    )
    cql_parser.set_defaults(action=_cql)
    cql_parser.add_argument("keyspace")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in get_named_queries().items():
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    spark = session.builder().getOrCreate()
    with scratch_scope(spark):
        options.action(spark, options)
