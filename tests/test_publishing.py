from __future__ import annotations

import csv
import json
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import lit, raise_error

from tests.support import (
    make_catalogue_df,
    make_df,
    normalize_rows,
    make_lines_df,
    collect_rows,
    run_sql,
)
from tillroll.jobs import publish
from tillroll.jobs.ingest import ingest_workbooks
from tillroll.operators.ratings import (
    compute_shares_with_shop_id,
    with_train_test_split,
)
from tillroll.operators.stored_lists import read_published_entries
from tillroll.plans import publishing, publishing_sql
from tillroll.sinks import results
from tillroll.sinks.publishing import PublishingRun, ResultValidationError
from tillroll.sinks.stores import CassandraStore, ParquetStore
from tillroll.sources.tables import Tables

HOURS = results.BUSIEST_HOURS
RULES = results.RULES


def publish_rows(spark, output_dir, rows_by_table):
    run = PublishingRun(spark, str(output_dir))
    tables = list(rows_by_table)
    run.stage(
        tables, lambda: [make_df(spark, rows_by_table[t], t.schema) for t in tables]
    )
    run.publish(tables)
    return run


def read_report_rows(output_dir, table):
    (report_path,) = Path(output_dir, "reports", f"{table.name}.csv").glob("*.csv")
    with report_path.open(newline="", encoding="utf-8") as report_file:
        return list(csv.reader(report_file))


def test_rows_with_missing_key_are_reported_but_excluded_from_table(spark, tmp_path):
    run = publish_rows(
        spark, tmp_path, {HOURS: [("7", 3), (None, 1), ("", 2), (" 9", 8)]}
    )
    assert collect_rows(run.published(HOURS)) == [(" 9", 8), ("7", 3)]
    assert collect_rows(run.rejected(HOURS)) == normalize_rows([(None, 1), ("", 2)])
    header, *records = read_report_rows(tmp_path, HOURS)
    assert header == ["hour", "amount"]
    assert records == [[" 9", "8"], ["7", "3"], ["", "2"], ["", "1"]]
    assert collect_rows(run.row_counts([HOURS])) == [(HOURS.name, 2, 2, 4)]


def test_new_run_overwrites_all_previous_output(spark, tmp_path):
    publish_rows(spark, tmp_path, {HOURS: [("7", 3), (None, 1)]})
    run = publish_rows(spark, tmp_path, {HOURS: []})
    assert collect_rows(run.row_counts([HOURS])) == [(HOURS.name, 0, 0, 0)]
    assert read_report_rows(tmp_path, HOURS) == [["hour", "amount"]]


def test_arrays_are_concatenated_in_reports_and_preserved_in_tables(spark, tmp_path):
    rule = (("Fruit, veg", 'two\n"lines"'), ("Bułka",), 0.5, 2.0, 0)
    run = publish_rows(spark, tmp_path, {RULES: [rule]})
    assert collect_rows(run.published(RULES)) == [rule]
    assert read_report_rows(tmp_path, RULES)[1:] == [
        ['Fruit, veg,two\n"lines"', "Bułka", "0.5", "2.0", "0"]
    ]
    assert collect_rows(run.row_counts([RULES])) == [(RULES.name, 1, 0, 1)]


def test_single_column_report_preserves_blank_rows(spark, tmp_path):
    table = results.TOP_CATEGORIES
    run = publish_rows(spark, tmp_path, {table: [("",), (" ",), ("#1",)]})
    assert collect_rows(run.row_counts([table])) == [(table.name, 2, 1, 3)]


def test_one_invalid_result_blocks_publishing_of_all_tables(spark, tmp_path):
    first_run = publish_rows(spark, tmp_path, {HOURS: [("7", 3)]})
    with pytest.raises(ResultValidationError, match="has the key 'Beer' 2 times"):
        publish_rows(
            spark,
            tmp_path,
            {HOURS: [("8", 1)], results.TOP_CATEGORIES: [("Beer",), ("Beer",)]},
        )
    with pytest.raises(
        ResultValidationError, match="takes struct<hour:string,amount:bigint>"
    ):
        PublishingRun(spark, str(tmp_path)).stage(
            [HOURS], lambda: [make_df(spark, [], "hour int, amount int")]
        )
    assert collect_rows(first_run.published(HOURS)) == [("7", 3)]


def test_publishing_resumes_after_crash_without_rereading_input(
    spark, odd_dir, tmp_path
):
    tables = Tables(spark, odd_dir)
    output_dir = str(tmp_path)
    input_dfs = [
        tables.receipt_files,
        tables.receipt_workbooks,
        tables.catalogue,
        tables.catalogue_files,
    ]

    class FailingStore(ParquetStore):
        def replace(self, table, df):
            if table == RULES:
                df = df.withColumn("id", raise_error(lit("lost the store")))
            super().replace(table, df)

    with pytest.raises(Exception, match="lost the store"):
        failing_store = FailingStore(spark, f"{output_dir}/tables")
        publish.publish_all(
            PublishingRun(spark, output_dir, "monday", failing_store), *input_dfs
        )
    unreadable_dfs = [
        df.filter(raise_error(lit("read again")).isNull()) for df in input_dfs
    ]
    counts_df = publish.publish_all(
        PublishingRun(spark, output_dir, "monday"), *unreadable_dfs
    )
    assert collect_rows(counts_df) == expected_counts(spark, odd_dir, tmp_path)

    (error_file,) = Path(output_dir, "runs", "monday", "recommender_error").glob(
        "*.json"
    )
    assert json.loads(error_file.read_text())["test_rmse"] > 0


def expected_counts(spark, data_dir, scratch_dir):
    lines_df = ingest_workbooks(
        Tables(spark, data_dir).receipt_workbooks, str(scratch_dir / "again")
    ).accepted
    train_rows = (
        with_train_test_split(compute_shares_with_shop_id(lines_df))
        .filter("split = 'train'")
        .collect()
    )
    return normalize_rows(
        [
            ("shoprecs", len({row.shop_id for row in train_rows}), 0, None),
            ("itemrecs", len({row.product_id for row in train_rows}), 0, None),
            *run_sql(publishing_sql.REPORT_ROW_COUNTS, data_dir),
        ]
    )


def test_stocking_job_publishes_consistent_lists_that_round_trip(
    spark, odd_dir, tmp_path
):
    scores = {"shoprecs": {}, "itemrecs": {}}
    for table, entity_id, payload in publishing.stocking_job_from_workbooks(
        spark, odd_dir, str(tmp_path)
    ).collect():
        entries = json.loads(payload)
        assert entries == sorted(entries, key=lambda entry: -entry["rating"])
        for entry in entries:
            scores[table][
                entry.get("shop_id", entity_id), entry.get("product_id", entity_id)
            ] = entry["rating"]
    # There are fewer than ten shops, so each product's list includes every shop.
    for pair, score in scores["shoprecs"].items():
        assert scores["itemrecs"][pair] == pytest.approx(score)
    stored_rows = read_published_entries(
        ParquetStore(spark, f"{tmp_path}/tables")
    ).collect()
    assert {(row.shop_id, row.product_id): row.rating for row in stored_rows} == scores[
        "shoprecs"
    ]


def test_category_report_is_sorted_by_sales_descending(spark, tmp_path):
    lines_df = make_lines_df(
        spark, [(None, None, None, product) for product in (1, 2, 2, 3, 3, 3)]
    )
    catalogue_df = make_catalogue_df(
        spark, [(1, "Meat", None), (2, "Beer", None), (3, "Wine", None)]
    )
    run = PublishingRun(spark, str(tmp_path))
    run.stage(
        results.SALES_TABLES, lambda: publish.sales_results(lines_df, catalogue_df)
    )
    run.publish(results.SALES_TABLES)
    (report_path,) = (tmp_path / "reports" / "top3popularcategoryproduct.csv").glob(
        "*.csv"
    )
    assert report_path.read_text().split() == ["category", "Wine", "Beer", "Meat"]


def test_cassandra_tables_are_truncated_and_reloaded_through_the_connector(spark):
    mock_df = mock.Mock()
    store = CassandraStore(spark, "retail")
    store.replace(HOURS, mock_df)
    mock_df.write.save.assert_called_once_with(
        format="org.apache.spark.sql.cassandra",
        mode="overwrite",
        keyspace="retail",
        table="busiesthourofday",
        **{"confirm.truncate": "true"},
    )
    assert store.definition(results.ITEMSETS) == (
        "CREATE TABLE IF NOT EXISTS retail.mostpopulariteminabasket "
        "(items list<text>, freq bigint, id bigint, PRIMARY KEY (id));"
    )
