"""Tests for streaming jobs under crashes, duplicate delivery and out-of-order events."""

from __future__ import annotations

import os
import random
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.odd_tables import SCHEMAS
from tests.support import (
    make_catalogue_df,
    make_df,
    normalize_rows,
    make_lines_df,
    collect_rows,
    run_sql,
)
from tests.test_recommender import make_sales
from tillroll import schemas
from tillroll.cli import STREAM_JOBS
from tillroll.operators import factor_model
from tillroll.operators.factor_model import FactorModel, fit
from tillroll.operators.stocking import explode_shop_lists
from tillroll.plans import streams_sql
from tillroll.sinks.incremental import UpsertTable
from tillroll.sinks.stores import CatalogStore
from tillroll.sources.tables import Tables
from tillroll.streaming.baskets import PairRulesJob, ReceiptBasketsJob
from tillroll.streaming.landing import ReceiptCsvIngestionJob
from tillroll.streaming.recommender import RecommenderRefreshJob
from tillroll.streaming.replay import split_by_file_order, replay_files
from tillroll.streaming.sales import ShopHourlySalesJob, ShopRatings, TopProductsJob
from tillroll.workspace import materialize

NOON = datetime(2025, 1, 6, 12)
ALE = (1, None, "Ale")
FEED_JOBS = [
    name
    for name in STREAM_JOBS
    if name not in ("receipt_folder", "recommender_refresh")
]


def make_scan(scan_id, receipt, product, minute=0, delay=0, shop="Sklep1"):
    sold_at = NOON + timedelta(minutes=minute)
    return (
        scan_id,
        shop,
        receipt,
        None,
        product,
        sold_at,
        sold_at + timedelta(minutes=delay),
    )


def ingest_scans(job, *scans):
    inbox = f"{job.output}/inbox"
    make_df(job.spark, scans, schemas.LINE_FEED_SCHEMA).coalesce(1).write.parquet(
        inbox, mode="append"
    )
    job.catch_up(inbox)


def run_with_a_crash(job_name, tables, inbox, output):
    """Process one file per micro-batch, crash between the second batch's writes and its commit, then restart."""
    failing_job = STREAM_JOBS[job_name](tables, output)
    original_update = failing_job.update

    def update_and_crash(batch_df, batch_id):
        original_update(batch_df, batch_id)
        if batch_id == 1:
            raise OSError("lost the application")

    failing_job.update = update_and_crash
    with pytest.raises(StreamingQueryException, match="lost the application"):
        failing_job.catch_up(inbox, max_batch_bytes=1)
    restarted_job = STREAM_JOBS[job_name](tables, output)
    restarted_job.catch_up(inbox, max_batch_bytes=1)
    return collect_rows(restarted_job.result())


@pytest.fixture(scope="module")
def after_a_crash(spark, odd_dir, tmp_path_factory):
    inbox = tmp_path_factory.mktemp("inbox")
    feed = pq.read_table(f"{odd_dir}/line_feed.parquet")
    shuffled_indices = random.Random(6).sample(range(len(feed)), len(feed))
    for part in range(4):
        pq.write_table(feed.take(shuffled_indices[part::4]), inbox / f"{part}.parquet")
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            name: pool.submit(
                run_with_a_crash,
                name,
                Tables(spark, odd_dir),
                str(inbox),
                str(tmp_path_factory.mktemp(name)),
            )
            for name in FEED_JOBS
        }


@pytest.mark.parametrize("name", FEED_JOBS)
def test_result_matches_reference_sql_despite_crash_and_out_of_order_feed(
    after_a_crash, odd_dir, name
):
    reference_sql = getattr(streams_sql, f"STREAM_{name.upper()}")
    assert after_a_crash[name].result() == run_sql(reference_sql, odd_dir)


def test_out_of_order_scan_merges_baskets_and_late_scan_is_quarantined(spark, tmp_path):
    catalogue_df = make_catalogue_df(
        spark, [(1, None, "Ale"), (1, None, "Beer"), (2, None, None)]
    )
    job = ReceiptBasketsJob(spark, str(tmp_path), catalogue_df)
    ingest_scans(
        job,
        make_scan(1, "R", 1, minute=0),
        make_scan(2, "R", 2, minute=20),
        make_scan(3, "R", 1, minute=10, delay=121),
    )
    assert collect_rows(job.result(), "line_count", "items") == [
        (1, ("Ale", "Beer")),
        (1, ()),
    ]
    ingest_scans(
        job, make_scan(4, "R", 2, minute=10, delay=120), make_scan(1, "R", 1, minute=0)
    )
    assert collect_rows(job.result()) == [
        ("Sklep1", "R", NOON, NOON + timedelta(minutes=20), 3, ("Ale", "Beer"))
    ]
    assert collect_rows(job.late.read(), "scan_id") == [(3,)]


def test_special_characters_and_extreme_timestamps_round_trip_through_state(
    spark, tmp_path
):
    # Synthetic names covering the kinds of characters that JSON must escape.
    texts = [
        "",
        "null",
        'a","b',
        "back\\slash",
        "line\nbreak\x00",
        "z\u0307ubr \U0001f37a",
    ]
    catalogue_df = make_catalogue_df(
        spark, [(n, None, text) for n, text in enumerate(texts)]
    )
    job = ReceiptBasketsJob(spark, str(tmp_path), catalogue_df)
    sold_at = datetime(9999, 1, 1, microsecond=1)
    for batch_id in range(2):
        indexed_texts = enumerate(texts, start=batch_id)
        ingest_scans(
            job,
            *[
                (10 * batch_id + n, text, text, None, n % 6, sold_at, sold_at)
                for n, text in indexed_texts
            ],
        )
    pairs = zip(texts, [*texts[1:], texts[0]])
    expected = [
        (text, text, sold_at, sold_at, 2, sorted([text, next_text]))
        for text, next_text in pairs
    ]
    assert collect_rows(job.result()) == normalize_rows(expected)


def test_rule_is_removed_when_support_falls_below_minimum(spark, tmp_path):
    catalogue_df = make_catalogue_df(spark, [(1, None, "Ale"), (2, None, "Nuts")])
    job = PairRulesJob(spark, str(tmp_path), catalogue_df, min_support=0.5)
    assert collect_rows(job.result()) == []
    ingest_scans(job, make_scan(1, "R1", 1), make_scan(2, "R2", 1))
    ingest_scans(job, make_scan(3, "R1", 2))
    assert collect_rows(job.result()) == [
        ("Ale", "Nuts", 1, 0.5, 1.0),
        ("Nuts", "Ale", 1, 1.0, 1.0),
    ]
    ingest_scans(job, make_scan(4, "R3", 1))
    assert collect_rows(job.result()) == []


def test_scans_with_null_shop_or_event_time_are_quarantined(spark, tmp_path):
    job = ShopHourlySalesJob(spark, str(tmp_path))
    ingest_scans(
        job,
        make_scan(1, "R", 1, shop=None),
        (2, "Sklep1", "R", None, 1, None, NOON),
        make_scan(3, "R", None, 59),
    )
    assert collect_rows(job.result()) == [("Sklep1", NOON, 1, 0)]
    assert collect_rows(job.unplaced.read(), "scan_id") == [(1,), (2,)]


def test_csv_ingestion_processes_each_file_once_regardless_of_age(spark, tmp_path):
    inbox = tmp_path / "inbox"
    output = str(tmp_path / "output")
    inbox.mkdir()
    # Synthetic input files; the second record of the first file is deliberately truncated.
    (inbox / "new.csv").write_text(
        '\ufeffSklep,Produkt ID\nSklep1,7\n"Skl', encoding="utf-8"
    )
    ReceiptCsvIngestionJob(spark, output).catch_up(str(inbox))
    (inbox / "old.csv").write_text("Produkt ID,Sklep\n8,Sklep2\n")
    os.utime(inbox / "old.csv", (1e9, 1e9))
    restarted_job = ReceiptCsvIngestionJob(spark, output)
    restarted_job.catch_up(str(inbox))
    assert collect_rows(restarted_job.lines().accepted, "shop", "product_id") == [
        ("Sklep1", 7),
        ("Sklep2", 8),
    ]
    assert collect_rows(restarted_job.lines().quarantined, "line_no", "line") == [
        (3, '"Skl')
    ]


def test_recommender_folds_in_new_shops_and_products_without_retraining(
    spark, tmp_path
):
    job = RecommenderRefreshJob(spark, str(tmp_path))
    job.train(make_lines_df(spark, make_sales(range(30))))
    initial_vectors = dict(job.model().vectors("shop").collect())

    new_shop_sales = [(shop, product) for shop, _, _, product, _ in make_sales([101])]
    new_product_sales = [
        (f"Sklep{shop}", 777) for shop in range(0, 20, 2) for _ in range(15)
    ]
    sales = [
        *new_shop_sales,
        *new_product_sales,
        ("Depot", 1),
        (None, 2),
        ("Sklep29", None),
    ]
    scans = [
        make_scan(n, None, product, shop=shop)
        for n, (shop, product) in enumerate(sales)
    ]
    ingest_scans(job, *scans, *scans[:50])

    recommendations = explode_shop_lists(job.result()).collect()
    assert {row.shop_id for row in recommendations} == {*range(30), 101}
    assert [row.product_id % 2 for row in recommendations if row.shop_id == 101] == [
        1
    ] * 10
    assert {
        row.product_id
        for row in recommendations
        if row.shop_id % 2 == 0 and row.position == 1
    } == {777}
    refreshed_vectors = dict(job.model().vectors("shop").collect())
    assert {
        shop
        for shop in initial_vectors
        if refreshed_vectors[shop] != initial_vectors[shop]
    } == set(range(0, 20, 2))


def test_refresh_is_incremental_idempotent_and_close_to_full_retrain(spark, tmp_path):
    job = RecommenderRefreshJob(spark, str(tmp_path))
    history = make_sales(range(30))
    job.train(make_lines_df(spark, history))
    initial_model = FactorModel.of(materialize(job.model().factors, "trained"))
    initial_files = set(tmp_path.glob("tables/shop_ratings/*/*.parquet"))
    ingest_scans(job, *[make_scan(n, None, n % 3, shop="Sklep7") for n in range(12)])

    (bucket_dir,) = {
        file.parent
        for file in set(tmp_path.glob("tables/shop_ratings/*/*.parquet"))
        - initial_files
    }
    assert ("Sklep7",) in collect_rows(spark.read.parquet(str(bucket_dir)), "shop")
    updated_keys = collect_rows(job.factors.read().filter("version = 1"), "side", "id")
    assert set(updated_keys) == {
        ("shop", 7),
        ("product", 0),
        ("product", 1),
        ("product", 2),
    }

    snapshot = collect_rows(job.factors.read()), collect_rows(job.ratings.read())
    replayed_df = make_df(
        spark,
        [("Sklep7", n, 4) for n in range(3)],
        "shop string, product_id long, amount long",
    )
    job.write(replayed_df, 0)
    assert (
        collect_rows(job.factors.read()),
        collect_rows(job.ratings.read()),
    ) == snapshot

    def compute_rmse(model):
        predictions_df = model.predict(job.ratings.read())
        return predictions_df.selectExpr(
            "sqrt(avg(pow(rating - prediction, 2)))"
        ).first()[0]

    # Both models fit the synthetic data almost exactly, so scale the tolerance by the ratings' standard deviation.
    rating_stddev = job.ratings.read().selectExpr("stddev(rating)").first()[0]
    assert (
        compute_rmse(job.model())
        <= compute_rmse(fit(job.ratings.read())) + 0.05 * rating_stddev
    )
    assert compute_rmse(job.model()) < compute_rmse(initial_model)


def run_in_batches(job, batches, monkeypatch):
    """Run each list of scans as a micro-batch and return per-batch counts of table rows read and state rows updated."""
    inbox, rows_read = Path(job.output) / "inbox", []
    inbox.mkdir()
    for batch_id, scans in enumerate(batches):
        records = [dict(zip(SCHEMAS["line_feed"].names, row)) for row in scans]
        pq.write_table(
            pa.Table.from_pylist(records, SCHEMAS["line_feed"]),
            inbox / f"{batch_id}.parquet",
        )
        os.utime(inbox / f"{batch_id}.parquet", (1e9 + batch_id, 1e9 + batch_id))
    original_read = UpsertTable.read
    original_write = job.write

    def read_and_count(table, *partitions):
        df = original_read(table, *partitions)
        rows_read[-1] += sum(
            pq.read_metadata(file).num_rows for file in df.inputFiles()
        )
        return df

    job.write = lambda *args: rows_read.append(0) or original_write(*args)
    with monkeypatch.context() as patch:
        patch.setattr(UpsertTable, "read", read_and_count)
        query = job.start(str(inbox), max_batch_bytes=1)
        query.awaitTermination()
    state_updates = [
        sum(op.numRowsUpdated for op in progress.stateOperators)
        for progress in query.recentProgress
    ]
    return rows_read, state_updates


@pytest.mark.parametrize("name", ["shop_hourly_sales", "receipt_baskets"])
def test_batch_reads_only_affected_date_partitions(spark, tmp_path, monkeypatch, name):
    """Run two batches per day, each including a duplicate of the first scan and a scan with a far-future timestamp."""
    batches = [
        [
            make_scan(
                100 * batch_id + n,
                "R",
                1,
                1440 * (batch_id // 2) + batch_id % 2,
                shop=f"Sklep{n}",
            )
            for n in range(20)
        ]
        + [
            make_scan(0, "R", 1, shop="Sklep0"),
            make_scan(-1 - batch_id, "far", 1, minute=300_000_000),
        ]
        for batch_id in range(6)
    ]
    job = STREAM_JOBS[name](
        SimpleNamespace(spark=spark, catalogue=make_catalogue_df(spark, [ALE])),
        str(tmp_path),
    )
    rows_read, state_updates = run_in_batches(job, batches, monkeypatch)
    assert rows_read == [0, 21, 1, 21, 1, 21] and state_updates == [21 + 21] * 6
    metric_col = {"shop_hourly_sales": "amount", "receipt_baskets": "line_count"}[name]
    assert collect_rows(job.result().groupBy(metric_col).count()) == [(2, 60), (6, 1)]


def test_batch_reads_only_rating_buckets_of_affected_shops(
    spark, tmp_path, monkeypatch
):
    all_shop_scans = [
        make_scan(n, "R", n // 200, shop=f"Sklep{n % 200}") for n in range(2000)
    ]
    job = ShopRatings(spark, str(tmp_path), buckets=40)
    rows_read, state_updates = run_in_batches(
        job, [all_shop_scans, [make_scan(-1, "R", 0)]], monkeypatch
    )
    assert 10 <= rows_read[1] <= 120 and state_updates == [2000 + 2000, 1 + 1]
    subset_df = job.result().filter("product_id < 2 AND shop_id IN (1, 2)")
    shares = collect_rows(subset_df, "shop_id", "amount", "rating")
    assert shares == normalize_rows(
        [(1, 2, 2 / 11), (1, 1, 1 / 11), (2, 1, 0.1), (2, 1, 0.1)]
    )


def test_pair_rules_update_only_affected_receipts_without_table_reads(
    spark, tmp_path, monkeypatch
):
    job = PairRulesJob(
        spark, str(tmp_path), make_catalogue_df(spark, [ALE, (2, None, "Nuts")])
    )
    batches = [
        [make_scan(n, f"R{min(n, 299)}", 1) for n in range(25_000)],
        [make_scan(-1, "R7", 2), make_scan(8, "R8", 1)],
    ]
    # The second batch updates state for one receipt, plus the counts for its new label and new pair.
    assert run_in_batches(job, batches, monkeypatch) == ([0, 0], [300 + 2, 1 + 2])
    assert collect_rows(job.result(), "antecedent", "freq", "lift") == [
        ("Ale", 1, 1.0),
        ("Nuts", 1, 1.0),
    ]


def test_receipts_sharing_state_rows_keep_separate_baskets(
    spark, tmp_path, monkeypatch
):
    job = ReceiptBasketsJob(
        spark,
        str(tmp_path),
        make_catalogue_df(spark, [ALE, (2, None, "Nuts")]),
        state_rows=4,
    )
    initial_scans = [
        make_scan(n, f"R{n // 2}", 1, shop=f"Sklep{n % 2}") for n in range(200)
    ]
    _, state_updates = run_in_batches(
        job, [initial_scans, [make_scan(-1, "R7", 2, minute=-5)]], monkeypatch
    )
    assert state_updates == [200 + 4, 1 + 1]
    expected_baskets = {
        (shop, receipt): (NOON, NOON, 1, ["Ale"])
        for _, shop, receipt, *_ in initial_scans
    }
    expected_baskets["Sklep1", "R7"] = (
        NOON - timedelta(minutes=5),
        NOON,
        2,
        ["Ale", "Nuts"],
    )
    assert collect_rows(job.result()) == normalize_rows(
        (*key, *basket) for key, basket in expected_baskets.items()
    )


def test_receipts_sharing_state_rows_produce_no_cross_receipt_pairs(
    spark, tmp_path, monkeypatch
):
    job = PairRulesJob(
        spark,
        str(tmp_path),
        make_catalogue_df(spark, [ALE, (2, None, "Nuts")]),
        state_rows=4,
    )
    batches = [
        [make_scan(n, f"R{n}", 1 + n % 2) for n in range(200)],
        [make_scan(-1, "R8", 2), make_scan(9, "R9", 2)],
    ]
    assert run_in_batches(job, batches, monkeypatch)[1] == [4 + 3, 1 + 2]
    expected_rules = [
        ("Ale", "Nuts", 1, 1 / 100, 2 / 101),
        ("Nuts", "Ale", 1, 1 / 101, 2 / 101),
    ]
    assert collect_rows(job.result()) == normalize_rows(expected_rules)


def test_training_on_large_history_skips_staging_and_scales_block_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(factor_model, "RATINGS_PER_BLOCK", 2)
    job = RecommenderRefreshJob(
        spark, str(tmp_path), factor_model.ALSSettings(iterations=1)
    )
    job.train(
        make_lines_df(spark, [(f"Sklep{n // 3}", None, None, n % 3) for n in range(9)])
    )
    assert collect_rows(job.result(), "shop_id") == [(0,), (1,), (2,)]
    assert not {"past_counts", "shop_ratings"} & set(os.listdir(tmp_path / "pending"))
    monkeypatch.setattr(factor_model, "RATINGS_PER_SIZED_BLOCK", 1)
    training_set = factor_model.TrainingSet(job.ratings.read())
    assert [
        training_set.sized(factor_model.ALSSettings(blocks=n)).blocks for n in (None, 2)
    ] == [9, 2]


def test_replay_writes_one_directory_per_part_and_preserves_file_names(spark, tmp_path):
    # Synthetic input files, each named after the number of records it contains.
    files = [(7 * n - 50, f"{n}.csv", "Sklep\n" + "Sklep1\n" * n) for n in range(40)]
    archive_df = make_df(
        spark,
        [*files, (1, "none.csv")],
        "file_id bigint, file_name string, csv_text string",
    )
    summary_df = replay_files(archive_df, ReceiptCsvIngestionJob(spark, str(tmp_path)))
    assert collect_rows(summary_df) == normalize_rows(
        (f"{n}.csv", n, 0, 0) for n in range(1, 40)
    )
    assert sum(path.is_dir() for path in (tmp_path / "inbox").rglob("*")) == 2


def test_basket_moving_to_previous_date_partition_leaves_no_stale_row(spark, tmp_path):
    job = ReceiptBasketsJob(spark, str(tmp_path), make_catalogue_df(spark, [ALE]))
    ingest_scans(job, make_scan(1, "R", 1, minute=725))
    ingest_scans(
        job, make_scan(2, "R", 1, minute=715), make_scan(3, "R", 1, minute=704)
    )
    expected = [(NOON + timedelta(minutes=704), 1), (NOON + timedelta(minutes=715), 2)]
    assert (
        collect_rows(
            spark.read.parquet(job.baskets.folder), "first_sold_at", "line_count"
        )
        == expected
    )


def test_catalog_store_snapshots_remain_readable_after_later_batches(spark, tmp_path):
    store = CatalogStore(spark, "streamed", str(tmp_path / "versions"))
    job = TopProductsJob(spark, str(tmp_path), make_catalogue_df(spark, [ALE]), store)
    snapshots = []
    for scan_id in range(3):
        ingest_scans(job, make_scan(scan_id, "R", 1))
        snapshots.append(job.result())
    assert [collect_rows(df, "amount") for df in snapshots] == [[(1,)], [(2,)], [(3,)]]
    assert collect_rows(spark.table("streamed.top10products")) == [("1", 3, "Ale")]


def test_multi_file_archive_is_split_in_file_order(spark, tmp_path):
    for file_index, ids in enumerate([range(5), range(5, 7), range(7, 12)]):
        pq.write_table(pa.table({"id": ids}), tmp_path / f"{file_index}.parquet")
    part_dfs = split_by_file_order(spark.read.parquet(str(tmp_path)), parts=3)
    ids = [sorted(row.id for row in df.collect()) for df in part_dfs]
    assert ids == [[0, 1, 2, 3], [4, 5, 6, 7], [8, 9, 10, 11]]
