"""Test the demand forecast against baselines, and bootstrap intervals against a reference distribution."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import isnotnull, isnull

from tests.support import (
    NO_COALESCE_CONF,
    make_df,
    normalize_rows,
    make_lines_df,
    collect_rows,
)
from tillroll import session
from tillroll.functions.sampling import poisson_weight
from tillroll.operators.bootstrap import bootstrap_rmse_gain_interval
from tillroll.operators.forecast import forecast_demand
from tillroll.operators.months import exclude_latest_month
from tillroll.operators.stocking import Recommender
from tillroll.plans.sales import shop_demand_forecast
from tillroll.sources.tables import Tables

PREDICTIONS_SCHEMA = "shop_id int, rating double, prediction double"


def test_forecasts_match_hand_computed_values(spark):
    sales = (
        [("A", 1, "2024-09")] * 4
        + [("A", 1, "2024-11")] * 6
        + [("A", 1, "2024-12")] * 2
    )
    sales += [
        ("B", 1, "2024-12"),
        ("A", 1, "2025-13"),
        (None, 1, "2025-05"),
        ("A", None, "2025-05"),
    ]
    lines_df = make_lines_df(
        spark, [(shop, None, None, product, month) for shop, product, month in sales]
    )
    # With one product, the forecast is the exponentially weighted mean (decay 0.5) of the
    # shop's monthly line counts since it opened.
    assert collect_rows(forecast_demand(lines_df)) == normalize_rows(
        [
            ("2024-12", "A", 1, (6 + 4 / 4) / 1.75, 2, 6, 5.0),
            ("2025-01", "A", 1, (2 + 6 / 2 + 4 / 8) / 1.875, None, 2, 4.0),
            ("2025-01", "B", 1, 1.0, None, 1, 1.0),
        ]
    )


@pytest.mark.parametrize("tables", ["sample_dir", "larger_sample_dir"])
def test_forecast_beats_baselines_and_is_published(request, spark, tmp_path, tables):
    forecasts = shop_demand_forecast(
        spark, request.getfixturevalue(tables), str(tmp_path)
    ).toPandas()
    backtest = forecasts[forecasts.amount.notna()].assign(zero=0)
    future = forecasts[forecasts.amount.isna()]
    error_rows = spark.read.parquet(
        f"{tmp_path}/tables/demand_forecast_errors"
    ).collect()
    errors = {row.predictor: row.squared_error for row in error_rows}
    assert errors == pytest.approx(
        {name: ((backtest[name] - backtest.amount) ** 2).sum() for name in errors}
    )
    assert errors.pop("forecast") < 0.9 * min(errors.values()) and len(errors) == 3
    assert np.isfinite(forecasts.forecast).all() and (forecasts.forecast >= 0).all()
    published_df = spark.read.parquet(f"{tmp_path}/tables/demand_forecast")
    assert (
        published_df.count()
        == published_df.select("shop", "product_id").distinct().count()
        == len(future)
    )


def test_forecast_has_no_leakage_from_target_month(spark, sample_dir):
    lines_df = Tables(spark, sample_dir).lines
    columns = ("year_month", "shop", "product_id", "forecast")
    backtest_df = forecast_demand(lines_df).where(isnotnull("amount"))
    prior_forecast_df = forecast_demand(exclude_latest_month(lines_df)).where(
        isnull("amount")
    )
    assert collect_rows(backtest_df, *columns) == collect_rows(
        prior_forecast_df, *columns
    )


def test_task_count_scales_with_input_without_changing_forecasts(spark, monkeypatch):
    lines_df = make_lines_df(
        spark,
        [(f"S{n % 31}", None, None, n % 37, f"2024-0{1 + n % 3}") for n in range(2400)],
    )
    expected = collect_rows(forecast_demand(lines_df))
    tracker = spark.sparkContext.statusTracker()
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    previous_job_ids = set(tracker.getJobIdsForGroup())
    with session.overriding(spark, NO_COALESCE_CONF):
        forecasts_df = forecast_demand(lines_df)
    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - previous_job_ids)
    stages = [tracker.getStageInfo(stage) for job in jobs for stage in job.stageIds]
    assert 24 in {stage.numTasks for stage in stages if stage}
    assert collect_rows(forecasts_df) == expected


def test_weights_follow_poisson_distribution(spark):
    counts = dict(
        spark.range(200_000).groupBy(poisson_weight(1, "id")).count().collect()
    )
    for weight in range(7):
        expected = 200_000 / math.e / math.factorial(weight)
        assert abs(counts[weight] - expected) < 4 * math.sqrt(expected)


def make_predictions(num_shops, model_error):
    """Build prediction rows on which a constant baseline of 0 has an error of 1.

    The model's error varies between shops but is constant within each shop.
    """
    errors = np.random.default_rng(num_shops).normal(0, 0.2, num_shops)
    errors += model_error - errors.mean()
    return [
        (shop, 1.0, 1 - error)
        for shop, error in enumerate(errors)
        for _ in range(20 + shop % 7 * 10)
    ]


@pytest.mark.parametrize(
    ("shops", "model_error", "is_real"),
    [(60, 0.8, True), (60, 0.98, False), (3, 1, False)],
)
def test_interval_matches_reference_bootstrap_and_detects_significant_gain(
    spark, shops, model_error, is_real
):
    rows = make_predictions(shops, model_error)
    interval = bootstrap_rmse_gain_interval(
        make_df(spark, rows, PREDICTIONS_SCHEMA), 0.0
    ).first()
    shop, rating, prediction = map(np.array, zip(*rows))
    weights = np.random.default_rng(0).poisson(1, (100_000, shops))
    weights = np.vstack([np.ones(shops), weights[weights.any(axis=1)]])
    squared_errors = np.bincount(shop, (rating - prediction) ** 2)
    rmse_gains = 1 - np.sqrt(weights @ squared_errors / (weights @ np.bincount(shop)))
    assert interval[:5] == pytest.approx(
        (shops, len(rows), 1 - rmse_gains[0], 1, rmse_gains[0])
    )
    for bound, quantiles in (
        (interval.lead_low, [0.005, 0.06]),
        (interval.lead_high, [0.94, 0.995]),
    ):
        lower, upper = np.quantile(rmse_gains, quantiles)
        assert lower - 1e-9 <= bound <= upper + 1e-9
    assert (interval.lead_low > 0) == is_real and interval.lead_high > 0
    assert bootstrap_rmse_gain_interval(
        make_df(spark, rows[::-1], PREDICTIONS_SCHEMA).repartition(5), 0.0
    ).first() == pytest.approx(interval)


def test_empty_predictions_return_one_row_with_null_metrics(spark):
    assert collect_rows(
        bootstrap_rmse_gain_interval(make_df(spark, [], PREDICTIONS_SCHEMA), None)
    ) == [(0, 0, *[None] * 5)]


def test_recommender_rmse_gain_matches_reported_errors(spark, sample_dir):
    recommender = Recommender(Tables(spark, sample_dir).lines)
    interval = recommender.lead_over_constant().first()
    errors = recommender.compare_scalings().collect()
    model, _, baseline = errors
    assert interval[1:4] == pytest.approx(
        (model.test_rows, model.test_rmse, baseline.test_rmse)
    )
    assert interval.lead_low < interval.lead < interval.lead_high
