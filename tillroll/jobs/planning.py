"""Publish next month's demand forecast for the warehouse."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

from tillroll import storage
from tillroll.operators.forecast import forecast_demand, compute_forecast_errors

log = logging.getLogger(__name__)


def publish_demand_forecast(lines: DataFrame, output: str) -> DataFrame:
    """Test the forecast on the latest month, and replace ``tables/demand_forecast`` with the next one's.

    The errors are logged and stored in ``tables/demand_forecast_errors``. Returns both months' forecasts.
    """
    forecasts = forecast_demand(lines)
    errors_path = f"{output}/tables/demand_forecast_errors"
    storage.replace_table(compute_forecast_errors(forecasts), errors_path)
    for metrics in lines.sparkSession.read.parquet(errors_path).collect():
        log.info(
            "Root-mean-square error of %s: %s over %d pairs",
            metrics.predictor,
            metrics.rmse,
            metrics.pairs,
        )
    next_month = forecasts.filter(isnull("amount")).select(
        "shop", "product_id", "year_month", "forecast"
    )
    storage.replace_table(next_month, f"{output}/tables/demand_forecast")
    return forecasts
