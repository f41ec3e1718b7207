"""Confidence intervals using a group-level Poisson bootstrap (Chamandy et al., 2012).

Sampling groups with replacement would require the group count and one shuffle per resample. Giving each
group an independent Poisson weight yields nearly the same distribution. Rows are therefore read once and
summed per group, and each task partially aggregates its groups into every resample before the next shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    percentile,
    sequence,
    sqrt,
    when,
    xxhash64,
)

from tillroll.functions.sampling import poisson_weight
from tillroll.operators.joins import repartition_across_cluster


def compute_bootstrap_sums(
    df: DataFrame,
    group_col: str,
    measures: Mapping[str, Column],
    num_resamples: int,
    seed: int,
) -> DataFrame:
    """Return the weighted sum of each measure and the weighted count of ``groups`` per ``resample``.

    Resample 0 is the original, unweighted data. Resamples whose weights are all zero are omitted.
    """
    group_sums = df.groupBy(group_col).agg(
        *[F.sum(measure).alias(name) for name, measure in measures.items()]
    )
    weight = when(col("resample") == 0, 1).otherwise(
        poisson_weight(seed, group_col, "resample")
    )
    return (
        repartition_across_cluster(group_sums, xxhash64(group_col))
        .withColumn("resample", explode(sequence(lit(0), lit(num_resamples))))
        .withColumn("weight", weight)
        .groupBy("resample")
        .agg(
            F.sum("weight").alias("groups"),
            *[F.sum(col(n) * col("weight")).alias(n) for n in measures],
        )
        .filter(col("groups") > 0)
    )


def bootstrap_rmse_gain_interval(
    scored: DataFrame,
    baseline: float | None,
    num_resamples: int = 1000,
    confidence: float = 0.95,
    seed: int = 42,
) -> DataFrame:
    """Return one row with the RMSE gain of ``prediction`` over a constant baseline and its confidence interval.

    Errors are measured against ``rating``. Ratings within a shop are not independent, so resampling is by
    ``shop_id``. The gain (``lead``) is statistically significant if ``lead_low`` is above zero. For empty
    input, the counts are 0 and all other columns are null.
    """
    predictions = {"model": col("prediction"), "constant": lit(baseline).cast("double")}
    squared_errors = {
        name: (col("rating") - value) ** 2 for name, value in predictions.items()
    }
    sums = compute_bootstrap_sums(
        scored, "shop_id", {"rows": lit(1), **squared_errors}, num_resamples, seed
    )
    model_rmse, baseline_rmse = (sqrt(col(name) / col("rows")) for name in predictions)
    rmse_gain = baseline_rmse - model_rmse
    is_observed = col("resample") == 0

    def get_observed(measure: Column) -> Column:
        return F.max(when(is_observed, measure))

    return sums.agg(
        coalesce(get_observed(col("groups")), lit(0)).alias("shops"),
        coalesce(get_observed(col("rows")), lit(0)).alias("test_rows"),
        get_observed(model_rmse).alias("model_rmse"),
        get_observed(baseline_rmse).alias("constant_rmse"),
        get_observed(rmse_gain).alias("lead"),
        percentile(when(~is_observed, rmse_gain), (1 - confidence) / 2).alias(
            "lead_low"
        ),
        percentile(when(~is_observed, rmse_gain), (1 + confidence) / 2).alias(
            "lead_high"
        ),
    )
