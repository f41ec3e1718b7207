"""Publish the net sales report."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

from tillroll import storage
from tillroll.functions.receipts import parse_amount
from tillroll.operators.revenue import net_sales
from tillroll.workspace import materialize, run_concurrently


def publish_net_sales(lines: DataFrame, catalogue: DataFrame, output: str) -> DataFrame:
    """Replace ``tables/net_sales``, and ``rejected/net_sales`` with the lines whose value is unreadable.

    The report is complete before its table is touched. Returns it as read back.
    """
    spark = lines.sparkSession
    path = f"{output}/tables/net_sales"
    report, _ = run_concurrently(
        spark,
        [
            partial(materialize, net_sales(lines, catalogue), "net-sales"),
            partial(
                storage.replace_table,
                lines.filter(isnull(parse_amount())),
                f"{output}/rejected/net_sales",
            ),
        ],
    )
    storage.replace_table(report, path)
    return spark.read.schema(report.schema).parquet(path)
