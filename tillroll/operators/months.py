"""Month filters for receipt lines. Lines without a valid ``year_month`` are not assigned to any month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillroll.functions.receipts import is_valid_month


def get_latest_month(lines: DataFrame) -> str | None:
    """Return the latest valid ``year_month``, or ``None`` if there is none."""
    return lines.filter(is_valid_month()).agg(F.max("year_month")).first()[0]


def exclude_latest_month(lines: DataFrame) -> DataFrame:
    """Filter out the latest valid month. Lines without a valid month are kept."""
    latest_month = get_latest_month(lines)
    return (
        lines
        if latest_month is None
        else lines.filter(~col("year_month").eqNullSafe(latest_month))
    )


def split_off_latest_month(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the lines into those from earlier valid months and those from the latest month.

    The latest month is passed as a literal to enable partition pruning and file skipping.
    """
    month = col("year_month")
    latest_month = lit(get_latest_month(lines))
    return lines.filter((month < latest_month) & is_valid_month()), lines.filter(
        month == latest_month
    )
