"""Change detection between two snapshots of a keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when


def diff_snapshots(previous: DataFrame, current: DataFrame, key: str) -> DataFrame:
    """Return the changed keys with their old and new values.

    ``change`` is ``added``, ``removed`` or ``altered``, and old values are prefixed with ``previous_``.
    Keys must be unique and non-null.
    """
    value_columns = [name for name in current.columns if name != key]
    old, new = col("_old"), col("_new")
    joined = previous.select(key, struct("*").alias("_old")).join(
        current.select(key, struct("*").alias("_new")), key, "full"
    )
    return joined.filter(~old.eqNullSafe(new)).select(
        key,
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .otherwise("altered")
        .alias("change"),
        *[old[name].alias(f"previous_{name}") for name in value_columns],
        *[new[name].alias(name) for name in value_columns],
    )
