"""Deduplicated views of the catalogue that are safe to join.

The export may contain duplicate products, with identical or conflicting categories. Joining it directly
would fan out sales rows, so every job joins one of these views instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    isnull,
    monotonically_increasing_id,
    struct,
)

from tillroll.schemas import CATEGORY_COLUMNS
from tillroll.workspace import materialize


def _drop_null_product_ids(catalogue: DataFrame) -> DataFrame:
    return catalogue.filter(col("product_id").isNotNull())


def get_distinct_product_ids(catalogue: DataFrame) -> DataFrame:
    """Return the distinct non-null ``product_id`` values in the catalogue."""
    return _drop_null_product_ids(catalogue).select("product_id").distinct()


def get_product_descriptions(catalogue: DataFrame) -> DataFrame:
    """Return one row per product with its minimum top-level ``category`` and minimum ``description``."""
    return (
        _drop_null_product_ids(catalogue)
        .groupBy("product_id")
        .agg(
            F.min("category_0").alias("category"),
            F.min("category_3").alias("description"),
        )
    )


def get_category_paths(catalogue: DataFrame) -> DataFrame:
    """Return one row per product with the four-level category path that sorts first, nulls last."""
    sort_key = []
    for name in CATEGORY_COLUMNS:
        sort_key += [isnull(name).alias(f"no_{name}"), col(name)]
    return (
        _drop_null_product_ids(catalogue)
        .groupBy("product_id")
        .agg(F.min(struct(*sort_key)).alias("path"))
        .select("product_id", *[f"path.{name}" for name in CATEGORY_COLUMNS])
    )


def get_product_labels(catalogue: DataFrame, level: int = 3) -> DataFrame:
    """Return the distinct product and ``label`` pairs at a category level, including null labels."""
    label = col(CATEGORY_COLUMNS[level]).alias("label")
    return _drop_null_product_ids(catalogue).select("product_id", label).distinct()


def get_product_label_sets(catalogue: DataFrame) -> DataFrame:
    """Return one row per product with the set of its non-null leaf-level ``labels``."""
    labels = collect_set("category_3").alias("labels")
    return _drop_null_product_ids(catalogue).groupBy("product_id").agg(labels)


def label_numbers(catalogue: DataFrame) -> DataFrame:
    """Assign a unique ``number`` to each non-null leaf-level ``label``, materialised to keep the IDs stable."""
    labels = (
        _drop_null_product_ids(catalogue)
        .select(col("category_3").alias("label"))
        .dropna()
        .distinct()
    )
    return materialize(
        labels.withColumn("number", monotonically_increasing_id()), "label-numbers"
    )


def encode_catalogue_labels(catalogue: DataFrame, label_ids: DataFrame) -> DataFrame:
    """Encode ``category_3`` as its numeric label ID, materialised so joins have accurate size statistics."""
    encoded = get_product_labels(catalogue).join(label_ids, "label", "left")
    return materialize(
        encoded.withColumnRenamed("number", "category_3"), "numbered-catalogue"
    )
