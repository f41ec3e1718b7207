"""Parse stored stocking lists, including legacy formats and manually edited values.

A list is either JSON with the id in ``product_id`` or ``Produkt ID``, or comma-separated ids. Each JSON
entry is parsed independently, so a truncated or partly malformed list still yields its valid entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    endswith,
    from_json,
    isnull,
    lit,
    nullif,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    row_number,
    split,
    trim,
    when,
)

from tillroll.functions.receipts import product_number
from tillroll.sinks.results import SHOP_LISTS
from tillroll.sinks.stores import Store

_ENTRY_SCHEMA = "product_id string, `Produkt ID` string, rating string"

# Matches a JSON object up to its closing brace or the end of the input, ignoring braces inside strings.
_JSON_OBJECT_PATTERN = r'\{(?:"(?:[^"\\]|\\.)*+"?|[^{}"])*+\}?'


def parse_list_entries(lists: DataFrame) -> DataFrame:
    """Parse each ``shop_id``'s ``products`` into one row per entry, with its 1-based stored ``position``.

    ``rating`` is null unless it is a finite number. ``status`` is ``ok``, ``repeated`` for a duplicate of
    an earlier product in the list, or ``unreadable`` for an entry without a valid id. A null or empty list
    yields one row with the status ``empty``, so every shop appears in the output.
    """
    raw_list = col("products")
    is_json = col("format") == "json"
    entries = when(
        is_json, regexp_extract_all(raw_list, lit(_JSON_OBJECT_PATTERN), 0)
    ).otherwise(
        split(
            nullif(regexp_replace(raw_list, r"\A\s+|[\s,]+\z", ""), lit("")), r"\s*,\s*"
        )
    )
    fields = from_json(
        when(is_json & endswith("entry", lit("}")), col("entry")), _ENTRY_SCHEMA
    )
    raw_id = coalesce(
        "fields.product_id", "fields.`Produkt ID`", when(~is_json, col("entry"))
    )
    rating = col("fields.rating").try_cast("double")
    prior_occurrences = (
        row_number().over(
            Window.partitionBy("shop_id", "product_id").orderBy("position")
        )
        - 1
    )
    status = (
        when(isnull("position"), "empty")
        .when(isnull("product_id"), "unreadable")
        .when(prior_occurrences > 0, "repeated")
        .otherwise("ok")
    )
    return (
        lists.withColumn(
            "format",
            when(raw_list.rlike(r"\A\s*[\[{]"), "json").when(
                raw_list.rlike(r"\S"), "plain"
            ),
        )
        .select("shop_id", "format", posexplode_outer(entries).alias("index", "entry"))
        .withColumn("fields", fields)
        .select(
            "shop_id",
            (col("index") + 1).alias("position"),
            product_number(trim(raw_id)).alias("product_id"),
            when(F.abs(rating) < float("inf"), rating).alias("rating"),
            "format",
        )
        .withColumn("status", status)
    )


def read_published_entries(store: Store) -> DataFrame:
    """Read the shop lists from a store, such as a Cassandra keyspace, and apply ``parse_list_entries``."""
    return parse_list_entries(store.read(SHOP_LISTS))
