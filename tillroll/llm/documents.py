"""Helpers to key documents, apply kernels to their text, and join the results back to their rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bitwise_not,
    coalesce,
    col,
    isnull,
    lit,
    struct,
    transform,
    when,
    xxhash64,
)

from tillroll.llm.words import slice_texts_by_size

# The document key is the id plus a hash of the text, both non-null. A null id maps to MAX_LONG. The hash
# is negative unless the id is null, which distinguishes a null id from a real MAX_LONG and sorts it last.
KEY_COLUMNS = ["doc", "version"]
MAX_LONG = 2**63 - 1


def quoted(name: str) -> Column:
    """Reference a column whose name may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def add_document_key(docs: DataFrame) -> DataFrame:
    """Add the key, cast ``text`` to binary, and nest all other columns in ``row`` to avoid name collisions."""
    text_hash = xxhash64("text").bitwiseAND(MAX_LONG)
    return docs.select(
        coalesce(col("doc_id").cast("long"), lit(MAX_LONG)).alias("doc"),
        when(isnull("doc_id"), text_hash)
        .otherwise(bitwise_not(text_hash))
        .alias("version"),
        col("text").cast("binary").alias("text"),
        struct(*(quoted(name) for name in docs.columns if name != "text")).alias("row"),
    )


def doc_id_from_key(key: Column) -> Column:
    """Recover the original ``doc_id`` from a struct of the key columns."""
    return when(key["version"] < 0, key["doc"])


def unpack_row(
    rows: DataFrame, original_df: DataFrame, **new_columns: Column
) -> DataFrame:
    """Extract the columns of ``original_df`` from the ``row`` struct, adding or replacing ``new_columns``."""
    retained_columns = [
        col("row")[name].alias(name)
        for name in original_df.columns
        if name.lower() not in new_columns
    ]
    return rows.select(
        *retained_columns, *(column.alias(name) for name, column in new_columns.items())
    )


def restore_columns(
    rows: DataFrame, original_df: DataFrame, **new_columns: Column
) -> DataFrame:
    """Reverse ``add_document_key`` and apply ``new_columns`` as ``unpack_row`` does."""
    full_row = col("row").withField("text", col("text").cast("string"))
    return unpack_row(rows.withColumn("row", full_row), original_df, **new_columns)


def shuffle_hash_join(
    rows: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join per-document results to rows that contain the full text.

    The results grow with the corpus, so they are never broadcast. Using them as the build side of a hash
    join avoids sorting the texts and lets several joins in one query reuse a single shuffle of the texts.
    """
    return rows.join(results.hint("shuffle_hash"), KEY_COLUMNS, how)


def deduplicate_by_key(rows: DataFrame) -> DataFrame:
    """Keep one row per key. Spark also applies this limit before the shuffle, so duplicates do not cause skew."""
    row_number = F.row_number().over(Window.partitionBy(*KEY_COLUMNS).orderBy("doc"))
    return rows.withColumn("copy", row_number).filter(col("copy") == 1).drop("copy")


def select_leader_rows(docs: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per key that is its own ``leader`` in ``assignments``, shuffling texts once."""
    leaders = assignments.filter(struct(*KEY_COLUMNS) == col("leader")).select(
        *KEY_COLUMNS
    )
    return restore_columns(
        shuffle_hash_join(
            deduplicate_by_key(add_document_key(docs)), leaders, "left_semi"
        ),
        docs,
    )


def apply_text_kernel(
    kernel: Callable[[list[bytes]], pa.Array], result_type: str
) -> Column:
    """Return a column computed by applying ``kernel`` to blocks of ``text``, passed as UTF-8 bytes."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(
                [
                    kernel(texts[block].to_pylist())
                    for block in slice_texts_by_size(texts)
                ]
            )

    # The kernels are deterministic; the flag only stops Spark from re-evaluating one for a filter on its result.
    kernel_udf = arrow_udf(process_batches, result_type).asNondeterministic()
    return kernel_udf(coalesce(col("text").cast("binary"), lit(b"")))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row for use in ``body``, regardless of how Spark rewrites the projections."""
    return transform(array(value), lambda x: body(x))[0]
