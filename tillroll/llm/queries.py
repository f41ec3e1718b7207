"""Named queries that apply the corpus operators to whole tables. Each takes a session and a data directory.

The directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, plus quality and toxic as 0 or 1),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    when,
)

from tillroll.llm.chunking import remove_repeated_chunks
from tillroll.llm.decontamination import find_benchmark_overlaps
from tillroll.llm.jaccard import similar_text_components
from tillroll.llm.language import identify_languages, train_language_model
from tillroll.llm.packing import pack_documents
from tillroll.llm.quality_model import (
    QualityModel,
    grade_documents,
    train_quality_model,
)
from tillroll.llm.quality_rules import apply_rules
from tillroll.llm.sharding import assign_shards, shard_for_key
from tillroll.llm.simhash import near_duplicate_components
from tillroll.llm.suffix_array import remove_repeated_passages
from tillroll.llm.warc import read_archives, resolve_revisits, write_archives
from tillroll.workspace import new_folder_path

SHARDS = 24
TOKENIZER = "word_bpe_49k.json"

# Ordinal grades derived from a document's two labels, from worst to best.
TOXIC, JUNK, CLEAN = 0, 1, 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(directory: str | None = None) -> str:
    """Return the path of the tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], TOKENIZER)


def labelled_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a quality model on the ``labels`` table. A document is clean only if toxic is 0 and quality is 1."""
    toxic, quality = col("toxic"), col("quality")
    grade = (
        when(toxic == 1, TOXIC)
        .when(quality == 0, JUNK)
        .when((toxic == 0) & (quality == 1), CLEAN)
    )
    ratings = read_table(spark, data_dir, "labels").select(
        "doc_id", grade.alias("grade")
    )
    return train_quality_model(read_table(spark, data_dir, "documents"), ratings)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's four-word shingle SimHash and its near-duplicate cluster (Hamming distance <= 4)."""
    components = near_duplicate_components(
        read_table(spark, data_dir, "documents"), 4, 4
    )
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and its cluster at a Jaccard similarity threshold of 0.8."""
    return similar_text_components(read_table(spark, data_dir, "documents"), 5, 0.8)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot among 24 shards, and its shard after resharding to 25."""
    text = col("text").cast("binary")
    doc_stats = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (coalesce(length(text), lit(0)).cast("long") + 8).alias("size"),
        crc32(coalesce(text, lit(b""))).alias("text_crc32"),
        lit("key").alias("law"),
    )
    return assign_shards(doc_stats, SHARDS).withColumn(
        "grown_shard", shard_for_key("doc_id", SHARDS + 1)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_overlaps(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the tokenized documents into 2,048-token training sequences and return each piece's position."""
    docs = read_table(spark, data_dir, "documents")
    pieces = pack_documents(docs, tokenizer_file(tokenizer_dir), keep_ids=False)
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, its probability of being clean, and whether it is kept."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return grade_documents(docs, labelled_quality_model(spark, data_dir), CLEAN).drop(
        "text"
    )


def suffix_deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in earlier documents, using a suffix array."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def chunk_deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in earlier documents, using chunk digests."""
    return remove_repeated_chunks(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, whether it is too short or too repetitive, and the result of all rules."""
    evaluated = apply_rules(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    base_failed = (col("n_words") < 50) | (
        100 * col("n_repeat_words") > 50 * col("n_words")
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    is_kept = (col("kept") & ~base_failed).alias("kept")
    return evaluated.select(
        "doc_id",
        *count_columns,
        base_failed.alias("base_failed"),
        is_kept,
        "broken_rules",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the documents."""
    held_out = (
        (crc32(col("doc_id").cast("string").cast("binary")) % 3)
        .eqNullSafe(1)
        .alias("held_out")
    )
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", held_out, "text", "lang"
    )
    model = train_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs.drop("lang"), model).drop("text")


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages to deduplicated WARC files in a new directory, then read back each record's metadata."""
    output_dir = output or new_folder_path(spark, "archives")
    pages = read_table(spark, data_dir, "pages").select(
        "page_id", "url", col("html").alias("payload")
    )
    write_archives(pages, output_dir)
    resolved = resolve_revisits(read_archives(spark, output_dir, payloads=False))
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
